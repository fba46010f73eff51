"""Network-wide anomaly detection against the traffic pattern shared by all sites or hosts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapsift.analyses.profiles import (
    HOST_BUCKET_KEYS,
    bucket_usable_packets,
    compute_source_entropy_series,
)
from tapsift.errors import TooFewBucketsError
from tapsift.functions.statistics import comparable
from tapsift.functions.time import MINUTE
from tapsift.operators.histograms import entropy_by_field
from tapsift.operators.joins import lookup_join
from tapsift.operators.matrices import TallMatrix, low_rank_part, pca_residuals
from tapsift.operators.pca import DEFAULT_NUM_COMPONENTS
from tapsift.sources.tables import ENDPOINT_FIELDS
from tapsift.workspace import materialize


def compute_site_residuals(
    packets: DataFrame, hosts: DataFrame, width_seconds: int = MINUTE
) -> DataFrame:
    """Compute each bucket's residual energy under a single PCA model of all sites' entropies.

    A site's features are the entropies of the packets its hosts receive. ``top_site`` is the
    largest contributor and ``site_energy`` is its contribution. A single bucket is too few to fit
    the model and yields an empty result.
    """
    site_lookup = hosts.dropna(subset="site").select(
        F.col("host_ip").alias("dst_ip"), "site"
    )
    inbound_packets = lookup_join(
        bucket_usable_packets(packets, width_seconds), site_lookup, ["dst_ip"]
    )
    entropies = materialize(
        entropy_by_field(inbound_packets, ["bucket_start", "site"], ENDPOINT_FIELDS)
    )
    matrix = TallMatrix.from_cells(
        entropies, ["bucket_start"], ["site", "field_name"], "entropy"
    )
    try:
        residuals = pca_residuals(matrix, "bucket_start", DEFAULT_NUM_COMPONENTS)
    except TooFewBucketsError:
        residuals = entropies.limit(0).withColumnRenamed("entropy", "residual")

    sort_key = F.struct((-comparable(F.col("energy"))).alias("rank"), "site", "energy")
    return (
        residuals.groupBy("bucket_start", "site")
        .agg(F.sum(F.col("residual") * F.col("residual")).alias("energy"))
        .groupBy("bucket_start")
        .agg(F.sum("energy").alias("residual_energy"), F.min(sort_key).alias("top"))
        .withColumns(
            {"top_site": F.col("top.site"), "site_energy": F.col("top.energy")}
        )
        .drop("top")
    )


def decompose_source_entropy(
    packets: DataFrame, hosts: DataFrame, width_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Decompose hosts' source entropy into a low-rank ``normal_part`` and a sparse ``anomaly_part``.

    Returns one row per receiving host and non-empty bucket, with entropy 0 where the host received
    no packets.
    """
    entropies = materialize(
        compute_source_entropy_series(packets, hosts, width_seconds)
    )
    matrix = TallMatrix.from_cells(entropies, ["host_ip"], ["bucket_start"], "entropy")
    return low_rank_part(matrix).select(
        *HOST_BUCKET_KEYS,
        F.col("value").alias("entropy"),
        F.col("low_rank").alias("normal_part"),
        (F.col("value") - F.col("low_rank")).alias("anomaly_part"),
    )
