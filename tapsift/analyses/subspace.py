"""PCA subspace analyses: loadings, centred scores, residual anomalies, trimmed fits and drift.

The residual method follows Lakhina, Crovella and Diot, "Mining Anomalies Using Traffic Feature
Distributions" (SIGCOMM 2005). ``profile`` is read more than once, so materialize it first.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsift.functions.statistics import (
    sum_columns,
    comparable,
    dot,
    argmax_name,
    squared_norm,
)
from tapsift.functions.time import HOUR, floor_time, timestamp_ntz_literal
from tapsift.operators.ordering import OrderedRows, get_nth_row
from tapsift.operators.pca import (
    DEFAULT_NUM_COMPONENTS,
    PcaModel,
    fit_pca,
    fit_pca_by_group,
    project,
)
from tapsift.operators.profiles import MODEL_FEATURES
from tapsift.operators.ranking import rank_by_score

_VARIANCE_TOLERANCE = 1e-12


def describe_model(spark: SparkSession, model: PcaModel) -> DataFrame:
    """Return one row per component and feature, with the loading and the explained variance."""
    num_components = len(model.components)
    num_features = len(model.features)
    table = pa.table(
        {
            "component": np.arange(1, num_components + 1, dtype=np.int32).repeat(
                num_features
            ),
            "feature": model.features * num_components,
            "loading": np.ravel(model.components),
            "eigenvalue": np.repeat(model.eigenvalues[:num_components], num_features),
            "feature_mean": model.means * num_components,
        }
    )
    variance_ratio = _explained_variance_ratio(
        F.col("eigenvalue"), F.lit(sum(model.eigenvalues))
    )
    return spark.createDataFrame(table).select(
        *table.column_names[:-1], variance_ratio, "feature_mean"
    )


def compute_centred_scores(
    profile: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Rank buckets by their mean-centred PCA score, so that drops in entropy also score highly.

    ``t_squared`` is Hotelling's statistic: the sum of the squared coordinates, each divided by its
    component's variance.
    """
    model = fit_pca(profile, features)
    t_squared = F.lit(None).cast("double")
    if model.eigenvalues[DEFAULT_NUM_COMPONENTS - 1] >= _VARIANCE_TOLERANCE:
        coords_with_variance = zip(model.coordinates(centred=True), model.eigenvalues)
        t_squared = sum_columns(
            coord * coord / variance for coord, variance in coords_with_variance
        )
    scored = project(profile, model, centred=True)
    return rank_by_score(
        scored.select("bucket_start", "score", t_squared.alias("t_squared"))
    )


def detect_residual_anomalies(
    profile: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    quantile: float = 0.995,
) -> DataFrame:
    """Find buckets whose residual energy exceeds the exact ``quantile``.

    ``top_feature`` is the feature with the largest absolute residual.
    """
    model = fit_pca(profile, features)
    abs_residuals = {
        name: F.abs(residual) for name, residual in model.residuals().items()
    }
    energies = profile.withColumn("residual_energy", model.residual_energy())
    quantile_rank = ceil_fraction(model.buckets, quantile)
    quantile_row = get_nth_row(
        energies, ["residual_energy", "bucket_start"], quantile_rank, model.buckets
    )
    threshold = F.lit(quantile_row.residual_energy)
    return energies.filter(
        comparable(F.col("residual_energy")) > comparable(threshold)
    ).select(
        "bucket_start",
        "residual_energy",
        threshold.alias("threshold"),
        argmax_name(abs_residuals).alias("top_feature"),
    )


def fit_trimmed_pca(
    profile: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    inlier_fraction: float = 0.95,
    fits: int = 10,
) -> DataFrame:
    """Iteratively refit PCA on the lowest-residual buckets, so that attacks don't bias the baseline.

    Each iteration rescores all buckets and breaks ties in favour of earlier ones. The inlier set
    is a predicate built from the model and a cutoff, so no rows are rewritten and the query plan
    does not grow.
    """
    if fits < 1:
        raise ValueError("at least one fit is needed")
    num_buckets = profile.count()
    is_inlier = F.lit(True)
    for _ in range(fits):
        energy = fit_pca(profile.filter(is_inlier), features).residual_energy()
        energy_key = comparable(energy)
        scored = profile.withColumn("level", energy_key)
        cutoff_row = get_nth_row(
            scored,
            ["level", "bucket_start"],
            ceil_fraction(num_buckets, inlier_fraction),
            num_buckets,
        )
        cutoff = F.struct(
            F.lit(cutoff_row.level), timestamp_ntz_literal(cutoff_row.bucket_start)
        )
        is_inlier = F.struct(energy_key, "bucket_start") <= cutoff
    return profile.select(
        "bucket_start", energy.alias("residual_energy"), is_inlier.alias("kept")
    )


def compute_hourly_drift(
    profile: DataFrame, features: Sequence[str] = MODEL_FEATURES, min_buckets: int = 5
) -> DataFrame:
    """Fit PCA per hour and compare each subspace with that of the previous fitted hour.

    ``overlap`` is the mean squared cosine of the principal angles: 1 if the subspaces coincide.
    """
    hourly = profile.withColumn("hour_start", floor_time(F.col("bucket_start"), HOUR))
    models = fit_pca_by_group(hourly, ["hour_start"], features).filter(
        F.col("buckets") >= min_buckets
    )
    with_previous = (
        OrderedRows.of(models, ["hour_start"])
        .previous("before", F.col("components"))
        .rows()
    )

    def get_components(col_name: str) -> list[list]:
        feature_indices = range(len(features))
        return [
            [F.col(col_name)[component][i] for i in feature_indices]
            for component in range(DEFAULT_NUM_COMPONENTS)
        ]

    cosines = (
        dot(current, previous)
        for current in get_components("components")
        for previous in get_components("before")
    )
    variances = [F.col("eigenvalues")[i] for i in range(len(features))]
    return with_previous.select(
        "hour_start",
        "buckets",
        _explained_variance_ratio(
            sum_columns(variances[:DEFAULT_NUM_COMPONENTS]), sum_columns(variances)
        ),
        (squared_norm(cosines) / DEFAULT_NUM_COMPONENTS).alias("overlap"),
    )


def ceil_fraction(count: int, fraction: float) -> int:
    """Return ``ceil(fraction * count)`` using the exact decimal value, avoiding float error."""
    return math.ceil(Fraction(str(fraction)) * count)


def _explained_variance_ratio(variance: Column, total: Column) -> Column:
    """Return ``variance / total``, or null if the total is rounding noise from constant entropies."""
    return F.when(total >= _VARIANCE_TOLERANCE, variance / total).alias(
        "explained_share"
    )
