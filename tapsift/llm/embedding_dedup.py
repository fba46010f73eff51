"""Near-duplicate embedding detection using a spherical-cap filter join and exact verification.

Three optimizations avoid quadratic cost on large duplicate clusters. Identical vectors are
deduplicated and weighted by their row count. Vectors within half the threshold angle of a pivot
form a ball, whose members are all linked by the triangle inequality and only need to be counted.
The remaining vectors that share a filter are compared in tiles, which emit one row per vector
rather than one per pair. Large clusters also skew the vector, filter, pivot, ball and component
keys, so joins on these keys are salted.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapsift.llm.arrays import ragged_range
from tapsift.llm.cap_filters import SphericalCapFilters, l2_normalize
from tapsift.llm.columns import let
from tapsift.operators.components import connected_components
from tapsift.operators.joins import lookup_join
from tapsift.workspace import materialize

# Approximate number of vectors per tile. Vectors sharing a filter are compared by tile pair.
TILE = 256

_DECODED_AT_ONCE = 1024
_ROUNDING_MARGIN = 1e-9


def cluster_similar_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    within: Column | str = "label",
    recall: float = 0.995,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if they have the same ``within`` value and the cosine similarity of their
    ``embedding``, in double precision, is at least ``min_cosine``. A pair at the threshold is found
    with probability ``recall``, more similar pairs with higher probability, and pairs below it are
    never linked. ``component_id`` is the minimum id in the row's connected component, and ``kept``
    is true if that is the row's own id.

    A row has no links if its id or ``within`` value is null, or if its vector is null, empty, all
    zeros, or contains a null or non-finite value. Rows with a null id are kept. Vectors of
    different dimensions are not compared. Duplicate rows count as separate vectors that link to
    each other. Other columns are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "min_cosine must be above 0 and at most 1, and recall between 0 and 1"
        )
    input_rows = vectors.select(
        F.col("vec_id").cast("long"),
        (F.col(within) if isinstance(within, str) else within).alias("scope"),
        F.when(
            F.col("vec_id").isNotNull() & _is_valid_embedding(), F.col("embedding")
        ).alias("vector"),
    )
    unique_vectors = materialize(
        input_rows.filter(F.col("scope").isNotNull() & F.col("vector").isNotNull())
        .groupBy("scope", "vector")
        .agg(F.min("vec_id").alias("lowest"), F.count("*").alias("weight"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    scope_counts = unique_vectors.groupBy(
        "scope", F.size("vector").alias("dimension")
    ).count()
    max_dimension, max_scope_size = scope_counts.agg(
        F.max("dimension"), F.max("count")
    ).first()
    filters = SphericalCapFilters.design(
        max_dimension or 1, max_scope_size or 0, min_cosine, recall, seed
    )

    members = materialize(
        _assign_balls(
            _find_shared_buckets(unique_vectors, filters), unique_vectors, min_cosine
        )
    )
    edges = materialize(
        _build_intra_ball_edges(members).unionByName(
            _build_inter_ball_edges(members, min_cosine)
        )
    )
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = materialize(
        connected_components(edges, "node", "neighbour")
        .join(unique_vectors.select("node", "lowest"), "node")
        .join(link_counts, "node", "left")
    )
    component_ids = materialize(
        linked_nodes.groupBy("component").agg(F.min("lowest").alias("component_id"))
    )
    labelled_nodes = lookup_join(linked_nodes, component_ids, ["component"]).select(
        "node", "links", "component_id"
    )
    labelled_vectors = unique_vectors.join(labelled_nodes, "node", "left")

    component_id = F.coalesce("component_id", "lowest", "vec_id")
    n_links = F.coalesce(F.col("weight") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
    return lookup_join(
        input_rows, labelled_vectors, ["scope", "vector"], "left"
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & F.exists("embedding", lambda x: x != 0)


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _normalized_embedding() -> Column:
    """L2-normalize the vector, first scaling by its maximum absolute value to avoid overflow."""

    def divide_elements(values: Column, divisor: Column) -> Column:
        return let(
            divisor,
            lambda bound_divisor: F.transform(values, lambda x: x / bound_divisor),
        )

    vector = F.col("vector").cast("array<double>")
    scaled = divide_elements(
        vector, F.greatest(F.array_max(vector), -F.array_min(vector))
    )
    return let(scaled, lambda v: divide_elements(v, F.sqrt(_dot(v, v))))


def _find_shared_buckets(
    unique_vectors: DataFrame, filters: SphericalCapFilters
) -> DataFrame:
    """Return each vector's non-singleton ``buckets`` and a ``pivot`` from the largest of them."""
    broadcast_codes = unique_vectors.sparkSession.sparkContext.broadcast(filters.codes)
    threshold = filters.threshold

    @F.arrow_udf("array<long>")
    def find_matching_filters(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = SphericalCapFilters(broadcast_codes.value, threshold)
        for batch in batches:
            for start in range(0, len(batch), _DECODED_AT_ONCE):
                chunk = batch[start : start + _DECODED_AT_ONCE]
                lengths = chunk.value_lengths().to_numpy()
                padded = np.zeros((len(chunk), lengths.max()))
                padded[ragged_range(lengths)] = chunk.flatten().to_numpy()
                row_indices, filter_ids = decoder.decode(l2_normalize(padded))
                offsets = row_indices.searchsorted(np.arange(len(chunk) + 1)).astype(
                    np.int32
                )
                yield pa.ListArray.from_arrays(offsets, filter_ids)

    postings = materialize(
        unique_vectors.withColumn(
            "filters", find_matching_filters.asNondeterministic()("vector")
        )
        .select(
            "node",
            "scope",
            F.size("vector").alias("n"),
            F.explode("filters").alias("filter"),
        )
        .select("node", F.xxhash64("scope", "n", "filter").alias("bucket"))
    )
    buckets = materialize(
        postings.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.min_by("node", F.xxhash64("node")).alias("pivot"),
        )
        .filter(F.col("size") > 1)
    )
    return materialize(
        lookup_join(postings, buckets, ["bucket"])
        .groupBy("node")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.max_by("pivot", F.struct("size", "bucket")).alias("pivot"),
        )
    )


def _assign_balls(
    node_buckets: DataFrame, unique_vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Add ``ball``: the pivot if within half the threshold angle, else a unique negative id."""
    normalized = node_buckets.join(
        unique_vectors.select("node", "weight", _normalized_embedding().alias("unit")),
        "node",
    )
    with_pivots = lookup_join(
        normalized,
        unique_vectors.select(F.col("node").alias("pivot"), "vector"),
        ["pivot"],
    )
    is_near_pivot = (
        _dot(F.col("unit"), _normalized_embedding())
        >= math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN
    )
    ball = F.when(is_near_pivot, F.col("pivot")).otherwise(-1 - F.col("node"))
    return with_pivots.select("node", "weight", "unit", "buckets", ball.alias("ball"))


def _build_intra_ball_edges(members: DataFrame) -> DataFrame:
    ball_members = members.filter(F.col("ball") >= 0)
    ball_weights = materialize(
        ball_members.groupBy("ball").agg(F.sum("weight").alias("total"))
    )
    n_links = (F.col("total") - F.col("weight")).alias("links")
    with_totals = lookup_join(ball_members, ball_weights, ["ball"])
    return with_totals.select("node", F.col("ball").alias("neighbour"), n_links)


def _build_tile_pairs(members: DataFrame) -> DataFrame:
    """Return one row per pair of tiles to compare in a bucket, with the members of both tiles.

    In a large bucket, the last tiles are reserved for the largest ball and are not paired with
    each other.
    """
    postings = members.withColumn("bucket", F.explode("buckets"))
    is_large_bucket = F.col("size") > TILE
    n_reserved_members = F.when(is_large_bucket, F.col("most")).otherwise(0)
    tile_layouts = materialize(
        postings.groupBy("bucket", "ball")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max("count").alias("most"),
            F.max_by("ball", "count").alias("largest"),
        )
        .filter(F.col("size") > F.col("most"))
        .select(
            "bucket",
            F.when(is_large_bucket, F.col("largest")).alias("largest"),
            F.ceil((F.col("size") - n_reserved_members) / TILE).alias("mixed"),
            F.ceil(n_reserved_members / TILE).alias("pure"),
        )
    )
    n_mixed = F.col("mixed")
    n_reserved = F.col("pure")
    node_hash = F.xxhash64("node")
    in_largest_ball = F.col("ball") == F.col("largest")
    tile = F.when(in_largest_ball, n_mixed + F.pmod(node_hash, n_reserved)).otherwise(
        F.pmod(node_hash, n_mixed)
    )
    n_partner_tiles = F.when(in_largest_ball, n_mixed).otherwise(n_mixed + n_reserved)
    member = F.struct("node", "weight", "ball", "tile", "unit", "buckets")
    return (
        lookup_join(postings, tile_layouts, ["bucket"])
        .withColumn("tile", tile)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partner_tiles - 1)))
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
        .groupBy("bucket", "low", "high")
        .agg(F.collect_list(member).alias("members"))
        .select("bucket", (F.col("low") == F.col("high")).alias("is_single"), "members")
    )


def _build_inter_ball_edges(members: DataFrame, min_cosine: float) -> DataFrame:
    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = np.concatenate(
                [np.empty((3, 0), np.int64), *_compare_tile_pairs(batch, min_cosine)], 1
            )
            yield pa.record_batch(list(edges), ["node", "neighbour", "links"])

    return _build_tile_pairs(members).mapInArrow(
        compare_batches, "node long, neighbour long, links long"
    )


def _compare_tile_pairs(
    tile_pairs: pa.RecordBatch, min_cosine: float
) -> Iterator[np.ndarray]:
    """Yield each tile pair's linked nodes, their local component roots and their link counts."""
    members = tile_pairs["members"].flatten()
    nodes, weights, balls, tiles = (
        members.field(name).to_numpy() for name in ("node", "weight", "ball", "tile")
    )
    all_unit_vectors = members.field("unit")
    all_buckets = members.field("buckets")
    bounds = pairwise(
        np.cumsum([0, *tile_pairs["members"].value_lengths().to_pylist()])
    )
    for bucket, is_single_tile, (start, end) in zip(
        tile_pairs["bucket"], tile_pairs["is_single"], bounds
    ):
        span = slice(start, end)
        unit_vectors = (
            all_unit_vectors[span].flatten().to_numpy().reshape(end - start, -1)
        )
        adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
            balls[span, None] < balls[span]
        )
        if not is_single_tile.as_py():
            adjacency &= tiles[span, None] != tiles[span]
        if not adjacency.any():
            continue
        adjacency = (adjacency | adjacency.T) & ~_shares_earlier_bucket(
            all_buckets[span], bucket.as_py()
        )
        edges = np.stack(
            (
                nodes[span],
                nodes[span][_find_component_roots(adjacency)],
                adjacency @ weights[span],
            )
        )
        yield edges[:, edges[2] > 0]


def _shares_earlier_bucket(buckets: pa.Array, current_bucket: int) -> np.ndarray:
    """Return a mask of the pairs that share a bucket with a lower id and are counted there."""
    bucket_ids = buckets.flatten().to_numpy()
    row_indices = ragged_range(buckets.value_lengths().to_numpy())[0]
    earlier_buckets, column_indices = np.unique(
        bucket_ids[bucket_ids < current_bucket], return_inverse=True
    )
    membership = np.zeros((len(buckets), len(earlier_buckets)), np.float32)
    membership[row_indices[bucket_ids < current_bucket], column_indices] = 1
    return membership @ membership.T > 0


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum index in each node's connected component, given an adjacency matrix."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    while True:
        new_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (new_roots == roots).all():
            return roots
        roots = new_roots[new_roots]
