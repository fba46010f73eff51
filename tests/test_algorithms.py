"""Tests of the graph, nearest-neighbour, matrix and sketch operators against brute-force results."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tapsift.operators.components import connected_components
from tapsift.operators.histograms import entropy
from tapsift.operators.kernels import compute_principal_axes, find_segment_starts
from tapsift.operators.neighbours import find_nearest_neighbours
from tapsift.operators.sketches import (
    NUM_CELLS,
    entropy_sketch,
    estimate_entropy,
    merge_entropy_sketches,
)
from tests.brute_force import reference_connected_components
from tests.support import assert_rows_equal, entropy_of, make_df


def collect_matrix(entries_df, column, shape):
    return np.reshape(
        [row[column] for row in entries_df.orderBy("i", "j").collect()], shape
    )


def test_grouped_entropy_matches_reference(spark):
    groups = {"a": [1, 1, 2, None], None: [None, None], "": [3, 4, 5]}
    df = make_df(
        spark,
        [(g, x) for g, values in groups.items() for x in values],
        "g string, x int",
    )
    expected = [
        (g, len(xs), len(set(xs)), float(entropy_of(xs))) for g, xs in groups.items()
    ]
    assert_rows_equal(entropy(df, ["g"], "x"), expected)


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((2_000, leaf) for leaf in range(1_000, 1_200))]
    edges += [(5_000, 5_000), (5_001, 5_002), (5_002, 5_001)]
    components_df = connected_components(
        make_df(spark, edges, "a int, b int"), "a", "b"
    )
    assert_rows_equal(components_df, reference_connected_components(edges).items())


def test_connected_components_handles_empty_graph(spark):
    assert (
        connected_components(make_df(spark, [], "a int, b int"), "a", "b").collect()
        == []
    )


@pytest.mark.parametrize("size", [2, 5])
def test_nearest_neighbours_handles_clusters_duplicates_and_outliers(spark, size):
    rng = np.random.default_rng(size)
    points = np.vstack(
        [
            rng.uniform(-3, 3, (250, size)),
            1 + rng.normal(0, 1e-3, (100, size)),
            np.zeros((150, size)),
            rng.uniform(-200, 200, (4, size)),
        ]
    )
    feature_cols = [f"x{axis}" for axis in range(size)]
    schema = ", ".join(["key int", *(f"{name} double" for name in feature_cols)])
    points_df = make_df(
        spark, [(key, *point) for key, point in enumerate(points)], schema
    )
    rows = (
        find_nearest_neighbours(points_df, "key", feature_cols, 3)
        .orderBy("key", "place")
        .collect()
    )

    distance_matrix = np.linalg.norm(points[:, None] - points, axis=2) + np.diag(
        [np.inf] * len(points)
    )
    distances = [row.distance for row in rows]
    assert distances == pytest.approx(np.sort(distance_matrix)[:, :3].ravel(), abs=1e-9)
    assert distances == pytest.approx(
        [distance_matrix[row.key, row.neighbour] for row in rows], abs=1e-9
    )
    assert len({(row.key, row.neighbour) for row in rows}) == len(rows)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_nearest_neighbours_returns_all_pairs_with_at_most_k_points(spark, count):
    points_df = make_df(
        spark, [(key, float(key**2)) for key in range(count)], "key int, x double"
    )
    assert find_nearest_neighbours(points_df, "key", ["x"], 3).count() == count * (
        count - 1
    )


def test_first_loading_is_positive_when_magnitudes_tie():
    _, axes = compute_principal_axes(np.array([[2.0, -1.0], [-1.0, 2.0]]))
    assert axes * math.sqrt(2) == pytest.approx(np.array([[1, -1], [1, 1]]))


@pytest.mark.parametrize(
    ("values", "starts"),
    [
        ([5], [0]),
        ([0, 0, 9], [0]),
        ([0, 0, 9, 9], [0, 2]),
        ([0, 0, 0, 0, 1, 1, 1, 1], [0]),
    ],
)
def test_segmentation_requires_min_length_and_gain_above_threshold(values, starts):
    assert find_segment_starts(np.array(values, dtype=float), 2, 2).tolist() == starts


@pytest.fixture(scope="module")
def floods(spark):
    """Generate distributions with far more values than a sketch has cells."""
    row_id = F.col("id")
    distributions = {
        "all different": row_id,
        "one dominant": F.when(row_id % 3 > 0, row_id),
        "fifty heavy": F.when(row_id % 2 == 0, -(row_id % 100)).otherwise(row_id),
        "many middling": F.when(row_id % 2 == 0, -(row_id % 6_000)).otherwise(row_id),
        "power law": F.floor(F.exp(row_id / 25_000)),
        "constant": F.lit(1).cast("long"),
    }
    return (
        spark.range(300_000)
        .withColumns(distributions)
        .unpivot("id", list(distributions), "shape", "value")
    )


def test_entropy_sketch_size_and_error_are_bounded_at_high_cardinality(floods):
    sketches_df = entropy_sketch(floods, ["shape"], "value")
    assert (
        sketches_df.groupBy("shape").count().agg(F.max("count")).first()[0] == NUM_CELLS
    )
    expected = entropy(floods, ["shape"], "value").drop("distinct_values").collect()
    assert_rows_equal(
        estimate_entropy(sketches_df, ["shape"]), expected, tolerance=0.08
    )


def test_entropy_sketch_resolves_hash_collision_between_two_frequent_values(spark):
    grouped_by_cell = entropy_sketch(spark.range(300), ["id"], "id").groupBy("cell")
    collisions_df = grouped_by_cell.agg(F.collect_list("id").alias("ids")).filter(
        F.size("ids") == 2
    )
    values_df = collisions_df.select(
        "cell", F.explode(F.concat("ids", F.slice("ids", 1, 1))).alias("id")
    )
    estimates_df = estimate_entropy(
        entropy_sketch(values_df.toDF("pair", "id"), ["pair"], "id"), ["pair"]
    )
    assert collisions_df.count() > 5
    assert_rows_equal(
        estimates_df.drop("pair"), [(3, entropy_of("aab"))] * collisions_df.count()
    )


def test_merged_sketches_match_sketch_of_full_dataset(floods):
    partial_sketches_df = entropy_sketch(
        floods.withColumn("part", F.col("id") % 7), ["shape", "part"], "value"
    )
    actual_df = estimate_entropy(
        merge_entropy_sketches(partial_sketches_df, ["shape"]), ["shape"]
    )
    expected_df = estimate_entropy(
        entropy_sketch(floods, ["shape"], "value"), ["shape"]
    )
    assert_rows_equal(actual_df, expected_df.collect())
