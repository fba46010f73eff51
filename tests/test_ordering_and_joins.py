"""Tests for operators that mitigate skew by distributing large groups and hot keys across tasks."""

import random
from itertools import groupby

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapsift.operators.buckets import (
    closed_buckets,
    assign_run_buckets,
    assign_time_buckets,
)
from tapsift.operators.joins import lookup_join
from tapsift.operators.ordering import (
    OrderedRows,
    get_nth_row,
    add_global_row_number,
    top_k_per_group,
)
from tests.support import assert_rows_equal, at, make_df

pytestmark = pytest.mark.usefixtures("large_scale_plans")


@pytest.mark.parametrize("by", [[], ["g"]])
def test_ordered_rows_computes_window_functions_across_partitions(spark, by):
    rng = random.Random(1)
    groups = ["hot"] * 8 + ["a", "z", None]
    rows = [(rng.choice(groups), i, rng.choice([None, -4, 1, i])) for i in range(200)]
    value_col = F.col("v")
    actual_df = (
        OrderedRows.of(
            make_df(spark, rows, "g string, i int, v int"), [F.desc("i")], by
        )
        .row_number("place")
        .total_before("total", value_col)
        .max_before("peak", value_col)
        .previous("before", value_col)
        .rows()
    )
    expected = []
    for group, index, value in rows:
        preceding_values = [
            v for g, i, v in rows if i > index and (not by or g == group)
        ]
        non_null_values = [v for v in preceding_values if v is not None]
        lag_value = preceding_values[0] if preceding_values else None
        window_results = (
            len(preceding_values) + 1,
            sum(non_null_values),
            max(non_null_values, default=None),
            lag_value,
        )
        expected.append((group, index, value, *window_results))
    assert_rows_equal(actual_df, expected)


def test_global_row_number_handles_empty_input(spark):
    assert add_global_row_number(spark.range(0), ["id"]).collect() == []


@pytest.mark.parametrize("place", [1, 40, 10_000, 19_990, 20_000])
def test_get_nth_row_handles_boundary_and_middle_positions(spark, place):
    df = spark.range(20_000).withColumn("tied", F.col("id") % 3)
    expected = sorted((row_id % 3, row_id) for row_id in range(20_000))[place - 1]
    assert tuple(get_nth_row(df, ["tied", "id"], place, 20_000)) == expected


def test_get_nth_row_rejects_out_of_range_position(spark):
    with pytest.raises(ValueError, match="no place 4"):
        get_nth_row(spark.range(3), ["id"], 4, 3)


def test_top_k_supports_global_and_per_group_ranking(spark):
    df = spark.range(0, 7, numPartitions=4).withColumn("odd", F.col("id") == 3)
    order_by = [F.desc("id")]
    assert_rows_equal(top_k_per_group(df, order_by, 2).drop("odd"), [(6, 1), (5, 2)])
    assert_rows_equal(
        top_k_per_group(df, order_by, 2, by=["odd"]).drop("odd"),
        [(6, 1), (5, 2), (3, 1)],
    )


log_steps_strategy = st.tuples(
    st.sampled_from("fg"), st.integers(1, 9), st.sampled_from("AAB")
)


@examples(
    max_examples=8, deadline=None, derandomize=True, suppress_health_check=HealthCheck
)
@given(st.lists(log_steps_strategy, max_size=40))
@pytest.mark.parametrize("per_file", [False, True])
def test_run_buckets_match_sequential_reference(spark, per_file, steps):
    position, rows = -20, []
    for file, gap, label in steps:
        position += gap
        rows.append((file, position, label))
    expected = []
    for _, group_rows in groupby(sorted(rows), key=lambda row: per_file and row[0]):
        for bucket, (_, run) in enumerate(
            groupby(group_rows, key=lambda row: row[2]), start=1
        ):
            expected += [(*row, bucket) for row in run]

    lines_df = make_df(spark, rows, "file string, position long, label string")
    order_by, partition_by = (
        (["position"], ["file"]) if per_file else (["file", "position"], [])
    )
    assert_rows_equal(
        assign_run_buckets(
            lines_df, "label", order_by, partition_by, block_positions=8
        ),
        expected,
    )


def test_run_bucket_can_span_all_blocks(spark):
    lines_df = spark.range(500).withColumn(
        "label", F.when(F.col("id") < 499, "A").otherwise("")
    )
    counts_df = (
        assign_run_buckets(lines_df, "label", ["id"], block_positions=7)
        .groupBy("bucket")
        .count()
    )
    assert_rows_equal(counts_df, [(1, 499), (2, 1)])


def test_time_buckets_are_start_inclusive_and_drop_null_timestamps(spark):
    times_df = make_df(
        spark, [(at(0),), (at(59.999999),), (at(60),), (None,)], "t timestamp_ntz"
    )
    bucket_starts_df = assign_time_buckets(times_df, 60, time="t").select(
        "bucket_start"
    )
    assert_rows_equal(bucket_starts_df, [(at(0),), (at(0),), (at(60),)])


def test_closed_buckets_excludes_only_latest_bucket(spark):
    df = make_df(
        spark,
        [("a", 1), ("a", 2), ("a", 2), ("b", 1), ("c", 3)],
        "g string, bucket int",
    )
    assert_rows_equal(
        closed_buckets(df, "bucket"), [("a", 1), ("a", 2), ("a", 2), ("b", 1)]
    )
    assert_rows_equal(closed_buckets(df, "bucket", by=["g"]), [("a", 1)])


@pytest.fixture
def skewed(spark):
    join_key = F.when(F.col("id") % 2 == 0, 7).when(
        F.col("id") % 5 != 0, F.col("id") % 900
    )
    facts_df = spark.range(0, 8_000, numPartitions=10).select(join_key.alias("key"))
    lookup_rows = [(7, "hot"), (7, "twice"), (1, "cold"), (None, "x")]
    return facts_df, make_df(spark, lookup_rows, "key int, v string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    facts_df, lookup_df = skewed
    assert_rows_equal(
        lookup_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how).collect(),
    )


def test_salted_join_distributes_identical_rows_across_partitions(skewed):
    joined_df = lookup_join(*skewed, ["key"]).withColumn("task", F.spark_partition_id())
    assert joined_df.filter("v = 'hot'").select("task").distinct().count() >= 3


def test_salted_join_distributes_hot_key_from_single_file_split(
    spark, skewed, tmp_path
):
    facts_df, lookup_df = skewed
    facts_df.withColumn("_lane", F.lit("mine")).coalesce(1).write.parquet(
        str(tmp_path / "facts")
    )
    single_split_df = spark.read.parquet(str(tmp_path / "facts"))
    joined_df = lookup_join(single_split_df, lookup_df, ["key"])
    assert_rows_equal(joined_df, single_split_df.join(lookup_df, "key").collect())
    partition_ids_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter("v = 'hot'")
        .select("task")
    )
    assert partition_ids_df.distinct().count() >= 3


def test_lookup_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        lookup_join(*skewed, ["key"], "full")


def test_salted_join_supports_non_nullable_nested_keys(spark, large_scale_plans):
    join_keys = {"wrapped": F.struct("id"), "listed": F.array("id")}
    lookup_df = spark.range(2).withColumns(join_keys).withColumnRenamed("id", "found")
    joined_df = lookup_join(
        spark.range(3).withColumns(join_keys), lookup_df, list(join_keys), "left"
    )
    assert_rows_equal(joined_df.select("id", "found"), [(0, 0), (1, 1), (2, None)])
