"""Tests for source mixing: per-source targets, epochs and weighted sampling."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tapsift.llm.mixing import (
    assign_round_robin_weights,
    plan_mix,
    explode_copies,
    vocabulary_richness,
)
from tests.llm.support import collect_and_check_passthrough, documents
from tests.support import assert_rows_equal, make_df


def weights(spark, *rows):
    return make_df(spark, rows, "source string, weight double")


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "～", "😀", None]
    docs = documents(spark, [(1, "x", source) for source in reversed(sources * 2)])
    assert_rows_equal(
        assign_round_robin_weights(docs, (1, 2, 3, 4)),
        zip(sources, [1.0, 2.0, 3.0, 4.0, 1.0, 2.0]),
    )


def test_redistributes_excess_budget_and_fills_epochs_before_sampling(
    spark, large_scale_plans
):
    # Of the 10,000-word budget, "tiny" is capped at 300. "small" then hits its cap too,
    # leaving 7,000 words to split between two sources of weight 1.
    counts = {"tiny": 10, "small": 90, None: 200, "large": 600, "unweighted": 100}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, "word " * 10, source) for n, source in enumerate(sources)]
    docs = documents(spark, [*rows, (None, None, "blank"), (None, "", "blank")])
    weights_df = weights(
        spark, ("tiny", 6), ("small", 1), (None, 1), ("large", 1), ("blank", 1)
    )
    mix_df = plan_mix(docs, weights_df, quality=vocabulary_richness("text"))
    rows = collect_and_check_passthrough(mix_df)
    assert Counter((row.source, row.target, row.copies) for row in rows) == {
        ("tiny", 300, 3): 10,
        ("small", 2_700, 3): 90,
        (None, 3_500, 2): 150,
        (None, 3_500, 1): 50,
        ("large", 3_500, 1): 350,
        ("large", 3_500, 0): 250,
        ("unweighted", 0, 0): 100,
        ("blank", 0, 0): 2,
    }
    exploded_df = explode_copies(
        plan_mix(docs.repartition(3), weights_df, quality=vocabulary_richness("text"))
    )
    expected = [(row.doc_id, epoch) for row in rows for epoch in range(row.copies)]
    assert_rows_equal(exploded_df.select("doc_id", "epoch"), expected)


def test_sampling_probability_is_weighted_by_quality(spark):
    docs = spark.range(9_000).selectExpr(
        "id AS doc_id", "'x' AS text", "'web' AS source"
    )
    quality = F.lit([1.0, 3.0, None])[F.col("doc_id") % 3]
    mix_df = plan_mix(
        docs, weights(spark, ("web", 1)), quality=quality, budget_share=11 / 24
    )
    sampling_rates = dict(mix_df.groupBy(F.col("doc_id") % 3).avg("copies").collect())
    # A cutoff that selects 1/2 of the rate-1 exponential keys selects 7/8 of the rate-3 keys.
    assert sampling_rates == pytest.approx({0: 1 / 2, 1: 7 / 8, 2: 0}, abs=0.02)


def test_meets_target_with_oversized_document_and_duplicate_rows(spark):
    rng = random.Random(0)
    rows = [(n, "w " * rng.randint(1, 60)) for n in range(300)]
    docs = documents(spark, [*rows, *rows[:50], (300, "w " * 100_000)])
    mix_rows = plan_mix(docs, weights(spark, ("web", 1)), budget_share=0.001).collect()
    assert abs(sum(row.size * row.copies for row in mix_rows) - mix_rows[0].target) <= 1
    assert len({(row.doc_id, row.copies) for row in mix_rows}) == 301


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        explode_copies(plan_mix(docs, assign_round_robin_weights(docs, [1]))).collect()
        == []
    )
