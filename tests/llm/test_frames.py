"""Tests for the shared join, window and word array helpers."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapsift.llm.arrays import Words, iter_chunk_slices
from tapsift.llm.frames import (
    among,
    join_annotations,
    total_before,
    add_group_leader,
    exclude_documents,
)
from tests.llm.support import words_of
from tests.support import assert_rows_equal, make_df

texts_strategy = st.lists(
    st.none() | st.text("ab \n\t\x00\x1f\x85é", max_size=40), max_size=8
)


@given(texts_strategy)
@settings(deadline=None)
def test_words_match_reference_split_and_hash_consistently(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [words.buffer[a:b].decode() for a, b in zip(words.starts, words.ends)]
    assert [actual[start:end] for start, end in words.by_text()] == list(
        map(words_of, texts)
    )
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


@given(texts_strategy, st.integers(1, 300))
@settings(deadline=None)
def test_chunk_slices_cover_each_text_once(texts, chunk_size):
    chunks = iter_chunk_slices(pa.array(texts, pa.string()), chunk_size)
    assert [text for chunk in chunks for text in texts[chunk]] == texts


def test_distinguishes_ids_that_collide_in_bitmap_prefilter(spark):
    ids = [None, -5, 7, 7, 7 + 67_108_859, 2**62]
    docs = make_df(spark, zip(ids), "doc_id long")
    annotations_df = make_df(
        spark, [(7, "a"), (-5, "b"), (None, "c")], "doc_id long, note string"
    )
    assert_rows_equal(among(docs, annotations_df), [(-5,), (7,), (7,)])
    assert_rows_equal(among(docs, docs.filter("doc_id > 7")), zip(ids[-2:]))
    assert_rows_equal(exclude_documents(docs, annotations_df), zip([None, *ids[-2:]]))
    assert_rows_equal(exclude_documents(docs, docs.filter("doc_id > 7")), zip(ids[:-2]))
    assert_rows_equal(
        join_annotations(docs, annotations_df),
        zip(ids, [None, "b", "a", "a", None, None]),
    )


def test_skewed_key_spans_partitions_with_single_leader(spark, large_scale_plans):
    key = (
        F.when(F.col("id") < 900, -1).when(F.col("id") < 902, -2).otherwise(F.col("id"))
    )
    df = spark.range(1_000).withColumn("key", key)
    result_df = add_group_leader(df, "key", F.col("id"), sample=df)
    assert_rows_equal(
        result_df.groupBy("key", "leader").count(), [(-1, 0, 900), (-2, 900, 2)]
    )
    assert (
        result_df.filter("key = -1").select(F.spark_partition_id()).distinct().count()
        > 2
    )


def test_running_totals_span_partitions_and_keep_null_group(spark, large_scale_plans):
    df = spark.range(200).select(F.when(F.col("id") >= 150, "late").alias("kind"), "id")
    result_df = total_before(df, ["kind"], ["id"], F.col("id"), "before").select(
        "id", "before"
    )
    assert_rows_equal(
        result_df, [(n, sum(range(150 * (n >= 150), n))) for n in range(200)]
    )
