"""Tests for the named corpus queries on the sample tables."""

import hashlib
import struct
import zlib

import pytest
import tiktoken
from pyspark.sql import functions as F

from tapsift.llm import queries, queries_sql
from tapsift.llm.__main__ import main
from tapsift.llm.bpe import Vocabulary
from tapsift.llm.settings import VOCABULARY_FILE
from tapsift.llm.tables import read_documents, read_labels
from tests.support import assert_matches_sql, assert_rows_equal, connect_duckdb


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_rules, queries_sql.TEXT_COUNTS),
        (queries.jaccard_join, queries_sql.JACCARD_JOIN),
        (queries.line_dedup, queries_sql.LINE_DEDUP),
    ],
    ids=["quality_rules", "jaccard_join", "line_dedup"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    result_df = query(spark, sample_dir).drop("kept", "log_ratio")
    assert_matches_sql(result_df, connect_duckdb(sample_dir), statement)


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.quality_scores, "quality", 2, 4),
        (queries.toxicity_scores, "toxic", 1, 3),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, fold, folds
):
    true_labels = dict(read_labels(spark, sample_dir).select("doc_id", label).collect())
    held_out_ids = [
        n for n in true_labels if zlib.crc32(str(n).encode()) % folds == fold
    ]
    flipped_label = F.when(
        F.col("doc_id").isin(held_out_ids), 1 - F.col(label)
    ).otherwise(F.col(label))
    labels_df = read_labels(spark, sample_dir).withColumn(label, flipped_label)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_documents(spark, sample_dir).write.parquet(str(tmp_path / "documents.parquet"))

    rows = [
        row
        for row in query(spark, str(tmp_path)).collect()
        if row.doc_id in true_labels
    ]
    assert {row.doc_id for row in rows if row.held_out} == set(held_out_ids)
    is_correct = [
        row.predicted == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) >= 0.95


def test_token_digests_match_tiktoken(spark, sample_dir):
    vocabulary = Vocabulary.read(VOCABULARY_FILE)
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    expected = []
    for row in read_documents(spark, sample_dir).collect():
        ids = encoding.encode_ordinary(row.text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), row.text.encode())
        expected.append(
            (row.doc_id, len(ids), *(hashlib.sha256(x).hexdigest() for x in payloads))
        )
    assert_rows_equal(queries.bpe_round_trip(spark, sample_dir), expected)


def test_source_mix_meets_each_target_within_tolerance(spark, sample_dir):
    mix = queries.source_mix(spark, sample_dir).toPandas()
    sources = mix.groupby("source").agg(
        target=("target", "first"), taken=("taken", "sum")
    )
    assert sources.target.sum() == pytest.approx(mix["size"].sum())
    assert list(sources.taken) == pytest.approx(list(sources.target), rel=0.03)
    assert (mix.taken <= 3 * mix["size"]).all()


def test_cli_writes_shard_placement_for_every_document(spark, sample_dir, tmp_path):
    main(["shard_placement", sample_dir, str(tmp_path / "placed")])
    placement_df = spark.read.parquet(str(tmp_path / "placed")).select(
        "doc_id", "text_sha256"
    )
    docs = read_documents(spark, sample_dir).collect()
    expected = [
        (doc.doc_id, hashlib.sha256(doc.text.encode()).hexdigest()) for doc in docs
    ]
    assert_rows_equal(placement_df, expected)
