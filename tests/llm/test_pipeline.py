"""Tests for the corpus pipeline stages, individually and end to end."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tapsift.llm.bpe import Vocabulary, decode
from tapsift.llm.settings import VOCABULARY_FILE
from tapsift.llm.tables import DOCUMENT_COLUMNS, read_documents, read_labels
from tapsift.workspace import materialize
from tests.llm.support import documents
from tests.support import assert_rows_equal


def test_each_stage_processes_full_output_of_previous_stage(
    spark, sample_dir, monkeypatch
):
    stage_outputs = []

    def materialize_spy(docs):
        stage_outputs.append(materialize(docs))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    encoded_df = corpus_pipeline.run(spark, sample_dir)
    assert all(
        df.dtypes == read_documents(spark, sample_dir).dtypes
        for df in stage_outputs[:-1]
    )
    filtered, stripped, deduped, mixed = (df.toPandas() for df in stage_outputs[:-1])

    labels = read_labels(spark, sample_dir).toPandas()
    assert (labels.doc_id.isin(filtered.doc_id) == labels.quality).mean() > 0.98
    assert sorted(stripped.doc_id) == sorted(filtered.doc_id)
    assert (
        stripped.n_chars.sum() == stripped.text.str.len().sum() < filtered.n_chars.sum()
    )
    assert deduped.text.is_unique and not stripped.text.is_unique
    assert set(mixed.doc_id) < set(deduped.doc_id) < set(stripped.doc_id)
    assert 1 < mixed.doc_id.value_counts().max() <= 3
    decoded = decode(encoded_df, Vocabulary.read(VOCABULARY_FILE)).collect()
    text_counts = Counter((row.doc_id, row.decoded.decode()) for row in decoded)
    assert text_counts == Counter(zip(mixed.doc_id, mixed.text))


def test_boilerplate_removal_preserves_text_of_duplicate_documents(spark, sample_dir):
    rows = enumerate(
        ["menu\nown", *["one story\ntold thrice"] * 3, "menu\nmine", "yours\nmenu"]
    )
    docs = documents(spark, rows).withColumns(
        {"lang": F.lit("en"), "n_chars": F.length("text")}
    )
    stripped_df = materialize(
        corpus_pipeline.strip_boilerplate(spark, docs, sample_dir)
    )
    deduped_df = corpus_pipeline.keep_one_of_each_group(spark, stripped_df, sample_dir)
    expected = [(0, "own"), (1, "one story\ntold thrice"), (4, "mine"), (5, "yours")]
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_classifier", [1, 1, 2, None]),
        ("line_dedup", [1, 1, 2, 3, 4, None]),
        ("jaccard_join", [1, 2, 3, 4, None]),
        ("source_mix", [1, 1, 2, 3, 4, None]),
        ("bpe_encoding", [1, 1, 2, 3, 4, None]),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    positive_labels_df = read_labels(spark, sample_dir).where("quality = 1")
    clean_df = (
        read_documents(spark, sample_dir)
        .join(positive_labels_df, "doc_id")
        .where("lang = 'en'")
    )
    first, *others = (row.text for row in clean_df.orderBy("doc_id").take(50))
    rows = [
        (1, first),
        (1, first),
        (2, "\n".join(others)),
        (3, None),
        (4, ""),
        (None, first),
    ]
    null_cols = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.lit(None).cast("long"),
    }
    conflicting_cols = dict.fromkeys(
        ("score", "size", "copies", "token_ids"), F.lit("mine")
    )
    docs = documents(spark, [(*row, None) for row in rows]).withColumns(
        null_cols | conflicting_cols
    )

    result_df = stage(spark, docs, sample_dir)
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(kept)
    assert name == "bpe_encoding" or tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert stage(spark, docs.limit(0), sample_dir).collect() == []
