"""Pipeline that converts raw documents into a tokenized training mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the
corpus tables, and takes the full output of the previous stage as input. All but the last return the
``documents`` columns and drop any others. Nulls, empty and long texts, ties and duplicate rows are
handled as documented by the stage's operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsift.llm import settings
from tapsift.llm.bpe import Vocabulary, encode
from tapsift.llm.jaccard_join import drop_near_duplicates
from tapsift.llm.labels import in_fold
from tapsift.llm.line_dedup import drop_boilerplate
from tapsift.llm.mixing import (
    assign_round_robin_weights,
    plan_mix,
    explode_copies,
    vocabulary_richness,
)
from tapsift.llm.quality_classifier import fit_quality_model, score_quality
from tapsift.llm.tables import DOCUMENT_COLUMNS, read_documents, read_labels
from tapsift.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all texts without words.

    The classifier is trained on the stored documents, since the labels refer to those.
    """
    labels = read_labels(spark, sf_dir).filter(~in_fold(*settings.QUALITY_TEST_FOLD))
    scored = score_quality(
        docs, fit_quality_model(read_documents(spark, sf_dir), labels)
    )
    return scored.filter(F.col("score") >= settings.MIN_SCORE).select(*DOCUMENT_COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars`` for modified texts.

    Fully duplicated documents are left for the next stage to deduplicate.
    """
    n_chars = F.when(F.col("n_lines_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    cleaned = drop_boilerplate(docs, host="source", spare_whole_pages=True)
    return cleaned.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mix plan, emitting zero to three copies of each."""
    weights = assign_round_robin_weights(docs, settings.SOURCE_WEIGHTS)
    mix_plan = plan_mix(docs, weights, quality=vocabulary_richness("text"))
    return explode_copies(mix_plan).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its ``token_ids``. The encoding is lossless."""
    encoded = encode(docs, Vocabulary.read(settings.VOCABULARY_FILE))
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", n_tokens, "token_ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
