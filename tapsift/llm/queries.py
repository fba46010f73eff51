"""Named queries: each applies one corpus operator to a whole table in ``data_dir``."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsift.llm import settings
from tapsift.llm.bpe import Vocabulary, decode, encode
from tapsift.llm.embedding_dedup import cluster_similar_embeddings
from tapsift.llm.frames import among
from tapsift.llm.jaccard_join import cluster_near_duplicates
from tapsift.llm.labels import in_fold
from tapsift.llm.line_dedup import drop_boilerplate
from tapsift.llm.mixing import assign_round_robin_weights, plan_mix, vocabulary_richness
from tapsift.llm.passage_dedup import find_repeated_passages, remove_passages
from tapsift.llm.quality_classifier import fit_quality_model, score_quality
from tapsift.llm.quality_rules import apply_quality_rules, fit_ngram_ratios
from tapsift.llm.sharding import assign_shards, make_shard_names, write_shards
from tapsift.llm.tables import read_documents, read_embeddings, read_labels
from tapsift.llm.toxicity import fit_toxicity_model, score_toxicity
from tapsift.workspace import new_output_path


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules, using the documents labelled high quality as the trusted corpus."""
    docs = read_documents(spark, data_dir)
    trusted_df = among(docs, read_labels(spark, data_dir).filter(F.col("quality") == 1))
    return apply_quality_rules(docs, fit_ngram_ratios(docs, trusted_df)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_passages(docs, find_repeated_passages(docs))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on three quarters of the labels and score every document."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*settings.QUALITY_TEST_FOLD)
    model = fit_quality_model(docs, read_labels(spark, data_dir).filter(~held_out))
    return _select_predictions(score_quality(docs, model), held_out)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded bytes."""

    @F.arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        packed = (ids.values.to_numpy().astype("<u4") for ids in token_ids)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    vocabulary = Vocabulary.read(settings.VOCABULARY_FILE)
    return decode(
        encode(read_documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier on two thirds of the labels and score every document."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*settings.TOXICITY_TEST_FOLD)
    model = fit_toxicity_model(docs, read_labels(spark, data_dir).filter(~held_out))
    return _select_predictions(score_toxicity(docs, model), held_out)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with source weights 1, 2 and 3 assigned round-robin."""
    docs = read_documents(spark, data_dir)
    weights = assign_round_robin_weights(docs, settings.SOURCE_WEIGHTS)
    plan_df = plan_mix(docs, weights, quality=vocabulary_richness("text"))
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label at a cosine similarity of at least 0.93."""
    return cluster_similar_embeddings(read_embeddings(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, detected per source, from every document."""
    cleaned_df = drop_boilerplate(read_documents(spark, data_dir), host="source")
    return cleaned_df.select("doc_id", "source", "text", "n_lines_removed")


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards and read back each document's shard assignment."""
    sharded_df = assign_shards(
        read_documents(spark, data_dir), make_shard_names(settings.N_SHARDS)
    )
    written_df = write_shards(sharded_df, new_output_path(spark, "shards"))
    return written_df.select(
        "doc_id", "slot", "shard", F.sha2("text", 256).alias("text_sha256")
    )


def _select_predictions(scored_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= settings.MIN_SCORE).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)
