"""Quality rules based on word counts, repetition and a likelihood ratio against trusted text.

The ratio is the importance weight of Xie et al., "Data Selection for Language Models via
Importance Resampling" (NeurIPS 2023). Unigrams and bigrams are hashed into a fixed number of
buckets, and a trusted corpus and the raw corpus each define a multinomial over them. Everything
runs as built-in functions; scoring is a single scan without a shuffle.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapsift.functions.names import unique_column_name
from tapsift.llm.columns import WORD_PATTERN, let, null_to_empty, window_hashes, words

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "log_ratio",
)


@dataclass(frozen=True)
class NgramRatios:
    """Log probability of each hash bucket in the trusted corpus minus that in the raw corpus."""

    log_ratios: tuple[float, ...]

    def mean_log_ratio(self, word_hashes: Column) -> Column:
        """Return a text's mean log-likelihood ratio per n-gram, or 0 if it has no n-grams."""

        def sum_log_ratios(lookup: Column) -> Column:
            return F.aggregate(
                _ngram_hashes(word_hashes),
                F.lit(0.0),
                lambda acc, ngram: acc
                + lookup[_hash_bucket(ngram, len(self.log_ratios))],
            )

        # The optimizer constant-folds the JSON string into a single array literal.
        total = let(
            F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>"),
            sum_log_ratios,
        )
        return total / F.greatest(2 * F.size(word_hashes) - 1, F.lit(1))


def fit_ngram_ratios(
    raw_df: DataFrame,
    trusted_df: DataFrame,
    buckets: int = 1 << 15,
    smoothing: float = 32.0,
) -> NgramRatios:
    """Fit per-bucket log ratios from the n-gram counts of every ``text`` in both DataFrames.

    Each trusted bucket gets ``smoothing`` pseudocounts and each raw bucket the same fraction of
    its own total, which shrinks rare buckets towards a ratio of 1. If either input has no words,
    all ratios are 1. Only one row per bucket is collected to the driver.
    """
    if buckets < 1 or buckets.bit_count() != 1 or smoothing <= 0:
        raise ValueError("buckets must be a power of two, and smoothing positive")
    ngrams = F.explode(let(_hash_elements(words("text")), _ngram_hashes)).alias("ngram")
    raw_counts, trusted_counts = (
        dict(
            df.select(ngrams)
            .groupBy(_hash_bucket(F.col("ngram"), buckets))
            .count()
            .collect()
        )
        for df in (raw_df, trusted_df)
    )
    if not raw_counts or not trusted_counts:
        return NgramRatios((0.0,))
    scale = sum(trusted_counts.values()) / sum(raw_counts.values())
    ratios = (
        (trusted_counts.get(bucket, 0) + smoothing)
        / (raw_counts.get(bucket, 0) * scale + smoothing)
        for bucket in range(buckets)
    )
    return NgramRatios(tuple(round(math.log(ratio), 4) for ratio in ratios))


def apply_quality_rules(
    docs: DataFrame,
    model: NgramRatios,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_log_ratio: float = -0.06,
) -> DataFrame:
    """Compute quality metrics for each ``text`` and flag the rows to keep. Adds these columns:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words inside any five-word window that occurs more than once;
    - ``log_ratio``: the mean log-likelihood ratio per n-gram, negative if unlike trusted text;
    - ``base_failed``: too few words, or too many repeated words;
    - ``kept``: not ``base_failed``, and ``log_ratio`` is at least ``min_log_ratio``.

    Rows are evaluated independently, so duplicates are preserved and get the same result, and
    nulls in other columns have no effect. A null or empty text gets all-zero metrics and fails.
    Thresholds are inclusive. Texts are never truncated.
    """
    metrics_col = unique_column_name("measures", docs)
    n_words = F.col("n_words")
    n_repeats = F.col("n_repeat_words")
    too_repetitive = 100 * n_repeats > max_repeat_percent * n_words
    return (
        docs.withColumn(
            metrics_col, _compute_text_metrics(null_to_empty("text"), model)
        )
        .withColumns({name: F.col(metrics_col)[name] for name in _METRIC_COLUMNS})
        .drop(metrics_col)
        .withColumn("base_failed", (n_words < min_words) | too_repetitive)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio)
        )
    )


def _compute_text_metrics(text: Column, model: NgramRatios) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(tokens: Column, hashes: Column) -> Column:
        counts = (
            F.size(tokens),
            F.length(F.concat_ws("", tokens)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            let(lines, _count_duplicates),
            let(window_hashes(hashes, REPEAT_WINDOW), _count_words_in_repeats),
        )
        values = (
            *(count.cast("long") for count in counts),
            model.mean_log_ratio(hashes),
        )
        return F.struct(
            *(
                value.alias(name)
                for name, value in zip(_METRIC_COLUMNS, values, strict=True)
            )
        )

    return let(
        words(text),
        lambda tokens: let(
            _hash_elements(tokens), lambda hashes: build_metrics(tokens, hashes)
        ),
    )


def _hash_elements(values: Column) -> Column:
    return F.transform(values, lambda value: F.xxhash64(value))


def _ngram_hashes(word_hashes: Column) -> Column:
    return F.concat(word_hashes, window_hashes(word_hashes, 2))


def _hash_bucket(ngram: Column, buckets: int) -> Column:
    return ngram.bitwiseAND(buckets - 1)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by duplicate windows, sorting to make duplicates adjacent."""
    indexed = F.transform(
        windows, lambda value, pos: F.struct(value.alias("value"), pos.alias("at"))
    )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_window = F.get(sorted_windows, i - 1)
            next_window = F.get(sorted_windows, i + 1)
            return (prev_window["value"] == window["value"]) | (
                next_window["value"] == window["value"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, length: acc + length)

    n_covered = let(
        let(F.sort_array(indexed), find_duplicate_starts), count_covered_words
    )
    return F.when(_count_duplicates(windows) == 0, 0).otherwise(n_covered)
