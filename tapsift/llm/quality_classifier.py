"""Quality classifier using kernel ridge regression on text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, "Random Features for Large-Scale Kernel Machines", NIPS
2007) approximate a Gaussian kernel. The resulting normal equations have a fixed size and are
accumulated per partition, so training uses every labelled document. Isotonic regression on
out-of-fold ridge scores then calibrates the scores into probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapsift.llm.arrays import (
    Words,
    distinct,
    to_list_array,
    iter_chunk_slices,
    rolling_hashes,
)
from tapsift.llm.frames import split_by_bitmap_filter
from tapsift.llm.labels import get_consistent_labels
from tapsift.llm.memory import limit_arrow_batch_size
from tapsift.workspace import materialize

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = np.array(
    [
        np.isin(np.arange(256), list(byte_values))
        for byte_values in (
            ascii_uppercase.encode(),
            digits.encode(),
            _PROSE_PUNCTUATION.encode(),
            set(punctuation.encode()) - set(_PROSE_PUNCTUATION.encode()),
            range(128, 256),
        )
    ],
    float,
)
STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "word_length_spread",
    "short_words",
    "vocabulary_richness",
    "repeated_word_pairs",
    "repeated_five_word_runs",
    "byte_entropy",
    "capitals",
    "digits",
    "prose_marks",
    "other_marks",
    "non_ascii",
)

_NUM_FOLDS = 5
_CALIBRATION_STEP = 0.002


@dataclass(frozen=True)
class FourierFeatures:
    """Cosines of random projections, whose inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls,
        centre: np.ndarray,
        scale: np.ndarray,
        n_features: int,
        bandwidth: float,
        seed: int,
    ):
        """Sample random features for a kernel whose ``bandwidth`` is in standard deviations."""
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(scale=1 / bandwidth, size=(len(centre), n_features))
        return cls(centre, scale, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Transform each row into Fourier features and append a constant intercept column."""
        # Clip outliers so that out-of-distribution texts stay within the kernel's effective range.
        standardized = ((statistics - self.centre) / self.scale).clip(-6, 6)
        features = np.cos(standardized @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack((features, np.ones(len(features))))


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the isotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 if it has no words."""
        raw_scores = self.features(statistics) @ self.weights
        return np.interp(raw_scores, self.knots, self.probabilities).clip(0, 1) * (
            statistics[:, 0] > 0
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    n_features: int = 256,
    bandwidth: float = 5.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on every document that has words and a 0 or 1 ``label_col``, joined on ``doc_id``.

    Null and conflicting labels are ignored, and duplicate documents count once per row. If only
    one class is present, the model predicts it for every text. With no labels there are no
    negative examples, so every text with words scores 1.
    """
    if n_features < 1 or bandwidth <= 0 or penalty <= 0:
        raise ValueError("n_features, bandwidth and penalty must be positive")
    limit_arrow_batch_size(docs.sparkSession)
    valid_labels = materialize(get_consistent_labels(labels, label_col))
    statistics_udf = F.arrow_udf(
        _compute_statistics_array, "array<double>"
    ).asNondeterministic()
    examples = materialize(
        split_by_bitmap_filter(docs, valid_labels, F.col("doc_id"))[0]
        .select("doc_id", statistics_udf("text").alias("statistics"))
        .filter(F.col("statistics")[0] > 0)
        .join(valid_labels, "doc_id")
        .select(
            "statistics",
            "label",
            F.pmod(F.xxhash64("doc_id"), F.lit(_NUM_FOLDS)).alias("fold"),
        )
    )
    features = FourierFeatures.draw(*_fit_scaler(examples), n_features, bandwidth, seed)
    fold_equations = _build_normal_equations(examples, features)

    def solve_ridge(equations: np.ndarray) -> np.ndarray:
        xtx, xty = equations[:, :-1], equations[:, -1]
        return np.linalg.solve(xtx + penalty * np.eye(len(xtx)), xty)

    total = fold_equations.sum(axis=0)
    cv_weights = np.array(
        [solve_ridge(total - held_out) for held_out in fold_equations]
    )
    return QualityModel(
        features, solve_ridge(total), *_calibrate(examples, features, cv_weights)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1, computed solely from the full ``text``.

    Null texts and texts with no words score 0. Duplicate rows are kept and get the same score.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(compute_text_statistics(texts)))

    limit_arrow_batch_size(docs.sparkSession)
    # Mark the UDF nondeterministic so a downstream filter on the score does not evaluate it twice.
    return docs.withColumn("score", score.asNondeterministic()("text"))


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text in ``STATISTIC_NAMES`` order, all zeros for a text with no words."""
    statistics = np.zeros((len(texts), len(STATISTIC_NAMES)))
    for chunk in iter_chunk_slices(texts):
        words = Words.of(texts[chunk])
        chunk_bytes = np.frombuffer(words.buffer, np.uint8)
        word_lengths = words.ends - words.starts
        hashes = words.hashes()
        bigrams = rolling_hashes(hashes, 2)
        fivegrams = rolling_hashes(hashes, 5)
        for row, (first, end) in zip(statistics[chunk], words.by_text(), strict=True):
            if not (n_words := end - first):
                continue
            lengths = word_lengths[first:end]
            mean_length = lengths.sum() / n_words
            text_bytes = chunk_bytes[words.starts[first] : words.ends[end - 1]]
            byte_freqs = np.bincount(text_bytes, minlength=256) / len(text_bytes)
            nonzero_freqs = byte_freqs[byte_freqs > 0]
            row[:] = (
                np.log1p(n_words),
                np.log(mean_length),
                np.log(lengths @ lengths / n_words / mean_length**2),
                np.count_nonzero(lengths <= 3) / n_words,
                np.log1p(len(distinct(hashes[first:end]))) / np.log1p(n_words),
                _duplicate_ratio(bigrams[first : end - 1]),
                _duplicate_ratio(fivegrams[first : max(end - 4, first)]),
                -nonzero_freqs @ np.log(nonzero_freqs),
                *_BYTE_CLASSES @ byte_freqs,
            )
    return statistics


def pool_adjacent_violators(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit to ``values`` (isotonic regression)."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(values, weights, strict=True):
        length = 1
        while pools and pools[-1][0] > mean:
            last_mean, last_weight, last_length = pools.pop()
            mean = (mean * weight + last_mean * last_weight) / (weight + last_weight)
            weight = weight + last_weight
            length = length + last_length
        pools.append((mean, weight, length))
    return np.repeat([pool[0] for pool in pools], [pool[2] for pool in pools])


def _duplicate_ratio(hashes: np.ndarray) -> float:
    return 1 - len(distinct(hashes)) / len(hashes) if len(hashes) else 0.0


def _compute_statistics_array(texts: pa.Array) -> pa.Array:
    return to_list_array(compute_text_statistics(texts), np.float64)


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES))


def _fit_scaler(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    columns = [F.col("statistics")[k] for k in range(len(STATISTIC_NAMES))]
    moments = (F.array(*map(agg_fn, columns)) for agg_fn in (F.avg, F.stddev_pop))
    mean, stddev = np.nan_to_num(np.array(examples.agg(*moments).first(), float))
    return mean, np.maximum(stddev, 0.01)


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the augmented normal-equation matrix ``[X^T X | X^T y]`` for each fold."""
    n_weights = len(features.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_NUM_FOLDS, n_weights, n_weights + 1))
        for batch in batches:
            rows = np.column_stack(
                (features(_to_feature_matrix(batch["statistics"])), batch["label"])
            )
            for fold in range(_NUM_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        equations = to_list_array(sums.reshape(-1, n_weights + 1), np.float64)
        yield pa.record_batch({"equation": range(len(equations)), "sums": equations})

    totals = np.zeros((_NUM_FOLDS * n_weights, n_weights + 1))
    partial_sums = examples.mapInArrow(
        sum_partition, "equation long, sums array<double>"
    )
    aggregated = partial_sums.groupBy("equation").agg(
        Summarizer.sum(array_to_vector("sums"))
    )
    for equation, sums in aggregated.collect():
        totals[equation] = sums.toArray()
    return totals.reshape(_NUM_FOLDS, n_weights, n_weights + 1)


def _calibrate(
    examples: DataFrame, features: FourierFeatures, cv_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve to the positive label rate over finely binned out-of-fold scores."""

    @F.arrow_udf("double")
    def out_of_fold_score(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        products = (
            features(_to_feature_matrix(statistics)) * cv_weights[folds.to_numpy()]
        )
        return pa.array(products.sum(axis=1).clip(-1, 2))

    bin_index = F.round(out_of_fold_score("statistics", "fold") / _CALIBRATION_STEP)
    scored = examples.select((bin_index * _CALIBRATION_STEP).alias("knot"), "label")
    histogram = sorted(
        scored.groupBy("knot").agg(F.avg("label"), F.count("*")).collect()
    )
    knots, positive_rates, counts = np.array(histogram or [(0.0, 1.0, 1)]).T
    return knots, pool_adjacent_violators(positive_rates, counts)
