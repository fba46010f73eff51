"""Toxicity scoring with a recurrent network applied to overlapping windows of each text.

A text's score is the maximum over its windows. Labels are document-level, so training likewise
selects each example's highest-scoring window and learns from it.
"""

from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapsift.llm.arrays import (
    CASE_PRESERVING_TABLE,
    Words,
    distinct,
    iter_chunk_slices,
    ragged_range,
    rolling_hashes,
)
from tapsift.llm.labels import get_consistent_labels
from tapsift.llm.memory import limit_arrow_batch_size
from tapsift.llm.recurrent import (
    PADDING_ID,
    NetworkWeights,
    WordEncodings,
    embed,
    compute_gradients,
    init_network,
    sigmoid,
    compute_window_logits,
)
from tapsift.workspace import materialize

WINDOW, STRIDE = 128, 96

# Character n-gram lengths in bytes. N-grams include a word's leading and trailing space.
_GRAM_LENGTHS = (4, 6, 8)
_WITHOUT_MARKS = CASE_PRESERVING_TABLE.translate(
    bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
)
_UNKNOWN_WORD = PADDING_ID + 1
_WINDOWS_AT_ONCE = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the network.

    The training sample holds at most ``max_examples`` untruncated labelled texts and ``max_bytes``
    of text, with both limits split evenly between the classes. The vocabulary contains the
    ``common_words`` most frequent words, plus up to ``max_telling`` discriminative words and as
    many n-grams. A feature is discriminative if its frequency ratio between the classes is at least
    ``min_ratio`` and its G statistic is at least ``min_evidence``. Others would only overfit.
    """

    max_examples: int = 2_400
    max_bytes: int = 8 << 20
    common_words: int = 64
    max_telling: int = 4_096
    min_evidence: float = 14.0
    min_ratio: float = 8.0
    embedding: int = 8
    hidden: int = 8
    steps: int = 150
    batch: int = 32
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """The word and n-gram vocabularies and the network weights."""

    word_keys: np.ndarray
    gram_keys: np.ndarray
    network: NetworkWeights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum window score, or 0 for a text without words."""
        max_logits = np.full(len(texts), -np.inf)
        for chunk in iter_chunk_slices(texts, 1 << 20):
            encodings, windows, text_indices = self.read(texts[chunk])
            vectors = embed(self.network, encodings)
            for start in range(0, len(windows), _WINDOWS_AT_ONCE):
                batch = slice(start, start + _WINDOWS_AT_ONCE)
                logits = compute_window_logits(self.network, vectors, windows[batch])
                np.maximum.at(max_logits[chunk], text_indices[batch], logits)
        return sigmoid(max_logits)

    def read(self, texts: pa.Array) -> tuple[WordEncodings, np.ndarray, np.ndarray]:
        """Return word encodings, windows covering every word, and each window's text index."""
        words = _tokenize(texts)
        keys, word_ids, word_positions = _find_distinct_words(words)
        gram_word_ids, grams = _extract_char_ngrams(words, word_positions)
        word_rows = _rows(keys, self.word_keys)
        gram_rows = _rows(grams, self.gram_keys)
        gram_word_ids = gram_word_ids[gram_rows > 0]
        gram_rows = gram_rows[gram_rows > 0]

        # Out-of-vocabulary words with no known n-grams share a single input id.
        is_known = word_rows > 0
        is_known[gram_word_ids] = True
        input_ids = np.where(is_known, is_known.cumsum() + _UNKNOWN_WORD, _UNKNOWN_WORD)
        input_rows = np.append([0, 0], word_rows[is_known])
        encodings = WordEncodings(input_rows, input_ids[gram_word_ids], gram_rows)

        lengths = np.diff(words.bounds)
        max_offsets = (lengths - WINDOW).clip(0)
        text_indices, step = ragged_range(
            (-(-max_offsets // STRIDE) + 1) * (lengths > 0)
        )
        starts = words.bounds[text_indices] + np.minimum(
            step * STRIDE, max_offsets[text_indices]
        )
        positions = starts[:, None] + np.arange(WINDOW)
        windows = input_ids.astype(np.int32)[word_ids].take(positions, mode="clip")
        windows[positions >= words.bounds[text_indices + 1, None]] = PADDING_ID
        return encodings, windows, text_indices


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on a bounded sample of documents with a ``label`` of 0 or 1, joined on ``doc_id``.

    Null labels, conflicting labels and texts without words are ignored. Duplicates and
    near-duplicates count once. Every score is near 0 if no example is toxic, and near 1 if all are.
    Sampling is by id hash, so it is deterministic.
    """
    return train(
        *_sample_training_data(docs, get_consistent_labels(labels, label), training),
        training,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, computed only from the row's full ``text``.

    Case and ASCII punctuation are ignored. A null text, or one without words, scores 0.
    Duplicate rows are preserved and get the same score.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts).round(4))

    limit_arrow_batch_size(docs.sparkSession)
    # Mark the UDF nondeterministic so that a filter on the score does not evaluate it twice.
    return docs.withColumn(
        "score", score.asNondeterministic()(F.make_valid_utf8("text"))
    )


def train(
    texts: pa.Array, labels: np.ndarray, training: TrainingConfig
) -> ToxicityModel:
    """Fit the network with Adam on class-balanced batches."""
    unique_indices = _deduplicate_examples(texts, labels)
    texts, labels = texts.take(unique_indices), labels[unique_indices]
    rng = np.random.default_rng(training.seed)
    (word_keys, word_priors), (gram_keys, gram_priors) = _build_vocabularies(
        texts, labels, training
    )
    network = init_network(
        word_priors, gram_priors, training.embedding, training.hidden, rng
    )
    model = ToxicityModel(word_keys, gram_keys, network)
    indices_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, indices_by_class)):
        network.heads[:], network.bias[:] = 0, 10 if labels.any() else -10
        return model

    encodings, windows, text_indices = model.read(texts)
    bounds = text_indices.searchsorted(np.arange(len(texts) + 1))
    clean_indices = np.flatnonzero(labels[text_indices] == 0)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, training.steps + 1):
        batch = np.concatenate(
            [rng.choice(indices, training.batch // 2) for indices in indices_by_class]
        )
        example_indices, offsets = ragged_range(np.diff(bounds)[batch])
        batch_windows = windows[bounds[batch][example_indices] + offsets]
        logits = compute_window_logits(
            network, embed(network, encodings), batch_windows
        )
        top_windows = batch_windows[
            np.lexsort((-logits, example_indices))[offsets == 0]
        ]
        synthetic_negatives = _make_repeated_word_windows(
            windows[rng.choice(clean_indices, training.batch // 2)], rng
        )
        targets = np.append(labels[batch], np.zeros(len(synthetic_negatives)))
        grads = compute_gradients(
            network, encodings, np.vstack((top_windows, synthetic_negatives)), targets
        )
        learning_rate = training.learning_rate * min(
            1, 2 - 2 * (step - 1) / training.steps
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            rms = np.sqrt(second_moment / (1 - 0.99**step))
            weights -= learning_rate * first_moment / (1 - 0.9**step) / (rms + 1e-4)
    return model


def _make_repeated_word_windows(
    windows: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Repeat each window's leading words, to teach the model that repetition alone is not toxic."""
    repeats = rng.integers(2, WINDOW // 4, (len(windows), 1))
    return np.take_along_axis(windows, np.arange(WINDOW) // repeats, axis=1)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> tuple[pa.Array, np.ndarray]:
    sample_key = F.xxhash64(F.lit(training.seed), "doc_id")
    matched_df = materialize(labels.join(docs.select("doc_id").distinct(), "doc_id"))
    clean_df, toxic_df = (
        matched_df.filter(F.col("label") == label)
        .orderBy(sample_key)
        .limit(training.max_examples // 2)
        for label in (0, 1)
    )
    examples_df = materialize(
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(clean_df.union(toxic_df)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.make_valid_utf8(F.min("text")).alias("text"))
    )
    remaining_bytes = [training.max_bytes // 2] * 2
    sampled_ids = []
    sizes_df = examples_df.select(
        sample_key, "doc_id", F.col("label").cast("int"), F.octet_length("text")
    )
    for _, doc_id, label, size in sorted(sizes_df.collect()):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            sampled_ids.append(doc_id)
    sample = (
        examples_df.filter(F.col("doc_id").isin(sampled_ids))
        .toArrow()
        .sort_by("doc_id")
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), _WITHOUT_MARKS)


def _find_distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, each word's index into them, and one position per hash."""
    encoded = pa.array(words.hashes()).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    word_positions = np.empty(len(encoded.dictionary), np.intp)
    word_positions[word_ids] = np.arange(len(word_ids))
    return encoded.dictionary.to_numpy(), word_ids, word_positions


def _extract_char_ngrams(
    words: Words, word_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each character n-gram's index into ``word_positions``, and its bytes."""
    starts = words.starts[word_positions] - 1
    ends = words.ends[word_positions] + 1
    gram_word_ids, grams = [], []
    for length in _GRAM_LENGTHS:
        word_ids, offsets = ragged_range((ends - starts - length + 1).clip(0))
        gram_word_ids.append(word_ids)
        grams.append(words.read(starts[word_ids] + offsets, length))
    return np.concatenate(gram_word_ids), np.concatenate(grams)


def _rows(keys: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Look up the embedding row of each key. Row 0 is reserved for out-of-vocabulary keys."""
    return (
        pc.index_in(pa.array(keys), pa.array(vocabulary)).fill_null(-1).to_numpy() + 1
    )


def _deduplicate_examples(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return the index of the first text per label and MinHash, skipping texts without words.

    Duplicates would make their incidental words look discriminative.
    """
    first_rows = {}
    for chunk in iter_chunk_slices(texts):
        words = _tokenize(texts[chunk])
        hashes = words.hashes()
        for row, (start, end) in enumerate(words.by_text(), chunk.start):
            if end > start:
                min_hash = rolling_hashes(hashes[start:end], min(5, end - start)).min()
                first_rows.setdefault((labels[row], min_hash), row)
    return np.fromiter(first_rows.values(), np.intp)


def _build_vocabularies(texts: pa.Array, labels: np.ndarray, training: TrainingConfig):
    """Yield the vocabulary keys and embedding priors, first for words and then for n-grams."""
    word_sets, gram_sets = [], []
    for row in range(len(texts)):
        words = _tokenize(texts[row : row + 1])
        keys, _, word_positions = _find_distinct_words(words)
        word_sets.append(keys.copy())
        gram_sets.append(distinct(_extract_char_ngrams(words, word_positions)[1]))
    yield _select_features(word_sets, labels, training, training.common_words)
    yield _select_features(gram_sets, labels, training, 0)


def _select_features(
    feature_sets: list[np.ndarray],
    labels: np.ndarray,
    training: TrainingConfig,
    n_common: int,
):
    def count_features(arrays) -> tuple[np.ndarray, np.ndarray]:
        return np.unique_counts(np.concatenate([np.empty(0, np.uint64), *arrays]))

    keys, doc_freq = count_features(feature_sets)
    toxic_keys, counts = count_features(
        features for features, label in zip(feature_sets, labels, strict=True) if label
    )
    toxic_freq = np.zeros(len(keys))
    toxic_freq[keys.searchsorted(toxic_keys)] = counts
    keys, toxic_freq, doc_freq = (
        values[doc_freq > 1] for values in (keys, toxic_freq, doc_freq)
    )
    n_toxic = labels.sum()
    n_clean = len(labels) - labels.sum()
    clean_freq = doc_freq - toxic_freq

    def log_likelihood(successes: np.ndarray, trials: float) -> np.ndarray:
        return sum(
            n * np.log(np.maximum(n, 1) / max(trials, 1))
            for n in (successes, trials - successes)
        )

    toxic_rate = (n_toxic + 1) / (len(labels) + 2)
    log_ratio = np.log(
        (toxic_freq / toxic_rate + 1) / (clean_freq / (1 - toxic_rate) + 1)
    )
    g_statistic = 2 * (
        log_likelihood(toxic_freq, n_toxic)
        + log_likelihood(clean_freq, n_clean)
        - log_likelihood(doc_freq, len(labels))
    )
    meets_min_ratio = abs(log_ratio) >= np.log(training.min_ratio)
    is_discriminative = meets_min_ratio & (g_statistic >= training.min_evidence)
    top_ranked = np.argsort(-g_statistic * is_discriminative, kind="stable")[
        : training.max_telling
    ]
    most_frequent = np.argsort(-doc_freq, kind="stable")[:n_common]
    selected = np.union1d(top_ranked[is_discriminative[top_ranked]], most_frequent)
    return keys[selected], np.append(0, (is_discriminative * log_ratio / 2)[selected])
