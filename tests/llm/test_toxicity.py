"""Tests for the toxicity RNN's gradients, windowing and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tapsift.llm import toxicity
from tapsift.llm.recurrent import (
    NetworkWeights,
    WordEncodings,
    embed,
    compute_gradients,
    init_network,
    compute_window_logits,
)
from tapsift.llm.toxicity import (
    WINDOW,
    TrainingConfig,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import (
    collect_and_check_passthrough,
    documents,
    labels,
    prose,
    generate_words,
)
from tests.support import assert_rows_equal

# Synthetic words that stand in for real insults.
INSULTS = [f"zorblat{suffix}" for suffix in ("", "s", "ish", "er", "ing")] + ["quux"]


def rude(chance, count):
    words = generate_words(chance, count)
    for i in chance.sample(range(count), 2 + count // 60):
        words[i] = chance.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    return [
        (n, (prose if n % 4 else rude)(rng, rng.randint(10, 250))) for n in range(500)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    label_rows = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (600, 1),
    ]
    docs = documents(spark, [*corpus, corpus[4], (600, None), (None, "x")])
    return fit_toxicity_model(
        docs, labels(spark, label_rows, "toxic"), training=TrainingConfig(steps=80)
    )


@pytest.fixture
def tiny():
    rng = np.random.default_rng(0)
    initial_network = init_network(np.zeros(3), np.zeros(4), 2, 3, rng)
    network = NetworkWeights(
        *(rng.normal(0, 0.7, weights.shape) for weights in initial_network)
    )
    return network, WordEncodings(*map(np.array, ([0, 0, 1, 2], [2, 2, 3], [1, 3, 3])))


def test_gradients_match_finite_differences(tiny):
    network, encodings = tiny
    windows = np.array([[2, 1, 3, 2], [3, 2, 0, 0]])
    targets = np.array([1.0, 0.0])

    def compute_loss():
        logits = compute_window_logits(network, embed(network, encodings), windows)
        return (np.logaddexp(0, logits) - targets * logits).mean()

    for weights, gradients in zip(
        network, compute_gradients(network, encodings, windows, targets)
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_logits_ignore_padding_but_depend_on_word_order(tiny):
    network, encodings = tiny
    embeddings = embed(network, encodings)
    padded_logit, reversed_logit = compute_window_logits(
        network, embeddings, np.array([[3, 2, 0, 0], [2, 3, 0, 0]])
    )
    assert compute_window_logits(
        network, embeddings, np.array([[3, 2]])
    ) == pytest.approx([padded_logit])
    assert reversed_logit != pytest.approx(padded_logit)


def test_classifies_held_out_documents_with_edge_cases(spark, corpus, model):
    edge_cases = [(600, None), (601, ""), (None, "?!"), corpus[301]]
    scored = collect_and_check_passthrough(
        score_toxicity(documents(spark, corpus[300:] + edge_cases), model)
    )
    assert [row.score for row in scored[200:]] == [0, 0, 0, scored[1].score]
    assert (
        len(
            {row.doc_id for row in scored if row.score >= 0.7} ^ set(range(300, 500, 4))
        )
        <= 2
    )


def test_detects_insults_with_unseen_spelling_anywhere_in_long_text(model):
    words = generate_words(random.Random(1), 30_000)
    positions = (0, WINDOW - 2, 15_000, len(words))
    texts = [
        " ".join([*words[:i], "ZORBLATTED, quux! zorblats", *words[i:]])
        for i in positions
    ]
    *toxic_scores, clean_score = model.score(pa.array([*texts, " ".join(words)]))
    assert min(toxic_scores) >= 0.7 > clean_score


def test_training_sample_respects_size_limits(spark, corpus, monkeypatch):
    monkeypatch.setattr(
        toxicity, "train", lambda texts, targets, training: (texts, targets)
    )
    labels_df = labels(spark, [(n, int(n % 4 == 0)) for n in range(500)], "toxic")
    config = TrainingConfig(max_examples=40, max_bytes=20_000)
    texts, targets = fit_toxicity_model(
        documents(spark, corpus), labels_df, training=config
    )
    assert set(texts.to_pylist()) <= set(dict(corpus).values()) and set(targets) == {
        0,
        1,
    }
    assert len(texts) <= 40 and len("".join(texts.to_pylist()).encode()) <= 20_000


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_score_is_constant_with_no_labels_or_single_class(spark, known, score):
    docs = documents(spark, [(1, "a b"), (2, "c")])
    fitted_model = fit_toxicity_model(docs, labels(spark, known, "toxic"))
    assert_rows_equal(
        score_toxicity(docs, fitted_model).select("score"), [(score,)] * 2
    )
    assert score_toxicity(documents(spark, []), fitted_model).collect() == []
