"""Tests for the quality classifier's kernel approximation, calibration and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapsift.llm.quality_classifier import (
    STATISTIC_NAMES,
    FourierFeatures,
    fit_quality_model,
    pool_adjacent_violators,
    score_quality,
    compute_text_statistics,
)
from tests.llm.support import (
    collect_and_check_passthrough,
    documents,
    junk,
    labels,
    prose,
)
from tests.support import assert_rows_equal


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 4))
    features = FourierFeatures.draw(np.zeros(4), np.ones(4), 20_000, 2.0, 0)(points)[
        :, :-1
    ]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 2.0**2))
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


@given(st.lists(st.tuples(st.floats(0, 1), st.integers(1, 9)), min_size=1, max_size=9))
@settings(deadline=None)
def test_pool_adjacent_violators_matches_minimax_formula(points):
    values, weights = np.array(points).T

    def min_weighted_mean(start, i):
        ends = range(i + 1, len(values) + 1)
        return min(
            np.average(values[start:end], weights=weights[start:end]) for end in ends
        )

    expected = [
        max(min_weighted_mean(start, i) for start in range(i + 1))
        for i in range(len(values))
    ]
    assert pool_adjacent_violators(values, weights) == pytest.approx(expected)


def test_text_statistics_are_independent_of_batching():
    texts = ["x", None, "AB 12 AB 12 ##", "", "one two three four five six"]
    batched = compute_text_statistics(pa.array(texts))
    unbatched = [
        compute_text_statistics(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert batched == pytest.approx(np.array(unbatched))
    ratios = [
        batched[2, STATISTIC_NAMES.index(name)]
        for name in ("capitals", "repeated_word_pairs")
    ]
    assert ratios == pytest.approx([4 / 14, 1 / 4])


def test_classifies_held_out_documents_with_edge_cases(spark, large_scale_plans):
    rng = random.Random(0)
    rows = [
        (n, (prose if n % 4 else junk)(rng, rng.randint(30, 900))) for n in range(500)
    ]
    edge_cases = [
        (600, None),
        (601, ""),
        (None, " "),
        (603, prose(rng, 50_000)),
        rows[1],
    ]
    label_rows = [(n, int(n % 4 > 0)) for n in range(300)]
    label_rows += [(0, 1), (1, 1), (2, None), (3, 7), (None, 0), (600, 1), (9_999, 0)]
    docs = documents(spark, rows + edge_cases)
    model = fit_quality_model(docs, labels(spark, label_rows, "quality"))
    scored = collect_and_check_passthrough(score_quality(docs, model))
    assert len(scored) == 505 and all(0 <= row.score <= 1 for row in scored)
    assert [row.score for row in scored if not (row.text or "").strip()] == [0, 0, 0]
    high_quality_ids = {
        row.doc_id for row in scored if row.score >= 0.7 and row.doc_id >= 300
    }
    assert len(high_quality_ids ^ {n for n in range(300, 500) if n % 4} - {603}) <= 2
    assert 603 in high_quality_ids


@pytest.mark.parametrize(
    ("known", "score"), [([], 1.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_score_is_constant_with_no_labels_or_single_class(spark, known, score):
    docs = documents(spark, [(1, "a b"), (2, "c")])
    model = fit_quality_model(docs, labels(spark, known, "quality"), n_features=8)
    assert_rows_equal(score_quality(docs, model).select("score"), [(score,)] * 2)
    assert score_quality(documents(spark, []), model).collect() == []
