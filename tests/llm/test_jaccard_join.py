"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from tapsift.llm import jaccard_join
from tapsift.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tests.brute_force import reference_connected_components
from tests.llm.support import (
    collect_and_check_passthrough,
    documents,
    apply_random_edits,
    generate_words,
    words_of,
)
from tests.support import assert_rows_equal


def reference_jaccard_groups(rows, percent=80, width=5):
    def get_shingles(text):
        words = [word.encode().lower() for word in words_of(text)]
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[i : i + width]) for i in starts}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets, 2)
        if None not in (left_id, right_id)
        and a
        and 100 * len(a & b) >= percent * len(a | b)
    ]
    component_ids = reference_connected_components(edges)
    return [
        (doc_id, len(shingles), component_ids.get(doc_id, doc_id))
        for doc_id, shingles in shingle_sets
    ]


def generate_near_duplicates(rng, num_clusters, num_variants):
    """Return shuffled texts in which each variant is a few edits from another in its cluster."""
    texts = []
    for _ in range(num_clusters):
        cluster = [generate_words(rng, rng.choice([30, 60, 150, 400]))]
        for _ in range(num_variants):
            parent = rng.choice(cluster)
            cluster.append(
                apply_random_edits(rng, parent, rng.randint(0, 1 + len(parent) // 30))
            )
        texts += [" ".join(words) for words in cluster]
    rng.shuffle(texts)
    return texts


def test_clusters_match_brute_force_with_edge_cases(spark, large_scale_plans):
    rng = random.Random(0)
    numbers = [str(n) for n in range(104)]
    long_doc = generate_words(rng, 20_000)
    texts = generate_near_duplicates(rng, 12, 14)
    texts += [
        None,
        None,
        "",
        " ",
        "A b",
        "a\n\tB ",
        "a b c",
        "É b",
        "é b",
        "x " * 5,
        "x " * 900,
    ]
    texts += [
        " ".join(words)
        for words in (
            long_doc,
            apply_random_edits(rng, long_doc, 99),
            numbers[:84],
            numbers[21:],
        )
    ]
    rows = [
        *enumerate([*texts, " ".join(numbers)]),
        (None, "a b"),
        (3, texts[3]),
        (4, "a b c"),
    ]
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, rows)), reference_jaccard_groups(rows)
    )


def test_dense_cluster_requiring_multiple_passes_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE", 8)
    rng = random.Random(1)
    letters = (rng.sample("abcdefghijklmnop", rng.randint(3, 8)) for _ in range(150))
    rows = list(enumerate(map(" ".join, letters)))
    clustered_df = cluster_near_duplicates(
        documents(spark, rows), min_percent=60, width=1
    )
    assert_rows_equal(clustered_df, reference_jaccard_groups(rows, percent=60, width=1))


def test_keeps_one_row_per_cluster(spark):
    rows = [
        (5, "a b"),
        (3, "A B"),
        (3, "A B"),
        (7, "c"),
        (7, "c"),
        (8, None),
        (9, None),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, [*rows, (None, "a b"), (None, "a b")])
    )
    expected = [
        (3, "A B"),
        (7, "c"),
        (8, None),
        (9, None),
        (None, "a b"),
        (None, "a b"),
    ]
    assert_rows_equal(
        [row[:2] for row in collect_and_check_passthrough(deduped_df)], expected
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="min_percent"):
        cluster_near_duplicates(None, min_percent=0)
