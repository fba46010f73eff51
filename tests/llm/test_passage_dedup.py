"""Tests for compact windows and passage-level deduplication."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapsift.llm import passage_dedup
from tapsift.llm.passage_dedup import (
    PassageSearchConfig,
    find_compact_windows,
    find_repeated_passages,
    remove_passages,
)
from tests.llm.support import (
    collect_and_check_passthrough,
    documents,
    prose,
    generate_words,
    words_of,
)


def word_ngrams(words, length):
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


def deduplicate_and_verify(spark, rows, config=PassageSearchConfig()):
    """Remove repeated passages, verify each match against the input, and return the result rows."""
    docs = documents(spark, rows)
    texts = dict(reversed(rows))
    result = collect_and_check_passthrough(
        remove_passages(docs, find_repeated_passages(docs, config))
    )
    for row in result:
        for passage in row.passages:
            duplicate = words_of(texts[row.doc_id].lower())[passage.start : passage.end]
            source = words_of(texts[passage.source_id].lower())[
                passage.source_start : passage.source_end
            ]
            a = word_ngrams(duplicate, config.width)
            b = word_ngrams(source, config.width)
            assert passage.source_id < row.doc_id
            assert min(len(duplicate), len(source)) >= config.min_words
            assert (
                a <= b
                or passage.similarity
                == len(a & b) / len(a | b)
                >= config.min_similarity
            )
    return result


@given(st.lists(st.integers(0, 5), min_size=1, max_size=40), st.integers(1, 8))
@settings(deadline=None)
def test_each_long_span_has_one_window_centered_on_its_minimum(values, width):
    hashes = np.array(values, np.uint64) << 40
    ends = np.array([len(values)])
    windows = find_compact_windows(hashes, np.array([0]), ends, width).T
    for start in range(len(values)):
        for end in range(start + width, len(values) + 1):
            (center,) = (
                c for left, c, right in windows if left <= start <= c < end <= right
            )
            assert values[center] == min(values[start:end])


def test_removes_only_exact_and_near_duplicate_passages(spark, large_scale_plans):
    rng = random.Random(0)
    min_passage = prose(rng, 50)
    short_passage = prose(rng, 49)
    long_passage = generate_words(rng, 300)
    near_duplicate = [
        word if i % 60 != 30 else "other" for i, word in enumerate(long_passage)
    ]
    clean_rows = [
        (
            1,
            f"{prose(rng, 70)} {min_passage} x {short_passage} y {' '.join(long_passage)}",
        ),
        (2, f"before {short_passage} after {prose(rng, 200)}"),
        (3, " ".join([prose(rng, 60)] * 3)),
        *[(4, None), (5, ""), (6, "a b"), (None, min_passage), (None, min_passage)],
    ]
    long_text = prose(rng, 40_000)
    duplicate_rows = [
        (10, f" head\n{min_passage.replace(' ', '\t ').replace('b', 'B')}\n\ntail "),
        (11, f"head {' '.join(near_duplicate)} tail"),
        (12, f"{long_text} z {min_passage}"),
        *[(13, min_passage)] * 2,
        (13, "another text under the same id"),
    ]
    expected = [
        *((*row, 0) for row in clean_rows),
        (10, " head\ntail ", 50),
        (11, "head tail", 300),
        (12, f"{long_text} z ", 50),
        *[(13, "", 50)] * 2,
        (*duplicate_rows[-1], 0),
    ]
    rows = deduplicate_and_verify(spark, clean_rows + duplicate_rows)
    assert Counter(
        (row.doc_id, row.text, row.n_words_removed) for row in rows
    ) == Counter(expected)


def test_finds_exact_duplicates_despite_earlier_fragments(spark):
    rng = random.Random(1)
    passages = [generate_words(rng, 50) for _ in range(5)]
    fragments = [
        words[i : i + 20]
        for words in passages
        for i in (0, 10, 20, 30)
        for _ in range(12)
    ]
    texts = [" ".join([*words, *[f"pad{n}"] * 30]) for n, words in enumerate(fragments)]
    texts += [
        f"from{n} {' '.join(words)} to{n}" for n, words in enumerate(passages * 3)
    ]
    rows = deduplicate_and_verify(
        spark, list(enumerate(texts)), PassageSearchConfig(bands=1, band_size=1)
    )
    removed_counts = {row.doc_id: row.n_words_removed for row in rows if row.passages}
    assert removed_counts == dict.fromkeys(range(len(texts) - 10, len(texts)), 50)


def replace_words_at(words, positions, prefix):
    return [f"{prefix}-{i}" if i in positions else word for i, word in enumerate(words)]


@pytest.mark.parametrize("tile_words", [None, 300])
def test_finds_near_duplicates_despite_earlier_fragments_and_variants(
    spark, monkeypatch, tile_words
):
    if tile_words:
        monkeypatch.setattr(passage_dedup, "_TILE_WORDS", tile_words, raising=False)
    # The passages, their excerpts and their edited copies are synthetic test data.
    rng = random.Random(3)
    originals = [generate_words(rng, 80) for _ in range(12)]
    distractors = [
        [*generate_words(rng, 30), *words[i : i + 40], *generate_words(rng, 30)]
        for words in originals[:6]
        for i in [*range(0, 41, 5)] * 4
    ]
    distractors += [
        replace_words_at(words, range(n % 20, 80, 20), f"variant{n}")
        for words in originals[6:]
        for n in range(40)
    ]
    near_duplicates = [replace_words_at(words, [40], "near") for words in originals]
    texts = [
        " ".join(words)
        for words in distractors + originals + near_duplicates + near_duplicates
    ]
    rows = deduplicate_and_verify(spark, list(enumerate(texts)))
    removed_counts = [
        row.n_words_removed for row in sorted(rows, key=lambda row: row.doc_id)
    ]
    assert removed_counts[len(distractors) :] == [0] * 12 + [80] * 24


def test_search_continues_after_partial_match_with_group_leader(spark):
    # Synthetic data: each text is a near duplicate of the previous one, but the third is not
    # a near duplicate of the first.
    rng, texts = random.Random(4), []
    for _ in range(20):
        first = generate_words(rng, 120)
        second = replace_words_at(first, [70, 90, 110], "second")
        texts += [first, second, replace_words_at(second, [90], "third")]
    rows = list(enumerate(map(" ".join, texts)))
    with_first, without_first = (
        {
            row.doc_id: row.n_words_removed
            for row in deduplicate_and_verify(spark, input_rows)
        }
        for input_rows in (rows, [row for row in rows if row[0] % 3])
    )
    assert all(
        with_first[third_id] >= without_first[third_id] >= 90
        for third_id in range(2, 60, 3)
    )


def test_recall_at_similarity_threshold_is_at_least_90_percent(spark):
    rng = random.Random(2)
    originals = [generate_words(rng, 52) for _ in range(100)]
    edited = [[*words[:25], "other", *words[26:]] for words in originals]
    texts = [
        " ".join([prose(rng, 60), *words, prose(rng, 60)])
        for words in originals + edited
    ]
    matched_ids = [
        row.doc_id
        for row in deduplicate_and_verify(spark, list(enumerate(texts)))
        if row.passages
    ]
    assert min(matched_ids) >= 100 and len(matched_ids) >= 90


def test_high_recall_for_minimum_length_passages_at_similarity_threshold(spark):
    # The passages and their edited copies are synthetic test data.
    rng = random.Random(5)
    originals = [generate_words(rng, 50) for _ in range(1000)]
    edited = [[*words[:25], "other", *words[26:]] for words in originals]
    shingles = [
        (word_ngrams(a, 5), word_ngrams(b, 5))
        for a, b in zip(originals, edited, strict=True)
    ]
    assert all(len(a & b) / len(a | b) >= 0.8 for a, b in shingles)
    texts = [
        " ".join([prose(rng, 60), *words, prose(rng, 60)])
        for words in originals + edited
    ]
    matched_ids = [
        row.doc_id
        for row in deduplicate_and_verify(spark, list(enumerate(texts)))
        if row.passages
    ]
    assert min(matched_ids) >= 1000 and len(matched_ids) >= 975


def test_empty_input(spark):
    assert deduplicate_and_verify(spark, []) == []
