"""Tests for the quality rules' text counts and n-gram likelihood ratio."""

import math
import random
from collections import Counter

import pytest

from tapsift.llm.quality_rules import NgramRatios, apply_quality_rules, fit_ngram_ratios
from tests.llm.support import collect_and_check_passthrough, documents, prose, words_of
from tests.support import assert_rows_equal, get_physical_plan

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
NEUTRAL_NGRAM_RATIOS = NgramRatios((0.0,))


def counts_of(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n\n ",
        "a\r\na\r\na\n\n\n",
        "#*$%&|<> 𝒳\xa0y\x0bz\x1fw",
        "x " * 6,
    ]
    texts += ["".join(rng.choices("ab  \n", k=rng.randrange(120))) for _ in range(60)]
    texts += [prose(rng, 30_000) + " so it ends once more" * 2, "x" * 200_000]
    docs = documents(spark, [(None, text, None) for text in texts * 2])
    rows = collect_and_check_passthrough(
        apply_quality_rules(docs, NEUTRAL_NGRAM_RATIOS)
    )
    assert_rows_equal(
        [[row[name] for name in COUNT_COLUMNS] for row in rows],
        map(counts_of, texts * 2),
    )
    assert all(row.kept != row.base_failed for row in rows)


def test_thresholds_are_inclusive(spark):
    def make_repeated_text(n_filler_words):
        return "a b c d e " + " ".join(map(str, range(n_filler_words))) + " a b c d e"

    texts = [
        make_repeated_text(40),
        make_repeated_text(39),
        "1 2 3 4 5 6 7 8 9 10",
        "1 2 3 4 5 6 7 8 9",
    ]
    result_df = apply_quality_rules(
        documents(spark, enumerate(texts)), NEUTRAL_NGRAM_RATIOS, min_log_ratio=0
    )
    assert_rows_equal(
        result_df.select("doc_id", "kept"), enumerate([True, False, True, False])
    )


def test_multinomial_log_ratio_is_averaged_over_ngrams(spark):
    raw_df = documents(spark, [(1, "a b"), (2, "c c")])
    model = fit_ngram_ratios(raw_df, raw_df.filter("doc_id = 1"), smoothing=1)
    untrusted_log_ratio = (2 * math.log(1 / 2) + math.log(1 / 1.5)) / 3
    result_df = apply_quality_rules(raw_df, model).select("doc_id", "log_ratio")
    assert_rows_equal(
        result_df, [(1, math.log(2 / 1.5)), (2, untrusted_log_ratio)], tolerance=1e-4
    )


def test_keeps_unseen_prose_and_rejects_menus(spark):
    rng = random.Random(1)
    texts = [
        prose(rng, 150).replace(" ", " | " if n % 10 == 0 else " ") for n in range(300)
    ]
    docs = documents(spark, enumerate(texts))
    result_df = apply_quality_rules(
        docs, fit_ngram_ratios(docs, docs.filter("doc_id % 2 = 1"))
    )
    assert_rows_equal(
        result_df.filter("NOT kept").select("doc_id"), zip(range(0, 300, 10))
    )
    assert result_df.filter("base_failed").isEmpty()


def test_handles_empty_input_and_plan_has_no_python_udfs_or_shuffles(spark):
    empty_df = documents(spark, [])
    assert (
        fit_ngram_ratios(documents(spark, [(1, "a")]), empty_df) == NEUTRAL_NGRAM_RATIOS
    )
    assert (
        apply_quality_rules(empty_df, fit_ngram_ratios(empty_df, empty_df)).collect()
        == []
    )
    texts_df = spark.range(3).selectExpr("string(id) AS text")
    plan = get_physical_plan(apply_quality_rules(texts_df, NEUTRAL_NGRAM_RATIOS))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all(coalesce") <= 2


def test_buckets_must_be_a_power_of_two():
    with pytest.raises(ValueError, match="power of two"):
        fit_ngram_ratios(None, None, buckets=1_000)
