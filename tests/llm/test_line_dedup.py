"""Tests for boilerplate removal based on each line's document frequency within a site."""

from pyspark.sql import functions as F

from tapsift.llm.line_dedup import drop_boilerplate
from tests.llm.support import collect_and_check_passthrough, documents
from tests.support import assert_rows_equal, make_df, get_physical_plan


def test_removes_line_only_from_sites_where_it_exceeds_max_ratio(
    spark, large_scale_plans
):
    long_text = "\n".join(map(str, range(20_000)))
    pages = [
        ("a", "menu\nhalf\n\nown\nmenu", "half\n\nown", 2),
        ("a", " menu\r\nhalf\n\nMenu", "half\n\nMenu", 1),
        ("a", "half\nmenu\n", "half\n", 1),
        ("a", "menu", "", 1),
        ("a", None, None, 0),
        ("a", "", "", 0),
        ("b", "menu\nmenu\nmenu", "menu\nmenu\nmenu", 0),
        ("b", "menu", "menu", 0),
        *[(None, long_text, "", 20_000)] * 2,
        (None, f"menu\n{long_text}", "menu", 20_000),
    ]
    docs = documents(spark, [(None, text, site) for site, text, _, _ in pages])
    rows = collect_and_check_passthrough(
        drop_boilerplate(docs, "source", max_ratio=0.5)
    )
    actual = [(row.source, row.text, row.n_lines_removed) for row in rows]
    assert_rows_equal(
        actual, [(site, cleaned, n_removed) for site, _, cleaned, n_removed in pages]
    )


def test_groups_by_url_host_without_shuffling_pages(spark):
    rows = [(f"https://{'ab'[n > 2]}.example.org/{n}", f"home\n{n}") for n in range(5)]
    host = F.try_parse_url("url", F.lit("HOST"))
    cleaned_df = drop_boilerplate(make_df(spark, rows, "url string, text string"), host)
    assert_rows_equal(
        cleaned_df.select("text"), zip(["0", "1", "2", "home\n3", "home\n4"])
    )
    assert "Python" not in get_physical_plan(
        cleaned_df
    ) and "SortMergeJoin" not in get_physical_plan(cleaned_df)


def test_empty_input(spark):
    assert drop_boilerplate(documents(spark, []), "source").collect() == []
