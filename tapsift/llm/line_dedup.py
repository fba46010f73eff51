"""Removal of boilerplate: lines that too large a share of one site's pages have in common.

Everything runs as built-in functions. Only hashes of lines are counted, after a partial
aggregation, and the pages are then edited in place without being taken apart.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapsift.functions.arrays import binary_search_floor
from tapsift.functions.names import unique_column_name
from tapsift.llm.columns import WORD_PATTERN, let
from tapsift.operators.joins import lookup_join
from tapsift.workspace import materialize


def find_boilerplate_lines(
    pages: DataFrame, host: Column | str, max_ratio: float = 0.02, min_pages: int = 3
) -> DataFrame:
    """The ``site`` and ``line`` hashes, with ``n_pages`` and ``site_pages``, of all boilerplate.

    A line is boilerplate on a site if it is on more than ``max_ratio`` of the site's pages, and
    on at least ``min_pages``, which protects sites with few pages.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    lines = F.transform(F.filter(_lines(), _has_word), _line_key)
    # Every page also yields one null, so the same aggregation counts the pages of each site.
    keys = F.array_append(
        F.coalesce(F.array_distinct(lines), F.array()), F.lit(None).cast("long")
    )
    is_total = F.col("line").isNull()
    counts = materialize(
        pages.select(_site_key(host).alias("site"), F.explode(keys).alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") >= min_pages)
    )
    totals = counts.filter(is_total).select(
        "site", F.col("n_pages").alias("site_pages")
    )
    shares = lookup_join(counts.filter(~is_total), totals, ["site"])
    return shares.filter(F.col("n_pages") / F.col("site_pages") > max_ratio)


def drop_boilerplate(
    pages: DataFrame,
    host: Column | str,
    max_ratio: float = 0.02,
    min_pages: int = 3,
    spare_whole_pages: bool = False,
) -> DataFrame:
    """Remove each site's boilerplate lines from ``text``, and add ``n_lines_removed``.

    ``host`` names the site, for example ``try_parse_url(url, 'HOST')``; null hosts form one site.
    Lines end at line feeds and compare without the white space around them. Lines without a word
    always stay, and so does a line exactly on the ratio. Every row is a page, so repeated rows
    each count, but a line counts once per page. All rows are returned: a null text stays null,
    and a page of nothing but boilerplate becomes empty.

    That is also the fate of every copy of a page that a site repeats often enough. With
    ``spare_whole_pages``, a page that would lose all its words is left as it is, so that a later
    dedup of documents can keep one of the copies.

    A site's list of boilerplate cannot be longer than its mean page, in lines, divided by
    ``max_ratio``, however many pages it has. It is searched by bisection, so very long pages
    cost no more per line than short ones.
    """
    site, listed, kept = (
        unique_column_name(hint, pages) for hint in ("site", "listed", "kept")
    )
    lists = (
        find_boilerplate_lines(pages, host, max_ratio, min_pages)
        .groupBy(F.col("site").alias(site))
        .agg(F.sort_array(F.collect_list("line")).alias(listed))
    )

    def stays(line: Column) -> Column:
        is_unlisted = let(
            _line_key(line), lambda key: binary_search_floor(F.col(listed), key) != key
        )
        return F.col(listed).isNull() | is_unlisted

    rest = F.filter(_lines(), stays)
    if spare_whole_pages:
        rest = let(
            rest, lambda own: F.when(F.exists(own, _has_word), own).otherwise(_lines())
        )
    removed = F.coalesce(F.array_size(_lines()) - F.array_size(kept), F.lit(0)).cast(
        "long"
    )
    return (
        lookup_join(pages.withColumn(site, _site_key(host)), lists, [site], "left")
        .withColumn(kept, rest)
        .withColumns({"text": F.array_join(kept, "\n"), "n_lines_removed": removed})
        .drop(site, listed, kept)
    )


def _lines() -> Column:
    return F.split("text", "\n")


def _has_word(line: Column) -> Column:
    return line.rlike(WORD_PATTERN)


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\v\f\r")))


def _site_key(host: Column | str) -> Column:
    return F.xxhash64(host)
