"""Exact value frequencies and the entropies derived from them.

A histogram is a long-format table with one row per group, field and value. The value is part of
the shuffle key, so a high-cardinality bucket (e.g. a billion spoofed sources) is distributed across
the cluster, while frequent values are pre-aggregated before the shuffle. Null counts as a distinct
value.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapsift.functions.statistics import shannon_entropy

FIELD_VALUE_COLUMNS = ("field_name", "field_value")

Fields = Sequence[str] | Mapping[str, Column | str]


def build_histogram(
    df: DataFrame, keys: Sequence[str], value: str, *aggs: Column
) -> DataFrame:
    """Group by ``keys`` and ``value`` and compute ``aggs``, defaulting to a row count ``n``."""
    return df.groupBy(*keys, value).agg(*(aggs or [F.count("*").alias("n")]))


def entropy(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute a column's ``row_count``, ``distinct_values`` and ``entropy`` (nats) per group."""
    return compute_histogram_entropy(build_histogram(df, keys, value), keys)


def compute_histogram_entropy(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute :func:`entropy` from a pre-aggregated table with one count ``n`` per value."""
    return histogram.groupBy(*keys).agg(
        F.sum("n").alias("row_count"),
        F.count("*").alias("distinct_values"),
        shannon_entropy(F.col("n")).alias("entropy"),
    )


def explode_fields(fields: Fields) -> Column:
    """Return a generator column that unpivots fields into (``field_name``, ``field_value``) rows.

    ``fields`` lists column names, or maps field names to columns. Values are cast to strings.
    """
    field_map = (
        fields if isinstance(fields, Mapping) else {name: name for name in fields}
    )
    exprs = []
    for name, value in field_map.items():
        exprs += [
            F.lit(name),
            (F.col(value) if isinstance(value, str) else value).cast("string"),
        ]
    return F.stack(F.lit(len(field_map)), *exprs).alias(*FIELD_VALUE_COLUMNS)


def build_field_histograms(
    df: DataFrame, keys: Sequence[str], fields: Fields, pivoted: bool = False
) -> DataFrame:
    """Count the values of several fields in one scan.

    Returns the keys, ``field_name``, ``field_value`` and ``n``. With ``pivoted``, a count column
    named after each field replaces ``field_name`` and ``n``. A value shared by several fields, such
    as a port seen in both directions, then takes only one row.
    """
    unpivoted = df.select(*keys, explode_fields(fields))
    if pivoted:
        counts = (
            F.count_if(F.col("field_name") == name).alias(name) for name in fields
        )
        return build_histogram(unpivoted, keys, "field_value", *counts)
    return build_histogram(unpivoted, [*keys, "field_name"], "field_value")


def entropy_by_field(df: DataFrame, keys: Sequence[str], fields: Fields) -> DataFrame:
    """Compute :func:`entropy` for several fields in one scan, with a row per ``field_name``."""
    return compute_histogram_entropy(
        build_field_histograms(df, keys, fields), [*keys, "field_name"]
    )


def merge_histograms(
    histograms: DataFrame, keys: Sequence[str], count_cols: Iterable[str] = ("n",)
) -> DataFrame:
    """Merge field histograms by ``keys``, summing their counts and ``bytes`` if present.

    For pivoted histograms, pass the field names as ``count_cols``.
    """
    field_cols = [col for col in FIELD_VALUE_COLUMNS if col in histograms.columns]
    sums = [
        F.sum(col).alias(col)
        for col in (*count_cols, "bytes")
        if col in histograms.columns
    ]
    return histograms.groupBy(*keys, *field_cols).agg(*sums)


def count_for_field(field: str) -> Column:
    """Return a histogram row's count if it belongs to ``field``, otherwise null."""
    return F.when(F.col("field_name") == field, F.col("n"))


def entropy_columns(fields: Fields) -> list[Column]:
    """Return one entropy aggregate per histogram field, aliased to the field name."""
    return [shannon_entropy(count_for_field(name)).alias(name) for name in fields]


def compute_field_entropies(
    histograms: DataFrame, keys: Sequence[str], fields: Fields
) -> DataFrame:
    """Compute each group's ``row_count`` and one entropy column per field.

    ``histograms`` is the output of :func:`build_field_histograms`.
    """
    row_count = F.sum(count_for_field(next(iter(fields)))).alias("row_count")
    return histograms.groupBy(*keys).agg(row_count, *entropy_columns(fields))
