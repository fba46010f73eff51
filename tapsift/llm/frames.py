"""Join and window helpers that avoid shuffling document text and mitigate key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapsift.functions.names import unique_column_name
from tapsift.workspace import materialize

# The largest prime below 2**26, so a key bitmap has at most 2**20 words of 64 bits.
_BITMAP_BITS = 67_108_859

HOT_KEY_SAMPLE_FRACTION = 0.01
_HOT_KEY_MIN_SAMPLED_ROWS = 16
_MAX_HOT_KEYS = 100_000


def split_by_bitmap_filter(
    df: DataFrame, lookup: DataFrame, key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``lookup`` and the rest.

    The filter is a bounded-size bitmap over the integer keys. It allows false positives, so it
    must be followed by an exact join. Rows with null keys go to the second DataFrame.
    """
    word_col = unique_column_name("word", df)
    bits_col = unique_column_name("bits", df)
    slot = F.pmod(key.cast("long"), F.lit(_BITMAP_BITS))
    word_index = F.shiftright(slot, 6)
    bit_index = (slot % 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = lookup.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    probed = df.join(F.broadcast(bitmap), word_index == F.col(word_col), "left")
    may_match = F.coalesce(F.bit_get(bits_col, bit_index) == 1, F.lit(False))
    return probed.filter(may_match).drop(word_col, bits_col), probed.filter(
        ~may_match
    ).drop(word_col, bits_col)


def among(docs: DataFrame, included: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in the materialized table ``included``.

    A bitmap prefilter drops most non-matching rows before the shuffle.
    """
    ids = included.select("doc_id")
    candidates = split_by_bitmap_filter(docs, ids, F.col("doc_id"))[0]
    if (in_range := _get_collision_free_range(ids)) is not None:
        return candidates.filter(in_range)
    return candidates.join(ids, "doc_id", "left_semi")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is null or not in the materialized table ``excluded``."""
    ids = excluded.select("doc_id")
    candidates, unmatched = split_by_bitmap_filter(docs, ids, F.col("doc_id"))
    if (in_range := _get_collision_free_range(ids)) is not None:
        return unmatched.unionByName(candidates.filter(~in_range))
    return unmatched.unionByName(candidates.join(ids, "doc_id", "left_anti"))


def join_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left-join sparse, materialized annotations on ``doc_id``, shuffling only possible matches."""
    join_key = unique_column_name("noted", docs, annotations)
    candidates, unmatched = split_by_bitmap_filter(docs, annotations, F.col("doc_id"))
    renamed = annotations.withColumnRenamed("doc_id", join_key)
    joined = candidates.join(renamed, F.col("doc_id") == F.col(join_key), "left").drop(
        join_key
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


def add_group_leader(
    df: DataFrame, key: str, rank: Column, sample: DataFrame
) -> DataFrame:
    """Keep rows whose ``key`` occurs more than once, adding the key's minimum rank as ``leader``.

    This shuffles the rows once, whereas an aggregation and a join would shuffle them twice.
    ``sample`` holds ``HOT_KEY_SAMPLE_FRACTION`` of the rows and only affects partitioning: its hot
    keys are salted through the ``lane`` column, and the per-salt minimums are then combined.
    """
    hot_keys = materialize(
        sample.groupBy(key)
        .count()
        .filter(F.col("count") >= _HOT_KEY_MIN_SAMPLED_ROWS)
        .orderBy(F.desc("count"), key)
        .limit(_MAX_HOT_KEYS)
        .select(key, F.ceil(F.sqrt("count")).alias("lanes"))
    )
    salted_window = Window.partitionBy(key, "lane")
    with_leaders = materialize(
        df.join(F.broadcast(hot_keys), key, "left")
        .withColumn("lane", F.pmod(F.xxhash64(rank), "lanes"))
        .drop("lanes")
        # The window's implicit shuffle would also carry the rank, which duplicates other columns.
        .repartition(key, "lane")
        .withColumns(
            {
                "leader": F.min(rank).over(salted_window),
                "members": F.count("*").over(salted_window),
            }
        )
        .filter((F.col("members") > 1) | F.col("lane").isNotNull())
        .drop("members")
    )
    hot_key_leaders = (
        with_leaders.filter(F.col("lane").isNotNull())
        .groupBy(key)
        .agg(F.min("leader").alias("lowest"))
    )
    return (
        with_leaders.join(F.broadcast(hot_key_leaders), key, "left")
        .withColumn("leader", F.coalesce("lowest", "leader"))
        .drop("lane", "lowest")
    )


def total_before(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the exclusive running sum of ``value`` within each group, using only built-in functions.

    The rows are range-partitioned. One window runs within each partition and another over a
    group's partition totals, so no task has to hold an entire group. ``df`` is read twice.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )

    def sum_preceding(
        amount: Column,
        partition_cols: Sequence[Column | str],
        order_cols: Sequence[Column | str],
    ):
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(amount).over(window) - amount

    # A struct makes the join key null-safe: structs compare equal even when their fields are null.
    keyed = partitioned.withColumn("group", F.struct(F.lit(0).alias("all"), *group_by))
    partition_totals = keyed.groupBy("group", "slice").agg(F.sum(value).alias("total"))
    offsets = partition_totals.withColumn(
        output_col, sum_preceding(F.col("total"), ["group"], ["slice"])
    ).drop("total")
    return (
        keyed.join(offsets, ["group", "slice"])
        .withColumn(
            output_col,
            F.col(output_col) + sum_preceding(value, ["group", "slice"], order_by),
        )
        .drop("group", "slice")
    )


def _get_collision_free_range(ids: DataFrame) -> Column | None:
    """Return a predicate for the id range, or None if ids within it could collide in the bitmap."""
    min_id, max_id = ids.agg(F.min("doc_id"), F.max("doc_id")).first()
    if min_id is not None and max_id - min_id >= _BITMAP_BITS:
        return None
    return F.col("doc_id").between(min_id, max_id)
