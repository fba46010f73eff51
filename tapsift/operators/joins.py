"""A many-to-one join that handles skewed join keys by broadcasting or salting."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapsift.functions.names import unique_column_name
from tapsift.workspace import estimate_size_bytes, materialize

_HOT_KEY_FRACTION = 0.002


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, with a lookup table that has few rows per key.

    A lookup within the session's broadcast threshold is broadcast. One estimated to be larger is
    materialized first, since Spark greatly overestimates the size of filters and aggregates. If it
    is still too large, an extra pass over the join keys finds the hot keys (at most a few hundred).
    Their fact rows are salted with as many salt values as there are shuffle partitions, and only
    their lookup rows are replicated for every salt value.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    if not fits_broadcast(lookup) and not _is_file_scan(lookup):
        lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)

    key_hash = F.xxhash64(*on)
    hot_keys = (
        facts.select(key_hash.alias("key"))
        .freqItems(["key"], _HOT_KEY_FRACTION)
        .first()[0]
    )
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(key_hash.isin(hot_keys), num_partitions).otherwise(1)
    # Match key types so both sides hash identically. Spark cannot cast to non-nullable nested types.
    schema = facts.schema.toNullable()
    cast_lookup = lookup.withColumns(
        {key: F.col(key).cast(schema[key].dataType) for key in on}
    )
    salt_col = unique_column_name("lane", facts, lookup)
    salted_facts = facts.withColumn(salt_col, (_salt(facts) % num_salts).cast("int"))
    salted_lookup = cast_lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(salted_lookup, [*on, salt_col], how).drop(salt_col)


def _is_file_scan(df: DataFrame) -> bool:
    """Return whether ``df`` only selects columns from files, making its size estimate reliable."""
    plan = df._jdf.queryExecution().optimizedPlan()
    scan = plan.child() if plan.nodeName() == "Project" else plan
    return scan.nodeName() == "LogicalRelation" and bool(df.inputFiles())


def _salt(facts: DataFrame) -> Column:
    """Return a salt that distributes even duplicate rows and is deterministic across task retries.

    Rows read directly from files have a stable position in their input split. After a shuffle only
    their partition ID is stable.
    """
    plan = facts._jdf.queryExecution().executedPlan().toString()
    if facts.inputFiles() and not re.search(r"\bExchange\b", plan):
        return F.spark_partition_id() + F.monotonically_increasing_id() % (1 << 33)
    return F.spark_partition_id()
