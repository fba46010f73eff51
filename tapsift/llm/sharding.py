"""Document sharding using a lookup table whose slots are assigned to shards round-robin.

This is the consistent hashing of Eisenbud et al., "Maglev: A Fast and Reliable Software Network
Load Balancer" (NSDI 2016). Slots are balanced across shards to within one slot, and adding or
removing a shard reassigns little more than that shard's share.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapsift.functions.names import unique_column_name

# The lookup table is broadcast, so its size is capped. Use at least 100 slots per shard.
DEFAULT_SLOTS = 65_537
MAX_SLOTS = 1 << 22


def make_shard_names(n_shards: int) -> list[str]:
    """Return numbered shard names that remain stable when more shards are added."""
    return [f"shard-{index:05d}" for index in range(n_shards)]


def build_maglev_table(shards: Sequence[str], slots: int = DEFAULT_SLOTS) -> list[str]:
    """Return the shard assigned to each slot, independent of the order of ``shards``.

    In round-robin order, each shard claims the first free slot in its own permutation of the table.
    """
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % d == 0 for d in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}")
    if not 1 <= len(set(shards)) == len(shards) <= slots:
        raise ValueError(
            "shards must be distinct names, at least one and at most one per slot"
        )
    shard_by_slot: dict[int, str] = {}
    round_robin = cycle(
        [(shard, _iter_slot_preferences(shard, slots)) for shard in sorted(shards)]
    )
    for shard, preferences in islice(round_robin, slots):
        shard_by_slot[
            next(slot for slot in preferences if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(slots)]


def assign_shards(
    docs: DataFrame,
    shards: Sequence[str],
    key: Column | None = None,
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns using one hash and a broadcast join, without a shuffle.

    Rows with the same ``key``, including duplicates, go to the same shard. The key defaults to
    ``doc_id``, falling back to ``text`` so that null ids do not skew a single shard. Text length
    and nulls in other columns have no effect.
    """
    default_key = (
        F.col("doc_id").cast("long"),
        F.when(F.col("doc_id").isNull(), F.col("text")),
    )
    slot = F.pmod(
        F.xxhash64(*(default_key if key is None else [key])), F.lit(slots)
    ).cast("int")
    slot_col = unique_column_name("slot", docs)
    shard_col = unique_column_name("shard", docs)
    shard_by_slot = build_maglev_table(shards, slots)
    table = pa.table(
        {slot_col: pa.array(range(slots), pa.int32()), shard_col: shard_by_slot}
    )
    lookup_df = F.broadcast(docs.sparkSession.createDataFrame(table))
    return (
        docs.join(lookup_df, slot == F.col(slot_col), "left")
        .withColumns({"slot": F.col(slot_col), "shard": F.col(shard_col)})
        .drop(slot_col, shard_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table partitioned by ``shard`` and return a DataFrame that reads it.

    Large shards are split across tasks, so no task has to hold one in full. Empty shards get no
    partition directory.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _iter_slot_preferences(shard: str, slots: int) -> Iterator[int]:
    """Iterate slots in preference order. ``slots`` is prime, so a fixed stride visits them all."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:16])
    skip = int.from_bytes(digest[16:])
    return (step % slots for step in count(offset % slots, skip % (slots - 1) + 1))
