"""Tests for the Maglev lookup table and shard writing."""

from collections import Counter

import pytest

from tapsift.llm.sharding import (
    assign_shards,
    build_maglev_table,
    make_shard_names,
    write_shards,
)
from tests.llm.support import collect_and_check_passthrough, documents
from tests.support import assert_rows_equal, get_physical_plan


def test_maglev_table_is_balanced_and_independent_of_shard_order():
    table = build_maglev_table(make_shard_names(10), 1_009)
    assert set(Counter(table).values()) == {100, 101}
    assert build_maglev_table(make_shard_names(10)[::-1], 1_009) == table


def test_adding_shard_reassigns_few_slots():
    before = build_maglev_table(make_shard_names(20))
    after = build_maglev_table(make_shard_names(21))
    assert sum(old != new for old, new in zip(before, after)) / len(before) < 1.2 / 21


@pytest.mark.parametrize(
    ("shards", "slots"), [("ab", 9), ("", 7), ("aa", 7), ("abc", 2)]
)
def test_rejects_invalid_shards_or_slot_count(shards, slots):
    with pytest.raises(ValueError):
        build_maglev_table(list(shards), slots)


def test_writes_each_row_once_to_its_assigned_shard(spark, tmp_path):
    rows = [(n, "x") for n in range(400)] + [(None, str(n)) for n in range(400)]
    rows += [(7, "x"), (7, None), (7, "y" * 500_000), (-(2**63), ""), (None, None)]
    sharded_df = assign_shards(documents(spark, rows), make_shard_names(4), slots=401)
    assert "Exchange hashpartitioning" not in get_physical_plan(sharded_df)
    written = collect_and_check_passthrough(
        write_shards(sharded_df, str(tmp_path / "shards"))
    )

    assert_rows_equal([(row.doc_id, row.text) for row in written], rows)
    shard_by_slot = build_maglev_table(make_shard_names(4), 401)
    assert all(row.shard == shard_by_slot[row.slot] for row in written)
    assert len({row.slot for row in written if row.doc_id == 7}) == 1
    assert max(Counter(row.shard for row in written).values()) < 1.2 * len(rows) / 4
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 4


def test_empty_input(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, []), ["only"], slots=2)
    assert write_shards(sharded_df, str(tmp_path / "shards")).collect() == []
