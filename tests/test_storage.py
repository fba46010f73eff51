"""Tests for atomic commits, keyed table upserts and workspace directories."""

import math
import uuid
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tapsift import workspace
from tapsift.filesystem import TemporaryFolder
from tapsift.plans.detection import run_log_detection, run_table_detection
from tapsift.sources.commits import CommitLog, KeyedTable
from tests.support import (
    assert_rows_equal,
    at,
    make_df,
)


def pairs(spark, *rows):
    return make_df(spark, rows, "key string, value int")


def test_commit_is_atomic(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    with pytest.raises(InterruptedError), commit_log.commit(0) as pending_commit:
        pending_commit.write("first", spark.range(3))
        raise InterruptedError
    assert commit_log.numbers() == []
    with pytest.raises(FileNotFoundError):
        commit_log.read("first")

    with commit_log.commit(0) as pending_commit:
        pending_commit.write("first", spark.range(2))
        pending_commit.note["label"] = "é\t"
    assert (commit_log.read("first").count(), commit_log.note(0)) == (
        2,
        {"label": "é\t"},
    )
    with pytest.raises(FileExistsError), commit_log.commit(0):
        pass


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    expected = {}
    for changes in ({"a": 1, None: 2}, {"a": None}, {}, {"b": 4, None: 5}, {"a": 6}):
        table.upsert(pairs(spark, *changes.items()))
        expected |= changes
        assert_rows_equal(table.read(), expected.items())


def test_failed_or_replayed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(pairs(spark, ("a", 1)), version=0)
    table.upsert(pairs(spark, ("a", 2)), version=0)
    failing_expr = F.when(
        F.col("key") == "b", F.raise_error(F.lit("stopped"))
    ).otherwise(3)
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(
            pairs(spark, ("a", 0), ("b", 0))
            .repartition(2)
            .withColumn("value", failing_expr)
        )
    assert_rows_equal(table.read(), [("a", 1)])


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark):
    unscoped_df = workspace.materialize(spark.range(2))
    with workspace.scratch_scope(spark):
        scoped_path = Path(
            urlparse(workspace.materialize(spark.range(2)).inputFiles()[0]).path
        )
        assert scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert scoped_path.exists()
    assert not scoped_path.exists()
    assert unscoped_df.count() == 2


@pytest.mark.parametrize(
    "master", ["yarn", "spark://leader:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_never_falls_back_to_local_root(master, monkeypatch):
    monkeypatch.setattr(workspace, "_local_roots", ["/offered"])
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///c/"}
    )
    assert workspace.get_shared_root(configured_session) == "hdfs:///c"


def test_local_session_requires_explicitly_configured_root(monkeypatch):
    monkeypatch.setattr(workspace, "_local_roots", [])
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(session)
    workspace.set_local_root("/offered")
    assert workspace.get_shared_root(session) == "/offered"


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TemporaryFolder(spark, str(tmp_path))
