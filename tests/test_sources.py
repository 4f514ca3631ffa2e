"""Tests for scratch directories, replays and concurrent actions."""

from __future__ import annotations

import time
from types import SimpleNamespace

import pytest

from tests.support import timestamp_at, make_df, rows
from tillflow.concurrency import together
from tillflow.sources.folders import Folder, materialize, shared_root
from tillflow.sources.replay import Replay


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a minimal stub of a cluster SparkSession for resolving the shared directory."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    assert (
        shared_root(fake_cluster_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(fake_cluster_session({}))


def test_materialize_writes_under_shared_root(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(shared_root(spark).removeprefix("file:") in path for path in files)


def test_staging_cleans_up_only_its_own_directory(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.mark("neighbour")
    with folder.staging() as staging_dir:
        staging_dir.mark("work")
    assert folder.names() == ["neighbour"]


def test_replay_writes_each_row_once_in_time_order_across_tables(spark, tmp_path):
    early_rows = [(timestamp_at(second), "early") for second in [*range(30), 5, 5]]
    late_rows = [(timestamp_at(second), "late") for second in range(25, 60)]
    schema = "moment timestamp, name string"
    replay = Replay(
        str(tmp_path),
        make_df(spark, schema, early_rows),
        make_df(spark, schema, late_rows),
    )
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true")

    snapshots = []
    replay.run(
        lambda: snapshots.append(rows(reader.parquet(*replay.inboxes))), slices=4
    )

    assert snapshots[-1] == sorted(early_rows + late_rows)
    assert len({len(snapshot) for snapshot in snapshots}) == 4
    assert all(snapshot == snapshots[-1][: len(snapshot)] for snapshot in snapshots)


def test_concurrent_action_error_is_raised_after_other_actions_complete(spark):
    completed = []

    def run_slow_action() -> None:
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        together(spark, lambda: 1 / 0, run_slow_action)
    assert completed == ["slow"]
