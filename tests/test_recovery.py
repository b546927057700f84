"""Tests for task retries and for persisting intermediate results in the shared checkpoint directory."""

import pytest
from pyspark import TaskContext

from lakestage import workspace
from lakestage.feeds import FEEDS
from lakestage.operators import tasks
from lakestage.plans.pipeline.jobs import run_all_feeds
from lakestage.sinks import csv_files
from tests import by_hand
from tests.support import assert_same_rows, local_path, table_rows


def test_run_recovers_when_each_file_task_fails_after_processing(
    spark, odd_dir, new_lake, monkeypatch
):
    original_map_batches = tasks.map_batches

    def map_batches_failing_once(rows, task, schema):
        def flaky_task(batches):
            yield from task(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("stopped by the test")

        return original_map_batches(rows, flaky_task, schema)

    for module in (tasks, csv_files):
        monkeypatch.setattr(module, "map_batches", map_batches_failing_once)
    lake = new_lake()
    landed_files = table_rows(odd_dir, "landed_files")

    run_all_feeds(spark, odd_dir, lake)

    routed_paths = [
        (path,) for feed in FEEDS for path in by_hand.routed_texts(landed_files, feed)
    ]
    assert_same_rows(lake.routed_files().read().select("path"), routed_paths)
    for feed in FEEDS:
        expected = by_hand.expected_rows_after_load(
            [], by_hand.validate_landed_files(landed_files, feed)
        )
        assert_same_rows(lake.staging(feed).read(), expected)


def test_snapshot_is_stored_in_checkpoint_dir_and_deleted_on_exit(spark):
    with workspace.Snapshot.of(spark.range(3)) as snapshot:
        snapshot_dir = local_path(snapshot.folder)
        assert str(snapshot_dir.parent) == spark.conf.get(workspace.CHECKPOINT_SETTING)
        assert snapshot.metrics["n_rows"] == snapshot.rows.count() == 3
    assert not snapshot_dir.exists()


def test_checkpoints_use_directory_from_session_config(
    spark, hadoop_only_shared_folder
):
    for _ in range(2):
        workspace.checkpoint_eagerly(spark.range(3))
    (checkpoint_dir,) = hadoop_only_shared_folder.iterdir()
    assert len(list(checkpoint_dir.iterdir())) == 2


def test_snapshots_require_only_hadoop_filesystem_access(
    spark, hadoop_only_shared_folder
):
    with workspace.Snapshot.of(spark.range(3)) as snapshot:
        assert snapshot.rows.count() == 3
        assert len(list(hadoop_only_shared_folder.glob("snapshot-*"))) == 1
    assert not list(hadoop_only_shared_folder.glob("snapshot-*"))
