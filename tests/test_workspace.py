import pytest

from lakestage.workspace import Snapshot
from tests.support import assert_same_rows


def _count_snapshots(folder):
    return len(list(folder.glob("snapshot-*")))


def _snapshot_and_double_ids(df):
    return Snapshot.of(df).rows.selectExpr("2 * id AS id")


def test_of_work_keeps_only_input_and_result_snapshots(
    spark, hadoop_only_shared_folder
):
    input_snapshot = Snapshot.of(spark.range(3))

    result = Snapshot.of_work(
        lambda: _snapshot_and_double_ids(
            Snapshot.of_work(lambda: _snapshot_and_double_ids(input_snapshot.rows)).rows
        )
    )

    assert_same_rows(result.rows, [(0,), (4,), (8,)])
    assert_same_rows(input_snapshot.rows, [(0,), (1,), (2,)])
    assert _count_snapshots(hadoop_only_shared_folder) == 2


def test_failed_replacement_keeps_only_original_snapshot(
    spark, hadoop_only_shared_folder
):
    input_snapshot = Snapshot.of(spark.range(3))

    with pytest.raises(Exception, match="broken on purpose"):
        Snapshot.of_work(
            lambda: _snapshot_and_double_ids(input_snapshot.rows).filter(
                "raise_error('broken on purpose') IS NULL"
            ),
            input_snapshot,
        )

    assert_same_rows(input_snapshot.rows, [(0,), (1,), (2,)])
    assert _count_snapshots(hadoop_only_shared_folder) == 1
