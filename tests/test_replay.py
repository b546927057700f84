"""Tests for repairing and replaying quarantined records, using synthetic input files."""

import json
from datetime import datetime

import pytest

from lakestage.feeds import REPORTS, TEMPERATURES
from lakestage.plans.pipeline import jobs
from lakestage.plans.staging.replay import replay_feed, get_replay_log
from lakestage.sinks.stored_table import StoredTable
from tests.odd_tables import TABLE_HEADER
from tests.support import assert_same_rows, write_tables

# (id, raw temperature, expected replay outcome, expected repaired value)
READINGS = [
    ("a", "20", None, None),
    ("a", " 20 °C ", "present", 20.0),
    ("b", '"21,5"', "loaded", 21.5),
    ("b", "21.50°C", "present", 21.5),
    ("c", '"1,234"', "quarantined", None),
    ("c", "°C", "quarantined", None),
    ("c", "7%", "quarantined", None),
    ("c", "7°C,too wide", "quarantined", None),
]


@pytest.fixture(scope="module")
def refusing_dir(tmp_path_factory):
    records = [f"{reading_id},hall,,{temp},In\n" for reading_id, temp, _, _ in READINGS]
    subsidiary_rows = [
        ["1", "PT Aru", *[None] * 4, assets, None, None, "51,5 %"]
        for assets in ("7", "-")
    ]
    files = {
        "a.csv": "".join(["id,room_id,noted_date,temp,in_out\n", *records]),
        "a.pdf": json.dumps(
            [{"page": 1, "header": TABLE_HEADER, "rows": subsidiary_rows}] * 3
        ),
        "a.csv.txt": "[2026-03-01 08:00:00]|u|fine\n",
        "a.txt.txt": "\n[2026-03-01 08:00:00]|u|fine\n\n[2026-02-30 08:00:00]|u|no such day",
    }
    landed_files = [
        (path, datetime(2026, 3, 1), text.encode()) for path, text in files.items()
    ]
    return write_tables(tmp_path_factory.mktemp("refusing"), landed_files=landed_files)


def test_replay_interrupted_after_each_commit_matches_uninterrupted_run(
    spark, refusing_dir, new_lake, monkeypatch
):
    lake = new_lake()
    original_commit = StoredTable.commit
    jobs.run_all_feeds(spark, refusing_dir, lake)

    def commit_then_fail(table, paths, progress):
        original_commit(table, paths, progress)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "commit", commit_then_fail)
        for _ in range(2):
            with pytest.raises(RuntimeError, match="stopped by the test"):
                replay_feed(lake, TEMPERATURES)

    expected = [
        ("a.csv", record_no, TEMPERATURES.table, outcome, value, 2)
        for record_no, (_, _, outcome, value) in enumerate(READINGS, 1)
        if outcome
    ]
    expected += [("a.pdf", 1, REPORTS.table, "loaded", 51.5, 1)]
    expected += [("a.pdf", 2, REPORTS.table, "quarantined", None, 1)]
    expected += [("a.txt.txt", 2, "tweet_data", "quarantined", None, 1)]
    for _ in range(2):
        assert_same_rows(
            jobs.replay_refused_records(spark, refusing_dir, lake), expected
        )

    staged_df = lake.staging(TEMPERATURES).read().select("id", "temp")
    assert_same_rows(staged_df, [("a", 20.0), ("b", 21.5)])
    raw_values_df = get_replay_log(lake, TEMPERATURES).read().selectExpr("fields[3]")
    assert_same_rows(raw_values_df, [(" 20 °C ",), ("21,5",), ("21.50°C",)])
    quarantined_df = (
        lake.refused_records(TEMPERATURES).read().select("record_no", "reason")
    )
    assert_same_rows(
        quarantined_df, [*((n, "bad_value") for n in (5, 6, 7)), (8, "too_many_fields")]
    )


def test_replay_without_quarantined_records(spark, empty_dir):
    assert_same_rows(jobs.replay_refused_records(spark, empty_dir), [])
