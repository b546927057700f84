"""Tests that streaming results are independent of arrival order and restarts."""

import random
from contextlib import suppress

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lakestage.feeds import REPORTS
from lakestage.sinks.stored_table import StoredTable
from lakestage.streaming import jobs
from tests import by_hand
from tests.support import arrow_table, assert_same_rows, table_rows

SOURCES = {
    jobs.stream_route_files: "landed_files",
    jobs.stream_load_temperatures: "temperature_rows",
    jobs.stream_hourly_temperature: "temperature_rows",
    jobs.stream_latest_room_reading: "temperature_rows",
    jobs.stream_load_tweets: "tweet_lines",
    jobs.stream_hashtag_counts: "tweet_lines",
    jobs.stream_author_sessions: "tweet_lines",
}


@pytest.fixture
def run_in_instalments(spark, odd_dir, tmp_path, new_lake, monkeypatch):
    """Return a runner that streams a table's rows in random order across three files.

    The second run fails after its first commit and is then restarted.
    """
    original_commit = StoredTable.commit

    def commit_then_fail(table, paths, progress):
        original_commit(table, paths, progress)
        raise RuntimeError("stopped by the test")

    def run(job, table):
        lake = new_lake(odd_dir)
        rows = table_rows(odd_dir, table)
        random.Random(2).shuffle(rows)
        source_dir = tmp_path / f"{table}.parquet"
        source_dir.mkdir()
        for n in range(3):
            pq.write_table(arrow_table(table, rows[n::3]), source_dir / f"{n}.parquet")
            if n == 1:
                with monkeypatch.context() as patch, suppress(StreamingQueryException):
                    patch.setattr(StoredTable, "commit", commit_then_fail)
                    job(spark, str(tmp_path), lake)
                    pytest.fail("the run did not reach a commit")
            result_df = job(spark, str(tmp_path), lake)
        return result_df

    return run


def _expected_staged_reports(tables_dir):
    results = by_hand.validate_landed_files(
        table_rows(tables_dir, "landed_files"), REPORTS
    )
    return by_hand.expected_rows_after_load(
        table_rows(tables_dir, REPORTS.table), results
    )


def test_stream_loads_reports_incrementally(run_in_instalments, odd_dir):
    staged_df = run_in_instalments(jobs.stream_load_financials, "landed_files")
    assert_same_rows(staged_df, _expected_staged_reports(odd_dir))


def test_stream_loads_reports_in_single_batch(spark, sample_dir):
    assert_same_rows(
        jobs.stream_load_financials(spark, sample_dir),
        _expected_staged_reports(sample_dir),
    )
