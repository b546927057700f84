import io

import pytest

from lakestage.feeds import FEEDS, REPORTS, TEMPERATURES, TWEETS
from lakestage.plans.landing.routing import route_files
from lakestage.plans.pipeline import jobs
from lakestage.plans.pipeline.run import run_pipeline, structure_feed
from lakestage.plans.staging.loading import RefusedRecordsError
from lakestage.sinks.raw_zone import PIECE_BYTES_SETTING
from lakestage.sources.tables import read_table
from lakestage.storage import Folder
from tests import by_hand
from tests.support import (
    assert_same_rows,
    files_in,
    local_path,
    table_rows,
    collect_tuples,
)

LOAD_JOBS = {
    REPORTS: jobs.load_financial_feed,
    TEMPERATURES: jobs.load_temperature_feed,
    TWEETS: jobs.load_tweet_feed,
}


def _expected_rows_after_run(tables_dir, feed):
    results = by_hand.validate_landed_files(
        table_rows(tables_dir, "landed_files"), feed
    )
    return by_hand.expected_rows_after_load(table_rows(tables_dir, feed.table), results)


def _expected_summary(feed, landed_files, existing_rows):
    results = by_hand.validate_landed_files(landed_files, feed)
    n_accepted = sum(bool(result.row) for result in results)
    n_after = len(by_hand.expected_rows_after_load(existing_rows, results))
    counts = (
        n_accepted,
        len(results) - n_accepted,
        len(existing_rows),
        n_after - len(existing_rows),
        n_after,
    )
    return feed.table, len(by_hand.routed_texts(landed_files, feed)), *counts


def _n_distinct(rows):
    return len(
        {tuple("nan" if value != value else value for value in row) for row in rows}
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.table)
def test_loads_feed_with_small_file_splits(spark, odd_dir, configure, feed):
    configure({PIECE_BYTES_SETTING: 97})
    assert_same_rows(
        LOAD_JOBS[feed](spark, odd_dir), _expected_rows_after_run(odd_dir, feed)
    )


def test_run_loads_all_feeds_and_is_idempotent(spark, tables_dir, new_lake):
    lake = new_lake(tables_dir)
    landed_files = table_rows(tables_dir, "landed_files")
    assert_same_rows(
        jobs.run_all_feeds(spark, tables_dir, lake),
        [
            _expected_summary(feed, landed_files, table_rows(tables_dir, feed.table))
            for feed in FEEDS
        ],
    )
    assert_same_rows(
        jobs.run_all_feeds(spark, tables_dir, lake),
        [
            _expected_summary(feed, [], _expected_rows_after_run(tables_dir, feed))
            for feed in FEEDS
        ],
    )
    for feed in FEEDS:
        assert_same_rows(
            lake.staging(feed).read(), _expected_rows_after_run(tables_dir, feed)
        )


def test_rejected_record_fails_run_only_in_strict_mode(spark, odd_dir, new_lake):
    lake = new_lake(odd_dir)
    landed_df = read_table(spark, odd_dir, "landed_files")
    with pytest.raises(RefusedRecordsError, match="tweet_data refuses"):
        run_pipeline(landed_df, lake, feeds=[TWEETS], strict=True)
    assert_same_rows(lake.staging(TWEETS).read(), table_rows(odd_dir, TWEETS.table))

    run_pipeline(landed_df, lake, feeds=[TWEETS])
    assert_same_rows(
        lake.staging(TWEETS).read(), _expected_rows_after_run(odd_dir, TWEETS)
    )


def test_output_name_collision_does_not_overwrite_unloaded_rows(
    spark, tmp_path, new_lake
):
    lake = new_lake()
    landing_dir = Folder.at(spark, tmp_path)
    (tmp_path / "a.txt.txt").write_text("|u|first")
    route_files(landing_dir, lake)
    structure_feed(lake, TWEETS)
    (tmp_path / "a.csv.txt").write_text("|u|second")

    assert run_pipeline(landing_dir, lake, feeds=[TWEETS]).first().rows_accepted == 2
    assert_same_rows(
        lake.staging(TWEETS).read(), [(None, "u", "first"), (None, "u", "second")]
    )


def test_run_without_files_reports_zero_counts(spark, empty_dir):
    assert_same_rows(
        jobs.run_all_feeds(spark, empty_dir),
        [_expected_summary(f, [], []) for f in FEEDS],
    )


def test_incremental_loads_from_directory_match_single_run(
    spark, odd_dir, tmp_path, new_lake
):
    lake = new_lake(odd_dir)
    landed_files = [
        file for file in table_rows(odd_dir, "landed_files") if "/" not in file[0]
    ]
    for batch in (landed_files[::2], landed_files[1::2]):
        existing_rows = {
            feed: collect_tuples(lake.staging(feed).read()) for feed in FEEDS
        }
        for path, _, content in batch:
            (tmp_path / path).write_bytes(content)
        summary_df = run_pipeline(Folder.at(spark, tmp_path), lake)
        assert_same_rows(
            summary_df,
            [_expected_summary(feed, batch, existing_rows[feed]) for feed in FEEDS],
        )

    reasons = {}
    for feed in FEEDS:
        assert_same_rows(
            lake.staging(feed).read(), _expected_rows_after_run(odd_dir, feed)
        )
        reasons |= dict(collect_tuples(lake.rejected_files(feed).read()))
    assert (
        reasons["wide.txt"] == reasons["cut.txt"] == reasons["latin.csv"] == "not_utf8"
    )
    assert (reasons["empty.csv"], reasons["types.csv"]) == (
        "header_width",
        "header_lacks_id",
    )
    assert reasons["none.pdf"] == "lacks_table"
    assert reasons["cut.pdf"].startswith("unreadable")
    assert files_in(lake.structured(TWEETS))["copy.csv"].startswith(
        b"Date,Username,Tweet\n"
    )
    assert files_in(lake.structured(TWEETS))["empty.csv"] == b"Date,Username,Tweet\n"
    assert files_in(lake.structured(TEMPERATURES))["header only.csv"].count(b"\n") == 1


def test_raw_zone_scan_numbers_rows_across_splits(spark, odd_dir, configure, new_lake):
    configure({PIECE_BYTES_SETTING: 61})
    lake = new_lake()
    landed_files = table_rows(odd_dir, "landed_files")
    expected_lines = [
        (path, line_no, line)
        for path, text in by_hand.routed_texts(landed_files, TWEETS).items()
        for line_no, line in enumerate(io.StringIO(text, newline=None), 1)
    ]
    expected_records = [
        (path, line_no, header, fields)
        for path, text in by_hand.routed_texts(landed_files, TEMPERATURES).items()
        for header, *data_rows in [by_hand.read_csv(text or "") or [[]]]
        for line_no, fields in enumerate(data_rows, 1)
    ]
    assert_same_rows(
        jobs.scan_text_lines(spark, odd_dir, lake).drop("received_at"), expected_lines
    )
    assert_same_rows(
        jobs.scan_csv(spark, odd_dir, lake).drop("received_at"), expected_records
    )
    for feed in (TEMPERATURES, TWEETS):
        undecodable = [
            path
            for path, text in by_hand.routed_texts(landed_files, feed).items()
            if text is None
        ]
        assert_same_rows(
            lake.rejected_files(feed).read(),
            [(path, "not_utf8") for path in undecodable],
        )


@pytest.mark.parametrize("piece_bytes", [7, 150, 1 << 20])
def test_unbalanced_quotes_load_consistently_across_split_sizes(
    spark, tmp_path, configure, new_lake, piece_bytes
):
    configure({PIECE_BYTES_SETTING: piece_bytes})
    rooms = ['5" bay', *['"Hall\nA"'] * 30, '"never closed', "last"]
    records = [
        f"{n},{room},,{'ERR' if n == 20 else n},In\n" for n, room in enumerate(rooms, 1)
    ]
    (tmp_path / "a.csv").write_text(
        "".join(["id,room_id,noted_date,temp,in_out\n", *records])
    )
    lake = new_lake()

    run_pipeline(Folder.at(spark, tmp_path), lake, feeds=[TEMPERATURES])

    expected = [
        (str(n), room.replace('"Hall\nA"', "Hall\nA"))
        for n, room in enumerate(rooms, 1)
    ]
    assert_same_rows(
        lake.staging(TEMPERATURES).read().select("id", "room_id"),
        expected[:19] + expected[20:],
    )
    rejected_df = lake.refused_records(TEMPERATURES).read()
    assert collect_tuples(rejected_df.select("path", "record_no")) == [("a.csv", 20)]
    ((name, content),) = files_in(lake.structured(TEMPERATURES)).items()
    assert name == "a.csv"
    assert [
        tuple(fields[:2]) for fields in by_hand.read_csv(content.decode())[1:]
    ] == expected


def test_inventory_detects_renamed_and_resized_raw_files(spark, odd_dir, new_lake):
    lake = new_lake()
    assert collect_tuples(
        jobs.scan_files(spark, odd_dir, lake).select("state").distinct()
    ) == [("ok",)]
    raw_dir = local_path(lake.raw / "txt")
    (raw_dir / "bom.txt").rename(raw_dir / "moved.txt")
    (raw_dir / "empty.txt").write_text("x")

    flagged_df = (
        jobs.scan_files(spark, odd_dir, lake)
        .filter("state != 'ok'")
        .select("path", "state")
    )
    expected = [("bom.txt", "lost"), ("moved.txt", "unknown"), ("empty.txt", "resized")]
    assert_same_rows(flagged_df, expected)


def test_interrupted_load_is_atomic_and_completes_on_restart(spark, odd_dir, new_lake):
    lake, expected = new_lake(odd_dir), []
    for attempt in (1, 2, 3):
        for feed in FEEDS:
            is_loaded = attempt > 1 or feed == REPORTS
            rows = (
                _expected_rows_after_run(odd_dir, feed)
                if is_loaded
                else table_rows(odd_dir, feed.table)
            )
            expected.append((attempt, feed.table, len(rows), _n_distinct(rows)))
    assert_same_rows(jobs.resume_stopped_run(spark, odd_dir, lake), expected)

    table = lake.staging(TEMPERATURES)
    n_written = len(list(local_path(table.location / "data").iterdir()))
    assert (n_written, table.version) == (2, 1)
