import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import col, expr, lit, raise_error, unix_date, when

from lakestage.schemas import DATE, LONG, STRING, TIMESTAMP_NTZ, columns
from lakestage.sinks.stored_table import ConcurrentWriteError
from lakestage.streaming.temperatures import HOURLY_TEMPERATURE
from tests.support import assert_same_rows

SCHEMA = columns(id=LONG, value=STRING)


@pytest.fixture
def open_table(new_lake):
    lake = new_lake()
    return lambda: lake.table("numbers", SCHEMA)


def _make_df(spark, start, end, value):
    return spark.range(start, end, 1, 1).withColumn("value", lit(value))


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, open_table, write):
    open_table().append(_make_df(spark, 0, 2, "old"))
    failing_col = when(col("id") < 99, "new").otherwise(
        raise_error("stopped by the test")
    )

    with pytest.raises(Exception, match="stopped by the test"):
        getattr(open_table(), write)(
            spark.range(0, 100, 1, 4).withColumn("value", failing_col)
        )
    assert_same_rows(open_table().read(), [(0, "old"), (1, "old")])


def test_reader_has_snapshot_isolation_from_overwrite(spark, open_table):
    open_table().append(_make_df(spark, 0, 1, "old"))
    snapshot_df = open_table().read()
    open_table().replace(_make_df(spark, 5, 6, "new"))
    assert_same_rows(snapshot_df, [(0, "old")])
    assert_same_rows(open_table().read(), [(5, "new")])


def test_stale_writer_raises_concurrent_write_error(spark, open_table):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(_make_df(spark, 0, 1, "first"))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(_make_df(spark, 0, 1, "second"))
    assert_same_rows(open_table().read(), [(0, "first")])


def test_exactly_one_concurrent_commit_succeeds(open_table):
    n_writers = 8
    barrier = threading.Barrier(n_writers)

    def try_commit(progress):
        table = open_table()
        barrier.wait()
        try:
            table.commit([], progress)
        except ConcurrentWriteError:
            return False
        return True

    with ThreadPoolExecutor(n_writers) as pool:
        for _ in range(30):
            committed = list(pool.map(try_commit, range(n_writers)))
            assert sum(committed) == 1 and committed[open_table().progress]


def test_read_days_uses_data_skipping(spark, new_lake):
    table = new_lake().table("times", columns(time=TIMESTAMP_NTZ), "time")
    time_expr = "if(id = 0, NULL, TIMESTAMP_NTZ '1970-01-01' + (1000000 - id) * INTERVAL 1 MINUTE)"
    table.append(spark.range(0, 1_000_000, 1, 1).select(expr(time_expr).alias("time")))

    df = table.read_days([100, 400])

    assert len(df.collect()) == 2 * 24 * 60 + 1
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 100_000


def test_read_days_includes_all_non_contiguous_days(spark, new_lake):
    table = new_lake().table("dates", columns(date=DATE), "date")
    table.append(
        spark.range(-500, 500).selectExpr("date_from_unix_date(int(id)) AS date")
    )
    days = [n * abs(n) for n in range(-20, 20)]
    rows = table.read_days(days).select(unix_date("date")).collect()
    assert {day for (day,) in rows} >= set(days)


def test_merge_rewrites_only_files_with_matching_keys(spark, open_table):
    open_table().append(_make_df(spark, 0, 2, "cold"))
    unmatched_files = set(open_table().read().inputFiles())
    open_table().append(_make_df(spark, 2, 4, "warm"))
    all_files = set(open_table().read().inputFiles())

    open_table().merge(_make_df(spark, 3, 5, "new"), ["id"])

    merged_df = open_table().read()
    assert_same_rows(
        merged_df, [(0, "cold"), (1, "cold"), (2, "warm"), (3, "new"), (4, "new")]
    )
    assert set(merged_df.inputFiles()) & all_files == unmatched_files


def test_merge_preserves_unmatched_files_in_same_directory(spark, open_table):
    open_table().append(spark.range(0, 40, 1, 4).withColumn("value", lit("old")))
    original_files = set(open_table().read().inputFiles())
    for key in (5, 15):
        open_table().merge(_make_df(spark, key, key + 1, "new"), ["id"])

    merged_df = open_table().read()
    assert_same_rows(
        merged_df, [(n, "new" if n in (5, 15) else "old") for n in range(40)]
    )
    assert len(original_files & set(merged_df.inputFiles())) == 2


def test_single_day_summary_update_does_not_read_or_rewrite_other_weeks(
    spark, new_lake
):
    def make_readings(start_day, end_day, temp):
        time_expr = "TIMESTAMP_NTZ '2026-01-01' + id * INTERVAL 1 HOUR AS noted_date"
        hours_df = spark.range(24 * start_day, 24 * end_day)
        return hours_df.selectExpr(
            "'a' id", "'hall' room_id", "'in' side", time_expr, f"{temp}D temp"
        )

    lake = new_lake()
    HOURLY_TEMPERATURE.absorb(make_readings(0, 90, temp=20), lake)
    summary_df = HOURLY_TEMPERATURE.table(lake).read()
    target_file = (
        summary_df.filter("hour_start = '2026-02-20'")
        .select("_metadata.file_path")
        .first()[0]
    )
    files = [
        Path(unquote(file).removeprefix("file://")) for file in summary_df.inputFiles()
    ]
    other_files = {
        file: file.read_bytes()
        for file in files
        if not unquote(target_file).endswith(str(file))
    }
    assert len(other_files) == len(files) - 1 == 12

    for file in other_files:
        file.write_bytes(b"corrupted by the test, so that reading it fails")
    HOURLY_TEMPERATURE.absorb(make_readings(50, 51, temp=30), lake)
    for file, content in other_files.items():
        file.write_bytes(content)

    summary_df = HOURLY_TEMPERATURE.table(lake).read()
    assert_same_rows(
        summary_df.groupBy("mean_temp").count(), [(20.0, 89 * 24), (25.0, 24)]
    )
