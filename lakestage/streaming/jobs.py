"""Streaming jobs that read the files of a table in `tables_dir`.

Rerun a job with the same `lake` to ingest files that have arrived since the last run. If no lake is
given, the job uses a new scratch lake whose staging tables are seeded from `tables_dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from lakestage.feeds import REPORTS, TEMPERATURES, TWEETS
from lakestage.lake import Lake
from lakestage.plans.landing.routing import belongs_to, aggregate_daily_volumes
from lakestage.sources.documents import Decoder, json_tables
from lakestage.sources.tables import read_lines, stream_table
from lakestage.streaming import loads, temperatures, tweets


def stream_route_files(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Route each landed file exactly once and return the raw zone's daily volumes."""
    lake = lake or Lake.scratch(spark)
    loads.route_landed_files(stream_table(spark, tables_dir, "landed_files"), lake)
    return aggregate_daily_volumes(lake.routed_files().read())


def stream_load_financials(
    spark: SparkSession,
    tables_dir: str,
    lake: Lake | None = None,
    decoder: Decoder = json_tables,
) -> DataFrame:
    """Decode, repair and stage reports as they land; return `financial_statement`."""
    lake = lake or Lake.scratch(spark, seed=tables_dir)
    documents_df = stream_table(spark, tables_dir, "landed_files").filter(
        belongs_to(REPORTS)
    )
    loads.load_reports(documents_df, lake, decoder)
    return lake.staging(REPORTS).read()


def stream_load_temperatures(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Clean and stage raw readings as they arrive; return `warehouse_temperature`."""
    lake = lake or Lake.scratch(spark, seed=tables_dir)
    loads.load_readings(
        read_lines(spark, tables_dir, "temperature_rows", stream=True), lake
    )
    return lake.staging(TEMPERATURES).read()


def stream_load_tweets(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Parse and stage tweet lines as they arrive; return `tweet_data`."""
    lake = lake or Lake.scratch(spark, seed=tables_dir)
    loads.load_tweets(read_lines(spark, tables_dir, "tweet_lines", stream=True), lake)
    return lake.staging(TWEETS).read()


def stream_hourly_temperature(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Maintain hourly statistics per room and side, handling late and duplicate readings."""
    raw_df = read_lines(spark, tables_dir, "temperature_rows", stream=True)
    return temperatures.track_hourly_temperatures(raw_df, lake or Lake.scratch(spark))


def stream_latest_room_reading(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Maintain the latest temperature per room and side, handling out-of-order readings."""
    raw_df = read_lines(spark, tables_dir, "temperature_rows", stream=True)
    return temperatures.track_latest_readings(raw_df, lake or Lake.scratch(spark))


def stream_hashtag_counts(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Maintain hashtag counts over 24-hour sliding windows."""
    lines_df = read_lines(spark, tables_dir, "tweet_lines", stream=True)
    return tweets.track_hashtags(lines_df, lake or Lake.scratch(spark))


def stream_author_sessions(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Maintain activity sessions per author, handling lines that arrive late and newest first."""
    lines_df = read_lines(spark, tables_dir, "tweet_lines", stream=True)
    return tweets.track_sessions(lines_df, lake or Lake.scratch(spark))
