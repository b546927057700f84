"""Jobs that load `landed_files` through the raw and structured zones into the staging tables.

Jobs run against `lake` if given, or else a new scratch lake whose staging tables are seeded from
`tables_dir`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakestage.feeds import FEEDS, REPORTS, TEMPERATURES, TWEETS, Feed
from lakestage.lake import Lake
from lakestage.operators.row_sets import union_all
from lakestage.plans.landing.routing import route_files
from lakestage.plans.pipeline import raw_rows
from lakestage.plans.pipeline.drill import simulate_crash_recovery
from lakestage.plans.pipeline.run import run_pipeline
from lakestage.plans.staging.replay import replay_feed, build_replay_report
from lakestage.sources.documents import Decoder, json_tables
from lakestage.sources.tables import read_table
from lakestage.workspace import run_concurrently


def _read_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def _load(
    spark: SparkSession,
    tables_dir: str,
    feed: Feed,
    lake: Lake | None,
    decoder: Decoder = json_tables,
) -> DataFrame:
    lake = lake or Lake.scratch(spark, seed=tables_dir)
    run_pipeline(_read_landed_files(spark, tables_dir), lake, decoder, [feed])
    return lake.staging(feed).read()


def load_financial_feed(
    spark: SparkSession,
    tables_dir: str,
    lake: Lake | None = None,
    decoder: Decoder = json_tables,
) -> DataFrame:
    """Route, decode, repair and load the landed reports; return `financial_statement`."""
    return _load(spark, tables_dir, REPORTS, lake, decoder)


def load_temperature_feed(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Route, clean and load the landed CSV files; return `warehouse_temperature`."""
    return _load(spark, tables_dir, TEMPERATURES, lake)


def load_tweet_feed(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Route, parse and load the landed tweet exports; return `tweet_data`."""
    return _load(spark, tables_dir, TWEETS, lake)


def run_all_feeds(
    spark: SparkSession,
    tables_dir: str,
    lake: Lake | None = None,
    decoder: Decoder = json_tables,
) -> DataFrame:
    """Load all three feeds from landing to staging; return file and row counts per table."""
    lake = lake or Lake.scratch(spark, seed=tables_dir)
    return run_pipeline(_read_landed_files(spark, tables_dir), lake, decoder)


def replay_refused_records(
    spark: SparkSession,
    tables_dir: str,
    lake: Lake | None = None,
    decoder: Decoder = json_tables,
) -> DataFrame:
    """Run the pipeline, then replay records quarantined only for a unit or a decimal comma."""
    lake = lake or Lake.scratch(spark, seed=tables_dir)
    run_pipeline(_read_landed_files(spark, tables_dir), lake, decoder)
    run_concurrently(spark, lambda feed: replay_feed(lake, feed), FEEDS)
    return union_all(build_replay_report(lake, feed) for feed in FEEDS)


def resume_stopped_run(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Fail a run mid-load, restart it and rerun it, counting visible rows after each attempt."""
    return simulate_crash_recovery(
        _read_landed_files(spark, tables_dir),
        lake or Lake.scratch(spark, seed=tables_dir),
    )


def _populate_raw_zone(spark: SparkSession, tables_dir: str, lake: Lake | None) -> Lake:
    lake = lake or Lake.scratch(spark)
    route_files(_read_landed_files(spark, tables_dir), lake)
    return lake


def scan_files(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Route files, then list the raw zone and flag missing, resized or untracked files."""
    return raw_rows.reconcile_raw_zone(_populate_raw_zone(spark, tables_dir, lake))


def _get_readable_files(lake: Lake, feed: Feed) -> DataFrame:
    """Record unreadable files as rejected and return all of the feed's ledger rows."""
    routed_df = lake.routed_files().read().filter(col("zone") == feed.zone)
    unreadable_df = raw_rows.find_invalid_files(
        routed_df, raw_rows.encoding_error_reason()
    )
    lake.rejected_files(feed).insert_absent(unreadable_df)
    return routed_df


def scan_csv(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Route files, then read every record of the raw CSV files, rejecting unreadable files."""
    lake = _populate_raw_zone(spark, tables_dir, lake)
    return raw_rows.read_csv_rows(_get_readable_files(lake, TEMPERATURES), lake)


def scan_text_lines(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Route files, then read every line of the raw tweet exports, rejecting unreadable files."""
    lake = _populate_raw_zone(spark, tables_dir, lake)
    return raw_rows.tweet_lines(_get_readable_files(lake, TWEETS), lake)
