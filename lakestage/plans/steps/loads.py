"""Steps that write and read the structured zone, in order. Staging tables are not modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, transform

from lakestage.feeds import REPORTS, TWEETS, Feed
from lakestage.functions.text import strip
from lakestage.lake import Lake
from lakestage.operators import records
from lakestage.operators.row_sets import find_rows_to_insert
from lakestage.plans.staging.loading import filter_feed_files
from lakestage.plans.tweets.structure import write_tweets
from lakestage.sinks.csv_files import file_sizes, read_blocks
from lakestage.sources.contents import csv_header, csv_records
from lakestage.sources.tables import read_table


def write_csv(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write tweets as CSV with a header and return the records read back from the files."""
    folder = (lake or Lake.scratch(spark)).structured(TWEETS)
    return read_blocks(
        write_tweets(read_table(spark, tables_dir, "tweet_lines"), folder), folder
    )


def write_per_source(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write one CSV file per tweet export and return the output files with their sizes."""
    folder = (lake or Lake.scratch(spark)).structured(TWEETS)
    return file_sizes(
        write_tweets(read_table(spark, tables_dir, "tweet_lines"), folder)
    )


def filter_by_suffix(
    spark: SparkSession, tables_dir: str, feed: Feed = REPORTS
) -> DataFrame:
    """Return the structured CSV files selected by the feed's loader."""
    return filter_feed_files(read_table(spark, tables_dir, "structured_files"), feed)


def trim_headers(
    spark: SparkSession, tables_dir: str, feed: Feed = REPORTS
) -> DataFrame:
    """Trim whitespace from CSV column names. The loader only uses the column count."""
    column_names = transform(csv_header(col("content")), lambda name: strip(name))
    return filter_by_suffix(spark, tables_dir, feed).select(
        "path", column_names.alias("header")
    )


def union_files(
    spark: SparkSession, tables_dir: str, feed: Feed = REPORTS
) -> DataFrame:
    """Combine the records from all of the feed's CSV files into one DataFrame."""
    return csv_records(filter_by_suffix(spark, tables_dir, feed).drop("modified_at"))


def bind_schema(
    spark: SparkSession, tables_dir: str, feed: Feed = REPORTS
) -> DataFrame:
    """Cast records to the staging schema, setting `reason` on rejected records."""
    return records.apply_schema(union_files(spark, tables_dir, feed), feed.schema).drop(
        "fields"
    )


def _accepted(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    return (
        bind_schema(spark, tables_dir, feed)
        .filter(isnull("reason"))
        .select(*feed.schema.names)
    )


def distinct_rows(
    spark: SparkSession, tables_dir: str, feed: Feed = REPORTS
) -> DataFrame:
    """Deduplicate the accepted rows."""
    return _accepted(spark, tables_dir, feed).distinct()


def upsert_full_row(
    spark: SparkSession, tables_dir: str, feed: Feed = REPORTS
) -> DataFrame:
    """Dry-run the load and return the rows it would insert into the staging table."""
    existing_df = read_table(spark, tables_dir, feed.table)
    return find_rows_to_insert(_accepted(spark, tables_dir, feed), existing_df)
