"""Export the Parquet tables that the jobs read. Existing tables are never overwritten."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, validate_utf8

from lakestage.feeds import FEEDS, REPORTS
from lakestage.lake import Lake
from lakestage.operators.row_sets import union_all
from lakestage.plans.pipeline import raw_rows
from lakestage.sources.documents import REPORT_PAGES, Decoder, document_rows
from lakestage.sources.folders import list_files, read_files, repartition_by_size
from lakestage.sources.tables import table_path
from lakestage.storage import Folder


def export_tables(lake: Lake, tables_dir: str, decoder: Decoder) -> None:
    """Export the lake's three raw tables and three staging tables to Parquet."""
    routed_df = lake.routed_files().read()
    reports_df = raw_rows.read_whole_files(routed_df, lake, REPORTS)
    tables = {
        "report_rows": document_rows(decoder(reports_df, REPORT_PAGES)),
        "temperature_rows": raw_rows.temperature_rows(routed_df, lake),
        "tweet_lines": raw_rows.tweet_lines(routed_df, lake),
        **{feed.table: lake.staging(feed).read() for feed in FEEDS},
    }
    for name, df in tables.items():
        df.write.parquet(table_path(tables_dir, name))


def _read_whole_files(spark: SparkSession, folder: Folder) -> DataFrame:
    return read_files(repartition_by_size(list_files(spark, folder)), folder).drop(
        "n_bytes"
    )


def export_landed_files(spark: SparkSession, landing: Folder, tables_dir: str) -> None:
    """Export a folder as `landed_files`. Each file becomes one value, so it must be under 2 GB."""
    _read_whole_files(spark, landing.required()).write.parquet(
        table_path(tables_dir, "landed_files")
    )


def export_structured_files(spark: SparkSession, zone: Folder, tables_dir: str) -> None:
    """Export the UTF-8 files in a zone's `pdf`, `csv` and `txt` folders as `structured_files`."""
    zone.required()
    files_df = union_all(
        _read_whole_files(spark, zone / feed.zone).withColumn("zone", lit(feed.zone))
        for feed in FEEDS
    )
    files_df.select(
        concat_ws("/", "zone", "path").alias("path"),
        "modified_at",
        validate_utf8(col("content").cast("string")).alias("content"),
    ).write.parquet(table_path(tables_dir, "structured_files"))
