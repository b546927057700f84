"""Transformation steps for raw temperature records and tweet lines, in pipeline order."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get

from lakestage.feeds import TEMPERATURES
from lakestage.functions import text, values
from lakestage.operators import records
from lakestage.plans.tweets.structure import (
    HANDLE,
    MESSAGE,
    STAMP,
    filter_complete_lines,
    split_line_fields,
)
from lakestage.sources.tables import read_table


def _select_before_after(
    rows: DataFrame, before: Column, transform: Callable[[Column], Column]
) -> DataFrame:
    comparison_columns = before.alias("before"), transform(before).alias("after")
    return rows.select("source_file", "line_no", *comparison_columns)


def _read_temperature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "temperature_rows")


def normalize_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace missing-value markers such as `NA` and `#N/A` with null in temperature records."""
    return records.normalize_nulls(
        _read_temperature_rows(spark, tables_dir), TEMPERATURES.schema.names
    )


def normalize_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trim whitespace from reading IDs, preserving leading zeros."""
    return _select_before_after(
        normalize_nulls(spark, tables_dir), col("id"), text.strip
    )


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse day-first reading timestamps; invalid values become null."""
    return _select_before_after(
        _read_temperature_rows(spark, tables_dir),
        col("noted_date"),
        values.day_first_time,
    )


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse temperatures as numbers; invalid values become null."""
    return _select_before_after(
        _read_temperature_rows(spark, tables_dir), col("temp"), values.number
    )


def drop_blank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop empty and whitespace-only tweet lines."""
    return read_table(spark, tables_dir, "tweet_lines").filter(
        text.strip("value") != ""
    )


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split non-blank tweet lines into `fields` on the pipe delimiter."""
    return drop_blank_lines(spark, tables_dir).withColumn("fields", split_line_fields())


def filter_field_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep lines with exactly three fields, as required for a valid tweet."""
    return filter_complete_lines(read_table(spark, tables_dir, "tweet_lines"))


def extract_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the date from each tweet's timestamp."""
    lines = filter_field_count(spark, tables_dir)
    return _select_before_after(lines, get("fields", STAMP), text.extract_date)


def sanitize_username(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove special characters from tweet usernames."""
    lines = filter_field_count(spark, tables_dir)
    return _select_before_after(lines, get("fields", HANDLE), text.sanitize_username)


def sanitize_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove punctuation, emoji and non-Latin scripts from tweet messages."""
    lines = filter_field_count(spark, tables_dir)
    return _select_before_after(lines, get("fields", MESSAGE), text.sanitize_message)
