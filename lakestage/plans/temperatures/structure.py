"""Clean raw temperature records and parse them into typed readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    struct,
)

from lakestage.feeds import TEMPERATURES
from lakestage.functions.csv_text import format_csv_record
from lakestage.functions.text import strip
from lakestage.functions.times import minutes_to_interval
from lakestage.functions.values import day_first_time, number, null_if_missing
from lakestage.operators.records import parse_and_validate_types, normalize_nulls
from lakestage.sinks.csv_files import write_per_source
from lakestage.storage import Folder

FIELDS = TEMPERATURES.schema.names


def clean_readings(raw_df: DataFrame) -> DataFrame:
    """Trim ids and parse timestamps without dropping any rows.

    Missing fields and unparseable timestamps become null.
    """
    cleaned_columns = {"id": strip("id"), "noted_date": day_first_time("noted_date")}
    return normalize_nulls(raw_df, FIELDS).withColumns(cleaned_columns)


def format_timestamps(readings: DataFrame) -> DataFrame:
    """Format the `noted_date` of cleaned readings as `yyyy-MM-dd HH:mm:ss`."""
    return readings.withColumn("noted_date", col("noted_date").cast("string"))


def write_readings(readings: DataFrame, folder: Folder) -> DataFrame:
    """Write one structured CSV output named after each source file; return the blocks written."""
    records = format_timestamps(readings).withColumn(
        "record", format_csv_record(*FIELDS)
    )
    return write_per_source(records, folder, TEMPERATURES, "line_no")


def validate_readings(raw_df: DataFrame) -> DataFrame:
    """Parse and validate raw records for staging, as if loaded through the structured zone."""
    renamed_df = raw_df.withColumnsRenamed(
        {"source_file": "path", "line_no": "record_no"}
    )
    cleaned_df = clean_readings(renamed_df.withColumn("fields", array(*FIELDS)))
    return parse_and_validate_types(cleaned_df, TEMPERATURES.schema)


def compute_file_quality(raw_df: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Count the data quality issues per raw file that cleaning would otherwise hide.

    A row can count towards several issues.
    """
    parsed_df = raw_df.withColumns(
        {
            "time": day_first_time("noted_date"),
            "time_text": null_if_missing(col("noted_date")),
        }
    )
    arrival_delay = col("received_at") - col("time")
    return parsed_df.groupBy("source_file").agg(
        count("*").alias("n_rows"),
        count_if(null_if_missing(strip("id")).isNull()).alias("missing_ids"),
        count_if(isnull("time_text")).alias("missing_times"),
        (count("time_text") - count("time")).alias("bad_times"),
        (count(null_if_missing(col("temp"))) - count(number("temp"))).alias(
            "bad_temps"
        ),
        (count("*") - count_distinct(struct(*FIELDS))).alias("repeated_rows"),
        count_if(arrival_delay > minutes_to_interval(late_after_hours * 60)).alias(
            "late_rows"
        ),
        F.min("time").alias("first_noted"),
        F.max("time").alias("last_noted"),
    )
