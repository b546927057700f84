"""Read raw zone files as rows. `routed` holds the ledger rows of the files to read."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from lakestage import schemas
from lakestage.feeds import FEEDS, TEMPERATURES, TWEETS, Feed
from lakestage.lake import Lake
from lakestage.operators.records import array_to_columns
from lakestage.operators.row_sets import union_all
from lakestage.sinks.raw_zone import file_pieces
from lakestage.sources.contents import csv_header, csv_records, text_lines
from lakestage.sources.folders import list_files, read_files, repartition_by_size

# Header names required in a temperature file. Other column names are not validated.
_REQUIRED_HEADERS = ("id", "noted_date")


def encoding_error_reason() -> Column:
    """Return the rejection reason for a routed text file, or null if it is valid UTF-8."""
    return when(~col("is_utf8"), "not_utf8")


def csv_error_reason() -> Column:
    """Return the rejection reason for a routed temperature file, or null if it is valid."""
    column_names = TEMPERATURES.schema.names
    header = csv_header(col("csv_header"))
    reason = encoding_error_reason().when(
        ~size(header).eqNullSafe(len(column_names)), "header_width"
    )
    for name in _REQUIRED_HEADERS:
        reason = reason.when(
            get(header, column_names.index(name)) != name, f"header_lacks_{name}"
        )
    return reason


def find_invalid_files(routed: DataFrame, reason: Column) -> DataFrame:
    """Return `path` and `reason` for files with a non-null rejection reason."""
    return routed.select("path", reason.alias("reason")).filter(isnotnull("reason"))


def read_whole_files(routed: DataFrame, lake: Lake, feed: Feed) -> DataFrame:
    """Read each of the feed's files as one row with `path` and `content`."""
    files_df = routed.filter(col("zone") == feed.zone).select("path", "n_bytes")
    return read_files(repartition_by_size(files_df), lake.raw / feed.zone)


def _read_file_splits(routed: DataFrame, lake: Lake, feed: Feed) -> DataFrame:
    splits_df = file_pieces(routed.filter(col("zone") == feed.zone))
    return read_files(
        repartition_by_size(splits_df, ["path", "part"]), lake.raw / feed.zone
    )


def piece_lines(routed: DataFrame, lake: Lake) -> DataFrame:
    """Read the lines of valid UTF-8 tweet exports, restarting `line_no` in each file split.

    An empty split yields one row with a null `line_no`.
    """
    return text_lines(
        _read_file_splits(routed.filter(encoding_error_reason().isNull()), lake, TWEETS)
    )


def piece_records(routed: DataFrame, lake: Lake) -> DataFrame:
    """Parse valid UTF-8 CSV files into `header` and `fields`, numbering records per split."""
    splits_df = _read_file_splits(
        routed.filter(encoding_error_reason().isNull()), lake, TEMPERATURES
    )
    with_header = concat("csv_header", lit(b"\n"), "content")
    content = when(col("part") > 0, with_header).otherwise(col("content"))
    records_df = csv_records(
        splits_df.withColumn("content", content), spread=False, keep_empty=True
    )
    return records_df.withColumnRenamed("record_no", "line_no")


def piece_readings(routed: DataFrame, lake: Lake) -> DataFrame:
    """Read files with a valid temperature header, expanding `fields` into named columns."""
    records_df = piece_records(routed.filter(csv_error_reason().isNull()), lake)
    return records_df.select(
        "*", *array_to_columns("fields", TEMPERATURES.schema.names)
    )


def _renumber_lines_per_file(
    read_splits: Callable[[DataFrame, Lake], DataFrame], routed: DataFrame, lake: Lake
) -> DataFrame:
    """Make `line_no` continuous across a file's splits. Only multi-split files are read twice."""
    multi_split_df = read_splits(routed.filter(size("piece_starts") > 1), lake)
    counts_df = multi_split_df.groupBy("path", "part").agg(count("line_no").alias("n"))
    line_offset = F.sum("n").over(Window.partitionBy("path").orderBy("part")) - col("n")
    numbered_df = (
        read_splits(routed, lake)
        .filter(isnotnull("line_no"))
        .join(counts_df.withColumn("earlier", line_offset), ["path", "part"], "left")
        .withColumn("line_no", col("line_no") + coalesce("earlier", lit(0)))
    )
    return numbered_df.withColumnsRenamed(
        {"path": "source_file", "modified_at": "received_at"}
    )


def tweet_lines(routed: DataFrame, lake: Lake) -> DataFrame:
    """Read the raw tweet exports as a `tweet_lines` table."""
    return _renumber_lines_per_file(piece_lines, routed, lake).select(
        *schemas.TWEET_LINES.names
    )


def read_csv_rows(routed: DataFrame, lake: Lake) -> DataFrame:
    """Read all records of valid UTF-8 CSV files, regardless of header or field count."""
    records_df = _renumber_lines_per_file(piece_records, routed, lake)
    return records_df.select(
        "source_file", "line_no", "received_at", "header", "fields"
    )


def temperature_rows(routed: DataFrame, lake: Lake) -> DataFrame:
    """Read records that fit the `temperature_rows` schema. A pipeline run quarantines the rest."""
    records_df = _renumber_lines_per_file(piece_readings, routed, lake)
    valid_df = records_df.filter(size("fields") <= len(TEMPERATURES.schema))
    return valid_df.select(*schemas.TEMPERATURE_ROWS.names)


def reconcile_raw_zone(lake: Lake) -> DataFrame:
    """Compare the raw zone to its ledger, marking files `ok`, `lost`, `resized` or `unknown`."""
    actual_df = union_all(
        list_files(lake.spark, lake.raw / feed.zone).withColumn("zone", lit(feed.zone))
        for feed in FEEDS
    )
    expected_df = (
        lake.routed_files()
        .read()
        .select("zone", "path", col("n_bytes").alias("routed"))
    )
    state = (
        when(isnull("n_bytes"), "lost")
        .when(isnull("routed"), "unknown")
        .when(col("n_bytes") != col("routed"), "resized")
        .otherwise("ok")
    )
    joined_df = actual_df.join(expected_df, ["zone", "path"], "full")
    return joined_df.select("zone", "path", "n_bytes", state.alias("state"))
