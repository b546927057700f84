"""Transform raw zone files and write them to the structured zone.

Text and CSV records are never shuffled: the task that reads a split of a raw file also
serializes the corresponding output block.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, isnotnull, size, transform, when

from lakestage.feeds import REPORTS, TEMPERATURES, TWEETS, Feed
from lakestage.functions.csv_text import write_field, format_csv_record
from lakestage.lake import Lake
from lakestage.plans.pipeline import raw_rows
from lakestage.plans.reports import structure as reports
from lakestage.plans.temperatures import structure as temperatures
from lakestage.plans.tweets import structure as tweets
from lakestage.sinks.csv_files import write_blocks
from lakestage.sources.documents import Decoder


class StructuringResult(NamedTuple):
    """The structured file blocks that were written and the raw files that were rejected."""

    written: DataFrame
    rejected: DataFrame


def _write_splits(records_df: DataFrame, lake: Lake, feed: Feed) -> DataFrame:
    blocks_df = records_df.withColumnsRenamed({"path": "source_file", "part": "block"})
    return write_blocks(blocks_df, lake.structured(feed), feed, "line_no")


def structure_tweet_files(routed: DataFrame, lake: Lake) -> StructuringResult:
    """Parse raw tweet exports. Invalid UTF-8 causes the entire file to be rejected."""
    written_df = _write_splits(
        tweets.with_csv_records(raw_rows.piece_lines(routed, lake)), lake, TWEETS
    )
    return StructuringResult(
        written_df,
        raw_rows.find_invalid_files(routed, raw_rows.encoding_error_reason()),
    )


def structure_temperature_files(routed: DataFrame, lake: Lake) -> StructuringResult:
    """Clean raw CSV files. An invalid encoding or header causes the entire file to be rejected.

    Extra fields are preserved so that the loader rejects and quarantines the record.
    """
    column_names = temperatures.FIELDS
    readings_df = temperatures.format_timestamps(
        temperatures.clean_readings(raw_rows.piece_readings(routed, lake))
    )
    extra_fields = transform(
        F.slice("fields", len(column_names) + 1, size("fields")), write_field
    )
    record = when(
        isnotnull("fields"),
        concat_ws(",", format_csv_record(*column_names), extra_fields),
    )
    written_df = _write_splits(
        readings_df.withColumn("record", record), lake, TEMPERATURES
    )
    return StructuringResult(
        written_df, raw_rows.find_invalid_files(routed, raw_rows.csv_error_reason())
    )


def structure_report_files(
    routed: DataFrame, lake: Lake, decoder: Decoder
) -> StructuringResult:
    """Decode and repair raw reports. Unreadable or malformed documents are rejected entirely."""
    subsidiaries_df, rejected_df = reports.structure_reports(
        raw_rows.read_whole_files(routed, lake, REPORTS), decoder
    )
    written_df = reports.write_subsidiaries(subsidiaries_df, lake.structured(REPORTS))
    return StructuringResult(written_df, rejected_df)
