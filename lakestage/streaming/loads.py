"""Streaming file routing and staging loads.

The target table is the only state. Unlike watermark-based deduplication, checking against it
detects duplicates no matter how late they arrive.
"""

from pyspark.sql import DataFrame

from lakestage.feeds import REPORTS, TEMPERATURES, TWEETS, Feed
from lakestage.lake import Lake
from lakestage.plans.landing.routing import route_files
from lakestage.plans.reports.structure import validate_subsidiaries, structure_reports
from lakestage.plans.staging.loading import Batch
from lakestage.plans.temperatures.structure import validate_readings
from lakestage.plans.tweets.structure import validate_tweets
from lakestage.sources.documents import Decoder, json_tables
from lakestage.streaming.runner import process_available_batches


def _load_batch(validated_df: DataFrame, feed: Feed, lake: Lake) -> None:
    with Batch(validated_df, feed) as batch:
        batch.load(lake)


def route_landed_files(landed_df: DataFrame, lake: Lake) -> None:
    """Copy a stream of landed files to the raw zone."""
    process_available_batches(
        landed_df,
        lake.stream_checkpoint("routed_files"),
        lambda files_df: route_files(files_df, lake),
    )


def load_reports(
    documents_df: DataFrame, lake: Lake, decoder: Decoder = json_tables
) -> None:
    """Decode, repair and stage a stream of whole documents."""

    def load_report_batch(files_df: DataFrame) -> None:
        structured_df, rejected_df = structure_reports(files_df, decoder)
        lake.rejected_files(REPORTS).insert_absent(rejected_df)
        _load_batch(validate_subsidiaries(structured_df), REPORTS, lake)

    process_available_batches(
        documents_df, lake.stream_checkpoint(REPORTS.table), load_report_batch
    )


def load_readings(raw_df: DataFrame, lake: Lake) -> None:
    """Clean and stage a stream of raw temperature records."""
    process_available_batches(
        validate_readings(raw_df),
        lake.stream_checkpoint(TEMPERATURES.table),
        lambda validated_df: _load_batch(validated_df, TEMPERATURES, lake),
    )


def load_tweets(lines_df: DataFrame, lake: Lake) -> None:
    """Parse and stage a stream of tweet lines."""
    process_available_batches(
        validate_tweets(lines_df),
        lake.stream_checkpoint(TWEETS.table),
        lambda validated_df: _load_batch(validated_df, TWEETS, lake),
    )
