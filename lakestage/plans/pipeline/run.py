"""Orchestrate the routing, structuring and loading steps.

Each step commits the last delivery it processed as a checkpoint, together with its output. A run
therefore processes only pending work, whether earlier runs completed or were interrupted.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from lakestage.feeds import FEEDS, REPORTS, TEMPERATURES, TWEETS, Feed
from lakestage.lake import Lake
from lakestage.operators.records import apply_schema
from lakestage.operators.row_sets import union_all
from lakestage.plans.landing.routing import LandingSource, route_files
from lakestage.plans.pipeline import structuring
from lakestage.plans.staging.loading import Batch, LoadCounts
from lakestage.sinks.csv_files import read_blocks
from lakestage.sources.documents import Decoder, json_tables
from lakestage.sources.folders import total_read_cost
from lakestage.workspace import run_concurrently, observe_metrics


def structure_feed(
    lake: Lake, feed: Feed, decoder: Decoder = json_tables
) -> int | None:
    """Write structured files for the feed's raw files, if any were routed since the checkpoint.

    Files not yet loaded are rewritten too, because two raw files can share an output.
    Returns the `total_read_cost` of the output, or None if the feed is already up to date.
    """
    ledger = lake.routed_files()
    outputs = lake.structured_outputs(feed)
    if outputs.progress == ledger.version:
        return None
    structure_files = {
        REPORTS: partial(structuring.structure_report_files, decoder=decoder),
        TEMPERATURES: structuring.structure_temperature_files,
        TWEETS: structuring.structure_tweet_files,
    }[feed]
    is_pending = (col("zone") == feed.zone) & (
        col("delivery") > lake.staging(feed).progress
    )
    written_df, rejected_df = structure_files(ledger.read().filter(is_pending), lake)
    lake.rejected_files(feed).insert_absent(rejected_df)
    delivery = lit(ledger.version).cast("long")
    blocks_df, observation = observe_metrics(
        written_df.withColumn("delivery", delivery), weight=total_read_cost()
    )
    outputs.append(blocks_df, progress=ledger.version)
    return observation.get["weight"]


def get_pending_batch(
    lake: Lake, feed: Feed, read_cost: int | None = None
) -> Batch | None:
    """Return the structured records not yet loaded into staging, or None if it is up to date."""
    outputs = lake.structured_outputs(feed)
    if lake.staging(feed).progress == outputs.progress:
        return None
    pending_df = outputs.read().filter(col("delivery") == outputs.progress)
    records_df = read_blocks(pending_df, lake.structured(feed), read_cost)
    # Quarantine rejected records under the path of their original landed file.
    validated_df = apply_schema(
        records_df.withColumn("path", col("source_file")), feed.schema
    )
    return Batch(validated_df, feed, progress=outputs.progress)


def reset_checkpoint(lake: Lake, feed: Feed) -> None:
    """Make the next run reprocess all of the feed's raw files, as required after a decoder change.

    Existing staging rows are preserved, and the run inserts only missing rows.
    """
    staging = lake.staging(feed)
    staging.commit(staging.paths, progress=0)
    lake.structured_outputs(feed).commit([], progress=0)


def _build_run_summary(
    lake: Lake, feed: Feed, routed_df: DataFrame, counts: LoadCounts
) -> DataFrame:
    n_routed = routed_df.filter(col("zone") == feed.zone).agg(count("*")).scalar()
    return (
        lake.staging(feed)
        .read()
        .agg(count("*").alias("rows_after"))
        .select(
            lit(feed.table).alias("staging_table"),
            n_routed.alias("files_routed"),
            lit(counts.accepted).cast("long").alias("rows_accepted"),
            lit(counts.refused).cast("long").alias("rows_refused"),
            (col("rows_after") - counts.inserted).alias("rows_before"),
            lit(counts.inserted).cast("long").alias("rows_inserted"),
            "rows_after",
        )
    )


def run_pipeline(
    landing: LandingSource,
    lake: Lake,
    decoder: Decoder = json_tables,
    feeds: Sequence[Feed] = FEEDS,
    strict: bool = False,
) -> DataFrame:
    """Load newly landed files into staging and return one row of counts per table.

    All feeds are structured concurrently before any is loaded. They are then committed
    sequentially, so a failure leaves earlier feeds loaded and the rest unchanged. With `strict`,
    any rejected record fails the load.
    """

    def prepare_batch(feed: Feed) -> Batch | None:
        return get_pending_batch(lake, feed, structure_feed(lake, feed, decoder))

    routed_df = route_files(landing, lake, feeds)
    with ExitStack() as stack:
        prepared_batches = run_concurrently(lake.spark, prepare_batch, feeds)
        batches = [stack.enter_context(batch) for batch in prepared_batches if batch]
        counts = {batch.feed: batch.load(lake, strict=strict) for batch in batches}
    return union_all(
        _build_run_summary(lake, feed, routed_df, counts.get(feed, LoadCounts()))
        for feed in feeds
    )
