"""Strict loading: each day's files load atomically, and any rejected record fails the batch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from lakestage.feeds import FEEDS, Feed
from lakestage.lake import Lake
from lakestage.operators.row_sets import union_all
from lakestage.plans.staging.loading import validate_records, get_rejected_records
from lakestage.workspace import run_concurrently, checkpoint_eagerly


def _find_first_seen_rows(committed_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows not in `existing_df`, each with its earliest `batch_date`."""
    combined_df = committed_df.select(*existing_df.columns, "batch_date").unionByName(
        existing_df, allowMissingColumns=True
    )
    first_seen_df = combined_df.groupBy(*existing_df.columns).agg(
        F.min("batch_date").alias("batch_date"),
        bool_or(isnull("batch_date")).alias("is_held"),
    )
    return first_seen_df.filter(~col("is_held"))


def _load_feed(structured_files: DataFrame, feed: Feed, lake: Lake) -> DataFrame:
    files = structured_files.withColumn("batch_date", col("modified_at").cast("date"))
    validated_df = checkpoint_eagerly(
        validate_records(files.drop("modified_at"), feed, keep_empty=True).withColumn(
            "fields", when(isnotnull("reason"), col("fields"))
        )
    )
    batch_stats = checkpoint_eagerly(
        validated_df.groupBy("batch_date").agg(
            count_if(coalesce("record_no", lit(1)) == 1).alias("n_files"),
            count("record_no").alias("n_records"),
            count("reason").alias("n_refused"),
            (count("reason") == 0).alias("committed"),
        )
    )
    lake.refused_records(feed).insert_absent(get_rejected_records(validated_df))

    table = lake.staging(feed)
    rows_before = table.read().count()
    # Safe to broadcast: at most one row per calendar day.
    valid_dates = broadcast(batch_stats.filter("committed").select("batch_date"))
    committed_df = validated_df.filter(isnotnull("record_no")).join(
        valid_dates, "batch_date", "left_semi"
    )
    new_rows = checkpoint_eagerly(_find_first_seen_rows(committed_df, table.read()))
    table.append(new_rows)

    return batch_stats.join(
        new_rows.groupBy("batch_date").count(), "batch_date", "left"
    ).select(
        lit(feed.table).alias("staging_table"),
        *batch_stats.columns,
        coalesce("count", lit(0)).alias("rows_inserted"),
        lit(rows_before).alias("rows_before"),
    )


def load_daily_batches(structured_files: DataFrame, lake: Lake) -> DataFrame:
    """Load every feed's backlog of daily batches and return per-batch load statistics.

    Batches are validated independently, and each new row is attributed to the first valid batch
    containing it. A feed's backlog can therefore load in one job and one commit, with the same
    result as loading day by day. Rejected records are quarantined with their source file paths.
    """
    load_stats = run_concurrently(
        lake.spark, lambda feed: _load_feed(structured_files, feed, lake), FEEDS
    )
    cumulative_window = Window.partitionBy("staging_table").orderBy("batch_date")
    rows_after = col("rows_before") + F.sum("rows_inserted").over(cumulative_window)
    return (
        union_all(load_stats).withColumn("rows_after", rows_after).drop("rows_before")
    )
