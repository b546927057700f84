"""Idempotent loading of structured records into staging tables.

A staging table is keyed on all of its columns, so a corrected row is inserted alongside the
original and identical rows from different files are deduplicated. Tables quickly grow much larger
than a batch, so the scan is filtered by the batch's days and then its row hashes before comparison.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from lakestage.feeds import Feed
from lakestage.functions.times import to_epoch_day
from lakestage.lake import Lake
from lakestage.operators.records import apply_schema
from lakestage.operators.row_sets import find_rows_to_insert, prefilter_existing_rows
from lakestage.schemas import REJECTED_RECORDS
from lakestage.sources.contents import csv_records
from lakestage.workspace import Snapshot


class RefusedRecordsError(ValueError):
    """Raised when a strict load contains records that fail validation."""


@dataclass(frozen=True)
class LoadCounts:
    """Record counts for a batch load. `accepted` includes duplicates; `inserted` does not."""

    accepted: int = 0
    refused: int = 0
    inserted: int = 0


def filter_feed_files(structured_files: DataFrame, feed: Feed) -> DataFrame:
    """Return the `*.csv` files in the feed's structured zone folder, excluding subfolders."""
    path, folder = col("path"), f"{feed.zone}/"
    in_subfolder = path.like(f"{folder}%/%")
    return structured_files.filter(
        path.startswith(folder) & path.endswith(".csv") & ~in_subfolder
    )


def validate_records(
    structured_files: DataFrame, feed: Feed, keep_empty: bool = False
) -> DataFrame:
    """Cast the feed's records to its staging schema, setting `reason` on rejected records."""
    records = csv_records(
        filter_feed_files(structured_files, feed), keep_empty=keep_empty
    )
    return apply_schema(records, feed.schema)


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that failed validation, projected to the quarantine schema."""
    return validated_df.filter(isnotnull("reason")).select(*REJECTED_RECORDS.names)


class Batch:
    """Validated records and their metrics, materialized in one pass. Use as a context manager."""

    def __init__(
        self, validated_df: DataFrame, feed: Feed, progress: int | None = None
    ):
        """Materialize `validated_df`, which must have both the feed and quarantine columns.

        `progress` is committed to the staging table together with the rows.
        """
        rejection = when(isnotnull("reason"), struct(*REJECTED_RECORDS.names)).alias(
            "refusal"
        )
        metrics = {"n_refused": count("refusal")}
        if feed.time_column:
            is_accepted = isnull("refusal")
            event_time = col(feed.time_column)
            metrics["days"] = collect_set(when(is_accepted, to_epoch_day(event_time)))
            metrics["n_undated"] = count_if(is_accepted & event_time.isNull())
        self.feed = feed
        self.progress = progress
        self._parsed = Snapshot.of(
            validated_df.select(*feed.schema.names, rejection), **metrics
        )
        self.accepted = self._parsed.rows.filter(isnull("refusal.reason")).drop(
            "refusal"
        )
        self.refused = self._parsed.rows.filter(isnotnull("refusal.reason")).select(
            "refusal.*"
        )
        self.days: list[int] = self._parsed.metrics.get("days", [])
        self.has_undated = bool(self._parsed.metrics.get("n_undated"))
        self.n_refused: int = self._parsed.metrics["n_refused"]
        self.n_accepted: int = self._parsed.metrics["n_rows"] - self.n_refused

    @classmethod
    def of_rows(cls, df: DataFrame, feed: Feed, progress: int | None = None) -> Batch:
        """Create a batch from rows that already match the staging schema."""
        null_rejection_columns = {
            field.name: lit(None).cast(field.dataType) for field in REJECTED_RECORDS
        }
        return cls(df.withColumns(null_rejection_columns), feed, progress)

    def __enter__(self) -> Batch:
        return self

    def __exit__(self, *_: object) -> None:
        self._parsed.folder.discard()

    def quarantine(self, lake: Lake) -> None:
        """Write rejected records to the quarantine table, skipping any already there."""
        if self.n_refused:
            lake.refused_records(self.feed).insert_absent(self.refused)

    def rows_to_add(
        self, existing_df: DataFrame, nulls_equal: bool = True
    ) -> DataFrame:
        """Return the accepted rows that are not in `existing_df`."""
        existing_df = prefilter_existing_rows(
            existing_df, self.accepted, self.n_accepted
        )
        return find_rows_to_insert(self.accepted, existing_df, nulls_equal)

    def load(
        self, lake: Lake, nulls_equal: bool = True, strict: bool = False
    ) -> LoadCounts:
        """Quarantine rejected records, then append new rows to staging in a single commit.

        `nulls_equal=False` matches a default SQL unique constraint: a row containing a null never
        conflicts, so every load inserts it again. With `strict`, any rejected record fails the
        whole batch.
        """
        self.quarantine(lake)
        if strict and self.n_refused:
            example = self.refused.first()
            raise RefusedRecordsError(
                f"{self.feed.table} refuses {self.n_refused} record(s), such as record "
                f"{example.record_no} of {example.path} ({example.reason}). It is unchanged."
            )
        table = lake.staging(self.feed)
        new_rows = self.rows_to_add(table.read_days(self.days), nulls_equal)
        return LoadCounts(
            self.n_accepted, self.n_refused, table.append(new_rows, self.progress)
        )
