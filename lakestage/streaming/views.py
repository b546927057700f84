"""Materialized views over streams with duplicate and arbitrarily late rows.

Unbounded lateness rules out a watermark, so a state store would have to retain every row
indefinitely. Instead, processed rows are kept in a fact table sorted by event time, and each
micro-batch reads back only the days around its own event dates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, collect_set
from pyspark.sql.types import StructType

from lakestage.functions.times import to_epoch_day
from lakestage.lake import Lake
from lakestage.operators.row_sets import flag_new_rows
from lakestage.sinks.stored_table import StoredTable
from lakestage.streaming.runner import process_available_batches
from lakestage.workspace import Snapshot


class Change(NamedTuple):
    """Summary `rows` to upsert, replacing stored rows with the same keys or the keys in `outdated`."""

    rows: DataFrame
    outdated: DataFrame | None = None


def recompute_affected_groups(
    facts_df: DataFrame, group_keys: Sequence[Column | str], *aggregations: Column
) -> Change:
    """Recompute `aggregations` for every group that contains a new fact."""
    aggregated_df = facts_df.groupBy(*group_keys).agg(
        *aggregations, bool_or("is_new").alias("has_new")
    )
    return Change(aggregated_df.filter("has_new"))


@dataclass(frozen=True)
class MaterializedView:
    """A summary table and its incremental refresh logic.

    `refresh` receives the deduplicated facts within `reach_days` of the batch's event dates, with
    an `is_new` flag, and the stored summary starting one day before the earliest of those days. The
    summary is organized by `summary_time`, one of its keys, so a batch rewrites only the affected
    weeks.
    """

    name: str
    schema: StructType
    keys: Sequence[str]
    summary_time: str
    time_column: str
    reach_days: int
    refresh: Callable[[DataFrame, DataFrame], Change]

    def table(self, lake: Lake) -> StoredTable:
        """Return the summary table as of the last committed batch."""
        return lake.table(self.name, self.schema, self.summary_time)

    def follow(self, facts_df: DataFrame, lake: Lake) -> DataFrame:
        """Process all available input from the `facts_df` stream and return the summary."""
        process_available_batches(
            facts_df,
            lake.stream_checkpoint(self.name),
            lambda batch_df: self.absorb(batch_df, lake),
        )
        return self.table(lake).read()

    def absorb(self, batch_df: DataFrame, lake: Lake) -> None:
        """Apply a batch to the summary table, then the fact table. Each tracks its batch count.

        A failure between the two commits leaves the summary one batch ahead, so the replay skips
        the summary update.
        """
        event_time = col(self.time_column)
        summary_table = self.table(lake)
        fact_table = lake.table(f"{self.name}_facts", batch_df.schema, self.time_column)
        batch_number = fact_table.progress + 1

        batch_snapshot = Snapshot.of(
            batch_df, days=collect_set(to_epoch_day(event_time))
        )
        day_offsets = range(-self.reach_days, self.reach_days + 1)
        days = [
            day + offset
            for day in batch_snapshot.metrics["days"]
            for offset in day_offsets
        ]
        existing_facts_df = fact_table.read_days(days)
        with Snapshot.of(
            flag_new_rows(batch_snapshot.rows, existing_facts_df),
            replacing=batch_snapshot,
        ) as facts_snapshot:
            if summary_table.progress < batch_number:
                recent_summary_df = summary_table.read_from_day(
                    min(days, default=0) - 1
                )
                updates_df, outdated_df = self.refresh(
                    facts_snapshot.rows, recent_summary_df
                )
                summary_table.merge(
                    updates_df, self.keys, outdated_df, progress=batch_number
                )
            fact_table.append(
                facts_snapshot.rows.filter("is_new"), progress=batch_number
            )
