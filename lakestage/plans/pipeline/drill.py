"""Crash recovery drill that verifies on real data and storage that a failed run can be rerun."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from lakestage.feeds import FEEDS, TEMPERATURES, Feed
from lakestage.lake import Lake
from lakestage.operators.row_sets import union_all
from lakestage.plans.landing.routing import LandingSource
from lakestage.plans.pipeline.run import run_pipeline
from lakestage.sinks.stored_table import StoredTable


class InjectedFailure(Exception):
    """Raised deliberately to simulate a crash."""


class _FailOnCommitTable(StoredTable):
    def commit(self, paths: Sequence[str], progress: int) -> None:
        raise InjectedFailure(f"Stopped with uncommitted files in {self.location.uri}.")


class _FailingLake(Lake):
    """A lake whose temperature load fails after writing its files but before committing them."""

    def staging(self, feed: Feed) -> StoredTable:
        table = super().staging(feed)
        if feed != TEMPERATURES:
            return table
        return _FailOnCommitTable(
            self.spark, table.location, table.schema, table.time_column, table.initial
        )


def _count_visible_rows(lake: Lake, attempt: int) -> list[DataFrame]:
    return [
        lake.staging(feed)
        .read()
        .groupBy(*feed.schema.names)
        .count()
        .agg(
            lit(attempt).alias("attempt"),
            lit(feed.table).alias("staging_table"),
            coalesce(F.sum("count"), lit(0)).alias("n_rows"),
            count("*").alias("n_distinct"),
        )
        for feed in FEEDS
    ]


def simulate_crash_recovery(landing: LandingSource, lake: Lake) -> DataFrame:
    """Fail a run mid-load, restart it and rerun it, counting visible rows after each attempt.

    The attempts share no state other than the lake's folders.
    """
    with suppress(InjectedFailure):
        run_pipeline(
            landing, _FailingLake(lake.spark, lake.zones, lake.tables, lake.seed)
        )
    count_dfs = _count_visible_rows(lake, 1)
    for attempt in (2, 3):
        run_pipeline(landing, lake)
        count_dfs += _count_visible_rows(lake, attempt)
    return union_all(count_dfs)
