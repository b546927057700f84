"""A star schema with stable surrogate keys, built from the staging tables.

Refreshes are incremental and append-only. Dimension members are committed before the facts that
reference them, so readers never see an orphaned foreign key.
"""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif
from pyspark.sql.types import StructField, StructType

from lakestage.feeds import FEEDS, REPORTS, TEMPERATURES, TWEETS, Feed
from lakestage.functions.text import lower_ascii, strip
from lakestage.lake import Lake
from lakestage.operators.groups import GroupWindows, apply_per_group, row_position
from lakestage.operators.joins import lookup_join
from lakestage.operators.row_sets import (
    find_rows_to_insert,
    prefilter_existing_rows,
    union_all,
)
from lakestage.plans.staging.loading import Batch
from lakestage.schemas import DATE, LONG, STRING, columns
from lakestage.sinks.stored_table import StoredTable
from lakestage.workspace import Snapshot, run_concurrently


@dataclass(frozen=True)
class Dimension:
    """A dimension whose members are derived by `member_of` from one column per feed in `sources`.

    Without `member_of`, the member is the source value itself, so fact tables omit that column.
    """

    name: str
    sources: dict[Feed, str]
    member_of: Callable[[Column], Column] | None = None

    @property
    def key(self) -> str:
        """The surrogate key column name in the dimension and fact tables."""
        return f"{self.name}_key"

    def member(self, feed: Feed) -> Column:
        """Return the expression for a staged row's dimension member. Null is a valid member."""
        value = col(self.sources[feed])
        return (self.member_of(value) if self.member_of else value).alias("member")

    def table(self, lake: Lake) -> StoredTable:
        """Return the dimension table, which has one row per member."""
        return lake.table(
            f"dim_{self.name}", columns(**{self.key: LONG, "member": STRING})
        )


def _normalize_author(username: Column) -> Column:
    return nullif(lower_ascii(strip(username)), lit(""))


def _day(time: Column) -> Column:
    return time.cast(DATE).cast(STRING)


DIMENSIONS = (
    Dimension("company", {REPORTS: "nama"}),
    Dimension("room", {TEMPERATURES: "room_id"}),
    Dimension("author", {TWEETS: "username"}, _normalize_author),
    Dimension("day", {TEMPERATURES: "noted_date", TWEETS: "date"}, _day),
)


def _get_feed_dimensions(feed: Feed) -> list[Dimension]:
    return [dimension for dimension in DIMENSIONS if feed in dimension.sources]


def fact_table(lake: Lake, feed: Feed) -> StoredTable:
    """Return the feed's fact table, which has one row per distinct staged row.

    Its `progress` is the first unprocessed staging version.
    """
    dimensions = _get_feed_dimensions(feed)
    replaced_columns = {
        dimension.sources[feed] for dimension in dimensions if not dimension.member_of
    }
    key_fields = [StructField(dimension.key, LONG) for dimension in dimensions]
    value_fields = [
        field for field in feed.schema if field.name not in replaced_columns
    ]
    return lake.table(
        f"fact_{feed.table}", StructType(key_fields + value_fields), feed.time_column
    )


def _insert_new_members(lake: Lake, dimension: Dimension, batches: list[Batch]) -> None:
    """Insert new members, assigning surrogate keys in sort order after the current maximum."""
    source_batches = [batch for batch in batches if batch.feed in dimension.sources]
    if not source_batches:
        return
    table = dimension.table(lake)
    members = union_all(
        batch.accepted.select(dimension.member(batch.feed)) for batch in source_batches
    )
    new_members = find_rows_to_insert(members, table.read().select("member"))

    def assign_surrogate_keys(df: DataFrame, groups: GroupWindows) -> DataFrame:
        numbered_df = groups.scan(df, ["dimension"], ["member"], place=row_position())
        return numbered_df.withColumn(dimension.key, col("place") + table.progress)

    with Snapshot.of(
        new_members.withColumn("dimension", lit(dimension.name))
    ) as inserts:
        if n_new := inserts.metrics["n_rows"]:
            table.append(
                apply_per_group(inserts.rows, ["dimension"], assign_surrogate_keys),
                table.progress + n_new,
            )


def _insert_new_facts(lake: Lake, batch: Batch) -> None:
    table = fact_table(lake, batch.feed)
    df = batch.accepted
    for dimension in _get_feed_dimensions(batch.feed):
        with_member_df = df.select("*", dimension.member(batch.feed))
        df = lookup_join(with_member_df, dimension.table(lake).read(), ["member"]).drop(
            "member"
        )
    facts = df.select(*table.schema.names)
    existing_df = prefilter_existing_rows(
        table.read_days(batch.days), facts, batch.n_accepted
    )
    table.append(find_rows_to_insert(facts, existing_df), batch.progress)


def refresh_warehouse(lake: Lake) -> None:
    """Incrementally refresh dimensions and facts from staging, creating them on the first run."""

    def read_incremental_batch(feed: Feed) -> Batch | None:
        staging = lake.staging(feed)
        start_version = fact_table(lake, feed).progress
        if start_version > staging.version:
            return None
        return Batch.of_rows(
            staging.read_added(start_version), feed, progress=staging.version + 1
        )

    with ExitStack() as stack:
        feed_batches = run_concurrently(lake.spark, read_incremental_batch, FEEDS)
        batches = [stack.enter_context(batch) for batch in feed_batches if batch]
        run_concurrently(
            lake.spark,
            lambda dimension: _insert_new_members(lake, dimension, batches),
            DIMENSIONS,
        )
        run_concurrently(
            lake.spark, lambda batch: _insert_new_facts(lake, batch), batches
        )


def count_facts_per_member(lake: Lake) -> DataFrame:
    """Return each stored `dimension` and `member` with its `key` and current count of `facts`."""

    def count_facts(dimension: Dimension) -> DataFrame:
        key = dimension.key
        foreign_keys = union_all(
            fact_table(lake, feed).read().select(key) for feed in dimension.sources
        )
        members = (
            dimension.table(lake)
            .read()
            .join(foreign_keys.groupBy(key).count(), key, "left")
        )
        return members.select(
            lit(dimension.name).alias("dimension"),
            "member",
            col(key).alias("key"),
            coalesce("count", lit(0)).alias("facts"),
        )

    return union_all(map(count_facts, DIMENSIONS))
