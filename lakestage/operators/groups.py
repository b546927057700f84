"""Window operations for skewed data, where a single group may be too large for one task.

A window sends each group to one task, so `apply_per_group` measures group sizes first. Regular
groups use plain windows that share one shuffle. Oversized groups are split into ordered slices
that are processed in parallel, exchanging only one summary row per slice. A job is written once,
against `GroupWindows`, and returns the same rows with either strategy.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    flatten,
    lag,
    last,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
)

from lakestage.operators.joins import lookup_join
from lakestage.operators.sizing import choose_task_count
from lakestage.workspace import (
    checkpoint_with_metrics,
    checkpoint_eagerly,
    observe_metrics,
)

MAX_GROUP_ROWS_SETTING = "spark.lakestage.maxGroupRows"
# Up to this size, processing a group in one task is faster than slicing it.
_MIN_GROUP_ROW_LIMIT = 50_000
# Slices are hash-partitioned, which balances the load only if each task gets many of them.
_SLICES_PER_LIMIT = 32

# Oversized groups are selected by an IN list of 8-byte hashes. Above this many, all groups are sliced.
MAX_LISTED_GROUPS = 10_000
# Per-slice or per-group summaries of up to this many rows are broadcast; larger ones are shuffled.
MAX_BROADCAST_SUMMARIES = 100_000


@dataclass(frozen=True)
class CumulativeAggregate:
    """A value accumulated over a group's rows up to and including the current one.

    `fold` accumulates a column over an ordered window. It must accept its own results as input.
    `combine` merges the result for all preceding slices, or null, with the result within a slice.
    """

    value: Column
    fold: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def fill_forward(value: Column) -> CumulativeAggregate:
    """Forward-fill the latest non-null value. Leading nulls stay null."""
    return CumulativeAggregate(
        value,
        lambda values, window: last(values, ignorenulls=True).over(
            _cumulative_window(window)
        ),
        lambda previous, current: coalesce(current, previous),
    )


def running_total(amount: Column) -> CumulativeAggregate:
    """Compute the cumulative sum of a non-null amount."""
    return CumulativeAggregate(
        amount,
        lambda values, window: F.sum(values).over(_cumulative_window(window)),
        lambda previous, current: coalesce(previous + current, current),
    )


def row_position() -> CumulativeAggregate:
    """Compute the 1-based row number within each group, as a long."""
    return running_total(lit(1))


def trailing_values(value: Column, n: int) -> CumulativeAggregate:
    """Collect the last `n` values into an array, oldest first; fewer at the start of a group."""

    def take_last_n(values: Column) -> Column:
        return F.slice(values, -least(F.size(values), lit(n)), n)

    def fold(values: Column, window: WindowSpec) -> Column:
        return take_last_n(
            flatten(collect_list(values).over(window.rowsBetween(1 - n, 0)))
        )

    return CumulativeAggregate(
        array(value),
        fold,
        lambda previous, current: take_last_n(
            coalesce(concat(previous, current), current)
        ),
    )


class GroupWindows(Protocol):
    """Per-group window operations. `keys` must include the keys passed to `apply_per_group`."""

    def scan(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        **aggregates: CumulativeAggregate,
    ) -> DataFrame:
        """Set one column per aggregate. `order_by` must be unique within a group; nulls sort first."""

    def totals(
        self, rows: DataFrame, keys: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        """Add group-level aggregates to every row."""


class PlainGroupWindows:
    """Plain windows, for groups known to fit in one task."""

    def scan(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        **aggregates: CumulativeAggregate,
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return rows.withColumns(
            {name: agg.fold(agg.value, window) for name, agg in aggregates.items()}
        )

    def totals(
        self, rows: DataFrame, keys: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        window = Window.partitionBy(*keys)
        return rows.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )


def _join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    summary, metrics = checkpoint_with_metrics(summary)
    can_broadcast = metrics["n_rows"] <= MAX_BROADCAST_SUMMARIES
    return lookup_join(rows, broadcast(summary) if can_broadcast else summary, keys)


@dataclass(frozen=True)
class SlicedGroupWindows:
    """Two-level windows over slices of at most `slice_rows` rows, for groups of any size."""

    slice_rows: int
    n_tasks: int

    def scan(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        **aggregates: CumulativeAggregate,
    ) -> DataFrame:
        slice_keys = ["_slice", *keys]
        sliced = (
            rows.repartitionByRange(self.n_tasks, *keys, *order_by)
            .sortWithinPartitions(*keys, *order_by)
            .withColumn("_place", monotonically_increasing_id())
            .withColumn("_slice", expr(f"_place div {self.slice_rows}"))
            .repartition(self.n_tasks, "_slice")
        )
        # The slices depend on sampled range bounds, so checkpoint them before reading them twice.
        partials = checkpoint_eagerly(
            PlainGroupWindows().scan(sliced, slice_keys, ["_place"], **aggregates)
        )

        slice_totals = partials.groupBy(*slice_keys).agg(
            *(max_by(c, "_place").alias(c) for c in aggregates)
        )
        group_window = Window.partitionBy(*keys).orderBy("_slice")
        prefix_totals = slice_totals.withColumns(
            {
                name: agg.fold(col(name), group_window)
                for name, agg in aggregates.items()
            }
        ).select(
            *slice_keys,
            *(lag(c).over(group_window).alias(f"_earlier_{c}") for c in aggregates),
        )

        combined = {
            c: agg.combine(col(f"_earlier_{c}"), col(c))
            for c, agg in aggregates.items()
        }
        return (
            _join_summary(partials, prefix_totals, slice_keys)
            .withColumns(combined)
            .drop("_place", "_slice", *(f"_earlier_{name}" for name in aggregates))
        )

    def totals(
        self, rows: DataFrame, keys: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        rows = checkpoint_eagerly(rows)
        agg_exprs = [agg.alias(name) for name, agg in aggregates.items()]
        return _join_summary(rows, rows.groupBy(*keys).agg(*agg_exprs), keys)


def _profile_group_sizes(sizes: DataFrame) -> tuple[int, int, dict[int, int]]:
    """Return the total row count, the per-group row limit and the sizes of groups that exceed it.

    Unless the session configures a limit, a group may be as large as one task's share of the rows.
    """
    spark = sizes.sparkSession
    configured_limit = int(spark.conf.get(MAX_GROUP_ROWS_SETTING, "0"))
    sizes, observation = observe_metrics(sizes, total=coalesce(F.sum("count"), lit(0)))
    candidates = sizes.filter(col("count") > (configured_limit or _MIN_GROUP_ROW_LIMIT))
    largest = candidates.orderBy(desc("count")).take(MAX_LISTED_GROUPS + 1)

    n_rows = observation.get["total"]
    limit = configured_limit or max(
        n_rows // choose_task_count(spark, n_rows), _MIN_GROUP_ROW_LIMIT
    )
    return (
        n_rows,
        limit,
        {group_hash: size for group_hash, size in largest if size > limit},
    )


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    job: Callable[[DataFrame, GroupWindows], DataFrame],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run `job`, which must process each group of `keys` independently, slicing oversized groups.

    Group sizes are counted eagerly, in a pass that reads only the key and filter columns of `rows`.
    A caller that already has a `count` per key, or an upper bound on it, can pass that as `sizes`.
    """
    spark = rows.sparkSession
    group_hash = f"xxhash64({', '.join(keys)})"
    group_counts = rows.groupBy(expr(group_hash)).count()
    n_rows, limit, oversized = _profile_group_sizes(
        sizes.selectExpr(group_hash, "count") if sizes else group_counts
    )

    def run_plain(subset: DataFrame, size: int) -> DataFrame:
        return job(
            subset.repartition(choose_task_count(spark, size), *keys),
            PlainGroupWindows(),
        )

    def run_sliced(subset: DataFrame, size: int) -> DataFrame:
        return job(
            subset,
            SlicedGroupWindows(
                max(limit // _SLICES_PER_LIMIT, 2), choose_task_count(spark, size)
            ),
        )

    if not oversized:
        return run_plain(rows, n_rows)
    if len(oversized) > MAX_LISTED_GROUPS:
        return run_sliced(rows, n_rows)
    is_oversized = expr(
        f"{group_hash} IN ({', '.join(f'{value}L' for value in oversized)})"
    )
    n_oversized_rows = sum(oversized.values())
    plain_result = run_plain(rows.filter(~is_oversized), n_rows - n_oversized_rows)
    return plain_result.unionByName(
        run_sliced(rows.filter(is_oversized), n_oversized_rows)
    )
