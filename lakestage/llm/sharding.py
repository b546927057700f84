"""Size-balanced sharding that co-locates identical texts, using a minimax contiguous partition."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
)

from lakestage.llm.totals import add_running_totals
from lakestage.workspace import Snapshot


def find_greedy_boundaries(
    total: int, capacity: int, n_shards: int, find_group_start: Callable[[int], int]
) -> list[int] | None:
    """Fill shards greedily and return their start offsets, or None if `n_shards` is too small.

    Groups are contiguous from byte 0 to `total`. `find_group_start` maps a byte offset to the
    start offset of the group that contains it.
    """
    boundaries = [0]
    while boundaries[-1] + capacity < total:
        if len(boundaries) == n_shards:
            return None
        boundaries.append(find_group_start(boundaries[-1] + capacity))
    return boundaries


class _PagedGroupIndex:
    """Runs the greedy feasibility check on stored groups, loading only pages near the boundaries.

    A page is a fixed byte range. On a cache miss, the check assumes that a group starts exactly at
    the requested offset. This assumption is optimistic, so an infeasible result is final. After a
    feasible result, all missing pages are fetched in one job and the check is repeated.
    """

    def __init__(self, groups: DataFrame, total: int, page_bytes: int):
        self._groups = groups
        self._total = total
        self._page_bytes = page_bytes
        self._starts: dict[int, np.ndarray] = {}

    def cuts(self, capacity: int, n_shards: int) -> list[int] | None:
        """Return shard start offsets, or None if infeasible. See `find_greedy_boundaries`."""
        accessed_pages = set()

        def find_group_start(offset: int) -> int:
            accessed_pages.add(page := offset // self._page_bytes)
            starts = self._starts.get(page)
            return (
                offset
                if starts is None
                else int(starts[starts.searchsorted(offset, "right") - 1])
            )

        while True:
            accessed_pages.clear()
            boundaries = find_greedy_boundaries(
                self._total, capacity, n_shards, find_group_start
            )
            if boundaries is None or accessed_pages <= self._starts.keys():
                return boundaries
            self._hold({page + step for page in accessed_pages for step in (-1, 0, 1)})

    def _hold(self, pages: set[int]) -> None:
        """Load any missing `pages` into the cache and evict all other pages."""
        page_range_sql = (
            f"sequence(start DIV {self._page_bytes}, (end - 1) DIV {self._page_bytes})"
        )
        fetched = (
            self._groups.select("start", explode(expr(page_range_sql)).alias("page"))
            .filter(col("page").isin(pages - self._starts.keys()))
            .toArrow()
            .sort_by([("page", "ascending"), ("start", "ascending")])
        )
        page_ids, page_offsets = np.unique(
            fetched["page"].to_numpy(), return_index=True
        )
        self._starts = {
            page: self._starts[page] for page in pages & self._starts.keys()
        }
        self._starts |= zip(
            page_ids.tolist(), np.split(fetched["start"].to_numpy(), page_offsets[1:])
        )


def _find_shard_start_rows(
    offsets_df: DataFrame, n_shards: int, page_groups: int
) -> np.ndarray:
    """Return each shard's first row number at the minimum feasible capacity."""
    groups = offsets_df.groupBy("digest").agg(
        F.min("start").alias("start"),
        F.max(col("start") + col("size")).alias("end"),
        F.min("row_no").alias("row_no"),
    )
    metrics = {"total": F.max("end"), "largest": F.max(col("end") - col("start"))}
    with Snapshot.of(
        groups.drop("digest").sortWithinPartitions("start"), **metrics
    ) as snapshot:
        n_groups, total, max_group_size = (
            snapshot.metrics[name] for name in ("n_rows", *metrics)
        )
        if not n_groups:
            return np.zeros(1, np.int64)
        index = _PagedGroupIndex(
            snapshot.rows, total, max(total * page_groups // n_groups, 1)
        )
        avg_shard_size = -(-total // n_shards)
        low, high = max(avg_shard_size, max_group_size), avg_shard_size + max_group_size
        while low < high:
            middle = (low + high) // 2
            low, high = (
                (low, middle) if index.cuts(middle, n_shards) else (middle + 1, high)
            )
        boundary_groups = snapshot.rows.filter(
            col("start").isin(index.cuts(low, n_shards))
        )
        return np.sort(boundary_groups.toArrow()["row_no"].to_numpy())


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    payload: Column | None = None,
    page_groups: int = 1024,
) -> DataFrame:
    """Assign each row to a shard, returning `doc_id`, `size`, `shard`, `slot` and `payload`.

    `size` is the text's UTF-8 byte length plus one, and `slot` is a consecutive, zero-based index
    within the shard. Identical texts form a group, and groups are ordered by digest. Binary search
    finds the minimum capacity at which greedy packing needs at most `n_shards`, which minimises the
    largest shard over all splits at group boundaries. If a group exceeds the average shard size,
    trailing shards may be empty. Such a group is still distributed across tasks, and the driver
    only collects a few pages per shard, each of about `page_groups` group offsets.

    `payload` is passed through and defaults to a struct of the whole input row, which avoids column
    name collisions. Null text is treated as empty, and text length is unlimited. Within a group,
    slots are ordered by `doc_id`, nulls first; duplicate rows each get their own slot. Empty input
    produces empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    text = coalesce("text", lit(""))
    sized_df = docs.select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        unhex(sha2(text, 256)).alias("digest"),
        monotonically_increasing_id().alias("tie_break"),
        lit(1).alias("one"),
        (struct("*") if payload is None else payload).alias("payload"),
    )
    with Snapshot.of(sized_df) as snapshot:
        sort_keys = ["digest", "doc_id", "tie_break"]
        offsets_df = add_running_totals(
            snapshot.rows, sort_keys, start="size", row_no="one"
        )
    start_rows = _find_shard_start_rows(offsets_df, n_shards, page_groups)

    @arrow_udf("shard int, slot long")
    def assign_shard_and_slot(row_numbers: pa.Array) -> pa.Array:
        row_indices = row_numbers.to_numpy()
        shards = start_rows.searchsorted(row_indices, "right") - 1
        columns = [
            pa.array(shards, pa.int32()),
            pa.array(row_indices - start_rows[shards]),
        ]
        return pa.StructArray.from_arrays(columns, ["shard", "slot"])

    sharded_df = offsets_df.withColumn("place", assign_shard_and_slot("row_no"))
    return sharded_df.select("doc_id", "size", "place.*", "payload")


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write the result of `assign_shards` to the new directory `path`, partitioned by shard."""
    sharded_df = assign_shards(docs, n_shards).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(path)
