"""Training sequence packing using best-two-fit bin packing (Friesen and Langston, 1991)."""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count_if,
    crc32,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import LongType, NumericType, StructField, StructType

from lakestage.llm.arrays import (
    to_binary_array,
    list_lengths,
    lengths_to_segment_ids,
    concat_ranges,
    sanitize_text,
)
from lakestage.llm.tokens import Encoder
from lakestage.operators.sizing import choose_task_count
from lakestage.workspace import Snapshot, small_arrow_batches

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_SORT_COLUMNS = ("length", "doc_id", "piece")
_ROW_COLUMN = "_piece_row"


class _LengthMultiset:
    """A multiset of lengths."""

    def __init__(self, lengths: np.ndarray):
        self._counts = np.bincount(lengths)
        self._present = np.flatnonzero(self._counts).tolist()

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self._present[bisect_left(self._present, length)]
        return length

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            insort(self._present, length)
        self._counts[length] += 1

    def longest(self, limit: int) -> int:
        """Return the largest length that is at most `limit`, or 0 if there is none."""
        n_fitting = bisect_right(self._present, limit)
        return self._present[n_fitting - 1] if n_fitting else 0

    def tightest_pair(self, limit: int) -> tuple[int, int]:
        """Return the pair with the largest sum up to `limit`, longer first, or zeros if none."""
        lengths = np.flatnonzero(self._counts[:limit])
        shorter = lengths[2 * lengths <= limit]
        longer = lengths[lengths.searchsorted(limit - shorter, "right") - 1]
        sums = np.where(
            (longer > shorter) | (self._counts[shorter] > 1), shorter + longer, 0
        )
        if not sums.any():
            return 0, 0
        # Break ties with the most balanced pair, saving short chunks to fill later gaps.
        best_idx = np.flatnonzero(sums == sums.max())[-1]
        return int(longer[best_idx]), int(shorter[best_idx])


def best_two_fit(lengths: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Pack `lengths`, each from 1 to `capacity`, into bins and yield the lengths in each bin.

    Each bin is filled greedily with the longest item that fits. If space remains and the bin has
    multiple items, its shortest item is swapped for the best-fitting pair of unpacked items. This
    repeats as long as it reduces the free space.
    """
    unpacked = _LengthMultiset(lengths)
    while unpacked.longest(capacity):
        bin_items, free_space = [], capacity
        while length := unpacked.longest(free_space):
            bin_items.append(unpacked.take(length))
            free_space -= length
        while free_space and len(bin_items) > 1:
            pair = unpacked.tightest_pair(free_space + bin_items[-1])
            if sum(pair) <= bin_items[-1]:
                break
            free_space -= sum(pair) - bin_items[-1]
            unpacked.put_back(bin_items.pop())
            bin_items = sorted([*bin_items, *map(unpacked.take, pair)], reverse=True)
        yield bin_items


def tokenize_and_chunk(
    docs_df: DataFrame, tokenizer_file: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split the result into chunks of `capacity` tokens.

    A document's last chunk may be shorter. The columns are `doc_id`, `piece`, `start`, `length` and
    `ids`, with `ids` encoded as little-endian unsigned 32-bit integers.
    """
    encoder = Encoder.shared(docs_df.sparkSession, tokenizer_file, eos_id)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids in encoder.value.encode_documents(batches):
            n_tokens = list_lengths(token_ids)
            n_chunks = -(-n_tokens // capacity)
            doc_idx = lengths_to_segment_ids(n_chunks)
            chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
            lengths = np.minimum(n_tokens[doc_idx] - chunk_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": lengths,
                    "ids": to_binary_array(
                        token_ids.flatten().to_numpy().astype("<u4"), lengths
                    ),
                }
            )

    return docs_df.select("doc_id", sanitize_text().alias("text")).mapInArrow(
        chunk_partition, _CHUNK_SCHEMA
    )


def assign_chunks_to_sequences(
    chunks_df: DataFrame,
    capacity: int,
    pool_pieces: int = 20_000,
    pool_tokens: int = 1 << 24,
) -> DataFrame:
    """Add `sequence_id` and `offset` to each chunk, replacing existing columns with those names.

    A chunk of exactly `capacity` tokens becomes its own sequence, with an odd id, and is not
    shuffled. The rest are repartitioned round-robin into pools of up to about `pool_pieces` chunks
    and `pool_tokens` tokens. This avoids skew from hot keys or long chunks and gives every pool the
    same length distribution. Each pool is packed by one task, at the cost of about one partially
    filled sequence. Raises `ValueError` if any `length` is null or outside 1 to `capacity`.

    Only `doc_id` and the numeric columns are sent to the packing task. Payload columns, such as the
    token ids, stay in Spark and are joined back afterwards, so their size does not affect it.
    """
    spark, chunks_df = chunks_df.sparkSession, chunks_df.drop(*_PLACEMENT_COLUMNS)
    numeric_cols = [
        field.name
        for field in chunks_df.schema
        if isinstance(field.dataType, NumericType)
    ]
    payload_cols = [
        name
        for name in chunks_df.columns
        if name not in (*numeric_cols, *_SORT_COLUMNS)
    ]
    is_valid = col("length").between(1, capacity)
    is_full = col("length") == capacity
    # Assign ids before the snapshot so they stay stable across task retries.
    full_sequence_id = when(is_full, 2 * monotonically_increasing_id() + 1)
    indexed_df = (
        chunks_df.withColumn(_ROW_COLUMN, monotonically_increasing_id())
        if payload_cols
        else chunks_df
    )
    with small_arrow_batches(spark):
        snapshot = Snapshot.of(
            indexed_df.withColumn("sequence_id", full_sequence_id),
            n_valid=count_if(is_valid),
            n_pooled=count_if(~is_full),
            pooled_tokens=F.sum(when(~is_full, col("length"))),
        )
    if snapshot.metrics["n_valid"] != snapshot.metrics["n_rows"]:
        snapshot.folder.discard()
        raise ValueError(f"Every length must be from 1 to {capacity}.")
    n_pooled = snapshot.metrics["n_pooled"]
    pooled_tokens = snapshot.metrics["pooled_tokens"] or 0
    n_pools = math.ceil(max(n_pooled / pool_pieces, pooled_tokens / pool_tokens, 1))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        pool = pa.Table.from_batches(batches)
        placements = []
        for bin_idx, bin_items in enumerate(
            best_two_fit(pool["length"].to_numpy(), capacity)
        ):
            sequence_id = 2 * (bin_idx * n_pools + TaskContext.get().partitionId())
            offset = 0
            for length in bin_items:
                placements.append((length, sequence_id, offset))
                offset += length
        # Match rows to placements by ranking both on length.
        sort_keys = [(name, "ascending") for name in _SORT_COLUMNS]
        ranks = np.argsort(pc.sort_indices(pool, sort_keys).to_numpy())
        for name, values in zip(_PLACEMENT_COLUMNS, np.array(sorted(placements)).T[1:]):
            pool = pool.append_column(name, pa.array(values[ranks]))
        yield from pool.to_batches(2048)

    full_chunks_df = snapshot.rows.filter(is_full).withColumn(
        "offset", lit(0).cast("long")
    )
    partial_chunks_df = snapshot.rows.filter(~is_full).drop("sequence_id")
    metadata_df = partial_chunks_df.drop(*payload_cols)
    schema = StructType(
        [
            *metadata_df.schema,
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    packed_df = metadata_df.repartition(n_pools).mapInArrow(pack_partition, schema)
    if payload_cols:
        n_tasks = choose_task_count(spark, pooled_tokens)
        # A shuffle hash join built on the placements streams the wide rows without sorting them.
        placements_df = (
            packed_df.select(_ROW_COLUMN, *_PLACEMENT_COLUMNS)
            .repartition(n_tasks, _ROW_COLUMN)
            .hint("shuffle_hash")
        )
        packed_df = partial_chunks_df.repartition(n_tasks, _ROW_COLUMN).join(
            placements_df, _ROW_COLUMN
        )
    return packed_df.unionByName(full_chunks_df).drop(_ROW_COLUMN)


def pack_documents(
    docs_df: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int,
    keep_ids: bool = True,
) -> DataFrame:
    """Bin-pack documents into sequences of at most `capacity` tokens, returning one row per chunk.

    The columns are those of `tokenize_and_chunk` plus `ids_crc32`, `sequence_id` and `offset`. If
    `keep_ids` is false, token ids are dropped before the shuffle and only the plan is returned.

    Only documents longer than `capacity` are split, and no tokens are dropped. Null or empty text
    yields a chunk containing only `eos_id`. Null ids and duplicate rows get no special handling,
    and chunks of equal length are interchangeable. Other columns are ignored. Empty input produces
    empty output.
    """
    chunks_df = tokenize_and_chunk(docs_df, tokenizer_file, eos_id, capacity)
    chunks_df = chunks_df.withColumn("ids_crc32", crc32("ids"))
    return assign_chunks_to_sequences(
        chunks_df if keep_ids else chunks_df.drop("ids"), capacity
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate chunks into one row per `sequence_id`, with `ids`, `doc_ids` and `offsets`."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
