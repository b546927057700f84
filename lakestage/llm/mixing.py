"""Weighted source mixing, with shard assignment by a hypergeometric splitting tree."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from lakestage.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    word_count,
)
from lakestage.llm.totals import add_running_totals
from lakestage.operators.joins import lookup_join
from lakestage.workspace import Snapshot

# Capped because each tree node stores one count per source and the source table is broadcast.
MAX_SOURCES = 1_000_000
# NumPy's sampler needs a population under one billion, so larger mixes use larger blocks.
_MAX_BLOCKS = 500_000_000


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    `weigh` takes the sources in code point order, null last, and returns their weights. The target
    size is `volume` times the corpus word count, with at most `max_repeats` passes over any source.
    If `n_shards` is unset, there is one shard per `shard_words` words.
    """

    weigh: Callable[[Sequence[str | None]], Sequence[float]]
    volume: float = 1
    max_repeats: int = 3
    block_words: int = 2048
    shard_words: int = 1 << 21
    n_shards: int | None = None
    seed: int = 0


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], config: MixConfig
) -> list[float]:
    """Allocate target word counts by weight, redistributing any shortfall from capped sources."""
    if len(weights) != len(sizes) or any(weight < 0 for weight in weights):
        raise ValueError("Every source needs one weight, of zero or more.")
    weights, targets = [Fraction(weight) for weight in weights], [0.0] * len(sizes)
    words_left = Fraction(config.volume) * sum(sizes)
    weight_left = sum(weights)
    active_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / weights[source]
    ):
        target = min(
            words_left * weights[source] / weight_left,
            config.max_repeats * sizes[source],
        )
        words_left = words_left - target
        weight_left = weight_left - weights[source]
        targets[source] = float(target)
    return targets


def split_quotas(
    quotas: np.ndarray, n_shards: int, shard_range: range, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard in `shard_range` with its per-source block offsets and block counts.

    Each tree node samples the exact share for the left half of its shards without replacement and
    assigns the remaining blocks to the right half. Quotas are therefore met exactly, shard sizes
    differ by at most one block, and the source distribution matches a global shuffle. Each node is
    seeded by its position, so a task can compute its own shards independently.
    """
    total_blocks = int(quotas.sum())
    stack = [(0, n_shards, np.zeros_like(quotas), quotas)]
    while stack:
        low, high, offsets, counts = stack.pop()
        if high <= shard_range.start or low >= shard_range.stop:
            continue
        if high - low == 1:
            yield low, offsets, counts
            continue
        middle = (low + high) // 2
        n_left = total_blocks * middle // n_shards - total_blocks * low // n_shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, n_left)
        stack += [
            (middle, high, offsets + left_counts, counts - left_counts),
            (low, middle, offsets, left_counts),
        ]


def _choose_coprime_strides(quotas: np.ndarray, seed: int) -> np.ndarray:
    """Choose a random stride coprime to each source's quota, so every block is visited once."""
    strides = np.random.default_rng(seed).integers(1, np.maximum(quotas, 2))
    while (has_common_factor := np.gcd(strides, quotas) > 1).any():
        strides += has_common_factor
    return strides


def sample_blocks(
    spark: SparkSession, quotas: np.ndarray, n_shards: int, seed: int
) -> DataFrame:
    """Assign each shard a disjoint range of every source's permuted blocks.

    The output columns are `source_no`, `block` and `shard`.
    """
    strides = _choose_coprime_strides(quotas, seed)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_range = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            for shard, offsets, counts in split_quotas(
                quotas, n_shards, shard_range, seed
            ):
                source_ids = lengths_to_segment_ids(counts)
                block_ids = (
                    (concat_ranges(offsets, counts) + 1)
                    * strides[source_ids]
                    % quotas[source_ids]
                )
                shard_ids = np.full(len(block_ids), shard, np.int32)
                yield pa.record_batch(
                    {"source_no": source_ids, "block": block_ids, "shard": shard_ids}
                )

    n_tasks = min(n_shards, spark.sparkContext.defaultParallelism)
    shards_df = spark.range(0, n_shards if quotas.any() else 0, numPartitions=n_tasks)
    return shards_df.mapInArrow(
        sample_partition, "source_no long, block long, shard int"
    )


def _plan_sources(doc_sizes_df: DataFrame, config: MixConfig) -> pa.Table:
    """Compute each source's index, size, starting word offset, target and block quota."""
    source_sizes_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    sources = source_sizes_df.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"Group the sources into at most {MAX_SOURCES} before weighing them."
        )
    sizes = sources["source_size"].to_pylist()
    targets = np.array(
        compute_capped_targets(
            sizes, config.weigh(sources["source"].to_pylist()), config
        )
    )
    block_words = max(config.block_words, targets.sum() / _MAX_BLOCKS)
    derived_cols = {
        "source_no": np.arange(len(sources)),
        "source_start": lengths_to_offsets(sizes)[:-1],
        "target": targets,
        "quota": np.ceil(targets / block_words).astype(np.int64),
    }
    return pa.table(
        {name: sources[name] for name in sources.column_names} | derived_cols
    )


def _content_hash() -> Column:
    return xxhash64(isnull("source"), "source", "text").alias("content_hash")


def plan_mix(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document and pass, with its assigned `shard` or null if not sampled.

    Each source's documents are concatenated in a seeded random order and repeated as needed to
    reach the target. The range up to the target is split into the source's quota of equal blocks,
    and each document belongs to the block containing its midpoint. The splitting tree then assigns
    blocks to shards. A source's word count is therefore within half a document of its target.

    The other columns are `row_no` (one per input row), `doc_id`, `content_hash`, `source`, `size`,
    `source_size`, `target` and `repeat` (the zero-based pass).

    Null is treated as a separate source. Texts that are null or have no words have size 0 and are
    never sampled; long texts are never split. Null ids and duplicate rows get no special handling.
    The plan is independent of input order and partitioning. Other columns are ignored, and empty
    input produces empty output.
    """
    spark = docs_df.sparkSession
    doc_sizes_df = docs_df.select(
        "doc_id",
        col("source").cast("string"),
        _content_hash(),
        word_count(col("text")).alias("size"),
        lit(1).alias("one"),
    ).withColumn("tie_break", monotonically_increasing_id())
    random_sort_key = xxhash64(lit(config.seed), "doc_id", "content_hash")
    with Snapshot.of(doc_sizes_df) as snapshot:
        sources = _plan_sources(snapshot.rows, config)
        sort_keys = [asc_nulls_last("source"), random_sort_key, "doc_id", "tie_break"]
        doc_offsets_df = add_running_totals(
            snapshot.rows, sort_keys, start="size", row_no="one"
        )

    n_words = sources["target"].to_numpy().sum()
    n_shards = config.n_shards or max(math.ceil(n_words / config.shard_words), 1)
    blocks_df = sample_blocks(spark, sources["quota"].to_numpy(), n_shards, config.seed)
    n_passes_sql = "greatest(CAST(ceil(try_divide(target, source_size)) AS int), 1)"
    midpoint_sql = "repeat * source_size + start - source_start + size / 2"
    # Give each ineligible row its own block id, which is never sampled, to avoid join skew.
    block_sql = f"IF(size > 0 AND target > 0, floor(({midpoint_sql}) / target * quota), -1 - row_no)"
    return (
        lookup_join(
            doc_offsets_df, broadcast(spark.createDataFrame(sources)), ["source"]
        )
        .withColumn("repeat", explode(expr(f"sequence(0, {n_passes_sql} - 1)")))
        .withColumn("block", expr(block_sql))
        .join(blocks_df.hint("merge"), ["source_no", "block"], "left")
        .select(
            *("row_no", "doc_id", "content_hash", "source", "size"),
            *("source_size", "target", "repeat", "shard"),
        )
    )


def mix_documents(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Apply `plan_mix`, returning `shard`, `repeat` and the input row as the `document` struct.

    Each shard's rows are contiguous within one partition, in a seeded random order. Among rows with
    the same id, source and text, an arbitrary one is used for all copies.
    """
    key_cols = ["doc_id", "content_hash"]
    sampled_df = plan_mix(docs_df, config).filter("shard IS NOT NULL")
    originals_df = docs_df.select(
        "doc_id", _content_hash(), struct("*").alias("document")
    )
    # Use a single null-safe key so deduplication and the join share one shuffle of the texts.
    join_key = struct(*key_cols).alias("identity")
    return (
        sampled_df.select(join_key, "row_no", "repeat", "shard")
        .join(
            originals_df.select(join_key, "document")
            .dropDuplicates(["identity"])
            .hint("merge"),
            "identity",
        )
        .repartition("shard")
        .sortWithinPartitions("shard", xxhash64(lit(config.seed), "row_no", "repeat"))
        .select("shard", "repeat", "document")
    )
