"""Store a tokenised corpus as Parquet list columns, optimised for selective reads.

`tokens/` has one row per document, sorted by `doc_id` across files in filename order.
`parts/` has one row per file in `tokens/`, with the total token count of all preceding files.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from lakestage.llm.arrays import lengths_to_offsets, list_lengths, sanitize_text
from lakestage.llm.tokens import Encoder
from lakestage.llm.totals import compute_partition_offsets, add_partition_running_totals

_TOKENS_SCHEMA = (
    "doc_id long, n_tokens long, ids array<int>, part long, start_in_part long"
)
_PARTITION_OFFSETS_SCHEMA = "part long, part_start long"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    encoding: str = "dictionary",
    row_group_bytes: int = 32 << 20,
    page_rows: int = 128,
) -> None:
    """Tokenise each text in full, append `end_id` and write the ids to the new directory `path`.

    `encoding` sets the Parquet encoding of the token ids, `dictionary` or `delta`; other columns
    are delta encoded. Row groups and pages are flushed at the given sizes. Every column has a page
    index, so readers can skip the pages of documents they do not need. Reading only lengths and
    offsets does not scan the token ids. Texts are shuffled once; token ids are never shuffled.

    Null or empty text produces only `end_id`. Null `doc_id` values sort first, ties are broken by
    text hash, and duplicate rows are preserved. Other columns are ignored.
    Empty input produces an empty store.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"The encoding must be dictionary or delta, not {encoding}.")
    spark = docs.sparkSession
    encoder = Encoder.shared(spark, tokenizer_file, end_id)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            pa.record_batch(
                {"doc_id": doc_ids, "n_tokens": list_lengths(ids), "ids": ids}
            )
            for doc_ids, ids in encoder.value.encode_documents(batches)
        )
        return add_partition_running_totals(encoded, {"start_in_part": "n_tokens"})

    write_options = {
        "compression": "zstd",
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": False,
        "parquet.enable.dictionary#ids.list.element": encoding == "dictionary",
        "parquet.block.size": row_group_bytes,
        # Limit by row count: a row group's document ids would fit one page of any practical size.
        "parquet.page.row.count.limit": page_rows,
        "parquet.page.size.row.check.min": 8,
    }
    sort_keys = ["doc_id", xxhash64("text")]
    texts = (
        docs.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    tokens = texts.withColumn("text", sanitize_text()).mapInArrow(
        encode_partition, _TOKENS_SCHEMA
    )
    tokens.write.options(**write_options).parquet(f"{path}/tokens")
    stored_tokens = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")
    offsets_df = compute_partition_offsets(stored_tokens, {"part_start": "n_tokens"})
    offsets_df.coalesce(1).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store as `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Supports predicate pushdown on `doc_id` and column pruning. `parts/` is written last, so a
    partially written store cannot be opened.
    """
    tokens = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")
    offsets_df = spark.read.schema(_PARTITION_OFFSETS_SCHEMA).parquet(f"{path}/parts")
    start = (col("part_start") + col("start_in_part")).alias("start")
    return tokens.join(broadcast(offsets_df), "part").select(
        "doc_id", start, "n_tokens", "ids"
    )


def ids_checksum(ids: Column) -> Column:
    """Compute the CRC-32 of the token ids, encoded as little-endian unsigned 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        bounds = pairwise(lengths_to_offsets(list_lengths(id_lists)).tolist())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
        )

    return arrow_udf(compute_checksums, "long")(ids)
