"""Write each output as a single, explicitly named CSV file with a header, regardless of size.

Spark formats and sorts blocks of records in parallel, and each task spools its blocks to shared
storage. Each output is then assembled by streaming its header and blocks in order, which is the
only sequential step. Block offsets are returned so that the files can also be read in parallel.
"""

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, replace

from lakestage.feeds import Feed
from lakestage.functions.text import sanitize_file_name
from lakestage.operators.tasks import Record, map_batches
from lakestage.schemas import LONG, STRING, WRITTEN_BLOCKS, columns
from lakestage.sources.contents import csv_records
from lakestage.sources.folders import read_files, repartition_by_size
from lakestage.storage import Folder
from lakestage.workspace import checkpoint_eagerly, scratch_folder

ROWS_PER_BLOCK = 100_000

_BLOCK_KEY = ("source_file", "block")
_SPOOLED_BLOCKS_SCHEMA = columns(
    source_file=STRING,
    block=LONG,
    header=STRING,
    spool=STRING,
    start=LONG,
    n_bytes=LONG,
    n_records=LONG,
)
_COPY_BYTES = 8 << 20


def output_name(source_file: Column | str, feed: Feed) -> Column:
    """Derive the output file name by replacing each occurrence of the feed's suffix with `.csv`."""
    return replace(source_file, lit(f".{feed.zone}"), lit(".csv"))


def _iter_block_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Record, list[str]]]:
    """Yield the block metadata and records for each run of rows with the same block key."""
    for batch in batches:
        blocks = batch.drop_columns("record")
        records = batch["record"].to_numpy(False)
        run_ends = {
            end
            for key in _BLOCK_KEY
            for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
        }
        start = 0
        for end in sorted(run_ends):
            yield blocks.slice(start, 1).to_pylist()[0], list(
                filter(None, records[start:end])
            )
            start = end


def _spool_blocks(
    batches: Iterator[pa.RecordBatch], spool_dir: Folder
) -> Iterator[Record]:
    spool_name = uuid.uuid4().hex
    with spool_dir.create(spool_name) as stream:
        for block, runs in groupby(_iter_block_runs(batches), key=itemgetter(0)):
            start, n_records = stream.tell(), 0
            for _, records in runs:
                stream.write("\n".join([*records, ""]).encode())
                n_records += len(records)
            location = {
                "spool": spool_name,
                "start": start,
                "n_bytes": stream.tell() - start,
            }
            yield block | location | {"n_records": n_records}


def _concatenate_blocks(
    blocks: Iterable[Record], spool_dir: Folder, target: pa.NativeFile
) -> Iterator[Record]:
    header_bytes, records_before = 0, Counter()
    for block in blocks:
        header_bytes = header_bytes or target.write(f"{block['header']}\n".encode())
        source = block["source_file"]
        end = block["start"] + block["n_bytes"]
        yield block | {
            "path": block["output"],
            "header_bytes": header_bytes,
            "start": target.tell(),
            "records_before": records_before[source],
        }
        records_before[source] += block["n_records"]
        with spool_dir.open(block["spool"]) as spool:
            for offset in range(block["start"], end, _COPY_BYTES):
                target.write(spool.read_at(min(_COPY_BYTES, end - offset), offset))


def write_blocks(
    records: DataFrame, folder: Folder, feed: Feed, order_col: str
) -> DataFrame:
    """Write each `record` to the output for its `source_file`, leaving other files untouched.

    Records are sorted by source file, `block` and `order_col`. All rows of a block must already be
    in the same partition. Null records are skipped, but their output file is still created. The
    header comes from the `header_record` column if present, and otherwise from the feed.

    Returns one row of metadata per block, in the format `read_blocks` expects.
    """
    spark = records.sparkSession
    spool_dir = scratch_folder(spark, "blocks").make()
    folder.make()

    def assemble_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for output, blocks in groupby(rows, key=itemgetter("output")):
            with folder.create(output) as target:
                yield from _concatenate_blocks(blocks, spool_dir, target)

    custom_header = (
        col("header_record") if "header_record" in records.columns else lit(None)
    )
    ordered = records.sortWithinPartitions("source_file", "block", order_col).select(
        "source_file",
        col("block").cast(LONG),
        custom_header.cast(STRING).alias("header"),
        "record",
    )
    spooled = map_batches(
        ordered,
        lambda batches: _spool_blocks(batches, spool_dir),
        _SPOOLED_BLOCKS_SCHEMA,
    ).withColumns(
        {
            "output": sanitize_file_name(output_name("source_file", feed)),
            "header": coalesce("header", lit(",".join(feed.header))),
        }
    )
    # Set the partition count explicitly: AQE would size tasks by the small metadata rows rather
    # than by the data they reference.
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_output = spooled.repartition(n_tasks, "output").sortWithinPartitions(
        "output", *_BLOCK_KEY
    )
    written_blocks = checkpoint_eagerly(
        map_batches(by_output, assemble_outputs, WRITTEN_BLOCKS)
    )
    spool_dir.discard()
    return written_blocks


def write_per_source(
    rows: DataFrame,
    folder: Folder,
    feed: Feed,
    order_col: str,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Repartition rows into blocks and call `write_blocks`. Block size does not affect the files."""
    with_block_id = rows.withColumn(
        "block", expr(f"coalesce({order_col}, 0) div {rows_per_block}")
    )
    return write_blocks(
        with_block_id.repartition("source_file", "block"), folder, feed, order_col
    )


def read_blocks(
    blocks: DataFrame, folder: Folder, weight: int | None = None
) -> DataFrame:
    """Read blocks as rows of `path`, `source_file`, `header`, per-source `record_no` and `fields`."""
    contents = read_files(
        repartition_by_size(blocks, ["path", "start"], weight), folder
    )
    splits = contents.select("path", "source_file", "records_before", "content")
    records = csv_records(splits, spread=False)
    record_no = col("records_before") + col("record_no")
    return records.withColumn("record_no", record_no).drop("records_before")


def file_sizes(blocks: DataFrame) -> DataFrame:
    """Return the `path` and size (`n_bytes`) of each written file."""
    return blocks.groupBy("path").agg(
        F.max(col("start") + col("n_bytes")).alias("n_bytes")
    )
