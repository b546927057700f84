"""Read folders as DataFrames with one row per file.

Listing and reading are separate steps, so a job can filter out already processed files before
reading their contents.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructField, StructType

from lakestage.functions.text import sanitize_file_name
from lakestage.operators.sizing import choose_task_count
from lakestage.operators.tasks import Record, map_batches, map_files
from lakestage.schemas import BINARY, LONG, STRING, TIMESTAMP_NTZ, columns
from lakestage.storage import Folder
from lakestage.workspace import checkpoint_eagerly

_LISTING_SCHEMA = columns(path=STRING, modified_at=TIMESTAMP_NTZ, n_bytes=LONG)

_MIN_TASK_BYTES = 1 << 20
_MAX_TASK_BYTES = 64 << 20
_OPEN_COST_BYTES = 4 << 10


def list_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Eagerly list `path`, `modified_at` (UTC) and `n_bytes` for files directly in `folder`."""

    def list_folder(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        for _ in batches:
            for file in folder.files():
                modified_at = file.mtime.replace(tzinfo=None)
                yield {
                    "path": file.base_name,
                    "modified_at": modified_at,
                    "n_bytes": file.size,
                }

    return checkpoint_eagerly(
        map_batches(spark.range(0, 1, 1, 1), list_folder, _LISTING_SCHEMA)
    )


def total_read_cost() -> Column:
    """Return an aggregate expression for the cost of reading the listed files, in bytes."""
    return coalesce(F.sum(col("n_bytes") + _OPEN_COST_BYTES), lit(0))


def repartition_by_size(
    files_df: DataFrame,
    partition_keys: Sequence[str] = ("path",),
    weight: int | None = None,
) -> DataFrame:
    """Repartition a listing based on its files' `n_bytes` rather than its own small size.

    Triggers a Spark job unless the caller passes `weight`, the `total_read_cost` measured while
    writing the listing.
    """
    read_cost = files_df.agg(total_read_cost()).first()[0] if weight is None else weight
    n_tasks = choose_task_count(
        files_df.sparkSession, read_cost, _MIN_TASK_BYTES, _MAX_TASK_BYTES
    )
    return files_df.repartition(n_tasks, *partition_keys)


def read_files(files_df: DataFrame, folder: Folder) -> DataFrame:
    """Add a `content` column with the bytes of the file at `path`.

    If a `start` column is present, read only `n_bytes` from that offset. If a `header_bytes` column
    is also present, prepend that many bytes from the beginning of the file.
    """

    def read_content(file: Record) -> Record:
        with folder.open(file["_name"]) as stream:
            if "start" not in file:
                return {"content": stream.read()}
            header = stream.read_at(file.get("header_bytes", 0), 0)
            return {"content": header + stream.read_at(file["n_bytes"], file["start"])}

    schema = StructType([*files_df.schema, StructField("content", BINARY)])
    return map_files(
        files_df.withColumn("_name", sanitize_file_name("path")), read_content, schema
    )
