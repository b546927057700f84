"""Run Python on executors for work that has no built-in Spark function: file access and decoding."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import lakestage

Record = dict[str, Any]

# Approximate limits on what a task buffers as Python objects. An oversized row is never split.
_MAX_BATCH_ROWS = 256
_MAX_BATCH_BYTES = 1 << 20


def register_package_by_value() -> None:
    """Pickle this package's code by value, so it need not be installed on the executors."""
    cloudpickle.register_pickle_by_value(lakestage)


register_package_by_value()


def _records(batch: pa.RecordBatch) -> Iterator[Record]:
    """Yield the rows of a batch as dictionaries, converting them in small chunks."""
    if len(batch) > _MAX_BATCH_ROWS or (
        len(batch) > 1 and batch.nbytes > _MAX_BATCH_BYTES
    ):
        yield from _records(batch[: len(batch) // 2])
        yield from _records(batch[len(batch) // 2 :])
    else:
        yield from batch.to_pylist()


def _to_record_batches(
    records: Iterable[Record], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield records as small Arrow batches.

    All string and bytes values count towards the size limit, including those not in `schema`.
    """
    buffer, n_bytes = [], 0
    for record in records:
        buffer.append(record)
        n_bytes += sum(
            len(value) for value in record.values() if isinstance(value, bytes | str)
        )
        if len(buffer) == _MAX_BATCH_ROWS or n_bytes >= _MAX_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def map_batches(
    rows: DataFrame,
    task: Callable[[Iterator[pa.RecordBatch]], Iterable[Record]],
    schema: StructType,
) -> DataFrame:
    """Run `task` on the Arrow batches of each partition. `task` must yield rows as dictionaries."""
    arrow_schema = to_arrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: _to_record_batches(task(batches), arrow_schema), schema
    )


def map_files(
    files: DataFrame, process_file: Callable[[Record], Record], schema: StructType
) -> DataFrame:
    """Run `process_file` on each row (one per file). Columns it does not return are passed through."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        return (
            file | process_file(file) for batch in batches for file in _records(batch)
        )

    return map_batches(files, process_partition, schema)
