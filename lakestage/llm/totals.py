"""Compute global running totals without moving all rows to a single partition."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import LongType, StructField, StructType

from lakestage.llm.arrays import lengths_to_offsets
from lakestage.workspace import Snapshot


def add_partition_running_totals(
    batches: Iterable[pa.RecordBatch], sum_columns: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Append the partition id as `part`, plus exclusive running totals within the partition."""
    partition_id = TaskContext.get().partitionId()
    running_totals = dict.fromkeys(sum_columns, 0)
    for batch in batches:
        batch = batch.append_column("part", pa.array(np.full(len(batch), partition_id)))
        for output_col, input_col in sum_columns.items():
            sums = running_totals[output_col] + lengths_to_offsets(
                batch[input_col].to_numpy()
            )
            batch, running_totals[output_col] = (
                batch.append_column(output_col, pa.array(sums[:-1])),
                sums[-1],
            )
        yield batch


def compute_partition_offsets(
    df: DataFrame, sum_columns: Mapping[str, str]
) -> DataFrame:
    """Return one row per `part`, with each input column summed over all preceding partitions."""
    sums = [
        F.sum(input_col).alias(output_col)
        for output_col, input_col in sum_columns.items()
    ]
    partition_totals = df.groupBy("part").agg(*sums).toArrow().sort_by("part")
    offsets = {
        name: lengths_to_offsets(partition_totals[name].to_numpy())[:-1]
        for name in sum_columns
    }
    return df.sparkSession.createDataFrame(
        pa.table({"part": partition_totals["part"], **offsets})
    )


def add_running_totals(
    df: DataFrame, sort_keys: Sequence[Column | str], **sum_columns: str
) -> DataFrame:
    """For each `output_col=input_col`, add the sum of `input_col` over all preceding rows.

    Rows are range-partitioned by `sort_keys` and summed within each partition, then offset by the
    totals of preceding partitions. The intermediate result is materialised because Spark resamples
    the range boundaries on every action.
    """
    new_fields = [StructField(name, LongType()) for name in ("part", *sum_columns)]
    local_totals_df = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            lambda batches: add_partition_running_totals(batches, sum_columns),
            StructType([*df.schema, *new_fields]),
        )
    )
    snapshot_df = Snapshot.of(local_totals_df).rows
    offsets_df = compute_partition_offsets(snapshot_df, sum_columns)
    return snapshot_df.join(broadcast(offsets_df), "part").select(
        *df.columns,
        *((snapshot_df[name] + offsets_df[name]).alias(name) for name in sum_columns)
    )
