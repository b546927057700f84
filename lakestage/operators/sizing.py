"""Partition counts for stages whose cost Spark cannot estimate from their shuffle size."""

import math

from pyspark.sql import SparkSession


def choose_task_count(
    spark: SparkSession, total_size: int, least: int = 2_000, most: int = 2_000_000
) -> int:
    """Target one task per core, clamping the size per task (rows by default) to [`least`, `most`]."""
    size_per_core = total_size / spark.sparkContext.defaultParallelism
    return max(math.ceil(total_size / min(max(size_per_core, least), most)), 1)
