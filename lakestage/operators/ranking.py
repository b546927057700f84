"""Top-N rows and exact medians per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lakestage.operators.groups import GroupWindows, running_total


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each group's first `n` rows by `order_by`, with a 1-based row number in `place`.

    Spark also applies this limit before the shuffle, so each task shuffles at most `n` rows even
    for a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def describe_values(
    rows: DataFrame, windows: GroupWindows, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute `n`, `min`, `max`, `mean` and the exact `median` of a non-null column per group.

    The built-in median holds all of a group's values in one task's memory, so this uses the
    cumulative counts of the group's histogram instead.
    """
    value = col(value_col)
    frequency = col("count")
    histogram = rows.groupBy(*keys, value_col).count()
    cumulative = windows.scan(
        histogram, keys, [value_col], up_to=running_total(frequency)
    )
    cumulative = windows.totals(cumulative, keys, size=F.sum(frequency))
    midpoint_offset = col("up_to") * 2 - col("size")
    lower = F.min(when(midpoint_offset >= 0, value))
    upper = F.min(when(midpoint_offset > 0, value))
    return cumulative.groupBy(*keys).agg(
        F.sum(frequency).alias("n"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
        (lower / 2 + upper / 2).alias("median"),
    )
