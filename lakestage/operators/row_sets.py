"""Set operations on whole rows. Null equals null, NaN equals NaN and 0.0 equals -0.0."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, lit, xxhash64

# Maximum batch size, in rows, for broadcasting the batch's 8-byte row hashes.
MAX_BROADCAST_HASHES = 2_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def any_null(columns: Iterable[str]) -> Column:
    """Return a condition that is true if any of `columns` is null."""
    return reduce(or_, (isnull(name) for name in columns))


def flag_new_rows(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of both inputs, with `is_new` true for rows found only in `batch`.

    One aggregation replaces a distinct and a join, so there is a single shuffle and both inputs
    are deduplicated map-side before it.
    """
    flagged = batch.withColumn("is_new", lit(True)).unionByName(
        existing.withColumn("is_new", lit(False))
    )
    return flagged.groupBy(*batch.columns).agg(F.min("is_new").alias("is_new"))


def find_rows_to_insert(
    batch: DataFrame, existing: DataFrame, nulls_equal: bool = True
) -> DataFrame:
    """Return the rows of `batch` to insert into `existing`, using all columns as the unique key.

    With `nulls_equal=False`, rows containing a null never conflict, as under a default SQL
    unique constraint, so they are inserted on every load, duplicates included.
    """
    if nulls_equal:
        return flag_new_rows(batch, existing).filter("is_new").drop("is_new")
    has_null = any_null(batch.columns)
    non_null_inserts = find_rows_to_insert(
        batch.filter(~has_null), existing.filter(~has_null)
    )
    return non_null_inserts.unionByName(batch.filter(has_null))


def prefilter_existing_rows(
    existing: DataFrame, batch: DataFrame, n_batch_rows: int
) -> DataFrame:
    """Filter `existing` by row hash as it is scanned, keeping every row `batch` could duplicate.

    This avoids shuffling a large table for a small load. If `n_batch_rows` exceeds the broadcast
    limit, `existing` is returned unfiltered.
    """
    if n_batch_rows > MAX_BROADCAST_HASHES:
        return existing
    row_hash = xxhash64(*batch.columns)
    batch_hashes = broadcast(batch.select(row_hash.alias("_row_hash")))
    return existing.join(batch_hashes, row_hash == col("_row_hash"), "left_semi")
