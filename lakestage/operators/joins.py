"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `lookup`, which must have at most one row per key, using null-safe equality.

    Adaptive execution splits a skewed partition only if both sides come straight from a shuffle
    and nothing downstream relies on the join's partitioning. A plain join to an aggregate on the
    same keys reuses the aggregate's shuffle and so is never split. A null-safe join partitions
    on derived key expressions, which meets both conditions. Spark still broadcasts `lookup` if
    it is small enough.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
