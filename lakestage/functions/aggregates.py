"""Aggregates that use an explicit row order, so shuffles do not affect their results."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    collect_list,
    count,
    min_by,
    sort_array,
    struct,
    when,
)


def concat_ordered(value: Column, order: Column, separator: str = " ") -> Column:
    """Concatenate non-null values sorted by `order`, or return null if there are none."""
    entry = when(value.isNotNull(), struct(order.alias("place"), value.alias("value")))
    sorted_values = sort_array(collect_list(entry))["value"]
    return when(count(value) > 0, array_join(sorted_values, separator))


def first_non_null(value: Column, order: Column) -> Column:
    """Return the first non-null value by `order`."""
    return min_by(value, when(value.isNotNull(), order))
