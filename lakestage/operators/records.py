"""Apply column names and types to positional records."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from lakestage.functions.values import parse_as_type, null_if_missing
from lakestage.schemas import STRING

MergeRule = Callable[[Column, Column], Column]


def array_to_columns(array_col: str, names: Sequence[str]) -> list[Column]:
    """Expand an array into columns called `names`, padding a short array with nulls."""
    return [get(array_col, position).alias(name) for position, name in enumerate(names)]


def with_columns_no_pushdown(rows: DataFrame, **exprs: Column) -> DataFrame:
    """Add or replace expensive columns, blocking predicate pushdown for later filters on them.

    Spark pushes a filter through a projection by inlining the projected expression, which would
    parse each value twice. It cannot push such a filter through a generator, even a single-row one.
    """
    passthrough_cols = [name for name in rows.columns if name not in exprs]
    computed_struct = struct(*(expr.alias(name) for name, expr in exprs.items()))
    return rows.select(*passthrough_cols, inline(array(computed_struct)))


def merge_records(
    rows: DataFrame, keys: Sequence[str], order_by: str, rules: Mapping[str, MergeRule]
) -> DataFrame:
    """Merge rows with the same `keys` into one record, with the input row count in `n_rows`.

    `rules` maps each column to an aggregate function that takes that column and the ordering column.
    """
    agg_exprs = [
        rule(col(name), col(order_by)).alias(name) for name, rule in rules.items()
    ]
    return rows.groupBy(*keys).agg(count("*").alias("n_rows"), *agg_exprs)


def normalize_nulls(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace missing-value markers in `columns` with null."""
    return rows.withColumns({name: null_if_missing(col(name)) for name in columns})


def parse_and_validate_types(rows: DataFrame, schema: StructType) -> DataFrame:
    """Parse the columns of `schema` that are still strings in `rows`.

    Missing and unparseable values become null. For an unparseable value, `reason` is `bad_value`,
    with the leftmost failing column in `column_name` and its raw text in `bad_text`.
    """
    string_fields = [
        field for field in schema if rows.schema[field.name].dataType == STRING
    ]
    target_types = {
        field.name: field.dataType
        for field in string_fields
        if field.dataType != STRING
    }
    parsed = normalize_nulls(rows, [field.name for field in string_fields]).withColumns(
        {
            f"_typed_{name}": parse_as_type(col(name), dtype)
            for name, dtype in target_types.items()
        }
    )
    parse_failures = {
        name: isnotnull(name) & isnull(f"_typed_{name}") for name in target_types
    }

    def describe_first_failure(describe: Callable[[str], Column]) -> Column:
        details = [
            when(failed, describe(name)) for name, failed in parse_failures.items()
        ]
        return coalesce(*details, lit(None).cast(STRING))

    return parsed.select(
        *(
            col(f"_typed_{c}").alias(c) if c in target_types else c
            for c in rows.columns
        ),
        describe_first_failure(lambda _: lit("bad_value")).alias("reason"),
        describe_first_failure(lit).alias("column_name"),
        describe_first_failure(col).alias("bad_text"),
    )


def apply_schema(records: DataFrame, schema: StructType) -> DataFrame:
    """Map the `fields` of CSV records to `schema` by position, ignoring the names in `header`.

    `reason` is null for a valid record. Otherwise it is the first of `header_width`,
    `too_many_fields` and `bad_value` that applies.
    """
    n_columns = len(schema)
    width_error = (
        when(isnull("fields"), None)
        .when(size("header") != n_columns, "header_width")
        .when(size("fields") > n_columns, "too_many_fields")
    )
    expanded = records.withColumn(
        "_fields", when(width_error.isNull(), col("fields"))
    ).select(*records.columns, *array_to_columns("_fields", schema.names))
    validated = parse_and_validate_types(expanded, schema)
    return validated.withColumn("reason", coalesce(width_error, "reason")).drop(
        "header"
    )
