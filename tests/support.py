"""Test helpers for writing small input tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from lakestage.schemas import TABLES
from lakestage.sources.tables import table_path


def arrow_table(name, rows):
    schema = to_arrow_schema(TABLES[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(tables_dir, **rows):
    """Write every input table to `tables_dir` as Parquet. Omitted tables are written empty."""
    for name in TABLES:
        pq.write_table(
            arrow_table(name, rows.get(name, [])), table_path(tables_dir, name)
        )
    return str(tables_dir)


def collect_tuples(rows):
    """Collect a DataFrame or Arrow table into a list of tuples."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def table_rows(tables_dir, name):
    return collect_tuples(pq.read_table(table_path(tables_dir, name)))


def local_path(folder):
    return Path(folder.uri.removeprefix("file:"))


def files_in(folder):
    """Return the bytes of each file in a lake folder, keyed by filename."""
    return {file.name: file.read_bytes() for file in local_path(folder).iterdir()}


def run_sql(tables_dir, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(tables_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.8g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows match, including duplicates and ignoring order."""
    actual = collect_tuples(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def _column_types(table):
    return [
        (f.name, "list" if pa.types.is_list(f.type) else f.type) for f in table.schema
    ]


def assert_matches_sql(result_df, tables_dir, sql):
    """Assert that column names, types and rows match a DuckDB query over the same tables."""
    actual = result_df.toArrow()
    expected = run_sql(tables_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))
