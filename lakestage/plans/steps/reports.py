"""Steps that transform decoded report tables into subsidiary rows, in pipeline order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from lakestage.functions import text
from lakestage.operators.groups import GroupWindows, apply_per_group
from lakestage.plans.landing.jobs import count_document_tables
from lakestage.plans.reports import structure
from lakestage.plans.reports.jobs import repair_wrapped_records
from lakestage.plans.reports.structure import CELLS, CONTINUED_TABLE, CONCAT_FIELDS
from lakestage.sources.tables import read_table

_DOCUMENT_KEY = ["source_file"]
_RECORD_KEY = [*_DOCUMENT_KEY, "record_no"]
_POSITION_COLUMNS = [*_DOCUMENT_KEY, "table_idx", "row_idx"]


def _select_before_after(rows: DataFrame, name: str, after: Column) -> DataFrame:
    return rows.select(
        *_POSITION_COLUMNS, col(name).alias("before"), after.alias("after")
    )


def skip_empty_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return landed reports with at least one table. Reports without tables produce no rows."""
    table_counts = count_document_tables(spark, tables_dir)
    return table_counts.filter(col("n_tables") > 0).select(*_DOCUMENT_KEY, "n_tables")


def select_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select rows from the two subsidiary tables, excluding covers and notes."""
    return structure.filter_subsidiary_tables(
        read_table(spark, tables_dir, "report_rows")
    )


def rename_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map subsidiary table cells to named columns by position."""
    return structure.extract_subsidiary_cells(select_tables(spark, tables_dir))


def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward-fill record numbers across the rows of each wrapped table."""

    def fill_record_numbers(cells: DataFrame, groups: GroupWindows) -> DataFrame:
        return structure.forward_fill_record_numbers(cells, groups, _DOCUMENT_KEY)

    return apply_per_group(
        structure.extract_wrapped_cells(select_tables(spark, tables_dir)),
        _DOCUMENT_KEY,
        fill_record_numbers,
    )


def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop rows above a table's first record number, whose key is null after the forward fill."""
    return forward_fill(spark, tables_dir).filter(isnotnull("record_no"))


def fold_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge wrapped table rows into one row per record."""
    return repair_wrapped_records(spark, tables_dir).drop("record_pos")


def concat_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the fields that are concatenated across each record's rows."""
    return fold_records(spark, tables_dir).select(*_RECORD_KEY, *CONCAT_FIELDS)


def first_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the fields that take a record's first non-null value, truncating wrapped locations."""
    return fold_records(spark, tables_dir).drop("n_rows", *CONCAT_FIELDS)


def order_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each record's position in its document when ordered by record number."""
    return repair_wrapped_records(spark, tables_dir).select(*_RECORD_KEY, "record_pos")


def skip_leading_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop each document's first record, which is treated as leftover header text."""
    return repair_wrapped_records(spark, tables_dir).filter(col("record_pos") > 1)


def union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union merged records with continuation table rows, before invalid documents are rejected."""
    position_columns = {
        "table_idx": lit(structure.WRAPPED_TABLE),
        "row_idx": col("record_pos"),
    }
    wrapped_df = skip_leading_rows(spark, tables_dir).withColumns(position_columns)
    continued_df = rename_positional(spark, tables_dir).filter(
        structure.in_table(CONTINUED_TABLE)
    )
    return wrapped_df.unionByName(continued_df, allowMissingColumns=True).select(
        *_POSITION_COLUMNS, *CELLS
    )


def drop_key_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the record number from the combined rows, since it is not staged."""
    return union_by_name(spark, tables_dir).drop("record_no")


def remove_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove spaces from the line-of-business column in wrapped tables."""
    rows = union_by_name(spark, tables_dir).filter(
        structure.in_table(structure.WRAPPED_TABLE)
    )
    return _select_before_after(
        rows, "kegiatan_usaha", text.remove_spaces("kegiatan_usaha")
    )


def strip_thousands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove thousands separators (dots) from total assets."""
    rows = union_by_name(spark, tables_dir)
    return _select_before_after(
        rows, "jumlah_aset", text.strip_thousands_separators("jumlah_aset")
    )


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove line breaks, tabs and surrounding whitespace from each free-text `field`."""
    rows = union_by_name(spark, tables_dir)
    unpivoted_df = rows.unpivot(
        _POSITION_COLUMNS, structure.FREE_TEXT_FIELDS, "field", "before"
    )
    return unpivoted_df.withColumn("after", text.clean_text("before"))
