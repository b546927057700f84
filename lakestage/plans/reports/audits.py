"""Data quality checks on decoded reports: malformed tables and rows dropped during repair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    min_by,
    size,
    struct,
    try_element_at,
    when,
)

from lakestage.functions.values import whole_number
from lakestage.operators.groups import GroupWindows, apply_per_group, trailing_values
from lakestage.operators.ranking import top_n_per_group
from lakestage.plans.reports import structure
from lakestage.plans.reports.structure import (
    CONTINUED_TABLE,
    TABLE_HEADER,
    WRAPPED_TABLE,
    in_table,
)

_ASSET_HEADER = "Jumlah Aset"


def find_malformed_tables(report_rows_df: DataFrame) -> DataFrame:
    """Return subsidiary tables with an unexpected column count, along with their headers."""
    grouped_by_table = structure.filter_subsidiary_tables(report_rows_df).groupBy(
        "source_file", "table_idx"
    )
    header = min_by("header", "row_idx")
    return grouped_by_table.agg(
        size(header).alias("n_columns"),
        header.alias("header"),
        count("*").alias("n_rows"),
    ).filter(col("n_columns") != len(TABLE_HEADER))


def preview_wrapped_tables(report_rows_df: DataFrame, n: int = 5) -> DataFrame:
    """Return each wrapped table's first `n` rows, using the standard header if the widths match."""
    preview_df = top_n_per_group(
        report_rows_df.filter(in_table(WRAPPED_TABLE)), ["source_file"], ["row_idx"], n
    )
    has_expected_width = size("header") == len(TABLE_HEADER)
    column_names = when(has_expected_width, lit(list(TABLE_HEADER))).otherwise(
        col("header")
    )
    return preview_df.select(
        "source_file",
        "row_idx",
        has_expected_width.alias("renamed"),
        column_names.alias("column_names"),
        "cells",
    )


def _summarize_dropped_rows(cells: DataFrame, groups: GroupWindows) -> DataFrame:
    valid_df = structure.filter_valid_cells(cells, groups, ["source_file"])
    records_df = structure.merge_wrapped_rows(valid_df, groups, ["source_file"])
    is_numbered = isnotnull("record_no")
    first_record = F.min(when(is_numbered, struct(*structure.RECORD_ORDER, "nama")))
    return records_df.groupBy("source_file").agg(
        F.sum(when(is_numbered, col("n_rows")).otherwise(0)).alias("numbered_rows"),
        first_record["record_no"].alias("dropped_no"),
        first_record["nama"].alias("dropped_nama"),
        (greatest(count("record_no") - 1, lit(0)) + count("own_row")).alias("n_output"),
    )


def audit_documents(report_rows_df: DataFrame) -> DataFrame:
    """Report each document's status and, if valid, the rows and the record dropped during repair.

    A `dropped_nama` that looks like a company name means the dropped first record was real data.
    """
    has_asset_header = get("header", TABLE_HEADER.index(_ASSET_HEADER)).eqNullSafe(
        _ASSET_HEADER
    )
    continued_row_idx = when(in_table(CONTINUED_TABLE), col("row_idx"))
    headers_df = (
        report_rows_df.withColumn("width", size("header"))
        .groupBy("source_file")
        .agg(
            min_by(has_asset_header, continued_row_idx).alias("asset_header"),
            count_if(in_table(WRAPPED_TABLE)).alias("wrapped_rows"),
            *(
                width.alias(name)
                for name, width in structure.table_width_aggs().items()
            ),
        )
        .withColumn("status", structure.document_status())
    )
    dropped_summary_df = apply_per_group(
        structure.extract_subsidiary_cells(report_rows_df),
        ["source_file"],
        _summarize_dropped_rows,
    )
    detail_columns = (
        "asset_header",
        "orphan_rows",
        "dropped_no",
        "dropped_nama",
        "n_output",
    )
    audit_df = headers_df.join(dropped_summary_df, "source_file", "left")
    return audit_df.withColumn(
        "orphan_rows", expr("wrapped_rows - numbered_rows")
    ).select(
        "source_file",
        "status",
        *(
            when(col("status") == "ok", col(name)).alias(name)
            for name in detail_columns
        ),
    )


def find_record_number_gaps(report_rows_df: DataFrame) -> DataFrame:
    """Return the ranges of missing record numbers between 1 and each document's maximum."""

    def find_gaps(numbers_df: DataFrame, groups: GroupWindows) -> DataFrame:
        last_two = trailing_values(col("number"), 2)
        pairs_df = groups.scan(
            numbers_df.distinct(), ["source_file"], ["number"], pair=last_two
        )
        previous = coalesce(try_element_at("pair", lit(-2)), lit(0))
        return pairs_df.select(
            "source_file",
            (previous + 1).alias("gap_from"),
            (col("number") - 1).alias("gap_to"),
        ).filter(col("gap_from") <= col("gap_to"))

    numbers_df = structure.filter_subsidiary_tables(report_rows_df).select(
        "source_file", whole_number(get("cells", 0)).alias("number")
    )
    return apply_per_group(
        numbers_df.filter(col("number") >= 1), ["source_file"], find_gaps
    )
