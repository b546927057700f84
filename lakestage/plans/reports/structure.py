"""Transform decoded report tables into one cleaned row per subsidiary.

A report lists its subsidiaries in two tables. In the first (wrapped) table, records span
continuation rows that have no record number, and the first record is leftover header text. In the
second (continued) table, each row is a record and text wraps within cells.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    when,
)

from lakestage.feeds import REPORTS
from lakestage.functions.aggregates import concat_ordered, first_non_null
from lakestage.functions.csv_text import format_csv_record
from lakestage.functions.text import (
    clean_text,
    remove_spaces,
    strip_thousands_separators,
)
from lakestage.functions.values import number
from lakestage.operators.groups import (
    GroupWindows,
    fill_forward,
    apply_per_group,
    row_position,
    running_total,
)
from lakestage.operators.records import (
    array_to_columns,
    parse_and_validate_types,
    merge_records,
)
from lakestage.sinks.csv_files import write_per_source
from lakestage.sources import documents
from lakestage.storage import Folder
from lakestage.workspace import checkpoint_eagerly, small_arrow_batches

COVER_TABLE = 0
WRAPPED_TABLE = 1
CONTINUED_TABLE = 2

TABLE_HEADER = ("No", *REPORTS.header)
FIELDS = REPORTS.schema.names
CELLS = ["record_no", *FIELDS]

# Within a table, records without a numeric record number sort first.
RECORD_ORDER = ["record_value", "record_no"]

CONCAT_FIELDS = ("nama", "kegiatan_usaha")
FREE_TEXT_FIELDS = ("nama", "kegiatan_usaha", "lokasi", "status_operasi")
_FIELD_AGGREGATORS = {
    name: concat_ordered if name in CONCAT_FIELDS else first_non_null for name in FIELDS
}


def in_table(table_idx: int) -> Column:
    """Check whether a row belongs to the table at `table_idx` in its document."""
    return col("table_idx") == table_idx


def filter_subsidiary_tables(report_rows: DataFrame) -> DataFrame:
    """Return the rows of both subsidiary tables."""
    return report_rows.filter(in_table(WRAPPED_TABLE) | in_table(CONTINUED_TABLE))


def extract_subsidiary_cells(report_rows: DataFrame) -> DataFrame:
    """Expand the cells of both subsidiary tables into named columns and add the header `width`."""
    passthrough_cols = [
        name for name in report_rows.columns if name not in ("header", "cells")
    ]
    return filter_subsidiary_tables(report_rows).select(
        *passthrough_cols,
        size("header").alias("width"),
        *array_to_columns("cells", CELLS),
    )


def extract_wrapped_cells(report_rows: DataFrame) -> DataFrame:
    """Extract subsidiary cells from the wrapped tables that have the expected column count."""
    has_expected_width = col("width") == len(TABLE_HEADER)
    return extract_subsidiary_cells(report_rows).filter(
        in_table(WRAPPED_TABLE) & has_expected_width
    )


def table_width_aggs() -> dict[str, Column]:
    """Return aggregates for each subsidiary table's header width, null if the table is missing."""
    return {
        name: first_non_null(when(in_table(table_idx), col("width")), col("row_idx"))
        for name, table_idx in (
            ("wrapped_width", WRAPPED_TABLE),
            ("continued_width", CONTINUED_TABLE),
        )
    }


def document_status() -> Column:
    """Derive the status (`lacks_table`, `wrong_width` or `ok`) from the `table_width_aggs` columns."""
    wrapped_width = col("wrapped_width")
    continued_width = col("continued_width")
    return (
        when(wrapped_width.isNull() | continued_width.isNull(), "lacks_table")
        .when(
            (wrapped_width != len(TABLE_HEADER))
            | (continued_width != len(TABLE_HEADER)),
            "wrong_width",
        )
        .otherwise("ok")
    )


def get_document_statuses(report_rows: DataFrame) -> DataFrame:
    """Return the `status` and row `count` of each `source_file` without reading cell values."""
    width_aggs = [width.alias(name) for name, width in table_width_aggs().items()]
    per_document = report_rows.withColumn("width", size("header")).groupBy(
        "source_file"
    )
    document_stats = per_document.agg(*width_aggs, count("*").alias("count"))
    return document_stats.select(
        "source_file", document_status().alias("status"), "count"
    )


def get_decoded_statuses(decoded: DataFrame) -> DataFrame:
    """Return the `status` of each successfully decoded `source_file`."""

    def get_table_width(table_idx: int) -> Column:
        table = get("tables", table_idx)
        return when(size(table["rows"]) > 0, size(table["header"]))

    widths = decoded.filter(isnull("error")).select(
        col("path").alias("source_file"),
        get_table_width(WRAPPED_TABLE).alias("wrapped_width"),
        get_table_width(CONTINUED_TABLE).alias("continued_width"),
    )
    return widths.select("source_file", document_status().alias("status"))


def get_rejected_documents(statuses: DataFrame) -> DataFrame:
    """Return the `path` and rejection `reason` of each document that failed validation."""
    rejected = statuses.filter(col("status") != "ok")
    return rejected.select(
        col("source_file").alias("path"), col("status").alias("reason")
    )


def forward_fill_record_numbers(
    cells: DataFrame, windows: GroupWindows, document_keys: Sequence[str]
) -> DataFrame:
    """Forward-fill `record_no` onto each record's continuation rows."""
    filled_record_no = fill_forward(col("record_no"))
    return windows.scan(
        cells, [*document_keys, "table_idx"], ["row_idx"], record_no=filled_record_no
    )


def filter_valid_cells(
    cells: DataFrame, windows: GroupWindows, document_keys: Sequence[str]
) -> DataFrame:
    """Return the cells of documents whose status is `ok`."""
    with_widths = windows.totals(cells, document_keys, **table_width_aggs())
    return with_widths.filter(document_status() == "ok").select(*cells.columns)


def merge_wrapped_rows(
    cells: DataFrame, windows: GroupWindows, document_keys: Sequence[str]
) -> DataFrame:
    """Merge rows into records. Rows above the first record number are dropped before aggregation.

    Continued table rows get a null `record_no`; `own_row` keeps them separate and ordered.
    """
    keyed_rows = forward_fill_record_numbers(cells, windows, document_keys).withColumns(
        {
            "record_no": when(in_table(WRAPPED_TABLE), col("record_no")),
            "own_row": when(in_table(CONTINUED_TABLE), col("row_idx")),
        }
    )
    record_keys = [*document_keys, "table_idx", "record_no", "own_row"]
    default_text = when(in_table(WRAPPED_TABLE), "")
    record_rows = keyed_rows.filter(isnotnull("record_no") | isnotnull("own_row"))
    return merge_records(
        record_rows, record_keys, "row_idx", _FIELD_AGGREGATORS
    ).withColumns(
        {"record_value": number("record_no")}
        | {name: coalesce(name, default_text) for name in CONCAT_FIELDS}
    )


def reassemble_records(report_rows: DataFrame) -> DataFrame:
    """Reassemble each wrapped table record with its number and position, without cleaning it."""

    def reassemble(cells: DataFrame, windows: GroupWindows) -> DataFrame:
        records = merge_wrapped_rows(cells, windows, ["source_file"])
        numbered_records = windows.scan(
            records, ["source_file"], RECORD_ORDER, record_pos=row_position()
        )
        return numbered_records.select(
            "source_file", "record_no", "record_pos", "n_rows", *FIELDS
        )

    return apply_per_group(
        extract_wrapped_cells(report_rows), ["source_file"], reassemble
    )


def structure_documents(
    cells: DataFrame,
    windows: GroupWindows,
    document_keys: Sequence[str],
    skip_records: int = 1,
) -> DataFrame:
    """Return each valid document's cleaned rows, numbered by `row_pos`, with all fields as strings.

    `document_keys` lists the columns that identify a document. The first `skip_records` records of
    the wrapped table are dropped regardless of their content.
    """
    is_wrapped = in_table(WRAPPED_TABLE)
    records = merge_wrapped_rows(
        filter_valid_cells(cells, windows, document_keys), windows, document_keys
    )
    order_cols = ["table_idx", *RECORD_ORDER, "own_row"]
    n_wrapped = running_total(is_wrapped.cast("int"))
    numbered_records = windows.scan(
        records, document_keys, order_cols, place=row_position(), n_wrapped=n_wrapped
    )

    # A line of business may wrap mid-word, so its spaces are unreliable in the wrapped table.
    business = col("kegiatan_usaha")
    field_exprs = {name: col(name) for name in FIELDS} | {
        "kegiatan_usaha": when(is_wrapped, remove_spaces(business)).otherwise(business),
        "jumlah_aset": strip_thousands_separators("jumlah_aset"),
    }
    return numbered_records.select(
        *document_keys,
        (col("place") - least("n_wrapped", lit(skip_records))).alias("row_pos"),
        *(
            (clean_text(expr) if name in FREE_TEXT_FIELDS else expr).alias(name)
            for name, expr in field_exprs.items()
        ),
    ).filter(col("row_pos") > 0)


def build_subsidiary_rows(
    report_rows: DataFrame, skip_records: int = 1, statuses: DataFrame | None = None
) -> DataFrame:
    """Build one cleaned row per subsidiary of each valid report. Materialized `statuses` save a scan."""

    def structure_cells(cells: DataFrame, windows: GroupWindows) -> DataFrame:
        return structure_documents(cells, windows, ["source_file"], skip_records)

    return apply_per_group(
        extract_subsidiary_cells(report_rows),
        ["source_file"],
        structure_cells,
        sizes=statuses,
    )


def structure_reports(
    files: DataFrame, decoder: documents.Decoder
) -> tuple[DataFrame, DataFrame]:
    """Decode each file once; return the subsidiary rows and the rejected files with a reason."""
    with small_arrow_batches(files.sparkSession):
        decoded = checkpoint_eagerly(decoder(files, documents.REPORT_PAGES))
    malformed = get_rejected_documents(get_decoded_statuses(decoded))
    rejected = documents.unreadable_documents(decoded).unionByName(malformed)
    return build_subsidiary_rows(documents.document_rows(decoded)), rejected


def validate_subsidiaries(subsidiaries: DataFrame) -> DataFrame:
    """Parse and validate subsidiary rows for staging as if they were read from the structured zone."""
    records = subsidiaries.withColumnsRenamed(
        {"source_file": "path", "row_pos": "record_no"}
    )
    return parse_and_validate_types(
        records.withColumn("fields", array(*FIELDS)), REPORTS.schema
    )


def write_subsidiaries(subsidiaries: DataFrame, folder: Folder) -> DataFrame:
    """Write one structured CSV output per document and return a listing of the written blocks."""
    records = subsidiaries.withColumn("record", format_csv_record(*FIELDS))
    return write_per_source(records, folder, REPORTS, "row_pos")
