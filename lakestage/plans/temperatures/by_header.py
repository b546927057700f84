"""Process temperature files of any schema, cleaning two columns by name and passing through the rest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    get,
    isnotnull,
    lit,
    size,
    transform,
    when,
)

from lakestage.feeds import TEMPERATURES
from lakestage.functions.csv_text import format_csv_fields
from lakestage.functions.text import strip
from lakestage.functions.values import day_first_time, null_if_missing
from lakestage.lake import Lake
from lakestage.operators.records import with_columns_no_pushdown
from lakestage.schemas import LONG, REJECTED_FILES, STRING, STRING_ARRAY, columns
from lakestage.sinks.csv_files import write_per_source
from lakestage.sinks.stored_table import StoredTable
from lakestage.sources.contents import csv_header, csv_records, is_utf8
from lakestage.storage import Folder
from lakestage.workspace import Snapshot

_CLEANERS = {"id": strip, "noted_date": lambda text: day_first_time(text).cast(STRING)}
_REJECTED_SCHEMA = columns(
    path=STRING, record_no=LONG, reason=STRING, fields=STRING_ARRAY
)


def output_folder(lake: Lake) -> Folder:
    """Return the output folder.

    It is separate from the feed's structured folder, whose files share a fixed five-column schema.
    """
    return lake.zones / "structured/csv_by_header"


def rejected_files(lake: Lake) -> StoredTable:
    """Return the quarantine table for files that are unreadable or missing a required column."""
    return lake.table("csv_by_header_rejected_files", REJECTED_FILES)


def refused_records(lake: Lake) -> StoredTable:
    """Return the quarantine table of raw records that have more fields than their header."""
    return lake.table("csv_by_header_refused_records", _REJECTED_SCHEMA)


def _file_error_reason() -> Column:
    reason = when(~is_utf8(), "not_utf8")
    header = csv_header(col("content"))
    for name in _CLEANERS:
        reason = reason.when(
            ~array_contains(header, name).eqNullSafe(True), f"header_lacks_{name}"
        )
    return reason


def clean_records(records: DataFrame) -> DataFrame:
    """Return CSV records with one cleaned field per header column.

    If a record has too many fields, its raw fields are returned in `refused` instead.
    """
    derived_columns = {}
    for name, clean in _CLEANERS.items():
        index = (array_position("header", name) - 1).cast("int")
        derived_columns |= {
            f"{name}_place": index,
            name: clean(null_if_missing(get("fields", index))),
        }

    def clean_field(_header_name: Column, index: Column) -> Column:
        value = null_if_missing(get("fields", index))
        for name in _CLEANERS:
            value = when(index == col(f"{name}_place"), col(name)).otherwise(value)
        return value

    fits_header = size("fields") <= size("header")
    return with_columns_no_pushdown(records, **derived_columns).select(
        "path",
        "record_no",
        "header",
        when(fits_header, transform("header", clean_field)).alias("fields"),
        when(~fits_header, col("fields")).alias("refused"),
    )


def structure_by_header(files: DataFrame, lake: Lake) -> DataFrame:
    """Write one output per accepted file, preserving its name and header, and return the records.

    If a column name is duplicated, only its first occurrence is cleaned. Rejected records have null
    `fields`.
    """
    files = files.select("path", "content")
    rejected_files(lake).insert_absent(
        files.select("path", _file_error_reason().alias("reason")).dropna()
    )
    parsed_df = csv_records(
        files.filter(_file_error_reason().isNull()), keep_empty=True
    )
    records = Snapshot.of(clean_records(parsed_df)).rows

    rejection_columns = {"reason": lit("too_many_fields"), "fields": col("refused")}
    refused_records(lake).insert_absent(
        records.filter(isnotnull("refused")).withColumns(rejection_columns)
    )
    serialized_df = records.select(
        col("path").alias("source_file"),
        "record_no",
        format_csv_fields(col("header")).alias("header_record"),
        format_csv_fields(col("fields")).alias("record"),
    )
    write_per_source(serialized_df, output_folder(lake), TEMPERATURES, "record_no")
    return records.filter(isnotnull("record_no")).drop("refused")
