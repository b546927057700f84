"""Extract tables from landed documents using a caller-supplied decoder."""

import json
from collections.abc import Callable, Container, Iterable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, isnotnull, lit, posexplode
from pyspark.sql.types import ArrayType

from lakestage.operators.tasks import Record, map_files
from lakestage.schemas import STRING, STRING_ARRAY, columns

Cells = Sequence[str | None]


class Table(NamedTuple):
    """A table extracted from a document. Empty cells are None."""

    header: Cells
    rows: Sequence[Cells]


# 1-based page numbers to extract. Reports list their subsidiaries on the first two pages.
Pages = Container[int]
REPORT_PAGES = range(1, 3)

# One row per file, containing either its tables in reading order or its decoding error.
DOCUMENTS = columns(
    path=STRING,
    error=STRING,
    tables=ArrayType(columns(header=STRING_ARRAY, rows=ArrayType(STRING_ARRAY))),
)

# Maps a DataFrame with `path` and `content` columns to the `DOCUMENTS` schema.
Decoder = Callable[[DataFrame, Pages], DataFrame]


def each_document(read_tables: Callable[[bytes, Pages], Iterable[Table]]) -> Decoder:
    """Build a decoder from a single-document parser, such as a call into a PDF library.

    `read_tables` must raise ValueError for an unreadable document. Any other exception is treated
    as a parser failure rather than bad input, and fails the job.
    """

    def decoder(files_df: DataFrame, pages: Pages) -> DataFrame:
        def decode_file(file: Record) -> Record:
            try:
                return {
                    "tables": [
                        tuple(table) for table in read_tables(file["content"], pages)
                    ]
                }
            except ValueError as error:
                return {"error": str(error)}

        return map_files(files_df.select("path", "content"), decode_file, DOCUMENTS)

    return decoder


def _require_type(value: Any, expected_type: type) -> Any:
    if type(value) is not expected_type:
        raise ValueError(
            f"expected {expected_type.__name__}, found {type(value).__name__}"
        )
    return value


def _validate_cells(value: Any) -> Cells:
    for cell in _require_type(value, list):
        if cell is not None:
            # JSON escapes can produce lone surrogates, which a UTF-8 column cannot store.
            _require_type(cell, str).encode()
    return value


def read_json_tables(content: bytes, pages: Pages) -> list[Table]:
    """Read tables extracted upstream: a JSON list of objects with `page`, `header` and `rows`."""
    try:
        entries = json.loads(content.decode())
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    tables = []
    for entry in _require_type(entries, list):
        page = _require_type(_require_type(entry, dict).get("page"), int)
        rows = [_validate_cells(row) for row in _require_type(entry.get("rows"), list)]
        table = Table(_validate_cells(entry.get("header")), rows)
        if page in pages:
            tables.append(table)
    return tables


json_tables = each_document(read_json_tables)


def document_rows(documents_df: DataFrame) -> DataFrame:
    """Explode documents into table rows, with indexes that preserve reading order across shuffles."""
    tables_df = documents_df.select(
        col("path").alias("source_file"),
        posexplode("tables").alias("table_idx", "table"),
    ).select("source_file", "table_idx", "table.header", "table.rows")
    rows_df = tables_df.select(
        "source_file",
        "table_idx",
        "header",
        posexplode("rows").alias("row_idx", "cells"),
    )
    return rows_df.select(
        "source_file", "table_idx", col("row_idx").cast("long"), "header", "cells"
    )


def unreadable_documents(documents_df: DataFrame) -> DataFrame:
    """Return the `path` and `reason` for each document that failed to decode."""
    failed_df = documents_df.filter(isnotnull("error"))
    return failed_df.select(
        "path", concat(lit("unreadable: "), "error").alias("reason")
    )
