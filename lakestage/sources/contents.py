"""Parse text lines and CSV records from file data in a `content` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    is_valid_utf8,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    transform,
)

from lakestage.functions.csv_text import (
    extract_first_record,
    split_fields,
    split_records,
)
from lakestage.operators.records import with_columns_no_pushdown

_RECORDS_PER_CHUNK = 5_000
# Smaller files are parsed in the task that reads them to avoid a shuffle.
_MIN_REPARTITION_BYTES = 256 << 10


def _content_as_string() -> Column:
    return col("content").cast("string")


def _non_content_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name != "content"]


def is_utf8() -> Column:
    """Check whether `content` is valid UTF-8."""
    return is_valid_utf8(_content_as_string())


def text_lines(files: DataFrame) -> DataFrame:
    """Return one row per line: a 1-based `line_no`, and `value` with its ending normalized to LF.

    An empty file produces one row in which both columns are null.
    """
    normalized = regexp_replace(_content_as_string(), r"\r\n?", "\n")
    lines = posexplode_outer(regexp_extract_all(normalized, lit(r"[^\n]++\n?|\n"), 0))
    numbered = files.select(
        *_non_content_columns(files), lines.alias("line_no", "value")
    )
    return numbered.withColumn("line_no", col("line_no").cast("long") + 1)


def csv_header(content: Column) -> Column:
    """Return the header fields of CSV text or bytes, or null if there is no header."""
    return split_fields(extract_first_record(content.cast("string")))


def csv_records(
    files: DataFrame, spread: bool = True, keep_empty: bool = False
) -> DataFrame:
    """Return one row per CSV record, with the file's `header`, a 1-based `record_no` and `fields`.

    With `spread`, the task that reads a large file only finds record boundaries. Records are then
    repartitioned in chunks for parsing, so one huge file does not cause a straggler task. Disable
    it when content size is already bounded. With `keep_empty`, a file without records produces one
    row with null `record_no` and `fields`.
    """
    file_cols = _non_content_columns(files)
    lines = col("_lines")
    chunk_starts = sequence(
        lit(2), greatest(size(lines), lit(2)), lit(_RECORDS_PER_CHUNK)
    )
    chunk_array = transform(
        chunk_starts, lambda start: F.slice(lines, start, _RECORDS_PER_CHUNK)
    )

    def split_into_chunks(df: DataFrame) -> DataFrame:
        return (
            df.select(*file_cols, split_records(_content_as_string()).alias("_lines"))
            .withColumn("header", split_fields(get(lines, 0)))
            .select(
                *file_cols, "header", posexplode(chunk_array).alias("_slab", "_records")
            )
        )

    is_large = octet_length("content") >= _MIN_REPARTITION_BYTES
    chunks = split_into_chunks(files.filter(~is_large) if spread else files)
    if spread:
        chunks = chunks.union(
            split_into_chunks(files.filter(is_large)).repartition("path", "_slab")
        )
    explode = posexplode_outer if keep_empty else posexplode
    record_no = col("_slab").cast("long") * _RECORDS_PER_CHUNK + col("_place") + 1
    records = chunks.select(
        *file_cols, "header", "_slab", explode("_records").alias("_place", "_record")
    )
    parsed = with_columns_no_pushdown(records, fields=split_fields(col("_record")))
    return parsed.select(*file_cols, "header", record_no.alias("record_no"), "fields")
