"""DuckDB reference queries for the individual pipeline steps."""

from lakestage.functions.duckdb_sql import (
    clean_text,
    parse_day_first_timestamp,
    parse_number,
    null_if_missing,
    strip,
)
from lakestage.plans.reports.duckdb_sql import (
    NAMED_CELLS,
    NUMBERED_ROWS,
    REPAIR_WRAPPED_RECORDS,
)
from lakestage.plans.tweets.duckdb_sql import PARSED_LINES, SPLIT_LINES

_RECORDS = f"({REPAIR_WRAPPED_RECORDS})"
_POSITION_COLUMNS = "source_file, table_idx, row_idx"

SELECT_TABLES = "SELECT * FROM report_rows WHERE table_idx IN (1, 2)"

DROP_NULL_KEYS = f"SELECT * FROM ({NUMBERED_ROWS}) WHERE record_no IS NOT NULL"

FOLD_RECORDS = f"SELECT * EXCLUDE (record_pos) FROM {_RECORDS}"

CONCAT_ORDERED = f"SELECT source_file, record_no, nama, kegiatan_usaha FROM {_RECORDS}"

FIRST_NON_NULL = (
    f"SELECT * EXCLUDE (record_pos, n_rows, nama, kegiatan_usaha) FROM {_RECORDS}"
)

ORDER_BY_KEY = f"SELECT source_file, record_no, record_pos FROM {_RECORDS}"

SKIP_LEADING_ROWS = f"SELECT * FROM {_RECORDS} WHERE record_pos > 1"

UNION_BY_NAME = f"""
SELECT * EXCLUDE (width) FROM ({NAMED_CELLS}) WHERE table_idx = 2
UNION ALL BY NAME
SELECT * EXCLUDE (record_pos, n_rows), 1 AS table_idx, record_pos AS row_idx
FROM ({SKIP_LEADING_ROWS})
"""

DROP_KEY_COLUMN = f"SELECT * EXCLUDE (record_no) FROM ({UNION_BY_NAME})"

REMOVE_SPACES = f"""
SELECT {_POSITION_COLUMNS}, kegiatan_usaha AS before, replace(kegiatan_usaha, ' ', '') AS after
FROM ({UNION_BY_NAME})
WHERE table_idx = 1
"""

STRIP_THOUSANDS = f"""
SELECT {_POSITION_COLUMNS}, jumlah_aset AS before, replace(jumlah_aset, '.', '') AS after
FROM ({UNION_BY_NAME})
"""

CLEAN_TEXT = f"""
SELECT {_POSITION_COLUMNS}, field, before, {clean_text("before")} AS after
FROM ({UNION_BY_NAME})
UNPIVOT INCLUDE NULLS (before FOR field IN (nama, kegiatan_usaha, lokasi, status_operasi))
"""

NORMALIZE_NULLS = f"""
SELECT source_file, line_no, received_at, {null_if_missing("id")} AS id, {null_if_missing("room_id")} AS room_id,
       {null_if_missing("noted_date")} AS noted_date, {null_if_missing("temp")} AS temp,
       {null_if_missing("in_out")} AS in_out
FROM temperature_rows
"""


def _build_before_after_sql(before: str, after: str, relation: str) -> str:
    return f"SELECT source_file, line_no, {before} AS before, {after} AS after FROM {relation}"


NORMALIZE_ID = _build_before_after_sql("id", strip("id"), f"({NORMALIZE_NULLS})")

PARSE_TIMESTAMP = _build_before_after_sql(
    "noted_date", parse_day_first_timestamp("noted_date"), "temperature_rows"
)

COERCE_NUMERIC = _build_before_after_sql(
    "temp", parse_number("temp"), "temperature_rows"
)

DROP_BLANK_LINES = f"SELECT * FROM tweet_lines WHERE {strip('value')} <> ''"

SPLIT_FIELDS = f"{SPLIT_LINES} WHERE {strip('value')} <> ''"

FILTER_FIELD_COUNT = f"{SPLIT_LINES} WHERE len(fields) = 3"

_TWEETS = f"{PARSED_LINES} WHERE len(fields) = 3"

EXTRACT_DATE = _build_before_after_sql("fields[1]", "date", _TWEETS)

SANITIZE_USERNAME = _build_before_after_sql("fields[2]", "username", _TWEETS)

SANITIZE_MESSAGE = _build_before_after_sql("fields[3]", "tweet", _TWEETS)

FILTER_BY_SUFFIX = (
    r"SELECT * FROM structured_files WHERE path SIMILAR TO 'pdf/[^/]*\.csv'"
)
