"""DuckDB SQL equivalents of the column functions, for the reference queries used to test jobs."""

import string

from lakestage.functions.values import MISSING_TOKENS

_WHITESPACE_PATTERN = r"[\t-\r\x1c- \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)


def strip(text: str) -> str:
    """Remove leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def lower_ascii(text: str) -> str:
    """Lowercase ASCII letters only."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def clean_text(text: str) -> str:
    """Replace each run of CR, LF and tab with a space, then strip the result."""
    return strip(rf"regexp_replace({text}, '[\r\n\t]+', ' ', 'g')")


def normalize_name(name: str) -> str:
    """Normalise a name to lowercase ASCII letters and digits, or null if none remain."""
    return f"nullif(lower(regexp_replace({name}, '[^A-Za-z0-9]', '', 'g')), '')"


def null_if_missing(text: str) -> str:
    """Replace missing-value tokens with null."""
    return f"(CASE WHEN {text} NOT IN ({_MISSING_TOKENS_SQL}) THEN {text} END)"


def parse_number(text: str) -> str:
    """Parse a finite decimal number."""
    pattern = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
    value = f"try_cast(regexp_extract({strip(text)}, '{pattern}') AS DOUBLE)"
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def parse_integer(text: str, sql_type: str = "BIGINT") -> str:
    """Parse an integer, allowing a zero fractional part."""
    return rf"try_cast(regexp_extract({strip(text)}, '^([+-]?\d+)(\.0*)?$', 1) AS {sql_type})"


def _parse_timestamp(text: str, pattern: str, time_format: str) -> str:
    timestamp = f"try_strptime(regexp_replace({text}, '{_WHITESPACE_PATTERN}+', ' '), '{time_format}')"
    is_valid = f"regexp_full_match({text}, '{pattern}') AND year({timestamp}) > 0"
    return f"(CASE WHEN {is_valid} THEN {timestamp} END)"


def parse_iso_date(text: str) -> str:
    """Parse a valid date in `yyyy-MM-dd` format."""
    return _parse_timestamp(text, r"\d{4}-\d\d-\d\d", "%Y-%m-%d") + "::DATE"


def parse_bracketed_timestamp(text: str) -> str:
    """Parse a valid timestamp in `[yyyy-MM-dd HH:mm:ss]` format."""
    return _parse_timestamp(
        strip(text), r"\[\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\]", "[%Y-%m-%d %H:%M:%S]"
    )


def parse_day_first_timestamp(text: str) -> str:
    """Parse a valid timestamp in `day-month-year hour:minute` format."""
    return _parse_timestamp(
        text, rf"\d\d?-\d\d?-\d{{4}}{_WHITESPACE_PATTERN}+\d\d?:\d\d?", "%d-%m-%Y %H:%M"
    )


def union_new_rows(table: str, batch_query: str) -> str:
    """Union a staging table with the distinct rows of `batch_query` that are not already in it."""
    return f"SELECT * FROM {table} UNION ALL (({batch_query}) EXCEPT FROM {table})"
