"""Strict parsers from strings to typed values. Invalid input returns null instead of raising.

Spark's casts accept formats that are invalid in these feeds (`1d`, `Infinity`, `2026-3`), so each
parser validates the exact format first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    find_in_set,
    lit,
    regexp_replace,
    substring,
    substring_index,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from lakestage.functions.text import WHITESPACE_CHARS, matches_pattern, strip
from lakestage.schemas import DATE, DOUBLE, LONG, TIMESTAMP_NTZ

# Missing-value tokens written by spreadsheets, databases and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_PLAIN_NUMBER_PATTERN = r"-?\d{1,30}+(?:\.\d++)?"
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_INTEGER_PATTERN = r"[+-]?\d++(?:\.0*+)?"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN} \d\d:\d\d:\d\d"
_FIXED_WIDTH_TIMESTAMP_PATTERN = rf"\d\d-\d\d-{_YEAR_PATTERN} \d\d:\d\d"
_DAY_FIRST_TIMESTAMP_PATTERN = (
    rf"(\d\d?)-(\d\d?)-({_YEAR_PATTERN})[{WHITESPACE_CHARS}]++(\d\d?):(\d\d?)"
)

# Position and length of `yyyy`, `-MM-`, `dd` and ` HH:mm` in a fixed-width day-first timestamp.
_YEAR_FIRST_SPANS = ((7, 4), (3, 4), (1, 2), (11, 6))


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(find_in_set(text, lit(",".join(MISSING_TOKENS))) == 0, text)


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def number(text: Column | str) -> Column:
    """Parse a finite decimal number with an optional exponent as a double."""
    # Fast path: nearly all values are plain decimals, which need no stripping or range check.
    is_number = matches_pattern(text, _NUMBER_PATTERN, padded=True) & is_finite(
        strip(text).try_cast(DOUBLE)
    )
    digits = when(matches_pattern(text, _PLAIN_NUMBER_PATTERN), trim(text)).when(
        is_number, strip(text)
    )
    return digits.cast(DOUBLE)


def whole_number(text: Column | str, data_type: IntegralType = LONG) -> Column:
    """Parse an integer that fits `data_type`.

    Accepts values like `2007.0`, which appear in exports of integer columns containing nulls.
    """
    digits = substring_index(strip(text), ".", 1)
    return when(matches_pattern(text, _INTEGER_PATTERN, padded=True), digits).try_cast(
        data_type
    )


def iso_date(text: Column) -> Column:
    """Parse a valid date in strict `yyyy-MM-dd` format."""
    return when(matches_pattern(text, _DATE_PATTERN), text).try_cast(DATE)


def iso_time(text: Column) -> Column:
    """Parse a valid timestamp in strict `yyyy-MM-dd HH:mm:ss` format."""
    return when(matches_pattern(text, _TIMESTAMP_PATTERN), text).try_cast(TIMESTAMP_NTZ)


def parse_bracketed_timestamp(text: Column) -> Column:
    """Parse a valid `[yyyy-MM-dd HH:mm:ss]` timestamp, allowing surrounding whitespace."""
    content = substring_index(substring_index(text, "[", -1), "]", 1)
    return when(
        matches_pattern(text, rf"\[{_TIMESTAMP_PATTERN}\]", padded=True), content
    ).try_cast(TIMESTAMP_NTZ)


def day_first_time(text: Column | str) -> Column:
    """Parse a valid `day-month-year hour:minute` timestamp, with optional zero padding.

    No time zone conversion is applied, so daylight saving cannot shift the result.
    """
    by_position = concat(*(substring(text, *span) for span in _YEAR_FIRST_SPANS))
    by_pattern = regexp_replace(text, _DAY_FIRST_TIMESTAMP_PATTERN, "$3-$2-$1 $4:$5")
    return (
        when(matches_pattern(text, _FIXED_WIDTH_TIMESTAMP_PATTERN), by_position)
        .when(matches_pattern(text, _DAY_FIRST_TIMESTAMP_PATTERN), by_pattern)
        .try_cast(TIMESTAMP_NTZ)
    )


def parse_as_type(text: Column, data_type: DataType) -> Column:
    """Parse a structured CSV field as `data_type`."""
    match data_type:
        case StringType():
            return text
        case IntegralType():
            return whole_number(text, data_type)
        case DoubleType():
            return number(text)
        case DateType():
            return iso_date(text)
        case TimestampNTZType():
            return iso_time(text)
    raise TypeError(f"No parser for {data_type.simpleString()}.")
