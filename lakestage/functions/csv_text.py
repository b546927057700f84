"""Parse and format CSV stored in a string column.

Spark's CSV reader accepts only paths, and `from_csv` parses one record at a time without exposing
its field count. The loaders must parse whole files and detect records with missing or extra fields.
All quantifiers are possessive, so matching is linear and stack use does not grow with field length.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Any code that splits a file into chunks must also use these two patterns.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
BLANK_LINES_PATTERN = r"(?:[ \t]*+[\r\n])*+"

_FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}")?+[^,\r\n]*+'
_RECORD_PATTERN = rf"\G(?:\A\uFEFF)?+{BLANK_LINES_PATTERN}(?![ \t]*+\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"


def split_records(text: Column | str) -> Column:
    """Split CSV text into records, header included, skipping blank lines and the BOM."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 1)


def extract_first_record(text: Column | str) -> Column:
    """Return the first record of `split_records`, or null, without scanning the remaining text."""
    return nullif(regexp_extract(text, _RECORD_PATTERN, 1), lit(""))


def _unquote_field(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def split_fields(record: Column) -> Column:
    """Split a record into a variable-length array of unquoted fields."""
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote_field)).otherwise(
        split(record, ",")
    )


def write_field(text: Column) -> Column:
    """Format a CSV field with minimal quoting and no trimming. Null becomes an empty string."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    needs_quotes = reduce(or_, map(text.contains, '",\r\n'))
    return when(needs_quotes, quoted).otherwise(coalesce(text, lit("")))


def format_csv_record(*column_names: str) -> Column:
    """Format the named string columns as a CSV record without a line terminator."""
    return concat_ws(",", *(write_field(col(name)) for name in column_names))


def format_csv_fields(fields: Column) -> Column:
    """Format an array of strings as a CSV record without a line terminator."""
    return array_join(transform(fields, write_field), ",")
