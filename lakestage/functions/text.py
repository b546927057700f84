"""Text cleaning."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    rlike,
    translate,
    when,
)

# Contents of regex character classes. Java tests listed characters with a single table lookup but
# checks ranges sequentially, so listing them makes sanitising text several times faster.
ALPHANUMERIC = string.ascii_letters + string.digits
# Unicode White_Space, plus the separators U+001C to U+001F. Spark's `trim` removes only U+0020.
WHITESPACE_CHARS = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"

MAX_FILE_NAME_BYTES = 255


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_extract(
        text, f"(?s)[^{WHITESPACE_CHARS}](?:.*[^{WHITESPACE_CHARS}])?", 0
    )


def matches_pattern(text: Column | str, pattern: str, padded: bool = False) -> Column:
    """Check whether `text` fully matches `pattern`, allowing surrounding whitespace if `padded`."""
    padding = f"[{WHITESPACE_CHARS}]*+" if padded else ""
    return rlike(text, lit(rf"\A{padding}(?:{pattern}){padding}\z"))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def clean_text(text: Column | str) -> Column:
    """Unwrap cell text by replacing each run of CR, LF and tab with a space, then strip it."""
    return strip(regexp_replace(text, r"[\r\n\t]+", " "))


def remove_spaces(text: Column | str) -> Column:
    """Remove all spaces (U+0020)."""
    return replace(text, lit(" "))


def strip_thousands_separators(text: Column | str) -> Column:
    """Remove the dots used as thousands separators in Indonesian numbers."""
    return replace(text, lit("."))


def sanitize_username(text: Column | str) -> Column:
    """Replace each code point that is invalid in a username with a space."""
    return regexp_replace(text, f"[^{ALPHANUMERIC}_ ]", " ")


def sanitize_message(text: Column | str) -> Column:
    """Replace each code point other than an ASCII letter or digit with a space."""
    return regexp_replace(text, f"[^{ALPHANUMERIC} ]", " ")


def extract_date(stamp: Column | str) -> Column:
    """Extract the date string from `[date time]` without validating the brackets or the date."""
    return regexp_extract(strip(stamp), r"(?s)\A.([^ ]*).", 1)


def normalize_name(name: Column | str) -> Column:
    """Normalise a name to lowercase ASCII letters and digits, or null if none remain."""
    normalized = lower_ascii(regexp_replace(name, f"[^{ALPHANUMERIC}]+", ""))
    return when(rlike(name, lit(f"[{ALPHANUMERIC}]")), normalized)


def sanitize_file_name(
    name: Column | str, max_bytes: int = MAX_FILE_NAME_BYTES
) -> Column:
    """Return `name` if it is a valid file name, or a safe substitute, to prevent path traversal."""
    is_invalid = rlike(name, lit(r"[/\x00]|\A\.{0,2}\z")) | (
        octet_length(name) > max_bytes
    )
    suffix = regexp_replace(right(name, lit(40)), r"[/\x00]", "_")
    return coalesce(when(is_invalid, concat_ws("-", md5(name), suffix)), name)
