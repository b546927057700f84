"""Naive row-by-row reference implementations of the file-based jobs, without Spark."""

import csv
import io
import json
import math
import re
from datetime import date, datetime
from typing import NamedTuple

from lakestage.feeds import REPORTS, TEMPERATURES, TWEETS
from lakestage.functions.values import MISSING_TOKENS


class ValidationResult(NamedTuple):
    """A valid record's typed `row`, or an invalid record's rejection details in `fault`."""

    row: tuple | None
    fault: tuple | None = None


def present(text):
    return None if text in MISSING_TOKENS else text


def number(text):
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(), re.ASCII):
        value = float(text.strip())
        return value if math.isfinite(value) else None
    return None


def whole_number(text, bits=64):
    match = re.fullmatch(r"([+-]?\d+)(\.0*)?", text.strip(), re.ASCII)
    limit = 2 ** (bits - 1)
    return int(match[1]) if match and -limit <= int(match[1]) < limit else None


def _parse_temporal(temporal_type, pattern, text):
    match = re.fullmatch(pattern.replace(r"\d", "[0-9]"), text or "")
    try:
        return match and temporal_type(
            **{name: int(part) for name, part in match.groupdict().items()}
        )
    except ValueError:
        return None


_DATE = r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)"


def iso_date(text):
    return _parse_temporal(date, _DATE, text)


def iso_time(text):
    return _parse_temporal(
        datetime, _DATE + r" (?P<hour>\d\d):(?P<minute>\d\d):(?P<second>\d\d)", text
    )


def day_first_time(text):
    pattern = r"(?P<day>\d\d?)-(?P<month>\d\d?)-(?P<year>\d{4})\s+(?P<hour>\d\d?):(?P<minute>\d\d?)"
    return _parse_temporal(datetime, pattern, text)


_PARSERS = {
    "string": str,
    "int": lambda text: whole_number(text, 32),
    "bigint": whole_number,
    "double": number,
    "date": iso_date,
    "timestamp_ntz": iso_time,
}


def pad_fields(fields, width):
    return [*fields, *[None] * (width - len(fields))]


def read_csv(text):
    """Parse CSV text into lists of fields, including the header and skipping blank lines."""
    lines = io.StringIO(text.removeprefix("\ufeff"), newline="").readlines()
    reader = csv.reader(lines)
    return [fields for fields in reader if lines[reader.line_num - 1].strip(" \t\r\n")]


def validate_record(fields, feed):
    if len(fields) > len(feed.schema):
        return ValidationResult(None, ("too_many_fields", None, None))
    row = []
    for text, column in zip(
        pad_fields(fields, len(feed.schema)), feed.schema, strict=True
    ):
        row.append(present(text) and _PARSERS[column.dataType.simpleString()](text))
        if present(text) and row[-1] is None:
            return ValidationResult(None, ("bad_value", column.name, text))
    return ValidationResult(tuple(row))


def structured_records(structured_files, feed):
    """Yield the feed's files in load order, with each record's fields and validation result."""
    for modified_at, path, content in sorted(
        (mtime, path, text) for path, mtime, text in structured_files
    ):
        if re.fullmatch(rf"{feed.zone}/[^/]*\.csv", path):
            header, *records = read_csv(content) or [[]]
            header_error = ValidationResult(None, ("header_width", None, None))
            has_valid_width = len(header) == len(feed.schema)
            yield path, modified_at, [
                (r, validate_record(r, feed) if has_valid_width else header_error)
                for r in records
            ]


def validate_structured_files(structured_files, feed):
    files = structured_records(structured_files, feed)
    return [result for _, _, records in files for _, result in records]


def expected_rows_after_load(existing_rows, results):
    return existing_rows + list(
        {result.row for result in results if result.row} - set(existing_rows)
    )


def routed_texts(landed_files, feed):
    """Map each of the feed's landed file paths to its text, or to None if it is not valid UTF-8."""
    texts = {}
    for path, _, content in landed_files:
        if "/" not in path and path.endswith(f".{feed.zone}"):
            text = content.decode(errors="ignore")
            texts[path] = text if text.encode() == content else None
    return texts


def document_tables(text):
    """Return the tables on the first two pages, or None if the document is unreadable."""
    try:
        tables = json.loads(text or "")
    except ValueError:
        return None
    if not isinstance(tables, list):
        return None
    if not all(
        isinstance(c, str | None) for t in tables for row in t["rows"] for c in row
    ):
        return None
    return [table for table in tables if table["page"] in (1, 2)]


def _report_records(text):
    tables = (document_tables(text) or [])[1:3]
    if len(tables) < 2 or any(len(t["header"]) != 10 or not t["rows"] for t in tables):
        return
    wrapped_rows, continuation_rows = (
        [pad_fields(row, 10)[:10] for row in table["rows"]] for table in tables
    )
    rows_by_key, current_key = {}, None
    for row in wrapped_rows:
        current_key = current_key if row[0] is None else row[0]
        rows_by_key.setdefault(current_key, []).append(row[1:])
    rows_by_key.pop(None, None)

    records = []
    for key in sorted(
        rows_by_key, key=lambda k: (number(k) is not None, number(k) or 0, k)
    )[1:]:
        name_parts, business_parts, *other_columns = (
            [cell for cell in cells if cell is not None]
            for cells in zip(*rows_by_key[key], strict=True)
        )
        first_values = [next(iter(cells), None) for cells in other_columns]
        records.append(
            [
                " ".join(name_parts),
                "".join(business_parts).replace(" ", ""),
                *first_values,
            ]
        )
    for record in [*records, *(row[1:] for row in continuation_rows)]:
        for col_idx in (0, 1, 2, 4):
            record[col_idx] = (
                record[col_idx]
                and " ".join(re.split("[\t\n\r]+", record[col_idx])).strip()
            )
        record[5] = record[5] and record[5].replace(".", "")
        yield record


def raw_temperature_records(text):
    header, *records = read_csv(text) or [[]]
    return (
        records
        if len(header) == 5 and (header[0], header[2]) == ("id", "noted_date")
        else []
    )


def _temperature_records(text):
    for record in (pad_fields(fields, 5) for fields in raw_temperature_records(text)):
        timestamp = day_first_time(record[2])
        yield [record[0].strip(), record[1], timestamp and str(timestamp), *record[3:]]


def _replace_non_alphanumeric(text, extra_allowed_chars=""):
    return "".join(
        c if (c.isascii() and c.isalnum()) or c in extra_allowed_chars else " "
        for c in text
    )


def _tweet_records(text):
    for line in io.StringIO(text, newline=None):
        if line.count("|") == 2:
            timestamp, username, message = line.split("|")
            yield [
                timestamp.strip()[1:-1].partition(" ")[0],
                _replace_non_alphanumeric(username, "_"),
                _replace_non_alphanumeric(message),
            ]


_RECORD_PARSERS = {
    REPORTS: _report_records,
    TEMPERATURES: _temperature_records,
    TWEETS: _tweet_records,
}


def validate_landed_files(landed_files, feed):
    """Return the validation result for every record in the feed's landed files."""
    texts = [
        text for text in routed_texts(landed_files, feed).values() if text is not None
    ]
    return [
        validate_record(fields, feed)
        for text in texts
        for fields in _RECORD_PARSERS[feed](text)
    ]
