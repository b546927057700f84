"""Find file split offsets aligned to line or record boundaries.

CSV scanning follows the parser's quoting rules: a quote opens a quoted field only at the start of
the field, and only if it has a matching closing quote. All other quotes are literal characters.
"""

import codecs
import re
from collections.abc import Iterator
from typing import BinaryIO

from lakestage.functions.csv_text import QUOTED_CONTENT_PATTERN, BLANK_LINES_PATTERN

_WINDOW_BYTES = 1 << 20

_INSIDE_QUOTES = re.compile(QUOTED_CONTENT_PATTERN.encode())
_SKIPPED_LINES = re.compile(
    b"(?:%s)?+%s" % (codecs.BOM_UTF8, BLANK_LINES_PATTERN.encode())
)
# Both record patterns stop at an opening quote with no unambiguous closing quote in the window.
_UNAMBIGUOUS_QUOTES = rf'(?<=[^,\r\n])"|"{QUOTED_CONTENT_PATTERN}"(?=[^"])'
_ANY_RECORDS = re.compile(rf'(?:[^"]++|{_UNAMBIGUOUS_QUOTES})*+'.encode())
_REST_OF_RECORD = re.compile(rf'(?:[^"\r\n]++|{_UNAMBIGUOUS_QUOTES})*+'.encode())
_LINE_END = re.compile(rb"\n|\r(?=[^\n])")


def _read(stream: BinaryIO, start: int, n_bytes: int) -> bytes:
    stream.seek(start)
    return stream.read(n_bytes)


def iter_line_split_offsets(
    stream: BinaryIO, n_bytes: int, piece_bytes: int
) -> Iterator[int]:
    """Yield line start offsets approximately `piece_bytes` apart."""
    offset = piece_bytes
    while offset < n_bytes:
        line_end = _LINE_END.search(_read(stream, offset, _WINDOW_BYTES + 1))
        if line_end:
            yield offset + line_end.end()
        offset += line_end.end() + piece_bytes if line_end else _WINDOW_BYTES


class CsvBoundaryScanner:
    """Scan a CSV stream for its `header` and record boundaries using bounded memory."""

    def __init__(self, stream: BinaryIO, n_bytes: int):
        self._stream, self._n_bytes = stream, n_bytes
        self._header_start = self._skip_empty_lines()
        self._header_end = self._skip(_REST_OF_RECORD, self._header_start, n_bytes)
        self.header = _read(stream, 0, self._header_end)

    def every(self, piece_bytes: int) -> Iterator[int]:
        """Yield record end offsets approximately `piece_bytes` apart."""
        offset = self._header_end
        while offset + piece_bytes < self._n_bytes:
            offset = self._skip(_ANY_RECORDS, offset, offset + piece_bytes)
            offset = self._skip(_REST_OF_RECORD, offset, self._n_bytes)
            yield offset

    def _skip_empty_lines(self) -> int:
        read_size = _WINDOW_BYTES + len(codecs.BOM_UTF8)
        while True:
            prefix = _read(self._stream, 0, read_size)
            end = _SKIPPED_LINES.match(prefix).end()
            if len(prefix) < read_size or prefix[end:].strip(b" \t"):
                return end
            read_size *= 2

    def _skip(self, pattern: re.Pattern, offset: int, limit: int) -> int:
        """Advance to the end of `pattern` or to `limit`, starting and ending outside quotes."""
        while offset < limit:
            previous_byte = (
                b"\n"
                if offset == self._header_start
                else _read(self._stream, offset - 1, 1)
            )
            window = previous_byte + _read(
                self._stream, offset, min(_WINDOW_BYTES, limit - offset)
            )
            end = pattern.match(window, 1).end()
            offset += end - 1
            if window.startswith(b'"', end):
                offset = self._after_quotes(offset)
            elif end < len(window):
                break
        return offset

    def _after_quotes(self, quote_offset: int) -> int:
        """Return the offset after the closing quote, or after the opening quote if it is unmatched."""
        offset = quote_offset + 1
        while True:
            window = _read(self._stream, offset, _WINDOW_BYTES + 1)
            end = _INSIDE_QUOTES.match(window).end()
            at_eof = offset + len(window) == self._n_bytes
            # A quote at the end of the window may be the first half of an escaped quote ("").
            if end < len(window) - (not at_eof):
                return offset + end + 1
            if at_eof:
                return quote_offset + 1
            offset += end
