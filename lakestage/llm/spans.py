"""Detect, format and redact spans in text."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_join, coalesce, concat_ws, transform

from lakestage.llm.arrays import apply_text_udf

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
        }
    )
)


class Span(NamedTuple):
    """A match over the code point range [`start`, `end`), with a confidence score from 0 to 1."""

    kind: str
    start: int
    end: int
    score: float = 1.0


SpanFinder = Callable[[str], list[Span]]


def _prefilter_rows(texts: pa.Array, prefilter: str) -> list[int]:
    matches = pc.match_substring_regex(texts, prefilter)
    return np.flatnonzero(matches.to_numpy(zero_copy_only=False)).tolist()


def detect_spans(text: Column, find_spans: SpanFinder, prefilter: str) -> Column:
    """Return the spans that `find_spans` detects in each text.

    `prefilter` is an RE2 pattern that must match every text containing a span. Texts that do not
    match are skipped without calling `find_spans`.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = [[]] * len(texts)
        for row in _prefilter_rows(texts, prefilter):
            spans_by_row[row] = find_spans(texts[row].as_py())
        return pa.array(spans_by_row, _ARROW_SPANS_TYPE)

    return apply_text_udf(detect_batch, SPANS_TYPE, text)


def mask_spans(text: str, spans: Iterable[Span], mask: str) -> str:
    """Replace each span in `text` with `mask`, merging overlapping spans."""
    unmasked_parts, cursor = [], 0
    for start, end in sorted((span.start, span.end) for span in spans):
        if start >= cursor:
            unmasked_parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*unmasked_parts, text[cursor:]])


def redact_text(
    text: Column, find_spans: SpanFinder, prefilter: str, mask: str
) -> Column:
    """Mask detected spans, preserving nulls. Only modified texts are sent back to the JVM."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row in _prefilter_rows(texts, prefilter):
            original = texts[row].as_py()
            if spans := find_spans(original):
                redacted[row] = mask_spans(original, spans, mask)
        return pa.array(redacted, pa.string())

    return coalesce(apply_text_udf(redact_batch, "string", text), text)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` values."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")
