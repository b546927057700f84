"""Vectorised helpers for texts, words and ragged arrays within an Arrow batch."""

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from lakestage.operators.tasks import register_package_by_value

register_package_by_value()

# Intermediate arrays use about 20 times as much memory as the input text.
SLICE_BYTES = 2 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_MAX_VECTORISED_LENGTH = 32
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply `func` as an Arrow UDF, passing it a few megabytes of complete texts at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in iter_text_slices(texts)])

    return arrow_udf(apply_in_slices, return_type)(sanitize_text(text))


def word_count(text: Column) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return apply_text_udf(lambda texts: pa.array(split_words(texts)[1]), "long", text)


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 30_000
) -> Iterator[slice]:
    """Yield consecutive row slices within both limits. An oversized text gets its own slice."""
    offsets, start = flatten_values(texts)[1], 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def flatten_values(
    values: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat data buffer and row offsets of a string or binary array."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64 if is_large else np.int32)
    offsets = offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)
    contents = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return contents.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a binary array from flat values and segment lengths, reversing `flatten_values`."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and segment lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list."""
    return np.diff(lists.offsets.to_numpy()).astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum `values` over consecutive segments of the given lengths."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order, and the word count of each text."""
    fields = pc.ascii_split_whitespace(texts)
    words = fields.flatten()
    is_word = np.diff(flatten_values(words)[1]) > 0
    if is_word.all():
        return words, list_lengths(fields)
    return words.filter(is_word), segment_sums(is_word, list_lengths(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values.astype(np.uint64) + np.uint64(_GOLDEN)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each full string that is deterministic across processes."""
    data, offsets = flatten_values(strings)
    starts, lengths = offsets[:-1], np.diff(offsets)
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))

    def read_block(rows: np.ndarray | slice, pos: int) -> np.ndarray:
        return (
            uint64_view[starts[rows] + pos]
            & _LOW_BYTE_MASKS[np.minimum(lengths[rows] - pos, 8)]
        )

    hashes = mix64(
        lengths.astype(np.uint64) * np.uint64(_MIX_2) ^ read_block(slice(None), 0)
    )
    pending_rows = np.flatnonzero(lengths > 8)
    for pos in range(8, _MAX_VECTORISED_LENGTH, 8):
        hashes[pending_rows] = mix64(
            hashes[pending_rows] ^ read_block(pending_rows, pos)
        )
        pending_rows = pending_rows[lengths[pending_rows] > pos + 8]
    for row in pending_rows:
        digest = blake2b(data[offsets[row] : offsets[row + 1]], digest_size=8).digest()
        hashes[row] = int.from_bytes(digest)
    return hashes


def hash_ngrams(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and flat start index of every n-gram of `width` words within each text."""
    starts = concat_ranges(
        lengths_to_offsets(word_counts)[:-1], np.maximum(word_counts - width + 1, 0)
    )
    hashes = word_hashes[: max(len(word_hashes) - width + 1, 0)].copy()
    for offset in range(1, width):
        hashes *= np.uint64(_GOLDEN)
        hashes += word_hashes[offset : offset + len(hashes)]
    return mix64(hashes[starts]), starts
