"""Text statistics used by the quality rules."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from lakestage.llm.arrays import (
    flatten_values,
    hash_strings,
    hash_ngrams,
    list_lengths,
    lengths_to_segment_ids,
    segment_sums,
    mix64,
    split_words,
    apply_text_udf,
)

_SYMBOLS, _STOPS = "#*$%&|<>", ".,"
# Byte values counted by each statistic. UTF-8 continuation bytes do not start a code point.
_BYTES_BY_STATISTIC = {
    "n_symbols": _SYMBOLS.encode(),
    "n_stops": _STOPS.encode(),
    "n_other_signs": bytes(
        ord(c) for c in string.punctuation if c not in _SYMBOLS + _STOPS
    ),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_continuation_bytes": bytes(range(0x80, 0xC0)),
}
_NGRAM_SIZE = 3
_SHORT_WORD_BYTES = 3

STATISTICS = (
    "n_words",
    "word_chars",
    "n_short_words",
    "n_distinct_words",
    "n_commonest_word",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_BYTES_BY_STATISTIC,
)


def _count_bytes(texts: pa.Array) -> dict[str, np.ndarray]:
    class_lookup = np.zeros(256, np.uint8)
    for class_id, byte_values in enumerate(_BYTES_BY_STATISTIC.values(), 1):
        class_lookup[list(byte_values)] = class_id
    data, offsets = flatten_values(texts)
    classes = np.frombuffer(data.tobytes().translate(class_lookup.tobytes()), np.uint8)
    positions = np.flatnonzero(classes != 0)
    row_indices, classes = (
        lengths_to_segment_ids(np.diff(np.searchsorted(positions, offsets))),
        classes[positions],
    )
    return {
        name: np.bincount(row_indices[classes == class_id], minlength=len(texts))
        for class_id, name in enumerate(_BYTES_BY_STATISTIC, 1)
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    row_indices = lengths_to_segment_ids(list_lengths(lines_by_text))[has_word]
    keys = np.sort(
        row_indices << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    duplicate_keys = keys[1:][keys[1:] == keys[:-1]]
    return {
        "n_lines": np.bincount(row_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(duplicate_keys >> 32, minlength=len(texts)),
    }


def _count_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Return the occurrence count of each hash, aligned with the input."""
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return counts[inverse]


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    words, word_counts = split_words(texts)
    row_indices = lengths_to_segment_ids(word_counts)
    lengths = np.diff(flatten_values(words)[1])
    # Salt hashes by row so that words and n-grams only match within the same text.
    hashes = hash_strings(words) ^ mix64(np.arange(len(texts)))[row_indices]
    frequencies = _count_occurrences(hashes)
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, row_indices, frequencies)

    ngram_hashes, ngram_starts = hash_ngrams(hashes, word_counts, _NGRAM_SIZE)
    is_repeat = np.zeros(len(words), bool)
    is_repeat[
        ngram_starts[_count_occurrences(ngram_hashes) > 1, None]
        + np.arange(_NGRAM_SIZE)
    ] = True
    return {
        "n_words": word_counts,
        "word_bytes": segment_sums(lengths, word_counts),
        "n_short_words": segment_sums(lengths <= _SHORT_WORD_BYTES, word_counts),
        "n_distinct_words": np.rint(
            np.bincount(row_indices, 1 / frequencies, len(texts))
        ).astype(np.int64),
        "n_commonest_word": max_frequencies,
        "n_repeat_words": segment_sums(is_repeat, word_counts),
    }


def count_statistics(texts: pa.Array) -> pa.Array:
    """Compute the statistics for an Arrow array within a task. See `text_statistics`."""
    counts = _count_bytes(texts) | _count_lines(texts) | _count_words(texts)
    counts["word_chars"] = counts["word_bytes"] - counts["n_continuation_bytes"]
    return pa.StructArray.from_arrays(
        [pa.array(counts[name]) for name in STATISTICS], STATISTICS
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of `STATISTICS` for the full text. All fields are 0 for null text.

    `word_chars` counts the code points in words. `n_lines` counts non-blank lines, and
    `n_dup_lines` counts those that duplicate an earlier line. `n_repeat_words` counts the words
    covered by repeated word trigrams, including the first occurrence.
    """
    return apply_text_udf(
        count_statistics, ", ".join(f"{name} long" for name in STATISTICS), text
    )
