"""Encode texts as token ids using the `tokenizers` library."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lakestage.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_values,
    hash_strings,
    list_lengths,
    segment_sums,
    split_words,
    iter_text_slices,
)

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_SLICE_BYTES = 4 << 20
_WORDS_PER_CALL = 256
_PUNCTUATION = ".,;:!?#*$%&)"
_PROBE_TEXT = " It's  two\twords,\n\nthen\r\n4 2 ! ?\vÉ \u0301e\fΣ " + " ".join(
    f"Word{char} A{char}{char}b" for char in _PUNCTUATION
)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z and insert a space between a letter and punctuation that follows it.

    An uppercase letter is preserved if a combining mark could follow it, since some marks only
    compose with the lowercase form.
    """
    data, offsets = flatten_values(texts)

    def is_one_of(chars: str) -> np.ndarray:
        table = bytes(chr(byte) in chars for byte in range(256))
        return np.frombuffer(data.tobytes().translate(table), bool)

    lowercase_mask = is_one_of(string.ascii_uppercase) & np.append(
        data[1:] < 0x80, True
    )
    space_positions = (
        np.flatnonzero(
            is_one_of(string.ascii_letters)[:-1] & is_one_of(_PUNCTUATION)[1:]
        )
        + 1
    )
    normalized = np.insert(
        data | lowercase_mask.view(np.uint8) << 5, space_positions, ord(" ")
    )
    return to_binary_array(
        normalized, np.diff(offsets + space_positions.searchsorted(offsets))
    ).view(pa.string())


class _WordTokenCache:
    """Caches token ids by word. Lookups use a hash, then compare words to detect collisions."""

    def __init__(self) -> None:
        self.words = pa.array([""])
        self.ids = pa.array([[]], _TOKEN_IDS_TYPE)
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._entries = np.zeros(1, np.int32)

    def entries(self, words: pa.Array, tokenizer: Tokenizer) -> np.ndarray:
        """Return each word's index in `ids`, encoding cache misses. `words` must be distinct."""
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        positions = np.empty_like(order)
        cache_indices = np.empty_like(order)
        positions[order] = self._hashes.searchsorted(hashes[order])
        cache_indices[:] = self._entries[positions]
        is_miss = pc.not_equal(self.words.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )
        misses = order[is_miss[order]]
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._entries = np.insert(
            self._entries, positions[misses], cache_indices[misses]
        )

        new_words = words.take(misses).cast(pa.string())
        ids = []
        lengths = []
        for batch in batched(new_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL):
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths += np.bincount(
                np.int64(encoding.word_ids), minlength=len(batch)
            ).tolist()
        self.words = pa.concat_arrays([self.words, new_words])
        self.ids = pa.concat_arrays(
            [self.ids, to_list_array(np.int32(ids), np.int64(lengths))]
        )
        return cache_indices


class Encoder:
    """Encodes full texts without adding special tokens, then appends `end_id` to each.

    For tokenizers that discard whitespace, a text's ids are the concatenated ids of its words. If a
    probe text confirms this, each distinct word is encoded once and cached, up to `memory_bytes`,
    which is several times faster. Other tokenizers receive the texts unchanged. If the probe also
    shows that the tokenizer is case-insensitive and splits on punctuation, `Word,` is looked up as
    `word` and `,`.
    """

    def __init__(self, tokenizer_json: str, end_id: int, memory_bytes: int = 64 << 20):
        self._definition = tokenizer_json
        self._end_id = end_id
        self._memory_bytes = memory_bytes
        self._memory = _WordTokenCache()

    @classmethod
    def shared(
        cls, spark: SparkSession, tokenizer_file: str, end_id: int
    ) -> Broadcast[Encoder]:
        """Broadcast an encoder to the executors. Each worker reuses one instance across tasks."""
        return spark.sparkContext.broadcast(
            cls(Path(tokenizer_file).read_text("utf-8"), end_id)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _goes_word_by_word(self) -> bool:
        return self._plain(_PROBE_TEXT) == [
            token_id for word in _PROBE_TEXT.split() for token_id in self._plain(word)
        ]

    @cached_property
    def _can_simplify(self) -> bool:
        return self._plain(_PROBE_TEXT) == self._plain(
            _normalize_texts(pa.array([_PROBE_TEXT]))[0].as_py()
        )

    def _with_fewer_spellings(self, texts: pa.Array) -> pa.Array:
        """Normalise texts to improve the cache hit rate, if the tokenizer allows it.

        Special tokens are matched verbatim, so the batch is left unchanged if any text contains
        one, ignoring case.
        """
        special_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        pattern = "|".join(map(re.escape, special_tokens))
        has_special = (
            special_tokens
            and pc.match_substring_regex(texts, f"(?i){pattern}").true_count
        )
        return (
            _normalize_texts(texts) if self._can_simplify and not has_special else texts
        )

    def _plain(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. `texts` must not contain nulls."""
        if not self._goes_word_by_word:
            return pa.array(
                ([*self._plain(t), self._end_id] for t in texts.to_pylist()),
                _TOKEN_IDS_TYPE,
            )
        if self._memory.words.nbytes + self._memory.ids.nbytes > self._memory_bytes:
            self._memory = _WordTokenCache()
        words, word_counts = split_words(self._with_fewer_spellings(texts))
        dict_encoded = words.dictionary_encode()
        cache_indices = self._memory.entries(dict_encoded.dictionary, self._tokenizer)
        ids_by_word = self._memory.ids.take(cache_indices).take(dict_encoded.indices)
        lengths = segment_sums(list_lengths(ids_by_word), word_counts)
        ids = np.insert(
            ids_by_word.flatten().to_numpy(),
            lengths_to_offsets(lengths)[1:],
            self._end_id,
        )
        return to_list_array(ids, lengths + 1)

    def encode_documents(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        """Yield `doc_id` and the token ids of `text`, in slices of a few megabytes."""
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                yield batch["doc_id"][row_slice].cast(pa.int64()), self.encode(
                    batch["text"][row_slice]
                )
            # The word cache is copied as it grows, and Arrow's pool would retain the old buffers.
            pa.default_memory_pool().release_unused()
