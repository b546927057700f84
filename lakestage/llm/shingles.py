"""Find the word shingles that each document shares with other documents, rarest first.

Document frequencies are computed over the whole corpus in one shuffle round trip. Each task hashes
a chunk of documents and emits one posting per distinct shingle to that shingle's hash bucket. Each
bucket sums the counts and returns only the postings of shingles found in multiple documents. These
are regrouped by chunk to rebuild each document's shingle set.

A posting takes eight bytes: 48 hash bits (the bucket id supplies more) and a tag. The tag is the
document's row index in the chunk or, if several of the chunk's documents contain the shingle, their
count. This limits skew: even a shingle found in a third of all documents adds only one posting per
chunk to its bucket.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, shiftright, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from lakestage.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_values,
    hash_strings,
    hash_ngrams,
    lengths_to_segment_ids,
    segment_sums,
    split_words,
    iter_text_slices,
    sanitize_text,
)

_CHUNK_BYTES = 4 << 20
_BUCKET_TEXT_BYTES = 8 << 20
_TAG_BITS, _SENT_BITS, _HASH_BITS = 16, 48, 59
_TAG = (1 << _TAG_BITS) - 1
_SEVERAL = 1 << (_TAG_BITS - 1)

_DOC_METADATA_TYPE = pa.struct(
    {"doc_id": pa.int64(), "text_hash": pa.int64(), "size": pa.int64()}
)
# Each chunk emits one metadata row with no postings. It carries the state needed for the rebuild:
# document metadata (`roster`) and the row indices for shingles shared within the chunk (`holders`).
_POSTINGS_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "chunk": pa.int64(),
        "entries": pa.binary(),
        "levels": pa.binary(),
        "roster": pa.list_(_DOC_METADATA_TYPE),
        "holders": pa.binary(),
    }
)
_SHINGLE_SET_SCHEMA = pa.schema(
    [*_DOC_METADATA_TYPE, ("variant", pa.binary()), ("tokens", pa.list_(pa.int64()))]
)


def _low_bits(bucket_bits: int) -> int:
    """Return the number of shingle hash bits retained after the bucket prefix."""
    return min(_SENT_BITS, _HASH_BITS - bucket_bits)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every shingle, including duplicates."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(
        hash_strings(words), np.repeat(lengths_to_offsets(word_counts)[1:], padding), 0
    )
    hashes, _ = hash_ngrams(padded, word_counts + padding, width)
    return hashes, lengths_to_segment_ids(
        np.maximum(word_counts + padding - width + 1, 0)
    )


def _build_chunk_postings(
    docs: pa.RecordBatch, chunk: int, width: int, bucket_bits: int
) -> pa.Table:
    low_bits = _low_bits(bucket_bits)
    hashes, row_indices = _hash_shingles(docs["text"], width)
    shingles, shingle_indices = np.unique(
        hashes >> (64 - bucket_bits - low_bits), return_inverse=True
    )
    pair_keys = np.sort(shingle_indices << _TAG_BITS | row_indices)
    pair_keys = pair_keys[np.diff(pair_keys, prepend=-1) > 0]
    doc_indices = pair_keys & _TAG
    doc_counts = np.bincount(pair_keys >> _TAG_BITS)

    tags = np.where(
        doc_counts > 1,
        _SEVERAL + doc_counts,
        doc_indices[lengths_to_offsets(doc_counts)[:-1]],
    )
    buckets, lengths = np.unique(shingles >> low_bits, return_counts=True)
    sizes = pa.array(np.bincount(doc_indices, minlength=len(docs)))
    doc_ids = docs["doc_id"].cast(pa.int64())
    metadata = pa.StructArray.from_arrays(
        [doc_ids, docs["text_hash"], sizes], type=_DOC_METADATA_TYPE
    )
    shared_doc_indices = doc_indices[np.repeat(doc_counts > 1, doc_counts)].astype(
        np.uint16
    )
    zero_lengths = np.zeros_like(lengths)
    columns = [
        np.append(buckets.astype(np.int64), hash((chunk,)) % (1 << bucket_bits)),
        np.full(len(buckets) + 1, chunk),
        to_binary_array(
            shingles << _TAG_BITS | tags.astype(np.uint64), np.append(lengths, 0)
        ),
        pa.nulls(len(buckets) + 1, pa.binary()),
        to_list_array(metadata, np.append(zero_lengths, len(metadata))),
        to_binary_array(
            shared_doc_indices, np.append(zero_lengths, len(shared_doc_indices))
        ),
    ]
    return pa.table(columns, _POSTINGS_SCHEMA)


def _post(
    batches: Iterator[pa.RecordBatch], width: int, bucket_bits: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], _CHUNK_BYTES, _SEVERAL - 1)
    )
    for chunk, docs in enumerate(chunks, TaskContext.get().partitionId() << 32):
        yield from _build_chunk_postings(docs, chunk, width, bucket_bits).to_batches()


def _unpack_postings(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened postings, their document counts and the number of postings per row."""
    postings, offsets = flatten_values(parcels["entries"].combine_chunks(), np.uint64)
    tags = (postings & _TAG).astype(np.int64)
    return postings, np.where(tags >= _SEVERAL, tags - _SEVERAL, 1), np.diff(offsets)


def _filter_shared_postings(parcels: pa.Table) -> pa.Table:
    """Filter a bucket to shared shingles and add their levels (log2 of document frequency)."""
    postings, doc_counts, lengths = _unpack_postings(parcels)
    _, shingle_indices = np.unique(postings >> _TAG_BITS, return_inverse=True)
    doc_frequencies = np.bincount(shingle_indices, doc_counts)[shingle_indices]
    is_shared = doc_frequencies > 1
    lengths = segment_sums(is_shared, lengths)
    levels = np.minimum(np.log2(doc_frequencies[is_shared]), 31).astype(np.uint8)
    for name, values in (("entries", postings[is_shared]), ("levels", levels)):
        field_index = _POSTINGS_SCHEMA.get_field_index(name)
        parcels = parcels.set_column(
            field_index, name, to_binary_array(values, lengths)
        )
    return parcels.filter(
        (lengths > 0) | (pc.list_value_length(parcels["roster"]).to_numpy() > 0)
    )


def _rebuild_shingle_sets(
    parcels: pa.Table, bucket_bits: int, min_shared_percent: int
) -> pa.Table:
    postings, doc_counts, lengths = _unpack_postings(parcels)
    low_bits = _low_bits(bucket_bits)
    buckets = np.repeat(parcels["bucket"].to_numpy().astype(np.uint64), lengths)
    shingles = buckets << low_bits | (postings >> _TAG_BITS) & ((1 << low_bits) - 1)
    levels = flatten_values(parcels["levels"].combine_chunks())[0].astype(np.int64)
    tokens = (levels - 16) << _HASH_BITS | shingles.astype(np.int64)

    single_doc = np.flatnonzero(doc_counts == 1)
    multi_doc = np.flatnonzero(doc_counts > 1)
    multi_doc = multi_doc[np.argsort(shingles[multi_doc])]
    shared_doc_indices = flatten_values(parcels["holders"].combine_chunks(), np.uint16)[
        0
    ]
    doc_indices = np.concatenate(
        [(postings[single_doc] & _TAG).astype(np.uint16), shared_doc_indices]
    )
    tokens = np.concatenate(
        [tokens[single_doc], np.repeat(tokens[multi_doc], doc_counts[multi_doc])]
    )
    tokens = tokens[np.argsort(doc_indices, kind="stable")]

    metadata = parcels["roster"].combine_chunks().flatten()
    sizes = metadata.field("size").to_numpy()
    n_shared = np.bincount(doc_indices, minlength=len(metadata))
    offsets = lengths_to_offsets(n_shared)
    variants = {}
    token_sets = {}
    seen_variants = set()
    for row in np.flatnonzero(
        (sizes > 0) & (100 * n_shared >= min_shared_percent * sizes)
    ).tolist():
        shared_tokens = np.sort(tokens[offsets[row] : offsets[row + 1]])
        variants[row] = blake2b(
            np.append(shared_tokens, sizes[row]), digest_size=16
        ).digest()
        if variants[row] not in seen_variants:
            seen_variants.add(variants[row])
            token_sets[row] = shared_tokens
    new_columns = [
        [column.get(row) for row in range(len(metadata))]
        for column in (variants, token_sets)
    ]
    return pa.table([*metadata.flatten(), *new_columns], _SHINGLE_SET_SCHEMA)


def find_shared_shingles(
    docs: DataFrame, width: int, min_shared_percent: int
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `size` (distinct shingles), `variant` and `tokens` per row.

    `tokens` holds the shingles shared with another row, as sorted integers with the frequency level
    in the high bits, so rarer shingles come first. Rows with the same size and tokens have the same
    `variant`, and `tokens` is populated only once per variant in each chunk. Both are null for a
    row that shares less than `min_shared_percent` of its shingles, since it cannot reach that
    similarity with any other row.
    """
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    bucket_bits = max(n_bytes // _BUCKET_TEXT_BYTES, 8 * parallelism).bit_length()
    postings_schema = from_arrow_schema(_POSTINGS_SCHEMA)
    return (
        docs.select(
            "doc_id", xxhash64("text").alias("text_hash"), sanitize_text().alias("text")
        )
        # Sort so that a retried task builds the same chunks regardless of input row order.
        .sortWithinPartitions("doc_id", "text_hash")
        .mapInArrow(
            partial(_post, width=width, bucket_bits=bucket_bits), postings_schema
        )
        .groupBy("bucket")
        .applyInArrow(_filter_shared_postings, postings_schema)
        .groupBy("chunk")
        .applyInArrow(
            lambda table: _rebuild_shingle_sets(table, bucket_bits, min_shared_percent),
            from_arrow_schema(_SHINGLE_SET_SCHEMA),
        )
    )


def token_frequency_level(token: Column) -> Column:
    """Extract a token's level, which groups shingles of similar document frequency."""
    return shiftright(token, _HASH_BITS)
