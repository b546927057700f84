import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakestage.llm import jobs, tokens
from lakestage.llm.token_store import read_tokens, write_tokens
from lakestage.llm.tokens import Encoder
from tests.support import assert_same_rows, collect_tuples

_TEXT_FRAGMENTS = [*" \t\n\r\x0b\x0c\x1c\x85\xa0\u0301eΣİ'😀9.", "'s", "word", "y" * 33]
_TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "J",
    "\u030c",
    "Word",
    "'S",
    ",",
    "!",
]
_TEXTS = st.lists(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
)


@cache
def _tokenizer_and_encoder(name):
    tokenizer_json = Path(jobs.default_tokenizer()).with_name(name).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(
        tokenizer_json, end_id=1, memory_bytes=2_000
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(database=None, deadline=None, max_examples=200)
@given(_TEXTS)
def test_encoder_matches_reference_tokenizer(name, texts):
    tokenizer, encoder = _tokenizer_and_encoder(name)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_encoder_handles_hash_collisions(monkeypatch, plain_ids):
    monkeypatch.setattr(
        tokens, "hash_strings", lambda words: np.zeros(len(words), np.uint64)
    )
    encoder = Encoder(Path(jobs.default_tokenizer()).read_text("utf-8"), jobs.END_ID)
    for text in ("one two three", "three four two"):
        assert encoder.encode(pa.array([text])).to_pylist() == [plain_ids(text)]


@pytest.mark.parametrize(
    ("encoding", "used"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_edge_case_docs_round_trip(
    spark, odd_docs, odd_rows, plain_ids, tmp_path, encoding, used
):
    write_tokens(
        odd_docs, str(tmp_path), jobs.default_tokenizer(), jobs.END_ID, encoding
    )

    stored_rows = sorted(
        collect_tuples(read_tokens(spark, str(tmp_path))), key=lambda row: row[1]
    )
    doc_ids, offsets, lengths, token_ids = zip(*stored_rows)
    assert_same_rows(
        zip(doc_ids, token_ids), [(row.doc_id, plain_ids(row.text)) for row in odd_rows]
    )
    assert list(lengths) == list(map(len, token_ids)) and list(offsets) == [
        0,
        *np.cumsum(lengths)[:-1],
    ]
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )

    files = sorted(tmp_path.glob("tokens/*.parquet"))
    assert [
        n for file in files for n in pq.read_table(file)["doc_id"].to_pylist()
    ] == list(doc_ids)
    column_meta = pq.read_metadata(files[0]).row_group(0).column(2)
    assert (
        used in column_meta.encodings
        and column_meta.has_offset_index
        and column_meta.has_column_index
    )


def test_point_lookup_skips_unrelated_parquet_pages(spark, sample_dir, tmp_path):
    docs_df = jobs.read_documents(spark, sample_dir)
    size_limits = (300_000, 16)
    write_tokens(
        docs_df,
        str(tmp_path),
        jobs.default_tokenizer(),
        jobs.END_ID,
        "dictionary",
        *size_limits,
    )
    assert (
        max(
            pq.read_metadata(f).num_row_groups
            for f in tmp_path.glob("tokens/*.parquet")
        )
        > 1
    )

    filtered_df = spark.read.parquet(f"{tmp_path}/tokens").filter("doc_id = 500")
    assert len(filtered_df.collect()) == 1
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 16


def test_empty_input_round_trips(spark, no_docs, tmp_path):
    write_tokens(no_docs, str(tmp_path), jobs.default_tokenizer(), jobs.END_ID)
    assert collect_tuples(read_tokens(spark, str(tmp_path))) == []


def test_offsets_and_checksums_across_multiple_files(
    spark, sample_dir, sample_rows, plain_ids, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    expected, offset = [], 0
    for row in sorted(sample_rows):
        token_ids = np.array(plain_ids(row.text), "<u4")
        expected.append((row.doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert_same_rows(jobs.token_files(spark, sample_dir), expected)
