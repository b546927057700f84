import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from lakestage.llm import jobs
from lakestage.llm.packing import (
    assemble_sequences,
    best_two_fit,
    pack_documents,
    assign_chunks_to_sequences,
)
from tests.support import assert_same_rows, collect_tuples

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def _reference_pieces(rows, tokenize, capacity):
    for row in rows:
        ids = np.array(tokenize(row.text), "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield row.doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)


def _sequence_token_counts(assignments, capacity):
    """Return the token count per sequence, asserting chunks are contiguous and within capacity."""
    token_counts = defaultdict(int)
    positions = assignments.select(["sequence_id", "offset", "length"])
    for sequence_id, offset, length in sorted(collect_tuples(positions)):
        assert offset == token_counts[sequence_id] <= capacity - length
        token_counts[sequence_id] += length
    return list(token_counts.values())


def test_swapping_smallest_item_for_pair_saves_a_bin():
    # Greedy packing alone needs three bins: 5+4, 4+3+2 and 2.
    assert list(best_two_fit(np.array([5, 4, 4, 3, 2, 2]), 10)) == [
        [5, 3, 2],
        [4, 4, 2],
    ]


def test_item_is_not_paired_with_itself():
    assert list(best_two_fit(np.array([6, 5, 3]), 12)) == [[6, 5], [3]]
    assert list(best_two_fit(np.array([6, 5, 3, 3]), 12)) == [[6, 3, 3], [5]]


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30), min_size=1))
def test_no_remaining_item_or_pair_improves_bin_utilization(lengths):
    bins = list(best_two_fit(np.array(lengths), 30))
    assert sorted(length for items in bins for length in items) == sorted(lengths)
    for i, items in enumerate(bins):
        free_space, remaining = 30 - sum(items), [
            length for later_bin in bins[i + 1 :] for length in later_bin
        ]
        pair_sums = [a + b for n, a in enumerate(remaining) for b in remaining[:n]]
        assert 0 <= free_space < min(remaining, default=31)
        assert len(items) == 1 or not any(
            0 < pair_sum - min(items) <= free_space for pair_sum in pair_sums
        )


def test_edge_case_rows_round_trip_through_packing(odd_docs, odd_rows, plain_ids):
    packed = pack_documents(
        odd_docs, jobs.default_tokenizer(), jobs.END_ID, capacity=500
    )
    assignments = packed.toArrow()

    assert_same_rows(
        collect_tuples(assignments.select(PIECE_COLUMNS)),
        _reference_pieces(odd_rows, plain_ids, 500),
    )
    sequences = dict(
        collect_tuples(assemble_sequences(packed).select("sequence_id", "ids"))
    )
    assert sorted(len(ids) // 4 for ids in sequences.values()) == sorted(
        _sequence_token_counts(assignments, 500)
    )
    for chunk in assignments.to_pylist():
        assert sequences[chunk["sequence_id"]][4 * chunk["offset"] :].startswith(
            chunk["ids"]
        )


def test_identical_rows_are_distributed_across_pools(spark):
    chunks = spark.range(1_000).selectExpr(
        "7 doc_id", "0 piece", "1 length", "9 AS offset"
    )
    token_counts = _sequence_token_counts(
        assign_chunks_to_sequences(chunks, capacity=500, pool_pieces=100), 500
    )
    assert len(token_counts) == 10 and max(token_counts) <= 104
    with pytest.raises(ValueError, match="length"):
        assign_chunks_to_sequences(chunks, capacity=0)


def test_token_budget_limits_pool_size_for_long_chunks(spark):
    chunks = spark.range(1_000).selectExpr("id AS doc_id", "0 piece", "499 length")
    assignments = assign_chunks_to_sequences(chunks, capacity=500, pool_tokens=50_000)
    pools = assignments.groupBy(spark_partition_id()).sum("length")
    token_counts = [n_tokens for _, n_tokens in collect_tuples(pools)]
    assert (
        len(token_counts) == 10
        and sum(token_counts) == 499_000
        and max(token_counts) <= 52_000
    )


def test_full_chunks_do_not_count_toward_pool_size(spark):
    chunks = spark.range(1_000).selectExpr(
        "7 doc_id", "0 piece", "IF(id % 10 = 0, 5, 500) length"
    )
    assert (
        _sequence_token_counts(
            assign_chunks_to_sequences(chunks, capacity=500, pool_pieces=100), 500
        )
        == [500] * 901
    )


def test_token_ids_bypass_packing_udf_and_are_preserved(spark, capsys):
    chunks = spark.range(1_000).selectExpr(
        "NULLIF(id % 3, 0) doc_id",
        "0 piece",
        "200 + id % 7 * 50 length",
        "binary(hex(id)) ids",
    )
    chunks = chunks.union(chunks)

    assignments = assign_chunks_to_sequences(chunks, capacity=500, pool_pieces=500)

    assignments.explain()
    [packing_node] = [
        line for line in capsys.readouterr().out.splitlines() if "MapInArrow" in line
    ]
    assert "length#" in packing_node and "ids#" not in packing_node
    assignments = assignments.toArrow()
    assert assignments.column_names == [*chunks.columns, "sequence_id", "offset"]
    assert_same_rows(
        collect_tuples(assignments.select(chunks.columns)), collect_tuples(chunks)
    )
    assert sum(_sequence_token_counts(assignments, 500)) == sum(
        assignments["length"].to_pylist()
    )


def test_packing_limits_upstream_arrow_batch_size(spark, configure):
    def measure_batches(batches):
        for batch in batches:
            yield batch.drop_columns("text").append_column(
                "held", [batch.nbytes] * len(batch)
            )

    docs = spark.range(0, 200, 1, 1).selectExpr(
        "id AS doc_id", "repeat('a', 100000) text"
    )
    chunks = docs.mapInArrow(measure_batches, "doc_id long, held long").selectExpr(
        "*", "0 piece", "1 length"
    )
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure({config_key: "64m"})

    batch_bytes = (
        assign_chunks_to_sequences(chunks, capacity=500).toArrow()["held"].to_pylist()
    )

    assert len(batch_bytes) == 200 and max(batch_bytes) < 3 << 20
    assert spark.conf.get(config_key) == "64m"


def test_empty_input(no_docs):
    assert (
        collect_tuples(
            pack_documents(no_docs, jobs.default_tokenizer(), jobs.END_ID, 500)
        )
        == []
    )


def test_sample_corpus_sequence_count_is_near_optimal(
    spark, sample_dir, sample_rows, plain_ids
):
    assignments = jobs.packed_sequences(spark, sample_dir).toArrow()
    capacity = jobs.SEQUENCE_TOKENS
    assert_same_rows(
        collect_tuples(assignments.select(PIECE_COLUMNS)),
        _reference_pieces(sample_rows, plain_ids, capacity),
    )
    token_counts = _sequence_token_counts(assignments, capacity)
    assert len(token_counts) <= math.ceil(sum(token_counts) / capacity) + 1
