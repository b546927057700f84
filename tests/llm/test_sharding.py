import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from lakestage.llm import jobs
from lakestage.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import Doc, to_dataframe, generate_text
from tests.support import assert_same_rows, collect_tuples


def _smallest_capacity(texts, n_shards):
    """Compute the minimum shard capacity by dynamic programming over all split points."""
    sizes = Counter()
    for text in texts:
        sizes[hashlib.sha256(text.encode()).digest()] += len(text.encode()) + 1
    prefix_sums = np.cumsum([0, *(sizes[digest] for digest in sorted(sizes))])
    best = prefix_sums
    for _ in range(n_shards - 1):
        best = [
            np.maximum(best[:n], end - prefix_sums[:n]).min()
            for n, end in enumerate(prefix_sums, 1)
        ]
    return best[-1]


def _assert_optimal_sharding(assignments, n_shards):
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for text, size, shard, slot in assignments:
        assert size == len((text or "").encode()) + 1 and 0 <= shard < n_shards
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
        shards_by_text[text or ""].add(shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert max(shard_sizes.values()) == _smallest_capacity(
        [row[0] or "" for row in assignments], n_shards
    )


@pytest.mark.parametrize(
    ("n_copies", "n_shards"), [(0, 1), (12, 7), (100, 5), (0, 300)]
)
def test_minimizes_largest_shard_size(spark, n_copies, n_shards):
    rows = [Doc(n, generate_text(n, n % 37)) for n in range(200)] + [
        Doc(7, generate_text(36, 36))
    ] * n_copies
    assignments = assign_shards(to_dataframe(spark, rows), n_shards, page_groups=3)
    _assert_optimal_sharding(
        collect_tuples(assignments.select("payload.text", "size", "shard", "slot")),
        n_shards,
    )


def test_writes_all_edge_case_rows(spark, odd_docs, tmp_path):
    write_shards(odd_docs, f"{tmp_path}/shards", 3)
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(written.select("payload.*"), collect_tuples(odd_docs))
    _assert_optimal_sharding(
        collect_tuples(written.select("payload.text", "size", "shard", "slot")), 3
    )


def test_empty_input(no_docs):
    assert collect_tuples(assign_shards(no_docs, 8)) == []


def test_sample_corpus(spark, sample_dir, sample_rows):
    texts = {row.doc_id: row.text for row in sample_rows}
    assignments = jobs.minimax_shards(spark, sample_dir).collect()
    assert sorted((row.doc_id, row.text_crc32) for row in assignments) == sorted(
        (doc_id, zlib.crc32(text.encode())) for doc_id, text in texts.items()
    )
    _assert_optimal_sharding(
        [(texts[row.doc_id], row.size, row.shard, row.slot) for row in assignments],
        jobs.N_SHARDS,
    )
