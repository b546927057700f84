import random
import string
from itertools import combinations

import duckdb
import pytest
from pyspark import TaskContext

from lakestage.llm import jobs, near_duplicates, prefix_join, shingles
from lakestage.llm.duckdb_sql import NEAR_DUPLICATE_CLASSES
from lakestage.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from lakestage.sources.tables import table_path
from tests.llm.corpus import Doc, to_dataframe, generate_text, words
from tests.support import assert_same_rows, collect_tuples

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _brute_force_near_duplicates(rows, width=5, percent=75):
    shingle_sets = []
    for row in rows:
        tokens = words((row.text or "").translate(LOWER))
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        shingle_sets.append({tuple(tokens[i : i + width]) for i in starts})
    clusters = [{i} for i in range(len(rows))]
    n_links = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if 100 * min(len(shingle_sets[a]), len(shingle_sets[b])) < percent * max(
            len(shingle_sets[a]), len(shingle_sets[b]), 1
        ):
            continue
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    ids = [{rows[member].doc_id for member in members} - {None} for members in clusters]
    return [
        (row.doc_id, len(shingle_sets[i]), min(ids[i], default=None), n_links[i])
        for i, row in enumerate(rows)
    ]


def _make_near_duplicate_groups():
    """Generate edit chains near the threshold, exact ties, shared passages and many duplicates."""
    rng, texts = random.Random(7), []
    for group in range(12):
        variants = [words(generate_text(100 + group, rng.choice([6, 12, 40, 150])))]
        for _ in range(rng.choice([2, 8, 60])):
            edited = list(rng.choice(variants))
            pos = rng.randrange(len(edited) + 1)
            edited[pos : pos + rng.randrange(3)] = rng.choices(
                ["X", "x", "y"], k=rng.randrange(3)
            )
            variants.append(edited)
        texts += map(" ".join, variants)
    numbers = [f"n{n}" for n in range(12)]
    texts += [" ".join(numbers[:end]) for end in (12, 10, 8)] + [
        "Hi É",
        "hi É",
        "hi é",
        "hi",
    ]
    texts += [
        f"{generate_text(200 + n, n)} {generate_text(200, 80)}" for n in range(1, 40)
    ] + [texts[5]] * 50
    rng.shuffle(texts)
    return [Doc(1000 + i, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("width", "percent", "block_weight"), [(5, 75, 20_000), (2, 50, 8_000)]
)
def test_clusters_match_brute_force(
    spark, odd_rows, monkeypatch, width, percent, block_weight
):
    monkeypatch.setattr(shingles, "_CHUNK_BYTES", 5_000)
    monkeypatch.setattr(shingles, "_BUCKET_TEXT_BYTES", block_weight // 64)
    rows = odd_rows + _make_near_duplicate_groups()
    clusters = cluster_near_duplicates(
        to_dataframe(spark, rows), width, percent, block_weight
    )
    assert_same_rows(
        clusters.select(*RESULT_COLUMNS),
        _brute_force_near_duplicates(rows, width, percent),
    )


def test_sample_corpus_with_every_hashing_task_failing_once(
    spark, sample_dir, monkeypatch
):
    original_post = shingles._post

    def post_and_fail_first_attempt(batches, **kwargs):
        yield from original_post(batches, **kwargs)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(shingles, "_post", post_and_fail_first_attempt)
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(sample_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(NEAR_DUPLICATE_CLASSES).fetchall()
    assert_same_rows(jobs.jaccard_join(spark, sample_dir), expected)


def test_large_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    def fail_on_tile_join(*_):
        raise AssertionError("a tile was opened")

    monkeypatch.setattr(prefix_join, "_join_tile", fail_on_tile_join)
    n_copies = 5_000
    edits = random.Random(1).sample(list(combinations(range(200), 2)), n_copies)
    rows = [
        Doc(
            n,
            " ".join(f"edit{n}" if i in positions else f"word{i}" for i in range(200)),
        )
        for n, positions in enumerate(edits)
    ]
    clusters = cluster_near_duplicates(to_dataframe(spark, rows))
    sizes = clusters.groupBy("component_id", "n_links").count()
    assert collect_tuples(sizes) == [(0, n_copies - 1, n_copies)]


def test_keeps_one_row_per_cluster_without_broadcast(odd_docs, odd_rows, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_MAX_BROADCAST_ROWS", 0)
    representative = odd_rows[4]
    other_rows = [
        row for row in odd_rows if not (row.text or "").startswith(representative.text)
    ]
    deduped = drop_near_duplicates(odd_docs)
    assert deduped.columns == odd_docs.columns
    assert_same_rows(deduped.select(*Doc._fields), [representative, *other_rows])


def test_empty_input(no_docs):
    assert collect_tuples(cluster_near_duplicates(no_docs)) == []
