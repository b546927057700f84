from collections import Counter
from dataclasses import replace
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakestage.llm import jobs
from lakestage.llm.mixing import (
    compute_capped_targets,
    sample_blocks,
    mix_documents,
    plan_mix,
    split_quotas,
)
from tests.llm.corpus import Doc, words
from tests.support import assert_same_rows, collect_tuples

SMALL_RECIPE = replace(jobs.MIX_CONFIG, block_words=100, n_shards=5)


def _redistribute_targets(sizes):
    weights, capped = [1 + i % 3 for i in range(len(sizes))], set()
    while True:
        remaining_words = sum(sizes) - sum(3 * sizes[i] for i in capped)
        uncapped_weight = sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        targets = [
            3 * size if i in capped else remaining_words * weights[i] / uncapped_weight
            for i, size in enumerate(sizes)
        ]
        if not (
            over_cap := {i for i, size in enumerate(sizes) if targets[i] > 3 * size}
        ):
            return targets
        capped |= over_cap


def _source_plan(rows):
    sizes = Counter()
    for row in rows:
        sizes[row.source] += len(words(row.text))
    names = sorted(sizes, key=lambda name: (name is None, name))
    return sizes, dict(
        zip(names, _redistribute_targets([sizes[name] for name in names]))
    )


def _assert_near_targets(sampled_words, rows):
    for source, target in _source_plan(rows)[1].items():
        max_doc_words = max(
            len(words(row.text)) for row in rows if row.source == source
        )
        assert abs(sampled_words[source] - target) <= max_doc_words / 2


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 5, 40, 1_000, 10**12])))
def test_capped_targets_match_iterative_redistribution(sizes):
    targets = compute_capped_targets(
        sizes, jobs.MIX_CONFIG.weigh(sizes), jobs.MIX_CONFIG
    )
    assert targets == pytest.approx(_redistribute_targets(sizes))


def test_each_block_is_sampled_once_into_balanced_shards(spark):
    quotas = np.array([0, 1, 12, 60, 7])
    sampled = collect_tuples(sample_blocks(spark, quotas, n_shards=7, seed=3))
    expected = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted(row[:2] for row in sampled) == expected
    assert set(Counter(row[2] for row in sampled).values()) == {11, 12}


def test_shard_quota_variance_matches_global_shuffle():
    quotas = np.array([30_000, 70_000])
    counts = np.array(
        [
            shard_quotas[0]
            for _, _, shard_quotas in split_quotas(quotas, 1_000, range(1_000), 1)
        ]
    )
    assert counts.sum() == 30_000 and counts.var() == pytest.approx(
        100 * 0.3 * 0.7, rel=0.15
    )


def test_edge_case_docs_stay_intact_and_are_shuffled_within_shards(odd_docs, odd_rows):
    mixed = collect_tuples(mix_documents(odd_docs, SMALL_RECIPE))
    documents = [
        Doc(*(document[name] for name in Doc._fields)) for _, _, document in mixed
    ]

    sampled_words = Counter()
    for document, n in Counter(documents).items():
        assert n <= 3 * odd_rows.count(document)
        sampled_words[document.source] += n * len(words(document.text))
    _assert_near_targets(sampled_words, odd_rows)
    assert list(mixed[0][2]) == odd_docs.columns
    assert sorted(shard for shard, _ in groupby(row[0] for row in mixed)) == list(
        range(5)
    )
    assert (
        len(list(groupby(document.source for document in documents)))
        > len(documents) / 2
    )


def test_plan_depends_on_seed_but_not_partitioning(odd_docs):
    plan = collect_tuples(plan_mix(odd_docs, SMALL_RECIPE))
    assert_same_rows(plan_mix(odd_docs.repartition(7, "text"), SMALL_RECIPE), plan)
    assert set(
        collect_tuples(plan_mix(odd_docs, replace(SMALL_RECIPE, seed=1)))
    ) != set(plan)


def test_empty_input_and_blank_documents(no_docs, odd_docs):
    assert collect_tuples(mix_documents(no_docs, SMALL_RECIPE)) == []
    blank_docs_plan = plan_mix(odd_docs.filter("doc_id BETWEEN 0 AND 2"), SMALL_RECIPE)
    assert (
        collect_tuples(blank_docs_plan.select("target", "shard")) == [(0.0, None)] * 3
    )


def test_sample_corpus(spark, sample_dir, sample_rows):
    report = {
        row[0]: row[1:5] for row in collect_tuples(jobs.source_mix(spark, sample_dir))
    }
    (sizes, targets), sampled_words = _source_plan(sample_rows), Counter()
    for row in sample_rows:
        size, source_size, target, n_sampled = report.pop(row.doc_id)
        assert (size, source_size) == (len(words(row.text)), sizes[row.source])
        assert target == pytest.approx(targets[row.source])
        assert n_sampled in (0, size, 2 * size, 3 * size)
        sampled_words[row.source] += n_sampled
    assert not report
    _assert_near_targets(sampled_words, sample_rows)
