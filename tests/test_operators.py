import random
from itertools import combinations, pairwise, product
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from lakestage.operators import groups
from lakestage.operators.graphs import (
    connected_components,
    page_rank,
    find_max_product_paths,
)
from lakestage.operators.joins import lookup_join
from lakestage.operators.ranking import top_n_per_group
from lakestage.operators.similarity import pairs_within_one_edit
from lakestage.plans.tweets.duckdb_sql import MENTION_EDGES, POSTS
from lakestage.plans.tweets.jobs import mention_rank
from lakestage.workspace import Snapshot
from tests.support import assert_same_rows, run_sql, collect_tuples


def _final_plan(rows, capsys):
    rows.collect()
    rows.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def _make_skewed_df(spark, n_rows):
    return spark.range(0, n_rows, 1, 4).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 50) AS key"
    )


def _apply_window_operators(rows, in_groups):
    windowed_df = in_groups.scan(
        rows,
        ["key"],
        ["id"],
        filled=groups.fill_forward(when(col("id") % 41 == 40, col("id"))),
        total=groups.running_total(col("id")),
        recent=groups.trailing_values(col("id"), 7),
    )
    return in_groups.totals(windowed_df, ["key"], size=count("*"))


@pytest.mark.parametrize(
    ("max_rows", "max_listed"), [(160, 100), (20, 100), (4, 100), (4, 1)]
)
def test_split_groups_match_plain_windows(
    spark, configure, monkeypatch, max_rows, max_listed
):
    configure({groups.MAX_GROUP_ROWS_SETTING: max_rows})
    monkeypatch.setattr(groups, "MAX_LISTED_GROUPS", max_listed)
    df = _make_skewed_df(spark, 600)
    expected = collect_tuples(_apply_window_operators(df, groups.PlainGroupWindows()))
    assert_same_rows(
        groups.apply_per_group(df, ["key"], _apply_window_operators), expected
    )


def test_skewed_group_is_split_across_partitions(spark):
    def add_row_numbers(rows, in_groups):
        numbered_df = in_groups.scan(rows, ["key"], ["id"], place=groups.row_position())
        return numbered_df.withColumn("task", spark_partition_id())

    hot_key_df = groups.apply_per_group(
        _make_skewed_df(spark, 300_000), ["key"], add_row_numbers
    ).filter("key IS NULL")
    assert hot_key_df.filter("place != id / 3 + 1").isEmpty()
    assert (
        max(n for _, n in collect_tuples(hot_key_df.groupBy("task").count())) <= 50_000
    )


def test_lookup_join_allows_skew_join_optimization(spark, eager_skew_splitting, capsys):
    df = _make_skewed_df(spark, 60_000)
    joined_df = (
        lookup_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("id"))
    )
    assert "skew=true" in _final_plan(joined_df, capsys)


def test_top_n_applies_partial_limit_before_shuffle(spark, capsys):
    plan = _final_plan(
        top_n_per_group(_make_skewed_df(spark, 600), ["key"], ["id"], 3), capsys
    )
    assert "3, Partial" in plan


def _edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b):
            row.append(
                min(prev_row[j] + (left != right), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def test_similarity_join_finds_every_pair_once(spark):
    keys = [
        "".join(letters) for n in range(1, 5) for letters in product("abc", repeat=n)
    ]
    keys += ["ab"] * 9 + ["abb"] * 5 + ["x" * 2_000, "x" * 1_999 + "y"]
    items = list(enumerate(keys))
    expected = [
        (left_id, right_id, distance)
        for (left_id, a), (right_id, b) in combinations(items, 2)
        if abs(len(a) - len(b)) < 2 and (distance := _edit_distance(a, b)) < 2
    ]
    df = spark.createDataFrame(items, "item int, key string")
    assert_same_rows(pairs_within_one_edit(df, items_per_tile=2), expected)


def test_similarity_join_handles_very_long_keys(spark):
    key = "".join(random.Random(6).choices("abcdef", k=200_000))
    items = [(1, key), (2, key[:-5] + key[-4:]), (3, key[:-2] + "xy")]
    df = spark.createDataFrame(items, "item int, key string")
    assert collect_tuples(pairs_within_one_edit(df)) == [(1, 2, 1)]


def test_connected_components_with_long_path_star_and_isolated_node(spark):
    path = random.Random(3).sample(range(300), 300)
    edges = [
        *pairwise(path),
        *((leaf, 1_000) for leaf in range(1_001, 1_100)),
        (5_000, 5_000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "src int, dst int")
    )
    sizes_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), count("*"))
        .drop("component")
    )
    assert_same_rows(sizes_df, [(0, 300), (1_000, 100), (5_000, 1)])


def test_max_product_paths_in_cycle_with_shortcut_edges(spark):
    rng, n = random.Random(4), 45
    edges = [
        (node, (node + 1) % n, rng.choice([1.0, 1.0, 0.99, 0.9])) for node in range(n)
    ]
    edges += [
        (rng.randrange(n), rng.randrange(n), rng.choice([0.1, 0.9, 1.0]))
        for _ in range(8)
    ]
    depth, share = np.full((n, n), np.inf), np.zeros((n, n))
    for src, dst, weight in edges:
        depth[src, dst], share[src, dst] = 1, max(share[src, dst], weight)
    for via in range(n):
        depth = np.minimum(depth, depth[:, [via]] + depth[[via], :])
        share = np.maximum(share, share[:, [via]] * share[[via], :])

    paths_df = find_max_product_paths(
        spark.createDataFrame(edges, "src int, dst int, share double")
    )
    pairs = [(a, b) for a, b in product(range(n), repeat=2) if a != b]
    assert_same_rows(
        paths_df, [(a, b, int(depth[a, b]), float(share[a, b])) for a, b in pairs]
    )


def _assert_page_rank(scores, nodes, edges):
    node_index = {node: i for i, node in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for src, dst, weight in edges:
        weights[node_index[dst], node_index[src]] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    exact = np.linalg.solve(
        np.eye(n) - 0.85 * weights / weights.sum(axis=0), np.full(n, 0.15 / n)
    )
    assert scores.keys() == node_index.keys()
    assert sum(abs(scores[node] - exact[i]) for node, i in node_index.items()) < 1e-9


def test_page_rank_with_closed_cycle_dangling_node_and_isolated_node(spark):
    edges = [(0, 1, 1), (1, 0, 5), (2, 0, 3), (2, 3, 1), (4, 2, 2)]
    ranks_df = page_rank(
        spark.range(6).toDF("node"),
        spark.createDataFrame(edges, "src long, dst long, weight long"),
    )
    _assert_page_rank(dict(collect_tuples(ranks_df)), range(6), edges)


def test_page_rank_converges_in_two_iterations_on_short_closed_cycles(spark):
    edges = [
        (0, 1, 1),
        (1, 0, 1),
        (2, 3, 1),
        (3, 4, 1),
        (4, 2, 1),
        (5, 0, 2),
        (5, 2, 1),
    ]
    edges_df = spark.createDataFrame(edges, "src long, dst long, weight long")

    with patch.object(Snapshot, "of", wraps=Snapshot.of) as snapshot_spy:
        ranks_df = page_rank(spark.range(6).toDF("node"), edges_df)

    _assert_page_rank(dict(collect_tuples(ranks_df)), range(6), edges)
    # One snapshot per iteration, plus one each for the edges and the final scores.
    assert snapshot_spy.call_count == 2 + 2


def test_mention_rank(spark, tables_dir):
    edges = [row[:3] for row in collect_tuples(run_sql(tables_dir, MENTION_EDGES))]
    mentioned = [dst for _, dst, _ in edges]
    accounts = {*run_sql(tables_dir, POSTS)["author"].to_pylist(), *mentioned}

    ranks_df = mention_rank(spark, tables_dir)

    assert ranks_df.dtypes == [
        ("account", "string"),
        ("n_mentioners", "bigint"),
        ("score", "double"),
    ]
    assert_same_rows(
        ranks_df.drop("score"), [(name, mentioned.count(name)) for name in accounts]
    )
    _assert_page_rank(
        dict(collect_tuples(ranks_df.drop("n_mentioners"))), accounts, edges
    )


def test_mention_rank_without_posts(spark, empty_dir):
    assert collect_tuples(mention_rank(spark, empty_dir)) == []
