"""Iterative graph algorithms on edge lists with `src` and `dst` columns.

Each iteration uses only joins and partial aggregates, so a node's neighbours are never collected
in one task. Each iteration is also checkpointed to shared storage, so losing an executor costs at
most that iteration.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    struct,
    xxhash64,
)

from lakestage.operators.joins import lookup_join
from lakestage.workspace import Snapshot, checkpoint_eagerly

# A hub ends an iteration with a very low hash. Reusing the seed lets it absorb all its neighbours.
_PASSES_PER_HASH = 3
# Extrapolation cancels the error of rank sinks whose period divides this value: 2-cycles, 3-cycles
# and aperiodic subgraphs.
_RANK_STEPS_PER_PASS = 6


def _relabel_edges(edges: DataFrame, labels: DataFrame, node_col: str) -> DataFrame:
    """Replace each node in `node_col` with its component label, if it has one."""
    labelled = lookup_join(edges, labels.toDF(node_col, "leader"), [node_col], "left")
    return labelled.withColumn(node_col, coalesce("leader", node_col)).drop("leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, identified by an arbitrary member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the lowest hash, which is reseeded every few iterations. The graph shrinks
    geometrically, so even a long path takes a logarithmic number of iterations.
    """
    endpoints = array("src", "dst")
    labels_by_level, remaining = [], None
    for level in count():
        hashed_endpoints = [
            struct(
                xxhash64(name, lit(level // _PASSES_PER_HASH)), col(name).alias("node")
            )
            for name in ("src", "dst")
        ]
        labels = (
            edges.select(
                explode(endpoints).alias("node"),
                least(*hashed_endpoints).alias("first"),
            )
            .groupBy("node")
            .agg(F.min("first")["node"].alias("component"))
        )
        labels_by_level.append(checkpoint_eagerly(labels))
        contracted = (
            _relabel_edges(
                _relabel_edges(edges, labels_by_level[-1], "src"),
                labels_by_level[-1],
                "dst",
            )
            .filter(col("src") != col("dst"))
            .select(
                array_min(endpoints).alias("src"), array_max(endpoints).alias("dst")
            )
            .distinct()
        )
        remaining = Snapshot.of(contracted, replacing=remaining)
        if not remaining.metrics["n_rows"]:
            remaining.folder.discard()
            break
        edges = remaining.rows

    components = labels_by_level.pop()
    for labels in reversed(labels_by_level):
        components = _relabel_edges(labels, components, "component")
    return checkpoint_eagerly(components)


def _aggregate_paths_by_pair(paths: DataFrame) -> DataFrame:
    best_path = F.max(struct("share", (-col("links")).alias("fewest_links")))
    return (
        paths.filter(col("src") != col("dst"))
        .groupBy("src", "dst")
        .agg(
            F.min("depth").alias("depth"),
            best_path["share"].alias("share"),
            (-best_path["fewest_links"]).alias("links"),
        )
    )


def _extend_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    join_condition = col("head.dst") == col("tail.src")
    return (
        prefixes.alias("head")
        .join(suffixes.alias("tail"), join_condition)
        .selectExpr(
            "head.src",
            "tail.dst",
            "head.depth + tail.depth AS depth",
            "head.share * tail.share AS share",
            "head.links + tail.links AS links",
        )
    )


def find_max_product_paths(edges: DataFrame) -> DataFrame:
    """Return all pairs of distinct nodes connected by a path. Each edge's `share` must be in (0, 1].

    `depth` is the length of the shortest path and `share` is the maximum product along any path.

    Most edges end in a leaf, so they are excluded from the iterations and joined once at the end.
    Each iteration doubles the path length covered. Any subpath of an optimal path is also optimal,
    so only pairs whose optimal path has exactly the current maximum length are extended.
    """

    def has_path_length(length: int) -> Column:
        return (col("depth") == length) | (col("links") == length)

    one_hop_paths = edges.withColumns({"depth": lit(1), "links": lit(1)})
    with Snapshot.of(_aggregate_paths_by_pair(one_hop_paths)) as direct:
        src_nodes = direct.rows.select(col("src").alias("dst")).distinct()
        inner_edges, leaf_edges = (
            lookup_join(direct.rows, src_nodes, ["dst"], how)
            for how in ("semi", "anti")
        )
        paths, length = Snapshot.of(inner_edges, n_longest=F.count("*")), 1
        while paths.metrics["n_longest"]:
            extended = _extend_paths(
                paths.rows.filter(has_path_length(length)), paths.rows
            )
            length *= 2
            merged = _aggregate_paths_by_pair(paths.rows.unionByName(extended))
            paths = Snapshot.of(
                merged, replacing=paths, n_longest=count_if(has_path_length(length))
            )
        with paths:
            leaf_paths = _aggregate_paths_by_pair(
                leaf_edges.unionByName(_extend_paths(paths.rows, leaf_edges))
            )
            return checkpoint_eagerly(paths.rows.unionByName(leaf_paths).drop("links"))


def _propagate_scores(edges: DataFrame, state: DataFrame | None) -> DataFrame:
    """Run one step, in which each node propagates a base score of 1 plus its `received` score.

    `gain` is the increase in `received` since the previous step.
    """
    received = gain = col("share")
    if state is not None:
        edges = lookup_join(
            edges, state.withColumnRenamed("node", "src"), ["src"], "left"
        )
        received = expr("share * (1 + coalesce(received, 0))")
        gain = expr("share * coalesce(gain, 0)")
    return edges.groupBy(col("dst").alias("node")).agg(
        F.sum(received).alias("received"), F.sum(gain).alias("gain")
    )


def _extrapolate_scores(
    state: DataFrame, previous_state: DataFrame | None, decay: float
) -> DataFrame:
    """Return each node's `state` as `plain`, plus `extrapolated` if `previous_state` is given.

    Extrapolation removes the error component that shrank by exactly `decay` between the two states.
    """
    score_cols = ("received", "gain")
    plain = state.select("node", struct(*score_cols).alias("plain"))
    if previous_state is None:
        return plain
    limits = [
        ((col("plain")[name] - decay * col(name)) / (1 - decay)).alias(name)
        for name in score_cols
    ]
    extrapolated = struct(*limits).alias("extrapolated")
    return plain.join(previous_state, "node").select("node", "plain", extrapolated)


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Add a PageRank `score` to `nodes` (one row per `node`), using each edge's `weight`.

    Dangling nodes distribute their score uniformly, just as teleportation does, so they only
    rescale the result (Del Corso, Gullí and Romani, 2005). The iteration therefore excludes them
    and needs no global sum per step. It runs until the L1 error of the scores is provably below
    `tolerance`.

    A rank sink, such as two nodes that link only to each other, would take over a hundred steps to
    converge, as its error shrinks by a factor of only `damping` per step. Power extrapolation
    (Haveliwala et al., 2003) cancels that error. Each iteration continues from the plain or the
    extrapolated scores, whichever have the lower error bound.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    non_dangling = out_weights.select(
        col("src").alias("dst"), lit(True).alias("is_relayed")
    )
    share = (damping * col("weight") / col("out_weight")).alias("share")
    weighted = lookup_join(
        lookup_join(edges, out_weights, ["src"]), non_dangling, ["dst"], "left"
    )
    transitions = Snapshot.of(weighted.select("src", "dst", share, "is_relayed"))
    inner_edges = transitions.rows.filter("is_relayed")

    n_nodes, state, snapshot, error_bound = nodes.count(), None, None, float("inf")
    while error_bound > tolerance * n_nodes:
        previous_state = state
        for _ in range(_RANK_STEPS_PER_PASS):
            state = _propagate_scores(inner_edges, state)
        estimates = _extrapolate_scores(
            state, previous_state, damping**_RANK_STEPS_PER_PASS
        )
        residuals = {
            name: F.sum(F.abs(f"{name}.gain")) for name in estimates.columns[1:]
        }
        snapshot = Snapshot.of(estimates, replacing=snapshot, **residuals)
        residual, best_estimate = min(
            (snapshot.metrics[name] or 0, name) for name in residuals
        )
        state = snapshot.rows.select("node", f"{best_estimate}.*")
        # Each residual is at most `damping` times the previous one; rescaling can double the error.
        error_bound = 2 * residual * damping / (1 - damping)

    scored = nodes.join(
        _propagate_scores(transitions.rows, state), "node", "left"
    ).select(*nodes.columns, expr("1 + coalesce(received, 0)").alias("score"))
    final = Snapshot.of(scored, replacing=snapshot, total=F.sum("score"))
    transitions.folder.discard()
    return final.rows.withColumn("score", col("score") / final.metrics["total"])
