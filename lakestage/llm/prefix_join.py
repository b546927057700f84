"""Exact Jaccard self-join using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

Similar sets must share a token in their prefixes, which hold their rarest tokens. Sets with the
same size and prefix pass or fail that filter together, so they are collapsed into a group. Group
pairs are filtered first, and only the remaining pairs are expanded into members and verified.

Group and member pairs are never materialized as rows. Groups that share a prefix token are packed
into blocks of bounded size. Spark finds the block pairs (tiles) that may contain a pair of similar
sets (a link), and a task reduces each tile to a spanning forest and link counts.

A cluster of near-duplicates can be too large for one block. Members close enough to the cluster's
core tokens are provably all linked. They form a clique whose links are counted without pairwise
comparison, so the cost is linear in the cluster size. Only the outliers need tiles.
"""

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
)

from lakestage.llm.arrays import list_lengths, lengths_to_segment_ids
from lakestage.llm.shingles import token_frequency_level
from lakestage.operators.joins import lookup_join
from lakestage.workspace import Snapshot, checkpoint_eagerly

# Fixed weight added to each member's token count, so blocks of short sets have bounded row counts.
_MEMBER_WEIGHT = 1024
BLOCK_WEIGHT = 1 << 20
_TOKEN_BATCH_SIZE = 4096
_ANCHOR_KEYS = ["home", "in_clique"]
_LINK_SCHEMA = "variant binary, leader binary, n_links long"


def _add_prefix_and_anchor(variants: DataFrame, threshold_pct: int) -> DataFrame:
    """Add each set's `prefix` and choose one prefix token as its anchor (`home`)."""
    # Unshared shingles are the rarest, so they already occupy the first prefix positions.
    prefix_length = expr(f"n_shared - ({threshold_pct} * size + 99) DIV 100 + 1").cast(
        "int"
    )
    # Near-duplicates differ in their rarest tokens but usually share their first frequent token.
    last_level = token_frequency_level(element_at("prefix", -1))
    anchor = F.filter(
        "prefix", lambda token: token_frequency_level(token) == last_level
    )[0]
    prefixed = variants.withColumn("prefix", F.slice("tokens", 1, prefix_length))
    return prefixed.withColumns({"home": anchor, "in_clique": lit(False)})


def _find_skewed_anchors(sets: DataFrame, block_weight: int) -> DataFrame:
    """Return the anchors whose sets must be salted across multiple blocks."""
    n_salts = ceil(F.sum(col("n_shared") + _MEMBER_WEIGHT) / block_weight).alias(
        "n_salts"
    )
    return (
        sets.groupBy(*_ANCHOR_KEYS)
        .agg(n_salts, count("*").alias("n_sets"))
        .filter("n_salts > 1")
    )


def _assign_cliques(
    sets: DataFrame, skewed_anchors: DataFrame, threshold_pct: int
) -> DataFrame:
    """Assign sets that are close to a skewed anchor's core to that anchor's clique.

    The core is the tokens found in most of the anchor's sets. Sets with `j` and `k` of the `c` core
    tokens share at least `j + k - c`. If two sets each meet the threshold under this bound when
    paired with themselves, they also meet it when paired with each other.
    """
    core_tokens = checkpoint_eagerly(
        lookup_join(sets, skewed_anchors, _ANCHOR_KEYS)
        .select(col("home").alias("crowd"), "n_sets", explode("tokens").alias("token"))
        .groupBy("crowd", "n_sets", "token")
        .count()
        .filter("2 * count > n_sets")
    )
    cores = core_tokens.groupBy("crowd").agg(collect_list("token").alias("core"))
    # A member that lacks the cluster's anchor token is anchored on another token of the same core.
    candidate_cliques = (
        core_tokens.groupBy(col("token").alias("home"))
        .agg(F.max(struct("n_sets", "crowd"))["crowd"].alias("crowd"))
        .join(sets.select("home").distinct(), "home")
        .join(cores, "crowd")
    )
    min_overlap = "2 * size(array_intersect(tokens, core)) - size(core)"
    is_near_core = expr(
        f"{100 + threshold_pct}L * ({min_overlap}) >= {2 * threshold_pct} * size"
    )
    return (
        lookup_join(sets, candidate_cliques, ["home"], "left")
        .withColumn("in_clique", isnotnull("core") & is_near_core)
        .withColumn("home", expr("IF(in_clique, crowd, home)"))
        .select(*sets.columns)
    )


def _build_clique_links(sets: DataFrame) -> DataFrame:
    members = sets.filter("in_clique").select("home", "variant", "copies")
    cliques = members.groupBy("home").agg(F.min("variant"), F.sum("copies"))
    linked = lookup_join(members, cliques.toDF("home", "leader", "total"), ["home"])
    return linked.selectExpr("variant", "leader", "total - copies AS n_links")


def _build_blocks(salted: DataFrame) -> DataFrame:
    """Return one row per block with its `groups` (`size`, `n_shared`, `prefix`, `members`).

    Blocks are paired by `unit`. A clique's blocks share one unit; every other block has its own.
    """
    block_keys = [*_ANCHOR_KEYS, "salt"]
    return (
        salted.repartition(*block_keys)
        .groupBy(*block_keys, "size", "n_shared", "prefix")
        .agg(collect_list(struct("variant", "copies", "tokens")).alias("members"))
        .groupBy(*block_keys)
        .agg(
            expr("struct(home, IF(in_clique, -1, salt) AS salt)").alias("unit"),
            F.sum(size("members")).alias("n_members"),
            collect_list(struct("size", "n_shared", "prefix", "members")).alias(
                "groups"
            ),
        )
    )


def _find_candidate_pairs(blocks: DataFrame, threshold_pct: int) -> DataFrame:
    """Return pairs of distinct units that share a prefix token and pass the positional filter.

    The overlap of two sets is at most the number of tokens from their first shared token onward.
    This gives an upper bound (`reach`) on the size of a matching set.
    """
    max_match_size = expr(
        f"(n_shared - place) * {100 + threshold_pct} DIV {threshold_pct} - size"
    )
    postings = (
        blocks.select("unit", inline("groups"))
        .select(
            "unit", "size", "n_shared", posexplode("prefix").alias("place", "token")
        )
        .groupBy("token", "unit")
        .agg(F.min("size").alias("size"), F.max(max_match_size).alias("reach"))
    )
    return (
        postings.alias("a")
        .join(postings.alias("b").hint("merge"), "token")
        .filter("a.unit < b.unit AND a.size <= b.reach AND b.size <= a.reach")
        .selectExpr("a.unit AS unit", "b.unit AS other")
        .distinct()
    )


def _count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between the left and right token sets."""
    flat_tokens = [side.flatten().to_numpy() for side in (left, right)]
    tokens, token_ids = np.unique(np.concatenate(flat_tokens), return_inverse=True)
    token_ids = np.split(token_ids, [len(flat_tokens[0])])
    is_common = np.logical_and(
        *(np.bincount(ids, minlength=len(tokens)) for ids in token_ids)
    )
    token_columns = np.where(is_common, np.cumsum(is_common) - 1, -1)
    n_common = int(is_common.sum())
    sparse_indices = []
    for side, ids in zip((left, right), token_ids):
        order = np.argsort(token_columns[ids])
        sparse_indices.append(
            (
                len(side),
                lengths_to_segment_ids(list_lengths(side))[order],
                token_columns[ids][order],
            )
        )

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_common, _TOKEN_BATCH_SIZE):
        matrices = []
        for n_rows, rows, columns in sparse_indices:
            batch_slice = slice(
                *columns.searchsorted([start, start + _TOKEN_BATCH_SIZE])
            )
            matrices.append(
                np.zeros((n_rows, min(_TOKEN_BATCH_SIZE, n_common - start)), np.float32)
            )
            matrices[-1][rows[batch_slice], columns[batch_slice] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def _is_similar(
    overlap: np.ndarray, size_sums: np.ndarray, threshold_pct: int
) -> np.ndarray:
    return 100 * overlap >= threshold_pct * (size_sums - overlap)


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _join_tile(
    left: pa.StructArray, right: pa.StructArray | None, threshold_pct: int
) -> pa.RecordBatch | None:
    """Find the links between two blocks' groups, or within `left` if `right` is None."""
    sides = (left, left if right is None else right)
    size_sums = np.add.outer(*(side.field("size").to_numpy() for side in sides))
    max_overlap = np.minimum.outer(
        *(side.field("n_shared").to_numpy() for side in sides)
    )
    is_candidate = _count_overlaps(*(side.field("prefix") for side in sides)) > 0
    is_candidate &= _is_similar(max_overlap, size_sums, threshold_pct)
    if not is_candidate.any():
        return None

    members, group_indices = [], []
    for side, has_candidate in zip(
        sides, (is_candidate.any(axis=1), is_candidate.any(axis=0))
    ):
        member_lists = side.field("members").filter(has_candidate)
        members.append(member_lists.flatten())
        group_indices.append(
            np.repeat(np.flatnonzero(has_candidate), list_lengths(member_lists))
        )
    pair_index = np.ix_(*group_indices)
    overlaps = _count_overlaps(*(side.field("tokens") for side in members))
    is_linked = is_candidate[pair_index] & _is_similar(
        overlaps, size_sums[pair_index], threshold_pct
    )

    if right is None:
        nodes, (src, dst) = members[0], np.nonzero(np.triu(is_linked, 1))
    else:
        nodes, (src, dst) = pa.concat_arrays(members), np.nonzero(is_linked)
        dst = dst + len(members[0])
    variants = nodes.field("variant")
    copies = nodes.field("copies").to_numpy()
    n_links = np.bincount(src, copies[dst], len(nodes))
    n_links = (n_links + np.bincount(dst, copies[src], len(nodes))).astype(np.int64)
    roots = variants.take(_find_component_roots(len(nodes), src, dst))
    links = pa.record_batch({"variant": variants, "leader": roots, "n_links": n_links})
    return links.filter(n_links > 0)


def _link_block_pairs(blocks: DataFrame, threshold_pct: int) -> DataFrame:
    def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = zip(batch["groups"], batch["other_groups"])
            results = (
                _join_tile(left.values, right.values, threshold_pct)
                for left, right in tiles
            )
            if links := [result for result in results if result is not None]:
                yield pa.concat_batches(links)

    within_block = blocks.filter("n_members > 1 AND NOT in_clique").select("groups")
    unit_groups = blocks.select("unit", "groups")
    cross_block = (
        _find_candidate_pairs(unit_groups, threshold_pct)
        .join(unit_groups.hint("merge"), "unit")
        .join(unit_groups.toDF("other", "other_groups").hint("merge"), "other")
        .select("groups", "other_groups")
    )
    return cross_block.unionByName(within_block, allowMissingColumns=True).mapInArrow(
        join_tiles, _LINK_SCHEMA
    )


def join_similar_variants(
    variants: DataFrame, threshold_pct: int, block_weight: int = BLOCK_WEIGHT
) -> Snapshot:
    """Self-join materialized token sets on Jaccard similarity of at least `threshold_pct` percent.

    Each input row has a `variant`, a `size`, its `n_shared` ordered `tokens` and a `copies` count.
    Each output row maps a `variant` to a `leader` reachable through similarity links. Together, the
    rows have the same connected components as the full similarity graph. A variant's `n_links`
    values sum to the total `copies` of all other variants directly linked to it.
    """
    with ExitStack() as stack:
        sets = _add_prefix_and_anchor(variants, threshold_pct)
        skewed_anchors = stack.enter_context(
            Snapshot.of(_find_skewed_anchors(sets, block_weight))
        )
        salted = sets.withColumn("salt", lit(0))
        if skewed_anchors.metrics["n_rows"]:
            sets = stack.enter_context(
                Snapshot.of(_assign_cliques(sets, skewed_anchors.rows, threshold_pct))
            ).rows
            salt = pmod(xxhash64("variant"), coalesce("n_salts", lit(1)))
            with_salt_counts = lookup_join(
                sets, _find_skewed_anchors(sets, block_weight), _ANCHOR_KEYS, "left"
            )
            salted = with_salt_counts.withColumn("salt", salt)
        blocks = stack.enter_context(Snapshot.of(_build_blocks(salted)))
        return Snapshot.of(
            _link_block_pairs(blocks.rows, threshold_pct).unionByName(
                _build_clique_links(sets)
            )
        )
