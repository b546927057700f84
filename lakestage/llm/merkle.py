"""Merkle tree document fingerprints over paragraphs and sections, using only Spark built-ins.

Paragraphs are delimited by line feeds. A section ends after a blank paragraph or at a
content-defined boundary (about one paragraph in eight, chosen by its hash), so texts without blank
lines also have sections. An edit therefore changes only the affected branches, even if it inserts
paragraphs. Leaves are sentences, so single-paragraph texts can still match partially.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    concat,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from lakestage.operators.joins import lookup_join

_HASH_CHARS = 64
# The matches cover the whole paragraph; a blank paragraph yields a single empty match.
_SENTENCE_PATTERN = r"[^.!?。]++[.!?。]*+|[.!?。]++|\A\z"
# Selects hashes starting with 2 of the 16 hex digits.
_SECTION_BOUNDARY_THRESHOLD = "2"


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once instead of once per array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def _hash_node(level: str, content: Column) -> Column:
    """Hash `content` prefixed with its level, so raw text cannot collide with an internal node."""
    return sha2(concat(lit(level), content), 256)


def _build_leaf(sentence: Column) -> Column:
    """Concatenate a sentence's hash and its weight (length in code points plus one)."""
    return concat(
        _hash_node("sentence", sentence), (length(sentence) + 1).cast("string")
    )


def _leaf_weight(leaf: Column) -> Column:
    return substr(leaf, lit(_HASH_CHARS + 1)).cast("long")


def _build_paragraph_node(text: Column) -> Column:
    def build_node(leaves: Column) -> Column:
        digest = _hash_node("paragraph", array_join(leaves, ","))
        return struct(digest.alias("hash"), leaves.alias("leaves"))

    return _let(
        transform(regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0), _build_leaf),
        build_node,
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def mark_boundary(paragraph: Column, idx: Column) -> Column:
        is_blank = _leaf_weight(paragraph["leaves"][0]) == 1
        is_last = idx == size(paragraphs) - 1
        return when(
            (paragraph["hash"] < _SECTION_BOUNDARY_THRESHOLD) | is_blank | is_last,
            idx + 1,
        )

    def build_section(start: Column, end: Column) -> Column:
        children = transform(sequence(start, end - 1), lambda idx: get(paragraphs, idx))
        digest = _hash_node("section", array_join(children["hash"], ","))
        return struct(
            digest.alias("hash"), start.alias("first"), children.alias("paragraphs")
        )

    def split_at_boundaries(ends: Column) -> Column:
        return zip_with(
            F.slice(array_prepend(ends, 0), 1, size(ends)), ends, build_section
        )

    return _let(
        F.filter(transform(paragraphs, mark_boundary), lambda end: end.isNotNull()),
        split_at_boundaries,
    )


def build_merkle_tree(text: Column) -> Column:
    """Build a Merkle tree as a struct of `root` hash and `sections`, treating null text as empty.

    Each section has a `hash`, the index of its `first` paragraph and its `paragraphs`, each of
    which has a `hash` and `leaves`. Roots are equal if and only if the texts are equal.
    """

    def build_root(sections: Column) -> Column:
        root = _hash_node("document", array_join(sections["hash"], ","))
        return struct(root.alias("root"), sections.alias("sections"))

    paragraphs = split(coalesce(text, lit("")), "\n")
    return _let(
        _let(transform(paragraphs, _build_paragraph_node), _build_section_nodes),
        build_root,
    )


def tree_similarity(left_tree: Column, right_tree: Column) -> Column:
    """Return the length-weighted Dice similarity of two trees' sentences, from 0 to 1.

    Duplicate sentences count once, and sentence order is ignored.
    """

    def get_distinct_leaves(tree: Column) -> Column:
        return array_distinct(
            flatten(flatten(tree["sections"]["paragraphs"])["leaves"])
        )

    def sum_weights(leaves: Column) -> Column:
        return aggregate(
            leaves, lit(0).cast("long"), lambda total, leaf: total + _leaf_weight(leaf)
        )

    def compute_dice(pair: Column) -> Column:
        return (
            2
            * sum_weights(array_intersect(pair[0], pair[1]))
            / sum_weights(flatten(pair))
        )

    similarity = _let(
        array(get_distinct_leaves(left_tree), get_distinct_leaves(right_tree)),
        compute_dice,
    )
    return when(left_tree["root"] == right_tree["root"], 1.0).otherwise(similarity)


def find_first_difference(left_tree: Column, right_tree: Column) -> Column:
    """Return the zero-based index of the first differing paragraph, or null if the trees match."""

    def find_mismatch(left: Column, right: Column) -> Column:
        are_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
        return (array_position(are_equal, False) - 1).cast("int")

    def find_in_section(idx: Column) -> Column:
        left = get(left_tree["sections"], idx)
        right = get(right_tree["sections"], idx)
        offset = find_mismatch(left["paragraphs"]["hash"], right["paragraphs"]["hash"])
        return coalesce(left["first"], right["first"]) + coalesce(offset, lit(0))

    section_idx = find_mismatch(
        left_tree["sections"]["hash"], right_tree["sections"]["hash"]
    )
    return when(
        left_tree["root"] != right_tree["root"], _let(section_idx, find_in_section)
    )


def fingerprint_documents(docs_df: DataFrame) -> DataFrame:
    """Return `doc_id` and the Merkle `tree` of the full text for every row, without a shuffle.

    Null text is treated as empty, and runtime is linear in text length. Duplicate rows and null
    ids are preserved, and other columns are ignored.
    """
    return docs_df.select("doc_id", build_merkle_tree(col("text")).alias("tree"))


def diff_fingerprints(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two stored results of `fingerprint_documents` without reading the texts.

    Each row has a `doc_id`, a `change` (`removed` or `added`), and the `section` and `paragraph`
    indices of a paragraph present in only one version. Sections are exploded only for documents
    whose roots differ, and paragraphs only for sections whose hashes differ. Rows with the same
    id, including null, are treated as parts of one document.
    """

    def filter_unmatched(dfs: list[DataFrame]) -> list[DataFrame]:
        join_keys = ["doc_id", "hash"]
        pairs = zip(dfs, reversed(dfs))
        return [
            lookup_join(df, other_df.select(join_keys).distinct(), join_keys, "anti")
            for df, other_df in pairs
        ]

    root_dfs = [
        df.selectExpr("doc_id", "tree.root AS hash", "tree.sections")
        for df in (old_df, new_df)
    ]
    section_dfs = [
        df.selectExpr("doc_id", "posexplode(sections) AS (section, node)").select(
            "doc_id", "section", "node.*"
        )
        for df in filter_unmatched(root_dfs)
    ]
    paragraph_dfs = [
        df.drop("hash").selectExpr("*", "posexplode(paragraphs.hash) AS (place, hash)")
        for df in filter_unmatched(section_dfs)
    ]
    removed_df, added_df = (
        df.selectExpr(
            "doc_id", f"'{change}' AS change", "section", "first + place AS paragraph"
        )
        for change, df in zip(("removed", "added"), filter_unmatched(paragraph_dfs))
    )
    return removed_df.union(added_df)
