import hashlib
import random
import re
from itertools import zip_longest

from pyspark.sql.functions import col

from lakestage.llm.merkle import (
    fingerprint_documents,
    find_first_difference,
    tree_similarity,
    diff_fingerprints,
    build_merkle_tree,
)
from tests.llm.corpus import to_dataframe
from tests.support import assert_same_rows, collect_tuples


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _sentences(paragraph):
    return re.split(r"(?<=[.!?。])(?=[^.!?。])", paragraph)


def _reference_merkle_root(text):
    sections = [[]]
    for paragraph in (text or "").split("\n"):
        leaves = [
            f"{_sha('sentence' + sentence)}{len(sentence) + 1}"
            for sentence in _sentences(paragraph)
        ]
        sections[-1].append(_sha("paragraph" + ",".join(leaves)))
        if not paragraph or sections[-1][-1][0] in "01":
            sections.append([])
    hashes = [
        _sha("section" + ",".join(paragraphs)) for paragraphs in sections if paragraphs
    ]
    return _sha("document" + ",".join(hashes))


def _reference_comparison(left_text, right_text):
    left_lines = left_text.split("\n")
    right_lines = right_text.split("\n")
    a, b = (
        {sentence for line in lines for sentence in _sentences(line)}
        for lines in (left_lines, right_lines)
    )
    overlap, *totals = (
        sum(len(sentence) + 1 for sentence in sentences) for sentences in (a & b, a, b)
    )
    diff_indices = (
        i
        for i, pair in enumerate(zip_longest(left_lines, right_lines))
        if pair[0] != pair[1]
    )
    return left_text == right_text, 2 * overlap / sum(totals), next(diff_indices, None)


def test_edge_case_roots_match_reference_without_python_udfs(
    odd_docs, odd_rows, no_docs
):
    roots = fingerprint_documents(odd_docs).select("doc_id", "tree.root")
    assert_same_rows(
        roots, [(row.doc_id, _reference_merkle_root(row.text)) for row in odd_rows]
    )
    assert "Python" not in roots._jdf.queryExecution().executedPlan().toString()
    assert collect_tuples(fingerprint_documents(no_docs)) == []


def test_tree_comparison_matches_text_comparison(spark):
    rng, pairs = random.Random(3), []
    base_lines = ["", "a", "é😀?! a.", "..b\r", *map(str, range(12))]
    new_lines = ["", "new. a.", "a"]
    for _ in range(400):
        lines = rng.choices(base_lines, k=rng.randrange(30))
        edited = list(lines)
        pos = rng.randint(0, len(lines))
        edited[pos : pos + rng.randrange(3)] = rng.choices(
            new_lines, k=rng.randrange(3)
        )
        pairs.append(("\n".join(lines), "\n".join(edited)))
    long_text = "\n".join(map(str, range(60_000)))
    pairs.append((long_text, long_text + "!"))

    texts = spark.createDataFrame(pairs, "a string, b string")
    trees = texts.select(*(build_merkle_tree(col(name)).alias(name) for name in "ab"))
    a, b = col("a"), col("b")
    comparisons = trees.select(
        a["root"] == b["root"], tree_similarity(a, b), find_first_difference(a, b)
    )
    assert_same_rows(comparisons, [_reference_comparison(*pair) for pair in pairs])


def test_diff_fingerprints_locates_edits(spark):
    lines = [f"paragraph {n}" for n in range(200)]
    edited = [*lines[:10], "inserted", *lines[10:150], "rewritten", *lines[151:]]
    old = [(1, "\n".join(lines)), (2, "same"), (3, "gone"), (None, "a\nb")]
    new = [(1, "\n".join(edited)), (2, "same"), (2, "same"), (None, "a\nc")]
    old, new = (fingerprint_documents(to_dataframe(spark, rows)) for rows in (old, new))

    assert_same_rows(
        diff_fingerprints(old, new).drop("section"),
        [(1, "added", 10), (1, "added", 151), (1, "removed", 150), (3, "removed", 0)]
        + [(None, "removed", 1), (None, "added", 1)],
    )
    sections = (
        df.filter("doc_id = 1").select("tree.sections.hash") for df in (old, new)
    )
    old_hashes, new_hashes = (df.first()[0] for df in sections)
    assert len(old_hashes) > 15 and len(set(new_hashes) - set(old_hashes)) <= 4
