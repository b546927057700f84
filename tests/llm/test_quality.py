from collections import Counter

import numpy as np
import pytest

from lakestage.llm import jobs, quality
from lakestage.llm.calibration import calibrate_thresholds
from lakestage.llm.isolation_forest import IsolationForest
from lakestage.llm.quality import drop_low_quality, fit_on_documents, evaluate_quality
from tests.llm.corpus import Doc, to_dataframe, generate_text, words
from tests.support import assert_same_rows, collect_tuples

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id long, quality int"


def _reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)
    n_chars = sum(map(len, tokens))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        n_chars,
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_forest_isolates_outliers_even_in_a_constant_feature():
    inliers = np.column_stack(
        [np.random.default_rng(0).normal(0.5, 0.05, 500), np.zeros(500)]
    )
    forest = IsolationForest.fit(inliers)
    inlier_score, near_inlier_score, outlier_score, constant_outlier_score = (
        forest.scores(np.array([[0.5, 0], [0.5, 0.001], [1.5, 0], [0.5, 0.5]]))
    )
    assert (
        inlier_score < near_inlier_score < 0.55
        and min(outlier_score, constant_outlier_score) > forest.scores(inliers).max()
    )


def test_calibration_uses_gap_midpoint_and_weighted_errors(spark):
    rows = [("gap", 0.2, False), ("gap", 0.8, True)]
    rows += [("mixed", 0.3, True), ("mixed", 0.5, False), ("mixed", 1.0, True)]
    scored = spark.createDataFrame(
        rows, "kind string, score double, is_positive boolean"
    )
    assert calibrate_thresholds(scored, 2.0) == pytest.approx(
        {"gap": 0.5, "mixed": 0.75}, abs=0.002
    )


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [
            (None, 0),
            (10, None),
            (90, 1),
            (90, 0),
            (777, 1),
            *((n, 1) for n in range(10, 50)),
        ],
    ],
    ids=["unlabelled", "odd labels"],
)
def test_edge_case_rows(spark, odd_rows, labels):
    # Synthetic text, deliberately corrupted for this test.
    corrupted_doc = Doc(90, "$$$ ".join(words(generate_text(90, 200))).upper())
    rows = [
        *odd_rows,
        corrupted_doc,
        Doc(91, generate_text(91, 49)),
        Doc(92, generate_text(92, 50)),
    ]

    report = evaluate_quality(
        to_dataframe(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    ).toArrow()

    expected = [(row.doc_id, *_reference_counts(row.text)) for row in rows]
    assert_same_rows(
        collect_tuples(report.select(["doc_id", *COUNT_COLUMNS])), expected
    )
    kept_ids = {row["doc_id"] for row in report.to_pylist() if row["kept"]}
    assert kept_ids >= {4, 5, 92, None, *range(10, 50)} and not kept_ids & {
        0,
        1,
        2,
        7,
        90,
        91,
    }


@pytest.mark.parametrize(
    ("good_ids", "max_labels"),
    [(range(10, 30), 100), (range(10, 30), 0), ([1], 100)],
    ids=["few labels", "many labels", "no usable good label"],
)
def test_filter_matches_quality_report(
    spark, odd_rows, monkeypatch, good_ids, max_labels
):
    monkeypatch.setattr(quality, "_MAX_BROADCAST_LABELS", max_labels)
    # Synthetic text, deliberately corrupted for this test.
    docs = to_dataframe(
        spark, [*odd_rows, Doc(90, "$$$ ".join(words(generate_text(90, 200))).upper())]
    )
    labels = spark.createDataFrame(
        [(90, 0), (31, None), *((n, 1) for n in good_ids)], LABELS_SCHEMA
    )

    model = fit_on_documents(docs, labels)
    report = evaluate_quality(docs, labels)

    assert model.forest and model.threshold == report.first().threshold
    expected = collect_tuples(report.filter("kept").select("doc_id"))
    assert_same_rows(drop_low_quality(docs, model).select("doc_id"), expected)


def test_empty_input(spark, no_docs):
    assert (
        collect_tuples(
            evaluate_quality(no_docs, spark.createDataFrame([], LABELS_SCHEMA))
        )
        == []
    )


def test_sample_corpus_counts_match_reference(spark, sample_dir, sample_rows):
    expected = [(row.doc_id, *_reference_counts(row.text)) for row in sample_rows]
    assert_same_rows(
        jobs.quality_rules(spark, sample_dir).select("doc_id", *COUNT_COLUMNS), expected
    )


def test_predicts_held_out_labels(spark, sample_dir):
    labels = jobs.read_labels(spark, sample_dir)
    report = evaluate_quality(
        jobs.read_documents(spark, sample_dir), labels.filter("doc_id % 2 = 0")
    )
    held_out = report.filter("NOT base_failed").join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(collect_tuples(held_out.select("quality", "kept")))
    assert (
        confusion_matrix[1, True] >= 50 * confusion_matrix[1, False]
        and confusion_matrix[1, True] > 100
    )
    assert (
        confusion_matrix[0, False] >= 10 * confusion_matrix[0, True]
        and confusion_matrix[0, False] > 5
    )
