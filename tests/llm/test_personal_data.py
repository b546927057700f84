"""All personal data in these tests is synthetic."""

import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakestage.llm import jobs
from lakestage.llm.boosting import BoostedTrees
from lakestage.llm.personal_candidates import (
    PREFILTER_PATTERN,
    PATTERN_KINDS,
    find_candidate_spans,
    find_pattern_spans,
)
from lakestage.llm.personal_data import (
    fit_personal_data_model,
    redact_personal_data,
    scan_personal_data,
)
from lakestage.llm.personal_examples import example, generate_examples
from lakestage.llm.spans import mask_spans
from tests.llm.corpus import Doc, to_dataframe
from tests.support import assert_same_rows, collect_tuples

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def _is_valid(kind, value):
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(digits))
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _reference_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if _is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_personal_data_model(generate_examples(spark))


_TEXT_FRAGMENTS = [
    *"@.+- (a1😀٣:",
    "a@b.c",
    "1.2",
    "256",
    "0007",
    "4111",
    "1111",
    "411111111111111",
    " at ",
]


@settings(database=None, deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join))
def test_patterns_match_reference_and_prefilter_has_no_false_negatives(text):
    assert [span[:3] for span in find_pattern_spans(text)] == _reference_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not (
        find_pattern_spans(text) or find_candidate_spans(text)
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(0, 20, (3_000, 4))
    labels = (features[:, 0] > 6) ^ (features[:, 1] > 12)
    trees = BoostedTrees.fit(features[:2_000], labels[:2_000])
    assert (
        np.mean((trees.probabilities(features[2_000:]) > 0.5) == labels[2_000:]) > 0.99
    )


def test_held_out_examples(model):
    examples = [example(number) for number in range(100_000, 101_500)]
    true_positives = [
        mask_spans(t, model.spans(t), "#") == mask_spans(t, s, "#")
        for t, s in examples
        if s
    ]
    false_positives = [
        model.spans(text) != find_pattern_spans(text)
        for text, spans in examples
        if not spans
    ]
    assert np.mean(true_positives) > 0.95 and np.mean(false_positives) < 0.05


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Reach me: ana [at] example [dot] com, thanks", "Reach me: #, thanks"),
        ("Ring (202) 555-0143 or 202-555-0199 today", "Ring # or # today"),
        ("Paid with 4111 1111 1111 1112 yesterday", "Paid with # yesterday"),
        ("Seen from 2001:db8::8a2e:370 twice", "Seen from # twice"),
        ("Born 14.03.1985, SSN 000-12-3456.", "Born #, SSN #."),
        ("Our phone: 2025550143", "Our phone: #"),
        ("Published 14.03.1985 at 12:30:45", None),
        ("Your order 4111111111111112 has shipped", None),
        ("It has 12 345 678 people and pi is 3.14159265358979", None),
    ],
)
def test_detection_uses_format_and_context(model, text, expected):
    assert mask_spans(text, model.spans(text), "#") == (expected or text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "a@", "+1", "a.", "a dot ", "f:"]
)
def test_runs_in_linear_time_on_adversarial_input(model, unit):
    start_time = time.process_time()
    model.spans(unit * 30_000 + " @")
    assert time.process_time() - start_time < 5


def test_edge_case_rows_are_fully_scanned_and_redacted(spark, model, odd_rows, no_docs):
    padding = "😀 " * 300_000
    pii_doc = Doc(99, f"{padding}ana@example.com or (202) 555-0143")
    docs = to_dataframe(spark, [*odd_rows, pii_doc])

    kinds = scan_personal_data(docs, model).select("doc_id", "spans.kind")
    expected_detection = (99, ["email", "likely_phone"])
    assert_same_rows(
        kinds, [*((row.doc_id, []) for row in odd_rows), expected_detection]
    )
    redacted = redact_personal_data(docs, model, "#").select(*Doc._fields)
    assert_same_rows(redacted, [*odd_rows, pii_doc._replace(text=f"{padding}# or #")])
    assert collect_tuples(scan_personal_data(no_docs, model)) == []


def test_untrained_model_falls_back_to_patterns(spark):
    untrained = fit_personal_data_model(generate_examples(spark, 0))
    assert [span.kind for span in untrained.spans("a@example.com (202) 555-0143")] == [
        "email"
    ]


def test_sample_corpus_report(spark, sample_dir, sample_rows):
    report = {
        row[0]: row[1:]
        for row in collect_tuples(jobs.personal_data_scan(spark, sample_dir))
    }
    assert len(report) == len(sample_rows)
    for row in sample_rows:
        *counts, digest, reported_spans = report[row.doc_id]
        spans = _reference_spans(row.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        ]
        assert digest == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert reported_spans.startswith(serialized_spans) and (
            re.search("[0-9]", row.text) or not reported_spans
        )
        for card in re.finditer(r"\b[0-9]{16}\b", row.text):
            assert f"card:{card.start()}:{card.end()}" in reported_spans
