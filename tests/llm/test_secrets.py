"""All credentials in these tests are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakestage.llm import jobs, secrets
from lakestage.llm.secrets import redact_secrets, scan_secrets, secret_spans
from tests.llm.corpus import Doc, to_dataframe
from tests.support import assert_same_rows, collect_tuples

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def _reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in (
            ("assign", ASSIGNMENT_PATTERN, 2, 6),
            ("access", "AKIA[A-Z0-9]+", 0, 20),
            ("hex", "[0-9a-f]+", 0, 24),
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def _literals(text):
    return [
        text[span.start : span.end]
        for span in secret_spans(text)
        if span.kind == "literal"
    ]


_TEXT_FRAGMENTS = [
    "token",
    "API_KEY",
    "to\u212aen",
    " ",
    "=",
    ":",
    '"',
    "'",
    "AKIA",
    "ABCD1234",
    "😀",
    "\n",
]


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*_TEXT_FRAGMENTS, "0123abcdef99", "abc", "<", "</", ">", "+", "$", "("]
        )
    )
)
def test_patterns_match_reference(parts):
    text = "".join(parts)
    assert [
        span[:3] for span in secret_spans(text) if span.kind != "literal"
    ] == _reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('a = "made!"\nb = a + "up#42"\nself.db_password = b', ["made!", "up#42"]),
        ('x = "old#value1"\nx = "new#value2"\npwd = x', ["new#value2"]),
        ('BASE=m4de!up\nexport DB_PASS="${BASE}-2"', ["m4de!up", "-2"]),
        ("$a = 'mu#1'; $dbPass = $a . 'mu#2';", ["mu#1", "mu#2"]),
        ('{"clientSecret": "m@de up", "name": "m@de up"}', ["m@de up"]),
        ("db:\n  passphrase: m4de!up\n  host: a1.example", ["m4de!up"]),
        ('signing_key: str = ("made " "up 1")', ["made ", "up 1"]),
        ("privateKey := `made\nup 1`", ["made\nup 1"]),
        ("<db><password> m4de!up </password></db>", ["m4de!up"]),
        ('<add key="ApiToken" value="m4de!up"/>', ["m4de!up"]),
        ("define('DB_PASSWORD', 'm4de!up');", ["m4de!up"]),
        ("tool --password m4de!up --user some1.else", ["m4de!up"]),
        ('url = "Server=a;Pwd=m4de!up;Port=1"', ["m4de!up"]),
        ("url = postgres://ana:m4de!up@db.example:5432/x", ["m4de!up"]),
        ('"user" = "ana"\n"db.pass" = "m4de!up"', ["m4de!up"]),
        ('pwd = getenv("DB_PASS", "m4de!up")', ["m4de!up"]),
        ("Don't share it. Note: pwd = 'm4de!up'", ["m4de!up"]),
        (
            'password_file = "/etc/made/up1"\nbypass = "m4de!up"\ngreeting = "m4de!up"',
            [],
        ),
        (
            'pwd = read("a1.txt")\ndb_pass = "${FROM_VAULT}"\npassphrase = "<your words>"',
            [],
        ),
        ("The key: patience. A pass: mountains. if pwd == 'm4de!up'", []),
    ],
)
def test_detects_literals_propagated_to_sensitive_names(text, expected):
    assert _literals(text) == expected
    assert re.search(secrets._PREFILTER_PATTERN, text)


@pytest.mark.parametrize(
    "unit", ["a=", "a:", 'a="', "a = a + a\n", "<a>", "a=`", "-", "://a:"]
)
def test_runs_in_linear_time_on_adversarial_input(unit):
    start_time = time.process_time()
    secret_spans('a = "m4de!up"\n' + unit * 40_000 + "\npwd = a")
    assert time.process_time() - start_time < 5


def test_edge_case_rows_are_fully_scanned_and_redacted(spark, odd_rows, no_docs):
    padding = "😀 " * 300_000
    secret_doc = Doc(
        99,
        f"{padding}token = '{'ab12' * 8}' AKIA{'MADEUP00' * 2} v = 'm4de!up'; pwd = v",
    )
    docs = to_dataframe(spark, [*odd_rows, secret_doc])

    kinds = scan_secrets(docs).select("doc_id", "spans.kind")
    expected_detection = (99, ["assign", "hex", "access", "literal"])
    assert_same_rows(
        kinds, [*((row.doc_id, []) for row in odd_rows), expected_detection]
    )

    redacted = redact_secrets(docs, mask="#")
    assert redacted.columns == docs.columns
    expected_doc = secret_doc._replace(text=f"{padding}token = '#' # v = '#'; pwd = v")
    assert_same_rows(redacted.select(*Doc._fields), [*odd_rows, expected_doc])
    assert collect_tuples(scan_secrets(no_docs)) == []


def test_sample_corpus_report(spark, sample_dir, sample_rows):
    expected = []
    for row in sample_rows:
        spans = _reference_spans(row.text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                row.doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(jobs.secret_scan(spark, sample_dir), expected)
