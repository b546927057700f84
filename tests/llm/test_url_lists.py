"""Tests for URL blocklists and allowlists. All sites and list entries are synthetic."""

import random
from datetime import date, datetime

from pyspark.sql.functions import lit

from lakestage.llm.url_lists import ACTIONS, classify_captures, build_validity_intervals
from tests.support import assert_same_rows, collect_tuples

ENTRIES_SCHEMA = (
    "pattern string, action string, category string, listed_on date, expires_on date"
)
CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"


def _day(day_of_month):
    return date(2026, 3, day_of_month)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("A.example.", "block", "spam", _day(1), None),
        ("https://a.example/", "remove", None, _day(5), None),
        ("a.example", "block", "scam", _day(9), _day(11)),
        ("a.example", "allow", None, _day(9), None),
        ("a.example", "allow", None, _day(20), None),
        ("a.example", "allow", None, _day(20), None),
        ("b.example/x/", "block", None, _day(3), _day(3)),
        *[(None, "block", None, _day(1), None), ("/x", "block", None, _day(1), None)],
        *[
            ("c.example", "ban", None, _day(1), None),
            ("c.example", "block", None, None, None),
        ],
    ]
    assert_same_rows(
        build_validity_intervals(spark.createDataFrame(entries, ENTRIES_SCHEMA)),
        [
            ("a.example", "block", "spam", _day(1), _day(5)),
            ("a.example", "block", "scam", _day(9), _day(11)),
            ("a.example", "allow", None, _day(20), None),
        ],
    )


def test_classifies_edge_case_captures(spark):
    entries = [
        ("a.example", "block", None, _day(8), _day(10)),
        ("a.example/ok", "allow", None, _day(1), None),
        ("[::1]", "block", None, _day(1), None),
    ]
    # This local time falls in the DST gap of the test session's time zone.
    dst_gap_time = datetime(2026, 3, 8, 2, 30)
    expected = [
        *[("HTTPS://me:x@WWW.A.example.:8080/b?c=/ok#d", dst_gap_time, False)] * 2,
        (f"//{'x.' * 20_000}a.example{'/y' * 20_000}", dst_gap_time, False),
        ("http://[::1]:80/", dst_gap_time, False),
        ("a.example/okay", datetime(2026, 3, 8), False),
        ("a.example//ok/", dst_gap_time, True),
        ("a.example", datetime(2026, 3, 7, 23, 59, 59), True),
        ("a.example", datetime(2026, 3, 10), True),
        ("http://nota.example/a.example", dst_gap_time, True),
        ("http://a.example@b.example", dst_gap_time, True),
        *[
            ("a.example", None, True),
            (None, dst_gap_time, True),
            ("", dst_gap_time, True),
        ],
    ]
    colliding_cols = dict.fromkeys(["kept", "pattern", "visit", "verdict"], lit(7))
    captures_df = spark.createDataFrame(
        [row[:2] for row in expected], CAPTURES_SCHEMA
    ).withColumns(colliding_cols)
    entries_df = spark.createDataFrame(entries, ENTRIES_SCHEMA)

    classified_df = classify_captures(captures_df, entries_df).select(
        "url", "fetched_at", "kept", "visit"
    )

    assert_same_rows(classified_df, [(*row, 7) for row in expected])
    assert collect_tuples(
        classify_captures(captures_df, entries_df.limit(0)).select("kept").distinct()
    ) == [(True,)]
    assert collect_tuples(classify_captures(captures_df.limit(0), entries_df)) == []


def _reference_rule_match(entries, host, path, as_of_date):
    """Replay the entries in order and return the most specific active match as (pattern, action)."""
    action_by_pattern = {}
    for pattern, action, _, listed_on, expires_on in sorted(
        entries,
        key=lambda entry: (entry[3], ACTIONS.index(entry[1]), entry[4] or date.max),
    ):
        if listed_on <= as_of_date:
            action_by_pattern[pattern] = (
                action != "remove" and as_of_date < (expires_on or date.max) and action
            )
    matches = [
        (len(domain), len(pattern), pattern, action)
        for pattern, action in action_by_pattern.items()
        for domain in [pattern.partition("/")[0]]
        if action
        and f".{host}".endswith(f".{domain}")
        and f"{domain}{path}/".startswith(f"{pattern}/")
    ]
    return max(matches)[2:] if matches else (None, None)


def test_join_matches_reference_implementation(spark, eager_skew_splitting):
    rng = random.Random(1)
    hosts = [
        "example",
        "a.example",
        "a.example",
        "w.a.example",
        "wa.example",
        "v.w.a.example",
    ]
    paths = ["", "", "/x", "/xy", "/x/y", "/x/y/z"]
    days = [_day(n) for n in range(1, 29)]
    entries = [
        (rng.choice(hosts[:-1]) + rng.choice(paths[:-1]), rng.choice(ACTIONS), None)
        + (rng.choice(days), rng.choice([None, rng.choice(days)]))
        for _ in range(90)
    ]
    visits = [
        (rng.choice(hosts), rng.choice(paths), rng.choice(days)) for _ in range(1_500)
    ]
    captures = [
        (f"http://{host}{path}", datetime(2026, 3, d.day, 23))
        for host, path, d in visits
    ]

    classified_df = classify_captures(
        spark.createDataFrame(captures, CAPTURES_SCHEMA),
        spark.createDataFrame(entries, ENTRIES_SCHEMA),
    )

    expected = [
        (*capture, *_reference_rule_match(entries, *visit))
        for capture, visit in zip(captures, visits)
    ]
    assert_same_rows(
        classified_df.select("url", "fetched_at", "pattern", "action"), expected
    )
