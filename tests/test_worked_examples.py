"""Tests with hand-calculated expected results. All companies and tweets are fictional."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import raise_error, when

from lakestage.functions.aggregates import concat_ordered
from lakestage.operators.groups import MAX_GROUP_ROWS_SETTING
from lakestage.plans.reports import jobs as reports
from lakestage.plans.reports import structure as report_structure
from lakestage.plans.temperatures import jobs as temperatures
from lakestage.plans.tweets import jobs as tweets
from lakestage.plans.tweets import structure as tweet_structure
from tests.odd_tables import TABLE_HEADER
from tests.support import assert_same_rows, write_tables


def _make_timestamp(hour, minute=0):
    return datetime(2026, 3, 8, hour, minute)


def _report(file_name, owner, *holdings):
    rows = [(file_name, 0, 0, ["Butir", "Isian"], ["Nama Emiten", owner])]
    rows += [(file_name, 1, 0, TABLE_HEADER, ["No", "Nama"])]
    for row_no, (company, status, stake) in enumerate(holdings):
        cells = [
            str(row_no),
            company,
            None,
            None,
            None,
            status,
            None,
            None,
            None,
            stake,
        ]
        rows.append((file_name, 2, row_no, TABLE_HEADER, cells))
    return rows


@pytest.fixture(scope="module")
def examples_dir(tmp_path_factory):
    bima = ("PT Bima", "Aktif", "50")
    citra = ("PT Citra", "Aktif", "10")
    owned_by_bima = [("PT Citra", None, "50"), ("PT Aru", None, "5")]
    report_rows = [
        *_report("Laporan-2024-IV-A.pdf", "PT Aru", bima, citra),
        *_report("Laporan-2025-I-A.pdf", "PT Aru", ("pt. bima", "AKTIF", "50")),
        *_report("Laporan-2025-IV-A.pdf", "PT Aru", ("PT Bima", "Aktif", "60"), citra),
        *_report("Laporan-2025-IV-B.pdf", "PT Bima", *owned_by_bima),
        ("Laporan-2025-II-A.pdf", 1, 0, TABLE_HEADER, ["1"]),
    ]
    valid_content = json.dumps(
        [{"page": 1, "header": TABLE_HEADER, "rows": [["1"]]}] * 3
    ).encode()
    landed_files = {
        "Laporan-2025-II-A.pdf": b"[]",
        "Laporan-2025-II-A-r1.pdf": b"\xff",
        "Laporan-2025-II-B.pdf": b"",
        "Laporan-2025-III-B-r2.pdf": valid_content,
        "old/Laporan-2026-I-A.pdf": valid_content,
    }
    readings = [
        (_make_timestamp(1), 12.0, "Out"),
        (_make_timestamp(1, 30), 31.0, "In"),
        (_make_timestamp(1, 30), 29.0, "In"),
    ]
    readings += [
        (_make_timestamp(2), 33.0, " in"),
        (_make_timestamp(2, 1), 30.0, "In"),
        (_make_timestamp(2, 30), 32.0, "In"),
    ]
    readings += [(_make_timestamp(7), 35.0, "In")]
    locations = [
        "Nusa Tenggara",
        "Nusa Tenggara",
        "Nusa Tenggara Barat",
        "Bali",
        "Balikpapan",
    ]
    locations += ["Jawa", "Jawa Barat", "Jawa Timur", "Riau", "Riau Daratan"]
    return write_tables(
        tmp_path_factory.mktemp("examples"),
        report_rows=report_rows,
        landed_files=[
            (path, _make_timestamp(0), content)
            for path, content in landed_files.items()
        ],
        warehouse_temperature=[("id", "hall", *reading) for reading in readings],
        financial_statement=[
            ("PT Aru", None, location, *[None] * 6) for location in locations
        ],
    )


EXPECTED = {
    reports.subsidiary_changes: [
        ("A", 20251, "ptcitra", 20244, "removed", 10.0, None, "Aktif", None),
        ("A", 20254, "ptbima", 20251, "changed", 50.0, 60.0, "AKTIF", "Aktif"),
        ("A", 20254, "ptcitra", 20251, "added", None, 10.0, None, "Aktif"),
    ],
    reports.ownership_history: [
        ("A", "ptbima", 20244, 20251, 50.0, 2, False),
        ("A", "ptbima", 20254, 20254, 60.0, 1, True),
        ("A", "ptcitra", 20244, 20244, 10.0, 1, False),
        ("A", "ptcitra", 20254, 20254, 10.0, 1, True),
        ("B", "ptcitra", 20254, 20254, 50.0, 1, True),
        ("B", "ptaru", 20254, 20254, 5.0, 1, True),
    ],
    reports.ownership_chains: [
        ("ptaru", "ptbima", 1, 60.0),
        ("ptaru", "ptcitra", 1, 30.0),
        ("ptbima", "ptaru", 1, 5.0),
        ("ptbima", "ptcitra", 1, 50.0),
    ],
    reports.missing_reports: [
        ("A", 20252, "rejected", 2, 20251),
        ("A", 20253, "undelivered", 0, 20251),
        ("B", 20252, "rejected", 1, None),
    ],
    reports.restore_cut_locations: [
        ("ptaru", "Nusa Tenggara", "Nusa Tenggara Barat", 2),
        ("ptaru", "Riau", "Riau Daratan", 1),
    ],
    temperatures.heat_excursions: [
        ("hall", _make_timestamp(1, 30), _make_timestamp(2), 2, 33.0),
        ("hall", _make_timestamp(2, 30), _make_timestamp(2, 30), 1, 32.0),
        ("hall", _make_timestamp(7), _make_timestamp(7), 1, 35.0),
    ],
    temperatures.inside_outside_gap: [
        ("hall", _make_timestamp(1, 30), 31.0, _make_timestamp(1), 12.0, 19.0),
        ("hall", _make_timestamp(2), 33.0, _make_timestamp(1), 12.0, 21.0),
        ("hall", _make_timestamp(2, 1), 30.0, None, None, None),
        ("hall", _make_timestamp(2, 30), 32.0, None, None, None),
        ("hall", _make_timestamp(7), 35.0, None, None, None),
    ],
    temperatures.hourly_temperature_grid: [
        *(
            ("hall", "out", _make_timestamp(1 + n), 12.0, _make_timestamp(1), n)
            for n in range(4)
        ),
        ("hall", "in", _make_timestamp(1), 31.0, _make_timestamp(1, 30), 0),
        *(
            ("hall", "in", _make_timestamp(2 + n), 32.0, _make_timestamp(2, 30), n)
            for n in range(4)
        ),
        *(
            ("hall", "in", _make_timestamp(7 + n), 35.0, _make_timestamp(7), n)
            for n in range(4)
        ),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, examples_dir, job):
    assert_same_rows(job(spark, examples_dir), EXPECTED[job])


def test_missing_reports_returns_no_rows_for_empty_input(spark, empty_dir):
    assert_same_rows(reports.missing_reports(spark, empty_dir), [])


def _strict_concat_ordered(value, order, **options):
    """Wrap `concat_ordered` to raise an error if a value starting with "stray" is aggregated."""
    checked_value = when(value.startswith("stray"), raise_error("gathered")).otherwise(
        value
    )
    return concat_ordered(checked_value, order, **options)


def test_orphan_rows_and_rejected_documents_are_not_concatenated(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(
        report_structure._FIELD_AGGREGATORS, "nama", _strict_concat_ordered
    )
    rows = [("a.pdf", 1, n, TABLE_HEADER, [None, "stray"]) for n in range(-20_000, 0)]
    rows += _report("a.pdf", "PT Aru", ("PT Bima", None, None))
    rows += [("short.pdf", 1, n, TABLE_HEADER, ["1", "stray"]) for n in range(20_000)]
    tables_dir = write_tables(tmp_path, report_rows=rows)

    assert_same_rows(
        reports.structure_financials(spark, tables_dir).select("nama"), [("PT Bima",)]
    )
    audit_df = reports.audit_report_documents(spark, tables_dir).select(
        "orphan_rows", "dropped_nama"
    )
    assert_same_rows(audit_df, [(20_000, "Nama"), (None, None)])


def test_orphan_tweet_lines_are_not_concatenated(
    spark, tmp_path, monkeypatch, configure
):
    configure({MAX_GROUP_ROWS_SETTING: 5_000})
    monkeypatch.setattr(tweet_structure, "concat_ordered", _strict_concat_ordered)
    values = [*["stray\n"] * 20_000, "|u|one\n", "two\n", "three\n", "\n", "stray"]
    lines = [
        ("a.txt", line_no, _make_timestamp(0), value)
        for line_no, value in enumerate(values, 1)
    ]
    rejoined_df = tweets.rejoin_broken_tweet_lines(
        spark, write_tables(tmp_path, tweet_lines=lines)
    )
    assert_same_rows(rejoined_df, [("a.txt", 20_001, 3, "one two three ")])
