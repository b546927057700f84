from lakestage.plans.reports.jobs import subsidiary_register
from tests.odd_tables import TABLE_HEADER
from tests.support import assert_same_rows, write_tables


def _report(source_file, *names):
    subsidiary_rows = [
        (source_file, 2, n, TABLE_HEADER, [None, name]) for n, name in enumerate(names)
    ]
    return [(source_file, 1, 0, TABLE_HEADER, ["No"]), *subsidiary_rows]


def test_register_keeps_latest_revision_of_each_report(spark, tmp_path, new_lake):
    lake = new_lake()
    batches = [
        _report("Laporan-2025-I-A.pdf", "x", "y", "z")
        + _report("Laporan-2025-II-A.pdf", "kept"),
        _report("Laporan-2025-I-A-r2.pdf", "revised"),
        _report("Laporan-2025-I-A-r1.pdf", "outdated"),
    ]
    for rows in batches:
        register_df = subsidiary_register(
            spark, write_tables(tmp_path, report_rows=rows), lake
        )

    names_df = register_df.select("report_period", "nama")
    assert_same_rows(names_df, [(20251, "revised"), (20252, "kept")])
