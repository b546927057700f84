"""Tests for the CSV files written to the structured zone."""

from datetime import datetime

from pyspark.sql.functions import col, lit

from lakestage.feeds import REPORTS, TEMPERATURES, TWEETS
from lakestage.plans.reports.jobs import structure_financials
from lakestage.plans.temperatures import by_header
from lakestage.plans.temperatures.jobs import (
    structure_csv_by_header,
    structure_temperatures,
)
from lakestage.plans.tweets.jobs import structure_tweets
from lakestage.sinks.csv_files import read_blocks, write_per_source
from lakestage.storage import Folder
from tests import by_hand
from tests.odd_tables import TABLE_HEADER
from tests.support import assert_same_rows, files_in, collect_tuples, write_tables

NOON = datetime(2026, 3, 1, 12)


def test_report_is_repaired_and_written(spark, tmp_path, new_lake):
    # Synthetic report data.
    raw_rows = [
        [None, "orphan"],
        ["0", "residue"],
        ["10", None, "Teh", "Bali", None, "Tidak\rAktif", "42"],
        ["2", "PT Contoh", "Jasa", "Jawa", None, "Aktif", "1.234.567"],
        [None, "Satu", "angkut", "Timur", "2011"],
    ]
    rows = [
        ("a.pdf.pdf", 1, n, TABLE_HEADER, cells) for n, cells in enumerate(raw_rows)
    ]
    rows += [
        (
            "a.pdf.pdf",
            2,
            0,
            TABLE_HEADER,
            ["11", 'PT\r"Dua"', "Jasa, angkut", None, "2008.0"],
        )
    ]
    rows += [("short.pdf", 1, 0, TABLE_HEADER, ["1"])]
    rows += [
        ("narrow.pdf", table_idx, 0, TABLE_HEADER[1:], ["1"]) for table_idx in (1, 2)
    ]
    lake = new_lake()

    for _ in range(2):
        structure_financials(spark, write_tables(tmp_path, report_rows=rows), lake)

    assert files_in(lake.structured(REPORTS)) == {
        "a.csv.csv": b"Nama,Kegiatan Usaha,Lokasi,Tahun Komersil,Status Operasi,Jumlah Aset,"
        b"Satuan,Mata Uang,Persentase (%)\n"
        b"PT Contoh Satu,Jasaangkut,Jawa,2011,Aktif,1234567,,,\n"
        b",Teh,Bali,,Tidak Aktif,42,,,\n"
        b'"PT ""Dua""","Jasa, angkut",,2008.0,,,,,\n'
    }
    rejected_df = lake.rejected_files(REPORTS).read()
    assert_same_rows(
        rejected_df, [("short.pdf", "lacks_table"), ("narrow.pdf", "wrong_width")]
    )


def test_temperature_output_files_match_returned_rows(spark, tables_dir, new_lake):
    lake, expected = new_lake(), {}
    for source_file, _, *fields in sorted(
        collect_tuples(structure_temperatures(spark, tables_dir, lake))
    ):
        record = ["" if field is None else str(field) for field in fields]
        expected.setdefault(source_file, [list(TEMPERATURES.header)]).append(record)

    output_files = files_in(lake.structured(TEMPERATURES))
    assert {
        name: by_hand.read_csv(data.decode()) for name, data in output_files.items()
    } == expected


def test_csv_is_cleaned_by_column_name_and_header_is_preserved(
    spark, tmp_path, new_lake
):
    header = b'noted_date,"a,b",,id,id\n'
    files = {
        "a.csv": header
        + b'8-3-2026 2:30, 007 ,NA, x , y \n\nsoon,"""",, \n1,2,3,4,5,6\n',
        "bare.csv": b"\xef\xbb\xbfid,noted_date",
        "other.csv": b"id, noted_date\n1,2",
        "latin.csv": b"id,noted_date\n\xe9,",
        "empty.csv": b"",
        "sub/b.csv": header,
    }
    lake = new_lake()
    landed_files = [(path, NOON, content) for path, content in files.items()]
    input_dir = write_tables(tmp_path, landed_files=landed_files)

    for _ in range(2):
        records_df = structure_csv_by_header(spark, input_dir, lake)

    expected = [
        ["2026-03-08 02:30:00", " 007 ", None, "x", " y "],
        [None, '"', None, "", None],
    ]
    expected.append(None)
    column_names = ["noted_date", "a,b", "", "id", "id"]
    assert_same_rows(
        records_df,
        [("a.csv", n, column_names, fields) for n, fields in enumerate(expected, 1)],
    )
    assert files_in(by_header.output_folder(lake)) == {
        "a.csv": header + b'2026-03-08 02:30:00, 007 ,,x, y \n,"""",,,\n',
        "bare.csv": b"id,noted_date\n",
    }
    assert dict(collect_tuples(by_header.rejected_files(lake).read())) == {
        "other.csv": "header_lacks_noted_date",
        "latin.csv": "not_utf8",
        "empty.csv": "header_lacks_id",
    }
    rejected_df = by_header.refused_records(lake).read()
    assert collect_tuples(rejected_df) == [
        ("a.csv", 3, "too_many_fields", list("123456"))
    ]


def test_rerun_overwrites_only_its_own_outputs(spark, tmp_path, new_lake):
    def make_line(source_file, text):
        return source_file, 1, NOON, f"[2030-01-02 03:04:05] | @ana_b | {text}"

    lake = new_lake()
    # Synthetic tweets.
    initial_lines = [
        make_line("a.txt", "old"),
        make_line("b.txt", "é😀_x\n"),
        make_line("c.txt", "old"),
    ]
    for lines in (
        initial_lines,
        [make_line("a.txt", "new"), make_line("c.txt", "lost | to a pipe")],
    ):
        structure_tweets(spark, write_tables(tmp_path, tweet_lines=lines), lake)

    assert files_in(lake.structured(TWEETS)) == {
        "a.csv": b"Date,Username,Tweet\n2030-01-02,  ana_b , new\n",
        "b.csv": b"Date,Username,Tweet\n2030-01-02,  ana_b ,    x \n",
        "c.csv": b"Date,Username,Tweet\n",
    }


def _write_numbers(spark, output_dir, source_file, n_rows):
    df = spark.range(1, n_rows + 1, 1, 4).withColumn("source_file", lit(source_file))
    records_df = df.withColumn("record", col("id").cast("string"))
    return write_per_source(records_df, output_dir, TEMPERATURES, "id")


def _expected_numbers_csv(n_rows):
    lines = [",".join(TEMPERATURES.header), *range(1, n_rows + 1)]
    return "".join(f"{line}\n" for line in lines).encode()


def test_large_source_writes_single_file_and_rerun_preserves_other_files(
    spark, tmp_path, eager_skew_splitting
):
    output_dir = Folder.at(spark, tmp_path)
    long_name = "a.csv.part-000001".ljust(236, "0") + ".csv"
    blocks = _write_numbers(spark, output_dir, "a.csv", 250_000)
    _write_numbers(spark, output_dir, long_name, 3)
    assert files_in(output_dir) == {
        "a.csv": _expected_numbers_csv(250_000),
        long_name: _expected_numbers_csv(3),
    }
    assert (
        read_blocks(blocks, output_dir).filter("record_no = fields[0]").count()
        == 250_000
    )

    _write_numbers(spark, output_dir, "a.csv", 2)
    assert files_in(output_dir) == {
        "a.csv": _expected_numbers_csv(2),
        long_name: _expected_numbers_csv(3),
    }


def test_sources_with_same_output_name_are_concatenated_in_order(
    spark, tmp_path, new_lake
):
    positions = [("a.txt.txt", 1), ("a.csv.txt", 100_001), ("a.csv.txt", 2)]
    lines = [
        (name, line_no, NOON, f"|{name[2:5]}|{line_no}") for name, line_no in positions
    ]
    lake = new_lake()
    structure_tweets(spark, write_tables(tmp_path, tweet_lines=lines), lake)
    assert files_in(lake.structured(TWEETS)) == {
        "a.csv.csv": b"Date,Username,Tweet\n,csv,2\n,csv,100001\n,txt,1\n"
    }


def test_source_name_cannot_cause_path_traversal(spark, tmp_path):
    output_dir = Folder.at(spark, tmp_path / "zone")
    for name in ("../escaped.csv", "..", "é" * 300 + ".csv"):
        _write_numbers(spark, output_dir, name, 1)
    assert list(files_in(output_dir).values()) == [_expected_numbers_csv(1)] * 3
    assert [entry.name for entry in tmp_path.iterdir()] == ["zone"]
