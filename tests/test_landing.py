import hashlib
import io
import random
import re
from datetime import datetime
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakestage.feeds import FEEDS, REPORTS, TEMPERATURES
from lakestage.plans.landing import jobs, routing
from lakestage.plans.landing.routing import (
    find_name_conflicts,
    route_delivery,
    route_files,
)
from lakestage.schemas import LANDED_FILES
from lakestage.sinks.raw_zone import describe_file
from lakestage.sinks.stored_table import StoredTable
from lakestage.sources import cuts
from lakestage.sources.contents import csv_records
from lakestage.sources.documents import Table, each_document, read_json_tables
from lakestage.storage import Folder
from tests import by_hand
from tests.support import (
    assert_same_rows,
    files_in,
    local_path,
    table_rows,
    collect_tuples,
    write_tables,
)

NOON = datetime(2026, 3, 1, 12)


def _documents(tables_dir):
    texts = by_hand.routed_texts(table_rows(tables_dir, "landed_files"), REPORTS)
    return {path: by_hand.document_tables(text) for path, text in texts.items()}


def test_raw_zone_stores_routed_files_unchanged(spark, odd_dir, new_lake):
    lake = new_lake()
    jobs.route_landed_files(spark, odd_dir, lake)

    landed_rows = table_rows(odd_dir, "landed_files")
    for feed in FEEDS:
        routed_texts = by_hand.routed_texts(landed_rows, feed)
        expected = {
            path: content for path, _, content in landed_rows if path in routed_texts
        }
        assert files_in(lake.raw / feed.zone) == expected


def test_routing_is_idempotent_and_never_overwrites(spark, tmp_path, new_lake):
    lake = new_lake()
    (local_path((lake.raw / "txt").make()) / "old.txt").write_bytes(b"first")
    input_dir = write_tables(tmp_path, landed_files=[("old.txt", NOON, b"second")])

    for _ in range(2):
        report = collect_tuples(jobs.route_landed_files(spark, input_dir, lake))
        original_digest = hashlib.sha256(b"first").hexdigest()
        assert report == [("old.txt", "txt", "Raw/txt/old.txt", 5, original_digest)]
    assert lake.routed_files().version == 1


def test_routing_leaves_landing_folder_unchanged(spark, tmp_path, new_lake):
    files = {
        "_a.txt": b"a",
        ".b c%.csv": b"b",
        "empty.pdf": b"",
        "D.TXT": b"d",
        "sub/e.txt": b"e",
    }
    (tmp_path / "sub").mkdir()
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    lake = new_lake()
    landing = Folder.at(spark, tmp_path)

    first_run_df = route_files(landing, lake).select("path")
    (tmp_path / "late.txt").write_bytes(b"late")
    second_run_df = route_files(landing, lake).select("path")

    assert_same_rows(first_run_df, [("_a.txt",), (".b c%.csv",), ("empty.pdf",)])
    assert collect_tuples(second_run_df) == [("late.txt",)]
    assert files_in(lake.raw / "txt") == {"_a.txt": b"a", "late.txt": b"late"}
    assert all(
        (tmp_path / name).read_bytes() == content for name, content in files.items()
    )


def test_modified_landing_file_is_reported_as_conflict_once(spark, tmp_path, new_lake):
    lake = new_lake()
    landing = Folder.at(spark, tmp_path)
    (tmp_path / "a.txt").write_bytes(b"first")
    route_files(landing, lake)
    (tmp_path / "a.txt").write_bytes(b"corrected")
    for _ in range(2):
        route_files(landing, lake)

    digests = [
        hashlib.sha256(content).hexdigest() for content in (b"corrected", b"first")
    ]
    conflicts_df = find_name_conflicts(lake).select(
        "landed_path", "sha256", "kept_sha256"
    )
    assert collect_tuples(conflicts_df) == [("a.txt", *digests)]
    assert files_in(lake.raw / "txt") == {"a.txt": b"first"}


@pytest.fixture
def shuffled(spark, configure, monkeypatch):
    """Capture each exchange's input columns on `StoredTable.append`, with auto-broadcast disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    original_append = StoredTable.append
    exchange_columns = []

    def append_spy(table, rows):
        plan = spark._jvm.PythonSQLUtils.explainString(
            rows._jdf.queryExecution(), "formatted"
        )
        exchange_columns.extend(re.findall(r"\) \w*Exchange\nInput (.*)", plan))
        return original_append(table, rows)

    monkeypatch.setattr(StoredTable, "append", append_spy)
    return exchange_columns


@pytest.mark.parametrize("max_paths", [0, 10])
def test_incremental_routing_does_not_shuffle_content(
    spark, new_lake, shuffled, monkeypatch, max_paths
):
    monkeypatch.setattr(routing, "MAX_BROADCAST_PATHS", max_paths)
    lake = new_lake()
    route_files(spark.createDataFrame([("a.txt", NOON, b"first")], LANDED_FILES), lake)
    second_batch = [("a.txt", NOON, b"other"), ("b.txt", NOON, b"new")]
    stored_df = route_files(spark.createDataFrame(second_batch, LANDED_FILES), lake)

    assert shuffled and not any("content" in columns for columns in shuffled)
    assert collect_tuples(stored_df.select("path")) == [("b.txt",)]
    assert collect_tuples(find_name_conflicts(lake).select("landed_path")) == [
        ("a.txt",)
    ]
    assert files_in(lake.raw / "txt") == {"a.txt": b"first", "b.txt": b"new"}


def test_large_batch_with_few_name_conflicts_does_not_shuffle_content(
    spark, new_lake, shuffled, monkeypatch
):
    monkeypatch.setattr(routing, "MAX_BROADCAST_PATHS", 1)
    lake, later = new_lake(), NOON.replace(hour=13)
    files = [
        ("a.txt", later, b"late"),
        ("x/a.txt", NOON, b"early"),
        ("b.txt", NOON, b"alone"),
    ]

    stored_df = route_files(
        spark.createDataFrame(files, LANDED_FILES), lake, subfolders=True
    )

    assert shuffled and not any("content" in columns for columns in shuffled)
    assert_same_rows(stored_df.select("landed_path"), [("x/a.txt",), ("b.txt",)])
    assert files_in(lake.raw / "txt") == {"a.txt": b"early", "b.txt": b"alone"}


@pytest.mark.parametrize("max_paths", [0, 10])
def test_resolves_name_conflicts_across_subfolders(
    spark, new_lake, monkeypatch, max_paths
):
    monkeypatch.setattr(routing, "MAX_BROADCAST_PATHS", max_paths)
    lake, later = new_lake(), NOON.replace(hour=13)
    files = [("b.txt", later, b"2"), ("z/b.txt", NOON, b"1"), ("y/b.txt", NOON, b"1")]
    landed_df = spark.createDataFrame([*files, ("c.TXT", NOON, b"")], LANDED_FILES)

    for kept_file_outcome in ("stored", "repeat"):
        outcomes = {
            "b.txt": "conflict",
            "y/b.txt": kept_file_outcome,
            "z/b.txt": "repeat",
        }
        assert_same_rows(
            route_delivery(landed_df, lake).drop("sha256", "kept_sha256"),
            [
                (path, "Raw/txt/b.txt", outcome, "y/b.txt")
                for path, outcome in outcomes.items()
            ],
        )
    assert collect_tuples(
        find_name_conflicts(lake).select("landed_path", "kept_path")
    ) == [("b.txt", "y/b.txt")]
    assert files_in(lake.raw / "txt") == {"b.txt": b"1"}


def test_reports_fallback_path_for_overlong_filename(spark, tmp_path, new_lake):
    lake = new_lake()
    input_dir = write_tables(tmp_path, landed_files=[("é" * 200 + ".txt", NOON, b"x")])
    raw_path = jobs.route_landed_files(spark, input_dir, lake).first().raw_path
    assert (local_path(lake.zones) / raw_path).read_bytes() == b"x"


def test_decoding_preserves_row_order(spark, tables_dir, new_lake):
    lake = new_lake()
    documents = _documents(tables_dir)
    expected = [
        (path, table_idx, row_idx, table["header"], cells)
        for path, tables in documents.items()
        for table_idx, table in enumerate(tables or [])
        for row_idx, cells in enumerate(table["rows"])
    ]
    assert_same_rows(jobs.decode_report_tables(spark, tables_dir, lake), expected)
    unreadable_paths = [(path,) for path, tables in documents.items() if tables is None]
    assert_same_rows(
        lake.rejected_files(REPORTS).read().select("path"), unreadable_paths
    )


def test_supports_custom_decoder_and_pages(spark, tmp_path):
    @each_document
    def stub_decoder(content, pages):
        return [Table([content.decode()], [[str(page)]]) for page in pages]

    input_dir = write_tables(tmp_path, landed_files=[("a.pdf", NOON, b"head")])
    decoded_df = jobs.decode_report_tables(
        spark, input_dir, decoder=stub_decoder, pages=[3, 5]
    )
    assert_same_rows(
        decoded_df, [("a.pdf", 0, 0, ["head"], ["3"]), ("a.pdf", 1, 0, ["head"], ["5"])]
    )


def test_counts_document_tables(spark, tables_dir):
    expected = [
        (
            (path, False, None, None, False)
            if tables is None
            else (
                path,
                True,
                len(tables),
                sum(len(t["rows"]) for t in tables),
                len(tables) >= 3,
            )
        )
        for path, tables in _documents(tables_dir).items()
    ]
    assert_same_rows(jobs.count_document_tables(spark, tables_dir), expected)


# Synthetic corrupt documents.
@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"\xff[]",
        b"[] []",
        b"[null]",
        b"[" * 100_000,
        b'[{"page": true, "header": [], "rows": []}]',
        b'[{"page": 9, "header": [], "rows": [null]}]',
        b'[{"page": 1, "header": ["\\ud800"], "rows": []}]',
    ],
    ids=lambda content: str(content[:24]),
)
def test_malformed_document_raises_value_error(content):
    with pytest.raises(ValueError):
        read_json_tables(content, [1, 2])


def _inferred_type(values):
    def is_integer(text):
        return (
            re.fullmatch("[+-]?[0-9]+", text.strip())
            and by_hand.whole_number(text) is not None
        )

    if all(map(is_integer, values)):
        return "integer" if values else "empty"
    return "text" if None in map(by_hand.number, values) else "float"


def test_infers_csv_schemas(spark, tables_dir):
    expected = []
    texts = by_hand.routed_texts(table_rows(tables_dir, "landed_files"), TEMPERATURES)
    for path, text in texts.items():
        header, *records = by_hand.read_csv(text or "") or [[]]
        for col_idx, name in enumerate(header):
            fields = (
                by_hand.pad_fields(record, len(header))[col_idx] for record in records
            )
            values = list(filter(by_hand.present, fields))
            counts = len(values), len(records) - len(values)
            expected.append(
                (path, col_idx + 1, name.strip(), _inferred_type(values), *counts)
            )
    assert_same_rows(jobs.infer_csv_schemas(spark, tables_dir), expected)


def test_csv_splits_preserve_records_with_arbitrary_quoting(spark, monkeypatch):
    rng = random.Random(4)
    whole_files = []
    splits = []
    for file_id in range(3_000):
        chars = rng.choices(['"', '"', ",", "\n", "\r", " ", "é"], k=rng.randrange(40))
        content = "".join([rng.choice(["", "\ufeff"]), *chars]).encode()
        monkeypatch.setattr(cuts, "_WINDOW_BYTES", rng.choice([1, 2, 5, 100]))
        metadata = describe_file(
            io.BytesIO(content), is_csv=True, piece_bytes=rng.randint(1, 9)
        )
        whole_files.append((file_id, 0, content))
        for start, end in pairwise([*metadata["piece_starts"], len(content)]):
            header = metadata["csv_header"] + b"\n" if start else b""
            splits.append((file_id, start, header + content[start:end]))

    def parse_records(files):
        table = pa.table(list(zip(*files, strict=True)), ["path", "start", "content"])
        rows = collect_tuples(csv_records(spark.createDataFrame(table), spread=False))
        return [(path, header, fields) for path, _, header, _, fields in sorted(rows)]

    assert len(splits) > 2 * len(whole_files) and parse_records(
        splits
    ) == parse_records(whole_files)


@settings(database=None, deadline=None)
@given(st.text("aé\r\n"), st.integers(1, 9))
def test_text_splits_preserve_lines(text, split_bytes):
    content = text.encode()
    offsets = describe_file(io.BytesIO(content), False, split_bytes)["piece_starts"]
    splits = [content[start:end] for start, end in pairwise([*offsets, len(content)])]
    assert [
        line for split in splits for line in split.splitlines(True)
    ] == content.splitlines(True)
