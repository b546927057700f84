from collections import Counter

import pytest

from lakestage.feeds import REPORTS, TWEETS
from lakestage.plans.reports import duckdb_sql as reports_sql
from lakestage.plans.steps import duckdb_sql as steps_sql
from lakestage.plans.steps import lines, loads, reports
from lakestage.plans.tweets.duckdb_sql import STRUCTURE_TWEETS
from tests import by_hand
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    files_in,
    run_sql,
    table_rows,
    collect_tuples,
)

SQL_BY_STEP = {
    reports.select_tables: steps_sql.SELECT_TABLES,
    reports.rename_positional: reports_sql.NAMED_CELLS,
    reports.forward_fill: reports_sql.NUMBERED_ROWS,
    reports.drop_null_keys: steps_sql.DROP_NULL_KEYS,
    reports.fold_records: steps_sql.FOLD_RECORDS,
    reports.concat_ordered: steps_sql.CONCAT_ORDERED,
    reports.first_non_null: steps_sql.FIRST_NON_NULL,
    reports.order_by_key: steps_sql.ORDER_BY_KEY,
    reports.skip_leading_rows: steps_sql.SKIP_LEADING_ROWS,
    reports.union_by_name: steps_sql.UNION_BY_NAME,
    reports.drop_key_column: steps_sql.DROP_KEY_COLUMN,
    reports.remove_spaces: steps_sql.REMOVE_SPACES,
    reports.strip_thousands: steps_sql.STRIP_THOUSANDS,
    reports.clean_text: steps_sql.CLEAN_TEXT,
    lines.normalize_nulls: steps_sql.NORMALIZE_NULLS,
    lines.normalize_id: steps_sql.NORMALIZE_ID,
    lines.parse_timestamp: steps_sql.PARSE_TIMESTAMP,
    lines.coerce_numeric: steps_sql.COERCE_NUMERIC,
    lines.drop_blank_lines: steps_sql.DROP_BLANK_LINES,
    lines.split_fields: steps_sql.SPLIT_FIELDS,
    lines.filter_field_count: steps_sql.FILTER_FIELD_COUNT,
    lines.extract_date: steps_sql.EXTRACT_DATE,
    lines.sanitize_username: steps_sql.SANITIZE_USERNAME,
    lines.sanitize_message: steps_sql.SANITIZE_MESSAGE,
    loads.filter_by_suffix: steps_sql.FILTER_BY_SUFFIX,
}


@pytest.mark.parametrize("step", SQL_BY_STEP)
def test_step_matches_reference_sql(spark, odd_dir, step):
    assert_matches_sql(step(spark, odd_dir), odd_dir, SQL_BY_STEP[step])


def test_documents_without_tables_are_skipped(spark, odd_dir):
    texts = by_hand.routed_texts(table_rows(odd_dir, "landed_files"), REPORTS)
    tables_by_path = {
        path: by_hand.document_tables(text) for path, text in texts.items()
    }
    expected = [
        (path, len(tables)) for path, tables in tables_by_path.items() if tables
    ]
    assert_same_rows(reports.skip_empty_documents(spark, odd_dir), expected)


def test_tweets_round_trip_through_csv(spark, odd_dir):
    expected, counts = [], Counter()
    for source_file, _, output_file, *fields in sorted(
        collect_tuples(run_sql(odd_dir, STRUCTURE_TWEETS))
    ):
        counts[source_file] += 1
        expected.append(
            (output_file, source_file, list(TWEETS.header), counts[source_file], fields)
        )
    assert_same_rows(loads.write_csv(spark, odd_dir), expected)


def test_written_files_are_listed_with_their_sizes(spark, odd_dir, new_lake):
    lake = new_lake()
    listing_df = loads.write_per_source(spark, odd_dir, lake)
    output_files = files_in(lake.structured(TWEETS))
    assert_same_rows(
        listing_df, [(name, len(content)) for name, content in output_files.items()]
    )


def test_load_steps_match_reference_implementation(spark, odd_dir):
    structured_files = table_rows(odd_dir, "structured_files")
    records_by_path = {
        path: records
        for path, _, records in by_hand.structured_records(structured_files, REPORTS)
    }
    headers = {
        path: next(iter(by_hand.read_csv(text)), None)
        for path, _, text in structured_files
    }
    numbered_records = [
        (path, n, *record)
        for path in records_by_path
        for n, record in enumerate(records_by_path[path], 1)
    ]
    accepted_rows = {result.row for *_, result in numbered_records if result.row}

    assert_same_rows(
        loads.trim_headers(spark, odd_dir),
        [
            (path, headers[path] and [name.strip() for name in headers[path]])
            for path in records_by_path
        ],
    )
    assert_same_rows(
        loads.union_files(spark, odd_dir),
        [(path, headers[path], n, fields) for path, n, fields, _ in numbered_records],
    )
    assert_same_rows(
        loads.bind_schema(spark, odd_dir).drop(*REPORTS.schema.names),
        [
            (path, n, *(result.fault or [None] * 3))
            for path, n, _, result in numbered_records
        ],
    )
    assert_same_rows(loads.distinct_rows(spark, odd_dir), accepted_rows)
    existing_rows = set(table_rows(odd_dir, REPORTS.table))
    assert_same_rows(
        loads.upsert_full_row(spark, odd_dir), accepted_rows - existing_rows
    )
