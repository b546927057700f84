import tracemalloc
from unittest.mock import Mock

import pyarrow as pa
import pytest

from lakestage.operators.tasks import map_files
from lakestage.plans.landing.routing import route_files
from lakestage.plans.reports.structure import structure_reports
from lakestage.schemas import BINARY, LONG, columns
from lakestage.sources.documents import json_tables

MB = 1 << 20


def _run_task(map_fn, schema, batch):
    """Run a `map_files` task and return its `number` values and peak Python memory in bytes."""
    mock_df = Mock()
    map_files(mock_df, map_fn, schema)
    task = mock_df.mapInArrow.call_args.args[0]
    tracemalloc.start()
    try:
        numbers = [
            number
            for output in task(iter([batch]))
            for number in output["number"].to_pylist()
        ]
        return numbers, tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_task_memory_is_bounded_for_large_input():
    sizes = [0] * 600 + [MB // 2] * 50 + [3 * MB] + [MB // 2] * 50
    batch = pa.record_batch({"content": [bytes(size) for size in sizes]})

    numbers, peak_bytes = _run_task(
        lambda f: {"number": len(f["content"])}, columns(number=LONG), batch
    )

    assert numbers == sizes and peak_bytes < 8 * MB


def test_task_memory_is_bounded_for_large_output():
    batch = pa.record_batch({"number": range(100)})
    schema = columns(number=LONG, content=BINARY)

    numbers, peak_bytes = _run_task(
        lambda _: {"content": bytes(MB // 2)}, schema, batch
    )

    assert numbers == list(range(100)) and peak_bytes < 8 * MB


@pytest.fixture
def refusing_large_batches(spark, configure, monkeypatch):
    """Fail any task that receives an Arrow batch of 3 MB or more."""
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "64m"})
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_size(batch):
        if batch.nbytes >= 3 * MB:
            raise MemoryError(f"A batch of {batch.nbytes} bytes")
        return batch

    def map_with_size_check(df, task, schema):
        return original_map_in_arrow(
            df, lambda batches: task(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_size_check)


@pytest.fixture
def many_reports(spark):
    """Return 20 MB of synthetic, unparseable reports in a single partition."""
    return spark.range(0, 200, 1, 1).selectExpr(
        "concat(id, '.pdf') path",
        "TIMESTAMP_NTZ '2026-03-01 12:00:00' modified_at",
        "binary(repeat('?', 100000)) content",
    )


def test_files_are_routed_in_small_batches(
    many_reports, new_lake, refusing_large_batches
):
    routed_df = route_files(many_reports, new_lake())
    assert routed_df.filter("n_bytes = 100000").count() == 200


def test_reports_are_decoded_in_small_batches(many_reports, refusing_large_batches):
    _, rejected_df = structure_reports(many_reports, json_tables)
    assert rejected_df.count() == 200
