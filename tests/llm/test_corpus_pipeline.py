import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from lakestage.sources.tables import table_path
from lakestage.workspace import Snapshot
from tests.llm.corpus import Doc, to_dataframe, generate_text, words
from tests.support import collect_tuples


def _write_labels(directory, quality_by_id):
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    labels = pa.table([list(quality_by_id), list(quality_by_id.values())], schema)
    pq.write_table(labels, table_path(directory, "labels"))


def test_each_stage_transforms_edge_case_rows(spark, odd_rows, plain_ids, tmp_path):
    # Synthetic test data: one corrupted document and one containing a fake credential.
    corrupted_doc = Doc(90, "### ".join(words(generate_text(90, 200))).upper())
    secret_doc = Doc(91, f"{generate_text(91, 300)} token = madeup123", source="é")
    _write_labels(tmp_path, {90: 0} | dict.fromkeys(range(10, 50), 1))
    docs = to_dataframe(spark, [*odd_rows, corrupted_doc, secret_doc])

    results, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES:
        docs = Snapshot.of(stage(spark, docs, str(tmp_path))).rows
        results.append(docs.toArrow())

    assert all(result.column_names == columns for result in results[:-1])
    filtered, deduped, masked, mixed = (
        [Doc(*r[:5]) for r in collect_tuples(t)] for t in results[:-1]
    )
    assert {row.doc_id for row in filtered} >= {4, 5, 91, None, *range(10, 50)}
    assert not {row.doc_id for row in filtered} & {0, 1, 2, 3, 6, 7, 90}
    duplicated_doc = odd_rows[4]
    assert [row for row in deduped if row.text.startswith(duplicated_doc.text)] == [
        duplicated_doc
    ]
    assert len(deduped) == len(masked) == len(filtered) - 3
    changed_texts = {row.text for row in masked} - {row.text for row in deduped}
    assert changed_texts == {secret_doc.text.replace("madeup123", "[REDACTED]")}
    assert all(row.n_chars == len(row.text) for row in masked)
    assert set(mixed) <= set(masked) and [row.doc_id for row in mixed].count(91) == 3
    assert sum(results[-1]["length"].to_pylist()) == sum(
        len(plain_ids(row.text)) for row in mixed
    )


def test_run_retains_one_snapshot_on_hadoop_only_storage(
    spark, odd_docs, tmp_path, hadoop_only_shared_folder
):
    pq.write_table(odd_docs.toArrow(), table_path(tmp_path, "documents"))
    _write_labels(tmp_path, dict.fromkeys(range(10, 50), 1))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_tuples(packed) and {
        uri.partition(":")[0] for uri in packed.inputFiles()
    } == {"viewfs"}
    assert len(list(hadoop_only_shared_folder.glob("snapshot-*"))) == 1


def test_run_without_documents(spark, no_docs, tmp_path):
    pq.write_table(no_docs.toArrow(), table_path(tmp_path, "documents"))
    _write_labels(tmp_path, {})
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in packed.columns and collect_tuples(packed) == []


def test_lazy_stage_limits_arrow_batch_size(spark, configure):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "64m"})
    docs = spark.range(0, 100, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 20000) text"
    )

    def measure_batches(batches):
        for batch in batches:
            yield batch.drop_columns("text").append_column(
                "held", [batch.nbytes] * len(batch)
            )

    masked = corpus_pipeline.mask_secrets(spark, docs, "").select("doc_id", "text")
    batch_bytes = (
        masked.mapInArrow(measure_batches, "doc_id long, held long")
        .toArrow()["held"]
        .to_pylist()
    )

    assert len(batch_bytes) == 100 and max(batch_bytes) < 3 << 20
