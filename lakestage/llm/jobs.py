"""Jobs that run the corpus operators with production settings on a directory of tables.

Jobs read `documents` (`doc_id`, `text`, `source`) and `labels` (`doc_id`, `quality`), and return
per-document reports with counts and digests instead of raw text and token ids.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    lit,
    sha2,
    size,
)

from lakestage.llm import personal_candidates, secrets
from lakestage.llm.mixing import MixConfig, plan_mix
from lakestage.llm.near_duplicates import cluster_near_duplicates
from lakestage.llm.packing import pack_documents
from lakestage.llm.personal_data import fit_personal_data_model, scan_personal_data
from lakestage.llm.personal_examples import generate_examples
from lakestage.llm.quality import evaluate_quality
from lakestage.llm.sharding import assign_shards
from lakestage.llm.spans import format_spans
from lakestage.llm.token_store import ids_checksum, read_tokens, write_tokens
from lakestage.sources.tables import table_path
from lakestage.workspace import scratch_folder

END_ID = 1
SEQUENCE_TOKENS = 4096
N_SHARDS = 8
MIX_CONFIG = MixConfig(
    weigh=lambda sources: [1 + idx % 3 for idx in range(len(sources))]
)


def default_tokenizer() -> str:
    """Return the path to the word-level BPE vocabulary under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the `documents` table with all its columns."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the manual quality labels, which cover a subset of the documents."""
    return spark.read.parquet(table_path(tables_dir, "labels"))


def _build_span_report(
    scanned_df: DataFrame, pattern_kinds: Sequence[str]
) -> DataFrame:
    """Report each document's count per pattern, a digest of the pattern spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return scanned_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the credential spans detected in each document."""
    scanned_df = secrets.scan_secrets(read_documents(spark, tables_dir))
    return _build_span_report(scanned_df, secrets.PATTERN_KINDS)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's rule statistics and whether it passes the quality filter."""
    quality_df = evaluate_quality(
        read_documents(spark, tables_dir), read_labels(spark, tables_dir)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly", "threshold"
    )


def jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and number of direct matches."""
    clusters_df = cluster_near_duplicates(read_documents(spark, tables_dir))
    return clusters_df.select("doc_id", "n_shingles", "component_id", "n_links")


def minimax_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size.

    `grown_shard`, the assignment after adding a shard, is null because all shard boundaries move
    when the shard count changes.
    """
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    return assign_shards(read_documents(spark, tables_dir), N_SHARDS, checksum).select(
        "doc_id",
        "size",
        col("payload").alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_files(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Write the corpus as token ids, then read it back and report per-document checksums.

    `path` defaults to the shared scratch folder.
    """
    path = path or scratch_folder(spark, "tokens").uri
    write_tokens(read_documents(spark, tables_dir), path, default_tokenizer(), END_ID)
    checksum = ids_checksum(col("ids")).alias("ids_crc32")
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", checksum)


def personal_data_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the personal data (PII) spans detected in each document."""
    model = fit_personal_data_model(generate_examples(spark))
    scanned_df = scan_personal_data(read_documents(spark, tables_dir), model)
    return _build_span_report(scanned_df, personal_candidates.PATTERN_KINDS)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's sampled word count and the shards its copies are assigned to."""
    plan_df = plan_mix(read_documents(spark, tables_dir), MIX_CONFIG)
    return (
        plan_df.groupBy("row_no", "doc_id", "size", "source_size", "target")
        .agg(
            (count("shard") * col("size")).alias("taken"),
            array_join(array_sort(collect_list("shard")), ",").alias("shards"),
        )
        .drop("row_no")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the training sequence and offset of every document chunk."""
    docs_df = read_documents(spark, tables_dir)
    return pack_documents(
        docs_df, default_tokenizer(), END_ID, SEQUENCE_TOKENS, keep_ids=False
    )
