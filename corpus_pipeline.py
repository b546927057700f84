"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, including extra columns of any name.
Texts are never truncated, and empty input produces empty output.

The stages share executors, whose off-heap memory grows with every stage that sends large text
batches to Python, so each stage reduces the session's Arrow batch size. Because results are lazy,
a stage called on its own leaves that setting in place; `run` restores it.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lakestage.llm import jobs
from lakestage.llm.mixing import mix_documents
from lakestage.llm.near_duplicates import drop_near_duplicates
from lakestage.llm.packing import pack_documents
from lakestage.llm.quality import drop_low_quality, fit_on_documents
from lakestage.llm.secrets import redact_secrets
from lakestage.workspace import (
    Snapshot,
    eager_shuffle_cleanup,
    enable_small_arrow_batches,
    small_arrow_batches,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents with null, empty, short, repetitive or anomalous text.

    The filter depends only on the text, so duplicate rows are kept or dropped together and nulls
    in other columns have no effect.
    """
    enable_small_arrow_batches(spark)
    return drop_low_quality(
        docs, fit_on_documents(docs, jobs.read_labels(spark, sf_dir))
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ID (nulls last) in each cluster.

    Identical rows count as duplicates. Rows without words never match and are all kept.
    """
    enable_small_arrow_batches(spark)
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`. All rows are kept; null text stays null."""
    enable_small_arrow_batches(spark)
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times according to the source mix, shuffled by shard.

    Null is treated as a separate source, rows without words are dropped, and duplicate rows are
    counted individually.
    """
    enable_small_arrow_batches(spark)
    return mix_documents(docs, jobs.MIX_CONFIG).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token IDs and position, keeping duplicates.

    Null or empty text yields only the end token. `assemble_sequences` concatenates the chunks.
    """
    enable_small_arrow_batches(spark)
    return pack_documents(
        docs, jobs.default_tokenizer(), jobs.END_ID, jobs.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_each_copy),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result in the shared directory.

    Once a result is written, the stage's intermediate tables and the previous snapshot are freed.
    """
    docs = jobs.read_documents(spark, sf_dir)
    snapshot = None
    with eager_shuffle_cleanup(spark), small_arrow_batches(spark):
        for _, stage in STAGES:
            snapshot = Snapshot.of_work(
                partial(stage, spark, docs, sf_dir), replacing=snapshot
            )
            docs = snapshot.rows
    return docs
