"""Detect missing quarterly reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    explode,
    floor,
    isnull,
    lit,
    sequence,
    when,
)

from lakestage.plans.reports.register import is_valid_report_name, parse_report_keys
from lakestage.plans.reports.structure import (
    get_decoded_statuses,
    get_document_statuses,
)
from lakestage.sources.documents import REPORT_PAGES, Decoder
from lakestage.workspace import checkpoint_with_metrics


def list_known_documents(
    report_rows_df: DataFrame, landed_df: DataFrame, decoder: Decoder
) -> DataFrame:
    """Return `source_file` and `status` (null if unreadable) for decoded and landed reports."""
    files_df = landed_df.filter(is_valid_report_name(col("path")))
    file_names_df = files_df.select(col("path").alias("source_file"))
    statuses_df = get_document_statuses(report_rows_df).drop("count")
    readable_df = statuses_df.unionByName(
        get_decoded_statuses(decoder(files_df, REPORT_PAGES))
    )
    return readable_df.unionByName(file_names_df, allowMissingColumns=True)


def _quarter_to_period(quarter: Column) -> Column:
    return (floor(quarter / 4) * 10 + quarter % 4 + 1).cast("int")


def find_missing_quarters(documents_df: DataFrame) -> DataFrame:
    """Return the quarters for which an issuer has no document with status `ok` in any revision.

    A report is expected for every quarter from the issuer's first to the latest across all issuers.
    """
    period = col("report_period")
    quarter = col("quarter")
    reported_df, metrics = checkpoint_with_metrics(
        documents_df.filter(is_valid_report_name(col("source_file")))
        .withColumns(parse_report_keys())
        .groupBy(
            "issuer_code", (floor(period / 10) * 4 + period % 10 - 1).alias("quarter")
        )
        .agg(
            count_distinct("source_file").alias("n_documents"),
            bool_or(col("status") == "ok").alias("is_usable"),
        ),
        latest=F.max(quarter),
    )
    expected_df = (
        reported_df.groupBy("issuer_code")
        .agg(sequence(F.min(quarter), lit(metrics["latest"] or 0)).alias("quarters"))
        .select("issuer_code", explode("quarters").alias("quarter"))
    )
    running_window = Window.partitionBy("issuer_code").orderBy(quarter)
    return (
        expected_df.join(reported_df, ["issuer_code", "quarter"], "left")
        .withColumn(
            "last_usable", F.max(when(col("is_usable"), quarter)).over(running_window)
        )
        .filter(~col("last_usable").eqNullSafe(quarter))
        .select(
            "issuer_code",
            _quarter_to_period(quarter).alias("report_period"),
            when(isnull("n_documents"), "undelivered")
            .otherwise("rejected")
            .alias("reason"),
            coalesce("n_documents", lit(0)).alias("n_documents"),
            _quarter_to_period(col("last_usable")).alias("last_usable_period"),
        )
    )
