"""Jobs that process `landed_files`. Writes go to `lake`, which defaults to a new scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from lakestage.feeds import REPORTS, TEMPERATURES, Feed
from lakestage.lake import Lake
from lakestage.plans.landing import inspection, routing
from lakestage.sources import documents
from lakestage.sources.tables import read_lines, read_table
from lakestage.workspace import checkpoint_eagerly, small_arrow_batches


def _read_landed_feed(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    return read_lines(spark, tables_dir, "landed_files").filter(
        routing.belongs_to(feed)
    )


def route_landed_files(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Copy text, CSV and PDF files to their raw zones, and report each landed file's destination."""
    lake = lake or Lake.scratch(spark)
    landed_files = read_table(spark, tables_dir, "landed_files")
    routing.route_files(landed_files, lake)
    return routing.build_routing_report(landed_files, lake.routed_files().read())


def decode_report_tables(
    spark: SparkSession,
    tables_dir: str,
    lake: Lake | None = None,
    decoder: documents.Decoder = documents.json_tables,
    pages: documents.Pages = documents.REPORT_PAGES,
) -> DataFrame:
    """Decode landed reports into ordered table rows, recording unreadable documents as rejected."""
    lake = lake or Lake.scratch(spark)
    files = _read_landed_feed(spark, tables_dir, REPORTS)
    with small_arrow_batches(spark):
        decoded = checkpoint_eagerly(decoder(files, pages))
    lake.rejected_files(REPORTS).insert_absent(documents.unreadable_documents(decoded))
    return documents.document_rows(decoded)


def count_document_tables(
    spark: SparkSession,
    tables_dir: str,
    decoder: documents.Decoder = documents.json_tables,
) -> DataFrame:
    """Count the tables in each landed report to detect empty, incomplete and unreadable documents."""
    files = _read_landed_feed(spark, tables_dir, REPORTS)
    return inspection.count_tables_per_document(decoder(files, documents.REPORT_PAGES))


def infer_csv_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer each landed CSV file's column names and types, as loading by position hides schema drift."""
    return inspection.profile_csv_columns(
        _read_landed_feed(spark, tables_dir, TEMPERATURES)
    )


def duplicate_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List duplicate files delivered under a different name, each with the path of its original."""
    return inspection.find_duplicate_files(
        read_table(spark, tables_dir, "landed_files")
    )
