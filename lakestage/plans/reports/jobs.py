"""Company report jobs. Jobs that write output use `lake`, defaulting to a new scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from lakestage.feeds import REPORTS
from lakestage.lake import Lake
from lakestage.plans.reports import (
    assets,
    audits,
    holdings,
    ownership,
    spelling,
    structure,
)
from lakestage.plans.reports.coverage import list_known_documents, find_missing_quarters
from lakestage.plans.reports.register import REGISTER, build_register, upsert_register
from lakestage.sources.documents import Decoder, json_tables
from lakestage.sources.tables import read_table
from lakestage.workspace import checkpoint_eagerly


def _read_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_rows")


def _load_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_register(_read_report_rows(spark, tables_dir))


def structure_financials(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Transform reports into cleaned subsidiary rows and write one CSV file per report."""
    lake = lake or Lake.scratch(spark)
    report_rows = _read_report_rows(spark, tables_dir)
    statuses = checkpoint_eagerly(structure.get_document_statuses(report_rows))
    lake.rejected_files(REPORTS).insert_absent(
        structure.get_rejected_documents(statuses)
    )
    subsidiaries = checkpoint_eagerly(
        structure.build_subsidiary_rows(report_rows, statuses=statuses)
    )
    structure.write_subsidiaries(subsidiaries, lake.structured(REPORTS))
    return subsidiaries


def repair_wrapped_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reassemble records that span multiple table rows, without filtering or cleaning them."""
    return structure.reassemble_records(_read_report_rows(spark, tables_dir))


def check_table_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the subsidiary tables that do not have ten columns, with their actual headers."""
    return audits.find_malformed_tables(_read_report_rows(spark, tables_dir))


def preview_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first five decoded rows of each report's first subsidiary table."""
    return audits.preview_wrapped_tables(_read_report_rows(spark, tables_dir))


def audit_report_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each report and summarize the orphan rows and first record dropped during repair."""
    return audits.audit_documents(_read_report_rows(spark, tables_dir))


def record_number_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find gaps in record numbers, which indicate subsidiaries lost during decoding."""
    return audits.find_record_number_gaps(_read_report_rows(spark, tables_dir))


def missing_reports(
    spark: SparkSession, tables_dir: str, decoder: Decoder = json_tables
) -> DataFrame:
    """List the quarters for which an issuer's report was never delivered, or was rejected."""
    landed_files = read_table(spark, tables_dir, "landed_files")
    return find_missing_quarters(
        list_known_documents(
            _read_report_rows(spark, tables_dir), landed_files, decoder
        )
    )


def subsidiary_register(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert reports into the typed subsidiary register, replacing earlier revisions."""
    table = (lake or Lake.scratch(spark)).table("subsidiary_register", REGISTER)
    upsert_register(table, _load_register(spark, tables_dir))
    return table.read()


def issuer_asset_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum gross and ownership-weighted subsidiary assets per issuer, quarter and currency."""
    return assets.compute_asset_totals(_load_register(spark, tables_dir))


def top_subsidiaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the three largest subsidiaries of each report, per currency."""
    return assets.get_largest_subsidiaries(_load_register(spark, tables_dir))


def stray_asset_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag asset values that do not use their report's majority unit and are likely off by 1,000x."""
    return assets.find_inconsistent_units(_load_register(spark, tables_dir))


def business_location_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count subsidiaries per quarter by line of business and region, with all subtotals."""
    return assets.build_business_region_cube(_load_register(spark, tables_dir))


def subsidiary_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the holdings each issuer added, removed or changed since its previous report."""
    return holdings.detect_holding_changes(_load_register(spark, tables_dir))


def ownership_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse the quarterly reports into one validity range per unchanged stake."""
    return holdings.build_stake_history(_load_register(spark, tables_dir))


def ownership_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find every company that an issuer owns, directly or through other issuers."""
    report_rows = _read_report_rows(spark, tables_dir)
    return ownership.compute_indirect_holdings(build_register(report_rows), report_rows)


def company_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group companies connected by any reported holding, including joint ventures."""
    report_rows = _read_report_rows(spark, tables_dir)
    return ownership.find_corporate_groups(build_register(report_rows), report_rows)


def restore_business_spelling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each staged line of business to a preferred spelling, restoring spaces where known."""
    return spelling.get_preferred_spellings(
        read_table(spark, tables_dir, REPORTS.table)
    )


def similar_subsidiary_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find pairs of staged company names that differ only by formatting or a single typo."""
    return spelling.find_similar_names(read_table(spark, tables_dir, REPORTS.table))


def resolve_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propose a canonical name for each staged company, resolving spacing variants and typos."""
    return spelling.resolve_canonical_names(
        read_table(spark, tables_dir, REPORTS.table)
    )


def restore_cut_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore locations truncated during record repair, using the company's other rows."""
    return spelling.resolve_truncated_locations(
        read_table(spark, tables_dir, REPORTS.table)
    )
