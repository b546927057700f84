"""Build the typed subsidiary register by issuer and quarter from each report's latest revision."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    find_in_set,
    isnull,
    lit,
    split_part,
    substr,
    substring_index,
)
from pyspark.sql.types import StructType

from lakestage.functions.text import normalize_name
from lakestage.operators.groups import GroupWindows, apply_per_group
from lakestage.operators.joins import lookup_join
from lakestage.operators.records import parse_and_validate_types
from lakestage.plans.reports.structure import (
    structure_documents,
    extract_subsidiary_cells,
)
from lakestage.schemas import FINANCIAL_STATEMENT, INT, LONG, STRING, columns
from lakestage.sinks.stored_table import StoredTable

REPORT_KEY = ["issuer_code", "report_period"]
REGISTER = StructType(
    [
        *columns(issuer_code=STRING, report_period=INT, row_pos=LONG),
        *columns(source_file=STRING, company_key=STRING),
        *FINANCIAL_STATEMENT,
    ]
)

_QUARTERS = ("I", "II", "III", "IV")
_PREFIX = "Laporan-"
_REPORT_NAME_PATTERN = (
    rf"\A{_PREFIX}\d{{4}}-({'|'.join(_QUARTERS)})-[A-Z]+(-r[1-9])?\.pdf\z"
)


def _report() -> Column:
    """Extract the `YEAR-QUARTER-CODE` part of the filename, shared by all revisions of a report."""
    stem = substring_index(substring_index("source_file", ".", 1), "-r", 1)
    return substr(stem, lit(len(_PREFIX) + 1))


def is_valid_report_name(filename: Column) -> Column:
    """Check whether a filename encodes a quarter, an issuer and an optional revision."""
    return filename.rlike(_REPORT_NAME_PATTERN)


def parse_report_keys() -> dict[str, Column]:
    """Parse `issuer_code` and `report_period` from a valid report filename in `source_file`."""
    year, quarter, issuer = (split_part(_report(), lit("-"), lit(n)) for n in (1, 2, 3))
    quarter_number = find_in_set(quarter, lit(",".join(_QUARTERS)))
    return {
        "issuer_code": issuer,
        "report_period": year.try_cast(INT) * 10 + quarter_number,
    }


def _revision_sort_key() -> Column:
    """Return a string sort key for revisions, which is empty for the original report."""
    return split_part("source_file", lit("-r"), lit(2))


def build_register(report_rows: DataFrame) -> DataFrame:
    """Return the rows of the latest valid report revision for each issuer and quarter.

    `report_period` encodes the year and quarter, e.g. 20253 for Q3 2025. Values that fail type
    conversion become null and their rows are kept. `company_key` identifies a subsidiary across
    reports regardless of spacing or punctuation in its name.
    """

    def select_latest_revision(cells: DataFrame, windows: GroupWindows) -> DataFrame:
        rows = structure_documents(cells, windows, ["report", "source_file"])
        rows = windows.totals(rows, ["report"], latest=F.max(_revision_sort_key()))
        return rows.filter(_revision_sort_key() == col("latest"))

    valid_name_rows = report_rows.filter(is_valid_report_name(col("source_file")))
    cells = extract_subsidiary_cells(valid_name_rows).withColumn("report", _report())
    key_exprs = parse_report_keys() | {"company_key": normalize_name("nama")}
    typed_rows = parse_and_validate_types(
        apply_per_group(cells, ["report"], select_latest_revision), FINANCIAL_STATEMENT
    )
    return typed_rows.withColumns(key_exprs).select(*REGISTER.names)


def upsert_register(table: StoredTable, register: DataFrame) -> None:
    """Upsert each report, replacing its existing rows unless they come from a later revision."""
    stored_revisions = (
        table.read()
        .groupBy(*REPORT_KEY)
        .agg(F.max(_revision_sort_key()).alias("stored_revision"))
    )
    is_current = isnull("stored_revision") | (
        _revision_sort_key() >= col("stored_revision")
    )
    table.merge(
        lookup_join(register, stored_revisions, REPORT_KEY, "left").filter(is_current),
        REPORT_KEY,
    )
