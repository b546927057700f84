"""Track changes in each issuer's holdings between reports.

Each window partition has at most one row per quarter, regardless of the number of subsidiaries.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from lakestage.functions.text import lower_ascii
from lakestage.operators.joins import lookup_join
from lakestage.plans.reports.register import REPORT_KEY
from lakestage.workspace import checkpoint_eagerly


def _holding_window() -> WindowSpec:
    return Window.partitionBy("issuer_code", "company_key").orderBy("report_period")


def _build_holdings(register: DataFrame) -> DataFrame:
    """Return the first row per report and company, with the issuer's previous and next periods.

    `was_listed` and `stays_listed` flag whether the company appears in the previous and next report.
    """
    first_row = min_by(struct("persentase", "status_operasi"), "row_pos").alias("first")
    holdings = checkpoint_eagerly(
        register.groupBy(*REPORT_KEY, "company_key")
        .agg(first_row)
        .select(*REPORT_KEY, "company_key", "first.*")
    )
    issuer_window = Window.partitionBy("issuer_code").orderBy("report_period")
    reports = (
        holdings.select(*REPORT_KEY)
        .distinct()
        .withColumn("previous_period", lag("report_period").over(issuer_window))
        .withColumn("next_period", lead("report_period").over(issuer_window))
    )

    def is_adjacent(offset_expr: Column, period_col: str) -> Column:
        return coalesce(
            offset_expr.over(_holding_window()) == col(period_col), lit(False)
        )

    return lookup_join(
        holdings.filter(isnotnull("company_key")), reports, REPORT_KEY
    ).withColumns(
        {
            "was_listed": is_adjacent(lag("report_period"), "previous_period"),
            "stays_listed": is_adjacent(lead("report_period"), "next_period"),
        }
    )


def _previous_value(col_name: str) -> Column:
    return when(col("was_listed"), lag(col_name).over(_holding_window()))


def detect_holding_changes(register: DataFrame) -> DataFrame:
    """Return the holdings added, removed or changed in each report since the issuer's previous one."""
    holdings = _build_holdings(register).withColumns(
        {
            "stake_before": _previous_value("persentase"),
            "status_before": _previous_value("status_operasi"),
        }
    )
    stake = col("persentase")
    status = col("status_operasi")
    null_value = lit(None)
    same_status = lower_ascii(status).eqNullSafe(lower_ascii("status_before"))
    is_unchanged = stake.eqNullSafe(col("stake_before")) & same_status

    def build_change_struct(**fields: Column) -> Column:
        return struct(*(value.alias(name) for name, value in fields.items()))

    upsert_event = build_change_struct(
        report_period=col("report_period"),
        company_key=col("company_key"),
        previous_period=col("previous_period"),
        change_kind=when(~col("was_listed"), "added").when(~is_unchanged, "changed"),
        old_stake=col("stake_before"),
        new_stake=stake,
        old_status=col("status_before"),
        new_status=status,
    )
    removal_event = build_change_struct(
        report_period=col("next_period"),
        company_key=col("company_key"),
        previous_period=col("report_period"),
        change_kind=when(~col("stays_listed"), "removed"),
        old_stake=stake,
        new_stake=null_value,
        old_status=status,
        new_status=null_value,
    )
    changes = holdings.select("issuer_code", inline(array(upsert_event, removal_event)))
    return changes.dropna(subset=["report_period", "previous_period", "change_kind"])


def build_stake_history(register: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per holding, merging consecutive reports with the same stake."""
    same_stake = col("was_listed") & col("persentase").eqNullSafe(
        _previous_value("persentase")
    )
    with_range_starts = _build_holdings(register).withColumn(
        "start", when(~same_stake, col("report_period"))
    )
    return (
        with_range_starts.withColumn(
            "from_period", F.max("start").over(_holding_window())
        )
        .groupBy("issuer_code", "company_key", "from_period")
        .agg(
            F.max("report_period").alias("to_period"),
            F.max("persentase").alias("persentase"),
            count("*").alias("n_reports"),
            bool_or(isnull("next_period")).alias("is_current"),
        )
    )
