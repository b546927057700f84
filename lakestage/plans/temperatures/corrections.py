"""Detect and upsert corrections: readings resent with the same ID but different values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    struct,
    when,
)

from lakestage.feeds import TEMPERATURES
from lakestage.lake import Lake
from lakestage.plans.staging.loading import get_rejected_records
from lakestage.plans.temperatures.structure import FIELDS, validate_readings
from lakestage.workspace import Snapshot

_VALUE_COLUMNS = [name for name in FIELDS if name != "id"]


def find_conflicting_ids(staged_df: DataFrame) -> DataFrame:
    """Return IDs with multiple staged versions and the columns that differ between them."""

    def name_if_conflicting(name: str) -> Column:
        is_partially_null = count(name).between(1, count("*") - 1)
        return when(is_partially_null | (F.min(name) != F.max(name)), name)

    versions = staged_df.filter(isnotnull("id")).groupBy(*FIELDS).count()
    stats_by_id = versions.groupBy("id").agg(
        count("*").alias("n_versions"),
        F.sum("count").alias("n_rows"),
        concat_ws(",", *map(name_if_conflicting, _VALUE_COLUMNS)).alias("differing"),
    )
    return stats_by_id.filter(col("n_versions") > 1)


def upsert_by_id(raw_df: DataFrame, lake: Lake) -> None:
    """Upsert the latest received record for each ID, replacing all staged rows with that ID.

    Records with a missing ID or an unparseable temperature are quarantined.
    """
    reason = coalesce("reason", when(isnull("id"), "missing_id"))
    rejection_columns = {
        "reason": reason,
        "fields": when(reason.isNotNull(), col("fields")),
    }
    latest_record = F.max(
        struct("received_at", "path", "record_no", *_VALUE_COLUMNS)
    ).alias("last")
    with Snapshot.of(
        validate_readings(raw_df).withColumns(rejection_columns)
    ) as validated:
        lake.refused_records(TEMPERATURES).insert_absent(
            get_rejected_records(validated.rows)
        )
        latest_df = (
            validated.rows.filter(isnull("reason")).groupBy("id").agg(latest_record)
        )
        lake.staging(TEMPERATURES).merge(latest_df.select("id", "last.*"), ["id"])
