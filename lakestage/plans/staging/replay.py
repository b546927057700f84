"""Replay quarantined records whose invalid value can be repaired unambiguously."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, regexp_replace, struct, when

from lakestage.feeds import REPORTS, TEMPERATURES, Feed
from lakestage.functions.text import strip
from lakestage.functions.values import number
from lakestage.lake import Lake
from lakestage.operators.joins import lookup_join
from lakestage.operators.records import (
    array_to_columns,
    parse_and_validate_types,
    with_columns_no_pushdown,
)
from lakestage.plans.staging.loading import Batch
from lakestage.schemas import DOUBLE, LONG, STRING, STRING_ARRAY, columns
from lakestage.sinks.stored_table import StoredTable
from lakestage.workspace import Snapshot

# Each feed's repairable column and the unit suffix to strip from its values.
REPAIRABLE_COLUMNS = {REPORTS: ("persentase", "%"), TEMPERATURES: ("temp", "°C")}

_REPLAY_LOG_SCHEMA = columns(
    path=STRING,
    record_no=LONG,
    fields=STRING_ARRAY,
    outcome=STRING,
    repaired_value=DOUBLE,
)
_RECORD_KEY = ["path", "record_no", "fields"]


def normalize_numeric_text(text: Column, unit: str) -> Column:
    """Strip the unit suffix and convert a decimal comma, e.g. `51,5 %` to `51.5`.

    A comma followed by three digits is preserved because it may be a thousands separator.
    """
    without_unit = strip(regexp_replace(strip(text), rf"\Q{unit}\E\z", ""))
    return regexp_replace(without_unit, r",(\d\d?)\z", ".$1")


def get_replay_log(lake: Lake, feed: Feed) -> StoredTable:
    """Return the audit table of replayed records, with their original `fields` and `outcome`."""
    return lake.table(f"{feed.table}_replayed_records", _REPLAY_LOG_SCHEMA)


def _repair_records(rejected_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the records that pass validation after repair, cast to the staging schema."""
    column_name, unit = REPAIRABLE_COLUMNS[feed]
    candidates = rejected_df.filter(col("column_name") == column_name)
    expanded_df = candidates.select(
        *_RECORD_KEY, *array_to_columns("fields", feed.schema.names)
    )
    repaired_df = with_columns_no_pushdown(
        expanded_df, **{column_name: normalize_numeric_text(col(column_name), unit)}
    )
    validated_df = parse_and_validate_types(
        repaired_df.filter(number(column_name).isNotNull()), feed.schema
    )
    return validated_df.filter(isnull("reason")).select(
        *_RECORD_KEY, *feed.schema.names
    )


def replay_feed(lake: Lake, feed: Feed) -> None:
    """Move repairable records from the feed's quarantine table to its staging table.

    The outcome is `loaded` for the first record to produce a row not yet in staging, and `present`
    otherwise. The log is written first, then staging, then the quarantine table, so an interrupted
    replay loses no data and is completed by the next run.
    """
    if feed not in REPAIRABLE_COLUMNS:
        return
    quarantine = lake.refused_records(feed)
    replay_log = get_replay_log(lake, feed)
    staging = lake.staging(feed)
    staging_columns = feed.schema.names
    with Snapshot.of(_repair_records(quarantine.read(), feed)) as repaired:
        if not repaired.metrics["n_rows"]:
            return
        with (
            Batch.of_rows(repaired.rows, feed) as batch,
            Snapshot.of(batch.rows_to_add(staging.read_days(batch.days))) as inserts,
        ):
            source_position = struct("path", "record_no")
            new_records = lookup_join(
                repaired.rows, inserts.rows, staging_columns, "left_semi"
            )
            first_occurrences = new_records.groupBy(*staging_columns).agg(
                F.min(source_position).alias("first")
            )
            audit_columns = {
                "outcome": when(source_position == col("first"), "loaded").otherwise(
                    "present"
                ),
                "repaired_value": col(REPAIRABLE_COLUMNS[feed][0]),
            }
            outcomes = lookup_join(
                repaired.rows, first_occurrences, staging_columns, "left"
            ).withColumns(audit_columns)
            replay_log.append(
                outcomes.join(replay_log.read(), _RECORD_KEY, "left_anti")
            )
            staging.append(inserts.rows)
        quarantine.replace(
            quarantine.read().join(repaired.rows, _RECORD_KEY, "left_anti")
        )


def build_replay_report(lake: Lake, feed: Feed) -> DataFrame:
    """Report the current outcome of every record rejected by the feed's loads."""
    quarantined_df = (
        lake.refused_records(feed).read().withColumn("outcome", lit("quarantined"))
    )
    records = (
        get_replay_log(lake, feed)
        .read()
        .unionByName(quarantined_df, allowMissingColumns=True)
    )
    return records.select(
        "path",
        "record_no",
        lit(feed.table).alias("staging_table"),
        "outcome",
        "repaired_value",
        lake.staging(feed).read().agg(count("*")).scalar().alias("rows_after"),
    )
