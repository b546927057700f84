"""Interpolate timestamps lost to logger clock resets or parse failures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, struct, when

from lakestage.functions.times import minutes_to_interval, interval_to_minutes
from lakestage.functions.values import day_first_time, null_if_missing
from lakestage.operators.groups import GroupWindows, fill_forward, apply_per_group

# A reset clock is years behind, whereas valid readings arrive at most weeks late.
_MAX_AGE_MINUTES = 365 * 24 * 60
_LOG_KEY = ["source_file", "room_id"]


def interpolate_missing_timestamps(
    raw_df: DataFrame, max_span_minutes: int = 120
) -> DataFrame:
    """Return readings with a missing or implausible timestamp, adding an `estimated_at` column.

    Loggers write chronologically, so the timestamp is interpolated by line number between the
    nearest valid readings for the same room and file. The estimate is null unless those readings
    are in chronological order and at most `max_span_minutes` apart.
    """

    def add_valid_neighbours(df: DataFrame, groups: GroupWindows) -> DataFrame:
        has_valid_time = col("received_at") - col("time") <= minutes_to_interval(
            _MAX_AGE_MINUTES
        )
        df = (
            df.withColumn("time", day_first_time("noted_date"))
            .withColumn("anchor", when(has_valid_time, struct("line_no", "time")))
            .withColumn("back", -col("line_no"))
        )
        df = groups.scan(df, _LOG_KEY, ["line_no"], before=fill_forward(col("anchor")))
        return groups.scan(df, _LOG_KEY, ["back"], after=fill_forward(col("anchor")))

    span = col("after.time") - col("before.time")
    offset_minutes = expr(
        "(line_no - before.line_no) * span_minutes div (after.line_no - before.line_no)"
    )
    readings = raw_df.select(*_LOG_KEY, "line_no", "received_at", "noted_date")
    return (
        apply_per_group(
            readings.filter(null_if_missing(col("room_id")).isNotNull()),
            _LOG_KEY,
            add_valid_neighbours,
        )
        .filter(isnull("anchor"))
        .withColumn(
            "is_close",
            span.between(minutes_to_interval(0), minutes_to_interval(max_span_minutes)),
        )
        .withColumn("span_minutes", when(col("is_close"), interval_to_minutes(span)))
        .withColumn(
            "estimated_at", col("before.time") + minutes_to_interval(1) * offset_minutes
        )
        .select("source_file", "line_no", "room_id", "noted_date", "estimated_at")
    )
