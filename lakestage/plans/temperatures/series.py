"""Time series operations on staged readings.

Readings can be heavily skewed by room, so no window here spans all of a room's raw rows. Rows are
first aggregated per timestamp, and sorted only within time buckets of a few hours. A window over a
whole room processes at most two rows per bucket, regardless of how often the room reports.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from lakestage.functions.times import (
    truncate_to_hour,
    minutes_to_interval,
    time_bucket,
    interval_to_minutes,
)
from lakestage.operators.groups import GroupWindows, apply_per_group, trailing_values
from lakestage.operators.records import with_columns_no_pushdown
from lakestage.plans.temperatures.readings import (
    INSIDE,
    OUTSIDE,
    SENSOR_KEY,
    get_sensor_readings,
)

_BUCKET_MINUTES = 6 * 60


def _time_bucket(timestamp: Column, lookback_minutes: int) -> Column:
    """Bucket timestamps so that any two within `lookback_minutes` are at most one bucket apart."""
    return time_bucket(timestamp, max(_BUCKET_MINUTES, lookback_minutes))


def find_reading_gaps(staged_df: DataFrame, threshold_minutes: int = 120) -> DataFrame:
    """Find gaps longer than `threshold_minutes` between consecutive readings of a room.

    No such gap fits within a bucket of that length, so only the first and last timestamps of each
    bucket are compared.
    """
    timestamp = col("noted_date")
    bucket_bounds = (
        staged_df.filter(isnotnull("room_id") & timestamp.isNotNull())
        .groupBy("room_id", time_bucket(timestamp, threshold_minutes).alias("slot"))
        .agg(F.min(timestamp).alias("first"), F.max(timestamp).alias("last"))
    )
    prev_timestamp = lag("last").over(Window.partitionBy("room_id").orderBy("slot"))
    gap = col("silent_to") - col("silent_from")
    return (
        bucket_bounds.select(
            "room_id",
            prev_timestamp.alias("silent_from"),
            col("first").alias("silent_to"),
        )
        .filter(gap > minutes_to_interval(threshold_minutes))
        .withColumn("silent_minutes", interval_to_minutes(gap))
    )


def asof_join_outside_readings(
    staged_df: DataFrame, max_age_minutes: int = 60
) -> DataFrame:
    """Match each inside temperature to the room's latest outside one within `max_age_minutes`.

    This as-of join avoids generating row pairs: outside readings near the end of a bucket are
    replicated into the next one, then forward-filled within each bucket.
    """
    timestamp = col("noted_date")
    max_age = minutes_to_interval(max_age_minutes)

    def max_temp(side: str) -> Column:
        return F.max(when(col("side") == side, col("temp")))

    readings = get_sensor_readings(staged_df).groupBy("room_id", timestamp)
    readings = readings.agg(
        max_temp(INSIDE).alias("inside_temp"), max_temp(OUTSIDE).alias("outside")
    )

    has_outside = isnotnull("outside")
    source_bucket = _time_bucket(timestamp, max_age_minutes)
    last_bucket = _time_bucket(
        when(has_outside, timestamp + max_age).otherwise(timestamp), max_age_minutes
    )
    outside_reading = struct(
        timestamp.alias("outside_at"), col("outside").alias("outside_temp")
    )
    bucket_window = Window.partitionBy("room_id", "block").orderBy(timestamp)
    latest_outside = last(when(has_outside, outside_reading), ignorenulls=True).over(
        bucket_window
    )
    return (
        readings.withColumn("block", explode(sequence(source_bucket, last_bucket)))
        .withColumn("latest", latest_outside)
        .filter(isnotnull("inside_temp") & (col("block") == source_bucket))
        .withColumn(
            "latest",
            when(timestamp - col("latest.outside_at") <= max_age, col("latest")),
        )
        .select("room_id", timestamp, "inside_temp", "latest.*")
        .withColumn("gap", col("inside_temp") - col("outside_temp"))
    )


def _find_warm_runs_per_bucket(
    max_temps: DataFrame, threshold: float, max_gap_minutes: int
) -> DataFrame:
    """Find runs above `threshold` per bucket, flagging those with its first or last reading."""
    timestamp = col("noted_date")
    is_warm = col("temp") > threshold
    bucket_window = Window.partitionBy("room_id", "block").orderBy(timestamp)
    prev_timestamp = lag(timestamp).over(bucket_window)
    continues_run = lag(is_warm).over(bucket_window) & (
        timestamp - prev_timestamp <= minutes_to_interval(max_gap_minutes)
    )
    flagged_df = max_temps.withColumn(
        "block", _time_bucket(timestamp, max_gap_minutes)
    ).withColumns(
        {
            "start": when(continues_run, None).otherwise(timestamp),
            "opens_block": prev_timestamp.isNull(),
            "closes_block": lead(timestamp).over(bucket_window).isNull(),
        }
    )
    return (
        flagged_df.filter(is_warm)
        .withColumn("started_at", F.max("start").over(bucket_window))
        .groupBy("room_id", "block", "started_at")
        .agg(
            F.max(timestamp).alias("ended_at"),
            count("*").alias("n_times"),
            F.max("temp").alias("peak_temp"),
            F.max("opens_block").alias("opens_block"),
            F.max("closes_block").alias("closes_block"),
        )
    )


def find_heat_excursions(
    staged_df: DataFrame, threshold: float = 30.0, max_gap_minutes: int = 60
) -> DataFrame:
    """Find runs of inside readings above `threshold`, split at gaps over `max_gap_minutes`."""
    max_temps = (
        get_sensor_readings(staged_df)
        .filter(col("side") == INSIDE)
        .groupBy("room_id", "noted_date")
        .agg(F.max("temp").alias("temp"))
    )
    # Only runs at a bucket boundary can merge. Every other run gets its own window partition.
    run_start = col("started_at")
    at_boundary = col("opens_block") | col("closes_block")
    merge_window = Window.partitionBy("room_id", "lane").orderBy(run_start)
    within_max_gap = run_start - lag("ended_at").over(
        merge_window
    ) <= minutes_to_interval(max_gap_minutes)
    continues_run = (
        col("opens_block") & lag("closes_block").over(merge_window) & within_max_gap
    )
    return (
        _find_warm_runs_per_bucket(max_temps, threshold, max_gap_minutes)
        .withColumn("lane", when(~at_boundary, run_start))
        .withColumn("start", when(continues_run, None).otherwise(run_start))
        .withColumn("started_at", F.max("start").over(merge_window))
        .groupBy("room_id", "lane", "started_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("n_times").alias("n_times"),
            F.max("peak_temp").alias("peak_temp"),
        )
        .drop("lane")
    )


def detect_spikes(
    staged_df: DataFrame, threshold: float = 10.0, window_size: int = 5
) -> DataFrame:
    """Find readings that deviate from their sensor's rolling median by more than `threshold`.

    The median covers the previous `window_size` readings, which may be of any age, so a skewed
    sensor is partitioned by row count here rather than by time.
    """

    def add_recent_temps(readings: DataFrame, windows: GroupWindows) -> DataFrame:
        recent_temps = trailing_values(col("temp"), window_size + 1)
        return windows.scan(
            readings.distinct(), SENSOR_KEY, ["noted_date", "temp"], recent=recent_temps
        )

    readings = get_sensor_readings(staged_df).select(*SENSOR_KEY, "noted_date", "temp")
    full_window_df = apply_per_group(readings, SENSOR_KEY, add_recent_temps).filter(
        size("recent") > window_size
    )
    median_low = get("recent", (window_size - 1) // 2)
    median_high = get("recent", window_size // 2)
    return (
        with_columns_no_pushdown(
            full_window_df, recent=sort_array(F.slice("recent", 1, window_size))
        )
        .withColumn("baseline", median_low / 2 + median_high / 2)
        .withColumn("deviation", col("temp") - col("baseline"))
        .filter(F.abs("deviation") > threshold)
        .drop("recent")
    )


def resample_hourly(staged_df: DataFrame, max_fill_hours: int = 3) -> DataFrame:
    """Return each sensor's latest reading per hour, forward-filling up to `max_fill_hours`."""
    hour_start = col("hour_start")
    hours_filled = col("hours_carried")
    latest_per_hour = (
        get_sensor_readings(staged_df)
        .groupBy(*SENSOR_KEY, truncate_to_hour(col("noted_date")).alias("hour_start"))
        .agg(F.max(struct("noted_date", "temp")).alias("latest"))
    )
    fill_candidates = latest_per_hour.withColumn(
        "hours_carried", explode(lit(list(range(max_fill_hours + 1))))
    )
    return (
        fill_candidates.groupBy(
            *SENSOR_KEY,
            (hour_start + minutes_to_interval(60) * hours_filled).alias("hour_start")
        )
        .agg(
            F.max(struct("latest.noted_date", "latest.temp", hours_filled)).alias(
                "best"
            )
        )
        .select(
            *SENSOR_KEY,
            hour_start,
            "best.temp",
            "best.noted_date",
            "best.hours_carried"
        )
    )
