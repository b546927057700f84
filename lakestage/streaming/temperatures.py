"""Streaming temperature aggregations per room and side."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from lakestage.functions.times import truncate_to_hour
from lakestage.lake import Lake
from lakestage.plans.temperatures.readings import (
    SENSOR_KEY,
    get_timestamped_sensor_readings,
)
from lakestage.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, columns
from lakestage.streaming.runner import process_available_batches
from lakestage.streaming.views import (
    Change,
    MaterializedView,
    recompute_affected_groups,
)

_LATEST_READINGS_SCHEMA = columns(
    room_id=STRING,
    side=STRING,
    noted_date=TIMESTAMP_NTZ,
    temp=DOUBLE,
    source_file=STRING,
    line_no=LONG,
)


def _refresh_hourly_stats(readings: DataFrame, _stored: DataFrame) -> Change:
    return recompute_affected_groups(
        readings,
        [*SENSOR_KEY, truncate_to_hour(col("noted_date")).alias("hour_start")],
        count("*").alias("n_readings"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        avg("temp").alias("mean_temp"),
    )


HOURLY_TEMPERATURE = MaterializedView(
    name="hourly_temperature",
    schema=columns(
        room_id=STRING,
        side=STRING,
        hour_start=TIMESTAMP_NTZ,
        n_readings=LONG,
        min_temp=DOUBLE,
        max_temp=DOUBLE,
        mean_temp=DOUBLE,
    ),
    keys=[*SENSOR_KEY, "hour_start"],
    summary_time="hour_start",
    time_column="noted_date",
    reach_days=0,
    refresh=_refresh_hourly_stats,
)


def track_hourly_temperatures(raw_df: DataFrame, lake: Lake) -> DataFrame:
    """Maintain hourly statistics. Duplicates count once; a correction and its original both count."""
    readings = get_timestamped_sensor_readings(raw_df).select(
        "id", *SENSOR_KEY, "noted_date", "temp"
    )
    return HOURLY_TEMPERATURE.follow(readings, lake)


def track_latest_readings(raw_df: DataFrame, lake: Lake) -> DataFrame:
    """Upsert each sensor's latest reading by event time, breaking ties by latest arrival.

    The state is one row per sensor, so it fits in Spark's built-in state store.
    """
    table_name = "latest_room_reading"
    latest_reading = F.max(
        struct("noted_date", "received_at", "source_file", "line_no", "temp")
    )
    updates_df = (
        get_timestamped_sensor_readings(raw_df)
        .groupBy(*SENSOR_KEY)
        .agg(latest_reading.alias("latest"))
    )
    process_available_batches(
        updates_df.select(*SENSOR_KEY, "latest.*"),
        lake.stream_checkpoint(table_name),
        lambda batch_df: lake.table(table_name, _LATEST_READINGS_SCHEMA).merge(
            batch_df, SENSOR_KEY
        ),
        output_mode="update",
    )
    return lake.table(table_name, _LATEST_READINGS_SCHEMA).read()
