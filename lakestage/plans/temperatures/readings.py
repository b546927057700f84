"""Filters for valid temperature readings. A sensor is identified by its room and side."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from lakestage.functions.text import matches_pattern, strip
from lakestage.functions.values import (
    day_first_time,
    is_finite,
    number,
    null_if_missing,
)
from lakestage.operators.records import with_columns_no_pushdown

INSIDE, OUTSIDE = "in", "out"
SENSOR_KEY = ["room_id", "side"]


def side() -> Column:
    """Normalize `in_out` to `in` or `out`, ignoring case and padding; other values become null."""

    def matches_side(label: str) -> Column:
        return matches_pattern("in_out", f"(?i){label}", padded=True)

    return when(matches_side(INSIDE), INSIDE).when(matches_side(OUTSIDE), OUTSIDE)


def get_valid_readings(staged_df: DataFrame) -> DataFrame:
    """Return staged rows with a room, timestamp and finite temperature, plus a nullable `side`."""
    is_valid = isnotnull("room_id") & isnotnull("noted_date") & is_finite("temp")
    return with_columns_no_pushdown(staged_df.filter(is_valid), side=side())


def get_sensor_readings(staged_df: DataFrame) -> DataFrame:
    """Return the valid readings with a non-null `side`."""
    return get_valid_readings(staged_df).filter(isnotnull("side"))


def get_raw_sensor_readings(raw_df: DataFrame) -> DataFrame:
    """Return the raw records with a room, a side and a numeric temperature."""
    typed_df = with_columns_no_pushdown(
        raw_df.withColumns(
            {
                "id": null_if_missing(strip("id")),
                "room_id": null_if_missing(col("room_id")),
            }
        ),
        temp=number("temp"),
        side=side(),
    )
    return typed_df.dropna(subset=[*SENSOR_KEY, "temp"])


def get_timestamped_sensor_readings(raw_df: DataFrame) -> DataFrame:
    """Return the raw sensor readings that also have a parseable timestamp."""
    parsed_df = with_columns_no_pushdown(
        get_raw_sensor_readings(raw_df), noted_date=day_first_time("noted_date")
    )
    return parsed_df.filter(isnotnull("noted_date"))
