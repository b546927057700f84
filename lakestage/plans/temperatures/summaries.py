"""Temperature statistics per sensor."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from lakestage.operators.groups import GroupWindows, apply_per_group
from lakestage.operators.ranking import describe_values
from lakestage.plans.temperatures.readings import (
    SENSOR_KEY,
    get_raw_sensor_readings,
    get_sensor_readings,
)

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def compute_daily_summary(staged_df: DataFrame) -> DataFrame:
    """Compute count, min, max, mean and exact median per sensor and day over deduplicated rows."""
    keys = [*SENSOR_KEY, "noted_day"]

    def summarise(readings: DataFrame, windows: GroupWindows) -> DataFrame:
        return describe_values(readings.distinct(), windows, keys, "temp")

    readings = get_sensor_readings(staged_df).withColumn(
        "noted_day", col("noted_date").cast("date")
    )
    summary = apply_per_group(readings, keys, summarise)
    return summary.toDF(
        *keys, "n_readings", "min_temp", "max_temp", "mean_temp", "median_temp"
    )


def compute_approx_percentiles(
    raw_df: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Estimate percentiles per sensor using mergeable sketches of bounded size.

    Each estimate is an observed temperature whose rank differs from the exact percentile's by at
    most `relative_error` times the row count.
    """
    percentiles = percentile_approx(
        "temp", list(PERCENTILES.values()), int(1 / relative_error)
    )
    estimates = [
        percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)
    ]
    by_sensor = get_raw_sensor_readings(raw_df).groupBy(*SENSOR_KEY)
    return by_sensor.agg(count("*").alias("n_rows"), *estimates)
