"""Warehouse temperature jobs. Jobs that write output use `lake`, defaulting to a scratch lake."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakestage.feeds import TEMPERATURES
from lakestage.lake import Lake
from lakestage.plans.landing.routing import belongs_to
from lakestage.plans.temperatures import (
    clocks,
    corrections,
    models,
    series,
    structure,
    summaries,
)
from lakestage.plans.temperatures.by_header import structure_by_header
from lakestage.sources.tables import read_lines, read_table


def _read_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, tables_dir, "temperature_rows")


def _read_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TEMPERATURES.table)


def structure_temperatures(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Clean the ids and timestamps of all raw records, and write one CSV output per source file."""
    lake = lake or Lake.scratch(spark)
    readings = structure.clean_readings(
        _read_raw_rows(spark, tables_dir).drop("received_at")
    )
    structure.write_readings(readings, lake.structured(TEMPERATURES))
    return readings


def structure_csv_by_header(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Clean `id` and `noted_date` in landed CSV files of any schema, keeping all other columns."""
    files = read_lines(spark, tables_dir, "landed_files").filter(
        belongs_to(TEMPERATURES)
    )
    return structure_by_header(files, lake or Lake.scratch(spark))


def temperature_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count missing ids and timestamps, invalid values, duplicates and late rows per raw file."""
    return structure.compute_file_quality(_read_raw_rows(spark, tables_dir))


def repair_reset_clocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolate reset and unparseable timestamps from neighbouring readings in the same file."""
    return clocks.interpolate_missing_timestamps(
        read_table(spark, tables_dir, "temperature_rows")
    )


def merge_corrected_readings(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert raw readings by id, so that a correction replaces the old row; return the table."""
    lake = lake or Lake.scratch(spark, seed=tables_dir)
    corrections.upsert_by_id(_read_raw_rows(spark, tables_dir), lake)
    return lake.staging(TEMPERATURES).read()


def conflicting_reading_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the ids that have both an original row and a correction in staging."""
    return corrections.find_conflicting_ids(_read_staged(spark, tables_dir))


def room_daily_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise the staged temperatures per room, side and day."""
    return summaries.compute_daily_summary(_read_staged(spark, tables_dir))


def approx_temperature_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate temperature percentiles per room and side over the whole raw feed."""
    return summaries.compute_approx_percentiles(_read_raw_rows(spark, tables_dir))


def inside_outside_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each inside temperature with the room's latest outside reading in the past hour."""
    return series.asof_join_outside_readings(_read_staged(spark, tables_dir))


def heat_excursions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the periods in which a room's inside temperature stayed above 30 degrees."""
    return series.find_heat_excursions(_read_staged(spark, tables_dir))


def sensor_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find gaps of more than two hours between a room's readings."""
    return series.find_reading_gaps(_read_staged(spark, tables_dir))


def temperature_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag readings more than ten degrees from the median of their sensor's previous five."""
    return series.detect_spikes(_read_staged(spark, tables_dir))


def hourly_temperature_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resample the readings to hourly intervals, forward-filling for up to three hours."""
    return series.resample_hourly(_read_staged(spark, tables_dir))


def forecast_room_temperature(
    spark: SparkSession,
    tables_dir: str,
    lake: Lake | None = None,
    hold_out_from: datetime = models.HOLD_OUT_FROM,
) -> DataFrame:
    """Forecast held-out hours from each sensor's daily cycle, and publish the error metrics."""
    forecasts, metrics = models.forecast_hourly_temperatures(
        _read_staged(spark, tables_dir), hold_out_from
    )
    (lake or Lake.scratch(spark)).model("room_temperature").publish(metrics)
    return forecasts


def predict_reading_side(
    spark: SparkSession,
    tables_dir: str,
    lake: Lake | None = None,
    hold_out_from: datetime = models.HOLD_OUT_FROM,
) -> DataFrame:
    """Classify each reading as inside or outside, and publish the held-out accuracy."""
    predictions, metrics = models.predict_sides(
        _read_staged(spark, tables_dir), hold_out_from
    )
    (lake or Lake.scratch(spark)).model("reading_side").publish(metrics)
    return predictions


def cluster_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group rooms into four climate clusters, numbered from coldest to warmest."""
    return models.cluster_room_climates(_read_staged(spark, tables_dir))
