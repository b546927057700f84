"""Forecasting, classification and clustering models for room temperatures.

Each sensor's daily cycle is modelled as an intercept plus a 24-hour harmonic, fitted by least
squares. The fit needs only sums, so all sensors are fitted in a single aggregation.
"""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    covar_pop,
    first,
    get,
    hour,
    lit,
    log,
    log1p,
    minute,
    percentile_approx,
    sin,
    sqrt,
    struct,
    var_pop,
    when,
)

from lakestage.functions.times import truncate_to_hour, minutes_to_interval
from lakestage.functions.values import is_finite
from lakestage.operators.groups import GroupWindows, apply_per_group
from lakestage.operators.joins import lookup_join
from lakestage.operators.ranking import describe_values
from lakestage.plans.temperatures.readings import (
    INSIDE,
    OUTSIDE,
    SENSOR_KEY,
    get_valid_readings,
    get_sensor_readings,
)
from lakestage.schemas import TIMESTAMP_NTZ
from lakestage.workspace import checkpoint_with_metrics, checkpoint_eagerly

HOLD_OUT_FROM = datetime(2026, 2, 23)

_CYCLE_FIELDS = ("n", "level", "cosine", "sine", "spread")
# Readings further from the median than this many interquartile ranges plus a degree are outliers.
_OUTLIER_RANGE_FACTOR = 3
# Shrinks the harmonic coefficients of sensors whose readings cover few times of day.
_RIDGE_PENALTY = 1.0
# Degrees of freedom of the Student's t used to score residuals, which is robust to outliers.
_TAIL_DEGREES = 4
_DAY_HOURS = (6, 17)


def _is_held_out(hold_out_from: datetime) -> Column:
    return col("noted_date") >= lit(hold_out_from.isoformat()).cast(TIMESTAMP_NTZ)


def _time_of_day_angle(timestamp: Column) -> Column:
    return (hour(timestamp) * 60 + minute(timestamp)) * (2 * math.pi / (24 * 60))


def fit_daily_cycles(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's `median` and its daily `cycle`, fitted after removing outliers.

    The `cycle` struct holds the sample size `n`, the intercept `level`, the `cosine` and `sine`
    coefficients, and the residual scale `spread`.
    """
    q1, median, q3 = (percentile_approx("temp", [0.25, 0.5, 0.75])[i] for i in range(3))
    outlier_thresholds = readings.groupBy(*keys).agg(
        median.alias("median"), (_OUTLIER_RANGE_FACTOR * (q3 - q1) + 1).alias("fence")
    )
    angle = _time_of_day_angle(col("noted_date"))
    inliers = (
        lookup_join(readings, outlier_thresholds, keys)
        .filter(F.abs(col("temp") - col("median")) <= col("fence"))
        .withColumns({"c": cos(angle), "s": sin(angle)})
    )
    n = count("*")
    moments = inliers.groupBy(*keys, "median").agg(
        n.alias("n"),
        *(avg(name).alias(f"mean_{name}") for name in ("c", "s", "temp")),
        (var_pop("c") + _RIDGE_PENALTY / n).alias("cc"),
        (var_pop("s") + _RIDGE_PENALTY / n).alias("ss"),
        covar_pop("c", "s").alias("cs"),
        covar_pop("c", "temp").alias("ct"),
        covar_pop("s", "temp").alias("st"),
        var_pop("temp").alias("tt"),
    )
    coefficients = moments.selectExpr(
        "*",
        "(ct * ss - st * cs) / (cc * ss - cs * cs) AS cosine",
        "(st * cc - ct * cs) / (cc * ss - cs * cs) AS sine",
    ).selectExpr(
        "*",
        "mean_temp - cosine * mean_c - sine * mean_s AS level",
        "sqrt(greatest(tt - cosine * ct - sine * st, 0) + 4 / n) AS spread",
    )
    return coefficients.select(*keys, "median", struct(*_CYCLE_FIELDS).alias("cycle"))


def _expected_temp(cycle: Column, timestamp: Column) -> Column:
    angle = _time_of_day_angle(timestamp)
    return cycle["level"] + cycle["cosine"] * cos(angle) + cycle["sine"] * sin(angle)


def forecast_hourly_temperatures(
    staged_df: DataFrame, hold_out_from: datetime = HOLD_OUT_FROM
) -> tuple[DataFrame, dict]:
    """Forecast each sensor's held-out hours from its earlier readings.

    Also returns the mean absolute errors of the forecast and of a per-sensor mean baseline.
    """
    readings = checkpoint_eagerly(
        get_sensor_readings(staged_df).distinct().drop("id", "in_out")
    )
    train_df = readings.filter(~_is_held_out(hold_out_from))
    baselines = train_df.groupBy(*SENSOR_KEY).agg(avg("temp").alias("baseline_temp"))
    models = fit_daily_cycles(train_df, SENSOR_KEY).join(baselines, SENSOR_KEY)
    hourly_actuals = (
        readings.filter(_is_held_out(hold_out_from))
        .groupBy(*SENSOR_KEY, truncate_to_hour(col("noted_date")).alias("hour_start"))
        .agg(avg("temp").alias("actual_temp"))
    )
    mid_hour_temp = _expected_temp(
        col("cycle"), col("hour_start") + minutes_to_interval(30)
    )
    forecast = when(is_finite(mid_hour_temp), mid_hour_temp).otherwise(col("median"))
    forecasts = lookup_join(hourly_actuals, models, SENSOR_KEY).select(
        *hourly_actuals.columns, "baseline_temp", forecast.alias("forecast_temp")
    )
    error_metrics = {
        f"{name}_error": avg(F.abs(col(f"{name}_temp") - col("actual_temp")))
        for name in ("forecast", "baseline")
    }
    return checkpoint_with_metrics(forecasts, **error_metrics)


def _log_likelihood(cycle: Column) -> Column:
    """Return the row's log-likelihood under `cycle`, with the sensor's sample size as a prior."""
    residual = (col("temp") - _expected_temp(cycle, col("noted_date"))) / cycle[
        "spread"
    ]
    penalty = log1p(F.pow(residual, 2) / _TAIL_DEGREES) * (_TAIL_DEGREES + 1) / 2
    return log(cycle["n"] / cycle["spread"]) - penalty


def _average_cycles_by_side(cycles: DataFrame) -> dict[str, Column]:
    """Average the cycles of all rooms per side, with `n` = 1 to favour a room's own cycle."""
    cycle = col("cycle")
    side_averages = cycles.groupBy("side").agg(
        lit(1).alias("n"),
        *(avg(cycle[name]).alias(name) for name in ("level", "cosine", "sine")),
        sqrt(var_pop(cycle["level"]) + avg(cycle["spread"] ** 2)).alias("spread"),
    )
    return {
        row.side: struct(*(lit(row[name]).alias(name) for name in _CYCLE_FIELDS))
        for row in side_averages.take(2)
    }


def predict_sides(
    staged_df: DataFrame, hold_out_from: datetime = HOLD_OUT_FROM
) -> tuple[DataFrame, dict]:
    """Predict each reading's side from its likelihood under the room's two daily cycles.

    Also returns the accuracy on the held-out readings, and the fraction of them that are inside.
    """
    readings = checkpoint_eagerly(
        get_valid_readings(staged_df.distinct()).withColumn(
            "held_out", _is_held_out(hold_out_from)
        )
    )
    side, held_out = col("side"), col("held_out")
    cycles = checkpoint_eagerly(
        fit_daily_cycles(readings.filter(side.isNotNull() & ~held_out), SENSOR_KEY)
    )
    room_cycles = (
        cycles.groupBy("room_id").pivot("side", [INSIDE, OUTSIDE]).agg(first("cycle"))
    )
    fallback_cycles = _average_cycles_by_side(cycles)

    readings_with_cycles = lookup_join(
        readings, room_cycles, ["room_id"], "left"
    ).withColumns(
        {name: coalesce(name, fallback) for name, fallback in fallback_cycles.items()}
    )
    inside_score, outside_score = (
        _log_likelihood(col(name)) for name in (INSIDE, OUTSIDE)
    )
    predicted_side = when(
        outside_score > coalesce(inside_score, lit(-math.inf)), OUTSIDE
    ).otherwise(INSIDE)
    return checkpoint_with_metrics(
        readings_with_cycles.select(
            *readings.columns, predicted_side.alias("predicted_side")
        ),
        accuracy=avg(when(held_out, side == col("predicted_side")).cast("double")),
        inside_share=avg(when(held_out, side == INSIDE).cast("double")),
    )


def compute_room_climates(staged_df: DataFrame) -> DataFrame:
    """Compute the exact median day and night inside temperatures for rooms that have both."""
    keys = ["room_id", "period"]

    def compute_medians(readings: DataFrame, windows: GroupWindows) -> DataFrame:
        return describe_values(readings.distinct(), windows, keys, "temp")

    period = when(hour("noted_date").between(*_DAY_HOURS), "day_temp").otherwise(
        "night_temp"
    )
    readings = (
        get_sensor_readings(staged_df)
        .filter(col("side") == INSIDE)
        .withColumn("period", period)
    )
    by_room = apply_per_group(readings, keys, compute_medians).groupBy("room_id")
    return by_room.pivot("period", ["day_temp", "night_temp"]).max("median").dropna()


def cluster_room_climates(
    staged_df: DataFrame, n_clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Cluster room climates with k-means, numbering `cluster_id` from coldest to warmest."""
    climates, metrics = checkpoint_with_metrics(compute_room_climates(staged_df))
    if not metrics["n_rows"]:
        return climates.withColumn("cluster_id", lit(0))
    assembler = VectorAssembler(
        inputCols=["day_temp", "night_temp"], outputCol="features"
    )
    features_df = assembler.transform(climates)
    model = KMeans(k=n_clusters, seed=seed).fit(features_df)
    centroid_sums = [sum(centroid) for centroid in model.clusterCenters()]
    ranks = [
        sorted(centroid_sums).index(centroid_sum) for centroid_sum in centroid_sums
    ]
    cluster_id = get(lit(ranks), "prediction").alias("cluster_id")
    return model.transform(features_df).select(*climates.columns, cluster_id)
