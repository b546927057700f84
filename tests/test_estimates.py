"""Test that sketches stay within their error bounds and models beat baselines on held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from lakestage.functions.values import day_first_time
from lakestage.plans.temperatures import duckdb_sql as temperatures_sql
from lakestage.plans.temperatures import jobs as temperatures
from lakestage.plans.temperatures import models
from lakestage.plans.temperatures.clocks import interpolate_missing_timestamps
from lakestage.plans.tweets import activity, sentiment
from lakestage.plans.tweets import duckdb_sql as tweets_sql
from lakestage.plans.tweets import jobs as tweets
from lakestage.plans.tweets.topics import assign_dominant_topics
from lakestage.schemas import TWEET_DATA
from lakestage.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    table_rows,
    collect_tuples,
    write_tables,
)

IS_HELD_OUT = "noted_date >= TIMESTAMP_NTZ '2026-02-23'"


def test_approx_distinct_authors_within_error_bounds(spark, tables_dir):
    exact_table = run_sql(tables_dir, tweets_sql.EXACT_DISTINCT_AUTHORS)
    exact_counts = {row[:3]: row[3] for row in collect_tuples(exact_table)}
    estimates = {
        row[:3]: row[3]
        for row in collect_tuples(tweets.approx_distinct_authors(spark, tables_dir))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_weekly_rollup_merges_sketches_from_previous_runs(spark, tmp_path, new_lake):
    lake = new_lake()
    for day, start_id in ((2, 0), (3, 30_000), (3, 30_000)):
        rows = [
            (date(2026, 3, day), f"u{n}", None)
            for n in range(start_id, start_id + 60_000)
        ]
        result_df = tweets.approx_distinct_authors(
            spark, write_tables(tmp_path, tweet_data=rows), lake
        )
    weekly_row = result_df.filter("grain = 'week'").first()
    assert (weekly_row.n_rows, weekly_row.approx_authors) == (
        120_000,
        pytest.approx(90_000, rel=0.05),
    )


def _assert_frequent_terms(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {term for term, _, _ in estimates} >= {
        t for t, n in exact_counts.items() if n >= 0.002 * total
    }
    for term, count, total_terms in estimates:
        assert exact_counts[term] >= 0.001 * total and total_terms == total
        assert abs(count - exact_counts[term]) <= 0.0005 * total


def test_approx_frequent_terms_within_error_bounds(spark, tables_dir):
    exact_counts = dict(
        collect_tuples(run_sql(tables_dir, tweets_sql.EXACT_TERM_COUNTS))
    )
    _assert_frequent_terms(
        collect_tuples(tweets.approx_frequent_terms(spark, tables_dir)), exact_counts
    )


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    tweets_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "format_string('rare%d term%d', id, int(sqrt(id % 90000))) AS tweet"
    )
    exact_counts = Counter(
        term for (tweet,) in collect_tuples(tweets_df) for term in tweet.split()
    )
    _assert_frequent_terms(
        collect_tuples(activity.estimate_frequent_terms(tweets_df)), exact_counts
    )


def test_approx_percentiles_within_error_bounds(spark, tables_dir):
    temps = defaultdict(list)
    for row in run_sql(tables_dir, temperatures_sql.RAW_SENSOR_READINGS).to_pylist():
        temps[row["room_id"], row["side"]].append(row["temp"])

    actual = collect_tuples(
        temperatures.approx_temperature_percentiles(spark, tables_dir)
    )

    assert len(actual) == len(temps)
    for room_id, side, n_rows, *estimates in actual:
        values = np.array(temps[room_id, side])
        assert n_rows == len(values) and estimates == sorted(estimates)
        for q, estimate in zip((0.05, 0.5, 0.95, 0.99), estimates, strict=True):
            assert estimate in values
            assert np.mean(values < estimate) <= q + 0.005
            assert np.mean(values <= estimate) >= q - 0.005


def test_masked_timestamps_are_interpolated_within_tolerance(spark, sample_dir):
    raw_df = read_table(spark, sample_dir, "temperature_rows")
    is_masked = col("line_no") % 10 == 0
    masked_time = when(is_masked, "01-01-2000 00:00").otherwise(col("noted_date"))
    ground_truth_df = raw_df.filter(is_masked).select(
        "source_file", "line_no", day_first_time("noted_date")
    )

    estimates_df = interpolate_missing_timestamps(
        raw_df.withColumn("noted_date", masked_time)
    )

    joined_rows = collect_tuples(
        estimates_df.join(ground_truth_df, ["source_file", "line_no"])
    )
    pairs = [(estimate, actual) for *_, estimate, actual in joined_rows if actual]
    error_minutes = [
        abs(estimate - actual).total_seconds() / 60
        for estimate, actual in pairs
        if estimate
    ]
    assert (
        len(error_minutes) >= 0.8 * len(pairs)
        and np.percentile(error_minutes, 95) <= 10
    )


def test_forecast_covers_held_out_hours(spark, tables_dir):
    forecasts_df = temperatures.forecast_room_temperature(spark, tables_dir)
    assert_matches_sql(
        forecasts_df.drop("forecast_temp"), tables_dir, temperatures_sql.HELD_OUT_HOURS
    )
    assert all(math.isfinite(row[-1]) for row in collect_tuples(forecasts_df))


def test_forecast_beats_mean_baseline(spark, sample_dir, new_lake):
    lake = new_lake()
    rows = collect_tuples(
        temperatures.forecast_room_temperature(spark, sample_dir, lake)
    )
    actual, baseline, forecast = np.array([row[-3:] for row in rows]).T
    metrics = lake.model("room_temperature").metrics()
    assert metrics["forecast_error"] == pytest.approx(np.abs(forecast - actual).mean())
    assert metrics["baseline_error"] == pytest.approx(np.abs(baseline - actual).mean())
    assert metrics["forecast_error"] <= 0.8 * metrics["baseline_error"]


def test_predicts_side_for_every_valid_reading(spark, tables_dir):
    predictions_df = temperatures.predict_reading_side(spark, tables_dir)
    sql = temperatures_sql.READINGS_TO_CLASSIFY
    assert_matches_sql(predictions_df.drop("predicted_side"), tables_dir, sql)
    assert {row[-1] for row in collect_tuples(predictions_df)} <= {"in", "out"}


def test_side_prediction_beats_majority_class_baseline(spark, sample_dir, new_lake):
    lake = new_lake()
    predictions_df = temperatures.predict_reading_side(spark, sample_dir, lake)
    pairs = collect_tuples(
        predictions_df.filter("held_out").select("side", "predicted_side").dropna()
    )
    accuracy = np.mean([side == predicted for side, predicted in pairs])
    assert accuracy == pytest.approx(lake.model("reading_side").metrics()["accuracy"])
    assert (
        accuracy >= max(Counter(side for side, _ in pairs).values()) / len(pairs) + 0.15
    )


def test_held_out_readings_do_not_leak_into_training(spark, sample_dir):
    staged_df = read_table(spark, sample_dir, "warehouse_temperature")
    shifted_temp_df = staged_df.withColumn(
        "temp", expr(f"if({IS_HELD_OUT}, temp + 50, temp)")
    )
    relabelled_df = staged_df.withColumn(
        "in_out", expr(f"if({IS_HELD_OUT}, 'Out', in_out)")
    )

    def collect_forecasts(df):
        return collect_tuples(
            models.forecast_hourly_temperatures(df)[0].drop("actual_temp")
        )

    def collect_side_predictions(df):
        return collect_tuples(
            models.predict_sides(df)[0].drop("in_out", "side").distinct()
        )

    assert_same_rows(collect_forecasts(shifted_temp_df), collect_forecasts(staged_df))
    assert_same_rows(
        collect_side_predictions(relabelled_df), collect_side_predictions(staged_df)
    )


def test_assigns_each_room_to_a_cluster(spark, tables_dir):
    rooms_df = temperatures.cluster_rooms(spark, tables_dir)
    assert_matches_sql(
        rooms_df.drop("cluster_id"), tables_dir, temperatures_sql.ROOM_CLIMATES
    )
    assert {row[-1] for row in collect_tuples(rooms_df)} <= {0, 1, 2, 3}


def test_room_clusters_are_compact_and_ordered_by_temperature(spark, sample_dir):
    rooms = np.array(
        [
            row[1:]
            for row in collect_tuples(temperatures.cluster_rooms(spark, sample_dir))
        ]
    )
    clusters = [rooms[rooms[:, 2] == cluster_id, :2] for cluster_id in range(4)]

    def sum_squared_deviations(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert sum(map(sum_squared_deviations, clusters)) <= 0.1 * sum_squared_deviations(
        rooms[:, :2]
    )
    assert [points.mean() for points in clusters] == sorted(
        points.mean() for points in clusters
    )


def test_sentiment_beats_majority_class_baseline(spark, sample_dir, new_lake):
    lake = new_lake()
    scored_df = tweets.tweet_sentiment(spark, sample_dir, lake)
    predictions = {
        row[:2]: row[3] for row in collect_tuples(scored_df.filter("held_out"))
    }
    pairs = [
        (label, predictions[source_file, line_no])
        for _, source_file, line_no, label in table_rows(sample_dir, "tweet_labels")
        if label in sentiment.SENTIMENTS and (source_file, line_no) in predictions
    ]
    accuracy = np.mean([label == predicted for label, predicted in pairs])
    assert (
        accuracy
        >= max(Counter(label for label, _ in pairs).values()) / len(pairs) + 0.25
    )

    model_store = lake.model("tweet_sentiment")
    assert model_store.metrics()["accuracy"] == pytest.approx(accuracy)
    tokenized_df = sentiment.tokenize_lines(
        read_table(spark, sample_dir, "tweet_lines")
    )
    assert_same_rows(
        sentiment.predict(model_store.load(), tokenized_df).drop("tokens"),
        collect_tuples(scored_df),
    )


@pytest.mark.parametrize(
    ("labelled", "expected"), [((5, 10), "neutral"), ((1, 5), "positive")]
)
def test_sentiment_with_zero_or_one_training_example(
    spark, odd_dir, tmp_path, labelled, expected
):
    lines = [
        ("a.txt", n, received_at, f"|| {n % 2 * 'made up'}")
        for n, (_, _, received_at, _) in enumerate(
            table_rows(odd_dir, "tweet_lines")[:10], 1
        )
    ]
    labels = [
        (n, "a.txt", n, "negative" if n % 5 == 0 else "positive") for n in labelled
    ]
    input_dir = write_tables(tmp_path, tweet_lines=lines, tweet_labels=labels)
    scored_df = tweets.tweet_sentiment(spark, input_dir)
    assert_same_rows(
        scored_df, [("a.txt", n, n % 5 == 0, expected) for n in range(1, 11)]
    )


def test_topic_model_recovers_synthetic_topics(spark):
    rng, day = random.Random(5), date(2026, 3, 1)
    rows = [
        (
            day,
            topic,
            " ".join(f"{topic}{n}" for n in rng.sample(range(40), 6)) + " brand",
        )
        for topic in ("parcel", "price", "repair")
        for _ in range(400)
    ]
    staged_df = spark.createDataFrame(
        [*rows, (day, "none", "brand"), (day, "none", None)], TWEET_DATA
    )

    topics_df = assign_dominant_topics(staged_df, n_topics=3).select(
        "username", "topic_terms"
    )

    match_counts = Counter(
        terms and topic in terms.split()[0]
        for topic, terms in collect_tuples(topics_df)
    )
    assert match_counts[None] == 1 and match_counts[True] >= 0.95 * len(rows)


def test_large_topic_vocabulary_is_not_truncated(spark):
    staged_df = spark.range(300_000).selectExpr(
        "DATE '2026-03-01' AS date",
        "string(id) AS username",
        "'term' || id % 60000 AS tweet",
    )
    assert assign_dominant_topics(staged_df, n_topics=2).dropna().count() == 300_000


def test_tweet_topics_returns_one_row_per_distinct_tweet(spark, tables_dir):
    expected = {
        row for row in table_rows(tables_dir, "tweet_data") if row[2] is not None
    }
    assert_same_rows(
        [row[:3] for row in collect_tuples(tweets.tweet_topics(spark, tables_dir))],
        expected,
    )


@pytest.mark.parametrize(
    "job",
    [
        temperatures.approx_temperature_percentiles,
        temperatures.forecast_room_temperature,
        temperatures.predict_reading_side,
        temperatures.cluster_rooms,
        tweets.approx_distinct_authors,
        tweets.approx_frequent_terms,
        tweets.tweet_sentiment,
        tweets.tweet_topics,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert collect_tuples(job(spark, empty_dir)) == []
