"""Tests that the models beat naive baselines on holdout data without data leakage."""

import random
from datetime import UTC

import numpy as np
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import avg, col, median, when

from kerbflow.analytics.tracks import get_track_points_with_speed
from kerbflow.analytics.trips import trip_summaries
from kerbflow.functions.clock import DAY
from kerbflow.learning import anomalies, camera_volume, conditions, driving, styles
from kerbflow.learning.factors import FactorModel
from kerbflow.operators.dedupe import deduplicate_by_tick
from kerbflow.plans import models
from kerbflow.schemas import GPS, TICK_COLUMNS, VEHICLE, WEATHER
from kerbflow.sources.tables import Tables
from tests.comparing import assert_same_rows, open_duckdb, collect_rows
from tests.records import time_at, make_df, make_record


def held_out() -> Column:
    return col("event_time") >= models.SPLIT


def rmse(actual, predicted) -> float:
    return float(np.sqrt(np.mean((actual - predicted) ** 2)))


def test_factor_model_fits_product_and_shrinks_rare_levels_toward_mean(spark):
    rows = [(a, b, float(a * b)) for a in (1, 2, 4) for b in (1, 3)] * 50
    train_df = make_df(spark, "a int, b int, label double", [*rows, (9, 1, 40.0)])
    model = FactorModel.fit(train_df, "label", {("a",): 1, ("b",): 1})
    test_df = make_df(spark, "a int, b int", [(4, 3), (9, None), (7, 7)])
    predictions = dict(collect_rows(model.predict(test_df, "guess").drop("b")))
    assert predictions == {
        4: pytest.approx(12, rel=0.05),
        9: pytest.approx((40 + model.mean) / 2),
        7: model.mean,
    }

    empty_model = FactorModel.fit(train_df.limit(0), "label", {("a",): 1})
    assert (
        collect_rows(empty_model.predict(test_df, "guess").select("guess"))
        == [(None,)] * 3
    )


def test_speed_model_beats_training_mean(spark, large_tables):
    points_df = get_track_points_with_speed(Tables(spark, large_tables).vehicle)
    training_mean = points_df.where(~held_out()).agg(avg("speed")).first()[0]
    predictions_df = models.learn_speed_model(spark, large_tables)
    assert_same_rows(
        predictions_df.drop("predicted_speed"),
        points_df.where(held_out()).select(*TICK_COLUMNS, "speed"),
    )
    result = predictions_df.toPandas()
    assert result.predicted_speed.between(0, 250).all()
    assert rmse(result.speed, result.predicted_speed) <= 0.8 * rmse(
        result.speed, training_mean
    )


def test_holdout_speeds_do_not_leak_into_predictions(spark, small_tables):
    tables = Tables(spark, small_tables)
    perturbed_df = tables.vehicle.withColumn(
        "speed", when(held_out(), 250 - col("speed")).otherwise(col("speed"))
    )
    expected_df = driving.predict_speeds(tables.vehicle, tables.weather, models.SPLIT)
    actual_df = driving.predict_speeds(perturbed_df, tables.weather, models.SPLIT)
    assert_same_rows(actual_df.drop("speed"), expected_df.drop("speed"))


def test_trip_duration_model_beats_training_median(spark, large_tables):
    trips_df = trip_summaries(Tables(spark, large_tables).vehicle).where(
        "duration_seconds BETWEEN 300 AND 14400"
    )
    training_median = (
        trips_df.where(col("end_time") < models.SPLIT)
        .agg(median("duration_seconds"))
        .first()[0]
    )
    predictions_df = models.learn_trip_duration(spark, large_tables)
    holdout_df = trips_df.where(col("start_time") >= models.SPLIT).select(
        "device_id", "start_time", "duration_seconds"
    )
    assert_same_rows(predictions_df.drop("predicted_seconds"), holdout_df)
    result = predictions_df.toPandas()
    assert (result.predicted_seconds > 0).all()
    errors = result.duration_seconds - result.predicted_seconds
    assert (
        errors.abs().mean()
        <= 0.8 * (result.duration_seconds - training_median).abs().mean()
    )


def test_incident_risk_ranks_pre_incident_ticks_higher(spark, large_tables):
    result = models.learn_incident_risk(spark, large_tables).toPandas()
    assert result.risk.between(0, 1).all()
    num_positives = result.incident_follows.sum()
    num_negatives = (~result.incident_follows).sum()
    roc_auc = (
        result.risk.rank()[result.incident_follows].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert num_positives >= 200 and roc_auc >= 0.65


def test_weather_classifier_meets_accuracy_threshold(spark, large_tables):
    result = models.learn_weather_condition(spark, large_tables).toPandas()
    assert (
        result.predicted_label.isin(conditions.CONDITIONS).all()
        and result.label.isna().any()
    )
    labelled = result.dropna()
    assert (labelled.label == labelled.predicted_label).mean() >= 0.8


def test_weather_classifier_predicts_known_label_for_all_non_training_records(spark):
    train_rows = [
        make_record("a", time_at(), weather_condition=" FOG", humidity=99),
        make_record("a", time_at(), weather_condition="Rain"),
    ]
    test_rows = [
        make_record("a", time_at(), weather_condition="hail", humidity=99),
        make_record(
            "a", None, weather_condition="Sunny", humidity=255, temperature=float("nan")
        ),
        make_record(
            None,
            time_at(10),
            weather_condition="Cloudy",
            precipitation=500.0,
            temperature=-60.0,
        ),
    ]
    weather_df = make_df(spark, WEATHER, train_rows + test_rows)
    split_time = time_at(5).replace(tzinfo=UTC)
    predictions = collect_rows(conditions.predict_conditions(weather_df, split_time))
    assert_same_rows(
        [row[:2] for row in predictions],
        zip((row["seq"] for row in test_rows), [None, "sunny", "cloudy"]),
    )
    assert min(predictions)[2] == "fog" and {row[2] for row in predictions} <= {
        "fog",
        "rain",
    }
    assert {
        row[2]
        for row in collect_rows(
            conditions.predict_conditions(weather_df, split_time - DAY)
        )
    } == {None}


def test_camera_forecast_beats_per_camera_mean(spark, large_tables):
    with open_duckdb(large_tables) as connection:
        volumes = connection.sql("""
            SELECT camera_id, date_trunc('hour', event_time)::TIMESTAMP, count(DISTINCT device_id) FROM traffic_data
            WHERE event_time >= '2025-04-21' AND event_time < '2025-05-05' AND camera_id || device_id IS NOT NULL
            GROUP BY ALL
            """).fetchall()
    camera_means = {}
    for camera, hour, volume in volumes:
        if hour.month == 4:
            camera_means[camera] = camera_means.get(camera, 0) + volume / 240

    rows = collect_rows(models.forecast_camera_volume(spark, large_tables))
    assert len({row[:2] for row in rows}) == len(rows) == 96 * len(camera_means)
    assert {row[:3] for row in rows if row[2]} == {
        row for row in volumes if row[1].month == 5 and row[0] in camera_means
    }
    actual, forecast, baseline = np.array(
        [
            (volume, predicted, camera_means[camera])
            for camera, _, volume, predicted in rows
        ]
    ).T
    assert (forecast >= 0).all() and rmse(actual, forecast) <= 0.95 * rmse(
        actual, baseline
    )


def test_holdout_volumes_do_not_leak_into_forecast(spark, small_tables):
    traffic_df = Tables(spark, small_tables).traffic
    time_bounds = [models.SPLIT + days * DAY for days in (-10, 0, 4)]
    with_holdout_df, without_holdout_df = (
        camera_volume.forecast_volumes(df, *time_bounds)
        for df in (traffic_df, traffic_df.where(~held_out()))
    )
    assert_same_rows(without_holdout_df.drop("volume"), with_holdout_df.drop("volume"))


@pytest.mark.parametrize("folder", ["small_tables", "large_tables"])
def test_driving_style_clusters_are_compact_and_ordered_by_speed(
    spark, request, folder
):
    result = models.learn_driving_styles(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    speeds = result.groupby("style_no").mean_speed.mean()
    assert list(speeds.index) == [1, 2, 3, 4] and speeds.is_monotonic_increasing
    features = result[["mean_speed", "speed_spread", "stopped_share"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(result.style_no).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.55 * (scaled**2).to_numpy().sum()


def test_devices_with_identical_features_share_a_cluster(spark):
    reading_counts = {"a": 20, "b": 40, "too few": 19}
    rows = [
        make_record(device, time_at(n), speed=40.0 * (n % 2))
        for device, count in reading_counts.items()
        for n in range(count)
    ]
    rows += [
        make_record("too few", time_at(0), speed=5.0),
        make_record("too few", time_at(99), speed=999.9),
    ]
    assert_same_rows(
        styles.cluster_driving_styles(make_df(spark, VEHICLE, rows)),
        [(device, 20.0, 20.0, 0.5, 1) for device in "ab"],
    )


def test_injected_anomalies_are_flagged_with_correct_cause(spark):
    rng = random.Random(1)
    streams = {VEHICLE: {}, GPS: {}, WEATHER: {}}
    for device in "abcde":
        latitude, speed = 50.0, 60.0
        for minute in range(200):
            speed, previous_speed = 60 + 0.9 * (speed - 60) + rng.gauss(0, 8), speed
            latitude += (speed + previous_speed) / 2 / 60 / 111.2 + rng.gauss(0, 0.0001)
            temperature_zscore = rng.gauss(0, 1)
            tick = (device, time_at(minute))
            streams[VEHICLE][tick] = make_record(
                *tick, speed=speed, location=f"({latitude}, 0.5)"
            )
            streams[GPS][tick] = make_record(*tick, speed=speed + rng.gauss(0, 1))
            humidity = round(60 - 10 * temperature_zscore + rng.gauss(0, 2))
            streams[WEATHER][tick] = make_record(
                *tick, temperature=15 + 4 * temperature_zscore, humidity=humidity
            )

    # The first two are multivariate anomalies: each value is plausible, but the combination is not.
    streams[GPS]["a", time_at(50)]["speed"] -= 25
    streams[WEATHER]["b", time_at(60)] |= {"temperature": 22.0, "humidity": 78}
    streams[WEATHER]["c", time_at(70)]["temperature"] = -999.0
    streams[VEHICLE]["d", time_at(199)]["location"] = "(40.0, 0.5)"
    streams[VEHICLE]["e", time_at(20)]["speed"] = -1.0
    streams[VEHICLE]["e", time_at(40)]["speed"] = float("nan")
    streams[GPS]["e", time_at(60)]["speed"] = -1.0
    streams[VEHICLE]["blank", time_at(0)] = make_record("blank", time_at(0))

    scores_df = anomalies.score_ticks(
        *(make_df(spark, stream, rows.values()) for stream, rows in streams.items())
    )
    result = collect_rows(scores_df.select(*TICK_COLUMNS, "main_cause", "is_anomaly"))
    assert len(result) == len(streams[VEHICLE])
    assert {row[:3] for row in result if row[3]} == {
        ("a", time_at(50), "gps_gap"),
        ("b", time_at(60), "humidity"),
        ("c", time_at(70), "temperature"),
        ("d", time_at(199), "movement_gap"),
        ("e", time_at(20), "speed"),
        ("e", time_at(40), "speed"),
        ("e", time_at(60), "gps_gap"),
    }


def test_out_of_range_speeds_are_flagged_as_speed_anomalies(spark, large_tables):
    tables = Tables(spark, large_tables)
    invalid_df = deduplicate_by_tick(tables.vehicle, "speed").where(
        "speed < 0 OR speed > 250"
    )
    scores_df = anomalies.score_ticks(tables.vehicle, tables.gps, tables.weather).join(
        invalid_df, TICK_COLUMNS
    )
    assert collect_rows(scores_df.groupBy("is_anomaly", "main_cause").count()) == [
        (True, "speed", invalid_df.count())
    ]
