"""Machine learning jobs. Predictive jobs train on data before ``split`` and predict on the remainder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics.trips import trip_summaries
from kerbflow.functions.clock import DAY
from kerbflow.learning import anomalies, camera_volume, conditions, driving, styles
from kerbflow.sources.tables import Tables

SPLIT = datetime(2025, 5, 1, tzinfo=UTC)


def learn_speed_model(
    spark: SparkSession, data_dir: str, split: datetime = SPLIT
) -> DataFrame:
    """Train a speed model on location, time and weather, and predict speeds for the holdout period."""
    tables = Tables(spark, data_dir)
    return driving.predict_speeds(tables.vehicle, tables.weather, split)


def learn_trip_duration(
    spark: SparkSession, data_dir: str, split: datetime = SPLIT
) -> DataFrame:
    """Train a model to predict trip duration from origin, destination and departure time."""
    return driving.predict_trip_durations(
        trip_summaries(Tables(spark, data_dir).vehicle), split
    )


def learn_incident_risk(
    spark: SparkSession, data_dir: str, split: datetime = SPLIT
) -> DataFrame:
    """Train a model to predict the risk that a vehicle reports an incident within the next five minutes."""
    tables = Tables(spark, data_dir)
    return driving.predict_incident_risk(
        tables.vehicle, tables.weather, tables.emergency, split
    )


def learn_weather_condition(
    spark: SparkSession, data_dir: str, split: datetime = SPLIT
) -> DataFrame:
    """Train a weather condition classifier on sensor measurements and impute missing conditions."""
    return conditions.predict_conditions(Tables(spark, data_dir).weather, split)


def forecast_camera_volume(
    spark: SparkSession, data_dir: str, split: datetime = SPLIT
) -> DataFrame:
    """Forecast four days of hourly traffic volume per camera from the previous ten days."""
    traffic_df = Tables(spark, data_dir).traffic
    return camera_volume.forecast_volumes(
        traffic_df, split - 10 * DAY, split, split + 4 * DAY
    )


def learn_driving_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into four driving styles by their speed behaviour."""
    return styles.cluster_driving_styles(Tables(spark, data_dir).vehicle)


def learn_telemetry_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an anomaly detection model on speed, movement and weather features, and score each tick."""
    tables = Tables(spark, data_dir)
    return anomalies.score_ticks(tables.vehicle, tables.gps, tables.weather)
