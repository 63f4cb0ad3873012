"""Weather and air quality jobs based on fleet sensor readings."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics import weather
from kerbflow.sources.tables import Tables


def weather_grid_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mobile weather sensor readings by grid cell and hour."""
    return weather.build_hourly_grid(Tables(spark, data_dir).weather)


def air_quality_rolling_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and rolling 24-hour air quality for each grid cell."""
    return weather.rolling_air_quality(Tables(spark, data_dir).weather)


def borrow_nearby_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weather for track points using the nearest recent reading from another device."""
    tables = Tables(spark, data_dir)
    return weather.impute_from_nearby_devices(tables.vehicle, tables.weather)


def temperature_sensor_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature sensors with a consistent bias relative to the rest of the fleet."""
    return weather.estimate_thermometer_bias(Tables(spark, data_dir).weather)
