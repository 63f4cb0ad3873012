"""Fleet analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics import fleet, sketches
from kerbflow.operators import telemetry
from kerbflow.schemas import TICK_COLUMNS
from kerbflow.scratch import materialize
from kerbflow.sources.tables import Tables


def format_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each vehicle record's coordinates and format them as a canonical location string."""
    points = telemetry.parse_location(
        Tables(spark, data_dir).vehicle.select("seq", "location")
    )
    return telemetry.format_location(points, "location_text")


def tag_rush_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each vehicle record as inside or outside the morning and evening rush hours."""
    return telemetry.tag_rush_hour(
        Tables(spark, data_dir).vehicle.select("seq", *TICK_COLUMNS, "speed")
    )


def latest_row_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest vehicle record for each device, and flag the latest overall."""
    return fleet.get_latest_per_device(Tables(spark, data_dir).vehicle)


def speed_by_weather_and_rush_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare driving speed across weather conditions, inside and outside rush hours."""
    tables = Tables(spark, data_dir)
    return fleet.speed_by_weather(tables.vehicle, tables.weather)


def fleet_speed_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fleet size and speeds by fuel, make and model, with subtotals and a grand total."""
    return fleet.speed_rollup(Tables(spark, data_dir).vehicle)


def gps_speed_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices whose GPS speed does not match the vehicle-reported speed."""
    tables = Tables(spark, data_dir)
    return fleet.compare_gps_speeds(tables.vehicle, tables.gps)


def approx_distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a sketch per grid cell and day, then use the sketches to estimate distinct vehicles per cell."""
    device_sketches = materialize(
        sketches.build_device_sketches(Tables(spark, data_dir).vehicle),
        "device-sketches",
    )
    return sketches.estimate_distinct_devices(device_sketches)


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 85th and 99th percentile of speed by vehicle type and hour of the day."""
    return sketches.estimate_speed_percentiles(Tables(spark, data_dir).gps)
