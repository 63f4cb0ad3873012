"""Incident analysis and emergency response jobs."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics import incidents
from kerbflow.operators import telemetry
from kerbflow.sources.tables import Tables


def active_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the emergency stream to active incident reports, excluding heartbeats."""
    reports = telemetry.parse_location(
        telemetry.active_incidents(Tables(spark, data_dir).emergency)
    )
    id_columns = ["seq", "id", "device_id", "incident_id", "incident_type"]
    return reports.select(
        *id_columns, "event_time", "latitude", "longitude", "description"
    )


def vehicles_near_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find other vehicles that came within one kilometre of an incident in its first ten minutes."""
    tables = Tables(spark, data_dir)
    return incidents.find_nearby_vehicles(tables.vehicle, tables.emergency)


def incident_speed_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic speed near each incident in the 15 minutes before and after it started."""
    tables = Tables(spark, data_dir)
    return incidents.compute_speed_impact(tables.vehicle, tables.emergency)


def incident_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of new incidents per 1,000 reported ticks for each weather condition."""
    tables = Tables(spark, data_dir)
    return incidents.rate_by_weather(tables.emergency, tables.weather)


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster incidents reported by multiple devices into single events by location and time."""
    return incidents.cluster_incidents(Tables(spark, data_dir).emergency)


def place_response_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest eight emergency response station sites by clustering incident locations."""
    return incidents.locate_response_stations(Tables(spark, data_dir).emergency)
