"""Enrichment jobs for stored vehicle records."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics import enrichment
from kerbflow.operators import joins
from kerbflow.operators.telemetry import parse_location
from kerbflow.sources.tables import Tables
from kerbflow.streaming.status import compute_status_per_batch


def enrich_exact_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join vehicle positions to weather and emergency records on device and exact event time."""
    tables = Tables(spark, data_dir)
    return joins.enrich_exact(
        parse_location(tables.vehicle),
        tables.weather,
        tables.emergency,
        by=["device_id"],
    )


def enrich_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vehicle record to its device's weather readings up to two minutes before or after it."""
    tables = Tables(spark, data_dir)
    return enrichment.join_within_tolerance(tables.vehicle, tables.weather)


def enrich_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join vehicle records to their device's weather and emergency records in the same two-minute window."""
    tables = Tables(spark, data_dir)
    return enrichment.within_window(tables.vehicle, tables.weather, tables.emergency)


def enrich_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each vehicle record with its device's latest weather and emergency records."""
    tables = Tables(spark, data_dir)
    return enrichment.with_latest_readings(
        tables.vehicle, tables.weather, tables.emergency
    )


def enrich_all_five_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one wide record for each vehicle tick from all five streams."""
    tables = Tables(spark, data_dir)
    return enrichment.build_wide_ticks(
        tables.vehicle, tables.gps, tables.traffic, tables.weather, tables.emergency
    )


def enrichment_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many vehicle records the exact-match enrichment drops per device, and why."""
    tables = Tables(spark, data_dir)
    return enrichment.audit_join_loss(tables.vehicle, tables.weather, tables.emergency)


def latest_status_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest enriched record per two-minute arrival batch, including empty batches."""
    tables = Tables(spark, data_dir)
    return compute_status_per_batch(tables.vehicle, tables.weather, tables.emergency)
