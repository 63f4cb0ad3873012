"""Data quality jobs for the input streams."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics import clocks, quality, sketches
from kerbflow.scratch import materialize, scratch_folder
from kerbflow.session import run_concurrently
from kerbflow.sources.lake import append_lake
from kerbflow.sources.tables import Tables


def infer_topic_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed in each topic to detect schema drift."""
    return quality.profile_topic_fields(Tables(spark, data_dir).messages)


def profile_stream_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of the five streams: nulls, empty strings, distinct values, lengths and ranges."""
    tables = Tables(spark, data_dir).by_dataset()
    return quality.profile_columns(
        {name: df.drop("seq", "received_at") for name, df in tables.items()}
    )


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a watermark of 2, 10 or 60 minutes would treat as late."""
    return quality.count_late_arrivals(Tables(spark, data_dir).by_dataset())


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail percentiles of delivery delay per stream and day to help choose a watermark."""
    return sketches.estimate_delay_percentiles(Tables(spark, data_dir).by_dataset())


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter devices in each stream and estimate their row counts."""
    return sketches.find_heavy_hitters(Tables(spark, data_dir).by_dataset())


def correct_device_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate clock skew per device, write the five streams with corrected timestamps, and return the ticks."""
    tables = Tables(spark, data_dir).by_dataset()
    root = scratch_folder(spark, "lake")
    ticks = materialize(clocks.correct_clock_skew(tables), "corrected-ticks")
    corrected_tables = {
        name: clocks.with_corrected_time(df, ticks) for name, df in tables.items()
    }
    run_concurrently(
        spark,
        [partial(append_lake, df, root, name) for name, df in corrected_tables.items()],
    )
    return ticks
