"""Clock skew correction: align device event times with the broker's clock."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_micros, unix_micros, when

from kerbflow.functions.clock import DAY, to_micros
from kerbflow.operators.dedupe import filter_not_null
from kerbflow.operators.frames import union_datasets
from kerbflow.operators.quantiles import exact_percentile
from kerbflow.schemas import TICK_COLUMNS, TICK_KEY
from kerbflow.scratch import materialize


def correct_clock_skew(
    tables: Mapping[str, DataFrame], reset_threshold: timedelta = 30 * DAY
) -> DataFrame:
    """Return each distinct tick in the stream ``tables`` with its device's clock offset and ``corrected_time``.

    The offset is the lower median of the delays from event time to first arrival, making it robust to late and
    redelivered records. A tick whose absolute delay exceeds ``reset_threshold`` is treated as a clock reset: it is
    excluded from the offset estimate, and its first arrival time is used as the corrected time.
    """
    arrivals = filter_not_null(
        union_datasets(tables, *TICK_COLUMNS, "received_at"), *TICK_COLUMNS
    ).groupBy(*TICK_KEY)
    ticks = arrivals.agg(
        count("*").alias("source_rows"), F.min("received_at").alias("first_received_at")
    )
    delay = unix_micros("first_received_at") - unix_micros("event_time")
    was_reset = F.abs(delay) > to_micros(reset_threshold)
    ticks = materialize(
        ticks.withColumns({"delay": delay, "clock_reset": was_reset}), "ticks"
    )
    offsets = exact_percentile(
        ticks.filter(~col("clock_reset")),
        ["device_id"],
        "delay",
        0.5,
        "offset",
        lower=True,
    )
    adjusted_time = timestamp_micros(unix_micros("event_time") + col("offset"))
    return ticks.join(offsets, "device_id", "left").select(
        *TICK_COLUMNS,
        "source_rows",
        "first_received_at",
        "clock_reset",
        (col("offset") / 1e6).alias("offset_seconds"),
        when(col("clock_reset"), col("first_received_at"))
        .otherwise(adjusted_time)
        .alias("corrected_time"),
    )


def with_corrected_time(records: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add ``corrected_time`` to ``records`` from the matching tick; null if the device ID or event time is null."""
    corrected_times = ticks.select(*TICK_COLUMNS, "corrected_time")
    return records.join(corrected_times, TICK_KEY, "left").select(
        *records.columns, "corrected_time"
    )
