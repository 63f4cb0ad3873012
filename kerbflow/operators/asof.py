"""As-of joins: match each row to the latest reading at or before its event time.

Each row matches at most one reading. Readings are forward-filled across time slices, as in
:mod:`kerbflow.operators.sequences`, and both sides are deduplicated before sorting.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, last, lit, max_by, when

from kerbflow.functions.clock import duration_exceeds
from kerbflow.operators.dedupe import align_ticks
from kerbflow.operators.frames import columns_except, union_all
from kerbflow.operators.skew import TimeSlices


def enrich_latest(
    df: DataFrame,
    readings: Mapping[str, DataFrame],
    by: Sequence[str] = ("device_id",),
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Left as-of join ``df`` to each DataFrame in ``readings``, adding a struct column named after its key.

    The struct holds the latest reading with the same ``by`` values at or before the row's event time, with
    the reading's own event time in ``reading_time``. Ties are broken by the highest ``seq``. The struct is null
    if there is no such reading, or none within ``tolerance``.
    """
    keys = ["event_time", *by]
    slices = TimeSlices(by).fitted_to(df, *readings.values())
    matches = latest_at_ticks(df.select(*keys), readings, slices, tolerance)
    return df.join(matches, keys, "left").select(*df.columns, *readings)


def latest_at_ticks(
    ticks: DataFrame,
    readings: Mapping[str, DataFrame],
    slices: TimeSlices,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Return one row per non-null key and time in ``ticks``, like :func:`enrich_latest` without the final join."""
    by = slices.keys
    keys = ["event_time", *by]
    timestamped = {
        name: df.withColumn("reading_time", col("event_time"))
        for name, df in readings.items()
    }
    timeline = align_ticks(
        {"_tick": ticks.withColumn("seq", lit(0)), **timestamped}, keys, newest=True
    )
    timeline = timeline.withColumn("_slice", slices.start())

    latest_per_slice = timeline.groupBy("_slice", *by).agg(
        count("_tick").alias("_ticks"),
        *(max_by(name, f"{name}.reading_time").alias(name) for name in readings),
    )
    prior_slices_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = latest_per_slice.withColumns(
        {name: last(name, True).over(prior_slices_window) for name in readings}
    )

    # Seed rows carry readings over from earlier slices. Their event time is null, so they sort first in each slice.
    fill_window = (
        Window.partitionBy("_slice", *by)
        .orderBy("event_time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = union_all([timeline, seed_rows.filter(col("_ticks") > 0)]).withColumns(
        {name: last(name, True).over(fill_window) for name in readings}
    )
    if tolerance is not None:
        is_stale = {
            name: duration_exceeds(f"{name}.reading_time", "event_time", tolerance)
            for name in readings
        }
        filled = filled.withColumns(
            {name: when(~is_stale[name], col(name)) for name in readings}
        )
    passthrough_columns = [
        f"_tick.{name}" for name in columns_except(ticks, [*keys, "seq"])
    ]
    return filled.filter(col("_tick").isNotNull()).select(
        *keys, *passthrough_columns, *readings
    )
