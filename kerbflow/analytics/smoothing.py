"""Exponential moving average (EMA) over irregular time series, computed in parallel for series of any length.

The EMA recurrence expands to a sum of all earlier readings, each decayed by its age. Rescaled to the start of
a short period, this is a plain running sum plus a carry-over computed from the totals of earlier periods.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    exp,
    expm1,
    inline,
    lit,
    struct,
    when,
)

from kerbflow.analytics.tracks import TRIP_GAP, gap_exceeds, get_speed_series
from kerbflow.functions.clock import MINUTE, floor_time, seconds_between
from kerbflow.operators.sequences import number_runs
from kerbflow.operators.skew import TimeSlices
from kerbflow.schemas import TICK_COLUMNS

# exp(-x) underflows to exactly zero in double precision for x at or above this value.
_UNDERFLOW_EXPONENT = 746
# Maximum period length in decay time constants, which keeps exp() well clear of overflow.
_MAX_PERIOD_IN_DECAYS = 100


def smooth_speed(
    vehicle: DataFrame,
    decay: timedelta = 3 * MINUTE,
    restart_after: timedelta = TRIP_GAP,
) -> DataFrame:
    """Return each device's speeds with their EMA as ``smoothed_speed``, reset after gaps over ``restart_after``."""
    period = min(TimeSlices.width, _MAX_PERIOD_IN_DECAYS * decay)
    slices = TimeSlices(width=period).fitted_to(vehicle)
    readings = number_runs(
        get_speed_series(vehicle), gap_exceeds(restart_after), slices
    )

    is_run_start = col("previous").isNull() | gap_exceeds(restart_after)
    weight = -expm1(
        -seconds_between("previous.event_time", "event_time") / decay.total_seconds()
    )
    scale_factor = exp(
        seconds_between(floor_time("event_time", period), "event_time")
        / decay.total_seconds()
    )
    readings = readings.withColumn(
        "term", when(is_run_start, 1.0).otherwise(weight) * col("speed") * scale_factor
    )

    slice_key = ["time_slice", "device_id"]
    slice_totals = readings.groupBy(*slice_key, "run_no").agg(
        F.sum("term").alias("total")
    )
    running_window = (
        Window.partitionBy(*slice_key, "run_no")
        .orderBy("event_time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = readings.withColumn("own", F.sum("term").over(running_window))
    carry_over = when(
        col("run_no") == col("continued_run"), col("inherited")
    ).otherwise(0.0)
    smoothed = when(is_run_start, col("speed")).otherwise(
        (carry_over + col("own")) / scale_factor
    )
    return running_sums.join(
        _compute_carry_over(slice_totals, period, decay), slice_key, "left"
    ).select(*TICK_COLUMNS, "speed", smoothed.alias("smoothed_speed"))


def _compute_carry_over(
    slice_totals: DataFrame, period: timedelta, decay: timedelta
) -> DataFrame:
    """For each slice that continues a run, compute the decayed sum of the run's earlier slices.

    A period contains one slice, or several during a device's bursts. The lookback window over periods extends
    until the decay factor underflows to zero, so no nonzero contribution is dropped.
    """
    run_key = ["device_id", "run_no"]
    slices = slice_totals.withColumn(
        "start", floor_time("time_slice", period)
    ).repartition(*run_key)
    preceding_window = (
        Window.partitionBy(*run_key, "start")
        .orderBy("time_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = (
        slices.withColumn(
            "before", coalesce(F.sum("total").over(preceding_window), lit(0.0))
        )
        .groupBy(*run_key, "start")
        .agg(
            F.sum("total").alias("total"),
            collect_list(struct("time_slice", "before")).alias("slices"),
        )
    )

    def add_decayed_total(acc: Column, prior_period: Column) -> Column:
        return acc + prior_period["total"] * exp(
            -seconds_between(prior_period["start"], "start") / decay.total_seconds()
        )

    lookback_periods = math.ceil(_UNDERFLOW_EXPONENT * decay / period)
    lookback_window = (
        Window.partitionBy(*run_key).orderBy("start").rowsBetween(-lookback_periods, -1)
    )
    return (
        periods.withColumn(
            "earlier", collect_list(struct("start", "total")).over(lookback_window)
        )
        .withColumn("handed_on", aggregate("earlier", lit(0.0), add_decayed_total))
        .select(
            "device_id",
            col("run_no").alias("continued_run"),
            "handed_on",
            inline("slices"),
        )
        .withColumn("inherited", col("handed_on") + col("before"))
        .filter(col("inherited") > 0)
    )
