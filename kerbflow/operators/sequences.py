"""Order-dependent operations on per-device series that avoid sorting a whole series in one task.

A window partitioned by device sends all rows of a hot device to a single task. Instead, each series is split
into time slices that are processed independently. Only the first and last row of each slice go through a
per-device window to link the slices, so that step scales with the time range rather than the row count.

Rows must be unique by keys and time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lead, struct, when

from kerbflow.operators.frames import columns_except
from kerbflow.operators.skew import TimeSlices


def device_slices(*dfs: DataFrame) -> TimeSlices:
    """Return per-device time slices fitted to the materialized ``dfs``."""
    return TimeSlices().fitted_to(*dfs)


def with_previous(df: DataFrame, slices: TimeSlices) -> DataFrame:
    """Add ``previous``: a struct with the preceding row in the series regardless of age, or null for the first row."""
    sliced = _lag_within_slices(df, slices)
    first_rows = _link_slice_boundaries(sliced, slices).filter("_opens")
    return (
        sliced.filter(~col("_opens"))
        .unionByName(first_rows)
        .select(*df.columns, "previous")
    )


def number_runs(
    df: DataFrame, break_condition: Column, slices: TimeSlices
) -> DataFrame:
    """Split each series into runs, adding ``previous`` and a 1-based ``run_no`` and ``row_no`` per series.

    ``break_condition`` is true for rows that start a new run; it may reference the row's columns and ``previous``.
    The result is partitioned by ``time_slice`` and the keys, so a window on those needs no further shuffle.
    """
    slice_key = ["time_slice", *slices.keys]
    is_slice_start = col("_opens")
    slice_window = _cumulative_window(slice_key, slices.time)
    sliced = _lag_within_slices(df, slices).withColumns(
        {
            "_inner_breaks": count_if(~is_slice_start & break_condition).over(
                slice_window
            ),
            "_inner_rows": count_if(~is_slice_start).over(slice_window),
        }
    )

    # A slice's first row accounts for the boundary before it; its last row carries the counts for the rest of the slice.
    starts_run = when(col("previous").isNull() | break_condition, 1).otherwise(0)
    series_window = _cumulative_window(slices.keys, slices.time)
    boundaries = _link_slice_boundaries(sliced, slices).select(
        *slice_key,
        is_slice_start,
        col("previous").alias("_before_slice"),
        F.sum(when(is_slice_start, starts_run).otherwise(col("_inner_breaks")))
        .over(series_window)
        .alias("_first_run"),
        F.sum(when(is_slice_start, 1).otherwise(col("_inner_rows")))
        .over(series_window)
        .alias("_first_row"),
    )
    return sliced.join(
        boundaries.filter(is_slice_start).drop("_opens"), slice_key, "left"
    ).select(
        *df.columns,
        "time_slice",
        coalesce("previous", "_before_slice").alias("previous"),
        (col("_first_run") + col("_inner_breaks")).alias("run_no"),
        (col("_first_row") + col("_inner_rows")).alias("row_no"),
    )


def _cumulative_window(keys: Sequence[str], time_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _lag_within_slices(df: DataFrame, slices: TimeSlices) -> DataFrame:
    """Add the previous row within each slice, and flag the slice's first and last rows."""
    slice_window = Window.partitionBy("time_slice", *slices.keys).orderBy(slices.time)
    row_struct = struct(*columns_except(df, slices.keys))
    lagged = df.withColumn("time_slice", slices.start()).withColumns(
        {
            "previous": lag(row_struct).over(slice_window),
            "_closes": lead(slices.time).over(slice_window).isNull(),
        }
    )
    return lagged.withColumns({"_opens": col("previous").isNull(), "_row": row_struct})


def _link_slice_boundaries(sliced: DataFrame, slices: TimeSlices) -> DataFrame:
    """Return each slice's first and last rows, with the first row's ``previous`` taken from the preceding slice."""
    boundaries = sliced.filter(col("_opens") | col("_closes"))
    return boundaries.withColumn(
        "previous",
        lag("_row").over(Window.partitionBy(*slices.keys).orderBy(slices.time)),
    )
