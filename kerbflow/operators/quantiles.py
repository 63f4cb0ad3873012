"""Exact percentiles for groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in the memory of one task. These functions
pre-aggregate value counts before the shuffle and sort instead, and :func:`exact_percentile` sorts only the
histogram bins that contain the percentile. Both interpolate linearly at rank ``fraction * (n - 1)``.

Keys and values must not be null, and values must be finite.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, log1p, signum, when

# Log-scale bins keep the bin count bounded for any value range. Each bin spans about 0.2%.
_BINS_PER_LOG_UNIT = 512


def exact_percentile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fraction: float,
    name: str,
    lower: bool = False,
) -> DataFrame:
    """Return one row per group, with the percentile of ``value_col`` as column ``name``.

    With ``lower``, take the lower value instead of interpolating. A histogram locates the one or two bins
    that contain the percentile; the other bins contribute only their row counts.
    """
    bin_index = floor(signum(value_col) * log1p(F.abs(value_col)) * _BINS_PER_LOG_UNIT)
    counts = _value_counts(df, keys, value_col).withColumn("_band", bin_index)

    bin_window = Window.partitionBy(*keys).orderBy("_band")
    histogram = counts.groupBy(*keys, "_band").agg(F.sum("_copies").alias("_size"))
    histogram = histogram.withColumns(
        {
            "_below": F.sum("_size").over(bin_window) - col("_size"),
            "_total": F.sum("_size").over(Window.partitionBy(*keys)),
        }
    )
    rank = fraction * (col("_total") - 1)
    target_bins = histogram.filter(
        (col("_below") <= ceil(rank)) & (col("_below") + col("_size") > floor(rank))
    )

    candidates = counts.join(target_bins, [*keys, "_band"])
    value_window = Window.partitionBy(*keys).orderBy(value_col)
    ranked = candidates.withColumn(
        "_through",
        F.min("_below").over(value_window) + F.sum("_copies").over(value_window),
    )
    if lower:
        return (
            ranked.filter(col("_through") > floor(rank))
            .groupBy(*keys)
            .agg(F.min(value_col).alias(name))
        )
    return _interpolate(ranked, keys, value_col, fraction, name).drop("row_count")


def sorted_percentile(
    df: DataFrame, keys: Sequence[str], value_col: str, fraction: float, name: str
) -> DataFrame:
    """Compute each group's exact percentile and ``row_count`` by sorting all of its distinct values.

    This is cheaper than :func:`exact_percentile` for fine-grained groups, such as per device and hour.
    """
    group_window = Window.partitionBy(*keys)
    ranked = _value_counts(df, keys, value_col).withColumns(
        {
            "_through": F.sum("_copies").over(group_window.orderBy(value_col)),
            "_total": F.sum("_copies").over(group_window),
        }
    )
    return _interpolate(ranked, keys, value_col, fraction, name)


def _value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    return df.groupBy(*keys, value_col).agg(count("*").alias("_copies"))


def _interpolate(
    ranked: DataFrame, keys: Sequence[str], value_col: str, fraction: float, name: str
) -> DataFrame:
    """Interpolate each group's percentile from its values and their cumulative row counts."""
    rank = fraction * (col("_total") - 1)
    lower = F.min(when(col("_through") > floor(rank), col(value_col)))
    upper = F.min(when(col("_through") > ceil(rank), col(value_col)))
    return ranked.groupBy(*keys).agg(
        (lower + F.min(rank - floor(rank)) * (upper - lower)).alias(name),
        F.min("_total").alias("row_count"),
    )
