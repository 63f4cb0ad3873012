"""Deduplication operators.

These use aggregations rather than window functions. Partial aggregation removes duplicates before the
shuffle, so each task emits only one row even for a heavily duplicated record.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, max_by, min_by, struct, when

from kerbflow.operators.frames import columns_except, union_all
from kerbflow.schemas import TICK_COLUMNS, TICK_KEY


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    condition = lit(True)
    for name in columns:
        condition &= col(name).isNotNull()
    return df.filter(condition)


def keep_first(
    df: DataFrame, keys: Sequence[str], order: str | Sequence[str] = "seq"
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by the ``order`` column or columns."""
    sort_key = order if isinstance(order, str) else struct(*order)
    first_row = min_by(struct(*columns_except(df, keys)), sort_key)
    return df.groupBy(*keys).agg(first_row.alias("_row")).select(*keys, "_row.*")


def keep_latest(
    df: DataFrame, by: Sequence[str] = (), order: Sequence[str] = ("event_time", "seq")
) -> DataFrame:
    """Return the latest row per ``by`` group, or overall if ``by`` is empty. Later ``order`` columns break ties."""
    if not by:
        return df.orderBy(*(desc(name) for name in order)).limit(1)
    newest = max_by(struct(*columns_except(df, by)), struct(*order))
    return df.groupBy(*by).agg(newest.alias("_row")).select(*by, "_row.*")


def deduplicate_by_tick(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on device and event time, keeping ``columns`` from the first record the broker received."""
    return keep_first(
        filter_not_null(df, *TICK_COLUMNS).select(*TICK_COLUMNS, "seq", *columns),
        TICK_KEY,
    ).select(*TICK_COLUMNS, *columns)


def deduplicate_by_event_id(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the first record per event id. Records with a null id are all kept."""
    fallback_key = when(col("id").isNull(), col("seq")).alias("_lone")
    return keep_first(
        df.select("id", fallback_key, "seq", *columns), ["id", "_lone"]
    ).select(*columns)


def align_ticks(
    streams: Mapping[str, DataFrame],
    keys: Sequence[str] = TICK_KEY,
    newest: bool = False,
) -> DataFrame:
    """Align streams on ``keys``, returning one row per non-null key present in any of them.

    Each stream becomes a struct column of the same name, holding its record with the lowest ``seq`` (the
    highest if ``newest``), or null if it has no record for the key. This is equivalent to deduplicating each
    stream and full outer joining the results, but needs only one shuffle.
    """
    unioned = union_all(
        filter_not_null(df, *keys).select(
            *keys, struct(*columns_except(df, keys)).alias(name)
        )
        for name, df in streams.items()
    )
    agg_func = max_by if newest else min_by
    return unioned.groupBy(*keys).agg(
        *(agg_func(name, f"{name}.seq").alias(name) for name in streams)
    )
