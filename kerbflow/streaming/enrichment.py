"""Streaming enrichment using outer, interval and window joins as alternatives to the exact inner join."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbflow.analytics import enrichment
from kerbflow.operators.dedupe import filter_not_null
from kerbflow.schemas import TICK_COLUMNS
from kerbflow.streaming.runs import StreamRun


def start_outer_enrichment(
    vehicle: DataFrame, weather: DataFrame, emergency: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Write each vehicle record with its matches, or with nulls once the watermark rules out a match."""
    return run.append(
        enrichment.enrich_keeping_unmatched(
            *_apply_watermarks(run, vehicle, weather, emergency), run.lanes
        )
    )


def start_interval_enrichment(
    vehicle: DataFrame,
    weather: DataFrame,
    run: StreamRun,
    before: timedelta = enrichment.TOLERANCE,
    after: timedelta = enrichment.TOLERANCE,
) -> StreamingQuery:
    """Write every pair of vehicle and weather records from the same device within the time tolerance."""
    return run.append(
        enrichment.join_within_tolerance(
            *_apply_watermarks(run, vehicle, weather), before, after, run.lanes
        )
    )


def start_window_enrichment(
    vehicle: DataFrame,
    weather: DataFrame,
    emergency: DataFrame,
    run: StreamRun,
    size: timedelta = enrichment.WINDOW_SIZE,
) -> StreamingQuery:
    """Write every combination of vehicle, weather and emergency records per device and tumbling window."""
    return run.append(
        enrichment.within_window(
            *_apply_watermarks(run, vehicle, weather, emergency), size, run.lanes
        )
    )


def _apply_watermarks(run: StreamRun, *streams: DataFrame) -> list[DataFrame]:
    return [run.watch(filter_not_null(df, *TICK_COLUMNS)) for df in streams]
