"""Report the latest enriched record per micro-batch, from a running stream or from stored data."""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions import geo
from kerbflow.functions.clock import DAY, MINUTE, slot_number, slot_start
from kerbflow.operators.dedupe import filter_not_null, keep_latest
from kerbflow.operators.frames import columns_except, union_all
from kerbflow.operators.joins import emergency_columns
from kerbflow.operators.sequences import with_previous
from kerbflow.operators.skew import TimeSlices
from kerbflow.schemas import TICK_COLUMNS, TICK_KEY, with_table_names
from kerbflow.session import sql_options
from kerbflow.streaming.control import DEFAULT_TRIGGER, start_stream, state_options

logger = logging.getLogger(__name__)


def log_status(batch_id: int, newest: Row | None) -> None:
    """Log a micro-batch's latest record, or that the batch was empty."""
    if newest is None:
        logger.info("batch %d brought no data", batch_id)
    else:
        fields = " ".join(f"{name}={value}" for name, value in newest.asDict().items())
        logger.info("batch %d, newest record: %s", batch_id, fields)


def latest_status(
    enriched_df: DataFrame,
    checkpoint: str,
    on_status: Callable[[int, Row | None], None] = log_status,
    trigger: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start a query that calls ``on_status`` with each batch's ID and latest record (``None`` if empty).

    The record uses the table column names. Ties are broken by the remaining columns, so replays are deterministic.
    """
    records_df = with_table_names(enriched_df)
    order_columns = ["event_time", *columns_except(records_df, ["event_time"])]

    def report_status(batch_df: DataFrame, batch_id: int) -> None:
        on_status(batch_id, keep_latest(batch_df, order=order_columns).first())

    spark = records_df.sparkSession
    with sql_options(spark, state_options(spark)):
        return start_stream(
            spark,
            records_df.writeStream.foreachBatch(report_status),
            checkpoint,
            trigger,
        )


def compute_status_per_batch(
    vehicle: DataFrame,
    weather: DataFrame,
    emergency: DataFrame,
    interval: timedelta = 2 * MINUTE,
) -> DataFrame:
    """Reconstruct the :func:`latest_status` reports from stored records, assuming none were dropped as late.

    An enriched record's arrival time is the latest of its three source records. Returns one row per non-empty
    arrival ``interval``, with its record count, the number of empty intervals before it and its latest record.
    """
    join_inputs = {
        "vehicle": (vehicle, ["location", "speed"]),
        "weather": (weather, ["weather_condition", "temperature"]),
        "emergency": (emergency, ["incident_type", "status"]),
    }
    batch_number = slot_number("received_at", interval).alias("batch")
    arrivals_df = union_all(
        filter_not_null(df, *TICK_COLUMNS).select(
            *TICK_COLUMNS, batch_number, struct("seq", *columns).alias(name)
        )
        for name, (df, columns) in join_inputs.items()
    )
    batch_stats_df = (
        _count_completed_combinations(arrivals_df, list(join_inputs))
        .groupBy("batch")
        .agg(
            F.sum("completed").alias("row_count"),
            F.max(struct("event_time", "best", "device_id")).alias("newest"),
        )
        .select(
            slot_start(col("batch"), interval).alias("batch_start"),
            "batch",
            "row_count",
            "newest.*",
        )
    )
    latitude, longitude = geo.parse_coordinates("best.vehicle.location")
    return with_previous(
        batch_stats_df, TimeSlices(keys=[], time="batch_start", width=DAY)
    ).select(
        "batch_start",
        "row_count",
        coalesce(col("batch") - col("previous.batch") - 1, lit(0)).alias(
            "empty_batches_before"
        ),
        *TICK_COLUMNS,
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        "best.vehicle.speed",
        "best.weather.weather_condition",
        "best.weather.temperature",
        *emergency_columns("best.emergency"),
    )


def _count_completed_combinations(
    arrivals_df: DataFrame, input_names: list[str]
) -> DataFrame:
    """Count the new matches per join key and batch, and select the one with the highest ``seq`` as ``best``.

    Duplicate keys cause join fan-out, so matches are counted without being materialized: the cumulative count
    is the product of the running row counts of the inputs.
    """
    per_batch_df = arrivals_df.groupBy(*TICK_KEY, "batch").agg(
        *(count(name).alias(f"{name}_rows") for name in input_names),
        *(F.max(name).alias(name) for name in input_names),
    )
    running_window = Window.partitionBy(*TICK_KEY).orderBy("batch")
    current_total, previous_total = lit(1), lit(1)
    for name in input_names:
        running_count = F.sum(f"{name}_rows").over(running_window)
        current_total = current_total * running_count
        previous_total = previous_total * (running_count - col(f"{name}_rows"))

    # A new match has at least one record from this batch; the other two may come from earlier batches.
    candidates = []
    for new_input in input_names:
        struct_fields = [
            (
                col(name) if name == new_input else F.max(name).over(running_window)
            ).alias(name)
            for name in input_names
        ]
        candidates.append(when(col(new_input).isNotNull(), struct(*struct_fields)))
    match_counts_df = per_batch_df.select(
        *TICK_COLUMNS,
        "batch",
        (current_total - previous_total).alias("completed"),
        greatest(*candidates).alias("best"),
    )
    return match_counts_df.filter(col("completed") > 0)
