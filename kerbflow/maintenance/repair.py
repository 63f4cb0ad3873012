"""Backfill the enriched dataset with late-arriving ticks that the streaming join dropped."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from kerbflow.functions.clock import MINUTE, seconds_between
from kerbflow.operators.dedupe import align_ticks, filter_not_null
from kerbflow.operators.joins import (
    EMERGENCY_COLUMNS,
    WEATHER_COLUMNS,
    emergency_columns,
)
from kerbflow.operators.telemetry import parse_location
from kerbflow.schemas import TICK_COLUMNS, TICK_KEY
from kerbflow.sources.lake import append_lake, read_lake


def build_enriched_ticks(
    vehicle: DataFrame, weather: DataFrame, emergency: DataFrame
) -> DataFrame:
    """Build one enriched record per tick present in all three streams, with the delay of its last-arriving input."""
    common_columns = [*TICK_COLUMNS, "seq", "received_at"]
    streams = {
        "vehicle": parse_location(
            vehicle.select(*common_columns, "location", "speed", "direction")
        ),
        "weather": weather.select(*common_columns, *WEATHER_COLUMNS),
        "emergency": emergency.select(*common_columns, *EMERGENCY_COLUMNS),
    }
    completed_at = greatest(*(f"{name}.received_at" for name in streams))
    return filter_not_null(align_ticks(streams), *streams).select(
        *TICK_COLUMNS,
        *(
            f"vehicle.{name}"
            for name in ("latitude", "longitude", "speed", "direction")
        ),
        *(f"weather.{name}" for name in WEATHER_COLUMNS),
        *emergency_columns("emergency"),
        seconds_between("event_time", completed_at).alias("delay_seconds"),
    )


def write_on_time_ticks(
    ticks: DataFrame, root: str, dataset: str, allowed_delay: timedelta = 2 * MINUTE
) -> None:
    """Append the ticks whose inputs all arrived within ``allowed_delay``, in time for streaming enrichment."""
    on_time = ticks.filter(col("delay_seconds") <= allowed_delay.total_seconds())
    append_lake(on_time.withColumn("repaired", lit(False)), root, dataset)


def backfill_missing_ticks(ticks: DataFrame, root: str, dataset: str) -> None:
    """Idempotently append the ticks missing from the dataset, leaving existing rows unchanged."""
    missing = ticks.join(
        read_lake(ticks.sparkSession, root, dataset), TICK_KEY, "left_anti"
    )
    append_lake(
        missing.select(*ticks.columns, lit(True).alias("repaired")), root, dataset
    )
