"""Row-level transformations and filters for telemetry records, for both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbflow.functions import geo
from kerbflow.functions.clock import is_rush_hour, utc_hour
from kerbflow.operators.frames import with_columns_no_pushdown

DEFAULT_WATERMARK = "2 minutes"

# Values of an emergency record's type and status. Heartbeats use the string "None" as their type.
INCIDENT_TYPES = ("Accident", "Fire", "Medical")
NO_INCIDENT = "None"
ACTIVE = "Active"
RESOLVED = "Resolved"


def with_event_time(
    df: DataFrame, delay: str = DEFAULT_WATERMARK, column: str = "event_time"
) -> DataFrame:
    """Set the event-time watermark, which limits how long stateful operators wait for late data. No-op in batch."""
    return df.withWatermark(column, delay)


def parse_location(df: DataFrame, column: str = "location") -> DataFrame:
    """Replace the location string with trailing ``latitude`` and ``longitude`` columns, null if parsing fails."""
    return df.withColumns(geo.parse_coordinates(column)._asdict()).drop(column)


def parse_valid_locations(df: DataFrame, column: str = "location") -> DataFrame:
    """Like :func:`parse_location`, but keep only records with valid coordinates."""
    parsed = with_columns_no_pushdown(df, geo.parse_coordinates(column)._asdict())
    return parsed.drop(column).filter(geo.is_valid_fix(geo.position()))


def format_location(df: DataFrame, column: str = "location") -> DataFrame:
    """Add ``column`` with ``latitude`` and ``longitude`` formatted as a canonical location string."""
    return df.withColumn(column, geo.location_text(geo.position()))


def tag_rush_hour(df: DataFrame) -> DataFrame:
    """Add ``hour_of_day`` and a ``rush_hour`` flag based on the event time."""
    return df.withColumns(
        {"hour_of_day": utc_hour("event_time"), "rush_hour": is_rush_hour("event_time")}
    )


def active_incidents(emergency: DataFrame) -> DataFrame:
    """Return active incident reports, excluding heartbeats. Reports with a null type are kept."""
    return emergency.filter(
        (col("status") == ACTIVE) & ~col("incident_type").eqNullSafe(NO_INCIDENT)
    )


def reached_destination(
    points: DataFrame, destination: tuple[float, float] = geo.DESTINATION
) -> DataFrame:
    """Return the points at or north-west of ``destination``."""
    return points.filter(geo.is_at_destination(geo.position(), destination))
