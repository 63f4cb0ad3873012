"""Range validation for sensor measurements and normalization of categorical values."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower, nullif, trim, when

# Inclusive ranges that a working sensor can report. Fault codes such as -999 or 655.35 fall outside them.
PLAUSIBLE_RANGES = {
    "speed": (0, 250),
    "temperature": (-60, 60),
    "precipitation": (0, 500),
    "wind_speed": (0, 300),
    "humidity": (0, 100),
    "air_quality_index": (0, 500),
}

# Speeds in km/h below which a vehicle is classified as stopped or slow, respectively.
STOPPED_SPEED_THRESHOLD = 1
SLOW_SPEED_THRESHOLD = 20


def is_plausible(column: str) -> Column:
    """Check whether ``column``, which may be nested as in ``gps.speed``, is within its plausible range."""
    return col(column).between(*PLAUSIBLE_RANGES[column.rpartition(".")[2]])


def null_if_implausible(column: str) -> Column:
    """Replace fault codes and NaN in ``column`` with null."""
    return when(is_plausible(column), col(column))


def normalize_category(text: Column | str, default: str | None = None) -> Column:
    """Trim and lowercase ``text``, falling back to ``default`` if the result is null or empty."""
    return coalesce(nullif(lower(trim(text)), lit("")), lit(default))
