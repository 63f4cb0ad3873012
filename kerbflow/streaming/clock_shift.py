"""Keep events at or before the Unix epoch, sent after a device clock reset, from being treated as late data.

Spark's initial watermark is the epoch. Timestamps are therefore shifted far into the future before stateful
operators run, and shifted back in the results.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_micros, unix_micros

from kerbflow.functions.clock import DAY, to_micros

# Almost 10,000 years. The day count is highly divisible, so windows of any common duration stay aligned.
SHIFT_MICROS = to_micros(3_628_800 * DAY)


def shift_forward(df: DataFrame) -> DataFrame:
    """Shift all timestamp columns forward by :data:`SHIFT_MICROS` for stateful processing."""
    return _shift_timestamps(df, SHIFT_MICROS)


def shift_back(df: DataFrame) -> DataFrame:
    """Shift all timestamp columns back, reversing :func:`shift_forward`."""
    return _shift_timestamps(df, -SHIFT_MICROS)


def _shift_timestamps(df: DataFrame, offset_micros: int) -> DataFrame:
    timestamp_columns = [
        name for name, data_type in df.dtypes if data_type == "timestamp"
    ]
    return df.withColumns(
        {
            name: timestamp_micros(unix_micros(name) + offset_micros)
            for name in timestamp_columns
        }
    )
