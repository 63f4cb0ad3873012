"""A table of each device's latest position, weather and emergency state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions import geo
from kerbflow.operators.dedupe import filter_not_null
from kerbflow.operators.frames import union_all
from kerbflow.operators.joins import emergency_columns
from kerbflow.schemas import TICK_COLUMNS
from kerbflow.sources.keyed_table import KeyedTable
from kerbflow.streaming.control import DEFAULT_TRIGGER, start_stream

# Each struct starts with its event time and broker position, so the greatest struct is the latest record.
_STREAM_COLUMNS = ("vehicle", "weather", "emergency")
_SCHEMA = """
    device_id string,
    vehicle struct<event_time: timestamp, seq: bigint, location: string, speed: double>,
    weather struct<event_time: timestamp, seq: bigint, temperature: double, weather_condition: string>,
    emergency struct<event_time: timestamp, seq: bigint, incident_type: string, status: string>
"""


class DeviceState:
    """Stores the latest full record from each stream for every device.

    Upserts keep the maximum struct, so the result is unaffected by late data, batch boundaries or replays.
    """

    def __init__(self, path: str):
        self.table = KeyedTable(path, _SCHEMA, ["device_id"])

    def start(
        self, updates: DataFrame, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start a streaming query that upserts each micro-batch of :func:`build_state_updates` output."""
        return start_stream(
            updates.sparkSession,
            updates.writeStream.foreachBatch(self.upsert),
            checkpoint,
            trigger,
        )

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert one batch of :func:`build_state_updates` output."""
        latest_df = updates.groupBy("device_id").agg(
            *(F.max(name).alias(name) for name in _STREAM_COLUMNS)
        )
        existing_df = self.table.lookup(updates.select("device_id"), before=batch_id)
        joined_df = latest_df.alias("new").join(
            existing_df.alias("old"), "device_id", "left"
        )
        merged_df = joined_df.select(
            "device_id",
            *(
                greatest(f"new.{name}", f"old.{name}").alias(name)
                for name in _STREAM_COLUMNS
            ),
        )
        self.table.upsert(merged_df, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one flattened row per device. A stream's columns are null if it has no records for the device."""
        latitude, longitude = geo.parse_coordinates("vehicle.location")
        return self.table.read(spark).select(
            "device_id",
            col("vehicle.event_time").alias("vehicle_time"),
            latitude.alias("latitude"),
            longitude.alias("longitude"),
            "vehicle.speed",
            col("weather.event_time").alias("weather_time"),
            "weather.temperature",
            "weather.weather_condition",
            col("emergency.event_time").alias("emergency_time"),
            *emergency_columns("emergency"),
        )


def build_state_updates(
    vehicle: DataFrame, weather: DataFrame, emergency: DataFrame
) -> DataFrame:
    """Union the three streams into one DataFrame, nesting each record in a struct column named after its stream."""

    def select_as_struct(df: DataFrame, stream_name: str, *columns: str) -> DataFrame:
        return filter_not_null(df, *TICK_COLUMNS).select(
            "device_id", struct("event_time", "seq", *columns).alias(stream_name)
        )

    return union_all(
        [
            select_as_struct(vehicle, "vehicle", "location", "speed"),
            select_as_struct(weather, "weather", "temperature", "weather_condition"),
            select_as_struct(emergency, "emergency", "incident_type", "status"),
        ]
    )
