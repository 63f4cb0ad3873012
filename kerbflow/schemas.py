"""Topics, message schemas and column names for the five telemetry streams.

Records use two naming conventions. *Wire names* (``deviceId``, ``timestamp``) are used in JSON messages
and in the lake datasets written by the ingest job. *Table names* (``device_id``, ``event_time``) are used in
the stored stream tables and by every operator that works on typed records.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Maps wire names to table names, for the fields where they differ.
WIRE_TO_TABLE_COLUMNS = {
    "deviceId": "device_id",
    "timestamp": "event_time",
    "year": "model_year",
    "fuelType": "fuel_type",
    "vehicleType": "vehicle_type",
    "cameraId": "camera_id",
    "weatherCondition": "weather_condition",
    "windSpeed": "wind_speed",
    "airQualityIndex": "air_quality_index",
    "incidentId": "incident_id",
    "type": "incident_type",
    "emergencyStatus": "emergency_status",
}
TABLE_TO_WIRE_COLUMNS = {table: wire for wire, table in WIRE_TO_TABLE_COLUMNS.items()}

# A tick is a (device, event time) pair; each stream normally has one record per tick.
TICK_COLUMNS = ["device_id", "event_time"]
# The same columns, ordered for use as a grouping or join key. Spark's prefix sort compares the first eight bytes
# of the first column, and device IDs tend to share a prefix.
TICK_KEY = ["event_time", "device_id"]

MESSAGE_SCHEMA = (
    "seq bigint, topic string, msg_key binary, msg_value binary, received_at timestamp"
)
ROUTE_SCHEMA = (
    "route_id bigint, points array<struct<latitude: double, longitude: double>>"
)
ENRICHED_DATASET = "enriched_data"


@dataclass(frozen=True)
class Stream:
    """A telemetry stream definition: its dataset name, default topic and flat JSON schema."""

    dataset: str
    topic: str
    wire_schema: str

    @property
    def wire_types(self) -> dict[str, str]:
        """Field types keyed by wire name, in message order."""
        return dict(field.split() for field in self.wire_schema.split(","))

    @property
    def table_types(self) -> dict[str, str]:
        """Field types keyed by table column name, in message order."""
        return {
            WIRE_TO_TABLE_COLUMNS.get(name, name): data_type
            for name, data_type in self.wire_types.items()
        }

    @property
    def table_schema(self) -> str:
        """DDL schema of the stored table: broker sequence number, message fields and arrival time."""
        fields = ", ".join(
            f"{name} {data_type}" for name, data_type in self.table_types.items()
        )
        return f"seq bigint, {fields}, received_at timestamp"

    @property
    def has_location(self) -> bool:
        return "location" in self.wire_types


# Topic names and message fields as devices send them. The GPS topic really is spelt "gsp_data".
VEHICLE = Stream(
    dataset="vehicle_data",
    topic="vehicle_data",
    wire_schema="id string, deviceId string, timestamp timestamp, location string, speed double, "
    "direction string, make string, model string, year int, fuelType string",
)
GPS = Stream(
    dataset="gps_data",
    topic="gsp_data",
    wire_schema="id string, deviceId string, timestamp timestamp, speed double, direction string, "
    "vehicleType string",
)
TRAFFIC = Stream(
    dataset="traffic_data",
    topic="traffic_data",
    wire_schema="id string, deviceId string, cameraId string, location string, timestamp timestamp, "
    "snapshot string",
)
WEATHER = Stream(
    dataset="weather_data",
    topic="weather_data",
    wire_schema="id string, deviceId string, location string, timestamp timestamp, temperature double, "
    "weatherCondition string, precipitation double, windSpeed double, humidity int, airQualityIndex double",
)
EMERGENCY = Stream(
    dataset="emergency_data",
    topic="emergency_data",
    wire_schema="id string, deviceId string, incidentId string, type string, timestamp timestamp, "
    "location string, status string, description string",
)
STREAMS = (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)
DEFAULT_TOPICS = {stream.dataset: stream.topic for stream in STREAMS}

# Fields that newer devices add to their messages on any topic.
DEVICE_HEALTH_FIELDS = {
    "firmware": "string",
    "battery": "int",
    "roaming": "boolean",
    "tags": "array<string>",
    "link": "struct<bars: int>",
}


def with_table_names(df: DataFrame) -> DataFrame:
    """Rename columns from wire names to table names."""
    return df.withColumnsRenamed(WIRE_TO_TABLE_COLUMNS)


def with_wire_names(df: DataFrame) -> DataFrame:
    """Rename columns from table names to wire names."""
    return df.withColumnsRenamed(TABLE_TO_WIRE_COLUMNS)
