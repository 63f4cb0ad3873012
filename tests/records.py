"""Helpers for building small test inputs. All devices, incidents and messages in the tests are synthetic."""

import itertools
import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kerbflow.schemas import Stream
from kerbflow.sources.tables import ROUTES, SCHEMAS

START = datetime(2025, 5, 4, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us"),
}
_POINT_TYPE = pa.struct({"latitude": pa.float64(), "longitude": pa.float64()})
_ROUTE_SCHEMA = pa.schema({"route_id": pa.int64(), "points": pa.list_(_POINT_TYPE)})

_seq_counter = itertools.count(1)


def time_at(minutes: float = 0, seconds: float = 0, microseconds: int = 0) -> datetime:
    """Return the naive UTC datetime at the given offset from :data:`START`."""
    return START + timedelta(
        minutes=minutes, seconds=seconds, microseconds=microseconds
    )


def make_record(device_id: str | None, event_time: datetime | None, **fields) -> dict:
    """Build a table record with the next ``seq`` and a unique id. Omitted fields are null."""
    seq = next(_seq_counter)
    defaults = {"seq": seq, "id": f"event-{seq}", "received_at": event_time or START}
    return defaults | {"device_id": device_id, "event_time": event_time} | fields


def make_message(
    topic: str, value: dict | bytes | None, received_at: datetime = START
) -> dict:
    """Build a broker message. A dict payload is serialized as JSON with ISO 8601 timestamps."""
    if isinstance(value, dict):
        value = json.dumps(value, default=datetime.isoformat).encode()
    return {
        "seq": next(_seq_counter),
        "topic": topic,
        "msg_value": value,
        "received_at": received_at,
    }


def make_tick_messages(
    device_id: str | None, event_time: datetime | None, speed: float = 30.0
) -> list[dict]:
    """Build the vehicle, weather and emergency messages for one tick."""
    common_fields = {
        "id": str(uuid.uuid4()),
        "deviceId": device_id,
        "timestamp": event_time,
        "location": "(52.5, -1.9)",
    }
    return [
        make_message(
            "vehicle_data", common_fields | {"speed": speed, "direction": "North"}
        ),
        make_message(
            "weather_data",
            common_fields | {"temperature": 12.5, "weatherCondition": "Rain"},
        ),
        make_message(
            "emergency_data", common_fields | {"type": "None", "status": "Resolved"}
        ),
    ]


def make_route(route_id: int, *points: tuple | None) -> dict:
    """Build a route record from (latitude, longitude) points."""
    return {
        "route_id": route_id,
        "points": [point and dict(zip(_POINT_TYPE.names, point)) for point in points],
    }


def make_df(
    spark: SparkSession, schema: Stream | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame with a stream's table schema or a flat DDL schema. Naive timestamps are treated as UTC."""
    table = _to_arrow_table(
        schema.table_schema if isinstance(schema, Stream) else schema, rows
    )
    utc_type = pa.timestamp("us", UTC)
    utc_fields = [
        field.with_type(utc_type) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return spark.createDataFrame(table.cast(pa.schema(utc_fields)))


def append_to_tables(base_dir: Path, **rows_by_table: Iterable[dict]) -> str:
    """Append one Parquet file to each of the named tables in ``base_dir``."""
    for name, rows in rows_by_table.items():
        table_dir = base_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file, then rename it, so a running stream never reads a partial file.
        temp_file = table_dir / f".{uuid.uuid4().hex}.parquet"
        pq.write_table(_to_arrow_table(SCHEMAS[name], rows), temp_file)
        temp_file.rename(table_dir / temp_file.name.lstrip("."))
    return str(base_dir)


def write_tables(base_dir: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write all tables to ``base_dir``. Tables not in ``rows_by_table`` are written empty."""
    return append_to_tables(
        base_dir, **({name: [] for name in SCHEMAS} | rows_by_table)
    )


def _to_arrow_table(ddl: str, rows: Iterable[dict | tuple]) -> pa.Table:
    if ddl == SCHEMAS[ROUTES]:
        schema = _ROUTE_SCHEMA
    else:
        schema = pa.schema(
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, ddl.split(","))
        )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)
