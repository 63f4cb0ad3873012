"""Encoding and decoding between topic messages and typed records, for batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from kerbflow.functions.json_text import (
    SENTINEL_FIELD,
    encode_object,
    parse_values,
    extract_single_object,
    strict_time,
    text_as_sent,
)
from kerbflow.operators.frames import union_all, with_columns_no_pushdown
from kerbflow.operators.telemetry import (
    DEFAULT_WATERMARK,
    parse_location,
    with_event_time,
)
from kerbflow.schemas import (
    DEFAULT_TOPICS,
    STREAMS,
    Stream,
    with_table_names,
    with_wire_names,
)


def with_parsed_json(
    messages: DataFrame, schema: str | None = None, column: str = "msg_value"
) -> DataFrame:
    """Add ``record``, which is null unless the message is exactly one complete JSON object.

    ``record`` is a struct matching ``schema``, or a map of all fields as strings if no schema is given.
    """
    fields = StructType.fromDDL(schema).fields if schema else []
    fields_ddl = ", ".join(f"{field.name} {_parsed_type(field)}" for field in fields)
    object_type = (
        f"struct<{fields_ddl}, {SENTINEL_FIELD} string>"
        if schema
        else "map<string, string>"
    )
    parsed = with_columns_no_pushdown(
        messages, {"record": parse_values(column, object_type)}
    )
    parsed = parsed.withColumn("record", extract_single_object(col("record")))
    if not schema:
        return parsed
    typed_record = struct(
        *(_convert_field(field, column).alias(field.name) for field in fields)
    )
    return with_columns_no_pushdown(
        parsed, {"record": when(col("record").isNotNull(), typed_record)}
    )


def _parsed_type(field: StructField) -> str:
    return (
        "string" if field.dataType == TimestampType() else field.dataType.simpleString()
    )


def _convert_field(field: StructField, message_col: str) -> Column:
    converter = {TimestampType(): strict_time, StringType(): text_as_sent}.get(
        field.dataType
    )
    return (
        converter(f"record.{field.name}", message_col, field.name)
        if converter
        else col(f"record.{field.name}")
    )


def decode_json(
    messages: DataFrame, schema: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode each message into the columns of ``schema``, preceded by the message columns listed in ``keep``.

    No messages are dropped. A missing or mistyped field becomes null without affecting other fields, and
    anything other than a complete UTF-8 JSON object produces an all-null record.
    """
    return with_parsed_json(messages, schema).select(*keep, "record.*")


def decode_typed_records(
    messages: DataFrame, field_types: Mapping[str, str]
) -> DataFrame:
    """Decode the fields in ``field_types`` to the data lake format, replacing any location with coordinates."""
    records = decode_json(
        messages,
        ", ".join(f"{name} {data_type}" for name, data_type in field_types.items()),
    )
    return parse_location(records) if "location" in field_types else records


def decode_typed_stream(
    messages: DataFrame,
    stream: Stream,
    delay: str = DEFAULT_WATERMARK,
    added_fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Decode one topic with :func:`decode_typed_records`, including any ``added_fields``, and set a watermark."""
    return with_event_time(
        decode_typed_records(messages, stream.wire_types | dict(added_fields or {})),
        delay,
        "timestamp",
    )


def decode_stored_records(messages: DataFrame, stream: Stream) -> DataFrame:
    """Decode one topic's messages to the stream's table schema; the inverse of :func:`encode_messages`."""
    records = with_table_names(
        decode_json(messages, stream.wire_schema, keep=["seq", "received_at"])
    )
    return records.select("seq", *stream.table_types, "received_at")


def encode_messages(
    records: DataFrame, stream: Stream, topic: str | None = None
) -> DataFrame:
    """Encode stored records of ``stream`` as messages keyed by event ID."""
    return with_wire_names(records).select(
        "seq",
        lit(topic or stream.topic).alias("topic"),
        col("id").cast("binary").alias("msg_key"),
        encode_object(struct(*stream.wire_types)).alias("msg_value"),
        "received_at",
    )


def route_topics(
    tables: Mapping[str, DataFrame], topics: Mapping[str, str] = DEFAULT_TOPICS
) -> DataFrame:
    """Encode each table as messages for its topic and union the results. Both mappings are keyed by dataset."""
    streams = {stream.dataset: stream for stream in STREAMS}
    return union_all(
        encode_messages(table, streams[dataset], topics.get(dataset))
        for dataset, table in tables.items()
    )
