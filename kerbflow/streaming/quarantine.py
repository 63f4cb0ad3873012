"""Validated ingestion: store valid messages as typed records and quarantine the rest unchanged, with a reason."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions import geo
from kerbflow.functions.values import is_plausible
from kerbflow.operators.frames import with_columns_no_pushdown
from kerbflow.operators.wire import with_parsed_json
from kerbflow.schemas import STREAMS, Stream
from kerbflow.sources.lake import lake_layout, write_lake
from kerbflow.sources.topics import read_topic
from kerbflow.streaming.control import start_queries
from kerbflow.streaming.ingest import IngestSettings

QUARANTINE_DATASET = "quarantine"

# Fields checked by the validation rules. Each has the same type in every topic that includes it.
_VALIDATED_FIELDS = {
    "id": "string",
    "deviceId": "string",
    "timestamp": "timestamp",
    "location": "string",
    "speed": "double",
}


def get_valid_records(
    messages_df: DataFrame, stream: Stream, streams_by_topic: dict[str, Stream]
) -> DataFrame:
    """Return the valid messages from ``stream``'s topic, parsed into the lake schema."""
    valid_df = _judged(messages_df, stream.wire_types, streams_by_topic).filter(
        col("reason").isNull()
    )
    fields = [f"record.{name}" for name in stream.wire_types if name != "location"]
    return valid_df.select(*fields, *(geo.position() if stream.has_location else ()))


def get_invalid_messages(
    messages_df: DataFrame, streams_by_topic: dict[str, Stream]
) -> DataFrame:
    """Return the invalid messages from any topic unchanged, with the first failed rule as ``reason``."""
    return (
        _judged(messages_df, {}, streams_by_topic)
        .filter(col("reason").isNotNull())
        .select(*messages_df.columns, "reason")
    )


def start_validated_ingest(
    spark: SparkSession, settings: IngestSettings
) -> list[StreamingQuery]:
    """Start one query per topic dataset and one for the quarantine. Each message is routed to one of them."""
    streams_by_topic = {settings.topic(stream): stream for stream in STREAMS}
    datasets = {
        stream.dataset: get_valid_records(
            read_topic(spark, settings.bounded_source, topic), stream, streams_by_topic
        )
        for topic, stream in streams_by_topic.items()
    }
    datasets[QUARANTINE_DATASET] = get_invalid_messages(
        settings.bounded_source.subscribe(spark), streams_by_topic
    )
    return start_queries(
        write_lake(df, lake_layout(settings.lake_root, name), settings.trigger)
        for name, df in datasets.items()
    )


def _judged(
    messages_df: DataFrame, fields: dict[str, str], streams_by_topic: dict[str, Stream]
) -> DataFrame:
    """Add the parsed ``record`` (including ``fields``), its coordinates and a rejection ``reason`` if invalid."""
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in (_VALIDATED_FIELDS | fields).items()
    )
    decoded_df = with_parsed_json(messages_df, schema)
    decoded_df = decoded_df.withColumns(
        geo.parse_coordinates("record.location")._asdict()
    )
    return with_columns_no_pushdown(
        decoded_df, {"reason": _rejection_reason(streams_by_topic)}
    )


def _rejection_reason(streams_by_topic: dict[str, Stream]) -> Column:
    def topic_lacks_field(field: str) -> Column:
        return col("topic").isin(
            [
                topic
                for topic, stream in streams_by_topic.items()
                if field not in stream.wire_types
            ]
        )

    validation_rules = {
        "unknown_topic": col("topic").isin(*streams_by_topic),
        "empty": length("msg_value") > 0,
        "not_json_object": col("record").isNotNull(),
        "no_id": col("record.id").isNotNull(),
        "no_device": col("record.deviceId").isNotNull(),
        "no_timestamp": col("record.timestamp").isNotNull(),
        "bad_position": topic_lacks_field("location")
        | geo.is_valid_fix(geo.position()),
        "bad_speed": topic_lacks_field("speed") | is_plausible("record.speed"),
    }
    return coalesce(
        *(
            when(~is_valid.eqNullSafe(True), reason)
            for reason, is_valid in validation_rules.items()
        )
    )
