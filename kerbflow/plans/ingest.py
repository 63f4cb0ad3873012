"""Jobs that ingest topics into the data lake and publish stored records back to topics."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    json_object_keys,
    lag,
    length,
    lit,
    size,
)

from kerbflow.operators.frames import single_row, union_datasets, union_all
from kerbflow.operators.wire import decode_json, route_topics
from kerbflow.plans.replay import (
    LOG_CUT_OFF,
    TABLE_CUT_OFF,
    backlog_ingest_settings,
    replay_batches,
    enrich_in_two_runs,
    new_landing_zone,
)
from kerbflow.schemas import (
    DEFAULT_TOPICS,
    EMERGENCY,
    ENRICHED_DATASET,
    GPS,
    STREAMS,
    TICK_COLUMNS,
    TRAFFIC,
    VEHICLE,
    WEATHER,
)
from kerbflow.scratch import scratch_folder
from kerbflow.sources.lake import read_lake
from kerbflow.sources.tables import MESSAGE_LOG, Tables
from kerbflow.sources.topics import MessageFolder, publish_topic, start_publishing
from kerbflow.streaming.control import supervise
from kerbflow.streaming.ingest import TOPIC_DATASETS, run_ingest, start_archive
from kerbflow.streaming.quarantine import QUARANTINE_DATASET, start_validated_ingest


def ingest_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six ingestion streams concurrently and return summary statistics for each dataset."""
    settings = backlog_ingest_settings(Tables(spark, data_dir), match_devices=False)
    run_ingest(spark, settings)
    stored_df = union_all(
        _read_stored_rows(spark, settings.lake_root, name) for name in settings.datasets
    )
    stats_df = stored_df.groupBy("dataset").agg(
        count("*").alias("row_count"),
        count("timestamp").alias("timed_rows"),
        count_if(col("latitude").isNotNull() & col("longitude").isNotNull()).alias(
            "located_rows"
        ),
        count_distinct("deviceId").alias("devices"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    return _fill_missing_groups(stats_df, dataset=settings.datasets)


def ingest_vehicle_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream vehicle messages into a typed dataset with coordinates and return its rows."""
    return _ingest_topic(spark, data_dir, VEHICLE.dataset)


def ingest_gps_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream GPS messages into a typed dataset, named differently from the topic, and return its rows."""
    return _ingest_topic(spark, data_dir, GPS.dataset)


def ingest_traffic_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream camera messages, including full snapshots, into a typed dataset and return its rows."""
    return _ingest_topic(spark, data_dir, TRAFFIC.dataset)


def ingest_weather_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream weather and air quality messages into a typed dataset and return its rows."""
    return _ingest_topic(spark, data_dir, WEATHER.dataset)


def ingest_emergency_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream emergency reports and heartbeats into a typed dataset and return its rows."""
    return _ingest_topic(spark, data_dir, EMERGENCY.dataset)


def enrich_topics_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the vehicle, weather and emergency topics on event time only and return the enriched dataset."""
    return _ingest_topic(spark, data_dir, ENRICHED_DATASET)


def ingest_resume_after_stop(
    spark: SparkSession, data_dir: str, cut_off: datetime = LOG_CUT_OFF
) -> DataFrame:
    """Restart topic ingestion twice, once with no new data, and return dataset statistics for each run."""
    tables = Tables(spark, data_dir)
    landing_zone = new_landing_zone(spark)
    settings = backlog_ingest_settings(tables, landing_zone, datasets=TOPIC_DATASETS)
    snapshots = []
    for run_no in chain(
        replay_batches(tables, landing_zone, [MESSAGE_LOG], cut_off), [3]
    ):
        run_ingest(spark, settings)
        # The list of committed files is fixed when the DataFrame is created, so later runs do not affect it.
        stored_df = union_all(
            _read_stored_rows(spark, settings.lake_root, name)
            for name in settings.datasets
        )
        snapshots.append(
            stored_df.select(lit(run_no).alias("run_no"), "dataset", "id", "timestamp")
        )

    stats_df = (
        union_all(snapshots)
        .groupBy("run_no", "dataset")
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
            count_if(col("timestamp").isNull()).alias("untimed_rows"),
            F.max("timestamp").alias("last_time"),
        )
    )
    prev_row_count = lag("row_count", default=0).over(
        Window.partitionBy("dataset").orderBy("run_no")
    )
    return _fill_missing_groups(
        stats_df, run_no=[1, 2, 3], dataset=settings.datasets
    ).select(
        "run_no",
        "dataset",
        "row_count",
        (col("row_count") - prev_row_count).alias("rows_added"),
        "distinct_ids",
        "untimed_rows",
        "last_time",
    )


def enrich_resume_with_late_data(
    spark: SparkSession, data_dir: str, cut_off: datetime = LOG_CUT_OFF
) -> DataFrame:
    """Resume per-device enrichment from its checkpoint; messages older than the watermark are not joined."""
    *_, settings = enrich_in_two_runs(
        Tables(spark, data_dir), cut_off, datasets=[ENRICHED_DATASET]
    )
    return read_lake(spark, settings.lake_root, ENRICHED_DATASET)


def archive_topics_as_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the five topics as tables for downstream jobs and list the archived records."""
    settings = backlog_ingest_settings(Tables(spark, data_dir), datasets=TOPIC_DATASETS)
    archive = Tables(spark, f"{settings.lake_root}/tables")
    supervise(start_archive(spark, settings, archive))
    return union_datasets(
        archive.by_dataset(), "seq", "id", *TICK_COLUMNS, "received_at"
    )


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid messages into typed datasets, then list the quarantined ones with their rejection reasons."""
    settings = backlog_ingest_settings(Tables(spark, data_dir), datasets=TOPIC_DATASETS)
    supervise(start_validated_ingest(spark, settings))
    value_bytes = coalesce(length("msg_value"), lit(0)).alias("value_bytes")
    return read_lake(spark, settings.lake_root, QUARANTINE_DATASET).select(
        "seq", "topic", value_bytes, "reason"
    )


def publish_vehicle_topic(
    spark: SparkSession, data_dir: str, topic: str = VEHICLE.topic
) -> DataFrame:
    """Publish stored vehicle records as JSON messages and return them with string keys and values."""
    sink = MessageFolder(scratch_folder(spark, "messages"))
    publish_topic(Tables(spark, data_dir).vehicle, sink, VEHICLE, topic)
    return sink.read(spark).select(
        "seq", "topic", col("msg_key").cast("string"), col("msg_value").cast("string")
    )


def route_five_topics(
    spark: SparkSession, data_dir: str, topics: Mapping[str, str] = DEFAULT_TOPICS
) -> DataFrame:
    """Publish all five stored datasets to their topics, then read back and decode the messages."""
    sink = MessageFolder(scratch_folder(spark, "messages"))
    sink.publish(route_topics(Tables(spark, data_dir).by_dataset(), topics))
    field_count = size(json_object_keys(col("msg_value").cast("string")))
    messages = sink.read(spark).withColumns(
        {"msg_key": col("msg_key").cast("string"), "field_count": field_count}
    )
    return decode_json(
        messages,
        "deviceId string, timestamp timestamp, location string",
        keep=["topic", "msg_key", "field_count"],
    )


def stream_publish_topics(
    spark: SparkSession,
    data_dir: str,
    cut_off: datetime = TABLE_CUT_OFF,
    topics: Mapping[str, str] = DEFAULT_TOPICS,
) -> DataFrame:
    """Publish five record streams to their topics across a restart and list the messages by run."""
    landing_zone = new_landing_zone(spark)
    root = scratch_folder(spark, "publisher")
    for run_no in replay_batches(
        Tables(spark, data_dir), landing_zone, TOPIC_DATASETS, cut_off
    ):
        streams = {
            stream.dataset: landing_zone.read_stream(stream) for stream in STREAMS
        }
        sink = MessageFolder(f"{root}/messages", run_no=run_no)
        supervise(
            [
                start_publishing(
                    streams, sink, f"{root}/checkpoint", topics, trigger=None
                )
            ]
        )

    envelope_columns = ["topic", "seq", "run_no", "msg_key", "msg_value"]
    decoded_df = decode_json(
        sink.read(spark), "deviceId string, timestamp timestamp", keep=envelope_columns
    )
    return decoded_df.withColumns(
        {name: col(name).cast("string") for name in ("msg_key", "msg_value")}
    )


def _ingest_topic(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    settings = backlog_ingest_settings(
        Tables(spark, data_dir), datasets=[dataset], match_devices=False
    )
    run_ingest(spark, settings)
    return read_lake(spark, settings.lake_root, dataset)


def _read_stored_rows(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    schema = "id string, deviceId string, timestamp timestamp, latitude double, longitude double"
    return read_lake(spark, root, dataset, schema).withColumn("dataset", lit(dataset))


def _fill_missing_groups(stats_df: DataFrame, **key_values: Sequence) -> DataFrame:
    """Return one row per combination of ``key_values``, with zero counts for missing groups."""
    groups = single_row(stats_df.sparkSession)
    for key, values in key_values.items():
        groups = groups.withColumn(key, explode(lit(list(values))))
    return groups.join(stats_df, list(key_values), "left").fillna(0)
