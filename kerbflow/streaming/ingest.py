"""Ingest five JSON topics into five typed data lake datasets and one enriched dataset."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.clock import utc_date
from kerbflow.operators import skew
from kerbflow.operators.joins import enrich_exact
from kerbflow.operators.skew import NO_SALTING, Lanes
from kerbflow.operators.telemetry import DEFAULT_WATERMARK, with_event_time
from kerbflow.operators.wire import (
    decode_json,
    decode_stored_records,
    decode_typed_records,
    decode_typed_stream,
)
from kerbflow.schemas import (
    EMERGENCY,
    ENRICHED_DATASET,
    STREAMS,
    VEHICLE,
    WEATHER,
    Stream,
    with_table_names,
    with_wire_names,
)
from kerbflow.session import run_concurrently, sql_options
from kerbflow.sources import files
from kerbflow.sources.lake import (
    DatasetLayout,
    append_lake,
    lake_layout,
    list_datasets,
    read_lake,
    write_lake,
)
from kerbflow.sources.tables import Tables
from kerbflow.sources.topics import MessageFolder, Transport, read_topic
from kerbflow.streaming.clock_shift import shift_back, shift_forward
from kerbflow.streaming.control import (
    DEFAULT_TRIGGER,
    start_queries,
    state_options,
    supervise,
)

TOPIC_DATASETS = tuple(stream.dataset for stream in STREAMS)
ALL_DATASETS = (*TOPIC_DATASETS, ENRICHED_DATASET)

# The enrichment join decodes only these message fields.
_ENRICHMENT_FIELDS = {
    VEHICLE: ("deviceId", "timestamp", "location", "speed", "direction"),
    WEATHER: ("deviceId", "timestamp", "temperature", "weatherCondition"),
    EMERGENCY: ("deviceId", "timestamp", "type", "status"),
}


@dataclass(frozen=True)
class IngestSettings:
    """Source, sink and processing settings for the ingestion job.

    Attributes:
        source: The broker or message directory to read from.
        lake_root: The root directory containing ``data`` and ``checkpoints``.
        topics: Topic name overrides, keyed by dataset.
        datasets: The datasets to write.
        trigger: The micro-batch trigger interval; ``None`` processes all available data and stops.
        watermark: The watermark delay for the enrichment join. Per-topic datasets keep late rows.
        match_devices: Whether to join on device ID in addition to event time.
        lanes: How the enrichment join salts heavily skewed timestamps.
        partition_by_day: Whether to partition every dataset by ``event_date``.
        backlog_bytes: The input size, if it is a finite backlog. Used to size the join state.
        max_batch_bytes: The maximum input per micro-batch for a per-topic stream, which also limits reprocessing
            after a failure. Not applied to the enrichment join, where the rest of a backlog would become late data.
        added_fields: Additional fields for every topic, mapped to their types. Fields may be added between runs.
        joins_after: If set, the enriched dataset excludes event times at or before this timestamp.
    """

    source: Transport
    lake_root: str
    topics: Mapping[str, str] = field(default_factory=dict)
    datasets: Sequence[str] = ALL_DATASETS
    trigger: str | None = DEFAULT_TRIGGER
    watermark: str = DEFAULT_WATERMARK
    match_devices: bool = True
    lanes: Lanes = NO_SALTING
    partition_by_day: bool = False
    backlog_bytes: int | None = None
    max_batch_bytes: int = 256 * 2**30
    added_fields: Mapping[str, str] = field(default_factory=dict)
    joins_after: datetime | None = None

    def __post_init__(self):
        unknown = (set(self.datasets) - set(ALL_DATASETS)) | (
            set(self.topics) - set(TOPIC_DATASETS)
        )
        if unknown:
            raise ValueError(f"unknown datasets: {', '.join(sorted(unknown))}")

    def topic(self, stream: Stream) -> str:
        return self.topics.get(stream.dataset, stream.topic)

    @property
    def partition_by(self) -> list[str]:
        return ["event_date"] if self.partition_by_day else []

    @property
    def join_keys(self) -> list[str]:
        return ["device_id"] if self.match_devices else []

    @property
    def bounded_source(self) -> Transport:
        return self.source.bounded(self.max_batch_bytes)


def start_ingest(spark: SparkSession, settings: IngestSettings) -> list[StreamingQuery]:
    """Start one streaming query per dataset. Each resumes from its own checkpoint."""
    datasets = (
        {ENRICHED_DATASET: enriched_stream(spark, settings)}
        if ENRICHED_DATASET in settings.datasets
        else {}
    )
    datasets |= _build_topic_datasets(
        settings, partial(read_topic, spark, settings.bounded_source)
    )
    with sql_options(spark, state_options(spark, settings.backlog_bytes)):
        return start_queries(
            write_lake(
                df,
                lake_layout(settings.lake_root, name),
                settings.trigger,
                settings.partition_by,
            )
            for name, df in datasets.items()
        )


def run_ingest(spark: SparkSession, settings: IngestSettings) -> None:
    """Run ingestion until it is stopped or the input is exhausted. If any query fails, stop all and raise."""
    supervise(start_ingest(spark, settings))


def enriched_stream(spark: SparkSession, settings: IngestSettings) -> DataFrame:
    """Return the enriched records as a streaming DataFrame for the lake or any other sink."""
    input_dfs = _build_enrichment_inputs(
        settings, partial(read_topic, spark, settings.source)
    )
    watermarked = [
        with_event_time(shift_forward(df), settings.watermark) for df in input_dfs
    ]
    return _to_enriched_dataset(
        shift_back(enrich_exact(*watermarked, settings.join_keys, settings.lanes)),
        settings,
    )


def record_stream(
    spark: SparkSession, settings: IngestSettings, stream: Stream
) -> DataFrame:
    """Read one topic as a streaming DataFrame with the stored table schema that the live jobs expect."""
    return decode_stored_records(
        read_topic(spark, settings.source, settings.topic(stream)), stream
    )


def start_archive(
    spark: SparkSession, settings: IngestSettings, tables: Tables
) -> list[StreamingQuery]:
    """Start appending each topic to its stored table, preserving the broker offset and arrival time."""

    def start_query(stream: Stream) -> StreamingQuery:
        checkpoint = lake_layout(
            settings.lake_root, f"archive_{stream.dataset}"
        ).checkpoint
        layout = DatasetLayout(tables.path(stream.dataset), checkpoint)
        records_df = record_stream(
            spark, replace(settings, source=settings.bounded_source), stream
        )
        return write_lake(records_df, layout, settings.trigger)

    return start_queries(map(start_query, STREAMS))


def backfill(spark: SparkSession, settings: IngestSettings) -> None:
    """Backfill the ingestion datasets from the currently available messages using batch jobs.

    For a large archive this is much cheaper than streaming, because the join needs no state store. It
    writes no checkpoint, so use a separate lake root and run it only once per archive.
    """
    read_messages = partial(_filter_by_topics, settings.source.read(spark))
    root = settings.lake_root
    topic_dfs = _build_topic_datasets(settings, read_messages)
    existing_datasets = list_datasets(spark, root)
    append = partial(append_lake, root=root, partition_by=settings.partition_by)
    run_concurrently(
        spark, [partial(append, df, name=name) for name, df in topic_dfs.items()]
    )
    if ENRICHED_DATASET not in settings.datasets:
        return
    input_names = [stream.dataset for stream in _ENRICHMENT_FIELDS]
    if all(name in topic_dfs and name not in existing_datasets for name in input_names):
        # The new datasets contain exactly this archive, so read them back to avoid decoding it again.
        input_dfs = [
            with_table_names(read_lake(spark, root, name, topic_dfs[name].schema))
            for name in input_names
        ]
    else:
        input_dfs = _build_enrichment_inputs(settings, read_messages)
    append(
        _to_enriched_dataset(enrich_exact(*input_dfs, settings.join_keys), settings),
        name=ENRICHED_DATASET,
    )


def tune_settings_for_backlog(
    spark: SparkSession, settings: IngestSettings, backlog: MessageFolder
) -> IngestSettings:
    """Return ``settings`` tuned for a run that processes exactly the messages in ``backlog`` and then stops."""
    settings = replace(
        settings, trigger=None, backlog_bytes=files.size_in_bytes(spark, backlog.path)
    )
    if (
        ENRICHED_DATASET not in settings.datasets
        or settings.backlog_bytes < skew.MIN_BYTES_TO_SEARCH
    ):
        return settings
    return replace(
        settings, lanes=_enrichment_salt_buckets(settings, backlog.read(spark))
    )


def _enrichment_salt_buckets(settings: IngestSettings, messages: DataFrame) -> Lanes:
    """Compute salt buckets for hot join keys. The enrichment topics share key fields, so scan them together."""
    topics = [settings.topic(stream) for stream in _ENRICHMENT_FIELDS]
    decoded = decode_json(
        _filter_by_topics(messages, *topics),
        "deviceId string, timestamp timestamp",
        keep=["topic"],
    )
    events = shift_forward(with_table_names(decoded))
    side_index = array_position(lit(topics), col("topic")) - 1
    return Lanes().fitted_to(
        events, side_index, settings.join_keys, unix_micros("event_time")
    )


def _filter_by_topics(messages: DataFrame, *topics: str) -> DataFrame:
    return messages.filter(col("topic").isin(*topics))


def _build_topic_datasets(
    settings: IngestSettings, read_messages: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    def decode_topic(stream: Stream) -> DataFrame:
        return decode_typed_stream(
            read_messages(settings.topic(stream)),
            stream,
            settings.watermark,
            settings.added_fields,
        )

    selected_streams = (
        stream for stream in STREAMS if stream.dataset in settings.datasets
    )
    return {
        stream.dataset: _with_partition_date(decode_topic(stream), settings)
        for stream in selected_streams
    }


def _build_enrichment_inputs(
    settings: IngestSettings, read_messages: Callable[[str], DataFrame]
) -> list[DataFrame]:
    def decode_input(stream: Stream, fields: Sequence[str]) -> DataFrame:
        return decode_typed_records(
            read_messages(settings.topic(stream)),
            {name: stream.wire_types[name] for name in fields},
        )

    return [
        with_table_names(decode_input(*entry)) for entry in _ENRICHMENT_FIELDS.items()
    ]


def _to_enriched_dataset(joined_df: DataFrame, settings: IngestSettings) -> DataFrame:
    if settings.joins_after is not None:
        joined_df = joined_df.filter(col("event_time") > settings.joins_after)
    return _with_partition_date(with_wire_names(joined_df), settings)


def _with_partition_date(df: DataFrame, settings: IngestSettings) -> DataFrame:
    return (
        df.withColumn("event_date", utc_date("timestamp"))
        if settings.partition_by_day
        else df
    )
