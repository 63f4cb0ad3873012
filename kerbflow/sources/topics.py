"""Read and publish topic messages through Kafka or a directory of Parquet files.

Both transports return messages that conform to :data:`kerbflow.schemas.MESSAGE_SCHEMA`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbflow.operators.wire import encode_messages, route_topics
from kerbflow.schemas import DEFAULT_TOPICS, MESSAGE_SCHEMA, Stream
from kerbflow.sources import files
from kerbflow.streaming.control import DEFAULT_TRIGGER, start_stream

# ``seq`` reserves its low 16 bits for the Kafka partition, which leaves 47 bits for the offset.
MAX_PARTITIONS = 2**16


@dataclass(frozen=True)
class MessageFolder:
    """A Parquet-backed message log: an export of the broker's log, or a substitute when no broker is available.

    ``max_batch_bytes`` is a soft limit on input bytes per micro-batch; by default, all available files are read.
    If ``run_no`` is set, it is stored with each appended message, and :meth:`read` includes the column to show
    which run wrote each message. :meth:`subscribe` omits it.
    """

    path: str
    max_batch_bytes: int | None = None
    run_no: int | None = None

    def bounded(self, max_batch_bytes: int) -> "MessageFolder":
        """Return a rate-limited copy for stateless jobs, which can process a backlog over many micro-batches."""
        return replace(self, max_batch_bytes=max_batch_bytes)

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        """Stream ``topics`` (all topics by default), starting from the earliest message."""
        rate_limit = (
            {"maxBytesPerTrigger": self.max_batch_bytes} if self.max_batch_bytes else {}
        )
        messages = (
            spark.readStream.options(**rate_limit)
            .schema(MESSAGE_SCHEMA)
            .parquet(files.to_stream_path(spark, self.path))
        )
        return (
            messages if topics is None else messages.filter(col("topic").isin(*topics))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available messages as a batch."""
        schema = (
            MESSAGE_SCHEMA if self.run_no is None else f"{MESSAGE_SCHEMA}, run_no int"
        )
        return spark.read.schema(schema).parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Append ``messages`` to the log."""
        self._numbered(messages).write.mode("append").parquet(self.path)

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends messages exactly once. It must be the log's only writer."""
        return (
            self._numbered(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def _numbered(self, messages: DataFrame) -> DataFrame:
        return (
            messages
            if self.run_no is None
            else messages.withColumn("run_no", lit(self.run_no))
        )


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka transport. The session requires the ``spark-sql-kafka-0-10`` connector.

    ``options``, such as security settings or ``maxOffsetsPerTrigger``, are passed through to the connector.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def bounded(self, max_batch_bytes: int) -> "KafkaBroker":
        """Return a rate-limited copy for stateless jobs. Kafka limits by message count, so 1 KiB each is assumed."""
        return replace(
            self,
            options={
                "maxOffsetsPerTrigger": str(max(max_batch_bytes // 1024, 1)),
                **self.options,
            },
        )

    def subscription(self, topics: Sequence[str] | None = None) -> dict[str, str]:
        """Build connector options to read ``topics``, or all non-internal topics, from the earliest offset."""
        topic_options = (
            {"subscribePattern": "[^_].*"}
            if topics is None
            else {"subscribe": ",".join(topics)}
        )
        return {"startingOffsets": "earliest", **topic_options, **self._connection()}

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        """Stream ``topics`` (all topics by default), starting from the earliest offset."""
        return from_kafka_records(
            spark.readStream.load(format="kafka", **self.subscription(topics))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available messages as a batch."""
        return from_kafka_records(
            spark.read.load(format="kafka", **self.subscription())
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish each message to the topic in its ``topic`` column, with at-least-once delivery."""
        to_kafka_records(messages).write.save(format="kafka", **self._connection())

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that publishes messages with at-least-once delivery."""
        return (
            to_kafka_records(messages)
            .writeStream.format("kafka")
            .options(**self._connection())
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


Transport = MessageFolder | KafkaBroker


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema. ``seq`` is unique per topic and ordered within each partition."""
    seq = col("offset") * MAX_PARTITIONS + col("partition")
    messages = records.select(seq, "topic", "key", "value", "timestamp")
    return messages.toDF("seq", "topic", "msg_key", "msg_value", "received_at")


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by the Kafka sink."""
    return messages.select("topic", "msg_key", "msg_value").toDF(
        "topic", "key", "value"
    )


def read_topic(spark: SparkSession, source: Transport, topic: str) -> DataFrame:
    """Stream one topic from its earliest message."""
    return source.subscribe(spark, [topic])


def publish_topic(
    records: DataFrame, sink: Transport, stream: Stream, topic: str | None = None
) -> None:
    """Publish stored records of ``stream`` as JSON messages keyed by event ID."""
    sink.publish(encode_messages(records, stream, topic))


def start_publishing(
    streams: Mapping[str, DataFrame],
    sink: Transport,
    checkpoint: str,
    topics: Mapping[str, str] = DEFAULT_TOPICS,
    trigger: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start publishing ``streams``, keyed by dataset name, to their topics. A failed delivery fails the query."""
    messages = route_topics(streams, topics)
    return start_stream(
        messages.sparkSession, sink.stream_writer(messages), checkpoint, trigger
    )
