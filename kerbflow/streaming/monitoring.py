"""Streaming alerts for devices and topics that stop sending data or lag behind."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    session_window,
    struct,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.clock import (
    MINUTE,
    format_interval,
    duration_exceeds,
    seconds_between,
)
from kerbflow.operators.dedupe import filter_not_null
from kerbflow.operators.frames import union_all
from kerbflow.operators.wire import decode_json
from kerbflow.schemas import DEFAULT_TOPICS, TICK_COLUMNS
from kerbflow.streaming.ordered import StatefulOrderedJob, OrderedBatchJob
from kerbflow.streaming.runs import StreamRun

_COUNT_COLUMNS = ("messages", "value_bytes", "untimed_messages", "late_messages")


class HeartbeatTimeoutAlerts(OrderedBatchJob):
    """Emit an alert whenever a device sends no emergency record for longer than ``timeout``.

    Each device's heartbeats form a session window that closes once the watermark passes the timeout. Closing the
    input flushes all open sessions, including the one containing the final heartbeat. Devices that had not timed
    out by that heartbeat do not trigger an alert.
    """

    output_schema = "device_id string, last_seen timestamp, alert_time timestamp, last_status string, last_location string"

    def __init__(self, run: StreamRun, timeout: timedelta = 5 * MINUTE):
        super().__init__(run)
        self.patience = timeout

    def start(self, emergency: DataFrame) -> StreamingQuery:
        """Start the job on a stream of emergency records."""
        heartbeats_df = self.run.watch(
            filter_not_null(emergency, *TICK_COLUMNS).select(
                *TICK_COLUMNS, "seq", "status", "location"
            ),
            last_call=True,
        )
        sessions = heartbeats_df.groupBy(
            "device_id", session_window("event_time", format_interval(self.patience))
        )
        last_heartbeats_df = sessions.agg(
            F.max(struct("event_time", "seq", "status", "location")).alias("last")
        )
        return self.run.for_each_batch(
            last_heartbeats_df.select("device_id", "last.*"), self.process
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        is_heartbeat = col("device_id").isNotNull()
        alert_time = col("event_time") + self.patience
        last_heartbeat_micros = F.max(when(is_heartbeat, unix_micros("event_time")))
        input_closed, input_end_micros = batch_df.agg(
            bool_or(~is_heartbeat), last_heartbeat_micros
        ).first()
        timed_out_df = batch_df.filter(
            is_heartbeat
            & (
                unix_micros(alert_time) < input_end_micros
                if input_closed
                else lit(True)
            )
        )
        alerts_df = timed_out_df.select(
            "device_id", "event_time", alert_time, "status", "location"
        )
        self.output.write(
            alerts_df.toDF(
                "device_id", "last_seen", "alert_time", "last_status", "last_location"
            ),
            batch_id,
        )


class TopicHealth(StatefulOrderedJob):
    """Compute topic metrics per arrival-time window and flag idle, mostly unparseable or mostly late topics.

    A message is late if it arrives more than ``allowed_delay`` after its event time. Each topic's latest event time
    is persisted in state, so its lag keeps growing while the topic is idle, even across restarts.
    """

    output_schema = (
        "window_start timestamp, topic string, messages bigint, value_bytes bigint, untimed_messages bigint, "
        "late_messages bigint, newest_time timestamp, lag_seconds double, alert string"
    )
    memory_schema = "topic string, newest_time timestamp"
    memory_key = "topic"

    def __init__(
        self,
        run: StreamRun,
        topics: Sequence[str] = tuple(DEFAULT_TOPICS.values()),
        width: timedelta = 2 * MINUTE,
        allowed_delay: timedelta = 2 * MINUTE,
    ):
        super().__init__(run)
        self.topics = list(topics)
        self.width = width
        self.allowed_delay = allowed_delay

    def start(self, messages_df: DataFrame) -> StreamingQuery:
        """Start the job on a stream of messages, ignoring topics that are not monitored."""
        monitored_df = messages_df.filter(col("topic").isin(self.topics)).withColumn(
            "size", length("msg_value")
        )
        decoded_df = decode_json(
            monitored_df, "timestamp timestamp", keep=["topic", "size", "received_at"]
        )
        watermarked_df = self.run.watch(
            decoded_df.withColumnRenamed("received_at", "event_time")
        )
        metrics_df = watermarked_df.groupBy(
            window("event_time", format_interval(self.width)), "topic"
        ).agg(
            count("*").alias("messages"),
            F.sum("size").alias("value_bytes"),
            count_if(col("timestamp").isNull()).alias("untimed_messages"),
            count_if(
                duration_exceeds("timestamp", "event_time", self.allowed_delay)
            ).alias("late_messages"),
            F.max("timestamp").alias("newest_time"),
        )
        # Pad each topic's metrics with a null row for every other topic so that idle topics also appear.
        exploded_df = metrics_df.withColumn("listed", explode(lit(self.topics)))
        metric_columns = (
            when(col("listed") == col("topic"), col(name)).alias(name)
            for name in (*_COUNT_COLUMNS, "newest_time")
        )
        padded_df = exploded_df.select(
            col("window.start").alias("window_start"),
            col("listed").alias("topic"),
            *metric_columns
        )
        return self.run.for_each_batch(padded_df, self.process)

    def emit(self, batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
        totals = (coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS)
        metrics_df = batch_df.groupBy("window_start", "topic").agg(
            *totals, F.max("newest_time").alias("newest_time")
        )
        # The state row has a null window_start, so it sorts first. Each topic has only one row per time window.
        running_max_time = F.max("newest_time").over(
            Window.partitionBy("topic").orderBy("window_start")
        )
        alert = (
            when(col("messages") == 0, "silent")
            .when(2 * col("untimed_messages") > col("messages"), "unreadable")
            .when(2 * col("late_messages") > col("messages"), "behind")
        )
        return filter_not_null(
            union_all([metrics_df, state_df]).withColumn(
                "newest_time", running_max_time
            ),
            "window_start",
        ).withColumns(
            {
                "lag_seconds": seconds_between(
                    "newest_time", col("window_start") + self.width
                ),
                "alert": alert,
            }
        )

    def remember(self, batch_df: DataFrame, output_df: DataFrame) -> DataFrame:
        return output_df.groupBy("topic").agg(F.max("newest_time").alias("newest_time"))
