"""Run configuration for stateful streaming jobs: output location, trigger and watermark."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from kerbflow.operators.frames import single_row
from kerbflow.operators.skew import NO_SALTING, Lanes
from kerbflow.operators.telemetry import DEFAULT_WATERMARK, with_event_time
from kerbflow.session import sql_options
from kerbflow.sources.lake import DatasetLayout, write_lake
from kerbflow.streaming.clock_shift import shift_back, shift_forward
from kerbflow.streaming.control import DEFAULT_TRIGGER, start_stream, state_options

# Roughly 70,000 years in the future, in epoch microseconds: later than any plausible event time.
_MAX_EVENT_TIME = 2**61
_FINAL_FLUSH_TIME = _MAX_EVENT_TIME - 2**50


@dataclass(frozen=True)
class StreamRun:
    """Configuration for one streaming job.

    Open windows and buffered rows stay in state until the watermark passes them, which never happens for the
    last rows of a finite input. :meth:`close_input` writes sentinel rows that advance the watermark past all
    real event times and flush the state, whether the job is already running or is started later.

    Attributes:
        layout: The job's data and checkpoint directories.
        trigger: The micro-batch interval; ``None`` processes all available data and stops.
        watermark: How long to wait for late records.
        backlog_bytes: Input size for a finite backlog, used to size the state.
        lanes: Hot-key salting for joins and deduplication. Aggregations use partial aggregation instead.
    """

    layout: DatasetLayout
    trigger: str | None = DEFAULT_TRIGGER
    watermark: str = DEFAULT_WATERMARK
    backlog_bytes: int | None = None
    lanes: Lanes = NO_SALTING

    def watch(self, df: DataFrame, last_call: bool = False) -> DataFrame:
        """Apply the watermark to an input. Its timestamps are shifted forward here and restored at the sink.

        End-of-input sentinel rows advance the watermark and are then filtered out. With ``last_call``, one is
        passed downstream, with an event time later than any real record and nulls in all other columns.
        """
        sentinels_df = df.sparkSession.readStream.schema(
            "event_time timestamp"
        ).parquet(f"{self._signals}/part-*")
        watermarked_df = with_event_time(
            shift_forward(df).unionByName(sentinels_df, allowMissingColumns=True),
            self.watermark,
        )
        return watermarked_df.filter(
            unix_micros("event_time")
            < (_MAX_EVENT_TIME if last_call else _FINAL_FLUSH_TIME)
        )

    def close_input(self, spark: SparkSession) -> None:
        """Mark the job's next micro-batch as the end of input. Rows in later batches are treated as late."""
        sentinels_df = single_row(spark).select(
            explode(lit([_FINAL_FLUSH_TIME, _MAX_EVENT_TIME])).alias("instant")
        )
        sentinels_df.select(timestamp_micros("instant").alias("event_time")).write.mode(
            "append"
        ).parquet(self._signals)

    def append(self, df: DataFrame) -> StreamingQuery:
        """Start appending ``df`` to the job's dataset. Its inputs must be watermarked with :meth:`watch`."""
        with sql_options(
            df.sparkSession, state_options(df.sparkSession, self.backlog_bytes)
        ):
            return write_lake(shift_back(df), self.layout, self.trigger)

    def for_each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch of ``df`` and its batch ID."""

        def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
            # Spark disables adaptive query execution (AQE) for stateful streams, but these batch jobs need its
            # skew handling. Enabling it is safe because the stateful part of the plan is already fixed.
            with sql_options(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                process_batch(batch_df, batch_id)

        writer = shift_back(df).writeStream.foreachBatch(process_batch_with_aqe)
        with sql_options(
            df.sparkSession, state_options(df.sparkSession, self.backlog_bytes)
        ):
            return start_stream(
                df.sparkSession, writer, self.layout.checkpoint, self.trigger
            )

    @property
    def _signals(self) -> str:
        return f"{self.layout.checkpoint}/signals"
