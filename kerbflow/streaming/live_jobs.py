"""Registry of source-agnostic stateful streaming jobs, keyed by output dataset name."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbflow.schemas import EMERGENCY, GPS, VEHICLE, WEATHER, Stream
from kerbflow.streaming import enrichment, monitoring, ordered, windows
from kerbflow.streaming.runs import StreamRun


@dataclass(frozen=True)
class AppendJob:
    """A job that appends to a lake dataset. ``starter`` takes the input streams and a :class:`StreamRun`."""

    starter: Callable[..., StreamingQuery]
    inputs: Sequence[Stream]

    def start(
        self, read_stream: Callable[[Stream], DataFrame], run: StreamRun, **options
    ) -> StreamingQuery:
        """Start the job, loading each input with ``read_stream``."""
        return self.starter(*map(read_stream, self.inputs), run, **options)

    def output(self, spark: SparkSession, run: StreamRun) -> DataFrame:
        """Read all output written by the job."""
        return spark.read.parquet(run.layout.data)


@dataclass(frozen=True)
class ForeachBatchJob:
    """A job that writes through ``foreachBatch``, with the same interface as :class:`AppendJob`."""

    kind: type[ordered.OrderedBatchJob]
    inputs: Sequence[Stream]

    def start(
        self, read_stream: Callable[[Stream], DataFrame], run: StreamRun, **options
    ) -> StreamingQuery:
        """Start the job, loading each input with ``read_stream``."""
        return self.kind(run, **options).start(*map(read_stream, self.inputs))

    def output(self, spark: SparkSession, run: StreamRun) -> DataFrame:
        """Read all output written by the job."""
        return self.kind(run).read(spark)


STREAMING_JOBS = {
    "gps_events": AppendJob(windows.start_resent_filter, [GPS]),
    "cell_speeds": AppendJob(windows.start_cell_speeds, [VEHICLE]),
    "device_sessions": AppendJob(windows.start_device_sessions, [GPS]),
    "silences": ForeachBatchJob(monitoring.HeartbeatTimeoutAlerts, [EMERGENCY]),
    "enriched_outer": AppendJob(
        enrichment.start_outer_enrichment, [VEHICLE, WEATHER, EMERGENCY]
    ),
    "enriched_interval": AppendJob(
        enrichment.start_interval_enrichment, [VEHICLE, WEATHER]
    ),
    "enriched_window": AppendJob(
        enrichment.start_window_enrichment, [VEHICLE, WEATHER, EMERGENCY]
    ),
    "enriched_latest": ForeachBatchJob(ordered.LatestWeather, [VEHICLE, WEATHER]),
    "incident_alerts": ForeachBatchJob(ordered.IncidentAlerts, [EMERGENCY, VEHICLE]),
    "crossings": ForeachBatchJob(ordered.DestinationCrossings, [VEHICLE]),
}
