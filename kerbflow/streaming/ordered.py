"""Streaming jobs that need event-time ordering and state that never expires.

``applyInPandasWithState`` would pass all rows for a device through one Python call. These jobs instead work
in two steps, both of which distribute a high-volume device's rows across the cluster:

1. An append-mode aggregation by device and event time buffers rows until the watermark passes them.
   The rows in each micro-batch are therefore complete and later than those of all previous batches.
2. The finalized rows go through the regular batch operators, together with a state table that holds one
   row per device or incident.

Output and state are written once per batch ID, so replaying a batch after a failure is idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions import geo
from kerbflow.functions.clock import seconds_between
from kerbflow.operators.asof import enrich_latest
from kerbflow.operators.dedupe import filter_not_null, keep_first, keep_latest
from kerbflow.operators.frames import union_all
from kerbflow.operators.sequences import device_slices, with_previous
from kerbflow.operators.telemetry import ACTIVE, parse_valid_locations, parse_location
from kerbflow.schemas import TICK_COLUMNS, TICK_KEY
from kerbflow.scratch import materialized
from kerbflow.sources.keyed_table import KeyedTable
from kerbflow.sources.versions import VersionedFolder
from kerbflow.streaming.runs import StreamRun


class OrderedBatchJob(ABC):
    """Base class for jobs that write one output version per micro-batch of finalized rows."""

    output_schema: str

    def __init__(self, run: StreamRun):
        self.run = run
        self.output = VersionedFolder(run.layout.data, self.output_schema)

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Compute and write the results for a materialized, non-empty micro-batch."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, skipping it if empty."""
        # Materialize the batch so that each action does not recompute the stateful aggregation.
        with materialized(batch_df, "released") as materialized_df:
            if not materialized_df.isEmpty():
                self.absorb(materialized_df, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all output written by the job."""
        return self.output.read(spark)


class StatefulOrderedJob(OrderedBatchJob):
    """Base class for ordered jobs with a state table. Subclasses define the output and the state updates."""

    memory_schema: str
    memory_key: str

    def __init__(self, run: StreamRun):
        super().__init__(run)
        self.memory = KeyedTable(
            f"{run.layout.checkpoint}/memory", self.memory_schema, [self.memory_key]
        )

    @abstractmethod
    def emit(self, batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Return the output for a micro-batch, given the previous state of its keys."""

    @abstractmethod
    def remember(self, batch_df: DataFrame, output_df: DataFrame) -> DataFrame:
        """Return the rows to upsert into the state table."""

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df = self.memory.lookup(batch_df.select(self.memory_key), before=batch_id)
        version = self.output.write(self.emit(batch_df, state_df), batch_id)
        self.memory.upsert(
            self.remember(
                batch_df, self.output.read(batch_df.sparkSession, [version.name])
            ),
            batch_id,
        )


class LatestWeather(StatefulOrderedJob):
    """Streaming as-of join of each vehicle record to its device's latest weather reading, with no age limit."""

    output_schema = (
        "seq bigint, device_id string, event_time timestamp, speed double, weather_time timestamp, "
        "temperature double, weather_condition string, age_seconds double"
    )
    memory_schema = "device_id string, event_time timestamp, seq bigint, temperature double, weather_condition string"
    memory_key = "device_id"

    def start(self, vehicle: DataFrame, weather: DataFrame) -> StreamingQuery:
        """Start the job on streams of vehicle and weather records."""
        weather_struct = struct("seq", "temperature", "weather_condition").alias(
            "weather"
        )
        input_dfs = [
            filter_not_null(vehicle, *TICK_COLUMNS).select(
                *TICK_COLUMNS, "seq", "speed"
            ),
            filter_not_null(weather, *TICK_COLUMNS).select(
                *TICK_COLUMNS, weather_struct
            ),
        ]
        grouped = union_all(map(self.run.watch, input_dfs)).groupBy(*TICK_KEY, "seq")
        finalized_df = grouped.agg(
            F.max("speed").alias("speed"), F.max("weather").alias("weather")
        )
        return self.run.for_each_batch(finalized_df, self.process)

    def emit(self, batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
        vehicle = filter_not_null(batch_df, "seq").select("seq", *TICK_COLUMNS, "speed")
        enriched_df = enrich_latest(
            vehicle, {"weather": self._readings(batch_df).unionByName(state_df)}
        )
        return enriched_df.select(
            *vehicle.columns,
            col("weather.reading_time").alias("weather_time"),
            "weather.temperature",
            "weather.weather_condition",
            seconds_between("weather.reading_time", "event_time").alias("age_seconds"),
        )

    def remember(self, batch_df: DataFrame, output_df: DataFrame) -> DataFrame:
        return keep_latest(self._readings(batch_df), ["device_id"])

    @staticmethod
    def _readings(batch_df: DataFrame) -> DataFrame:
        return filter_not_null(batch_df, "weather").select(*TICK_COLUMNS, "weather.*")


class DestinationCrossings(StatefulOrderedJob):
    """Emit an event whenever a vehicle enters or leaves the destination geofence. Every device starts outside."""

    output_schema = (
        "device_id string, event_time timestamp, crossing string, latitude double, longitude double, "
        "inside_seconds double"
    )
    memory_schema = "device_id string, event_time timestamp, inside boolean"
    memory_key = "device_id"

    def __init__(self, run: StreamRun, corner: tuple[float, float] = geo.DESTINATION):
        super().__init__(run)
        self.corner = corner

    def start(self, vehicle: DataFrame) -> StreamingQuery:
        """Start the job on a stream of vehicle records."""
        points_df = parse_valid_locations(
            filter_not_null(vehicle, *TICK_COLUMNS).select(
                *TICK_COLUMNS, "seq", "location"
            )
        )
        return self.run.for_each_batch(
            keep_first(self.run.watch(points_df), TICK_KEY).drop("seq"), self.process
        )

    def emit(self, batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
        # Each device's state row (its last crossing) sorts first and is identified by its null coordinates.
        points_df = union_all(
            [
                batch_df.withColumn(
                    "inside", geo.is_at_destination(geo.position(), self.corner)
                ),
                state_df,
            ]
        )
        time_slices = device_slices(batch_df)
        was_inside = coalesce("previous.inside", lit(False))
        transitions_df = (
            with_previous(points_df, time_slices)
            .where(col("inside") != was_inside)
            .drop("previous")
        )
        return filter_not_null(
            with_previous(transitions_df, time_slices), "latitude"
        ).select(
            *TICK_COLUMNS,
            when(col("inside"), "enter").otherwise("leave").alias("crossing"),
            "latitude",
            "longitude",
            when(
                ~col("inside"), seconds_between("previous.event_time", "event_time")
            ).alias("inside_seconds"),
        )

    def remember(self, batch_df: DataFrame, output_df: DataFrame) -> DataFrame:
        crossings_df = output_df.select(
            *TICK_COLUMNS, (col("crossing") == "enter").alias("inside")
        )
        return keep_latest(crossings_df, ["device_id"], order=["event_time"])


class IncidentAlerts(StatefulOrderedJob):
    """Emit one alert per incident on its first active report, enriched with the reporting vehicle's details."""

    output_schema = (
        "incident_id string, incident_type string, device_id string, opened_at timestamp, description string, "
        "latitude double, longitude double, speed double, make string, fuel_type string"
    )
    memory_schema = "incident_id string"
    memory_key = "incident_id"

    def start(self, emergency: DataFrame, vehicle: DataFrame) -> StreamingQuery:
        """Start the job on streams of emergency and vehicle records."""
        is_active_report = (col("status") == ACTIVE) & col("incident_id").isNotNull()
        # Heartbeats keep only their device ID and event time: they trigger no alerts but advance the watermark.
        reports_df = filter_not_null(emergency, "event_time").select(
            *TICK_COLUMNS,
            when(is_active_report, col("incident_id")).alias("incident_id"),
            when(
                is_active_report,
                struct("seq", "incident_type", "description", "location"),
            ).alias("report"),
        )
        vehicle_details_df = filter_not_null(vehicle, *TICK_COLUMNS).select(
            *TICK_COLUMNS, struct("seq", "speed", "make", "fuel_type").alias("vehicle")
        )
        grouped = union_all(
            map(self.run.watch, [reports_df, vehicle_details_df])
        ).groupBy(*TICK_KEY, "incident_id")
        finalized_df = grouped.agg(
            F.min("report").alias("report"), F.min("vehicle").alias("vehicle")
        )
        return self.run.for_each_batch(finalized_df, self.process)

    def emit(self, batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
        reports_df = filter_not_null(batch_df, "report").select(
            "incident_id", *TICK_COLUMNS, "report.*"
        )
        first_reports_df = keep_first(
            reports_df, ["incident_id"], order=["event_time", "seq"]
        )
        new_incidents_df = parse_location(first_reports_df).join(
            state_df, "incident_id", "left_anti"
        )
        return new_incidents_df.join(
            filter_not_null(batch_df, "vehicle").select(*TICK_COLUMNS, "vehicle"),
            TICK_KEY,
            "left",
        ).select(
            "incident_id",
            "incident_type",
            "device_id",
            col("event_time").alias("opened_at"),
            "description",
            "latitude",
            "longitude",
            "vehicle.speed",
            "vehicle.make",
            "vehicle.fuel_type",
        )

    def remember(self, batch_df: DataFrame, output_df: DataFrame) -> DataFrame:
        return output_df.select("incident_id")
