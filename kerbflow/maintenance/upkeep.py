"""Maintenance of the ingested data lake: backfill late enrichments, compact, and load the warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from kerbflow.functions.clock import utc_date
from kerbflow.operators.dedupe import filter_not_null
from kerbflow.operators.frames import union_all
from kerbflow.operators.joins import enrich_exact
from kerbflow.schemas import (
    EMERGENCY,
    ENRICHED_DATASET,
    VEHICLE,
    WEATHER,
    with_table_names,
    with_wire_names,
)
from kerbflow.scratch import materialized
from kerbflow.sources.catalog import create_database, quote_identifier
from kerbflow.sources.lake import lake_layout, read_lake
from kerbflow.sources.partitioned_table import PartitionedTable, list_partition_names
from kerbflow.streaming.control import start_stream, supervise

_TICK_SCHEMA = "deviceId string, timestamp timestamp"
_VEHICLE_SCHEMA = (
    f"{_TICK_SCHEMA}, latitude double, longitude double, speed double, direction string"
)
_WEATHER_FIELDS = "temperature double, weatherCondition string"
# Read schema for each input dataset, limited to the columns that maintenance needs.
INPUT_SCHEMAS = {
    VEHICLE.dataset: _VEHICLE_SCHEMA,
    WEATHER.dataset: f"{_TICK_SCHEMA}, {_WEATHER_FIELDS}",
    EMERGENCY.dataset: f"{_TICK_SCHEMA}, type string, status string",
    ENRICHED_DATASET: f"{_VEHICLE_SCHEMA}, {_WEATHER_FIELDS}, emergency string, emergencyStatus string",
}


class EnrichedTableMaintainer:
    """Maintains two catalog tables that hold every enriched row exactly once, including late-arriving data.

    ``enriched_by_day`` is partitioned by event date, and ``enriched_loads``, the warehouse table, by the run that
    inserted the row. ``repaired`` flags rows that the streaming join missed. Ingested files are never modified, so
    ingestion can keep running. Each run processes only the dates with new files since the previous run.
    """

    def __init__(self, root: str, database: str, match_devices: bool = True):
        self.root = root.rstrip("/")
        self.database = database
        self.by = ["device_id"] if match_devices else []
        row_schema = f"{INPUT_SCHEMAS[ENRICHED_DATASET]}, load_no int, repaired boolean"
        self.compacted = self._table(
            "enriched_by_day", f"{row_schema}, run_no int", "event_date", "date"
        )
        self.warehouse = self._table("enriched_loads", row_schema, "run_no", "int")

    def run(self, spark: SparkSession, load_no: int | None = None) -> None:
        """Backfill, compact and load new rows, tagged with ``load_no`` (default: the number of runs with new files)."""
        create_database(spark, self.database, self.root)
        streams = (
            spark.readStream.schema(_TICK_SCHEMA).parquet(
                lake_layout(self.root, name).data
            )
            for name in INPUT_SCHEMAS
        )
        timestamps = union_all(df.select("timestamp") for df in streams)
        writer = timestamps.writeStream.foreachBatch(
            partial(self._absorb, load_no=load_no)
        )
        supervise(
            [
                start_stream(
                    spark,
                    writer,
                    lake_layout(self.root, "upkeep").checkpoint,
                    trigger=None,
                )
            ]
        )
        for table in (self.compacted, self.warehouse):
            table.register(spark, known_folders=set(table.folders(spark).values()))
            spark.catalog.refreshTable(table.name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the warehouse table."""
        return spark.table(self.warehouse.name).drop("run_no")

    def _absorb(
        self, new_timestamps: DataFrame, run_no: int, load_no: int | None
    ) -> None:
        spark = new_timestamps.sparkSession
        event_date = utc_date("timestamp")
        dates = list_partition_names(
            filter_not_null(new_timestamps, "timestamp"), event_date
        )
        *sources, streamed = (
            self._read_days(spark, name, dates) for name in INPUT_SCHEMAS
        )
        # Redelivered messages produce identical rows, so deduplicate them first to avoid join fan-out.
        recomputed = with_wire_names(
            enrich_exact(*(with_table_names(df).distinct() for df in sources), self.by)
        )

        audit_columns = {"run_no": lit(run_no), "load_no": lit(load_no or run_no + 1)}
        tagged = (
            df.withColumns(audit_columns | {"repaired": lit(df is recomputed)})
            for df in (streamed, recomputed)
        )
        candidates = union_all(
            [self.compacted.read(spark, dates, before=run_no), *tagged]
        )
        deduplicated = candidates.groupBy(streamed.columns).agg(
            F.min(struct(*audit_columns, "repaired")).alias("first")
        )
        with materialized(
            deduplicated.select(
                *streamed.columns, "first.*", event_date.alias("event_date")
            ),
            "days",
        ) as merged:
            is_new = col("run_no") == run_no
            in_changed_partition = col("event_date").isin(
                list_partition_names(merged.filter(is_new), event_date)
            )
            self.compacted.replace(merged.filter(in_changed_partition), run_no)
        spark.catalog.refreshTable(self.compacted.name)
        self.warehouse.replace(
            spark.table(self.compacted.name)
            .filter(in_changed_partition & is_new)
            .drop("event_date"),
            run_no,
        )

    def _read_days(self, spark: SparkSession, name: str, dates: list[str]) -> DataFrame:
        df = read_lake(spark, self.root, name, INPUT_SCHEMAS[name])
        event_date = (
            col("event_date") if "event_date" in df.columns else utc_date("timestamp")
        )
        return df.filter(event_date.cast("date").isin(dates)).drop("event_date")

    def _table(self, name: str, *table_args: str) -> PartitionedTable:
        return PartitionedTable(
            f"{self.root}/upkeep/{name}",
            quote_identifier(self.database, name),
            *table_args,
        )
