"""Catalog registration, warehouse loading and table maintenance jobs."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lit

from kerbflow.analytics.enrichment import compute_daily_metrics, exact_with_arrival
from kerbflow.analytics.fleet import build_attribute_history
from kerbflow.maintenance.compaction import DailyDataset
from kerbflow.maintenance.device_state import DeviceState, build_state_updates
from kerbflow.maintenance.history import VehicleHistory
from kerbflow.maintenance.incident_register import IncidentRegister
from kerbflow.maintenance.repair import (
    build_enriched_ticks,
    backfill_missing_ticks,
    write_on_time_ticks,
)
from kerbflow.maintenance.upkeep import INPUT_SCHEMAS, EnrichedTableMaintainer
from kerbflow.operators.frames import union_all
from kerbflow.plans.replay import (
    LOG_CUT_OFF,
    TABLE_CUT_OFF,
    backlog_ingest_settings,
    replay_batches,
    build_arrival_filters,
    enrich_in_two_runs,
    new_database,
    new_landing_zone,
)
from kerbflow.reporting import (
    DAILY_DEVICE_RECORDS_SQL,
    DEVICE_HEALTH_SQL,
    WAREHOUSE_TABLE,
    load_enriched,
    refresh_hourly_report,
    start_export,
    warehouse_table,
)
from kerbflow.schemas import (
    DEVICE_HEALTH_FIELDS,
    EMERGENCY,
    ENRICHED_DATASET,
    VEHICLE,
    WEATHER,
)
from kerbflow.scratch import materialize, scratch_folder
from kerbflow.sources.catalog import (
    describe_tables,
    query_lake,
    quote_identifier,
    register_dataset,
    register_lake,
)
from kerbflow.sources.lake import append_lake, lake_layout, read_lake
from kerbflow.sources.tables import MESSAGE_LOG, Tables
from kerbflow.sources.topics import MessageFolder
from kerbflow.streaming.control import process_all_available, supervise
from kerbflow.streaming.ingest import (
    TOPIC_DATASETS,
    IngestSettings,
    backfill,
    run_ingest,
)


def catalog_lake_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the six datasets, register them as catalog tables, and list their columns."""
    message_log = MessageFolder(Tables(spark, data_dir).path(MESSAGE_LOG))
    settings = IngestSettings(
        message_log, scratch_folder(spark, "lake"), match_devices=False
    )
    backfill(spark, settings)
    database = new_database(spark, settings.lake_root)
    return describe_tables(
        spark, database, register_lake(spark, settings.lake_root, database)
    )


def query_lake_with_sql(
    spark: SparkSession, data_dir: str, statement: str = DAILY_DEVICE_RECORDS_SQL
) -> DataFrame:
    """Run SQL over the five stream tables in place; by default, count each device's daily records."""
    tables = Tables(spark, data_dir)
    database = new_database(spark, scratch_folder(spark, "lake"))
    for name, df in tables.by_dataset().items():
        register_dataset(
            spark, tables.path(name), quote_identifier(database, name), df.schema
        )
    return query_lake(spark, statement, database)


def load_warehouse_incrementally(
    spark: SparkSession, data_dir: str, cut_off: datetime = TABLE_CUT_OFF
) -> DataFrame:
    """Append enriched rows in two batches, run three incremental loads, and return the warehouse table."""
    tables = Tables(spark, data_dir)
    root = scratch_folder(spark, "lake")
    database = new_database(spark, root)
    enriched_df = materialize(
        exact_with_arrival(tables.vehicle, tables.weather, tables.emergency), "enriched"
    )
    for arrival_filter in build_arrival_filters(cut_off):
        append_lake(
            enriched_df.filter(arrival_filter).drop("received_at"),
            root,
            ENRICHED_DATASET,
        )
        load_enriched(spark, root, database)
    return load_enriched(spark, root, database)


def stream_load_warehouse(
    spark: SparkSession,
    data_dir: str,
    first_cut_off: datetime = datetime(2025, 4, 28, tzinfo=UTC),
    cut_off: datetime = TABLE_CUT_OFF,
    trigger: str = "200 milliseconds",
) -> DataFrame:
    """Load three batches into the warehouse with one streaming query and report daily metrics after each."""
    tables = Tables(spark, data_dir)
    root = scratch_folder(spark, "lake")
    database = new_database(spark, root)
    snapshots = []
    warehouse = warehouse_table(root, database)
    enriched_df = materialize(
        exact_with_arrival(tables.vehicle, tables.weather, tables.emergency), "enriched"
    )
    append_lake(enriched_df.limit(0).drop("received_at"), root, ENRICHED_DATASET)
    query = start_export(spark, root, database, warehouse, WAREHOUSE_TABLE, trigger)
    try:
        for batch_no, arrival_filter in enumerate(
            build_arrival_filters(first_cut_off, cut_off), start=1
        ):
            append_lake(
                enriched_df.filter(arrival_filter).drop("received_at"),
                root,
                ENRICHED_DATASET,
            )
            process_all_available(query)
            daily_metrics = compute_daily_metrics(warehouse.read(spark)).withColumn(
                "delivery_no", lit(batch_no)
            )
            snapshots.append(materialize(daily_metrics, "warehouse-days"))
    finally:
        query.stop()

    prev_row_count = lag("row_count", default=0).over(
        Window.partitionBy("event_date").orderBy("delivery_no")
    )
    base_columns = (
        "delivery_no",
        "event_date",
        "row_count",
        (col("row_count") - prev_row_count).alias("rows_added"),
    )
    return union_all(snapshots).select(
        *base_columns, "devices", "mean_speed", "active_rows", "last_time"
    )


def maintain_ingested_lake(
    spark: SparkSession, data_dir: str, cut_off: datetime = LOG_CUT_OFF
) -> DataFrame:
    """Repair, compact and load the enriched rows after each of two ingestion runs, and return the warehouse table."""
    database = new_database(spark, scratch_folder(spark, "catalog"))
    runs = enrich_in_two_runs(
        Tables(spark, data_dir),
        cut_off,
        datasets=list(INPUT_SCHEMAS),
        partition_by_day=True,
    )
    for load_no, settings in enumerate(runs, start=1):
        maintainer = EnrichedTableMaintainer(settings.lake_root, database)
        maintainer.run(spark, load_no)
    return maintainer.read(spark)


def evolve_lake_schema(
    spark: SparkSession, data_dir: str, cut_off: datetime = LOG_CUT_OFF
) -> DataFrame:
    """Add device health fields to all topics between two runs, refresh the catalog, and query old and new rows."""
    tables = Tables(spark, data_dir)
    landing_zone = new_landing_zone(spark)
    settings = backlog_ingest_settings(tables, landing_zone, datasets=TOPIC_DATASETS)
    database = new_database(spark, settings.lake_root)
    for _, added_fields in zip(
        replay_batches(tables, landing_zone, [MESSAGE_LOG], cut_off),
        ({}, DEVICE_HEALTH_FIELDS),
    ):
        run_ingest(spark, replace(settings, added_fields=added_fields))
        register_lake(spark, settings.lake_root, database)
    return query_lake(spark, DEVICE_HEALTH_SQL, database)


def topics_to_warehouse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw topics to the warehouse and return an hourly traffic and weather report."""
    settings = backlog_ingest_settings(Tables(spark, data_dir))
    return refresh_hourly_report(
        spark, settings, new_database(spark, settings.lake_root)
    )


def compact_lake_by_day(
    spark: SparkSession, data_dir: str, cut_off: datetime = TABLE_CUT_OFF
) -> DataFrame:
    """Compact vehicle records into daily partitions in two runs and summarize each partition."""
    vehicle_df = Tables(spark, data_dir).vehicle
    root = scratch_folder(spark, "lake")
    name = "vehicle_by_day"
    dataset = DailyDataset(
        VEHICLE,
        lake_layout(root, name).data,
        quote_identifier(new_database(spark, root), name),
    )
    for run_no, arrival_filter in enumerate(build_arrival_filters(cut_off)):
        dataset.compact(vehicle_df.filter(arrival_filter), run_no)
    return dataset.summary(spark)


def merge_topic_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge vehicle topic messages into the history table by event ID and return the merged table."""
    tables = Tables(spark, data_dir)
    history = VehicleHistory(scratch_folder(spark, "vehicle-history"))
    history.create(tables.vehicle)
    history.merge(tables.messages.filter(col("topic") == VEHICLE.topic))
    return history.read(spark)


def repair_enriched_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the on-time enriched ticks, backfill the late ones, and return the repaired dataset."""
    tables = Tables(spark, data_dir)
    root = scratch_folder(spark, "lake")
    ticks = materialize(
        build_enriched_ticks(tables.vehicle, tables.weather, tables.emergency),
        "enriched-ticks",
    )
    write_on_time_ticks(ticks, root, ENRICHED_DATASET)
    backfill_missing_ticks(ticks, root, ENRICHED_DATASET)
    return read_lake(spark, root, ENRICHED_DATASET)


def upsert_device_state(
    spark: SparkSession, data_dir: str, cut_off: datetime = TABLE_CUT_OFF
) -> DataFrame:
    """Upsert each device's latest state from three streams across a restart and return the state table."""
    landing_zone = new_landing_zone(spark)
    streams = (VEHICLE, WEATHER, EMERGENCY)
    layout = lake_layout(scratch_folder(spark, "lake"), "device_state")
    state = DeviceState(layout.data)
    for _ in replay_batches(
        Tables(spark, data_dir),
        landing_zone,
        [stream.dataset for stream in streams],
        cut_off,
    ):
        supervise(
            [
                state.start(
                    build_state_updates(*map(landing_zone.read_stream, streams)),
                    layout.checkpoint,
                    trigger=None,
                )
            ]
        )
    return state.read(spark)


def upsert_incident_register(
    spark: SparkSession, data_dir: str, cut_off: datetime = TABLE_CUT_OFF
) -> DataFrame:
    """Upsert two batches of emergency reports into the incident register and return it."""
    emergency_df = Tables(spark, data_dir).emergency
    register = IncidentRegister(scratch_folder(spark, "incident-register"))
    for batch_no, arrival_filter in enumerate(build_arrival_filters(cut_off)):
        register.upsert(emergency_df.filter(arrival_filter), batch_no)
    return register.read(spark)


def vehicle_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the slowly changing dimension that tracks each device's vehicle attributes."""
    root = scratch_folder(spark, "lake")
    name = "vehicle_dimension"
    append_lake(build_attribute_history(Tables(spark, data_dir).vehicle), root, name)
    return read_lake(spark, root, name)
