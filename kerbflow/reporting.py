"""End-to-end pipeline from topics to warehouse reports, and the built-in SQL reports."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbflow.schemas import ENRICHED_DATASET
from kerbflow.sources import files
from kerbflow.sources.catalog import (
    create_database,
    query_lake,
    quote_identifier,
    register_dataset,
    register_lake,
)
from kerbflow.sources.lake import lake_layout
from kerbflow.sources.warehouse import ExternalTable, WarehouseTable, load_warehouse
from kerbflow.streaming.control import supervise
from kerbflow.streaming.ingest import TOPIC_DATASETS, IngestSettings, run_ingest

WAREHOUSE_TABLE = "enriched_warehouse"

# Daily record counts per device for every stream. Uses a union instead of joins so only one shuffle is needed.
DAILY_DEVICE_RECORDS_SQL = """
    WITH records (stream, device_id, event_time, status, camera_id) AS (
        SELECT 'vehicle', device_id, event_time, NULL, NULL FROM vehicle_data
        UNION ALL SELECT 'gps', device_id, event_time, NULL, NULL FROM gps_data
        UNION ALL SELECT 'traffic', device_id, event_time, NULL, camera_id FROM traffic_data
        UNION ALL SELECT 'weather', device_id, event_time, NULL, NULL FROM weather_data
        UNION ALL SELECT 'emergency', device_id, event_time, status, NULL FROM emergency_data
    )
    SELECT
        device_id,
        to_date(event_time) AS event_date,
        count_if(stream = 'vehicle') AS vehicle_rows,
        count_if(stream = 'gps') AS gps_rows,
        count_if(stream = 'traffic') AS traffic_rows,
        count_if(stream = 'weather') AS weather_rows,
        count_if(stream = 'emergency') AS emergency_rows,
        count_if(status = 'Active') AS active_rows,
        count(DISTINCT camera_id) AS cameras,
        min(event_time) AS first_time,
        max(event_time) AS last_time
    FROM records
    GROUP BY ALL
"""

HOURLY_TRAFFIC_AND_WEATHER_SQL = f"""
    SELECT
        date_trunc('HOUR', timestamp) AS hour_start,
        weatherCondition,
        count(*) AS row_count,
        count(DISTINCT deviceId) AS devices,
        avg(speed) FILTER (WHERE speed BETWEEN 0 AND 250) AS mean_speed,
        avg(temperature) FILTER (WHERE temperature BETWEEN -60 AND 60) AS mean_temperature,
        count_if(emergencyStatus = 'Active') AS active_rows
    FROM {WAREHOUSE_TABLE}
    GROUP BY ALL
"""

# Device health fields for every message. They are null in files written before the fields were added.
DEVICE_HEALTH_SQL = " UNION ALL ".join(f"""
    SELECT '{dataset}' AS dataset, id, deviceId, timestamp, firmware, battery, roaming,
        array_size(tags) AS tag_count, link.bars AS link_bars
    FROM {dataset}
    """ for dataset in TOPIC_DATASETS)


def warehouse_table(root: str, database: str) -> WarehouseTable:
    """Return the warehouse table for the lake at ``root``."""
    return WarehouseTable(
        quote_identifier(database, WAREHOUSE_TABLE),
        f"{root.rstrip('/')}/warehouse/{WAREHOUSE_TABLE}",
    )


def register_all(spark: SparkSession, root: str, database: str) -> list[str]:
    """Register a lake's datasets and, if it has been loaded, its warehouse table. Return the table names."""
    table_names = register_lake(spark, root, database)
    warehouse = warehouse_table(root, database)
    if not files.list_subfolders(spark, warehouse.path):
        return table_names
    register_dataset(spark, warehouse.path, warehouse.name)
    return [*table_names, WAREHOUSE_TABLE]


def load_enriched(spark: SparkSession, root: str, database: str) -> DataFrame:
    """Register a lake's enriched dataset, load its new files into the warehouse, and return the warehouse table."""
    target = warehouse_table(root, database)
    export_enriched(spark, root, database, target, WAREHOUSE_TABLE)
    return target.read(spark)


def export_enriched(
    spark: SparkSession,
    root: str,
    database: str,
    target: WarehouseTable | ExternalTable,
    checkpoint_name: str,
) -> None:
    """Incrementally load a lake's enriched dataset into ``target``, tracking progress under ``checkpoint_name``."""
    supervise([start_export(spark, root, database, target, checkpoint_name)])


def start_export(
    spark: SparkSession,
    root: str,
    database: str,
    target: WarehouseTable | ExternalTable,
    checkpoint_name: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Start the query for :func:`export_enriched`. With a ``trigger``, it keeps loading new files as they arrive."""
    source_table = quote_identifier(database, ENRICHED_DATASET)
    create_database(spark, database, root)
    # Schema inference opens every file, so once the table exists, leave schema updates to register_lake.
    if not spark.catalog.tableExists(source_table):
        register_dataset(spark, lake_layout(root, ENRICHED_DATASET).data, source_table)
    return load_warehouse(
        spark,
        source_table,
        target,
        lake_layout(root, checkpoint_name).checkpoint,
        trigger,
    )


def refresh_hourly_report(
    spark: SparkSession, settings: IngestSettings, database: str
) -> DataFrame:
    """Enrich new messages, load them into the warehouse, and aggregate the table by hour and weather condition.

    Every stage resumes from its checkpoint, so rerunning with no new messages leaves the data unchanged.
    """
    run_ingest(spark, replace(settings, datasets=[ENRICHED_DATASET], trigger=None))
    load_enriched(spark, settings.lake_root, database)
    return query_lake(spark, HOURLY_TRAFFIC_AND_WEATHER_SQL, database)
