"""Incident table with one row per incident, tracking it from first report to resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from kerbflow.functions.clock import seconds_between
from kerbflow.operators.dedupe import filter_not_null
from kerbflow.operators.frames import union_all
from kerbflow.operators.telemetry import ACTIVE, INCIDENT_TYPES, RESOLVED
from kerbflow.sources.keyed_table import KeyedTable

_REPORT_KEY = ["incident_id", "event_time"]
_SCHEMA = """
    incident_id string,
    first struct<event_time: timestamp, seq: bigint, incident_type: string, device_id: string>,
    last struct<event_time: timestamp, seq: bigint, status: string, description: string>,
    opened_at timestamp,
    reports bigint
"""


class IncidentRegister:
    """Tracks incident state from reports that may be duplicated, out of order or split across batches.

    Counting an incident's distinct report times requires storing them. They are kept in a separate table
    rather than an array column because the number of reports per incident is unbounded.
    """

    def __init__(self, path: str):
        self.incidents = KeyedTable(f"{path}/incidents", _SCHEMA, ["incident_id"])
        self.report_times = KeyedTable(
            f"{path}/report_times",
            "incident_id string, event_time timestamp",
            _REPORT_KEY,
        )

    def upsert(self, emergency: DataFrame, batch_id: int) -> None:
        """Upsert a batch of emergency records. Can be used as a ``foreachBatch`` callback."""
        reports = filter_not_null(emergency, *_REPORT_KEY).filter(
            col("incident_type").isin(*INCIDENT_TYPES)
            & col("status").isin(ACTIVE, RESOLVED)
        )
        self.report_times.upsert(reports.select(*_REPORT_KEY).distinct(), batch_id)

        updates = reports.select(
            "incident_id",
            struct("event_time", "seq", "incident_type", "device_id").alias("first"),
            struct("event_time", "seq", "status", "description").alias("last"),
            when(col("status") == ACTIVE, col("event_time")).alias("opened_at"),
        )
        ids = reports.select("incident_id")
        merged = (
            union_all(
                [
                    updates,
                    self.incidents.lookup(ids, before=batch_id),
                    self.report_times.lookup(ids),
                ]
            )
            .groupBy("incident_id")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.min("opened_at").alias("opened_at"),
                count("event_time").alias("reports"),
            )
        )
        self.incidents.upsert(merged, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current state of each incident. An active report after a resolution reopens it."""
        resolved_at = when(col("last.status") == RESOLVED, col("last.event_time"))
        return self.incidents.read(spark).select(
            "incident_id",
            "first.incident_type",
            "first.device_id",
            "last.status",
            "last.description",
            "opened_at",
            resolved_at.alias("resolved_at"),
            seconds_between("opened_at", resolved_at).alias("open_seconds"),
            "reports",
        )
