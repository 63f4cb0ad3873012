"""Vehicle history table with one row per event id, updated incrementally from the topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from kerbflow.operators.dedupe import filter_not_null
from kerbflow.operators.wire import decode_stored_records
from kerbflow.schemas import VEHICLE
from kerbflow.scratch import materialize
from kerbflow.sources.keyed_table import KeyedTable

_VALUE_COLUMNS = ["device_id", "event_time", "location", "speed"]
_IMMUTABLE_COLUMNS = [*_VALUE_COLUMNS, "origin"]
_SCHEMA = (
    "id string, device_id string, event_time timestamp, location string, speed double, origin string, "
    "copies bigint, last_received_at timestamp, merged_seq bigint"
)


class VehicleHistory:
    """Deduplicated vehicle events, keeping the first values received and a count of copies.

    Each row stores the highest topic position merged into it as a high-water mark. Messages are keyed by event
    id, so they arrive in order per event, and any at or below that mark have already been counted.
    """

    def __init__(self, path: str):
        self.table = KeyedTable(path, _SCHEMA, ["id"])

    def create(self, vehicle: DataFrame) -> None:
        """Initialize the history from stored records. Does nothing if it is already initialized."""
        events = _deduplicate_events(filter_not_null(vehicle, "id"), "history")
        self.table.upsert(
            events.withColumn("merged_seq", lit(None).cast("bigint")), version=0
        )

    def merge(self, messages: DataFrame) -> None:
        """Idempotently merge messages from the vehicle topic into the history."""
        spark = messages.sparkSession
        records = filter_not_null(
            decode_stored_records(messages, VEHICLE), "id"
        ).select("id", *_VALUE_COLUMNS, "seq", "received_at")
        records = materialize(records, "delta")
        stored = self.table.lookup(records.select("id")).select(
            "id", struct("*").alias("stored")
        )
        is_unmerged = col("stored.merged_seq").isNull() | (
            col("seq") > col("stored.merged_seq")
        )
        unmerged = records.join(stored, "id", "left").filter(is_unmerged)
        events = _deduplicate_events(unmerged, "topic", carry=["stored"])
        is_new = col("stored").isNull()
        changes = events.select(
            "id",
            *(
                when(is_new, col(name)).otherwise(col(f"stored.{name}")).alias(name)
                for name in _IMMUTABLE_COLUMNS
            ),
            (col("copies") + coalesce("stored.copies", lit(0))).alias("copies"),
            greatest("last_received_at", "stored.last_received_at").alias(
                "last_received_at"
            ),
            "merged_seq",
        )
        self.table.upsert(changes, self.table.next_version(spark))

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current snapshot of the history."""
        return self.table.read(spark).drop("merged_seq")


def _deduplicate_events(
    records: DataFrame, origin: str, carry: Sequence[str] = ()
) -> DataFrame:
    events = records.groupBy("id").agg(
        min_by(struct(*_VALUE_COLUMNS, *carry), "seq").alias("first"),
        count("*").alias("copies"),
        F.max("received_at").alias("last_received_at"),
        F.max("seq").alias("merged_seq"),
    )
    return events.select(
        "id",
        "first.*",
        lit(origin).alias("origin"),
        "copies",
        "last_received_at",
        "merged_seq",
    )
