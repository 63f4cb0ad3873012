"""Compaction of an append-only stream table into deduplicated daily partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from kerbflow.functions.clock import utc_date
from kerbflow.schemas import Stream
from kerbflow.sources.partitioned_table import PartitionedTable, list_partition_names


class DailyDataset:
    """A compacted copy of a stream table, registered in the catalog as ``table``.

    Each record is stored once, with its occurrence count (``copies``) and earliest arrival (``first_received_at``).
    """

    def __init__(self, stream: Stream, path: str, table: str):
        self.fields = list(stream.table_types)
        self.table = table
        columns_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in stream.table_types.items()
        )
        schema = f"{columns_ddl}, copies bigint, first_received_at timestamp"
        self.days = PartitionedTable(path, table, schema, "event_date", "date")

    def compact(self, new_df: DataFrame, run_no: int) -> None:
        """Merge ``new_df`` into the matching event date partitions. Idempotent for a given ``run_no``."""
        records_df = new_df.select(
            *self.fields,
            lit(1).cast("bigint").alias("copies"),
            col("received_at").alias("first_received_at"),
        )
        existing_df = self.days.read(
            new_df.sparkSession,
            list_partition_names(new_df, utc_date("event_time")),
            before=run_no,
        )
        merged = records_df.unionByName(existing_df).groupBy(*self.fields)
        merged = merged.agg(
            F.sum("copies").alias("copies"),
            F.min("first_received_at").alias("first_received_at"),
        )
        self.days.replace(
            merged.withColumn("event_date", utc_date("event_time")), run_no
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return daily counts of records, source rows, devices and late records (first received on a later date)."""
        return (
            spark.table(self.table)
            .groupBy("event_date")
            .agg(
                count("*").alias("records"),
                F.sum("copies").alias("source_rows"),
                count_distinct("device_id").alias("devices"),
                count_if(utc_date("first_received_at") > col("event_date")).alias(
                    "late_records"
                ),
            )
        )
