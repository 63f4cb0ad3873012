"""Incremental, exactly-once loads from a catalogued lake dataset into a warehouse table.

A load takes the dataset's schema from the catalog and reads the files not yet recorded in its checkpoint, either
once or on a trigger interval. Loads are idempotent, so they are safe to rerun or to retry after any failure.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from kerbflow.sources import files
from kerbflow.streaming.control import start_stream


@dataclass(frozen=True)
class WarehouseTable:
    """A Parquet table in Spark's catalog, stored at ``path`` with one partition per load run."""

    name: str
    path: str

    def start(
        self, source_df: DataFrame, checkpoint: str, trigger: str | None
    ) -> StreamingQuery:
        """Start a streaming append of ``source_df``. The sink's commit log hides files left by failed attempts."""
        spark = source_df.sparkSession
        load_numbers = [
            int(name.removeprefix("load_no="))
            for name in files.list_subfolders(spark, self.path)
        ]
        load_df = source_df.withColumn("load_no", lit(max(load_numbers, default=0) + 1))
        writer = load_df.writeStream.format("parquet").partitionBy("load_no")
        writer = writer.option("path", files.qualify_path(spark, self.path))
        return start_stream(spark, writer, checkpoint, trigger, table=self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the rows committed so far. Safe to call while a load is running."""
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name)


@dataclass(frozen=True)
class ExternalTable:
    """A table accessed through any Spark connector that supports reads and appends, such as ``jdbc``.

    These targets commit per task, so a failed load can leave a partial write. Each row therefore records
    its source file and row index, and a retry appends only the missing rows.
    A unique constraint on those two columns also prevents a task from committing twice within one load.
    """

    format: str
    options: Mapping[str, str]

    def start(
        self, source_df: DataFrame, checkpoint: str, trigger: str | None
    ) -> StreamingQuery:
        """Start a streaming append of ``source_df``."""
        with_lineage_df = source_df.select(
            "*",
            col("_metadata.file_path").alias("source_file"),
            col("_metadata.row_index").alias("source_row"),
        )
        writer = with_lineage_df.writeStream.foreachBatch(self.append_missing)
        return start_stream(source_df.sparkSession, writer, checkpoint, trigger)

    def append_missing(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the rows of ``batch_df`` that were not written by a previous attempt."""
        load_df = batch_df.withColumn("load_no", lit(batch_id + 1))
        if batch_id == 0:
            self._append(load_df.limit(0))
        target_df = batch_df.sparkSession.read.load(format=self.format, **self.options)
        existing_df = target_df.filter(col("load_no") == batch_id + 1)
        self._append(
            load_df.join(
                existing_df, ["source_file", "source_row"], "left_anti"
            ).select(load_df.columns)
        )

    def _append(self, df: DataFrame) -> None:
        df.write.save(format=self.format, mode="append", **self.options)


def load_warehouse(
    spark: SparkSession,
    source_table: str,
    target: WarehouseTable | ExternalTable,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Start loading new files from the catalog table ``source_table`` into ``target``, adding a ``load_no`` column.

    With a ``trigger``, the load polls at that interval until stopped; otherwise it loads all available files and stops.
    """
    return target.start(spark.readStream.table(source_table), checkpoint, trigger)
