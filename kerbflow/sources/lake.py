"""Data lake I/O: Parquet datasets under ``<root>/data`` and their checkpoints under ``<root>/checkpoints``.

The root can be any Hadoop-compatible URI, such as ``s3a://``, ``hdfs://`` or a local path.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kerbflow.sources import files
from kerbflow.streaming.control import DEFAULT_TRIGGER, start_stream


class DatasetLayout(NamedTuple):
    """The data path and streaming checkpoint path of a dataset."""

    data: str
    checkpoint: str


def lake_layout(root: str, name: str) -> DatasetLayout:
    """Return the data and checkpoint paths of the dataset ``name``."""
    root = root.rstrip("/")
    return DatasetLayout(f"{root}/data/{name}", f"{root}/checkpoints/{name}")


def list_datasets(spark: SparkSession, root: str) -> list[str]:
    """Return the names of the datasets in the lake."""
    return files.list_subfolders(spark, f"{root.rstrip('/')}/data")


def write_lake(
    rows: DataFrame,
    layout: DatasetLayout,
    trigger: str | None = DEFAULT_TRIGGER,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Start a streaming append to a dataset, with exactly-once semantics across restarts.

    ``trigger`` is the micro-batch interval; ``None`` processes all available data and then stops.
    """
    writer = (
        rows.writeStream.format("parquet")
        .option("path", layout.data)
        .partitionBy(*partition_by)
    )
    return start_stream(rows.sparkSession, writer, layout.checkpoint, trigger)


def append_lake(
    rows: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Append a batch of rows to a dataset, which must not be a streaming sink."""
    path = lake_layout(root, name).data
    if files.exists(rows.sparkSession, f"{path}/_spark_metadata"):
        raise ValueError(
            f"{path} is written by a stream; its readers would not see files added in a batch"
        )
    rows.write.mode("append").partitionBy(*partition_by).parquet(path)


def read_lake(
    spark: SparkSession, root: str, name: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a dataset. For a streaming sink, only the files committed so far are read.

    Passing a ``schema`` skips schema inference. Columns missing from the files are read as null.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(lake_layout(root, name).data)
