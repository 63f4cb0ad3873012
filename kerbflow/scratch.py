"""Materialize intermediate results to shared storage that survives executor loss.

All output is written under ``spark.checkpoint.dir``. Returned DataFrames read these files lazily, so the library
does not delete them: configure a retention policy on that directory.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kerbflow.sources import files


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared scratch directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbflow-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{shared_folder(spark)}/kerbflow/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to Parquet and reading it back.

    Downstream queries benefit from column pruning and accurate size statistics.
    """
    return _write_and_read(rows, scratch_folder(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Context manager version of :func:`materialize` that deletes its scratch directory on exit."""
    scratch_path = scratch_folder(rows.sparkSession, label)
    materialized_df = _write_and_read(rows, scratch_path)
    try:
        yield materialized_df
    finally:
        fs, hadoop_path = files.resolve(rows.sparkSession, scratch_path)
        fs.delete(hadoop_path, True)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
