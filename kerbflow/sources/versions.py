"""Immutable, versioned Parquet directories that make ``foreachBatch`` sinks and reruns idempotent.

Nothing is overwritten or deleted, so this is safe for object stores and concurrent readers. Each directory supports
only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbflow.operators.frames import single_row
from kerbflow.sources import files


class Version(NamedTuple):
    """A committed write: its number, directory ``name`` relative to the root, and writer-supplied manifest."""

    number: int
    name: str
    manifest: Any


class VersionedFolder:
    """Data files at ``<path>/version=<number>/attempt=<token>``, with a commit log in ``<path>/_log``.

    Each write attempt uses its own directory. The log has one entry per version, numbered consecutively, so the latest
    is found with existence checks, and its manifest identifies the active directories. Versions are never listed.
    """

    def __init__(self, path: str, schema: str):
        self.path, self.schema = path, schema
        self._known_entries = 0

    def write(
        self,
        df: DataFrame,
        number: int,
        partition_by: Sequence[str] = (),
        manifest: Callable[[str], Any] = lambda name: None,
    ) -> Version:
        """Commit ``df`` as version ``number``, unless that version or a later one already exists.

        ``manifest`` is called with the new directory name to build the version's manifest.
        """
        spark = df.sparkSession
        if number < self.next_number(spark):
            return self.newest(spark, before=number + 1)
        attempt_dir = self._finished_attempt(spark, number)
        if attempt_dir is None:
            attempt_dir = f"version={number}/attempt={uuid.uuid4().hex}"
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.partitionBy(*partition_by).parquet(f"{self.path}/{attempt_dir}")
        version = Version(number, attempt_dir, manifest(attempt_dir))
        files.write_text_atomically(
            spark,
            self._entry(self._count_entries(spark)),
            json.dumps(version._asdict()),
        )
        return version

    def newest(self, spark: SparkSession, before: int | None = None) -> Version | None:
        """Return the latest version, optionally restricted to version numbers below ``before``."""
        for index in reversed(range(self._count_entries(spark))):
            version = Version(**json.loads(files.read_text(spark, self._entry(index))))
            if before is None or version.number < before:
                return version
        return None

    def next_number(self, spark: SparkSession) -> int:
        """Return the next version number, or 0 if nothing has been committed."""
        latest_version = self.newest(spark)
        return 0 if latest_version is None else latest_version.number + 1

    def read(
        self, spark: SparkSession, dir_names: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the given directories as one DataFrame. Defaults to all committed versions."""
        if dir_names is None and self._count_entries(spark):
            dir_names = [
                name
                for (name,) in spark.read.schema("name string")
                .json(f"{self.path}/_log/entries")
                .collect()
            ]
        return read_folders(
            spark, [f"{self.path}/{name}" for name in dir_names or ()], self.schema
        )

    def _entry(self, index: int) -> str:
        return f"{self.path}/_log/entries/{index}.json"

    def _count_entries(self, spark: SparkSession) -> int:
        """Count log entries by exponential search from the cached count.

        Takes one existence check if there are no new entries, and about 2 log n after a restart.
        """
        step = 1
        while files.exists(spark, self._entry(self._known_entries + step - 1)):
            self._known_entries, step = self._known_entries + step, 2 * step
        while step := step // 2:
            self._known_entries += step * files.exists(
                spark, self._entry(self._known_entries + step - 1)
            )
        return self._known_entries

    def _finished_attempt(self, spark: SparkSession, number: int) -> str | None:
        """Find an attempt, if any, that wrote all its data but failed before committing its log entry."""
        attempts = (
            f"version={number}/{name}"
            for name in files.list_subfolders(spark, f"{self.path}/version={number}")
        )
        return next(
            (
                name
                for name in attempts
                if files.exists(spark, f"{self.path}/{name}/_SUCCESS")
            ),
            None,
        )


def read_folders(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read Parquet directories. If ``paths`` is empty, return an empty DataFrame that the optimizer can prune."""
    if not paths:
        return single_row(spark).limit(0).to(StructType.fromDDL(schema))
    return spark.read.schema(schema).parquet(*paths)
