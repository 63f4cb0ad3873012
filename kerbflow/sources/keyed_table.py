"""Merge-on-read upserts on plain Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from kerbflow.operators.dedupe import keep_first
from kerbflow.operators.frames import union_all
from kerbflow.operators.membership import join_keys
from kerbflow.sources import files
from kerbflow.sources.versions import VersionedFolder


class KeyedTable:
    """A table with a unique, non-null key, stored as layers that are merged on read. Newer layers take precedence.

    An upsert writes only the changed rows. Once there are more than ``max_changes`` layers, it also compacts the
    newest ones, stopping at the first layer that is more than twice their combined size. This bounds read
    amplification, and a large table is rewritten only once the accumulated changes reach half its size.
    """

    def __init__(
        self, path: str, schema: str, key: Sequence[str], max_changes: int = 15
    ):
        self.folder = VersionedFolder(path, schema)
        self.key = list(key)
        self.max_changes = max_changes

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``."""
        return self._overlay(
            self._scans(spark, self._layers(spark, before))
            or [self.folder.read(spark, [])]
        )

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return a superset of the rows matching ``keys_df``, which holds some or all of the key columns.

        The layers are filtered by a hash of those columns as they are scanned, so only the matches are shuffled.
        """
        spark = keys_df.sparkSession
        key_hash = xxhash64(*keys_df.columns)
        layers = self._scans(spark, self._layers(spark, before))
        if not layers:
            return self.folder.read(spark, [])
        matches = join_keys(
            _union_layers(layers), key_hash, keys_df.select(key_hash).distinct(), "semi"
        )
        return (
            keep_first(matches, self.key, order="_age") if len(layers) > 1 else matches
        ).select(layers[0].columns)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same key. Keys in ``df`` must be unique.

        ``version`` must increase with each upsert, like a batch ID. Replaying a version is a no-op.
        """
        spark = df.sparkSession
        layers = self._layers(spark, version)
        sizes, num_to_compact = [size for _, size in layers], int(
            len(layers) > self.max_changes
        )
        while 0 < num_to_compact < len(layers) and sizes[num_to_compact] <= 2 * sum(
            sizes[:num_to_compact]
        ):
            num_to_compact += 1

        def build_manifest(name: str) -> list:
            return [
                (name, files.size_in_bytes(spark, f"{self.folder.path}/{name}")),
                *layers[num_to_compact:],
            ]

        self.folder.write(
            self._overlay([df, *self._scans(spark, layers[:num_to_compact])]),
            version,
            manifest=build_manifest,
        )

    def next_version(self, spark: SparkSession) -> int:
        """Return the next version number, for upserts that have no batch ID."""
        return self.folder.next_number(spark)

    def _layers(self, spark: SparkSession, before: int | None) -> list[tuple[str, int]]:
        """Return the name and size of each active layer, newest first."""
        version = self.folder.newest(spark, before)
        return version.manifest if version else []

    def _scans(
        self, spark: SparkSession, layers: Sequence[tuple[str, int]]
    ) -> list[DataFrame]:
        return [self.folder.read(spark, [name]) for name, _ in layers]

    def _overlay(self, layers_newest_first: Sequence[DataFrame]) -> DataFrame:
        *delta_dfs, base_df = layers_newest_first
        if not delta_dfs:
            return base_df
        updates_df = _union_layers(delta_dfs)
        latest_df = (
            delta_dfs[0]
            if len(delta_dfs) == 1
            else keep_first(updates_df, self.key, order="_age")
        )
        return base_df.join(updates_df, self.key, "left_anti").unionByName(
            latest_df.select(base_df.columns)
        )


def _union_layers(layers_newest_first: Sequence[DataFrame]) -> DataFrame:
    return union_all(
        layer.withColumn("_age", lit(age))
        for age, layer in enumerate(layers_newest_first)
    )
