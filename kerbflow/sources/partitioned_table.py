"""Replace whole partitions of a catalog table without overwriting files."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from kerbflow.sources import files
from kerbflow.sources.catalog import location_clause
from kerbflow.sources.versions import VersionedFolder, read_folders

# Spark's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTable:
    """A catalog table with the given ``name`` and ``schema``, partitioned by a date or integer ``column``.

    Each run writes the affected partitions to new directories and then updates their catalog locations, so readers
    never see a partially written partition and a failed run causes no data loss.
    """

    def __init__(
        self, path: str, name: str, schema: str, column: str, column_type: str
    ):
        self.runs = VersionedFolder(path, schema)
        self.name = name
        self.column = column
        self.column_type = column_type

    def replace(self, df: DataFrame, run_no: int) -> None:
        """Replace the partitions present in ``df`` with its rows. Replaying a ``run_no`` is idempotent."""
        spark = df.sparkSession

        def build_manifest(name: str) -> dict[str, str]:
            new_partitions = files.list_subfolders(spark, f"{self.runs.path}/{name}")
            return self._manifest(spark, run_no) | {
                part.partition("=")[2]: f"{name}/{part}" for part in new_partitions
            }

        # Rebalancing writes one file for a small partition and splits a large one across tasks as needed.
        self.runs.write(
            df.hint("rebalance", self.column), run_no, [self.column], build_manifest
        )
        self.register(
            spark, known_folders=set(self.folders(spark, before=run_no).values())
        )

    def folders(self, spark: SparkSession, before: int | None = None) -> dict[str, str]:
        """Map each partition value to its current path, or to its path prior to run ``before``."""
        return {
            value: f"{self.runs.path}/{name}"
            for value, name in self._manifest(spark, before).items()
        }

    def read(
        self, spark: SparkSession, partitions: Iterable[str], before: int | None = None
    ) -> DataFrame:
        """Read the given ``partitions``, skipping any that do not exist. The partition column is omitted."""
        paths = self.folders(spark, before)
        return read_folders(
            spark,
            [paths[value] for value in partitions if value in paths],
            self.runs.schema,
        )

    def register(
        self, spark: SparkSession, known_folders: Collection[str] = ()
    ) -> None:
        """Sync partition locations to the catalog, skipping ``known_folders`` if the table already exists."""
        if not spark.catalog.tableExists(self.name):
            known_folders = ()
            spark.sql(
                f"CREATE TABLE {self.name} ({self.runs.schema}, {self.column} {self.column_type}) USING parquet "
                f"PARTITIONED BY ({self.column}) {location_clause(spark, self.runs.path)}"
            )
        new_locations = {
            self._partition_clause(value): location_clause(spark, path)
            for value, path in self.folders(spark).items()
            if path not in known_folders
        }
        if new_locations:
            partition_specs = " ".join(
                f"{partition} {location}"
                for partition, location in new_locations.items()
            )
            spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}")
        for partition, location in new_locations.items():
            spark.sql(f"ALTER TABLE {self.name} {partition} SET {location}")

    def _manifest(self, spark: SparkSession, before: int | None) -> dict[str, str]:
        latest_run = self.runs.newest(spark, before)
        return latest_run.manifest if latest_run else {}

    def _partition_clause(self, value: str) -> str:
        return f"PARTITION ({self.column} = {'NULL' if value == _NULL_PARTITION else repr(value)})"


def list_partition_names(df: DataFrame, partition_expr: Column) -> list[str]:
    """Collect the distinct values of ``partition_expr`` as partition names; for dates, at most one per calendar day."""
    distinct_df = df.select(partition_expr.alias("value")).distinct()
    return [
        name or _NULL_PARTITION
        for (name,) in distinct_df.selectExpr("CAST(value AS string)").collect()
    ]
