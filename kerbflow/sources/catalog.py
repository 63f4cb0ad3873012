"""Register lake datasets as catalog tables and query them with SQL.

Tables are external and reference the files in place. They persist as long as the session's catalog does.
"""

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, count, inline, lit, sequence
from pyspark.sql.types import StructType

from kerbflow.operators.frames import union_all
from kerbflow.session import sql_options
from kerbflow.sources import files
from kerbflow.sources.lake import lake_layout, list_datasets

logger = logging.getLogger(__name__)

# Errors Spark raises when it finds no Parquet files in a plain directory or a streaming sink, respectively.
_NO_FILES_ERROR_CLASSES = ("UNABLE_TO_INFER_SCHEMA", "_LEGACY_ERROR_TEMP_1134")


def quote_identifier(*parts: str) -> str:
    """Build a backtick-quoted, multipart SQL identifier that is safe for any directory name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def location_clause(spark: SparkSession, path: str) -> str:
    """Build ``LOCATION '<path>'``, escaping the path manually because the clause cannot be parameterized."""
    escaped_path = (
        files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped_path}'"


def create_database(spark: SparkSession, database: str, root: str) -> None:
    """Create ``database`` if it does not exist, located under ``root`` but separate from the datasets."""
    location = location_clause(spark, f"{root}/catalog/{database}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} {location}")


def register_dataset(
    spark: SparkSession, path: str, table: str, schema: StructType | None = None
) -> None:
    """Create or replace the external ``table`` over the Parquet files at ``path``.

    Without a ``schema``, the schemas of all files are merged and partitions are discovered from the directories.
    """
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} is not an external table, so replacing it could delete data"
            )
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(
        table, files.qualify_path(spark, path), "parquet", schema, mergeSchema="true"
    )
    if any("=" in name for name in files.list_subfolders(spark, path)):
        spark.catalog.recoverPartitions(table)


def register_lake(spark: SparkSession, root: str, database: str) -> list[str]:
    """Register every lake dataset in ``database`` and return the registered names.

    Rerunning picks up new files, partitions, columns and datasets. Directories that have no Parquet
    files yet are skipped.
    """
    create_database(spark, database, root)
    registered = []
    for name in list_datasets(spark, root):
        try:
            register_dataset(
                spark, lake_layout(root, name).data, quote_identifier(database, name)
            )
        except AnalysisException as error:
            if error.getCondition() not in _NO_FILES_ERROR_CLASSES:
                raise
            logger.warning("dataset %s has no files yet and is not registered", name)
        else:
            registered.append(name)
    return registered


def describe_tables(
    spark: SparkSession, database: str, table_names: Sequence[str]
) -> DataFrame:
    """Return one row per column of the given catalog tables, including each table's row count."""
    if not table_names:
        raise ValueError(f"there are no tables to describe in {database}")
    summary_dfs = []
    for name in table_names:
        table_df = spark.table(quote_identifier(database, name))
        column_names, data_types = zip(*table_df.dtypes)
        column_metadata = arrays_zip(
            sequence(lit(1), lit(len(column_names))).alias("column_no"),
            lit(list(column_names)).alias("column_name"),
            lit(list(data_types)).alias("data_type"),
        )
        count_df = table_df.agg(count("*").alias("row_count"))
        summary_dfs.append(
            count_df.select(
                lit(name).alias("dataset"), inline(column_metadata), "row_count"
            )
        )
    return union_all(summary_dfs)


def query_lake(spark: SparkSession, statement: str, database: str) -> DataFrame:
    """Run a SQL statement in UTC, resolving unqualified table names against ``database``."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(quote_identifier(database))
    try:
        with sql_options(spark, {"spark.sql.session.timeZone": "UTC"}):
            return spark.sql(statement)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
