"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


def single_row(spark: SparkSession) -> DataFrame:
    """Return a one-row DataFrame with no columns, for selecting literals without starting a Python worker."""
    return spark.range(1, numPartitions=1).drop("id")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_datasets(
    tables: Mapping[str, DataFrame], *columns: Column | str
) -> DataFrame:
    """Union ``columns`` from each table, prepending a ``dataset`` column with the source table's name."""
    return union_all(
        table.select(lit(name).alias("dataset"), *columns)
        for name, table in tables.items()
    )


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the column names of ``df`` that are not in ``excluded``, preserving their order."""
    excluded = set(excluded)
    return [name for name in df.columns if name not in excluded]


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown on them.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference in
    the filter, which repeats expensive parsing. A single-row generator acts as an optimization barrier.
    """
    pushdown_barrier = inline(array(struct(*columns)))
    return df.withColumns(dict(columns)).select(
        *columns_except(df, columns), pushdown_barrier
    )
