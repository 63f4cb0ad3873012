"""Helpers for running Python code on Arrow batches in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are many times larger than the input text. At this size they still fit in the CPU cache.
SLICE_BYTES = 2**20

Kernel = Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]]


def sanitize_text(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame, text_type: str = "string") -> DataFrame:
    """Select ``doc_id`` and ``text``, cleaned by :func:`sanitize_text` and cast to string or UTF-8 binary."""
    return docs.select(
        col("doc_id").cast("long"), sanitize_text().cast(text_type).alias("text")
    )


def map_slices(
    df: DataFrame, kernel: Kernel, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``kernel`` to each partition in slices of at most ``slice_bytes`` plus one row.

    The kernel may yield any number of batches, each with one sequence of values per column of ``schema``.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in kernel(
            batch_slice
            for batch in batches
            for batch_slice in _slice_batch(batch, slice_bytes)
        ):
            if len(columns) and len(columns[0]):
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(columns, arrow_schema, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def row_values(piece: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a record batch as tuples of Python values."""
    return zip(*(column.to_pylist() for column in piece.columns))


def rows_to_columns(rows: Iterator[tuple]) -> list[tuple]:
    """Transpose row tuples into the columnar format that a kernel yields."""
    return list(zip(*rows))


def _slice_batch(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    row_sizes = np.full(batch.num_rows, 64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(row_sizes) - row_sizes) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], Any], data: Any
) -> Callable[[], Any]:
    """Return a getter that computes ``factory(data)`` once per Python worker and caches it across tasks.

    ``data`` is broadcast, so its size must be bounded, and it must consist of built-in or NumPy types.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["data"])
        return cache["built"]

    return get_or_create


class BoundedCache(dict):
    """Memoizes ``function``. Keys longer than ``max_key_length`` are not cached, and the cache is cleared when full."""

    def __init__(self, function: Callable, max_entries: int, max_key_length: int = 64):
        super().__init__()
        self.function = function
        self.max_entries = max_entries
        self.max_key_length = max_key_length

    def __missing__(self, key: str | bytes) -> Any:
        value = self.function(key)
        if len(key) <= self.max_key_length:
            if len(self) >= self.max_entries:
                self.clear()
            self[key] = value
        return value
