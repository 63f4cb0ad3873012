"""Utilities for starting, configuring and monitoring streaming queries."""

import math
from collections.abc import Iterable, Sequence
from contextlib import ExitStack

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbflow.session import PARQUET_TIMESTAMP_OPTIONS, sql_options, get_unset_options
from kerbflow.sources import files

DEFAULT_TRIGGER = "2 minutes"

_COMMON_STREAM_OPTIONS = {
    **PARQUET_TIMESTAMP_OPTIONS,
    # Merge each device's sessions before the shuffle so that a high-volume device does not overload one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_ROCKSDB_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a POSIX file system, renames are atomic and Hadoop already writes checksums. The default checkpoint file
# manager adds a second checksum file and, without native libraries, forks several processes per file.
_POSIX_CHECKPOINT_OPTIONS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

MIN_BYTES_PER_PARTITION = 2 * 2**20
MAX_BYTES_PER_PARTITION = 256 * 2**20

# Conservative upper bound on the ratio of on-heap state size to compressed Parquet size.
HEAP_BYTES_PER_STORED_BYTE = 64
_POLL_SECONDS = 0.2


def state_options(
    spark: SparkSession, backlog_bytes: int | None = None
) -> dict[str, str]:
    """Return the SQL options for starting a stateful query. They cannot change after the first checkpoint.

    Uses RocksDB, which spills to disk, unless the session already configures a state store or the input is a
    finite backlog that fits in executor memory. The backlog size also determines the number of state partitions.
    """
    if backlog_bytes is None:
        return get_unset_options(spark, _ROCKSDB_STATE_OPTIONS)
    fits_in_heap = backlog_bytes * HEAP_BYTES_PER_STORED_BYTE <= _storage_memory(spark)
    partition_options = {
        "spark.sql.shuffle.partitions": str(_state_partitions(spark, backlog_bytes))
    }
    return (
        partition_options
        if fits_in_heap
        else partition_options | get_unset_options(spark, _ROCKSDB_STATE_OPTIONS)
    )


def _storage_memory(spark: SparkSession) -> int:
    executors = spark._jsc.sc().statusTracker().getExecutorInfos()
    return sum(executor.totalOnHeapStorageMemory() for executor in executors)


def _state_partitions(spark: SparkSession, backlog_bytes: int) -> int:
    """Return the state partition count for a backlog. Each writes files per batch, so too many add overhead."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, backlog_bytes / MIN_BYTES_PER_PARTITION
    )
    return math.ceil(max(1, parallelism, backlog_bytes / MAX_BYTES_PER_PARTITION))


def start_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: str | None,
    table: str | None = None,
) -> StreamingQuery:
    """Start a streaming query from ``writer``, writing to the catalog ``table`` if one is given.

    ``trigger`` is the micro-batch interval. With ``None``, the query processes all available data and stops.
    """
    trigger_kwargs = (
        {"availableNow": True} if trigger is None else {"processingTime": trigger}
    )
    writer = writer.trigger(**trigger_kwargs).option("checkpointLocation", checkpoint)
    options = _COMMON_STREAM_OPTIONS | (
        _POSIX_CHECKPOINT_OPTIONS if files.is_posix(spark, checkpoint) else {}
    )
    with sql_options(spark, get_unset_options(spark, options)):
        return writer.start() if table is None else writer.toTable(table)


def start_queries(queries: Iterable[StreamingQuery]) -> list[StreamingQuery]:
    """Consume a generator that starts queries. If one fails to start, stop those already running."""
    started = []
    with ExitStack() as on_failure:
        for query in queries:
            on_failure.callback(query.stop)
            started.append(query)
        on_failure.pop_all()
    return started


def supervise(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all ``queries`` to terminate. On the first failure, stop the others and raise the error.

    Each query is polled individually because ``awaitAnyTermination`` would also react to unrelated queries.
    """
    with ExitStack() as on_exit:
        for query in queries:
            on_exit.callback(query.stop)
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]


def process_all_available(query: StreamingQuery) -> None:
    """Block until a running query has processed all currently available input."""
    # The first call may return based on a source poll that began before all the input was written.
    query.processAllAvailable()
    query.processAllAvailable()
