"""Spark session configuration shared by the jobs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Tuning defaults that do not affect results, applied only if unset on the session. They are never restored,
# because returned DataFrames are planned lazily, when the caller uses them.
SQL_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Several copies of each Arrow batch are held off-heap. Long strings would fill the default of 64 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Unlike Spark's default INT96 encoding, this one has statistics, so timestamp filters can skip row groups.
PARQUET_TIMESTAMP_OPTIONS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

_OPTION_LOCKS = WeakKeyDictionary()


def build_session(
    app_name: str = "kerbflow", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session. The master, connectors and credentials come from ``options`` or spark-submit."""
    conf = {
        "spark.sql.session.timeZone": "UTC",
        # Capturing the Python call site of every column expression slows down plan construction.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # The jobs share many stages, and a single job fills the default codegen cache of 100 classes.
        "spark.sql.codegen.cache.maxEntries": "2000",
        **PARQUET_TIMESTAMP_OPTIONS,
        **(options or {}),
    }
    spark = SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    apply_defaults(spark)
    return spark


def get_unset_options(
    spark: SparkSession, options: Mapping[str, str]
) -> dict[str, str]:
    """Return the ``options`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in options.items()
        if spark.conf.get(key, None) is None
    }


def apply_defaults(spark: SparkSession) -> None:
    """Apply :data:`SQL_DEFAULTS` to an existing session without overriding explicit settings."""
    for key, value in get_unset_options(spark, SQL_DEFAULTS).items():
        spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], None]]
) -> None:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            future.result()


@contextmanager
def sql_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set SQL options. A streaming query started inside the block keeps them for its lifetime."""
    # Lock per session, or one thread could restore another thread's temporary values.
    with _OPTION_LOCKS.setdefault(spark, RLock()):
        previous_values = {key: spark.conf.get(key, None) for key in options}
        try:
            for key, value in options.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_values.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
