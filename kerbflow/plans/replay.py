"""Helpers for replaying stored tables through streaming jobs, as a single backlog or in batches."""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from kerbflow.operators.skew import Lanes
from kerbflow.scratch import scratch_folder
from kerbflow.session import run_concurrently
from kerbflow.sources.catalog import create_database
from kerbflow.sources.lake import lake_layout
from kerbflow.sources.tables import MESSAGE_LOG, Tables
from kerbflow.sources.topics import MessageFolder
from kerbflow.streaming.clock_shift import shift_forward
from kerbflow.streaming.control import supervise
from kerbflow.streaming.ingest import (
    IngestSettings,
    tune_settings_for_backlog,
    start_ingest,
)
from kerbflow.streaming.runs import StreamRun

# Default arrival-time cut-offs for splitting a replay. They fall in the last evening rush hour of the
# stream tables and the message log, respectively.
TABLE_CUT_OFF = datetime(2025, 5, 4, 17, 30, tzinfo=UTC)
LOG_CUT_OFF = datetime(2025, 5, 6, 17, 30, tzinfo=UTC)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def build_arrival_filters(*cut_offs: datetime) -> list[Column]:
    """Build filters that split rows into half-open arrival-time ranges. ``cut_offs`` must be in ascending order."""
    received_at = col("received_at")
    range_filters = [
        (received_at >= start) & (received_at < end)
        for start, end in pairwise(cut_offs)
    ]
    return [received_at < cut_offs[0], *range_filters, received_at >= cut_offs[-1]]


def replay_batches(
    tables: Tables, landing_zone: Tables, names: Sequence[str], cut_off: datetime
) -> Iterator[int]:
    """Copy the named tables to ``landing_zone`` in batches, yielding the batch number after each is written."""
    for batch_no, arrival_filter in enumerate(build_arrival_filters(cut_off), start=1):
        writers = {
            name: tables.read(name).filter(arrival_filter).write.mode("append")
            for name in names
        }
        run_concurrently(
            tables.spark,
            [
                partial(writer.parquet, landing_zone.path(name))
                for name, writer in writers.items()
            ],
        )
        yield batch_no


def backlog_run_settings(
    tables: Tables, dataset: str, names: Sequence[str]
) -> StreamRun:
    """Build settings for a job that processes the named tables as one backlog, flushes its state and stops."""
    spark = tables.spark
    size = tables.size_in_bytes(*names)
    lanes = Lanes(backlog=[shift_forward(tables.read(name)) for name in names])
    run = StreamRun(
        lake_layout(scratch_folder(spark, "lake"), dataset),
        trigger=None,
        backlog_bytes=size,
        lanes=lanes,
    )
    run.close_input(spark)
    return run


def backlog_ingest_settings(
    tables: Tables, landing_zone: Tables | None = None, **options
) -> IngestSettings:
    """Build settings to ingest the message log (from ``landing_zone``, if given) into a new lake and stop."""
    source = MessageFolder((landing_zone or tables).path(MESSAGE_LOG))
    settings = IngestSettings(source, scratch_folder(tables.spark, "lake"), **options)
    return tune_settings_for_backlog(
        tables.spark, settings, MessageFolder(tables.path(MESSAGE_LOG))
    )


def enrich_in_two_runs(
    tables: Tables, cut_off: datetime, **options
) -> Iterator[IngestSettings]:
    """Ingest the message log in two runs split at ``cut_off``, yielding the settings after each run.

    If an idle topic prevented the first run from advancing the watermark, the second resumes from the epoch.
    """
    landing_zone = new_landing_zone(tables.spark)
    settings = backlog_ingest_settings(tables, landing_zone, **options)
    for _ in replay_batches(tables, landing_zone, [MESSAGE_LOG], cut_off):
        enrichment_query, *other_queries = start_ingest(tables.spark, settings)
        supervise([enrichment_query, *other_queries])
        yield settings
        if enrichment_query.lastProgress.eventTime.get("watermark", "").startswith(
            _EPOCH.date().isoformat()
        ):
            settings = replace(settings, joins_after=_EPOCH)


def new_landing_zone(spark: SparkSession) -> Tables:
    """Create an empty landing zone for :func:`replay_batches` to write to."""
    return Tables(spark, scratch_folder(spark, "inbox"))


def new_database(spark: SparkSession, root: str) -> str:
    """Create a uniquely named database so that runs do not overwrite each other's tables."""
    database = f"kerbflow_{uuid.uuid4().hex}"
    create_database(spark, database, root)
    return database
