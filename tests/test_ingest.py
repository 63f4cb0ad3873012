"""Tests for topic ingestion with restarts, late data and failures."""

import time
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from kerbflow.maintenance.upkeep import INPUT_SCHEMAS, EnrichedTableMaintainer
from kerbflow.operators.skew import Lanes
from kerbflow.plans.ingest import enrich_resume_with_late_data
from kerbflow.schemas import ENRICHED_DATASET
from kerbflow.sources.lake import append_lake, read_lake
from kerbflow.sources.topics import MessageFolder
from kerbflow.streaming.control import start_queries, state_options, supervise
from kerbflow.streaming.ingest import (
    ALL_DATASETS,
    TOPIC_DATASETS,
    IngestSettings,
    backfill,
    enriched_stream,
    run_ingest,
    start_ingest,
)
from kerbflow.streaming.quarantine import QUARANTINE_DATASET, start_validated_ingest
from kerbflow.streaming.status import latest_status
from tests.comparing import assert_same_rows, collect_rows
from tests.records import time_at, append_to_tables, make_tick_messages, write_tables


@pytest.fixture
def send(tmp_path):
    return lambda *messages: append_to_tables(tmp_path, topic_messages=messages)


@pytest.fixture
def settings(tmp_path):
    source = MessageFolder(str(tmp_path / "topic_messages.parquet"))
    return IngestSettings(source, str(tmp_path / "lake"), trigger=None, backlog_bytes=0)


def read_stored_timestamps(spark, settings, dataset):
    return sorted(
        timestamp
        for (timestamp,) in collect_rows(
            read_lake(spark, settings.lake_root, dataset).select("timestamp")
        )
    )


@pytest.mark.parametrize("backlog_bytes", [0, None], ids=["heap state", "disk state"])
def test_restart_keeps_join_state_and_watermark(spark, send, settings, backlog_bytes):
    settings = replace(
        settings,
        datasets=["vehicle_data", ENRICHED_DATASET],
        backlog_bytes=backlog_bytes,
    )
    settings = replace(settings, lanes=Lanes(2))
    vehicle_message, *matching_messages = make_tick_messages("a", time_at(29))
    # The latest messages have a null device ID, so they match nothing but still advance the watermark.
    send(
        *make_tick_messages("a", time_at(10)),
        vehicle_message,
        *make_tick_messages(None, time_at(30)),
    )
    run_ingest(spark, settings)
    committed_mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(settings.lake_root, "data").rglob("*.parquet")
    }

    just_after_watermark = time_at(28, microseconds=1)
    send(
        *matching_messages,
        *make_tick_messages("a", time_at(5)),
        *make_tick_messages("a", time_at(28)),
        *make_tick_messages("a", just_after_watermark),
    )
    run_ingest(spark, settings)
    run_ingest(spark, settings)

    assert read_stored_timestamps(spark, settings, ENRICHED_DATASET) == [
        time_at(10),
        just_after_watermark,
        time_at(29),
    ]
    assert read_stored_timestamps(spark, settings, "vehicle_data") == [
        time_at(5),
        time_at(10),
        time_at(28),
        just_after_watermark,
        time_at(29),
        time_at(30),
    ]
    assert committed_mtimes == {
        path: path.stat().st_mtime_ns for path in committed_mtimes
    }


def test_replaying_uncommitted_batch_writes_no_duplicates(spark, send, settings):
    settings = replace(settings, datasets=["vehicle_data"])
    send(*make_tick_messages("a", time_at()))
    run_ingest(spark, settings)
    Path(settings.lake_root, "checkpoints/vehicle_data/commits/0").unlink()
    run_ingest(spark, settings)
    assert read_stored_timestamps(spark, settings, "vehicle_data") == [time_at()]


def test_join_state_older_than_watermark_is_evicted(spark, send, settings):
    send(
        *(
            message
            for minute in range(30)
            for message in make_tick_messages("a", time_at(minute))
        )
    )
    (query,) = start_ingest(spark, replace(settings, datasets=[ENRICHED_DATASET]))
    supervise([query])
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [4, 4]


def test_running_ingest_reads_new_messages_from_configured_topics(
    spark, send, settings
):
    settings = replace(
        settings,
        datasets=["vehicle_data"],
        topics={"vehicle_data": "fleet"},
        trigger="1 second",
    )
    send(*make_tick_messages("a", time_at(1)))
    (query,) = start_ingest(spark, settings)
    try:
        query.processAllAvailable()
        send(make_tick_messages("a", time_at(2))[0] | {"topic": "fleet"})
        deadline = time.monotonic() + 60
        while (
            not read_stored_timestamps(spark, settings, "vehicle_data")
            and time.monotonic() < deadline
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    assert read_stored_timestamps(spark, settings, "vehicle_data") == [time_at(2)]


def test_query_failure_stops_all_queries(spark, send, settings, tmp_path):
    send(*make_tick_messages("a", time_at()))
    healthy_queries = start_ingest(
        spark, replace(settings, datasets=["vehicle_data"], trigger="1 second")
    )
    # Deliberately not a Parquet file.
    (tmp_path / "corrupt.parquet").write_text("made up for the test")
    failing_settings = replace(
        settings,
        source=MessageFolder(str(tmp_path / "corrupt.parquet")),
        datasets=["gps_data"],
    )
    with pytest.raises(StreamingQueryException):
        supervise([*healthy_queries, *start_ingest(spark, failing_settings)])
    assert not healthy_queries[0].isActive


def test_queries_are_stopped_if_a_later_one_cannot_start(spark, send, settings):
    send()
    started_queries = start_ingest(
        spark, replace(settings, datasets=["gps_data"], trigger="1 second")
    )

    def yield_queries_then_fail():
        yield from started_queries
        raise OSError("no such lake")

    with pytest.raises(OSError):
        start_queries(yield_queries_then_fail())
    assert not started_queries[0].isActive


def test_backfill_matches_streaming_output(spark, awkward_tables, settings, tmp_path):
    source = MessageFolder(f"{awkward_tables}/topic_messages.parquet")
    stream_settings = replace(settings, source=source, partition_by_day=True)
    batch_settings = replace(stream_settings, lake_root=str(tmp_path / "backfilled"))
    run_ingest(spark, stream_settings)
    backfill(spark, batch_settings)
    for name in ALL_DATASETS:
        assert Path(
            stream_settings.lake_root, "data", name, "event_date=2025-05-06"
        ).is_dir()
        assert_same_rows(
            read_lake(spark, batch_settings.lake_root, name),
            read_lake(spark, stream_settings.lake_root, name),
        )
    with pytest.raises(ValueError, match="written by a stream"):
        append_lake(spark.range(1), stream_settings.lake_root, "gps_data")


def test_each_message_is_either_accepted_or_quarantined(
    spark, awkward_tables, settings
):
    settings = replace(
        settings, source=MessageFolder(f"{awkward_tables}/topic_messages.parquet")
    )
    supervise(start_validated_ingest(spark, settings))
    messages_df = settings.source.read(spark)
    rejected_df = read_lake(spark, settings.lake_root, QUARANTINE_DATASET).drop(
        "reason"
    )
    assert_same_rows(rejected_df, messages_df.join(rejected_df, "seq", "left_semi"))

    valid_source = MessageFolder(f"{settings.lake_root}/valid")
    valid_source.publish(messages_df.join(rejected_df, "seq", "left_anti"))
    expected_settings = replace(
        settings,
        source=valid_source,
        lake_root=f"{settings.lake_root}/expected",
        datasets=TOPIC_DATASETS,
    )
    backfill(spark, expected_settings)
    for name in TOPIC_DATASETS:
        accepted_df, expected_df = (
            read_lake(spark, config.lake_root, name)
            for config in (settings, expected_settings)
        )
        assert accepted_df.dtypes == expected_df.dtypes
        assert_same_rows(accepted_df, expected_df)


def test_status_reports_latest_record_or_none_for_empty_batch(
    spark, send, settings, tmp_path
):
    send(
        *make_tick_messages("a", time_at(1)),
        *make_tick_messages("b", time_at(9), speed=10.0),
        *make_tick_messages("c", time_at(9), speed=5.0),
    )
    reports = {}
    supervise(
        [
            latest_status(
                enriched_stream(spark, settings),
                str(tmp_path / "status"),
                reports.__setitem__,
                None,
            )
        ]
    )
    assert (reports[0].device_id, reports[0].speed, reports[0].weather_condition) == (
        "c",
        5.0,
        "Rain",
    )
    assert reports[1] is None


def test_state_options_scale_with_backlog_and_default_to_rocksdb(spark):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    partitions_key = "spark.sql.shuffle.partitions"
    assert state_options(spark, 1000) == {partitions_key: "1"}
    assert "RocksDB" in state_options(spark)[
        provider_key
    ] and partitions_key not in state_options(spark)
    assert (
        "RocksDB" in state_options(spark, 2**40)[provider_key]
        and state_options(spark, 2**40)[partitions_key] == "4096"
    )


def test_ingest_preserves_session_config(spark, send, settings):
    session = spark.newSession()
    original_conf = session.conf.getAll
    send(*make_tick_messages("a", time_at()))
    run_ingest(
        session, replace(settings, datasets=["vehicle_data"], backlog_bytes=None)
    )
    assert session.conf.getAll == original_conf


def test_max_batch_bytes_applies_only_to_stateless_queries(spark, send, settings):
    for minute in (30, 20, 10):
        send(*make_tick_messages("a", time_at(minute)))
    queries = start_ingest(
        spark,
        replace(
            settings, datasets=[ENRICHED_DATASET, "vehicle_data"], max_batch_bytes=1
        ),
    )
    supervise(queries)
    assert [
        sum(batch.numInputRows > 0 for batch in query.recentProgress)
        for query in queries
    ] == [1, 3]
    assert read_stored_timestamps(
        spark, settings, ENRICHED_DATASET
    ) == read_stored_timestamps(spark, settings, "vehicle_data")


def test_epoch_timestamps_are_late_only_after_run_with_empty_topic(spark, tmp_path):
    def make_received_messages(device, event_time, received_at):
        return [
            message | {"received_at": received_at}
            for message in make_tick_messages(device, event_time)
        ]

    epoch = datetime(1970, 1, 1)
    cutoff = time_at(1).replace(tzinfo=UTC)
    second_run = [
        *make_received_messages("b", epoch, time_at(2)),
        *make_received_messages("b", time_at(), time_at(2)),
    ]
    for name, first_run, expected_devices in [
        ("whole", make_received_messages("a", epoch, time_at()), ["a", "b", "b"]),
        ("silent", [], ["b"]),
    ]:
        data_dir = write_tables(tmp_path / name, topic_messages=first_run + second_run)
        assert_same_rows(
            enrich_resume_with_late_data(spark, data_dir, cutoff).select("deviceId"),
            zip(expected_devices),
        )


@pytest.mark.parametrize("partition_by_day", [False, True])
def test_maintenance_loads_late_tick_exactly_once(
    spark, send, settings, database, partition_by_day
):
    settings = replace(
        settings, datasets=list(INPUT_SCHEMAS), partition_by_day=partition_by_day
    )
    maintainer = EnrichedTableMaintainer(settings.lake_root, database)
    late_message, *on_time_messages = make_tick_messages("a", time_at(5))
    send(
        *on_time_messages,
        *make_tick_messages("a", time_at(-2000)),
        *make_tick_messages("a", time_at(30)),
    )
    run_ingest(spark, settings)
    maintainer.run(spark)
    original_folders = maintainer.compacted.folders(spark)

    send(
        late_message,
        late_message,
        *make_tick_messages("a", time_at(-2000)),
        *make_tick_messages("a", time_at(31)),
    )
    run_ingest(spark, settings)
    maintainer.run(spark)
    # Simulate a maintenance crash after all writes but before the checkpoint commit.
    Path(settings.lake_root, "checkpoints/upkeep/commits/1").unlink()
    maintainer.run(spark)

    assert read_stored_timestamps(spark, settings, ENRICHED_DATASET) == [
        time_at(-2000),
        time_at(30),
        time_at(31),
    ]
    expected = [
        (time_at(-2000), 1, False),
        (time_at(5), 2, True),
        (time_at(30), 1, False),
        (time_at(31), 2, False),
    ]
    for table_df in (maintainer.read(spark), spark.table(maintainer.compacted.name)):
        assert_same_rows(table_df.select("timestamp", "load_no", "repaired"), expected)
    assert [
        day
        for day, folder in maintainer.compacted.folders(spark).items()
        if folder != original_folders[day]
    ] == ["2025-05-04"]


def test_unknown_datasets_are_rejected(settings):
    with pytest.raises(ValueError, match="gsp_data"):
        replace(settings, topics={"gsp_data": "gps"})
