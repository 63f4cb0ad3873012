"""Tests for the catalog, warehouse loads and stored tables, focusing on idempotency and failure recovery."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, xxhash64

from kerbflow.maintenance.compaction import DailyDataset
from kerbflow.maintenance.device_state import DeviceState, build_state_updates
from kerbflow.maintenance.history import VehicleHistory
from kerbflow.maintenance.incident_register import IncidentRegister
from kerbflow.maintenance.repair import (
    build_enriched_ticks,
    backfill_missing_ticks,
    write_on_time_ticks,
)
from kerbflow.reporting import (
    WAREHOUSE_TABLE,
    export_enriched,
    load_enriched,
    refresh_hourly_report,
)
from kerbflow.schemas import (
    EMERGENCY,
    ENRICHED_DATASET,
    MESSAGE_SCHEMA,
    VEHICLE,
    WEATHER,
)
from kerbflow.scratch import materialized, shared_folder
from kerbflow.session import sql_options
from kerbflow.sources import files
from kerbflow.sources.catalog import (
    create_database,
    describe_tables,
    query_lake,
    register_dataset,
    register_lake,
)
from kerbflow.sources.keyed_table import KeyedTable
from kerbflow.sources.lake import append_lake, read_lake
from kerbflow.sources.topics import MessageFolder
from kerbflow.sources.warehouse import ExternalTable
from kerbflow.streaming.ingest import IngestSettings, run_ingest
from tests.comparing import assert_same_rows, collect_rows
from tests.records import (
    time_at,
    append_to_tables,
    make_df,
    make_message,
    make_record,
    make_tick_messages,
)


def make_numbers_df(spark, *values):
    return make_df(spark, "n int", zip(values))


def test_reregistering_lake_discovers_new_files_columns_partitions_and_datasets(
    spark, tmp_path, database
):
    root = str(tmp_path)
    append_lake(
        make_df(spark, "deviceId string, day int", [("a", 1)]),
        root,
        "odd_name",
        partition_by=["day"],
    )
    (tmp_path / "data/not_started").mkdir()
    (tmp_path / "data/no_batch_yet/_spark_metadata").mkdir(parents=True)
    assert register_lake(spark, root, database) == ["odd_name"]
    assert collect_rows(query_lake(spark, "SELECT * FROM odd_name", database)) == [
        ("a", 1)
    ]

    append_lake(
        make_df(spark, "deviceId string, n int, day int", [("b", 5, 2)]),
        root,
        "odd_name",
        partition_by=["day"],
    )
    append_lake(make_numbers_df(spark, 1), root, "second")
    catalog_df = describe_tables(spark, database, register_lake(spark, root, database))
    columns = [(1, "deviceId", "string"), (2, "n", "int"), (3, "day", "int")]
    assert_same_rows(
        catalog_df,
        [
            *(("odd_name", *column, 2) for column in columns),
            ("second", 1, "n", "int", 1),
        ],
    )
    assert spark.catalog.currentDatabase() == "default"


def test_registered_streaming_dataset_reads_only_committed_files(
    spark, tmp_path, database
):
    source = MessageFolder(
        append_to_tables(tmp_path, topic_messages=make_tick_messages("a", time_at()))
        + "/topic_messages.parquet"
    )
    root = str(tmp_path)
    run_ingest(
        spark,
        IngestSettings(
            source, root, datasets=["vehicle_data"], trigger=None, partition_by_day=True
        ),
    )
    (committed_file,) = tmp_path.glob("data/vehicle_data/*/*.parquet")
    committed_file.with_name("part-left-by-a-failed-task.parquet").write_bytes(
        committed_file.read_bytes()
    )
    register_lake(spark, root, database)
    result_df = query_lake(
        spark, "SELECT deviceId, event_date FROM vehicle_data", database
    )
    assert collect_rows(result_df) == [("a", time_at().date())]


def test_register_dataset_refuses_to_replace_managed_table(spark, tmp_path, database):
    create_database(spark, database, str(tmp_path))
    make_numbers_df(spark, 1).write.saveAsTable(f"{database}.precious")
    append_lake(make_numbers_df(spark, 2), str(tmp_path), "precious")
    with pytest.raises(ValueError, match="not an external table"):
        register_dataset(spark, f"{tmp_path}/data/precious", f"{database}.precious")
    assert collect_rows(spark.table(f"{database}.precious")) == [(1,)]


def test_warehouse_loads_each_file_exactly_once_despite_failures(
    spark, tmp_path, database
):
    root = str(tmp_path)
    append_lake(make_numbers_df(spark, 1, 1), root, ENRICHED_DATASET)
    load_enriched(spark, root, database)
    # Simulate a crash after the load is written but before the checkpoint is committed.
    (tmp_path / "checkpoints" / WAREHOUSE_TABLE / "commits/0").unlink()
    assert_same_rows(load_enriched(spark, root, database), [(1, 1), (1, 1)])

    existing_files = set(tmp_path.glob("data/*/*.parquet"))
    append_lake(make_numbers_df(spark, 1, 2), root, ENRICHED_DATASET)
    corrupt_file = max(set(tmp_path.glob("data/*/*.parquet")) - existing_files)
    original_bytes = corrupt_file.read_bytes()
    corrupt_file.write_bytes(bytes(len(original_bytes)))
    with pytest.raises(StreamingQueryException):
        load_enriched(spark, root, database)
    corrupt_file.write_bytes(original_bytes)
    assert_same_rows(
        load_enriched(spark, root, database).select("n"), [(1,), (1,), (1,), (2,)]
    )
    assert load_enriched(spark, root, f"{database}_in_a_new_catalog").count() == 4


def test_export_retry_writes_only_missing_rows_to_external_table(
    spark, tmp_path, database
):
    root = str(tmp_path)
    target = ExternalTable("orc", {"path": str(tmp_path / "elsewhere")})
    append_lake(make_numbers_df(spark, 1, 1, 2, 3), root, ENRICHED_DATASET)
    export_enriched(spark, root, database, target, "export")
    # Simulate a partial write: one task never committed, so neither did the load.
    max(
        (tmp_path / "elsewhere").glob("*.orc"), key=lambda path: path.stat().st_size
    ).unlink()
    (tmp_path / "checkpoints/export/commits/0").unlink()
    assert spark.read.orc(target.options["path"]).count() < 4

    export_enriched(spark, root, database, target, "export")
    append_lake(make_numbers_df(spark, 1), root, ENRICHED_DATASET)
    export_enriched(spark, root, database, target, "export")
    loaded_df = spark.read.orc(target.options["path"]).select("n", "load_no")
    assert_same_rows(loaded_df, [(1, 1), (1, 1), (2, 1), (3, 1), (1, 2)])


def test_hourly_report_changes_only_with_new_messages(spark, tmp_path, database):
    source = MessageFolder(
        append_to_tables(tmp_path, topic_messages=make_tick_messages("a", time_at(1)))
        + "/topic_messages.parquet"
    )
    settings = IngestSettings(source, str(tmp_path / "lake"), backlog_bytes=0)
    for _ in range(2):
        assert collect_rows(refresh_hourly_report(spark, settings, database)) == [
            (time_at(), "Rain", 1, 1, 30.0, 12.5, 0)
        ]
    append_to_tables(
        tmp_path, topic_messages=make_tick_messages("b", time_at(2), speed=50.0)
    )
    assert collect_rows(refresh_hourly_report(spark, settings, database)) == [
        (time_at(), "Rain", 2, 2, 40.0, 12.5, 0)
    ]


def test_keyed_table_matches_dict_across_snapshots_replays_and_failed_writes(
    spark, tmp_path
):
    schema, expected = "key int, value int", {}
    table = KeyedTable(str(tmp_path), schema, ["key"], max_changes=2)
    assert table.read(spark).isEmpty()
    for version in range(5):
        failed_attempt_dir = tmp_path / f"version={version}/attempt=changes-0"
        make_df(spark, schema, [(0, -1)]).write.parquet(str(failed_attempt_dir))
        (failed_attempt_dir / "_SUCCESS").unlink()

        changes = {0: version, version + 1: None, version // 2 + 1: version}
        table.upsert(make_df(spark, schema, changes.items()), version)
        table.upsert(make_df(spark, schema, [(0, -2)]), version)
        assert_same_rows(table.read(spark, before=version), expected.items())
        expected |= changes
        assert_same_rows(table.read(spark), expected.items())
    assert {Path(path).parts[-3] for path in table.read(spark).inputFiles()} == {
        "version=3",
        "version=4",
    }


def test_small_upserts_neither_shuffle_nor_rewrite_large_table(spark, tmp_path, capsys):
    table = KeyedTable(str(tmp_path), "id bigint, value bigint", ["id"], max_changes=2)
    table.upsert(spark.range(100_000).withColumn("value", xxhash64("id")), 0)
    for version in range(1, 7):
        table.upsert(
            spark.range(version, numPartitions=1).withColumn(
                "value", lit(version).cast("bigint")
            ),
            version,
        )
    assert "version=0" in {
        Path(path).parts[-3] for path in table.read(spark).inputFiles()
    }
    with sql_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = table.lookup(spark.range(2))
        assert_same_rows(result_df, [(0, 6), (1, 6)])
        result_df.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert plan.count("- Exchange") == 1
    assert (
        plan.index("- Exchange") < plan.index("BroadcastHashJoin") < plan.index("Scan")
    )


def test_filesystem_calls_per_batch_do_not_grow_with_version_count(
    spark, tmp_path, monkeypatch
):
    resolve_calls = []
    original_resolve = files.resolve
    call_counts = {}
    monkeypatch.setattr(
        files,
        "resolve",
        lambda *args: resolve_calls.append(args) or original_resolve(*args),
    )
    for num_versions in (3, 2_000):
        entries_dir = tmp_path / f"{num_versions}/_log/entries"
        entries_dir.mkdir(parents=True)
        for version in range(num_versions):
            (entries_dir / f"{version}.json").write_text(
                json.dumps({"number": version, "name": "made up", "manifest": []})
            )
        table = KeyedTable(str(tmp_path / str(num_versions)), "n int", ["n"])
        resolve_calls.clear()
        assert table.next_version(spark) == num_versions and len(resolve_calls) < 25
        resolve_calls.clear()
        table.upsert(make_numbers_df(spark, 1), num_versions)
        assert collect_rows(table.read(spark)) == [(1,)]
        call_counts[num_versions] = len(resolve_calls)
    assert call_counts[3] == call_counts[2_000]


def test_compaction_rewrites_only_affected_date_partitions(spark, tmp_path, database):
    create_database(spark, database, str(tmp_path))
    dataset = DailyDataset(VEHICLE, str(tmp_path / "daily"), f"{database}.daily")
    sunday_row = make_record("a", time_at())
    monday_row = make_record("a", time_at(1440))
    null_time_row = make_record("a", None)
    dataset.compact(
        make_df(spark, VEHICLE, [sunday_row, sunday_row, monday_row, null_time_row]),
        run_no=0,
    )
    partition_dirs = dataset.days.folders(spark)

    late_rows = [
        row | {"received_at": time_at(3000)}
        for row in (sunday_row, null_time_row, make_record("b", time_at(1)))
    ]
    for _ in range(2):
        dataset.compact(make_df(spark, VEHICLE, late_rows), run_no=1)
        expected = [
            (date(2025, 5, 4), 2, 4, 2, 1),
            (date(2025, 5, 5), 1, 1, 1, 0),
            (None, 1, 2, 1, 0),
        ]
        assert_same_rows(dataset.summary(spark), expected)
    assert [
        day
        for day, path in dataset.days.folders(spark).items()
        if path == partition_dirs[day]
    ] == ["2025-05-05"]

    # Partition pruning must skip the files of other dates, so corrupting them should not affect the query.
    (monday_file,) = Path(partition_dirs["2025-05-05"]).glob("*.parquet")
    monday_file.write_bytes(b"")
    assert (
        spark.table(dataset.table).filter(col("event_date") == date(2025, 5, 4)).count()
        == 2
    )


def test_merging_overlapping_batches_counts_each_message_once(spark, tmp_path):
    history = VehicleHistory(str(tmp_path))
    history.create(
        make_df(
            spark,
            VEHICLE,
            [
                make_record("a", time_at(), id="old"),
                make_record("a", time_at(), id="old", speed=9.0),
            ],
        )
    )
    events = [("old", 1.0), ("new", 2.0), (None, 3.0), ("new", 4.0), ("old", 5.0)]
    messages = [
        make_message("vehicle_data", {"id": event_id, "speed": speed})
        for event_id, speed in events
    ]
    for batch in (messages[:3], messages[:3], messages[1:], messages):
        history.merge(make_df(spark, MESSAGE_SCHEMA, batch))
    merged_df = history.read(spark).select("id", "speed", "origin", "copies")
    assert_same_rows(merged_df, [("old", None, "history", 4), ("new", 2.0, "topic", 2)])


def test_backfill_is_idempotent_and_preserves_existing_files(spark, tmp_path):
    rows = [
        make_record("a", time_at(0), received_at=time_at(2)),
        make_record("a", time_at(1), received_at=time_at(3, microseconds=1)),
    ]
    ticks_df = build_enriched_ticks(
        *(make_df(spark, stream, rows) for stream in (VEHICLE, WEATHER, EMERGENCY))
    )
    write_on_time_ticks(ticks_df, str(tmp_path), "ticks")
    original_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    for _ in range(2):
        backfill_missing_ticks(ticks_df, str(tmp_path), "ticks")
        backfilled_df = read_lake(spark, str(tmp_path), "ticks").select(
            "event_time", "repaired"
        )
        assert_same_rows(backfilled_df, [(time_at(0), False), (time_at(1), True)])
    assert original_files == {path: path.read_bytes() for path in original_files}


def test_device_state_ignores_stale_updates_and_replayed_batches(spark, tmp_path):
    def make_batch(vehicle_rows, weather_rows=()):
        rows_by_stream = {VEHICLE: vehicle_rows, WEATHER: weather_rows, EMERGENCY: []}
        return build_state_updates(
            *(make_df(spark, stream, rows) for stream, rows in rows_by_stream.items())
        )

    state = DeviceState(str(tmp_path))
    on_time_batch = make_batch([make_record("a", time_at(5))])
    late_batch = make_batch(
        [make_record("a", time_at(4), speed=9.0)],
        [make_record("a", time_at(1), temperature=3.0)],
    )
    for updates, batch_id in [
        (on_time_batch, 0),
        (late_batch, 1),
        (late_batch, 1),
        (on_time_batch, 0),
        (late_batch, 2),
    ]:
        state.upsert(updates, batch_id)
    assert collect_rows(
        state.read(spark).select("vehicle_time", "speed", "temperature")
    ) == [(time_at(5), None, 3.0)]


def test_incident_register_handles_out_of_order_and_duplicate_reports(spark, tmp_path):
    def make_report(minute, status, device):
        return make_record(
            device,
            time_at(minute),
            incident_id="i",
            incident_type="Fire",
            status=status,
        )

    opening = make_report(0, "Active", "a")
    update = make_report(1, "Active", "b")
    closing = make_report(5, "Resolved", "b")
    register = IncidentRegister(str(tmp_path))
    for batch_id, rows in [
        (0, [closing, update]),
        (1, [opening, update]),
        (1, [opening, update]),
        (2, [update]),
    ]:
        register.upsert(make_df(spark, EMERGENCY, rows), batch_id)
    assert collect_rows(register.read(spark)) == [
        ("i", "Fire", "a", "Resolved", None, time_at(0), time_at(5), 300.0, 3)
    ]


def test_materialized_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with materialized(make_numbers_df(spark, 1).coalesce(1), "test") as materialized_df:
        path = Path(materialized_df.inputFiles()[0].removeprefix("file:"))
        assert path.exists() and path.is_relative_to(
            shared_folder(spark).removeprefix("file:")
        )
    assert not path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_sql_options_are_restored_after_error(spark):
    options = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with pytest.raises(KeyError), sql_options(spark, options):
        raise KeyError
    assert [spark.conf.get(key, None) for key in options] == ["8", None]
