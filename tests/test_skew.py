"""Tests that hot keys are split across tasks without changing results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    md5,
    spark_partition_id,
    unix_micros,
    xxhash64,
)

from kerbflow.analytics.enrichment import exact_with_arrival, within_window
from kerbflow.operators import skew
from kerbflow.operators.joins import enrich_exact
from kerbflow.operators.skew import Lanes, TimeSlices
from kerbflow.operators.telemetry import parse_location
from kerbflow.plans.index import jobs
from kerbflow.plans.replay import backlog_ingest_settings
from kerbflow.schemas import ENRICHED_DATASET, TICK_COLUMNS, VEHICLE
from kerbflow.session import sql_options
from kerbflow.sources.lake import read_lake
from kerbflow.sources.tables import Tables
from kerbflow.streaming import control
from kerbflow.streaming.ingest import enriched_stream, run_ingest
from tests.comparing import assert_matches_reference_sql
from tests.records import (
    time_at,
    make_df,
    make_message,
    make_record,
    make_tick_messages,
    write_tables,
)
from tests.workload import counted_rows


def max_group_size(df, *keys) -> int:
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


def test_bursts_get_smaller_time_slices(spark):
    burst = [make_record("flood", time_at(seconds=step / 10)) for step in range(3000)]
    vehicle_df = make_df(
        spark,
        VEHICLE,
        burst + [make_record("calm", time_at(minute)) for minute in range(20)],
    )
    sliced_df = vehicle_df.withColumn(
        "slice", TimeSlices().fitted_to(vehicle_df, max_rows=100).start()
    )
    assert max_group_size(sliced_df.filter("device_id = 'flood'"), "slice") == 12
    assert max_group_size(sliced_df.filter("device_id = 'calm'"), "slice") == 20


def test_salts_only_hot_keys_on_their_largest_side(spark):
    base_rows = [make_record(device, time_at()) for device in "abc"]
    sides = [
        make_df(spark, VEHICLE, base_rows + [make_record(device, time_at())] * 4000)
        for device in "ab"
    ]
    salted_dfs, join_keys = Lanes(backlog=sides, max_rows=600).spread(
        sides, ["device_id"], unix_micros("event_time")
    )
    for df in salted_dfs:
        assert df.count() == 4003 + 7
        assert max_group_size(df, *join_keys) < 600


@pytest.mark.parametrize("resent, lanes", [(0, 1), (3000, 4)], ids=["calm", "flooded"])
def test_hot_key_detection_does_not_shuffle_every_key(spark, tmp_path, resent, lanes):
    base_rows = [make_record("a", time_at(seconds=step)) for step in range(20_000)]
    tables = Tables(
        spark,
        write_tables(
            tmp_path,
            vehicle_data=base_rows,
            weather_data=base_rows + base_rows[:1] * resent,
        ),
    )
    sides = [tables.vehicle, tables.weather]
    with counted_rows(spark) as row_counts:
        salted_dfs, _ = Lanes(backlog=sides, max_rows=1000).spread(
            sides, ["device_id"], unix_micros("event_time")
        )
    assert 0 < row_counts["shuffled"] < 2000
    assert [df.count() for df in salted_dfs] == [20_000 + lanes - 1, 20_000 + resent]


def test_right_side_skew_preserves_unmatched_and_duplicate_vehicle_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_ROWS_PER_KEY", 100)
    monkeypatch.setattr(skew, "MIN_BYTES_TO_SEARCH", 0)
    null_key_rows = [make_record(None, time_at()), make_record("a", None)] * 200
    vehicle_rows = [
        make_record("a", time_at(step)) for step in range(300)
    ] * 2 + null_key_rows
    weather_rows = [make_record("a", time_at()) for _ in range(300)] + null_key_rows
    job_name = "stream_enrich_keep_unmatched"
    tables = write_tables(
        tmp_path, vehicle_data=vehicle_rows, weather_data=weather_rows
    )
    assert_matches_reference_sql(
        jobs()[job_name](spark, tables).toArrow(), job_name, tables
    )


def test_hot_key_detection_scans_message_log_once_across_ingest_restarts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_BYTES_TO_SEARCH", 0)
    messages = [
        message
        for step in range(50)
        for message in make_tick_messages("a", time_at(step))
    ]
    tables = Tables(spark, write_tables(tmp_path, topic_messages=messages))
    with counted_rows(spark) as row_counts:
        settings = backlog_ingest_settings(tables)
        for _ in range(2):
            enriched_stream(spark, settings)
    assert row_counts["read"] == len(messages)


@pytest.mark.parametrize("flooded, match_devices", [(0, True), (1, True), (2, False)])
def test_ingest_splits_hot_key_in_any_topic_across_tasks(
    spark, tmp_path, monkeypatch, flooded, match_devices
):
    monkeypatch.setattr(skew, "MAX_ROWS_PER_KEY", 10)
    monkeypatch.setattr(skew, "MIN_BYTES_TO_SEARCH", 0)
    monkeypatch.setattr(control, "_state_partitions", lambda *_: 4)
    tick = make_tick_messages("a", time_at())
    # Synthetic messages that are just as frequent but never join: null timestamp, truncated JSON, unrelated topic.
    unjoinable = [
        *make_tick_messages("a", None),
        make_message("vehicle_data", b"{"),
        tick[0] | {"topic": "gsp_data"},
    ]
    tables = Tables(
        spark,
        write_tables(
            tmp_path, topic_messages=tick + [tick[flooded], *unjoinable] * 299
        ),
    )
    settings = backlog_ingest_settings(
        tables, datasets=[ENRICHED_DATASET], match_devices=match_devices
    )
    assert [(hot_key.side, hot_key.size) for hot_key in settings.lanes.hot] == [
        (flooded, 300)
    ]
    run_ingest(spark, settings)
    enriched_df = read_lake(spark, settings.lake_root, ENRICHED_DATASET)
    assert (
        enriched_df.count() == 300
        and max_group_size(enriched_df, "_metadata.file_name") < 200
    )


CHAINED_JOINS = {
    "by device": lambda vehicle_df, *right_dfs: enrich_exact(
        parse_location(vehicle_df), *right_dfs, by=["device_id"]
    ),
    "by time alone": lambda vehicle_df, *right_dfs: enrich_exact(
        parse_location(vehicle_df), *right_dfs
    ),
    "by window": within_window,
    "for the warehouse": exact_with_arrival,
}


@pytest.mark.parametrize("flooded", range(3), ids=["vehicle", "weather", "emergency"])
@pytest.mark.parametrize("join", CHAINED_JOINS)
def test_chained_join_splits_hot_key_in_any_table_across_tasks(
    spark, tmp_path, join, flooded
):
    base_rows = [
        make_record("a", time_at(2 * step), location="(1, 2)") for step in range(50)
    ]
    tables = Tables(
        spark,
        write_tables(
            tmp_path,
            vehicle_data=base_rows,
            weather_data=base_rows,
            emergency_data=base_rows,
        ),
    )
    sides = [tables.vehicle, tables.weather, tables.emergency]
    value_cols = dict.fromkeys(
        ["direction", "weather_condition", "status"], md5(col("id").cast("string"))
    )
    key_cols = dict(
        zip(TICK_COLUMNS, map(lit, tables.vehicle.select(*TICK_COLUMNS).first()))
    )
    skewed_df = (
        spark.range(80_000, numPartitions=8)
        .withColumns(value_cols | key_cols | {"seq": xxhash64("id")})
        .drop("id")
    )
    sides[flooded] = (
        sides[flooded]
        .unionByName(skewed_df, allowMissingColumns=True)
        .select(sides[flooded].columns)
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with sql_options(spark, skew_join_conf):
        joined_df = CHAINED_JOINS[join](*sides).withColumn("task", spark_partition_id())
        rows_per_task = Counter(joined_df.toArrow()["task"].to_pylist())
    assert rows_per_task.total() == 80_050 and max(rows_per_task.values()) < 25_000
