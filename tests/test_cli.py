"""End-to-end CLI tests, from source tables through topics and the data lake to SQL and the warehouse."""

import os

import pytest

from kerbflow import cli
from kerbflow.sources.tables import Tables
from tests.comparing import assert_same_rows, collect_rows
from tests.records import time_at, append_to_tables, make_record, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


@pytest.fixture
def tables(tmp_path):
    rows = [
        make_record(
            "car", time_at(minute), location="(52.5, -1.9)", speed=40.0, temperature=9.0
        )
        for minute in (0, 1)
    ]
    return write_tables(
        tmp_path,
        vehicle_data=rows,
        weather_data=rows,
        emergency_data=rows[:1],
        gps_data=rows,
    )


def test_publish_ingest_query_and_load(spark, tables, tmp_path, database, capsys):
    topic_args = ["--messages", str(tmp_path / "log"), "--topic", "gps_data=positions"]
    lake_args = ["--lake", os.path.relpath(tmp_path / "the fleet's lake")]
    cli.main(["publish", "--tables", tables, *topic_args])
    cli.main(["ingest", "--once", *topic_args, *lake_args])
    cli.main(["load", *lake_args, "--database", f"{database}_of_another_session"])
    cli.main(["crawl", *lake_args, "--database", database])
    cli.main(["load", *lake_args, "--database", database])
    assert "emergencyStatus" in capsys.readouterr().out

    statement = "SELECT latitude, temperature, load_no, (SELECT count(*) FROM gps_data) AS gps FROM enriched_warehouse"
    cli.main(
        [
            "sql",
            statement,
            *lake_args,
            "--database",
            database,
            "--output",
            str(tmp_path / "answer"),
        ]
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        (52.5, 9.0, 1, 2)
    ]


def test_topics_archive_to_original_tables_and_feed_live_jobs(spark, tables, tmp_path):
    topic_args = ["--messages", str(tmp_path / "log")]
    lake_args = ["--lake", str(tmp_path / "lake"), "--once"]
    cli.main(["publish", "--tables", tables, *topic_args])
    cli.main(
        ["archive", *topic_args, *lake_args, "--tables", str(tmp_path / "archive")]
    )
    for name, archived_df in Tables(spark, tmp_path / "archive").by_dataset().items():
        assert_same_rows(archived_df, Tables(spark, tables).read(name))

    cli.main(["live", "crossings", "--drain", *topic_args, *lake_args])
    crossings_df = spark.read.parquet(str(tmp_path / "lake/data/crossings"))
    assert collect_rows(crossings_df.select("device_id", "event_time", "crossing")) == [
        ("car", time_at(), "enter")
    ]


def test_relay_health_and_upkeep_commands(spark, tables, tmp_path, database):
    topic_args = ["--messages", str(tmp_path / "log")]
    lake_args = ["--lake", str(tmp_path / "lake")]
    append_to_tables(tmp_path, gps_data=[make_record("car", time_at(10))])
    cli.main(["relay", "--tables", tables, *topic_args, *lake_args, "--once"])
    cli.main(["health", *topic_args, *lake_args, "--once"])
    health_df = spark.read.parquet(str(tmp_path / "lake/data/topic_health"))
    assert collect_rows(
        health_df.filter("alert = 'silent'").select("window_start", "topic")
    ) == [(time_at(), "traffic_data")]

    cli.main(["ingest", *topic_args, *lake_args, "--once", "--field", "battery=int"])
    cli.main(["upkeep", *lake_args, "--database", database])
    assert collect_rows(
        spark.table(f"{database}.enriched_loads").select("timestamp", "repaired")
    ) == [(time_at(), False)]


def test_builtin_jobs_are_listed_and_run_by_name(tables, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    assert (
        "Find where and for how long vehicles stood still." in capsys.readouterr().out
    )
    cli.main(["run", "destination_arrivals", "--tables", tables])
    assert "|car " in capsys.readouterr().out
    cli.main(
        [
            "run",
            "learn_speed_model",
            "--tables",
            tables,
            "--set",
            f"split={time_at(1).isoformat()}",
        ]
    )
    assert capsys.readouterr().out.count("|40.0 ") == 2
