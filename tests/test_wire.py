"""Decoding and publishing messages. The broken messages here are made up for the tests."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from kerbflow.operators.dedupe import deduplicate_by_event_id, keep_latest
from kerbflow.operators.wire import (
    decode_json,
    route_topics,
    decode_stored_records,
    decode_typed_stream,
)
from kerbflow.plans.ingest import publish_vehicle_topic, stream_publish_topics
from kerbflow.plans.replay import TABLE_CUT_OFF
from kerbflow.schemas import GPS, MESSAGE_SCHEMA, STREAMS, VEHICLE
from kerbflow.sources.tables import Tables
from kerbflow.sources.topics import (
    MAX_PARTITIONS,
    KafkaBroker,
    MessageFolder,
    from_kafka_records,
    publish_topic,
    to_kafka_records,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.records import time_at, make_df, make_message, make_record, write_tables

SCHEMA = "id string, n int, x double, time timestamp"
NULL_ROW = (None, None, None, None)


def decode_values(spark, values):
    messages_df = make_df(
        spark, MESSAGE_SCHEMA, [make_message("t", value) for value in values]
    )
    return [
        row[1:]
        for row in sorted(collect_rows(decode_json(messages_df, SCHEMA, keep=["seq"])))
    ]


def test_malformed_or_non_object_json_decodes_to_nulls(spark):
    invalid_payloads = [
        *(None, b"", b"oops", b"null", b"3", b'"text"', b'[{"id": "a"}]'),
        *(
            b'{"id": "a"',
            b'{"id": "a", "n": ',
            b'{"id": "a",}',
            b"{'id': 'a'}",
            b'{"id": "a", "x": NaN}',
        ),
        *(
            b'{"id": "a"} tail',
            b'{"id": "a"}{"id": "b"}',
            b'{"id": "a"},{"id": "b"}',
            b'{"id": "a"}]',
        ),
        *(b'{"id": "a"},null', b'{"id": "a"},null]', b'{"id": "\xff"}'),
    ]
    assert decode_values(spark, invalid_payloads) == [NULL_ROW] * len(invalid_payloads)


def test_invalid_field_does_not_affect_other_fields(spark):
    cases = {
        b' {"id": "a", "n": 1, "x": 2}\n': ("a", 1, 2.0, None),
        b'{"id": "a", "n": "1", "x": "2.5"}': ("a", None, None, None),
        b'{"n": 1.5, "x": "NaN", "id": 7}': ("7", None, None, None),
        b'{"n": 3000000000, "x": {"deep": [1]}, "id": true}': (
            "true",
            None,
            None,
            None,
        ),
        b'{"id": [1,2], "time": "soon"}': ("[1,2]", None, None, None),
        b'{"ID": "a", "unknown": 1}': NULL_ROW,
        b'{"id": 1.50, "x": 1.50}': ("1.50", None, 1.5, None),
        b'{"id" : 1e3}': ("1e3", None, None, None),
        b'{"id": "1.5", "deep": {"id": 2.50}}': ("1.5", None, None, None),
    }
    assert decode_values(spark, cases) == list(cases.values())


def test_timestamps_parse_from_iso_or_epoch_seconds_and_default_to_utc(spark):
    cases = {
        "2025-05-05T10:00:00.123456": datetime(2025, 5, 5, 10, 0, 0, 123456),
        "2025-05-05T10:00:00.5Z": datetime(2025, 5, 5, 10, 0, 0, 500000),
        "2025-05-05T10:00:00+01:00": datetime(2025, 5, 5, 9),
        "2025-05-05T10:00-0130": datetime(2025, 5, 5, 11, 30),
        "2025-05-05 10:00:00": datetime(2025, 5, 5, 10),
        1746439200: datetime(2025, 5, 5, 10),
        "1746439200": None,
        1746439200.5: None,
        "10:00:00": None,
        "2025-02-30T10:00:00": None,
        "2025-05-05": datetime(2025, 5, 5),
        -1: datetime(1969, 12, 31, 23, 59, 59),
        "2025-05-0510:00:00": None,
        "2025-05-05T10:00:00ZZ": None,
        1746439200000000: None,
    }
    assert [
        row[3] for row in decode_values(spark, [{"time": value} for value in cases])
    ] == list(cases.values())


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.dataset)
def test_published_records_round_trip(spark, awkward_tables, tmp_path, stream):
    records_df = Tables(spark, awkward_tables).read(stream.dataset)
    sink = MessageFolder(str(tmp_path))
    publish_topic(records_df, sink, stream)

    # JSON cannot represent NaN or infinity, so those values decode to null.
    double_cols = [name for name, dtype in records_df.dtypes if dtype == "double"]
    finite_df = records_df.withColumns(
        {name: when(F.abs(name) < float("inf"), col(name)) for name in double_cols}
    )
    assert_same_rows(
        decode_json(sink.read(spark), stream.wire_schema),
        finite_df.select(*stream.table_types),
    )


def test_published_vehicle_messages_are_plain_json_with_every_field(
    spark, small_tables
):
    fields_by_seq = {
        seq: fields
        for seq, *fields, _ in collect_rows(Tables(spark, small_tables).vehicle)
    }
    messages = collect_rows(publish_vehicle_topic(spark, small_tables, topic="fleet"))
    assert len(messages) == len(fields_by_seq)
    for seq, topic, key, payload in messages:
        expected = dict(zip(VEHICLE.wire_types, fields_by_seq[seq]))
        expected["timestamp"] = expected["timestamp"] and expected[
            "timestamp"
        ].isoformat(timespec="microseconds")
        assert (topic, key, json.loads(payload)) == ("fleet", expected["id"], expected)


def test_topic_names_can_be_overridden_individually(spark):
    tables = {
        stream.dataset: make_df(spark, stream, [make_record("a", time_at())])
        for stream in (VEHICLE, GPS)
    }
    assert_same_rows(
        route_topics(tables, {"vehicle_data": "fleet"}).select("topic"),
        [("fleet",), ("gsp_data",)],
    )


def test_typed_stream_replaces_location_with_trailing_coordinate_columns(spark):
    messages_df = make_df(spark, MESSAGE_SCHEMA, [])
    for stream in STREAMS:
        fields = [name for name in stream.wire_types if name != "location"]
        assert decode_typed_stream(messages_df, stream).columns == fields + [
            "latitude",
            "longitude",
        ] * (stream is not GPS)


def test_kafka_starting_offsets_default_to_earliest_and_can_be_overridden():
    assert KafkaBroker("host:9092").subscription(["a", "b"]) == {
        "kafka.bootstrap.servers": "host:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
    }
    assert (
        KafkaBroker("host:9092", {"startingOffsets": "latest"}).subscription()[
            "startingOffsets"
        ]
        == "latest"
    )


def test_kafka_records_convert_to_and_from_messages(spark):
    connector_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = from_kafka_records(
        make_df(spark, connector_schema, [(b"k", b"{}", "t", 0, 41, time_at())])
    )
    assert messages_df.dtypes == make_df(spark, MESSAGE_SCHEMA, []).dtypes
    assert collect_rows(messages_df) == [
        (41 * MAX_PARTITIONS, "t", b"k", b"{}", time_at())
    ]
    assert to_kafka_records(messages_df).first().asDict() == {
        "topic": "t",
        "key": b"k",
        "value": b"{}",
    }


def test_same_offset_in_different_partitions_gets_distinct_seq(spark):
    connector_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    partition_offsets = [(0, 8), (0, 7), (1, 7), (2, 7)]
    rows = [
        (None, b'{"speed": %d}' % offset, "t", partition, offset, time_at())
        for partition, offset in partition_offsets
    ]
    records_df = decode_stored_records(
        from_kafka_records(make_df(spark, connector_schema, rows)), VEHICLE
    )
    assert (
        records_df.select("seq").distinct().count()
        == deduplicate_by_event_id(records_df, "speed").count()
        == 4
    )
    assert keep_latest(records_df).first().speed == 8


def test_java_float_literals_are_rejected_as_coordinates(spark):
    locations = ["(52.5d, 1f)", "(0x1p3, 1e1D)", "(1e1, -Infinity)"]
    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        [make_message("t", {"location": location}) for location in locations],
    )
    expected = [(None, None), (None, None), (10.0, float("-inf"))]
    assert (
        collect_rows(
            decode_typed_stream(messages_df, VEHICLE).select("latitude", "longitude")
        )
        == expected
    )


def test_restarted_streaming_publisher_matches_batch_output(spark, awkward_tables):
    expected_df = route_topics(Tables(spark, awkward_tables).by_dataset()).withColumn(
        "run_no", 1 + (col("received_at") >= TABLE_CUT_OFF).cast("int")
    )
    columns = (
        "topic",
        "seq",
        "run_no",
        "CAST(msg_key AS string)",
        "CAST(msg_value AS string)",
    )
    assert_same_rows(
        stream_publish_topics(spark, awkward_tables).selectExpr(*columns),
        expected_df.selectExpr(*columns),
    )


@pytest.mark.parametrize(
    "runs", [(), (1,), (2,), (1, 2)], ids=["neither", "first", "second", "both"]
)
def test_duplicate_and_null_records_keep_run_number_even_with_empty_runs(
    spark, tmp_path, runs
):
    # Synthetic records: one duplicated, and one whose payload fields are all null.
    arrival_times = {1: time_at(-1), 2: time_at(0)}
    rows = []
    expected = []
    for run_no in runs:
        duplicate_row = make_record("a", arrival_times[run_no])
        null_row = make_record(None, None, id=None, received_at=arrival_times[run_no])
        for row in (duplicate_row, duplicate_row, null_row):
            rows.append(row)
            expected.append(
                (
                    "gsp_data",
                    row["seq"],
                    run_no,
                    row["id"],
                    row["device_id"],
                    row["event_time"],
                )
            )
    published_df = stream_publish_topics(
        spark, write_tables(tmp_path, gps_data=rows), time_at(0).replace(tzinfo=UTC)
    )
    assert_same_rows(published_df.drop("msg_value"), expected)


def test_run_number_is_not_exposed_to_consumers(spark, tmp_path):
    path = str(tmp_path / "log")
    messages_df = make_df(spark, MESSAGE_SCHEMA, [make_message("t", {"speed": 1.0})])
    MessageFolder(path, run_no=7).publish(messages_df)
    assert_same_rows(MessageFolder(path, run_no=8).read(spark).select("run_no"), [(7,)])
    assert_same_rows(MessageFolder(path).read(spark), messages_df)
    assert MessageFolder(path).subscribe(spark).columns == messages_df.columns
