"""A small, synthetic set of tables in which nearly every row is an edge case.

Event gaps equal the jobs' thresholds or are a microsecond off, devices share timestamps and locations,
tracks cross midnight, the antimeridian and a pole, and clocks are reset to the epoch. Text and messages
are corrupted on purpose.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from kerbflow.schemas import STREAMS, WIRE_TO_TABLE_COLUMNS
from tests.records import make_message, make_record, make_route, write_tables

NAN, INFINITY = float("nan"), float("inf")
_EPOCH = datetime(1970, 1, 1)

_TOWN = (52.4862, -1.8904)
_DATE_LINE = (-16.8, 179.9995)
_POLE = (89.9992, 10.0)
_DEVICE_ORIGINS = {
    "a": _TOWN,
    "A": _TOWN,
    "a ": _TOWN,
    "": _TOWN,
    "é": _TOWN,
    "😀": _TOWN,
    None: _TOWN,
}
_DEVICE_ORIGINS |= {
    "east": _DATE_LINE,
    "west": _DATE_LINE,
    "polar-1": _POLE,
    "polar-2": _POLE,
}

_EVENT_GAP_SECONDS = [60] * 24 + [1, 20, 30, 120, 180, 300, 600, 900, 1800]
_DELAY_SECONDS = [0.25] * 8 + [-30, 0, 120, 120.000001, 600, 90_000]
_INVALID_LOCATIONS = [
    None,
    "",
    "no fix",
    "(52.5)",
    "(0.0, 0.0)",
    "(NaN, NaN)",
    "(91, 0)",
    "(x, 2)",
    "(52.5; -1.9)",
]
_EDGE_CASE_LOCATIONS = [
    "(-1.9, 52.5)",
    " (( 52.49 ,-1.9, 7))",
    "(0, 1e-7)",
    "(-0.0000004, 180)",
    "(52.6, -1.6)",
]
_FIELD_VALUES = {
    "speed": [0.0] * 9
    + [0.99, 1.0, 19.99, 20.0, 35.5, 45.5, 250.0, 250.01, -1.0, NAN, INFINITY, None],
    "direction": ["North", "north ", "", None],
    "make": ["Avrona"] * 12 + ["avrona", "", None],
    "model": ["K-410"] * 20 + [None],
    "model_year": [2024] * 20 + [-1, None],
    "fuel_type": ["Petrol"] * 8
    + [" petrol ", "PETROL", "Diesel", "  ", "\tPetrol", None],
    "vehicle_type": ["van", " VAN", "bus", "", None],
    "camera_id": ["c1", "c1", "c2", "c3", "C1", "", "ç", "c/4", None],
    "snapshot": [
        *(
            "data:image/png;base64," + text
            for text in ("QUJD", "QUI=", "QQ==", "Q===", "QUJ", "QUJD\n", "", "====")
        ),
        *(
            "data:image/jpeg;base64,QUJD",
            "data:image/PNG;base64,QUJD",
            "QUJD",
            "",
            None,
        ),
        "data:image/png;base64," + "QUJD" * 20_000,
        "data:image/png;base64," + "QUJD" * 19_999 + "QUJE",
    ],
    "temperature": [
        12.5,
        12.5,
        13.25,
        14.0,
        25.0,
        -60.0,
        60.0,
        85.0,
        -999.0,
        NAN,
        None,
    ],
    "weather_condition": ["Rain", "rain ", "Sunny", "Fog", "unknown", "", " ", None],
    "precipitation": [0.0, 2.5, 500.0, -1.0, None],
    "wind_speed": [5.0, 300.0, 999.9, None],
    "humidity": [0, 55, 100, 255, None],
    "air_quality_index": [0.0, 41.5, 500.0, 9999.0, NAN, None],
    "incident_id": [f"incident-{i}" for i in range(150)] + ["", None],
    "incident_type": [
        "None",
        "Accident",
        "Accident",
        "Fire",
        "Medical",
        "accident",
        None,
    ],
    "status": ["Active", "Active", "Resolved", "Resolved", "active", None],
    "description": ['said "stop"\nand left \\', "überholt 🚒", "x" * 5_000, "", None],
}
_MALFORMED_MESSAGES = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"7",
    b'[{"id": "x"}]',
    b'{"id": "x"',
    b'{"id": "x"} y',
    b"\xff{}",
]
_MISTYPED_FIELDS = [
    {"speed": "12.5", "year": 2024.5, "humidity": "50", "temperature": [1]},
    {
        "id": 17,
        "extra": {"nested": True},
        "DeviceID": "other",
        "tags": ["t"],
        "flag": False,
    },
    {"timestamp": "clock not set"},
    {"timestamp": 1746552600},
    {
        "timestamp": 0,
        "battery": 80,
        "roaming": True,
        "tags": [1, "a", None],
        "link": {"bars": 3},
        "firmware": "2.10",
    },
    {
        "timestamp": -1,
        "link": [{"bars": 1}],
        "tags": {"a": [1]},
        "roaming": "true",
        "battery": 1.5,
        "firmware": 7,
    },
    {"link": {"bars": "3", "other": {}}, "tags": [], "roaming": False, "battery": "80"},
    {"timestamp": "2025-05-06T18:30:00+01:00"},
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write the edge-case tables to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    ticks = [
        *_generate_ticks(rng, datetime(2025, 4, 30, 23, 20)),
        *_generate_ticks(rng, datetime(2025, 5, 4, 16, 50)),
    ]
    tables = {
        stream.dataset: _generate_records(rng, stream.table_types, ticks)
        for stream in STREAMS
    }
    for name in ("gps_data", "traffic_data"):
        tables[name] += rng.sample(tables[name], 20)
    messages = _generate_messages(
        rng,
        _generate_ticks(rng, datetime(2025, 5, 6, 16, 50)),
        resent=tables["vehicle_data"][:10],
    )
    return write_tables(
        output_dir, **tables, topic_messages=messages, routes=_generate_routes()
    )


def _generate_ticks(rng: random.Random, start: datetime) -> list[tuple]:
    timestamps = [start]
    for _ in range(45):
        timestamps.append(
            timestamps[-1] + timedelta(seconds=rng.choice(_EVENT_GAP_SECONDS))
        )
    ticks = []
    for device, (latitude, longitude) in _DEVICE_ORIGINS.items():
        ticks += [
            (device, _EPOCH - timedelta(seconds=offset), str(_TOWN))
            for offset in (0, 1)
        ]
        for step, time in enumerate(timestamps):
            step_degrees = 0.0003 if step % 3 else 0.004
            tick_lat = min(latitude + step_degrees * rng.randint(-2, 2), 90)
            tick_lon = longitude + (
                40 if latitude > 89 else step_degrees
            ) * rng.randint(-2, 2)
            # Jitter the longitude so that distances do not differ by floating-point error alone.
            tick_lon = (tick_lon + rng.randint(0, 99) * 1e-7 + 180) % 360 - 180
            edge_case_time = rng.choice(
                [None, datetime(2000, 1, 1), *[time + timedelta(microseconds=1)] * 4]
            )
            location = rng.choice(
                [*_INVALID_LOCATIONS, *_EDGE_CASE_LOCATIONS, *[str(_TOWN)] * 4]
            )
            ticks.append(
                (
                    device,
                    edge_case_time if rng.random() < 0.1 else time,
                    (
                        location
                        if rng.random() < 0.12
                        else f"({tick_lat:.7f}, {tick_lon:.7f})"
                    ),
                )
            )
    return ticks


def _generate_records(
    rng: random.Random, columns: dict[str, str], ticks: list[tuple]
) -> list[dict]:
    rows = []
    valid_times = [time for _, time, _ in ticks if time and time.year > 2000]
    for device, time, location in ticks:
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2])):
            values = {
                name: rng.choice(_FIELD_VALUES[name])
                for name in columns
                if name in _FIELD_VALUES
            }
            row = make_record(device, time, location=location, **values)
            row["id"] = rng.choice([row["id"]] * 20 + [None, "", "shared"])
            for _ in range(rng.choice([1] * 9 + [2])):
                sent_at = time if time and time.year > 2000 else rng.choice(valid_times)
                rows.append(
                    row
                    | {
                        "received_at": sent_at
                        + timedelta(seconds=rng.choice(_DELAY_SECONDS))
                    }
                )
    rows.sort(key=lambda row: row["received_at"])
    return [row | {"seq": 3 * i} for i, row in enumerate(rows)]


def _generate_messages(
    rng: random.Random, ticks: list[tuple], resent: list[dict]
) -> list[dict]:
    messages = []
    for stream in STREAMS:
        for row in _generate_records(rng, stream.table_types, ticks) + (
            resent if stream.dataset == "vehicle_data" else []
        ):
            payload = {
                name: row[WIRE_TO_TABLE_COLUMNS.get(name, name)]
                for name in stream.wire_types
            }
            payload = {
                name: field
                for name, field in payload.items()
                if field == field and field != INFINITY
            }
            corrupt_payloads = [
                payload | rng.choice(_MISTYPED_FIELDS),
                rng.choice(_MALFORMED_MESSAGES),
            ]
            topic = rng.choice([stream.topic] * 40 + ["gps_data", "Vehicle_Data"])
            messages.append(
                make_message(
                    topic,
                    rng.choice([payload] * 18 + corrupt_payloads),
                    row["received_at"],
                )
            )
    return messages


def _generate_routes() -> list[dict]:
    latitude, longitude = _TOWN
    return [
        make_route(2, *((latitude + 0.002 * step, longitude) for step in range(-3, 4))),
        make_route(
            1,
            None,
            (latitude, None),
            (95.0, 0.0),
            (NAN, NAN),
            _TOWN,
            _TOWN,
            (latitude, longitude + 0.0037),
        ),
        make_route(3, (-16.8, 179.999), (-16.8003, -179.998)),
        make_route(4, (89.9995, -170.0)),
        make_route(5, (0.0, 0.0)),
        make_route(6),
    ]
