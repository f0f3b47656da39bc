"""Edge-case rows for every table. All data is synthetic, including the malformed payloads."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

HOUR, DAY = 3600, 86400
FACTS_FROM = 1722470400
TOPIC_FROM = 1722816000
PAGES_FROM = 1722988800

DUST = "alphasense.opc_n2.pm2_5"
CHEAP_DUST = "dustbox.lx5.pm2_5"
HEAT = "weatherkit.th40.temperature"
DAMP = "weatherkit.th40.humidity"
NOISE = "soundkit.mic7.level"
TRAFFIC = "streetcam.counter.vehicles"
GAS = "chemsense.no2.concentration"

# A few values per sensor, at and around each threshold, so that ties and boundary cases are common.
SENSOR_VALUES = {
    DUST: (0.0, 24.99, 25.0, 30.0, 35.0, 35.01, 36.0, 60.0, 800.0, 800.01),
    CHEAP_DUST: (10.0, 35.0, 50.0, 70.0),
    HEAT: (-45.0, 18.0, 20.0, 21.0, 22.0, 30.0),
    DAMP: (0.0, 50.0, 100.0, 100.5),
    NOISE: (20.0, 64.99, 65.0, 66.0, 130.0),
    TRAFFIC: (0.0, 0.0, 0.0, 7.0),
    GAS: (2.675, 0.125, -0.125, 1.005),
}
# Two clusters of grid cells, one around (0, 0) and one spanning a tile corner, plus some outliers.
LOCATIONS = [(y / 100, x / 100) for y in (-1, 0, 1) for x in (-1, 0)] + [
    (10.23, 0.63),
    (10.24, 0.64),
    (10.24, 0.63),
]
EDGE_CASE_LOCATIONS = [
    (90.0, 180.0),
    (90.01, 0.0),
    (0.0, -180.5),
    (math.nan, 0.0),
    (0.01, math.inf),
    (None, 0.01),
    (None, None),
]
NODE_NAMES = [f"T{number:02d}" for number in range(len(LOCATIONS))] + [
    "t00",
    "T00 ",
    "Ø1",
    "",
]
EDGE_CASE_TEXTS = [
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "line\nbreak",
    "cr\r\nlf",
    "#hash",
    "NA",
    "😀",
    "",
    None,
]
NUMERIC_STRINGS = [
    *"1.25e1 +3 -.5 7. 12,5 NaN Infinity 1e999 1e39 0x10 2d NA".split(),
    " 4",
    "",
    None,
]

PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"{}",
    b"17",
    b'"text"',
    b'[{"ts": 1722816000, "node_id": "T00", "sensor_path": "chemsense.a", "value_hrf": 1}]',
    b'{"ts": 1722816000, "node_id": "T00", "sensor_path": "chemsense.a", "value_hrf": 1',
    b'{"ts": 1722816000, "node_id": "T00", "sensor_path": "chemsense.a", "value_hrf": 1} and more',
    b'{"ts": 1722816000, "sensor_path": "chemsense.a"}{"ts": 1722816001}',
    b'{"ts": 1722816000, "sensor_path": "chemsense.a"}, {"ts": 1722816001}',
    b'{"ts": 1722816000, "sensor_path": "chemsense.a", "value_hrf": NaN}',
    b"{'ts': 1722816000, 'sensor_path': 'chemsense.a'}",
    b'{"ts": 1722816000, "node_id": "T\xff", "sensor_path": "chemsense.a", "value_hrf": 1}',
    b'{"ts": 01722816000, "node_id": "T00", "sensor_path": "chemsense.a", "value_hrf": 1}',
    b'{"TS": 1722816000, "node_id": "T00", "sensor_path": "chemsense.a", "value_hrf": 1}',
    b'{"ts": 1722816000.0, "node_id": "T00", "sensor_path": "chemsense.a", "value_hrf": 1}',
    b'{"ts": 9223372036854775808, "node_id": "T00", "sensor_path": "chemsense.a", "value_hrf": 1}',
    b'{"ts": true, "node_id": "T00", "sensor_path": "chemsense.a", "value_hrf": true}',
    b'{"ts": -1, "node_id": "T00", "sensor_path": "alphasense.opc_n2.pm2_5", "value_hrf": 40}',
    b'{"ts": 4102444800, "node_id": "T01", "sensor_path": "alphasense.opc\\nn2.pm1", "value_hrf": 1e-3}',
    b'{"ts":1722816000,"node_id":"a, b: c}","sensor_path":"chemsense.\xc3\xa9","value_hrf":"-2.5"}',
    b'{"ts": "1722816000", "node_id": "T\\u00300", "sensor_path": "chemsense.\\"q\\"", "value_hrf": {"v": 1}}',
    b'\n{"extra": {"ts": 5, "sensor_path": "x"}, "sensor_path": "chemsense.a", "ts": 1722816000}\n',
]
PAGE_TIMES = [
    "2024-08-07T02:00:00",
    "2024-08-07T02:00:00.000001",
    "2024-08-07T07:30:00+05:30",
    "2024-08-07T23:30:00.5-00:30",
    "2024-08-07T23:59:59Z",
    "1969-12-31T23:59:59.5",
    "2024-02-30T00:00:00",
    "2024-08-07 12:00:00",
    "2024-08-07T12:00",
    " 2024-08-07T12:00:00",
    "2024-08-07",
    None,
]


def copy_with_edge_cases(source: Path, target: Path) -> str:
    """Copy a dataset, append the edge-case rows and return the target directory."""
    rng = random.Random(7)
    for name, build_rows in _BUILDERS.items():
        table = pq.read_table(source / f"{name}.parquet")
        rows = [dict(zip(table.column_names, row)) for row in build_rows(rng)]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            target / f"{name}.parquet",
        )
    return str(target)


def _generate_timestamps(
    rng: random.Random, start: int, count: int, steps: tuple[int, ...]
):
    for _ in range(count):
        start += rng.choice(steps)
        yield start


def _get_node_location(name: str) -> tuple[float, float]:
    return LOCATIONS[NODE_NAMES.index(name) % len(LOCATIONS)]


def _to_datetime(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, UTC)


def _format_digest_time(seconds: int) -> str:
    return f"{_to_datetime(seconds):%Y/%m/%d %H:%M:%S}"


def _build_observations(rng):
    for name in NODE_NAMES:
        for path, values in SENSOR_VALUES.items():
            value = values[0]
            repeat_probability = rng.choice((0.2, 0.9))
            for ts in _generate_timestamps(
                rng,
                FACTS_FROM,
                90,
                (0, 1, 1799, 1800, HOUR, HOUR, HOUR, HOUR, 2 * HOUR, 7 * HOUR),
            ):
                value = (
                    value if rng.random() < repeat_probability else rng.choice(values)
                )
                reading = rng.choices(
                    (value, None, math.nan, math.inf, -999.0), (40, 1, 1, 1, 1)
                )[0]
                locations = (
                    _get_node_location(name),
                    rng.choice(LOCATIONS),
                    rng.choice(EDGE_CASE_LOCATIONS),
                )
                location = rng.choices(locations, (8, 2, 1))[0]
                area = rng.choice(("Odd End", "odd end", "Odd End ", None))
                vsn = rng.choices((name, None), (20, 1))[0]
                unit = rng.choice(("u", None))
                yield ts, vsn, path, reading, unit, *location, area
    for ts in (
        -1800001,
        -DAY,
        -1,
        0,
        1799999,
        1800000,
        1722578399,
        1722578400,
        1722707999,
        1722708000,
        2**32,
    ):
        for path in SENSOR_VALUES:
            yield from [
                (ts, name, path, 40.0, None, 0.0, 0.0, "Odd End")
                for name in ("T00", "T00", None, None)
            ]
    for hour in range(60):
        for name, low_cost_pm25, humidity in (
            ("flat", 0.1, hour),
            ("lockstep", hour, hour / 2),
        ):
            for path, value in (
                (DUST, hour % 7),
                (CHEAP_DUST, low_cost_pm25),
                (DAMP, humidity),
                (HEAT, low_cost_pm25),
            ):
                yield from [
                    (
                        FACTS_FROM + hour * HOUR,
                        name,
                        path,
                        float(value),
                        None,
                        5.0,
                        5.0,
                        name,
                    )
                ] * (1 + hour % 3)


def _build_messages(rng):
    payloads = [(TOPIC_FROM, payload) for payload in PAYLOADS]
    for text in NUMERIC_STRINGS:
        reading = {
            "ts": TOPIC_FROM,
            "node_id": "T02",
            "sensor_path": GAS,
            "value_hrf": text,
        }
        payloads.append((TOPIC_FROM, json.dumps(reading).encode()))
    for name in NODE_NAMES:
        for path in (DUST, DAMP, GAS):
            for ts in _generate_timestamps(
                rng,
                TOPIC_FROM + 12 * HOUR,
                70,
                (0, 0, 1, 899, 900, 1800, 1800, 2 * HOUR, 4 * HOUR),
            ):
                reading = {
                    "ts": ts,
                    "node_id": name,
                    "sensor_path": path,
                    "value_hrf": rng.choice(SENSOR_VALUES[path]),
                }
                delay = rng.choice((-301, -300.5, -300, 0, 3600.5, 3601, DAY))
                payloads.append((ts + delay, json.dumps(reading).encode()))
    for day, value in enumerate((40, 30, 30, 50, 30, 10, 30, 36)):
        reading = {
            "ts": TOPIC_FROM + (day - 5) * DAY,
            "node_id": "slow",
            "sensor_path": DUST,
            "value_hrf": value,
        }
        payloads.append((TOPIC_FROM + 3 * DAY, json.dumps(reading).encode()))
    return [
        (10**9 + index, index % 8, _to_datetime(received_ts), payload)
        for index, (received_ts, payload) in enumerate(payloads)
    ]


def _build_pages(rng):
    def make_record():
        return tuple(
            map(
                rng.choice,
                (
                    PAGE_TIMES,
                    [*NODE_NAMES, None],
                    [GAS, *EDGE_CASE_TEXTS],
                    NUMERIC_STRINGS,
                ),
            )
        )

    pages = [None, [], [None]] + [[make_record() for _ in range(40)] for _ in range(9)]
    for index, data in enumerate(pages):
        yield -500 * index - 1, _to_datetime(
            PAGES_FROM + rng.choice((0, 0.5, 12 * HOUR))
        ), data


def _build_nodes(rng):
    for index, name in enumerate([*NODE_NAMES, "T01", "T01", None]):
        location = LOCATIONS[index % len(LOCATIONS)]
        lat, lon = (
            Decimal(f"{degrees:.2f}") + rng.choice((0, 0, Decimal("-0.005")))
            for degrees in location
        )
        description = rng.choice(
            ("[CAP]", "x] [ap] [C]", "[[P]", "[C", "A [\nA]", "long " * 9000, None)
        )
        yield f"odd{index:02d}", name, None if index == 3 else lat, lon, rng.choice(
            EDGE_CASE_TEXTS
        ), description


def _build_sensors(_):
    return [
        ("chemsense.a", None, "pm2_5", " odd unit ", None, None),
        ("listed.be.fore", None, None, None, None, None),
    ]


def _build_digest_readings(rng):
    invalid_times = [
        "2024/02/30 00:00:00",
        "2024/7/22 00:00:00",
        "2024/07/22 00:00:00 ",
        "2024/07/22 25:00:00",
        "",
        None,
    ]
    boundary_times = [
        "2024/05/10 00:00:00",
        "2024/05/09 23:59:59",
        "2024/07/22 22:00:00",
        "2024/03/10 02:30:00",
    ]
    for _ in range(1500):
        valid_time = _format_digest_time(
            FACTS_FROM + rng.randrange(30) * HOUR - rng.choice((0, 0, 1))
        )
        timestamp = rng.choices(
            (valid_time, rng.choice(invalid_times + boundary_times)), (6, 1)
        )[0]
        edge_case_path = "chemsense", "x", rng.choice(EDGE_CASE_TEXTS)
        path = rng.choice(
            (
                GAS.split("."),
                DAMP.split("."),
                ("chemsense", "board", "id"),
                edge_case_path,
            )
        )
        values = rng.choices(
            (
                *NUMERIC_STRINGS,
                *EDGE_CASE_TEXTS,
                "5",
                "95",
                "50.007",
                "50.008",
                "2.675",
                "0181407E8",
            ),
            k=2,
        )
        yield timestamp, rng.choice(
            ("odd00", "odd01", "odd13", "odd15", "new1", "nobody", "", None)
        ), *path, *values


def _build_digest_nodes(rng):
    def make_timestamp():
        valid_time = _format_digest_time(FACTS_FROM + rng.randrange(30) * HOUR)
        return rng.choices((valid_time, "soon", "", None), (12, 1, 1, 1))[0]

    for index in range(70):
        lat, lon = (
            rng.choice(
                (*NUMERIC_STRINGS, "1.0000005", "-1.0000005", "999.9999995", "1000")
            )
            for _ in "ab"
        )
        node_id = rng.choice(("odd00", "odd01", "new1", "NEW1", "", None))
        project = rng.choice(("chicago", "chicago", "Chicago", None))
        vsn = rng.choice(["004", None, *NODE_NAMES])
        address, description = rng.choices(EDGE_CASE_TEXTS, k=2)
        yield 10**6 - 3 * index, node_id, project, vsn, address, lat, lon, description, make_timestamp(), make_timestamp()


def _build_digest_sensors(_):
    return [
        (' "q", ', "fresh", "a", "b", " µ ", "-1.0000005", "1e12", "line\nbreak"),
        (None, "listed", "be", "fore", "", "NA", None, None),
        (None, "two.dots", "a", "b", "b", None, None, None),
        (None, "two", "dots.a", "b", "a", None, None, None),
        (None, None, "no", "subsystem", None, None, None, None),
        (None, None, None, None, None, None, None, None),
        (None, "chemsense", "no2", "concentration", "PPB", "2.675", "5e1", None),
    ]


def _build_digest_provenance(_):
    start = _format_digest_time(FACTS_FROM + 2 * HOUR)
    end = _format_digest_time(FACTS_FROM + 20 * HOUR)
    return [
        ("1.5", "chicago", start, "never", end, " url "),
        ("1.5", "chicago", start, "never", end, " url "),
        ("99999999999", "backwards", end, start, None, ""),
        (None, None, None, None, None, None),
    ]


def _build_traces(rng):
    for resident in (-1, -2, -3):
        for start in (FACTS_FROM + 20 * HOUR, TOPIC_FROM + 20 * HOUR, -HOUR):
            for ts in _generate_timestamps(
                rng, start, 80, (0, 1, 59, 300, 600, 600, 601, 1800)
            ):
                location = rng.choices(
                    (rng.choice(LOCATIONS), (91, 0), (None, 1)), (20, 1, 1)
                )[0]
                jitter = rng.choice((0, 0, Decimal("0.005"), Decimal("-0.004999")))
                lat, lon = (
                    None if degrees is None else Decimal(f"{degrees:.2f}") + jitter
                    for degrees in location
                )
                yield resident, rng.choices((ts, None), (30, 1))[0], lat, lon


def _build_plans(rng):
    for index, start in enumerate(
        _generate_timestamps(rng, TOPIC_FROM + 20 * HOUR, 60, (0, 1, 600, 1800))
    ):
        end = rng.choice((start + HOUR, start + HOUR, start - 1, None))
        location = rng.choice((*LOCATIONS, (91, 0), (None, 1)))
        lat, lon = (
            None if degrees is None else Decimal(f"{degrees:.2f}")
            for degrees in location
        )
        yield -index - 1, rng.choice((-1, -2)), rng.choices((start, None), (20, 1))[
            0
        ], end, lat, lon


def _build_history(rng):
    for name in NODE_NAMES:
        slope = rng.choice((0, 0, 0.1, -0.1))
        for day in range(-10, 32):
            for hour, path in ((0, DUST), (0, DUST), (23, DUST), (0, "listed.be.fore")):
                value = rng.choices(
                    (rng.choice((20.0, 20.1, 20.3)) + day * slope, None, -999.0),
                    (20, 1, 1),
                )[0]
                locations = (
                    _get_node_location(name),
                    rng.choice(LOCATIONS),
                    rng.choice(EDGE_CASE_LOCATIONS),
                )
                location = rng.choices(locations, (12, 2, 1))[0]
                area = rng.choice(("Odd End", "odd end", None))
                yield day * DAY + hour * HOUR, rng.choices((name, None), (20, 1))[
                    0
                ], path, value, None, *location, area


_BUILDERS = {
    "observations": _build_observations,
    "obs_messages": _build_messages,
    "api_pages": _build_pages,
    "nodes": _build_nodes,
    "sensors": _build_sensors,
    "digest_readings": _build_digest_readings,
    "digest_nodes": _build_digest_nodes,
    "digest_sensors": _build_digest_sensors,
    "digest_provenance": _build_digest_provenance,
    "location_traces": _build_traces,
    "trip_plans": _build_plans,
    "observation_history": _build_history,
}
