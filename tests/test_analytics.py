"""Tests for analytics edge cases that are too rare to appear in generated data."""

import statistics

import pytest
from pyspark.sql.functions import col

from kerbwatch import schemas
from kerbwatch.analytics import air_index, conditions, health
from kerbwatch.functions.grid import MOORE_OFFSETS
from kerbwatch.functions.times import HOUR
from kerbwatch.ingest import paging
from tests import builders
from tests.builders import TEMPERATURE, make_df
from tests.comparison import assert_same_rows


def test_node_in_all_nine_cells_is_excluded_from_its_peer_median(spark):
    rows, expected = [], []
    for hour, (node_level, peer_count) in enumerate(
        (level, count) for level in (-9.0, 4.0, 900.0) for count in (2, 3, 20, 21)
    ):
        vsn = f"roamer {hour}"
        peers = [
            (float((peer // 3 * 2 + peer % 2) ** 2), *MOORE_OFFSETS[peer % 9])
            for peer in range(peer_count)
        ]
        rows += [
            (hour * HOUR, vsn, TEMPERATURE, node_level, "C", y / 100, x / 100)
            for y, x in MOORE_OFFSETS
        ]
        rows += [
            (hour * HOUR, str(n), TEMPERATURE, level, "C", y / 100, x / 100)
            for n, (level, y, x) in enumerate(peers)
        ]
        peer_groups = [
            [level for level, y, x in peers if (y - dy, x - dx) in MOORE_OFFSETS]
            for dy, dx in MOORE_OFFSETS
        ]
        medians = [statistics.median(group) for group in peer_groups if len(group) >= 2]
        expected.append((vsn, len(medians), statistics.mean(medians)))
    actual_df = health.compute_thermometer_bias(
        make_df(spark, schemas.OBSERVATIONS, rows), builders.sensors(spark)
    )
    assert_same_rows(
        actual_df.filter("vsn LIKE 'roamer%'").select("vsn", "samples", "peer_mean"),
        expected,
    )


def test_leq_does_not_overflow_on_extreme_noise_levels(spark):
    unbounded_sensors_df = make_df(spark, schemas.SENSORS, [("mic", "sound", "noise")])
    readings_df = make_df(
        spark, schemas.OBSERVATIONS, [(0, "004", "mic", 6553.5, "dB", 1.0, 1.0)] * 2
    )
    assert (
        conditions.compute_noise_levels(readings_df, unbounded_sensors_df).first().leq
        == 6553.5
    )


@pytest.mark.parametrize(
    ("measure", "hours", "expected"),
    [
        (
            "pm2_5",
            24,
            {
                -1.0: 0,
                9.09: 50,
                9.1: 51,
                35.4: 100,
                35.5: 101,
                35.9: 102,
                325.4: 500,
                900.0: 1645,
            },
        ),
        ("co", 8, {4.49: 50, None: None}),
        ("no2", 1, {53.9: 50, 54.0: 51, 230.0: 125, 1250.0: 301}),
        ("so2", 1, {35.0: 50, 76.0: 101, 304.0: 200, 900.0: 200}),
        ("so2", 24, {304.9: None, 305.0: 201, 1004.0: 500}),
        ("o3", 1, {124.9: None, 125.0: 101, 404.0: 300, 650.0: 546}),
        ("o3", 8, {78.0: 126, 200.0: 300, 650.0: 300}),
    ],
)
def test_aqi_sub_index_at_category_breakpoints(spark, measure, hours, expected):
    (scale,) = (
        scale for scale in air_index.AQI_SCALES if scale[:2] == (measure, hours)
    )
    levels_df = make_df(spark, "level double", [(level,) for level in expected])
    assert_same_rows(
        levels_df.select("level", air_index.compute_sub_index(scale, col("level"))),
        expected.items(),
    )


def test_aqi_is_highest_non_null_sub_index(spark):
    sensors_df = make_df(
        spark,
        schemas.SENSORS,
        [(name, None, name) for name in ("o3", "no2", "so2", "pm2_5")],
    )
    rows = [
        (0, "a", "o3", 650.0),
        (0, "a", "no2", 54.0),
        (0, "b", "no2", 54.0),
        (0, "b", "so2", 76.0),
    ]
    rows += [(0, "too few hours", "pm2_5", 500.0), (0, "too few hours", "o3", 100.0)]
    expected = [
        ("a", 0, 546, "o3", "hazardous"),
        ("b", 0, 101, "so2", "unhealthy for sensitive groups"),
    ]
    assert_same_rows(
        air_index.compute_hourly_aqi(
            make_df(spark, schemas.OBSERVATIONS, rows), sensors_df
        ),
        expected,
    )


def test_pagination_with_tied_timestamps_returns_each_reading_once(spark):
    records = [
        ("2024-08-07T00:00:01", "004", TEMPERATURE, "1"),
        None,
        ("2024-08-07T00:00:00", "004", TEMPERATURE, "1"),
    ] * 2
    pages_df = make_df(
        spark, schemas.API_PAGES, [(page_id, None, records) for page_id in (700, -1)]
    )
    fetched_pages, cursor = [], (0,)
    while (
        page := paging.get_next_page(pages_df, cursor, page_size=3)
        .select(*paging.TIME_ORDER)
        .collect()
    ):
        fetched_pages.append(page)
        cursor = tuple(page[-1])
    expected = [
        (*row, page_number)
        for page_number, page in enumerate(fetched_pages, start=1)
        for row in page
    ]
    assert [len(page) for page in fetched_pages] == [3, 3, 2]
    assert_same_rows(
        paging.repaginate(pages_df, page_size=3).select(*paging.TIME_ORDER, "out_page"),
        expected,
    )
