"""Tests that sketches and downsampled series stay within their error bounds."""

import itertools
import random
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from kerbwatch.analytics import resampling
from kerbwatch.analytics.exposure import ExposedResidents
from kerbwatch.functions.times import DAY
from kerbwatch.ingest import audits, messages
from kerbwatch.plans import city, ingestion, network, residents
from kerbwatch.plans.shared_sql import MESSAGES, PINGS, STORED_READINGS
from tests.builders import make_df
from tests.comparison import assert_same_rows, fetch


def assert_finds_heavy_hitters(actual_rows, exact_counts: dict[tuple, int]) -> None:
    daily_totals = defaultdict(int)
    for (day, _), count in exact_counts.items():
        daily_totals[day] += count
    rows_by_key = {(row.received_day, row.node_id): row for row in actual_rows}
    assert len(rows_by_key) == len(actual_rows)
    assert rows_by_key.keys() >= {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * daily_totals[key[0]]
    }
    for key, row in rows_by_key.items():
        assert (
            row.day_messages == daily_totals[key[0]]
            and exact_counts[key] >= 0.005 * row.day_messages
        )
        assert abs(row.messages - exact_counts[key]) <= 0.005 * row.day_messages


def assert_downsampled(sampled, points) -> None:
    assert len(set(sampled)) == len(sampled) and set(sampled) <= set(points)
    sampled_by_series = {
        key: list(rows)
        for key, rows in itertools.groupby(sorted(sampled), lambda row: row[:2])
    }
    for key, rows in itertools.groupby(sorted(points), lambda row: row[:2]):
        (*_, times, values), (*_, sampled_times, sampled_values) = zip(*rows), zip(
            *sampled_by_series[key]
        )
        assert (sampled_times[0], sampled_times[-1]) == (times[0], times[-1])
        assert (
            np.abs(np.interp(times, sampled_times, sampled_values) - values).max()
            <= 1.000001
        )


def test_approx_percentiles_are_within_rank_error(spark, odd_dir):
    groups = defaultdict(list)
    readings_sql = f"WITH {STORED_READINGS} SELECT sensor_measure, community_area, value_hrf FROM usable"
    for measure, area, value in fetch(readings_sql, odd_dir):
        for scope in {area, None}:
            groups[measure, scope].append(value)
    actual_rows = city.approx_area_percentiles(spark, odd_dir).collect()
    assert_same_rows(
        [row[:3] for row in actual_rows],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for row in actual_rows:
        values = np.array(groups[row[:2]])
        assert row.p50 <= row.p95 <= row.p99
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:]):
            assert estimate in values
            assert (values <= estimate).mean() >= quantile - 0.005 and (
                values < estimate
            ).mean() <= quantile + 0.005


def test_heavy_hitters_are_within_error_bounds(spark, odd_dir):
    counts_sql = f"WITH {MESSAGES} SELECT received_day, node_id, count(*) FROM messages WHERE node_id NOT NULL GROUP BY ALL"
    exact_counts = {
        (day, node): count for day, node, count in fetch(counts_sql, odd_dir)
    }
    assert_finds_heavy_hitters(
        ingestion.approx_heavy_senders(spark, odd_dir).collect(), exact_counts
    )


def test_heavy_hitters_with_more_nodes_than_counters(spark):
    row_id = col("id")
    node = (
        when(row_id % 100 == 0, "just heavy")
        .when(row_id % 210 == 1, "just light")
        .otherwise(F.hex(row_id))
    )
    fields = {
        "ts": lit(1),
        "node_id": node,
        "sensor_path": lit("p"),
        "value_hrf": lit(1),
    }
    messages_df = messages.encode(spark.range(60_000).withColumns(fields))
    actual_rows = audits.find_heavy_hitters(
        messages_df.withColumn("received_at", timestamp_seconds(lit(0)))
    ).collect()
    assert [row.node_id for row in actual_rows] == ["just heavy"] and abs(
        actual_rows[0].messages - 600
    ) <= 300


def test_exposed_resident_counts_are_within_error_bounds(spark, odd_dir):
    exposed = fetch(
        f"""WITH {STORED_READINGS}, {PINGS}
        SELECT DISTINCT p.day_ts, resident_id FROM pings p JOIN placed USING (cell_y, cell_x, hour_ts)
        WHERE sensor_measure = 'pm2_5' AND value_hrf > 35""",
        odd_dir,
    )
    actual_rows = residents.approx_exposed_residents(spark, odd_dir).collect()
    assert sorted(row.day_ts for row in actual_rows) == sorted(
        {day for day, _ in exposed}
    )
    for row in actual_rows:
        for days, estimate in ((1, row.day_residents), (7, row.week_residents)):
            exact = len(
                {
                    resident
                    for day, resident in exposed
                    if 0 <= row.day_ts - day < days * DAY
                }
            )
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_recording_exposed_residents_is_idempotent(odd, warehouse):
    exposed, counts = ExposedResidents(warehouse), []
    for _ in range(2):
        exposed.record(odd.traces(), odd.observations(), odd.sensors())
        counts.append(exposed.counts().collect())
    assert_same_rows(*counts)


def test_downsampling_keeps_at_most_a_third_of_temperature_readings(spark, typical_dir):
    points = fetch(
        f"""WITH {STORED_READINGS} SELECT vsn, sensor_path, ts, max(value_hrf) FROM usable
        WHERE sensor_measure = 'temperature' AND vsn IS NOT NULL GROUP BY ALL""",
        typical_dir,
    )
    sampled = [
        tuple(row) for row in network.series_thinning(spark, typical_dir).collect()
    ]
    assert_downsampled(sampled, points)
    assert len(sampled) <= len(points) / 3 + 2 * len({row[:2] for row in points})


def test_downsampling_handles_edge_case_series(spark):
    rng = random.Random(1)
    points = [
        ("single", "t", 5, 1.0),
        ("pair", "t", -DAY, 1.0),
        ("pair", "t", 2**40, 9.0),
    ]
    points += [("weekly line", "t", week * 7 * DAY, week / 2) for week in range(40)]
    points += [("noise", "t", step * 2000, rng.uniform(0, 3)) for step in range(600)]
    series_df = make_df(
        spark, "vsn string, sensor_path string, ts bigint, value_hrf double", points
    )
    sampled = [
        tuple(row)
        for row in resampling.downsample(
            series_df, 1.0, points_per_stretch=100
        ).collect()
    ]
    assert_downsampled(sampled, points)
    assert sum(row[0] == "weekly line" for row in sampled) == 2


@pytest.mark.parametrize("seed", range(10))
def test_simplify_polyline_keeps_minimum_points_for_noisy_series(seed):
    times = np.arange(10)
    values = np.random.default_rng(seed).uniform(0, 3.5, 10)
    subsets = (
        [0, *inner, 9]
        for size in range(9)
        for inner in itertools.combinations(range(1, 9), size)
    )
    optimal = next(
        subset
        for subset in subsets
        if np.abs(np.interp(times, subset, values[subset]) - values).max() <= 1
    )
    assert len(resampling.simplify_polyline(times, values, 1.0)) == len(optimal)


def test_simplify_polyline_is_fast_on_long_flat_run_followed_by_noise():
    values = np.concatenate(
        [np.zeros(10_000), np.random.default_rng(0).uniform(0, 6, 10_000)]
    )
    start_time = time.process_time()
    indices = resampling.simplify_polyline(np.arange(20_000), values, 1.0)
    assert time.process_time() - start_time < 3
    assert (
        indices[1] >= 9_990
        and np.abs(
            np.interp(np.arange(20_000), indices, values[indices]) - values
        ).max()
        <= 1.000001
    )


def test_downsampling_in_segments_adds_few_extra_points(spark):
    times = np.arange(6000) * 900
    values = 8 * np.sin(times * 2 * np.pi / DAY) + np.random.default_rng(0).normal(
        0, 0.4, len(times)
    )
    points = [("n", "t", *point) for point in zip(times.tolist(), values.tolist())]
    series_df = make_df(
        spark, "vsn string, sensor_path string, ts bigint, value_hrf double", points
    )
    sampled = [
        tuple(row)
        for row in resampling.downsample(
            series_df, 1.0, points_per_stretch=500
        ).collect()
    ]
    assert_downsampled(sampled, points)
    assert len(sampled) <= min(
        len(resampling.simplify_polyline(times, values, 1.0)) + 3 * 12, len(points) / 3
    )
