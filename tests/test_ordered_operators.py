"""Compare operators that sort within range buckets against a single window or a plain Python loop."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lead, lit, rank, sha2

from kerbwatch.functions.times import DAY, period_number
from kerbwatch.operators import intervals, ordering, series
from tests.builders import make_df, get_query_plan
from tests.comparison import assert_same_rows
from tests.costs import recorded_tasks

POINTS_SCHEMA = "key string, ts bigint, value int"


def random_points(seed: int) -> list[tuple]:
    """Generate sorted time series: single-point, sparse (under one point per day) and dense (many per day)."""
    rng = random.Random(seed)
    return [
        (key, ts, rng.choice((0, 0, 0, 0, 1)))
        for key, count in (("dense", 200), ("single", 1), ("sparse", 12), ("thin", 45))
        for ts in sorted(rng.sample(range(-8 * DAY, 8 * DAY, 1800), count))
    ]


@pytest.mark.parametrize("reach", [1, 3])
def test_lag_and_lead_cross_day_boundaries(spark, reach):
    def build_columns(window):
        return {
            f"at_{offset + reach}": lag("ts", offset).over(window)
            for offset in range(-reach, reach + 1)
        }

    points_df = make_df(spark, POINTS_SCHEMA, random_points(reach))
    expected_df = points_df.withColumns(
        build_columns(Window.partitionBy("key").orderBy("ts"))
    )
    assert_same_rows(
        series.with_window_columns(points_df, ["key"], reach, build_columns),
        expected_df,
    )


@pytest.mark.parametrize("keep", ["ahead = 1", "ahead IS NULL"])
def test_filtered_out_rows_still_contribute_to_windows(spark, keep):
    def build_columns(window):
        return {
            "ahead": lead("value", 2).over(window),
            "around": F.sum("value").over(window.rowsBetween(-2, 2)),
        }

    rows = [
        (None if key == "dense" else key, ts, value or None)
        for key, ts, value in random_points(2)
    ]
    points_df = make_df(spark, POINTS_SCHEMA, rows)
    expected_df = points_df.withColumns(
        build_columns(Window.partitionBy("key").orderBy("ts"))
    ).filter(keep)
    assert_same_rows(
        series.with_window_columns(points_df, ["key"], 2, build_columns, expr(keep)),
        expected_df,
    )


def test_recomputed_columns_are_not_shuffled(spark):
    points_df = make_df(
        spark, POINTS_SCHEMA, [("twice a day", n * DAY // 2, n) for n in range(1000)]
    )

    def measure_shuffle_bytes(transform):
        result_df = series.with_window_columns(
            points_df,
            ["key"],
            1,
            lambda window: {"next": transform(lead("ts").over(window))},
        )
        with recorded_tasks(spark) as tasks:
            assert len(result_df.collect()) == 1000
        return sum(task.sent for task in tasks)

    assert measure_shuffle_bytes(
        lambda ts: sha2(ts.cast("string"), 512)
    ) < 1.1 * measure_shuffle_bytes(lambda ts: ts)


def test_runs_continue_across_days(spark):
    points, expected = random_points(4), []
    for previous_row, (key, ts, value) in zip([(None,), *points], points):
        previous = previous_row[1:] if previous_row[0] == key else None
        run_start = expected[-1][-1] if previous and previous[1] == value else ts
        expected.append((key, ts, previous and previous[0], run_start))
    runs_df = series.label_runs(
        make_df(spark, POINTS_SCHEMA, points),
        ["key"],
        lambda a, b: a["value"] != b["value"],
    )
    assert_same_rows(runs_df.select("key", "ts", "previous.ts", "run_start"), expected)


@pytest.mark.parametrize("max_age", [0, 3600, 3 * DAY])
def test_asof_join_returns_latest_point_within_max_age(spark, max_age):
    points = random_points(5)
    probes = [row[:2] for row in random_points(6)]
    expected = [
        (
            key,
            ts,
            max(
                (
                    point_ts
                    for point_key, point_ts, _ in points
                    if point_key == key and 0 <= ts - point_ts <= max_age
                ),
                default=None,
            ),
        )
        for key, ts in probes
    ]
    probes_df = make_df(spark, "key string, ts bigint", probes)
    result_df = series.asof_join(
        probes_df, make_df(spark, POINTS_SCHEMA, points), ["key"], max_age
    )
    assert_same_rows(result_df.select("key", "ts", "latest.ts"), expected)


def test_running_sums_and_maxima(spark):
    points_df = make_df(spark, POINTS_SCHEMA, random_points(7))
    preceding_window = Window.orderBy("ts", "key").rowsBetween(
        Window.unboundedPreceding, -1
    )
    buckets = [period_number("ts", 4 * DAY), period_number("ts", DAY)]
    order_by = ["ts", "key"]
    value = F.hash("ts", "key")
    expected_sums_df = points_df.withColumn(
        "before", coalesce(F.sum(value).over(preceding_window), lit(0))
    )
    assert_same_rows(
        ordering.sum_before(points_df, value, order_by, buckets), expected_sums_df
    )
    expected_maxima_df = points_df.withColumn(
        "before", F.max(value).over(preceding_window)
    )
    assert_same_rows(
        ordering.max_before(points_df, value, order_by, buckets), expected_maxima_df
    )


def test_count_below_is_equal_for_tied_values(spark):
    points_df = make_df(spark, POINTS_SCHEMA, random_points(8))
    value = (col("ts") % 13) / 4
    expected_df = points_df.withColumn(
        "below", rank().over(Window.partitionBy("key").orderBy(value)) - 1
    )
    assert_same_rows(
        ordering.count_below(points_df, ["key"], value, range_width=1.0), expected_df
    )


def test_range_join_without_key_avoids_nested_loop(spark, capsys):
    periods_df = make_df(
        spark,
        "start_ts bigint, end_ts bigint",
        [(None, -5), (0, 3), (2, 4), (9, 7), (2**31, None)],
    )
    probes_df = make_df(
        spark,
        "ts bigint",
        [(ts,) for ts in (None, -(2**35), -5, 0, 2, 4, 8, 2**31 - 1, 2**37)],
    )
    assert_same_rows(
        intervals.filter_within_periods(probes_df, periods_df),
        [(-(2**35),), (0,), (2,), (2**37,)],
    )
    assert "NestedLoop" not in get_query_plan(
        intervals.filter_within_periods(probes_df, periods_df), capsys
    )


def test_overlapping_periods_resolve_to_highest_priority(spark):
    rng, periods = random.Random(9), []
    for key, count in (("one", 1), ("few", 4), ("many", 90)):
        for start in rng.choices(range(300), k=count):
            end = rng.choices(
                (start + rng.randrange(-2, 12), start + 70, None), (20, 2, 1)
            )[0]
            periods.append(
                (key, len(periods), rng.choices((start, None), (20, 1))[0], end)
            )
    probes = [
        (key, ts) for key in ("one", "few", "many", "none") for ts in range(-1, 400)
    ]

    def get_max_priority(key, ts):
        started = [
            period
            for period in periods
            if period[0] == key and period[2] is not None and period[2] <= ts
        ]
        active = [period for period in started if period[3] is None or ts < period[3]]
        return max((period[1] for period in active), default=None)

    periods_df = make_df(
        spark, "key string, priority int, start_ts bigint, end_ts bigint", periods
    )
    probes_df = make_df(spark, "key string, ts bigint", probes)
    joined_df = intervals.period_join(
        probes_df, intervals.flatten_periods(periods_df, ["key"], "priority"), ["key"]
    )
    assert_same_rows(
        joined_df.select("key", "ts", "priority"),
        [(*probe, get_max_priority(*probe)) for probe in probes],
    )
    matched_df = intervals.period_join(
        probes_df, intervals.merge_periods(periods_df, ["key"]), ["key"], "inner"
    )
    assert_same_rows(
        matched_df.select("key", "ts"),
        [probe for probe in probes if get_max_priority(*probe) is not None],
    )
