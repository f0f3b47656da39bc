"""Boundary cases for each rule, with hand-computed expected results."""

from decimal import Decimal

import pytest

from kerbwatch import schemas
from kerbwatch.analytics import (
    air,
    conditions,
    exposure,
    health,
    heat,
    resampling,
    trends,
)
from kerbwatch.digest import metadata
from kerbwatch.functions.times import DAY, HOUR, epoch_seconds, parse_instant
from kerbwatch.ingest import paging
from kerbwatch.models import calibration
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.odd_rows import CHEAP_DUST, DAMP, DUST, HEAT, NOISE, TRAFFIC

WEEK, MONDAY = 7 * DAY, 4 * DAY
MEASURES = {
    DUST: "pm2_5",
    CHEAP_DUST: "pm2_5",
    DAMP: "humidity",
    HEAT: "temperature",
    NOISE: "noise",
    TRAFFIC: "vehicles",
}


@pytest.fixture
def sensors(spark):
    return make_df(
        spark,
        schemas.SENSORS,
        [(path, None, measure, None, 0, 1000) for path, measure in MEASURES.items()],
    )


def make_reading(ts, value, vsn="a", path=DUST, x=0, area="North"):
    """Build an observation row in grid cell (100, x)."""
    return (
        ts,
        vsn,
        path,
        value if value is None else float(value),
        None,
        1.0,
        x / 100,
        area,
    )


def facts(spark, *readings):
    return make_df(spark, schemas.OBSERVATIONS, readings)


def traces(spark, *pings):
    """Build a location traces DataFrame from (resident_id, ts, x) pings, each in grid cell (100, x)."""
    return make_df(
        spark,
        schemas.LOCATION_TRACES,
        [(resident_id, ts, 1, Decimal(x) / 100) for resident_id, ts, x in pings],
    )


def make_digest_df(spark, fields, *rows):
    return make_df(spark, schemas.build_string_schema(fields), rows)


def format_digest_time(second):
    return f"1970/01/01 00:00:{second:02d}"


def make_installations(spark, *rows):
    """Build an installations DataFrame from (node_id, vsn, start, end) rows, numbered in input order."""
    numbered_rows = [
        (line_no, row[0], "p", row[1], None, "1", "2", None, *row[2:])
        for line_no, row in enumerate(rows)
    ]
    return make_df(
        spark,
        f"line_no bigint, {schemas.build_string_schema(schemas.DIGEST_NODE_FIELDS)}",
        numbered_rows,
    )


def test_block_conditions_include_duplicates_and_values_at_sensor_limits(
    spark, sensors
):
    values = [
        (0, 0, "a"),
        (0, 0, "a"),
        (3599, 1000, None),
        (1, 1000.01, "b"),
        (1, None, "b"),
        (3600, 5, "b"),
    ]
    result_df = conditions.summarize_block_conditions(
        facts(spark, *(make_reading(*row) for row in values)), sensors
    )
    expected = [
        (100, 0, 0, "pm2_5", 3, 1, 1000 / 3, 0.0, 1000.0),
        (100, 0, 3600, "pm2_5", 1, 1, 5.0, 5.0, 5.0),
    ]
    assert_same_rows(result_df, expected)


def test_rollup_distinguishes_null_area_from_total(spark, sensors):
    result_df = conditions.rollup_by_area(
        facts(spark, make_reading(0, 10), make_reading(0, 20, area=None)), sensors
    )
    areas = [
        (level, area, mean)
        for level in ("area_day", "area")
        for area, mean in (("North", 10.0), (None, 20.0))
    ]
    totals = [("day", None, 15.0), ("city", None, 15.0)]
    assert_same_rows(
        result_df.select("level", "community_area", "mean_value"), areas + totals
    )


def test_exceedance_threshold_is_exclusive_and_ties_share_rank(spark, sensors):
    levels = {
        "A": (35, 36),
        "B": (35.01, 1, 99, 2),
        "C": (36, 1, 1),
        "D": (35, 35),
        None: (99,),
    }
    rows = [
        make_reading(0, value, area=area)
        for area, values in levels.items()
        for value in values
    ]
    result_df = conditions.rank_areas_by_exceedance(facts(spark, *rows), sensors)
    assert_same_rows(
        result_df.select("community_area", "exceeding", "area_rank"),
        [("A", 1, 1), ("B", 2, 1), ("C", 1, 3)],
    )


def test_episode_ends_at_threshold_or_missing_hour_and_reports_first_peak(
    spark, sensors
):
    levels = {0: 36, 1: 50, 2: 50, 3: 35, 4: 99, 6: 40, 7: 41}
    result_df = air.find_pollution_episodes(
        facts(
            spark, *(make_reading(hour * HOUR, level) for hour, level in levels.items())
        ),
        sensors,
    )
    assert_same_rows(
        result_df,
        [
            ("North", 0, 3 * HOUR, 3, 50.0, HOUR),
            ("North", 6 * HOUR, 8 * HOUR, 2, 41.0, 7 * HOUR),
        ],
    )


def test_rolling_mean_requires_18_of_last_24_hours(spark, sensors):
    result_df = air.compute_rolling_means(
        facts(
            spark, *(make_reading(hour * HOUR, hour) for hour in (*range(18), 24, 26))
        ),
        sensors,
    )
    last_hours_df = result_df.filter(f"hour_ts >= {16 * HOUR}").select(
        "hour_mean", "hours_present", "rolling_mean"
    )
    assert_same_rows(
        last_hours_df,
        [(16.0, 17, None), (17.0, 18, 8.5), (24.0, 18, 177 / 18), (26.0, 17, None)],
    )


def test_interpolation_weights_by_inverse_squared_distance_within_two_cells(
    spark, sensors
):
    result_df = air.interpolate_pm25(
        facts(spark, make_reading(0, 10), make_reading(0, 60, x=3)), sensors
    ).filter("cell_y = 100")
    expected = [(-2, 10.0), (-1, 10.0), (1, 20.0), (2, 50.0), (4, 60.0), (5, 60.0)]
    assert_same_rows(result_df.select("cell_x", "estimate"), expected)


def test_plume_moves_at_most_one_cell_per_hour(spark, sensors):
    rows = [
        make_reading(hour * HOUR, level, x=x)
        for hour, x, level in ((0, 0, 40), (1, 1, 70), (1, 2, 35), (2, 3, 50))
    ]
    expected = [(0, 100, 0, HOUR, 2, 2, 70.0), (2 * HOUR, 100, 3, 2 * HOUR, 1, 1, 50.0)]
    assert_same_rows(air.find_plumes(facts(spark, *rows), sensors), expected)


def test_ping_duration_is_capped_at_ten_minutes_and_can_span_midnight(spark, sensors):
    pings_df = traces(
        spark,
        (1, 0, 0),
        (1, 0, 5),
        (1, 600, 0),
        (1, 1201, 9),
        (1, DAY - 60, 0),
        (1, DAY + 30, 0),
    )
    result_df = exposure.compute_daily_exposure(
        pings_df,
        facts(spark, make_reading(5, 30), make_reading(DAY - 1, 40)),
        sensors,
        ["pm2_5"],
    )
    assert_same_rows(
        result_df,
        [
            (1, 0, "pm2_5", 1890, 1290, 11.0, 11 * 3600 / 1290),
            (1, DAY, "pm2_5", 0, 0, None, None),
        ],
    )


def test_sessionization_splits_trips_on_gaps_over_600_seconds(spark, sensors):
    result_df = exposure.sessionize_trips(
        traces(spark, (1, 0, 0), (1, 600, 1), (1, 1201, 1)),
        facts(spark, make_reading(0, 30)),
        sensors,
    )
    assert_same_rows(
        result_df, [(1, 0, 600, 2, 2, 30.0, 5.0), (1, 1201, 1201, 1, 1, None, 0.0)]
    )


def test_nearest_reading_prefers_same_cell_over_newer_neighbour_for_one_hour(
    spark, sensors
):
    rows = (
        make_reading(0, 1, "own"),
        make_reading(100, 2, "z", x=1),
        make_reading(100, 3, "b", x=-1),
        make_reading(3000, 4, "far", x=2),
    )
    pings_df = traces(spark, (1, 3600, 0), (1, 3601, 0), (1, 3701, 0))
    result_df = exposure.find_nearest_reading(pings_df, facts(spark, *rows), sensors)
    assert_same_rows(
        result_df,
        [
            (1, 3600, "own", 0, 1.0),
            (1, 3601, "b", 100, 3.0),
            (1, 3701, None, None, None),
        ],
    )


def test_visits_are_deduplicated_per_hour_and_poor_air_threshold_is_exclusive(
    spark, sensors
):
    pings_df = traces(
        spark, (1, 0, 0), (1, 60, 0), (2, 0, 0), (2, HOUR, 0), (2, 2 * HOUR, 0)
    )
    result_df = exposure.count_block_visits(
        pings_df,
        facts(
            spark, make_reading(0, 34), make_reading(0, 36), make_reading(HOUR, 35.01)
        ),
        sensors,
    )
    assert_same_rows(result_df, [(100, 0, 0, 4, 1, 1, 2, 1)])


def test_resampling_interpolates_gaps_of_at_most_six_hours(spark, sensors):
    result_df = resampling.resample_hourly(
        facts(
            spark,
            make_reading(0, 0),
            make_reading(7 * HOUR, 14),
            make_reading(15 * HOUR, 1),
        ),
        sensors,
    )
    interpolated = [(hour * HOUR, 2.0 * hour, 0 < hour < 7) for hour in range(8)]
    assert_same_rows(
        result_df.select("hour_ts", "hour_value", "filled"),
        [*interpolated, (15 * HOUR, 1.0, False)],
    )


@pytest.mark.parametrize("unused_sensors", [0, 600])
def test_resampling_skips_invalid_rows_and_counts_duplicates(spark, unused_sensors):
    sensor_rows = [
        (None, None, "co"),
        (DAMP,),
        (HEAT, None, "temperature"),
        *[(DUST, None, "pm2_5")] * 2,
    ]
    sensor_rows += [(f"unused.{n}", None, "co") for n in range(unused_sensors)]
    points = [
        (None, 5),
        (-1, 1),
        (-1, 1),
        (0, None),
        (0, "nan"),
        (HOUR, 3),
        (2**63 - 1, 7),
    ]
    paths = (HEAT, DUST, DAMP, NOISE, None)
    facts_df = facts(
        spark,
        *(
            make_reading(*point, vsn, path)
            for point in points
            for vsn in ("", None)
            for path in paths
        ),
    )
    max_hour_ts = 2**63 // HOUR * HOUR
    hours = [
        (-max_hour_ts, 5.0, 1),
        (-HOUR, 1.0, 2),
        (0, 2.0, 0),
        (HOUR, 3.0, 1),
        (max_hour_ts, 7.0, 1),
    ]
    expected = [
        ("", path, hour_ts, value, count * sensor_row_count, not count)
        for path, sensor_row_count in ((HEAT, 1), (DUST, 2))
        for hour_ts, value, count in hours
    ]
    assert_same_rows(
        resampling.resample_hourly(
            facts_df, make_df(spark, schemas.SENSORS, sensor_rows)
        ),
        expected,
    )


def test_resampling_returns_no_rows_without_readings_or_sensors(spark, sensors):
    assert resampling.resample_hourly(facts(spark), sensors).collect() == []
    assert (
        resampling.resample_hourly(
            facts(spark, make_reading(0, 1)), make_df(spark, schemas.SENSORS)
        ).collect()
        == []
    )


def test_outage_requires_gap_over_two_hours(spark):
    result_df = health.find_outages(
        facts(spark, *(make_reading(ts, 1) for ts in (0, 0, 10, 7210, 14411, 14431)))
    )
    assert_same_rows(result_df, [("a", 7210, 14411, 7201, 20)])


def test_daily_completeness_requires_valid_readings_in_18_hours(spark, sensors):
    rows = [
        make_reading(hour * HOUR, 1, vsn)
        for vsn, hours in (("a", 18), ("b", 17))
        for hour in range(hours)
    ]
    rows += [
        make_reading(20 * HOUR, -1, "b"),
        make_reading(1, 1, "b"),
        make_reading(0, 1, "b", "unlisted"),
    ]
    expected = [("a", DUST, 0, 18, 18, 18, True), ("b", DUST, 0, 19, 18, 17, False)]
    expected += [("b", "unlisted", 0, 1, 0, 0, False)]
    assert_same_rows(
        health.compute_completeness(facts(spark, *rows), sensors), expected
    )


def test_clock_reset_at_new_location_is_not_flagged_as_move(spark):
    now_ts = epoch_seconds("2024-08-01")
    reset_ts = epoch_seconds("2000-01-01")
    rows = (
        make_reading(now_ts, 1),
        make_reading(now_ts + 5, 1),
        make_reading(now_ts + 9, 1, x=7),
        make_reading(reset_ts, 1, x=7),
    )
    result_df = health.build_location_history(facts(spark, *rows))
    expected = [
        (now_ts, 0, now_ts + 5, False, False),
        (now_ts + 9, 7, now_ts + 9, True, False),
        (reset_ts, 7, reset_ts, False, True),
    ]
    assert_same_rows(result_df.drop("vsn", "cell_y"), expected)


def test_trend_pairs_only_matching_weekdays_and_weights_nodes_equally(spark, sensors):
    skewed_rows = [make_reading(0, 0)] * 9 + [make_reading(0, 20, "b")]
    rows = (
        *skewed_rows,
        make_reading(WEEK, 10),
        make_reading(3 * WEEK, 16),
        make_reading(DAY, 500),
        make_reading(0, 1, area="Once"),
    )
    assert_same_rows(
        trends.compute_area_trends(facts(spark, *rows), sensors),
        [("North", "pm2_5", 4, 3, 2, 0, 2.0)],
    )


def test_sensor_drift_excludes_seasonal_trend_shared_with_neighbours(spark, sensors):
    rows = [
        make_reading(
            MONDAY + week * WEEK + hour * HOUR, 20 + 10 * week + drift * week, vsn, x=x
        )
        for week, hours in enumerate((5, 5, 5, 4, 5))
        for hour in range(hours)
        for vsn, drift, x in (
            ("straying", 2, 0),
            ("b", 0, 0),
            ("c", 0, 1),
            ("d", 0, 1),
            ("alone", 9, 5),
        )
    ]
    stable_sensors = [(vsn, DUST, 4, 0.0, 0.0, 40.0, False) for vsn in "bcd"]
    result_df = trends.compute_sensor_drift(facts(spark, *rows), sensors)
    assert_same_rows(
        result_df, [("straying", DUST, 4, 2.0, 1.0, 40.0, True), *stable_sensors]
    )


def test_node_versions_resume_after_overlap_and_merge_identical_adjacent_periods(spark):
    periods = (
        ("A", format_digest_time(0), format_digest_time(30)),
        ("B", format_digest_time(10), format_digest_time(20)),
        ("A", format_digest_time(30), format_digest_time(40)),
        ("A", format_digest_time(41), None),
    )
    nodes_df = make_installations(spark, *(("n", *period) for period in periods))
    readings_df = make_digest_df(
        spark,
        schemas.DIGEST_READING_FIELDS,
        *((format_digest_time(second), "n") for second in (9, 10, 10, 40, 59)),
    )
    result_df = metadata.with_reading_counts(
        metadata.build_node_versions(nodes_df), readings_df
    )
    expected = [
        (1, "A", 0, 10, 1),
        (2, "B", 10, 20, 2),
        (3, "A", 20, 40, 0),
        (4, "A", 41, None, 1),
    ]
    assert_same_rows(
        result_df.select("version", "vsn", "from_ts", "to_ts", "readings"), expected
    )


def test_quality_report_uses_first_failed_rule(spark):
    sensors_df = make_digest_df(
        spark, schemas.DIGEST_SENSOR_FIELDS, (None, "s", "e", "p")
    )
    rows = [
        (format_digest_time(10), "n", "p", "1"),
        (format_digest_time(20), "n", "q", "NA"),
        (format_digest_time(11), "n", "q", "NA"),
        (format_digest_time(11), "n", "p", "NA"),
    ]
    rows += [("soon", "m", "q", "NA"), (format_digest_time(11), "m", "q", "NA")]
    rows = [
        (timestamp, node_id, "s", "e", parameter, raw_value)
        for timestamp, node_id, parameter, raw_value in rows
    ]
    readings_df = make_digest_df(spark, schemas.DIGEST_READING_FIELDS, *rows)
    result_df = metadata.build_quality_report(
        readings_df,
        make_installations(
            spark, ("n", "A", format_digest_time(10), format_digest_time(20))
        ),
        sensors_df,
    )
    known_node_rows = [
        ("n", status, 1)
        for status in ("ok", "not_commissioned", "unlisted_sensor", "no_value")
    ]
    assert_same_rows(
        result_df, [*known_node_rows, ("m", "bad_time", 1), ("m", "unlisted_node", 1)]
    )


def test_sensor_limit_filter_applies_tightest_bounds_inclusively(spark):
    sensor_rows = [
        (None, "s", "e", "p", None, *bounds) for bounds in (("0", "NA"), ("-5", "1e1"))
    ]
    rows = [
        (None, "n", "s", "e", "p", None, value)
        for value in ("0", "10", "-0.01", "10.01", "NA", "1,5")
    ]
    readings_df = make_digest_df(
        spark,
        schemas.DIGEST_READING_FIELDS,
        *rows,
        (None, "n", "s", "e", "unlisted", None, "99"),
    )
    result_df = metadata.filter_within_sensor_limits(
        readings_df, make_digest_df(spark, schemas.DIGEST_SENSOR_FIELDS, *sensor_rows)
    )
    assert_same_rows(result_df.select("value_hrf"), [(0.0,), (10.0,), (99.0,)])


def test_heat_island_is_flagged_one_degree_above_mean_of_areas(spark, sensors):
    rows = [
        make_reading(0, level, path=HEAT, area=area)
        for area, level in (("A", 20), ("A", 20), ("B", 22), (None, 99))
    ]
    expected = [("A", 0, 20.0, 21.0, 2, False), ("B", 0, 22.0, 21.0, 2, True)]
    assert_same_rows(
        heat.compare_area_temperatures(facts(spark, *rows), sensors), expected
    )


def test_hot_regions_and_nearest_cool_blocks_on_single_grid_row(spark, sensors):
    # The mean is 20, and a null reading disconnects the last cell from the rest.
    levels = 18, 21, 22, 20, 18, None, 21
    facts_df = facts(
        spark,
        *(make_reading(0, level, path=HEAT, x=x) for x, level in enumerate(levels)),
    )
    regions_df = heat.find_hot_regions(facts_df, sensors).select(
        "cell_x", "region_x", "region_blocks"
    )
    assert_same_rows(regions_df, [(1, 1, 2), (2, 1, 2), (6, 6, 1)])
    nearest_cool_df = heat.find_nearest_cool_blocks(facts_df, sensors).select(
        "cell_x", "moves", "cool_x"
    )
    assert_same_rows(
        nearest_cool_df,
        [(0, 0, 0), (1, 1, 0), (2, 2, 0), (3, 1, 4), (4, 0, 4), (6, None, None)],
    )


def test_daytime_noise_period_includes_7am_and_excludes_10pm(spark, sensors):
    levels = [(7 * HOUR - 1, 30), (22 * HOUR, 30), (7 * HOUR, 40), (22 * HOUR - 1, 50)]
    result_df = conditions.compute_noise_levels(
        facts(spark, *(make_reading(*level, path=NOISE) for level in levels)), sensors
    )
    expected = [("night", 30.0, 30.0, 30.0), ("day", 47.40362689494244, 40.0, 50.0)]
    assert_same_rows(result_df.select("period", "leq", "background", "loud"), expected)


def test_peak_hour_tie_resolves_to_earliest_hour(spark, sensors):
    counts = [
        (MONDAY + 8 * HOUR, 30),
        (MONDAY + 17 * HOUR, 30),
        (MONDAY, 0),
        (MONDAY - 1, 0),
    ]
    result_df = conditions.compute_congestion_profile(
        facts(spark, *(make_reading(*count, path=TRAFFIC) for count in counts)), sensors
    )
    expected = [
        (False, 8, 1.5, True),
        (False, 17, 1.5, False),
        (False, 0, 0.0, False),
        (True, 23, None, True),
    ]
    assert_same_rows(
        result_df.select("weekend", "hour_of_day", "load_ratio", "is_peak"), expected
    )


def test_livability_scores_ties_equally_and_ignores_missing_measures(spark, sensors):
    rows = [make_reading(0, level, x=x) for x, level in enumerate((5, 9, 9, 20))] + [
        make_reading(0, 70, path=NOISE, x=3)
    ]
    result_df = conditions.score_livability(facts(spark, *rows), sensors).select(
        "cell_x", "air", "noise", "burden"
    )
    assert_same_rows(
        result_df,
        [
            (0, 0.0, None, 0.0),
            (1, 0.25, None, 0.25),
            (2, 0.25, None, 0.25),
            (3, 0.75, 0.0, 0.375),
        ],
    )


def test_correlation_requires_24_overlapping_hours_and_nonzero_variance(spark, sensors):
    rows = [make_reading(hour * HOUR, 5, path=TRAFFIC) for hour in range(23)]
    for hour in range(24):
        rows += [
            make_reading(hour * HOUR, level, path=path)
            for path, level in ((DUST, hour), (DAMP, 50 - hour), (HEAT, 1))
        ]
    expected = [
        ("humidity", "pm2_5", 24, -1.0),
        *((measure, "temperature", 24, None) for measure in ("humidity", "pm2_5")),
    ]
    assert_same_rows(
        conditions.compute_correlations(facts(spark, *rows), sensors).drop(
            "community_area"
        ),
        expected,
    )


def test_low_cost_sensor_calibration_requires_unique_fit(spark, sensors):
    rows = [
        make_reading(hour * HOUR, level, vsn, path)
        for vsn, hours, humidity_period in (
            ("fitted", 24, 5),
            ("short", 23, 5),
            ("always dry", 24, 1),
        )
        for hour in range(hours)
        for path, level in (
            (CHEAP_DUST, hour),
            (DAMP, hour % humidity_period),
            (DUST, 3 + 2 * hour - hour % humidity_period / 2),
        )
    ]
    result_df = calibration.calibrate_dust_sensors(facts(spark, *rows), sensors)
    expected = [("fitted", 3.0, 2.0, -0.5), ("always dry", None, None, None)]
    assert_same_rows(
        result_df.select("vsn", "intercept", "dust_weight", "humidity_weight"), expected
    )


def test_cursor_is_monotonic_and_counts_ties_at_second_precision(spark):
    seconds_by_page = {2: ("12.9", "10", "09"), 1: None, 3: ("12.95", "11", "soon")}
    fetched_at = parse_instant("2024-08-07")
    pages = [
        (
            page,
            fetched_at,
            seconds
            and [
                (f"1970-01-01T00:00:{second}", None, None, None) for second in seconds
            ],
        )
        for page, seconds in seconds_by_page.items()
    ]
    result_df = paging.trace_cursor(make_df(spark, schemas.API_PAGES, pages), 10)
    assert_same_rows(
        result_df, [(1, 10, 10, 0, 0, 0), (2, 10, 12, 1, 1, 1), (3, 12, 12, 0, 1, 1)]
    )
