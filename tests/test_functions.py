"""Edge case tests for column expressions."""

import math
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, unix_micros

from kerbwatch.functions import grid, numbers, sensors, times
from tests.builders import make_df


def assert_maps(spark, function, data_type, expected):
    input_df = make_df(
        spark, f"sensor_path {data_type}", [(value,) for value in expected]
    )
    assert [
        row[0] for row in input_df.select(function(col("sensor_path"))).collect()
    ] == list(expected.values())


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    valid = {"1.25e1": 12.5, "-3": -3.0, "+.5": 0.5, "7.": 7.0}
    invalid = dict.fromkeys(
        [
            "12,5",
            "NA",
            "NaN",
            "Infinity",
            "1e999",
            " 1",
            "1\n",
            "1d",
            "0x1p3",
            "١",
            "",
            None,
        ]
    )
    assert_maps(spark, numbers.parse_number, "string", valid | invalid)


def test_parse_integer_rejects_non_integers_and_overflow(spark):
    expected = {
        "2147483648": 2**31,
        "-1": -1,
        str(2**63): None,
        "1.0": None,
        "1e3": None,
    }
    assert_maps(spark, numbers.parse_integer, "string", expected)


def test_measurements_are_rounded_in_single_precision(spark):
    expected = {
        2.675: 2.67,
        0.125: 0.13,
        -0.125: -0.13,
        32.18: 32.18,
        1e39: None,
        math.nan: None,
    }
    assert_maps(spark, numbers.round_measurement, "double", expected)


def test_period_number_is_exact_across_bigint_range(spark):
    values = [0, 1799999, 1800000, -1, -1800000, -1800001, 2**63 - 1, -(2**63)]
    assert_maps(
        spark,
        lambda ts: times.period_number(ts, 1800000),
        "bigint",
        {ts: ts // 1800000 for ts in values},
    )


def test_extreme_timestamps_do_not_overflow(spark):
    assert_maps(
        spark,
        times.hour_start,
        "bigint",
        {-(2**63): -(2**63 // 3600) * 3600, -1: -3600},
    )
    expected_seconds = {-(2**63): 2**63 - 1, 7: -2, None: None}
    assert_maps(
        spark, lambda ts: times.seconds_between(ts, lit(5)), "bigint", expected_seconds
    )


def test_parse_iso_time(spark):
    expected = {
        "1970-01-01T00:00:01": 1_000_000,
        "1970-01-01T05:30:00.000250+05:30": 250,
        "1969-12-31T23:59:59.5Z": -500_000,
        **dict.fromkeys(
            [
                "1970-01-32T00:00:00",
                "1970-01-01T24:00:00",
                "1970-01-01 00:00:00",
                "1970-01-01",
                "now",
                "",
            ]
        ),
    }
    assert_maps(
        spark, lambda text: unix_micros(times.parse_iso_time(text)), "string", expected
    )


def test_digest_times_are_utc_even_in_a_daylight_saving_gap(spark):
    expected = {
        "2024/03/10 02:30:00": 1710037800,
        "2023/02/29 00:00:00": None,
        "2024/3/10 02:30:00": None,
    }
    assert_maps(spark, times.parse_digest_time, "string", expected)


@pytest.mark.parametrize("text", ["2024-08-07T02:00:00", "2024-08-07T02:00:00.000250"])
def test_instant_parsing_and_formatting_round_trip(text):
    instant = times.parse_instant(text)
    assert (
        times.format_instant(times.instant_from_micros(times.epoch_micros(instant)))
        == text
    )
    assert times.epoch_seconds(text) == datetime(2024, 8, 7, 2, tzinfo=UTC).timestamp()


def test_cell_boundaries_round_away_from_zero(spark):
    expected = {
        Decimal("34.035"): 3404,
        Decimal("34.034999"): 3403,
        Decimal("-47.965"): -4797,
        Decimal("-0.004999"): 0,
    }
    assert_maps(spark, grid.cell_of, "decimal(9,6)", expected)


def test_air_quality_path_matching(spark):
    matching = dict.fromkeys(
        [
            "chemsense.co.concentration",
            "alphasense.opc_n2.pm10",
            "alphasense.opcXn2.pm1",
        ],
        True,
    )
    non_matching = dict.fromkeys(
        ["Chemsense.co", "chemsenseXco", " chemsense.co", "alphasense.opc_n2.fw"], False
    )
    predicate = sensors.path_matches(sensors.AIR_QUALITY_PATHS)
    assert_maps(
        spark, lambda _: predicate, "string", matching | non_matching | {None: None}
    )


def test_equipment_letters_come_from_the_first_brackets(spark):
    expected = {
        "Pole (S) [CA]": "CA",
        "] [p] [C]": "p",
        "[C": "",
        "Pole (S)": "",
        None: "",
    }
    assert_maps(spark, sensors.equipment_letters, "string", expected)
