"""Temporal and spatial air quality analytics."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    row_number,
    struct,
    try_add,
    try_divide,
    when,
)

from kerbwatch.analytics.readings import (
    PM25,
    REQUIRED_COVERAGE,
    compute_hourly_block_pm25,
    is_poor_air,
    compute_tiled_block_means,
    filter_valid_readings,
)
from kerbwatch.functions.columns import all_not_null
from kerbwatch.functions.grid import (
    BLOCK_KEYS,
    TILE_KEYS,
    replicate_to_offsets,
    in_own_tile,
    offsets_within,
    squared_offset,
)
from kerbwatch.functions.numbers import round_for_comparison
from kerbwatch.functions.times import HOUR, hour_start, period_number
from kerbwatch.operators.components import grid_components

# Averaging period in hours for each pollutant, as defined by air quality standards.
AVERAGING_HOURS = {"pm2_5": 24, "pm10": 24, "o3": 8, "co": 8}


def compute_rolling_means(
    observations: DataFrame,
    sensors: DataFrame,
    periods: Mapping[str, int] = AVERAGING_HOURS,
) -> DataFrame:
    """Compute each node's trailing average of hourly means; null if under 75% of the window's hours have data."""
    hourly_window = Window.partitionBy("vsn", "sensor_measure").orderBy(
        period_number("hour_ts", HOUR)
    )

    def apply_per_period(build_expr: Callable[[int], Column]) -> Column:
        measures_by_period = {
            hours: [name for name in periods if periods[name] == hours]
            for hours in periods.values()
        }
        return coalesce(
            *(
                when(col("sensor_measure").isin(names), build_expr(hours))
                for hours, names in measures_by_period.items()
            )
        )

    def hours_present(hours: int) -> Column:
        return count("*").over(hourly_window.rangeBetween(1 - hours, 0)).cast("int")

    def rolling_mean(hours: int) -> Column:
        mean = avg("hour_mean").over(hourly_window.rangeBetween(1 - hours, 0))
        return when(hours_present(hours) >= REQUIRED_COVERAGE * hours, mean)

    return (
        filter_valid_readings(observations, sensors, *periods)
        .filter(all_not_null("vsn"))
        .groupBy("vsn", "sensor_measure", hour_start())
        .agg(avg("value_hrf").alias("hour_mean"))
        .withColumns(
            {
                "hours_present": apply_per_period(hours_present),
                "rolling_mean": apply_per_period(rolling_mean),
            }
        )
    )


def find_pollution_episodes(
    observations: DataFrame, sensors: DataFrame, min_hours: int = 2
) -> DataFrame:
    """Find runs of consecutive poor-air hours per area, with the peak hourly mean and its first occurrence."""
    # Gaps and islands: the hour number minus the row number is constant across consecutive hours.
    area_window = Window.partitionBy("community_area").orderBy("hour_ts")
    episode_id = period_number("hour_ts", HOUR) - row_number().over(area_window)
    return (
        filter_valid_readings(observations, sensors, PM25)
        .filter(all_not_null("community_area"))
        .groupBy("community_area", hour_start())
        .agg(avg("value_hrf").alias("level"))
        .filter(is_poor_air("level"))
        .withColumn("spell", episode_id)
        .groupBy("community_area", "spell")
        .agg(
            F.min("hour_ts").alias("start_ts"),
            try_add(F.max("hour_ts"), lit(HOUR)).alias("end_ts"),
            count("*").cast("int").alias("hours"),
            F.max("level").alias("peak"),
            min_by("hour_ts", struct(-round_for_comparison("level"), "hour_ts")).alias(
                "peak_ts"
            ),
        )
        .filter(col("hours") >= min_hours)
        .drop("spell")
    )


def interpolate_pm25(
    observations: DataFrame, sensors: DataFrame, squared_radius: int = 4
) -> DataFrame:
    """Estimate hourly PM2.5 for unmeasured blocks from nearby blocks, weighted by inverse squared distance.

    Data is partitioned by tile and hour, so each block is aggregated in one task and only readings are shuffled.
    """
    weight = try_divide(lit(1.0), squared_offset())
    pm25_readings = filter_valid_readings(observations, sensors, PM25).withColumn(
        "hour_ts", hour_start()
    )
    block_means = compute_tiled_block_means(
        pm25_readings, math.isqrt(squared_radius), ["hour_ts"]
    )
    return (
        replicate_to_offsets(block_means, offsets_within(squared_radius))
        .filter(in_own_tile())
        .groupBy(*TILE_KEYS, *BLOCK_KEYS, "hour_ts")
        .agg(
            count("*").cast("int").alias("sources"),
            (F.sum(weight * col("level")) / F.sum(weight)).alias("estimate"),
            bool_or(squared_offset() == 0).alias("measured"),
        )
        .filter(~col("measured"))
        .drop("measured", *TILE_KEYS)
    )


def find_plumes(observations: DataFrame, sensors: DataFrame) -> DataFrame:
    """Find plumes as spatiotemporal connected components of poor-air block-hours, identified by their origin."""
    poor_block_hours = compute_hourly_block_pm25(observations, sensors).filter(
        is_poor_air("level")
    )
    return (
        grid_components(
            poor_block_hours.withColumn("hour", period_number("hour_ts", HOUR)),
            ["hour", *BLOCK_KEYS],
        )
        .groupBy("component")
        .agg(
            F.min(struct(col("hour_ts").alias("first_hour_ts"), *BLOCK_KEYS)).alias(
                "origin"
            ),
            F.max("hour_ts").alias("last_hour_ts"),
            count("*").alias("block_hours"),
            count_distinct(*BLOCK_KEYS).alias("blocks"),
            F.max("level").alias("peak"),
        )
        .select("origin.*", "last_hour_ts", "block_hours", "blocks", "peak")
    )
