"""Urban heat analytics: heat islands, hot regions and distance to the nearest cool block."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from kerbwatch.analytics.readings import compute_block_means, filter_valid_readings
from kerbwatch.functions.columns import all_not_null
from kerbwatch.functions.grid import BLOCK_KEYS
from kerbwatch.functions.numbers import round_for_comparison
from kerbwatch.functions.times import day_start, hour_start
from kerbwatch.operators.components import grid_components
from kerbwatch.operators.joins import summary_join
from kerbwatch.operators.paths import find_nearest_source
from kerbwatch.session import checkpoint

HOT_THRESHOLD_DEGREES = 1.0
COOL_THRESHOLD_DEGREES = 2.0


def compare_area_temperatures(
    observations: DataFrame,
    sensors: DataFrame,
    hot_threshold: float = HOT_THRESHOLD_DEGREES,
) -> DataFrame:
    """Compare each area's hourly mean temperature with the city mean.

    The city mean weights all areas equally, so a frequently reporting node cannot dominate it.
    """
    area_means = checkpoint(
        filter_valid_readings(observations, sensors, "temperature")
        .filter(all_not_null("community_area"))
        .groupBy("community_area", hour_start())
        .agg(avg("value_hrf").alias("area_mean"))
    )
    city_means = area_means.groupBy("hour_ts").agg(
        avg("area_mean").alias("city_mean"), count("*").alias("areas")
    )
    is_heat_island = (
        round_for_comparison(col("area_mean") - col("city_mean")) >= hot_threshold
    )
    return summary_join(area_means, city_means, ["hour_ts"]).select(
        *area_means.columns, "city_mean", "areas", is_heat_island.alias("is_island")
    )


def find_hot_regions(
    observations: DataFrame,
    sensors: DataFrame,
    hot_threshold: float = HOT_THRESHOLD_DEGREES,
) -> DataFrame:
    """Label each day's hot blocks with their connected region, identified by its smallest block, and its size."""
    hot_blocks = _compute_daily_excess(observations, sensors).filter(
        col("excess") >= hot_threshold
    )
    labelled_blocks = grid_components(
        hot_blocks.select("day_ts", *BLOCK_KEYS, col("level").alias("block_mean")),
        BLOCK_KEYS,
        ["day_ts"],
    )
    regions = labelled_blocks.groupBy("component").agg(
        F.min(
            struct(col("cell_y").alias("region_y"), col("cell_x").alias("region_x"))
        ).alias("first"),
        count("*").alias("region_blocks"),
    )
    return summary_join(labelled_blocks, regions, ["component"]).select(
        "day_ts", *BLOCK_KEYS, "block_mean", "first.*", "region_blocks"
    )


def find_nearest_cool_blocks(
    observations: DataFrame,
    sensors: DataFrame,
    cool_threshold: float = COOL_THRESHOLD_DEGREES,
) -> DataFrame:
    """Find the nearest cool block and its shortest-path distance through measured blocks, per day and block."""
    nearest = find_nearest_source(
        _compute_daily_excess(observations, sensors),
        col("excess") <= -cool_threshold,
        ["day_ts"],
    )
    return nearest.withColumnsRenamed({"source_y": "cool_y", "source_x": "cool_x"})


def _compute_daily_excess(observations: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute each block's daily mean temperature and its ``excess`` over the mean of all blocks."""
    block_means = checkpoint(
        compute_block_means(
            filter_valid_readings(observations, sensors, "temperature"), day_start()
        )
    )
    city_means = block_means.groupBy("day_ts").agg(avg("level").alias("city_level"))
    return summary_join(block_means, city_means, ["day_ts"]).withColumn(
        "excess", round_for_comparison(col("level") - col("city_level"))
    )
