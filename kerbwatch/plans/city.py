"""Jobs that analyze city conditions: air quality, heat, noise and traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.analytics import air, air_index, conditions, heat, trends
from kerbwatch.sources.dataset import Dataset


def block_conditions_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each measure by block and hour."""
    dataset = Dataset(spark, data_dir)
    return conditions.summarize_block_conditions(
        dataset.observations(), dataset.sensors()
    )


def area_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each measure by area and day, including area, day and citywide totals."""
    dataset = Dataset(spark, data_dir)
    return conditions.rollup_by_area(dataset.observations(), dataset.sensors())


def approx_area_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper percentiles of each measure, per area and citywide."""
    dataset = Dataset(spark, data_dir)
    return conditions.compute_area_percentiles(
        dataset.observations(), dataset.sensors()
    )


def node_hourly_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per node and hour, with a column per measure."""
    dataset = Dataset(spark, data_dir)
    return conditions.pivot_hourly_node_means(dataset.observations(), dataset.sensors())


def area_exceedance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank areas per day by how often they exceed air pollution or noise thresholds."""
    dataset = Dataset(spark, data_dir)
    return conditions.rank_areas_by_exceedance(
        dataset.observations(), dataset.sensors()
    )


def noise_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each block's equivalent, background and loud noise levels for daytime and nighttime."""
    dataset = Dataset(spark, data_dir)
    return conditions.compute_noise_levels(dataset.observations(), dataset.sensors())


def congestion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each block's typical traffic by hour of day and identify its peak hour."""
    dataset = Dataset(spark, data_dir)
    return conditions.compute_congestion_profile(
        dataset.observations(), dataset.sensors()
    )


def block_livability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each block relative to the others on heat, particulate matter, noise and congestion."""
    dataset = Dataset(spark, data_dir)
    return conditions.score_livability(dataset.observations(), dataset.sensors())


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate pollutant levels with traffic and weather in each area."""
    dataset = Dataset(spark, data_dir)
    return conditions.compute_correlations(dataset.observations(), dataset.sensors())


def rolling_air_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's trailing 24-hour particulate matter and 8-hour gas means."""
    dataset = Dataset(spark, data_dir)
    return air.compute_rolling_means(dataset.observations(), dataset.sensors())


def air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's hourly Air Quality Index, with its category and dominant pollutant."""
    dataset = Dataset(spark, data_dir)
    return air_index.compute_hourly_aqi(dataset.observations(), dataset.sensors())


def area_air_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's air quality trend across months, controlling for day of week."""
    dataset = Dataset(spark, data_dir)
    return trends.compute_area_trends(dataset.observation_history(), dataset.sensors())


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuous periods of poor air quality in each area."""
    dataset = Dataset(spark, data_dir)
    return air.find_pollution_episodes(dataset.observations(), dataset.sensors())


def block_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate hourly PM2.5 for blocks with no readings."""
    dataset = Dataset(spark, data_dir)
    return air.interpolate_pm25(dataset.observations(), dataset.sensors())


def pollution_plumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track pollution plumes across adjacent blocks and consecutive hours."""
    dataset = Dataset(spark, data_dir)
    return air.find_plumes(dataset.observations(), dataset.sensors())


def heat_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify areas that are warmer than the city as a whole in the same hour."""
    dataset = Dataset(spark, data_dir)
    return heat.compare_area_temperatures(dataset.observations(), dataset.sensors())


def heat_island_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each day's hot blocks into connected regions."""
    dataset = Dataset(spark, data_dir)
    return heat.find_hot_regions(dataset.observations(), dataset.sensors())


def cool_block_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each block to the nearest cool block, per day."""
    dataset = Dataset(spark, data_dir)
    return heat.find_nearest_cool_blocks(dataset.observations(), dataset.sensors())
