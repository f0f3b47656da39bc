"""Resident plans: pollution exposure, route planning and sensor siting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.analytics import exposure, planning
from kerbwatch.sources.dataset import Dataset
from kerbwatch.warehouse.catalog import Warehouse


def personal_exposure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each resident's daily dose of PM2.5, nitrogen dioxide and ozone."""
    dataset = Dataset(spark, data_dir)
    return exposure.compute_daily_exposure(
        dataset.traces(), dataset.observations(), dataset.sensors()
    )


def trip_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize location traces into trips and compute the PM2.5 exposure of each."""
    dataset = Dataset(spark, data_dir)
    return exposure.sessionize_trips(
        dataset.traces(), dataset.observations(), dataset.sensors()
    )


def nearest_node_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each resident position to the latest PM2.5 reading from the nearest monitored block."""
    dataset = Dataset(spark, data_dir)
    return exposure.find_nearest_reading(
        dataset.traces(), dataset.observations(), dataset.sensors()
    )


def population_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visits per block, with separate counts for poor and unmeasured air quality."""
    dataset = Dataset(spark, data_dir)
    return exposure.count_block_visits(
        dataset.traces(), dataset.observations(), dataset.sensors()
    )


def approx_exposed_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct residents exposed to poor air per day and trailing week from stored daily sketches."""
    dataset = Dataset(spark, data_dir)
    exposed_residents = exposure.ExposedResidents(Warehouse.scratch(spark))
    exposed_residents.record(
        dataset.traces(), dataset.observations(), dataset.sensors()
    )
    return exposed_residents.counts()


def cleanest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the route with the lowest PM2.5 exposure for each daily journey."""
    dataset = Dataset(spark, data_dir)
    return planning.find_cleanest_routes(
        dataset.traces(), dataset.observations(), dataset.sensors()
    )


def node_siting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten sites for new gas sensors that cover the most unmonitored resident positions."""
    dataset = Dataset(spark, data_dir)
    return planning.select_sensor_sites(dataset.traces(), dataset.observations())
