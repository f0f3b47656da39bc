"""Sensor network plans: fault detection, resampling and downsampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.analytics import health, resampling, trends
from kerbwatch.sources.dataset import Dataset


def node_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours in each node's readings."""
    return health.find_outages(Dataset(spark, data_dir).observations())


def sensor_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's daily completeness from its valid readings."""
    dataset = Dataset(spark, data_dir)
    return health.compute_completeness(dataset.observations(), dataset.sensors())


def node_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's location history: the blocks it occupied and when it moved."""
    return health.build_location_history(Dataset(spark, data_dir).observations())


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that reported a constant value for several hours."""
    return health.find_stuck_runs(Dataset(spark, data_dir).observations())


def reading_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect individual readings that deviate sharply from the rolling median."""
    return health.detect_spikes(Dataset(spark, data_dir).observations())


def neighbor_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each node's temperature with that of neighbouring nodes."""
    dataset = Dataset(spark, data_dir)
    return health.compute_thermometer_bias(dataset.observations(), dataset.sensors())


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's weekly drift relative to its neighbours and flag drifting sensors."""
    dataset = Dataset(spark, data_dir)
    return trends.compute_sensor_drift(dataset.observation_history(), dataset.sensors())


def node_capabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each node's declared equipment with the readings it reports."""
    dataset = Dataset(spark, data_dir)
    return health.check_equipment(dataset.nodes(), dataset.digest_readings())


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to hourly means and interpolate short gaps."""
    dataset = Dataset(spark, data_dir)
    return resampling.resample_hourly(dataset.observations(), dataset.sensors())


def series_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample temperature series with a maximum error of one degree."""
    dataset = Dataset(spark, data_dir)
    return resampling.downsample_temperatures(dataset.observations(), dataset.sensors())
