"""Shared analytics helpers for validating and aggregating readings, and common thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    element_at,
    lit,
    when,
)

from kerbwatch.functions.columns import ColumnOrName, all_not_null
from kerbwatch.functions.grid import (
    BLOCK_KEYS,
    TILE_KEYS,
    replicate_to_tiles,
    with_block,
)
from kerbwatch.functions.numbers import is_finite, round_for_comparison
from kerbwatch.functions.times import hour_start
from kerbwatch.operators.joins import lookup_join
from kerbwatch.operators.partitioning import estimate_partition_count

PM25 = "pm2_5"
POOR_AIR_THRESHOLD = 35.0
NOISE_THRESHOLD = 65.0

# Minimum fraction of a period's hours that must have a reading for its mean to be valid.
REQUIRED_COVERAGE = 0.75

SERIES_KEYS = ("vsn", "sensor_path")

_MAX_LISTED_SENSORS = 500


def filter_valid_readings(
    readings: DataFrame, sensors: DataFrame, *measures: str
) -> DataFrame:
    """Return finite readings within their sensor's datasheet bounds, adding ``sensor_measure``.

    If ``measures`` is empty, all sensors with a non-null measure are included. When few sensors
    match, a filter on their paths can be pushed down to the scan and their limits are broadcast.
    """
    limits = get_sensor_limits(sensors, *measures)
    readings = readings.filter(is_finite("value_hrf"))
    paths = [
        row.sensor_path
        for row in limits.select("sensor_path").take(_MAX_LISTED_SENSORS + 1)
    ]
    if len(paths) <= _MAX_LISTED_SENSORS:
        joined = readings.filter(col("sensor_path").isin(paths)).join(
            broadcast(limits), "sensor_path"
        )
    else:
        joined = lookup_join(readings, limits, ["sensor_path"], "inner")
    return joined.filter(is_valid_reading()).drop("hrf_min", "hrf_max")


def get_sensor_limits(sensors: DataFrame, *measures: str) -> DataFrame:
    """Return each sensor's measure and datasheet bounds, filtered to ``measures`` (default: any non-null measure)."""
    measure_filter = (
        col("sensor_measure").isin(*measures)
        if measures
        else all_not_null("sensor_measure")
    )
    return sensors.filter(measure_filter).select(
        "sensor_path",
        "sensor_measure",
        col("hrf_min").cast("double"),
        col("hrf_max").cast("double"),
    )


def build_sensor_encoding(sensors: DataFrame) -> tuple[Column, Column]:
    """Return expressions that encode ``sensor_path`` as an integer and decode it, for sensors with a measure.

    Encoding does a linear search, so apply it to the sensor dimension rather than to readings. If
    there are too many sensors to inline, both expressions return the path unchanged.
    """
    path_col = col("sensor_path")
    sensor_rows = (
        get_sensor_limits(sensors).select(path_col).take(_MAX_LISTED_SENSORS + 1)
    )
    if len(sensor_rows) > _MAX_LISTED_SENSORS:
        return path_col, path_col
    paths = lit([row.sensor_path for row in sensor_rows]).cast("array<string>")
    return array_position(paths, path_col).cast("int"), element_at(paths, path_col)


def is_valid_reading() -> Column:
    """Check that a reading joined to ``get_sensor_limits`` matched a sensor, is finite and is within bounds."""
    value = col("value_hrf")
    in_range = value.between(coalesce("hrf_min", value), coalesce("hrf_max", value))
    return all_not_null("sensor_measure") & is_finite(value) & in_range


def compute_block_means(readings: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute the mean reading as ``level``, grouped by block and ``keys``."""
    return (
        with_block(readings)
        .groupBy(*BLOCK_KEYS, *keys)
        .agg(avg("value_hrf").alias("level"))
    )


def compute_tiled_block_means(
    readings: DataFrame,
    halo: int,
    partition_keys: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute block means per tile, ``partition_keys`` and ``keys``, extending each tile by ``halo`` blocks.

    The result is partitioned by tile and ``partition_keys``, so grouping by them again needs no shuffle.
    """
    block_readings = with_block(readings).select(
        *BLOCK_KEYS, *partition_keys, *keys, "value_hrf"
    )
    tiles = replicate_to_tiles(block_readings, halo).repartition(
        estimate_partition_count(block_readings), *TILE_KEYS, *partition_keys
    )
    return tiles.groupBy(*TILE_KEYS, *partition_keys, *BLOCK_KEYS, *keys).agg(
        avg("value_hrf").alias("level")
    )


def compute_hourly_block_pm25(observations: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute the mean PM2.5 ``level`` per block and hour."""
    return compute_block_means(
        filter_valid_readings(observations, sensors, PM25), hour_start()
    )


def build_mean_aggregates(measures: Sequence[str]) -> list[Column]:
    """Build conditional aggregates that pivot each measure's mean into its own column in a single pass."""
    return [
        avg(when(col("sensor_measure") == name, col("value_hrf"))).alias(name)
        for name in measures
    ]


def deduplicate_series_points(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by node, sensor and timestamp, keeping the largest finite value."""
    return (
        readings.filter(all_not_null("vsn") & is_finite("value_hrf"))
        .groupBy(*SERIES_KEYS, "ts")
        .agg(F.max("value_hrf").alias("value_hrf"))
    )


def is_poor_air(mean_pm25: ColumnOrName) -> Column:
    return round_for_comparison(mean_pm25) > POOR_AIR_THRESHOLD
