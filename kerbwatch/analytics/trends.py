"""Long-term air quality trends per area, and sensor drift relative to neighbouring sensors.

Both use the Theil-Sen estimator (the median of all pairwise slopes), which is robust to a few
outlier weeks. Readings are first aggregated to one point per day or week, so the number of pairs
per series is bounded by the time span regardless of the number of readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    get,
    lit,
    median,
    pmod,
    posexplode_outer,
    shiftright,
    sign,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from kerbwatch.analytics.health import with_peer_level
from kerbwatch.analytics.readings import PM25, SERIES_KEYS, filter_valid_readings
from kerbwatch.functions.columns import all_not_null
from kerbwatch.functions.numbers import zero_if_tiny
from kerbwatch.functions.times import DAY, period_number, week_number
from kerbwatch.operators.partitioning import estimate_partition_count

TREND_MEASURES = (PM25, "no2", "o3", "co")


def compute_area_trends(observations: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute the median weekly change per area and pollutant, comparing only matching days of the week.

    The daily level is the mean of the per-node means, so nodes that report more often do not dominate it.
    """
    group_keys = ("community_area", "sensor_measure")
    slope = col("slope")
    point = struct(period_number("day", 7).alias("week"), "level")
    return (
        filter_valid_readings(observations, sensors, *TREND_MEASURES)
        .filter(all_not_null("vsn", "community_area"))
        .groupBy(*group_keys, period_number("ts", DAY).alias("day"), "vsn")
        .agg(avg("value_hrf").alias("level"))
        .groupBy(*group_keys, "day")
        .agg(avg("level").alias("level"))
        .repartition(*group_keys)
        .groupBy(*group_keys, pmod("day", 7))
        .agg(sort_array(collect_list(point)).alias("points"))
        .select(
            *group_keys,
            size("points").alias("days"),
            posexplode_outer(_pairwise_slopes("points")).alias("pair", "slope"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(when(coalesce("pair", lit(0)) == 0, col("days"))).alias("days"),
            count(slope).alias("pairs"),
            count_if(zero_if_tiny(slope) > 0).alias("rising"),
            count_if(zero_if_tiny(slope) < 0).alias("falling"),
            zero_if_tiny(median(zero_if_tiny(slope))).alias("change_per_week"),
        )
        .filter(col("pairs") > 0)
    )


def compute_sensor_drift(
    observations: DataFrame,
    sensors: DataFrame,
    min_samples: int = 5,
    min_weeks: int = 4,
    min_steadiness: float = 0.5,
    min_relative_drift: float = 0.01,
) -> DataFrame:
    """Estimate each sensor's drift rate and consistency against same-type peers in its 3x3 block neighbourhood.

    The weekly offset is the median difference between hourly samples and their peers, which controls for
    weather and seasonality. ``steadiness`` is the mean sign of the slopes between all pairs of weeks.
    A sensor is ``drifting`` if its absolute steadiness is at least ``min_steadiness`` and its weekly
    drift exceeds ``min_relative_drift`` times the peer level in magnitude.
    """
    all_sensors = sensors.fillna({"sensor_measure": ""})
    samples = with_peer_level(
        filter_valid_readings(observations, all_sensors), ["sensor_path"]
    )
    weekly_offset = when(
        count("*") >= min_samples, median(zero_if_tiny(col("level") - col("peer")))
    )
    drift, steadiness, peer_level = map(
        col, ("drift_per_week", "steadiness", "peer_level")
    )
    sign_sum = aggregate("slopes", lit(0.0), lambda acc, slope: acc + sign(slope))
    exceeds_threshold = (
        zero_if_tiny(F.abs(drift) - F.abs(peer_level) * min_relative_drift) > 0
    )
    return (
        samples.repartition(estimate_partition_count(observations), *SERIES_KEYS)
        .groupBy(*SERIES_KEYS, week_number("hour_ts").alias("week"))
        .agg(weekly_offset.alias("level"), collect_list("peer").alias("peers"))
        .groupBy(*SERIES_KEYS)
        .agg(
            sort_array(
                collect_list(when(all_not_null("level"), struct("week", "level")))
            ).alias("points"),
            sort_array(flatten(collect_list("peers"))).alias("peers"),
        )
        .filter(size("points") >= max(min_weeks, 2))
        .withColumn("slopes", sort_array(_pairwise_slopes("points")))
        .select(
            *SERIES_KEYS,
            size("points").cast("bigint").alias("weeks"),
            _median_of_sorted("slopes").alias("drift_per_week"),
            (sign_sum / size("slopes")).alias("steadiness"),
            _median_of_sorted("peers").alias("peer_level"),
        )
        .withColumn(
            "drifting", (F.abs(steadiness) >= min_steadiness) & exceeds_threshold
        )
    )


def _pairwise_slopes(points_col: str) -> Column:
    """Compute the change in ``level`` per ``week`` for every pair of points in a time-ordered array."""

    def compute_slopes_from(start: Column, index: Column) -> Column:
        later_points = F.slice(points_col, index + 2, size(points_col))
        return transform(
            later_points,
            lambda x: zero_if_tiny(x["level"] - start["level"])
            / (x["week"] - start["week"]),
        )

    return flatten(transform(points_col, compute_slopes_from))


def _median_of_sorted(array_col: str) -> Column:
    return (
        get(array_col, shiftright(size(array_col) - 1, 1))
        + get(array_col, shiftright(size(array_col), 1))
    ) / 2
