"""Environmental conditions aggregated by block, area and node, across all measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    covar_pop,
    explode,
    get,
    grouping_id,
    inline,
    lit,
    log10,
    percentile_approx,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from kerbwatch.analytics.readings import (
    PM25,
    NOISE_THRESHOLD,
    POOR_AIR_THRESHOLD,
    compute_block_means,
    build_mean_aggregates,
    filter_valid_readings,
)
from kerbwatch.functions.columns import all_not_null
from kerbwatch.functions.grid import BLOCK_KEYS, with_block
from kerbwatch.functions.numbers import round_for_comparison
from kerbwatch.functions.times import day_start, hour_of_day, hour_start, is_weekend
from kerbwatch.operators.joins import summary_join
from kerbwatch.operators.ordering import count_below
from kerbwatch.session import checkpoint
from kerbwatch.warehouse.summaries import merge_statistics, aggregate_statistics

WIDE_MEASURES = (
    "temperature",
    "humidity",
    "pm2_5",
    "pm10",
    "co",
    "no2",
    "o3",
    "noise",
    "vehicles",
)
CORRELATED_MEASURES = (
    "humidity",
    "no2",
    "noise",
    "o3",
    "pm2_5",
    "temperature",
    "vehicles",
)
EXCEEDANCE_LIMITS = {PM25: POOR_AIR_THRESHOLD, "noise": NOISE_THRESHOLD}
LIVABILITY_MEASURES = {
    "heat": "temperature",
    "air": PM25,
    "noise": "noise",
    "congestion": "vehicles",
}
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
DAYTIME_HOURS = (7, 21)


def summarize_block_conditions(
    observations: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Compute the count, mean, min and max of each measure per block and hour."""
    return (
        with_block(filter_valid_readings(observations, sensors))
        .groupBy(*BLOCK_KEYS, hour_start(), "sensor_measure")
        .agg(
            F.count("*").alias("readings"),
            count_distinct("vsn").alias("node_count"),
            avg("value_hrf").alias("mean_value"),
            F.min("value_hrf").alias("min_value"),
            F.max("value_hrf").alias("max_value"),
        )
    )


def rollup_by_area(observations: DataFrame, sensors: DataFrame) -> DataFrame:
    """Aggregate each measure by area and day, by area, by day and citywide; ``level`` identifies the grouping set.

    Totals are rolled up from the finest grain, so the readings are aggregated only once.
    """
    daily_area_stats = (
        filter_valid_readings(observations, sensors)
        .groupBy("sensor_measure", "community_area", day_start())
        .agg(*aggregate_statistics(col("value_hrf")))
    )
    measure = "sensor_measure"
    area = "community_area"
    day = "day_ts"
    grouping_level = get(
        lit(["area_day", "area", "day", "city"]), grouping_id().cast("int")
    )
    return (
        daily_area_stats.groupingSets(
            [[measure, area, day], [measure, area], [measure, day], [measure]],
            measure,
            area,
            day,
        )
        .agg(grouping_level.alias("level"), *merge_statistics())
        .withColumn("mean_value", col("total") / col("readings"))
        .select(
            "level",
            measure,
            area,
            day,
            "readings",
            "mean_value",
            "min_value",
            "max_value",
        )
    )


def compute_area_percentiles(
    observations: DataFrame, sensors: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate p50, p95 and p99 of each measure per area and citywide (reported as a null area).

    Percentiles come from mergeable sketches and are within ``rank_error`` of the exact rank.
    """
    readings = filter_valid_readings(observations, sensors)
    percentiles = percentile_approx(
        "value_hrf", list(PERCENTILES.values()), round(1 / rank_error)
    )
    agg_exprs = [
        F.count("*").alias("readings"),
        *(percentiles[i].alias(name) for i, name in enumerate(PERCENTILES)),
    ]
    area = col("community_area")
    area_keys = when(area.isNull(), array(area)).otherwise(array(area, lit(None)))
    return (
        readings.withColumn("community_area", explode(area_keys))
        .groupBy("sensor_measure", area)
        .agg(*agg_exprs)
    )


def pivot_hourly_node_means(
    observations: DataFrame, sensors: DataFrame, measures: Sequence[str] = WIDE_MEASURES
) -> DataFrame:
    """Pivot readings to one row per node and hour, with a column for the mean of each measure."""
    return (
        filter_valid_readings(observations, sensors, *measures)
        .filter(all_not_null("vsn"))
        .groupBy("vsn", hour_start())
        .agg(F.count("*").alias("readings"), *build_mean_aggregates(measures))
    )


def rank_areas_by_exceedance(
    observations: DataFrame,
    sensors: DataFrame,
    limits: Mapping[str, float] = EXCEEDANCE_LIMITS,
) -> DataFrame:
    """Rank the areas each day by the share of their readings above the measure's limit."""
    limit = coalesce(
        *(when(col("sensor_measure") == name, value) for name, value in limits.items())
    )
    exceedances = checkpoint(
        filter_valid_readings(observations, sensors, *limits)
        .filter(all_not_null("community_area"))
        .groupBy("sensor_measure", day_start(), "community_area")
        .agg(
            F.count("*").alias("readings"),
            count_if(col("value_hrf") > limit).alias("exceeding"),
            (count_if(col("value_hrf") > limit) / F.count("*")).alias("share"),
            F.max("value_hrf").alias("peak"),
        )
        .filter(col("exceeding") > 0)
    )
    ranked = count_below(
        exceedances, ["sensor_measure", "day_ts"], -col("share"), range_width=0.001
    )
    return ranked.select(*exceedances.columns, (col("below") + 1).alias("area_rank"))


def compute_noise_levels(observations: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute daytime and nighttime noise per block: Leq (energy mean), ``background`` (p10) and ``loud`` (p90).

    Readings are pre-aggregated by value, so the exact percentiles sort only one row per distinct level.
    """
    period = (
        when(hour_of_day().between(*DAYTIME_HOURS), "day")
        .otherwise("night")
        .alias("period")
    )
    group_keys = [*BLOCK_KEYS, "day_ts", "period"]
    cumulative_window = Window.partitionBy(*group_keys).orderBy("value_hrf")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value, count = col("value_hrf"), col("count")
    # Compute energy relative to the loudest reading so the exponentiation cannot overflow.
    energy = count * F.pow(10.0, (value - col("loudest")) / 10)

    def percentile(percent: int):
        return F.min(when(col("so_far") * 100 >= col("readings") * percent, value))

    return (
        with_block(filter_valid_readings(observations, sensors, "noise"))
        .groupBy(*BLOCK_KEYS, day_start(), period, value)
        .count()
        .withColumns(
            {
                "so_far": F.sum(count).over(cumulative_window),
                "readings": F.sum(count).over(full_window),
                "loudest": F.max(value).over(full_window),
            }
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(count).alias("readings"),
            (F.max(value) + 10 * log10(F.sum(energy) / F.sum(count))).alias("leq"),
            percentile(10).alias("background"),
            percentile(90).alias("loud"),
        )
    )


def compute_congestion_profile(
    observations: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Compute each block's mean traffic by hour of day for weekdays and weekends, and flag the peak hour."""
    rank_window = Window.partitionBy(*BLOCK_KEYS, "weekend").orderBy(
        round_for_comparison("mean_vehicles").desc(), "hour_of_day"
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        with_block(filter_valid_readings(observations, sensors, "vehicles"))
        .groupBy(*BLOCK_KEYS, is_weekend().alias("weekend"), hour_of_day())
        .agg(F.count("*").alias("readings"), avg("value_hrf").alias("mean_vehicles"))
        .withColumns(
            {
                "load_ratio": try_divide(
                    "mean_vehicles", avg("mean_vehicles").over(full_window)
                ),
                "is_peak": row_number().over(rank_window) == 1,
            }
        )
    )


def score_livability(observations: DataFrame, sensors: DataFrame) -> DataFrame:
    """Score each block on heat, air, noise and congestion by percentile rank (the share of blocks with a lower mean).

    ``burden`` is the mean of a block's available percentile ranks; lower is better.
    """
    block_means = checkpoint(
        compute_block_means(
            filter_valid_readings(observations, sensors, *LIVABILITY_MEASURES.values()),
            "sensor_measure",
        )
    )
    ranked = count_below(
        block_means, ["sensor_measure"], round_for_comparison("level"), range_width=0.01
    )
    percentile_rank = col("below") / col("count")
    return (
        summary_join(
            ranked, block_means.groupBy("sensor_measure").count(), ["sensor_measure"]
        )
        .groupBy(*BLOCK_KEYS)
        .agg(
            *(
                F.max(when(col("sensor_measure") == measure, percentile_rank)).alias(
                    name
                )
                for name, measure in LIVABILITY_MEASURES.items()
            ),
            avg(percentile_rank).alias("burden"),
        )
    )


def compute_correlations(
    observations: DataFrame,
    sensors: DataFrame,
    measures: Sequence[str] = CORRELATED_MEASURES,
    min_hours: int = 24,
) -> DataFrame:
    """Compute pairwise Pearson correlations of hourly means per area; null if either measure is constant."""
    pairs = [
        struct(
            lit(a).alias("measure_a"),
            lit(b).alias("measure_b"),
            col(a).alias("a"),
            col(b).alias("b"),
        )
        for a, b in combinations(measures, 2)
    ]
    both_vary = (
        round_for_comparison(F.min("a")) < round_for_comparison(F.max("a"))
    ) & (round_for_comparison(F.min("b")) < round_for_comparison(F.max("b")))
    return (
        filter_valid_readings(observations, sensors, *measures)
        .filter(all_not_null("community_area"))
        .groupBy("community_area", hour_start())
        .agg(*build_mean_aggregates(measures))
        .select("community_area", inline(array(pairs)))
        .filter(all_not_null("a", "b"))
        .groupBy("community_area", "measure_a", "measure_b")
        .agg(
            F.count("*").alias("hours"),
            when(
                both_vary, covar_pop("a", "b") / (stddev_pop("a") * stddev_pop("b"))
            ).alias("correlation"),
        )
        .filter(col("hours") >= min_hours)
    )
