"""The US Environmental Protection Agency's Air Quality Index (AQI), which puts all pollutants on one scale."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from kerbwatch.analytics.air import compute_rolling_means
from kerbwatch.functions.columns import all_not_null
from kerbwatch.functions.numbers import round_for_comparison

# Upper AQI bound of each category. The last category also covers values above its bound.
CATEGORIES = {
    "good": 50,
    "moderate": 100,
    "unhealthy for sensitive groups": 150,
    "unhealthy": 200,
    "very unhealthy": 300,
    "hazardous": 500,
}


class AqiScale(NamedTuple):
    """AQI breakpoints for a pollutant averaged over ``hours`` and truncated to a multiple of ``step``.

    ``ends`` holds each category's upper concentration breakpoint. A scale may cover only some
    categories: it begins at ``first_category`` with concentration ``start`` and may stop before the last.
    """

    measure: str
    hours: int
    step: float
    ends: tuple[float, ...]
    first_category: int = 0
    start: float = 0


# Breakpoints as revised in 2024: particulate matter in ug/m^3, carbon monoxide in ppm and other gases in ppb.
AQI_SCALES = (
    AqiScale("pm2_5", 24, 0.1, (9.0, 35.4, 55.4, 125.4, 225.4, 325.4)),
    AqiScale("pm10", 24, 1, (54, 154, 254, 354, 424, 604)),
    AqiScale("co", 8, 0.1, (4.4, 9.4, 12.4, 15.4, 30.4, 50.4)),
    AqiScale("o3", 8, 1, (54, 70, 85, 105, 200)),
    AqiScale("o3", 1, 1, (164, 204, 404, 604), first_category=2, start=125),
    AqiScale("no2", 1, 1, (53, 100, 360, 649, 1249, 2049)),
    AqiScale("so2", 1, 1, (35, 75, 185, 304)),
    AqiScale("so2", 24, 1, (604, 1004), first_category=4, start=305),
)


def compute_sub_index(scale: AqiScale, concentration: Column) -> Column:
    """Compute the AQI sub-index by piecewise linear interpolation; null below the scale's start.

    The last category is extrapolated. A scale that ends earlier is capped at its final breakpoint,
    above which the pollutant's other scale applies. Negative concentrations are treated as 0.
    """
    fractional_steps = when(concentration < 0, 0.0).otherwise(
        round_for_comparison(concentration / scale.step)
    )
    steps = fractional_steps - fractional_steps % 1
    index_bounds = [-1, *CATEGORIES.values()][scale.first_category :]
    segments = []
    first_step = round(scale.start / scale.step)
    for upper_breakpoint, prev_bound, upper_bound in zip(
        scale.ends, index_bounds, index_bounds[1:]
    ):
        last_step = round(upper_breakpoint / scale.step)
        interpolated = (
            prev_bound
            + 1
            + (steps - first_step)
            * (upper_bound - prev_bound - 1)
            / (last_step - first_step)
        )
        cap = None if upper_bound == index_bounds[-1] else upper_bound
        segments.append(when(steps >= first_step, least(interpolated, lit(cap))))
        first_step = last_step + 1
    index = F.round(coalesce(*reversed(segments)))
    return when(index >= 2**31, 2**31 - 1).otherwise(index).cast("int")


def compute_hourly_aqi(observations: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute the AQI (the highest available sub-index) and the main pollutant per node and hour.

    Ties go to the pollutant whose name sorts last.
    """
    measure = col("sensor_measure")
    averaging_hours = {}
    for scale in AQI_SCALES:
        averaging_hours[scale.measure] = max(
            scale.hours, averaging_hours.get(scale.measure, 1)
        )
    sub_indexes = [
        when(
            measure == scale.measure,
            compute_sub_index(
                scale, col("hour_mean" if scale.hours == 1 else "rolling_mean")
            ),
        )
        for scale in AQI_SCALES
    ]
    *bounded_categories, top_category = CATEGORIES
    category = coalesce(
        *(
            when(col("air_index") <= CATEGORIES[name], name)
            for name in bounded_categories
        ),
        lit(top_category),
    )
    return (
        compute_rolling_means(observations, sensors, averaging_hours)
        .groupBy("vsn", "hour_ts")
        .agg(
            F.max(
                struct(
                    greatest(*sub_indexes).alias("air_index"),
                    measure.alias("main_pollutant"),
                )
            ).alias("worst")
        )
        .select("vsn", "hour_ts", "worst.*")
        .filter(all_not_null("air_index"))
        .withColumn("category", category)
    )
