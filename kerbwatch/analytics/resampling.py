"""Hourly resampling of irregular time series, and downsampling for charts."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lead,
    lit,
    pandas_udf,
    pmod,
    sequence,
    sort_array,
    stack,
    struct,
    transform,
    when,
)

from kerbwatch.analytics.readings import (
    SERIES_KEYS,
    build_sensor_encoding,
    deduplicate_series_points,
    filter_valid_readings,
)
from kerbwatch.functions.columns import all_not_null
from kerbwatch.functions.times import DAY, HOUR, hour_start, period_number

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINTS_PER_CHUNK = 20_000
MAX_FRONTIER_POINTS = 32

_FIRST_LOOK, _LONGEST_LOOK = 16, 4096
# A larger value would waste memory when a partition holds only one hour of each series.
_HOURS_PER_ROW = 3


def resample_hourly(
    observations: DataFrame, sensors: DataFrame, max_gap_hours: int = 6
) -> DataFrame:
    """Compute hourly means per sensor, linearly interpolating short gaps and flagging them as ``filled``."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("hour")
    hour, step = col("hour"), col("step")
    hours_to_next = lead(hour).over(series_window) - hour
    interpolated = col("mean") + (col("next_mean") - col("mean")) * step / col("steps")
    encoded_path, decoded_path = build_sensor_encoding(sensors)
    # An integer ID is cheaper to shuffle than a path. Join it to the readings via the otherwise unused measure column.
    encoded_sensors = sensors.where(all_not_null("sensor_measure")).withColumn(
        "sensor_measure", encoded_path
    )
    readings = filter_valid_readings(observations, encoded_sensors).where(
        all_not_null("vsn")
    )
    return (
        _compute_hourly_means(readings.withColumn("sensor_path", col("sensor_measure")))
        .withColumns(
            {
                "next_mean": lead("mean").over(series_window),
                "steps": when(
                    hours_to_next <= max_gap_hours + 1, hours_to_next
                ).otherwise(1),
            }
        )
        .withColumn("step", explode(sequence(lit(0), col("steps") - 1)))
        .select(
            *SERIES_KEYS,
            ((hour + step) * HOUR).alias("hour_ts"),
            when(step > 0, interpolated).otherwise(col("mean")).alias("hour_value"),
            when(step > 0, 0).otherwise(col("readings")).alias("readings"),
            (step > 0).alias("filled"),
        )
        .withColumn("sensor_path", decoded_path)
    )


def downsample_temperatures(
    observations: DataFrame, sensors: DataFrame, tolerance: float = 1.0
) -> DataFrame:
    """Downsample each temperature series with a maximum error of ``tolerance`` degrees."""
    return downsample(
        deduplicate_series_points(
            filter_valid_readings(observations, sensors, "temperature")
        ),
        tolerance,
    )


def downsample(
    points: DataFrame, tolerance: float, points_per_stretch: int = POINTS_PER_CHUNK
) -> DataFrame:
    """Downsample each series so that linear interpolation stays within ``tolerance`` of every dropped point.

    Whole days are grouped into chunks of about ``points_per_stretch`` points. Each chunk is
    simplified independently and retains both endpoints.
    """

    @pandas_udf("array<int>")
    def find_retained_indices(times: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series(
            [simplify_polyline(*chunk, tolerance) for chunk in zip(times, values)],
            dtype=object,
        )

    prior_days_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_id = period_number(
        coalesce(F.sum("count").over(prior_days_window), lit(0)), points_per_stretch
    )
    points = points.withColumn("day", period_number("ts", DAY))
    chunk_assignments = (
        points.groupBy(*SERIES_KEYS, "day")
        .agg(count("value_hrf").alias("count"))
        .select(*SERIES_KEYS, "day", chunk_id.alias("stretch"))
    )
    return (
        points.join(chunk_assignments, [*SERIES_KEYS, "day"])
        .groupBy(*SERIES_KEYS, "stretch")
        .agg(sort_array(collect_list(struct("ts", "value_hrf"))).alias("points"))
        .withColumn("kept", find_retained_indices("points.ts", "points.value_hrf"))
        .select(
            *SERIES_KEYS, inline(transform("kept", lambda index: col("points")[index]))
        )
    )


def simplify_polyline(
    times: np.ndarray, values: np.ndarray, tolerance: float
) -> list[int]:
    """Return the indices of the points to retain in one chunk.

    Uses breadth-first search to minimize the segment count (Imai and Iri, "Polygonal approximations
    of a curve", 1988). Each step expands only the ``MAX_FRONTIER_POINTS`` farthest newly reached
    points, in one vectorized pass, so a long flat run is scanned a constant number of times.
    """
    predecessors = np.full(len(times), -1)
    frontier = np.array([0])
    while frontier[-1] < len(times) - 1:
        starts, ends = _find_valid_segments(frontier, times, values, tolerance)
        unvisited = predecessors[ends] < 0
        predecessors[ends[unvisited]] = starts[unvisited]
        frontier = np.unique(ends[unvisited])[-MAX_FRONTIER_POINTS:]
    retained_indices = [len(times) - 1]
    while retained_indices[-1]:
        retained_indices.append(int(predecessors[retained_indices[-1]]))
    return retained_indices[::-1]


def _compute_hourly_means(readings: DataFrame) -> DataFrame:
    """Compute the ``mean`` and ``readings`` count per series and ``hour`` index, partitioned by series.

    Keys dominate the row size, so consecutive hours are packed into one row and unpivoted after the shuffle.
    """
    hour = period_number(hour_start(), HOUR)
    offsets = range(_HOURS_PER_ROW)
    hour_offset = pmod(hour, _HOURS_PER_ROW)
    counts = [count_if(col("place") == n).alias(f"readings_{n}") for n in offsets]
    totals = [
        F.sum(when(col("place") == n, col("value_hrf"))).alias(f"total_{n}")
        for n in offsets
    ]
    stack_columns = [
        column
        for n in offsets
        for column in (col("first_hour") + n, f"readings_{n}", f"total_{n}")
    ]
    return (
        readings.withColumns({"first_hour": hour - hour_offset, "place": hour_offset})
        .groupBy(*SERIES_KEYS, "first_hour")
        .agg(*counts, *totals)
        .repartition(*SERIES_KEYS)
        .select(
            *SERIES_KEYS,
            stack(lit(_HOURS_PER_ROW), *stack_columns).alias(
                "hour", "readings", "total"
            ),
        )
        .where(col("readings") > 0)
        .select(
            *SERIES_KEYS,
            "hour",
            (col("total") / col("readings")).alias("mean"),
            "readings",
        )
    )


def _find_valid_segments(
    starts: np.ndarray, times: np.ndarray, values: np.ndarray, tolerance: float
) -> np.ndarray:
    """Find all (start, end) segments that pass within ``tolerance`` of every intermediate point.

    Each point narrows the cone of feasible slopes for longer segments. The scan stops when the cone is empty.
    """
    segments, offset, lookahead = [], 1, _FIRST_LOOK
    starts, cone = starts[:, None], np.full((2, len(starts), 1), -np.inf)
    signs = np.array([1.0, -1.0])[:, None, None]
    while len(starts):
        ends = np.minimum(
            starts + np.arange(offset, offset + lookahead), len(times) - 1
        )
        # View as unsigned so that the difference is correct even if the int64 subtraction overflows.
        time_deltas = (times[ends] - times[starts]).view(np.uint64).astype(float)
        value_deltas = signs * (values[ends] - values[starts])
        # Track the minimum slope and the negated maximum. A point's own bounds never exclude its own slope.
        cone = np.maximum(
            np.maximum.accumulate((value_deltas - tolerance) / time_deltas, axis=2),
            cone,
        )
        rows, columns = np.nonzero((value_deltas / time_deltas >= cone).all(axis=0))
        segments.append((starts[rows, 0], ends[rows, columns]))
        is_active = (cone[0, :, -1] <= -cone[1, :, -1]) & (ends[:, -1] < len(times) - 1)
        starts = starts[is_active]
        cone = cone[:, is_active, -1:]
        offset = offset + lookahead
        lookahead = min(4 * lookahead, _LONGEST_LOOK)
    return np.hstack(segments)
