"""Ordered operations on time series of any length.

A series is the set of rows that share ``keys``, with at most one row per ``ts``. A plain window
would sort a whole series in one task. Here each series is partitioned by day (at most 86,400 rows)
and sorted independently, and only a few rows per day are combined to handle day boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lag,
    last,
    lead,
    lit,
    pmod,
    struct,
    when,
)

from kerbwatch.functions.times import DAY, period_number, seconds_between
from kerbwatch.session import checkpoint

# Action for each point after the per-day pass: recompute across days, pass through or drop.
_MEND, _PASS_ON, _DROP = range(3)


def with_window_columns(
    points: DataFrame,
    keys: Sequence[str],
    max_offset: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    keep: Column | None = None,
) -> DataFrame:
    """Add window columns that look at most ``max_offset`` points back and ahead in their series.

    Points near a day boundary are recomputed across days, using only the neighbours they need.
    ``keep`` filters the result and excludes unneeded points from the second shuffle. Computed
    values are only included in that shuffle if they are final and their point passes the filter.
    """
    keep = lit(True) if keep is None else keep
    day_window = Window.partitionBy(*keys, "_day").orderBy("ts")
    boundary_window = Window.partitionBy(
        *keys, when(~col("_by_seam"), col("_day"))
    ).orderBy("ts")

    def is_near_boundary(offset: int) -> Column:
        return (
            lag("ts", offset).over(day_window).isNull()
            | lead("ts", offset).over(day_window).isNull()
        )

    action = col("_step")
    recomputed_cols = {
        name: when(action == _MEND, column).otherwise(col(name))
        for name, column in build_columns(boundary_window).items()
    }
    return (
        points.withColumn("_day", period_number("ts", DAY))
        .withColumns(
            {
                **build_columns(day_window),
                "_on_seam": is_near_boundary(max_offset),
                "_by_seam": is_near_boundary(2 * max_offset),
            }
        )
        .filter(col("_by_seam") | keep)
        .withColumn(
            "_step", when(col("_on_seam"), _MEND).when(keep, _PASS_ON).otherwise(_DROP)
        )
        .withColumns(
            {name: when(action == _PASS_ON, col(name)) for name in recomputed_cols}
        )
        .withColumns(recomputed_cols)
        .filter((action != _DROP) & keep)
        .drop("_day", "_on_seam", "_by_seam", "_step")
    )


def label_runs(
    points: DataFrame,
    keys: Sequence[str],
    is_new_run: Callable[[Column, Column], Column],
) -> DataFrame:
    """Sessionize each series, starting a run wherever ``is_new_run(previous_point, point)`` is true.

    Points are structs of the columns other than ``keys``. Adds ``run_start``, the ``ts`` at which
    the point's run began, and ``previous``, the preceding point in the series.
    """
    point = struct(
        "ts", *(name for name in points.columns if name not in (*keys, "ts"))
    )
    day_window = Window.partitionBy(*keys, "_day").orderBy("ts")
    intraday_df = (
        checkpoint(points)
        .withColumn("_day", period_number("ts", DAY))
        .withColumn("previous", lag(point).over(day_window))
        .withColumn("_start", when(is_new_run(col("previous"), point), col("ts")))
    )

    cross_day_window = Window.partitionBy(*keys).orderBy("_day")
    day_starts_run = col("_carried").isNull() | is_new_run(
        col("_carried"), col("_first")
    )
    latest_start = F.max(coalesce("_last_start", "_first_start")).over(
        cross_day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_df = (
        intraday_df.groupBy(*keys, "_day")
        .agg(
            F.min(point).alias("_first"),
            F.max(point).alias("_last"),
            F.max("_start").alias("_last_start"),
        )
        .withColumn("_carried", lag("_last").over(cross_day_window))
        .withColumn("_first_start", when(day_starts_run, col("_first.ts")))
        .select(
            *keys,
            "_day",
            "_carried",
            coalesce("_first_start", latest_start).alias("_carried_start"),
        )
    )
    return (
        intraday_df.withColumn(
            "_start",
            F.max("_start").over(day_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .join(boundary_df, [*keys, "_day"])
        .select(
            *points.columns,
            coalesce("previous", "_carried").alias("previous"),
            coalesce("_start", "_carried_start").alias("run_start"),
        )
    )


def asof_join(
    probes: DataFrame, points: DataFrame, keys: Sequence[str], max_age: int
) -> DataFrame:
    """As-of join each probe row to the latest point in its series from 0 to ``max_age`` seconds earlier.

    The match is added as the struct ``latest``, which is null if there is none. Both sides are
    unioned and sorted once per series and period, which avoids join fan-out.
    Callers must first reduce probes to a fixed number per series and second.
    """
    point = struct(
        "ts", *(name for name in points.columns if name not in (*keys, "ts"))
    )
    period_seconds = max(DAY, max_age)
    period = period_number("ts", period_seconds)
    valid_in_next_period = pmod("ts", period_seconds) >= period_seconds - max_age
    periods = when(valid_in_next_period, array(period, period + 1)).otherwise(
        array(period)
    )
    union_df = points.select(
        *keys, "ts", point.alias("_point"), explode(periods).alias("_period")
    ).unionByName(probes.withColumn("_period", period), allowMissingColumns=True)
    is_probe = col("_point").isNull()
    running_window = (
        Window.partitionBy(*keys, "_period")
        .orderBy("ts", is_probe)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_df.withColumn(
            "latest", last("_point", ignorenulls=True).over(running_window)
        )
        .filter(is_probe)
        .select(
            *probes.columns,
            when(seconds_between("latest.ts", "ts") <= max_age, col("latest")).alias(
                "latest"
            ),
        )
    )
