"""Interval joins that avoid row fan-out from overlapping periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    dense_rank,
    explode,
    expr,
    greatest,
    lead,
    lit,
    log2,
    sequence,
    struct,
)

from kerbwatch.functions.columns import all_not_null
from kerbwatch.functions.times import DAY, period_number
from kerbwatch.operators.joins import lookup_join
from kerbwatch.operators.ordering import sum_before
from kerbwatch.session import checkpoint

# Sentinels for unbounded periods, outside the range of any four-digit year.
DISTANT_PAST, DISTANT_FUTURE = -(2**40), 2**40

_TIME_BUCKET_SECONDS = 2**30


def flatten_periods(
    periods: DataFrame, keys: Sequence[str], priority: str
) -> DataFrame:
    """Split each key's periods [start_ts, end_ts) into non-overlapping segments.

    Each segment keeps the other columns of the covering period with the highest ``priority``, which
    must be unique. A null end is unbounded; periods with a null start or key are ignored.

    Each key's boundaries are numbered, and each period is assigned to the aligned runs of 1, 2, 4, ...
    segments at its two ends, as in a segment tree. A segment then joins only to the one run per
    level that contains it, instead of to every period with the same key.
    """
    value_columns = [
        priority,
        *(
            name
            for name in periods.columns
            if name not in (*keys, priority, "start_ts", "end_ts")
        ),
    ]
    periods = _filter_valid_periods(periods, keys)
    window = Window.partitionBy(*keys).orderBy("border")
    boundaries = (
        periods.groupBy(*keys, "start_ts", "end_ts")
        .agg(F.max(struct(*value_columns)).alias("period"))
        .select(*keys, "period", explode(array("start_ts", "end_ts")).alias("border"))
        .withColumns(
            {
                "piece": dense_rank().over(window) - 1,
                "next": lead("border").over(window),
            }
        )
        .withColumn(
            "levels",
            ceil(log2(F.max("piece").over(Window.partitionBy(*keys)))).cast("int"),
        )
    )
    tree_level = explode(sequence(lit(0), "levels")).alias("level")

    first_run = expr("shiftright(first_piece + shiftleft(1, level) - 1, level)")
    last_run = expr("shiftright(end_piece, level) - 1")
    runs = (
        boundaries.groupBy(*keys, "period", "levels")
        .agg(F.min("piece").alias("first_piece"), F.max("piece").alias("end_piece"))
        .select("*", tree_level)
        .filter(first_run <= last_run)
        .select(
            *keys, "period", "level", explode(array(first_run, last_run)).alias("run")
        )
        .groupBy(*keys, "level", "run")
        .agg(F.max("period").alias("period"))
    )
    return (
        boundaries.filter(col("next") > col("border"))
        .select(
            *keys,
            col("border").alias("start_ts"),
            col("next").alias("end_ts"),
            "piece",
            tree_level,
        )
        .withColumn("run", expr("shiftright(piece, level)"))
        .join(runs, [*keys, "level", "run"])
        .groupBy(*keys, "start_ts", "end_ts")
        .agg(F.max("period").alias("period"))
        .select(*keys, "start_ts", "end_ts", "period.*")
    )


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping or adjacent periods into contiguous intervals [start_ts, end_ts)."""
    periods = _filter_valid_periods(periods, keys)
    window = Window.partitionBy(*keys).orderBy("start_ts")
    previous_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.groupBy(*keys, "start_ts")
        .agg(F.max("end_ts").alias("end_ts"))
        .withColumn("after_gap", col("start_ts") > previous_max_end)
        .withColumn("stretch", count_if("after_gap").over(window))
        .groupBy(*keys, "stretch")
        .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"))
        .drop("stretch")
    )


def period_join(
    df: DataFrame, periods: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each row on ``keys`` to the period containing its ``ts``. Periods must not overlap within a key."""
    contains_ts = (col("start_ts") <= col("ts")) & (col("ts") < col("end_ts"))
    return lookup_join(df, periods, keys, how, condition=contains_ts)


def filter_within_periods(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the rows whose ``ts`` falls in any period [start_ts, end_ts); a null start or end is unbounded.

    There is no natural join key, so both sides are joined on coarse time buckets.
    """
    bounded = periods.select("start_ts", "end_ts").fillna(
        {"start_ts": DISTANT_PAST, "end_ts": DISTANT_FUTURE}
    )
    buckets = sequence(
        period_number("start_ts", _TIME_BUCKET_SECONDS),
        period_number("end_ts", _TIME_BUCKET_SECONDS),
    )
    merged_periods = checkpoint(
        merge_periods(bounded.withColumn("_era", explode(buckets)), ["_era"])
    )
    bucketed = df.withColumn("_era", period_number("ts", _TIME_BUCKET_SECONDS))
    return period_join(bucketed, merged_periods, ["_era"], "left_semi").drop("_era")


def count_events_in_periods(
    periods: DataFrame, events: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column``, the count of events with ``start_ts <= ts <= end_ts``; a null start or end is unbounded.

    Uses the difference of two running counts to avoid a range join between events and periods.
    """
    bounded = periods.withColumns(
        {
            "_from": coalesce("start_ts", lit(DISTANT_PAST)),
            "_until": coalesce("end_ts", lit(DISTANT_FUTURE)) + 1,
        }
    )
    boundaries = bounded.select(
        explode(array("_from", "_until")).alias("ts"), lit(True).alias("is_mark")
    )
    counts_by_ts = (
        events.filter(col("ts").isNotNull())
        .select("ts", lit(False).alias("is_mark"))
        .union(boundaries)
        .groupBy("ts")
        .agg(
            count_if(~col("is_mark")).alias("events"), F.max("is_mark").alias("is_mark")
        )
    )
    running_counts = sum_before(
        checkpoint(counts_by_ts), col("events"), ["ts"], [period_number("ts", DAY)]
    ).filter("is_mark")
    running_counts = checkpoint(running_counts.select("ts", "before"))
    for bound in ("_from", "_until"):
        bounded = bounded.join(running_counts.toDF(bound, f"_before{bound}"), bound)
    event_count = greatest(col("_before_until") - col("_before_from"), lit(0))
    return bounded.select(*periods.columns, event_count.alias(output_column))


def _filter_valid_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep non-empty periods with non-null keys. Null keys never match and would all shuffle to one task."""
    return periods.fillna({"end_ts": DISTANT_FUTURE}).filter(
        all_not_null(*keys) & (col("start_ts") < col("end_ts"))
    )
