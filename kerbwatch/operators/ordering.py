"""Running totals, running maxima and ranks over a whole table, without a single-partition sort.

The caller supplies nested range buckets over the sort order, from coarse to fine, such as hour and
then second. Each of the finest buckets is sorted independently, and its offset is computed
recursively from the bucket totals. Only the totals of the coarsest buckets go to a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, rint

from kerbwatch.operators.joins import summary_join


def sum_before(
    df: DataFrame,
    value: Column,
    order_by: Sequence[str],
    buckets: Sequence[Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``: the sum of ``value`` over preceding rows with the same ``keys``, or 0 if there are none."""

    def null_safe_add(left: Column, right: Column) -> Column:
        return coalesce(left, lit(0)) + coalesce(right, lit(0))

    return _running_aggregate(df, value, order_by, buckets, keys, F.sum, null_safe_add)


def max_before(
    df: DataFrame, value: Column, order_by: Sequence[str], buckets: Sequence[Column]
) -> DataFrame:
    """Add ``before``: the maximum ``value`` over preceding rows, or null if there are none."""
    return _running_aggregate(df, value, order_by, buckets, (), F.max, greatest)


def count_below(
    df: DataFrame, keys: Sequence[str], value: Column, range_width: float
) -> DataFrame:
    """Add ``below``: the number of rows with the same ``keys`` and a strictly smaller ``value``.

    Equal values are aggregated before sorting, so any number of ties adds only one row to the sort.
    """
    values_df = df.withColumn("_rank_value", value)
    counts = values_df.groupBy(*keys, "_rank_value").count()
    buckets = [rint(col("_rank_value") / range_width)]
    ranks = sum_before(counts, col("count"), ["_rank_value"], buckets, keys).select(
        *keys, "_rank_value", col("before").alias("below")
    )
    return summary_join(values_df, ranks, [*keys, "_rank_value"]).drop("_rank_value")


def _running_aggregate(
    df: DataFrame,
    value: Column,
    order_by: Sequence[str],
    buckets: Sequence[Column],
    keys: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    def prefix_scan(
        level_df: DataFrame, bucket_names: list[str], level_order: Sequence[str]
    ) -> DataFrame:
        group_keys = [*keys, *bucket_names]
        window = (
            Window.partitionBy(*group_keys)
            .orderBy(*level_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        local_prefix = aggregate("_value").over(window)
        if not bucket_names:
            return level_df.withColumn("before", local_prefix)
        totals = level_df.groupBy(*group_keys).agg(aggregate("_value").alias("_value"))
        offsets = prefix_scan(totals, bucket_names[:-1], bucket_names[-1:]).select(
            *group_keys, "before"
        )
        return level_df.join(offsets, group_keys, "left").withColumn(
            "before", combine(col("before"), local_prefix)
        )

    bucket_cols = {f"_range_{depth}": column for depth, column in enumerate(buckets)}
    return prefix_scan(
        df.withColumns({**bucket_cols, "_value": value}), list(bucket_cols), order_by
    ).select(*df.columns, "before")
