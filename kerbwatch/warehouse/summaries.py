"""Mergeable aggregates of readings that can be updated incrementally without rescanning the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, expr, when

from kerbwatch.functions.columns import all_not_null
from kerbwatch.functions.numbers import is_finite, mean_from_totals
from kerbwatch.functions.times import DAY, hour_start
from kerbwatch.operators.partitioning import estimate_partition_count
from kerbwatch.warehouse.catalog import Warehouse
from kerbwatch.warehouse.loads import Load
from kerbwatch.warehouse.table import MergeSpec, Slicing

STATISTICS_SCHEMA = "readings bigint, total double, min_value double, max_value double"
STATISTICS_MERGE_EXPRS = {
    "readings": "sum(readings)",
    "total": "sum(total)",
    "min_value": "min(min_value)",
    "max_value": "max(max_value)",
}


def aggregate_statistics(value: Column) -> list[Column]:
    """Return count, sum, min and max aggregate expressions for ``value``, ignoring nulls."""
    return [
        count(value).alias("readings"),
        F.sum(value).alias("total"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def merge_statistics() -> list[Column]:
    """Return expressions that merge the partial aggregates produced by ``aggregate_statistics``."""
    return [expr(sql).alias(name) for name, sql in STATISTICS_MERGE_EXPRS.items()]


def mean_value() -> Column:
    return mean_from_totals("total", "readings").alias("mean_value")


class HourlyRollup:
    """Count, mean, min and max of the finite readings per node, sensor and hour."""

    KEY = ("vsn", "sensor_path", "hour_ts")

    def __init__(self, warehouse: Warehouse, slice_seconds: int = DAY):
        self.table = warehouse.table(
            "hourly_rollup",
            f"vsn string, sensor_path string, hour_ts bigint, {STATISTICS_SCHEMA}",
            Slicing("hour_ts", slice_seconds),
            fold=MergeSpec(self.KEY, STATISTICS_MERGE_EXPRS),
        )

    def rebuild(self, facts: DataFrame) -> None:
        """Recompute the entire rollup from ``facts``."""
        self.table.replace(self._summarize(facts))

    def merge(self, readings: DataFrame, load: Load) -> None:
        """Merge new or late readings without reading or rewriting existing data. Idempotent per load."""
        self.table.append_batch(self._summarize(readings), load)

    def read(self) -> DataFrame:
        return self.table.read().select(
            *self.KEY, "readings", mean_value(), "min_value", "max_value"
        )

    def changes(self, load: Load) -> DataFrame:
        """Return the rows affected by ``load``, labelled 'inserted' or 'updated'.

        ``load`` must be the most recently merged load.
        """
        affected_slices = [
            partition.slice for partition in self.table.partitions_of(load)
        ]
        is_new = col("load_id") == load.id
        change_type = when(bool_and(is_new), "inserted").when(
            bool_or(is_new), "updated"
        )
        return (
            self._by_key(self.table.scan(self.table.partitions(affected_slices)))
            .agg(*merge_statistics(), change_type.alias("change"))
            .filter(all_not_null("change"))
            .select(
                *self.KEY, "readings", mean_value(), "min_value", "max_value", "change"
            )
        )

    def _summarize(self, readings: DataFrame) -> DataFrame:
        valid_df = readings.filter(
            all_not_null("ts", "vsn", "sensor_path") & is_finite("value_hrf")
        )
        hourly_df = valid_df.select("vsn", "sensor_path", hour_start(), "value_hrf")
        return self._by_key(hourly_df).agg(*aggregate_statistics(col("value_hrf")))

    def _by_key(self, df: DataFrame) -> GroupedData:
        # Repartition first: key cardinality can approach the row count, too high for a scan task to aggregate in memory.
        return df.repartition(estimate_partition_count(df), *self.KEY).groupBy(
            *self.KEY
        )
