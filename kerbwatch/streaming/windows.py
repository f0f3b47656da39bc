"""Streaming aggregates over event-time windows. Late readings update their windows with no lateness limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, try_subtract

from kerbwatch.analytics.readings import PM25, is_poor_air, filter_valid_readings
from kerbwatch.functions.columns import all_not_null
from kerbwatch.functions.grid import BLOCK_KEYS, with_block
from kerbwatch.functions.times import DAY, HOUR, MINUTE, period_start
from kerbwatch.ingest.enrichment import Dimension
from kerbwatch.streaming.job import StreamingJob, join_node_locations
from kerbwatch.warehouse.catalog import Warehouse
from kerbwatch.warehouse.loads import Load
from kerbwatch.warehouse.summaries import (
    STATISTICS_MERGE_EXPRS,
    STATISTICS_SCHEMA,
    HourlyRollup,
    mean_value,
    aggregate_statistics,
)
from kerbwatch.warehouse.table import MergeSpec, Slicing

SLIDE_SECONDS = 15 * MINUTE


class BlockWindows(StreamingJob):
    """Aggregate each measure per block over 15-minute tumbling windows for a live map."""

    KEY = (*BLOCK_KEYS, "sensor_measure", "window_ts")

    def __init__(
        self,
        warehouse: Warehouse,
        nodes: Dimension,
        sensors: Dimension,
        slice_seconds: int = DAY,
    ):
        self.nodes = nodes
        self.sensors = sensors
        self.table = warehouse.table(
            "block_windows",
            f"cell_y int, cell_x int, sensor_measure string, window_ts bigint, {STATISTICS_SCHEMA}",
            Slicing("window_ts", slice_seconds),
            fold=MergeSpec(self.KEY, STATISTICS_MERGE_EXPRS),
        )

    def apply(self, batch_df: DataFrame, load: Load) -> None:
        window_stats = (
            with_block(
                join_node_locations(
                    filter_valid_readings(batch_df, self.sensors()), self.nodes()
                )
            )
            .withColumn("window_ts", period_start("ts", SLIDE_SECONDS))
            .groupBy(*self.KEY)
            .agg(*aggregate_statistics(col("value_hrf")))
        )
        self.table.append_batch(window_stats, load)

    def read(self) -> DataFrame:
        return self.table.read().select(
            *self.KEY, "readings", mean_value(), "max_value"
        )


class LiveHourlyRollup(StreamingJob):
    """Merge each micro-batch into the warehouse's hourly rollup per node and sensor."""

    def __init__(self, warehouse: Warehouse):
        self.rollup = HourlyRollup(warehouse)

    def apply(self, batch_df: DataFrame, load: Load) -> None:
        self.rollup.merge(batch_df.withColumnRenamed("node_id", "vsn"), load)

    def read(self) -> DataFrame:
        return self.rollup.read()


class SlidingAirMeans(StreamingJob):
    """Compute mean PM2.5 per community area over one-hour windows that slide every 15 minutes."""

    KEY = ("community_area", "window_ts")

    def __init__(
        self,
        warehouse: Warehouse,
        nodes: Dimension,
        sensors: Dimension,
        slice_seconds: int = DAY,
    ):
        self.nodes = nodes
        self.sensors = sensors
        self.table = warehouse.table(
            "sliding_air_means",
            f"community_area string, window_ts bigint, {STATISTICS_SCHEMA}",
            Slicing("window_ts", slice_seconds),
            fold=MergeSpec(self.KEY, STATISTICS_MERGE_EXPRS),
        )

    def apply(self, batch_df: DataFrame, load: Load) -> None:
        # Pre-aggregate per slide interval so that only the aggregates are exploded into their four windows.
        partial_stats = (
            join_node_locations(
                filter_valid_readings(batch_df, self.sensors(), PM25), self.nodes()
            )
            .filter(all_not_null("community_area"))
            .groupBy(
                "community_area", period_start("ts", SLIDE_SECONDS).alias("step_ts")
            )
            .agg(*aggregate_statistics(col("value_hrf")))
            .withColumn("earlier", explode(lit(list(range(0, HOUR, SLIDE_SECONDS)))))
            .withColumn("window_ts", try_subtract("step_ts", "earlier"))
            .filter(all_not_null("window_ts"))
        )
        self.table.append_batch(self.table.fold(partial_stats), load)

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .select(*self.KEY, "readings", mean_value())
            .withColumn("poor", is_poor_air("mean_value"))
        )
