"""Stream-stream joins in which either side may arrive arbitrarily late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from kerbwatch.analytics.readings import PM25, POOR_AIR_THRESHOLD, filter_valid_readings
from kerbwatch.functions.columns import all_not_null
from kerbwatch.functions.grid import BLOCK_KEYS, BLOCK_HOUR_KEYS, with_block
from kerbwatch.functions.times import DAY, MINUTE, hour_start
from kerbwatch.ingest import messages
from kerbwatch.ingest.enrichment import Dimension
from kerbwatch.operators.joins import lookup_join, summary_join
from kerbwatch.operators.series import asof_join
from kerbwatch.schemas import MESSAGE_KEY, READING_COLUMNS
from kerbwatch.streaming.batches import Schedule, start_batches
from kerbwatch.streaming.job import (
    StreamingJob,
    get_batch_hours,
    read_hours,
    join_node_locations,
)
from kerbwatch.warehouse.catalog import Warehouse
from kerbwatch.warehouse.loads import Load
from kerbwatch.warehouse.table import MergeSpec, Slicing

HUMIDITY_MAX_AGE = 30 * MINUTE


class DustHumidityPairs(StreamingJob):
    """As-of joins each PM2.5 message to its node's latest humidity, since humidity biases particulate sensors.

    New humidity readings can only make a match later or larger, so merging by maximum yields the current pair.
    """

    DUST_MESSAGE = (*MESSAGE_KEY, "node_id", "ts", PM25)
    BEST = {
        "humidity_ts": "max(humidity_ts)",
        "humidity": "max(struct(humidity_ts, humidity)).humidity",
    }

    def __init__(
        self,
        warehouse: Warehouse,
        sensors: Dimension,
        max_age: int = HUMIDITY_MAX_AGE,
        slice_seconds: int = DAY,
    ):
        self.sensors = sensors
        self.max_age = max_age
        self.humidity = warehouse.table(
            "humidity_readings",
            "node_id string, ts bigint, value_hrf double",
            Slicing("ts", slice_seconds),
        )
        self.pairs = warehouse.table(
            "dust_humidity_pairs",
            "topic_partition int, topic_offset bigint, node_id string, ts bigint, pm2_5 double, "
            "humidity_ts bigint, humidity double",
            Slicing("ts", slice_seconds),
            fold=MergeSpec(self.DUST_MESSAGE, self.BEST),
        )

    def prepare(self, topic_messages: DataFrame) -> DataFrame:
        return messages.parse_complete_readings(topic_messages).select(
            *MESSAGE_KEY, *READING_COLUMNS
        )

    def apply(self, batch: DataFrame, load: Load) -> None:
        """Join new PM2.5 messages to humidity, and update existing pairs for which the batch has a better match."""
        readings = filter_valid_readings(batch, self.sensors(), PM25, "humidity")
        self.humidity.append_batch(
            readings.filter(col("sensor_measure") == "humidity"), load
        )
        hours = get_batch_hours(readings, later=self.max_age)
        batch_nodes = readings.select("node_id").distinct()

        def filter_to_batch_nodes(df: DataFrame) -> DataFrame:
            return lookup_join(df, batch_nodes, ["node_id"], "left_semi")

        humidity_match = struct("humidity_ts", "humidity")
        new_pm25 = readings.filter(col("sensor_measure") == PM25).withColumnRenamed(
            "value_hrf", PM25
        )
        existing_pairs = filter_to_batch_nodes(
            read_hours(self.pairs, hours, without=load)
        )
        pm25_readings = existing_pairs.select(
            *self.DUST_MESSAGE, humidity_match.alias("before")
        ).unionByName(new_pm25.select(*self.DUST_MESSAGE), allowMissingColumns=True)
        humidity = (
            filter_to_batch_nodes(
                read_hours(self.humidity, hours, earlier=self.max_age)
            )
            .groupBy("node_id", "ts")
            .agg(F.max("value_hrf").alias("humidity"))
        )
        matches = asof_join(
            pm25_readings.select("node_id", "ts").distinct(),
            humidity,
            ["node_id"],
            self.max_age,
        ).select(
            "node_id", "ts", col("latest.ts").alias("humidity_ts"), "latest.humidity"
        )
        paired = summary_join(pm25_readings, matches, ["node_id", "ts"])
        self.pairs.append_batch(
            paired.filter(~humidity_match.eqNullSafe(col("before"))), load
        )

    def read(self) -> DataFrame:
        return self.pairs.read()


def union_readings_and_pings(topic_messages: DataFrame, traces: DataFrame) -> DataFrame:
    """Union both inputs into one stream so that they share a checkpoint. Use ``split`` to separate them."""
    readings = messages.parse_complete_readings(topic_messages).select(*READING_COLUMNS)
    return readings.unionByName(
        traces.filter(all_not_null(*traces.columns)), allowMissingColumns=True
    )


def split(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch from ``union_readings_and_pings`` into readings and pings."""
    is_ping = all_not_null("resident_id")
    pings = batch.filter(is_ping).select("resident_id", "ts", "lat", "lon")
    return batch.filter(~is_ping).select(*READING_COLUMNS), pings


class ResidentAlerts:
    """Emits one alert per resident, block and hour where a visit coincides with PM2.5 above ``POOR_AIR_THRESHOLD``."""

    def __init__(
        self,
        warehouse: Warehouse,
        nodes: Dimension,
        sensors: Dimension,
        slice_seconds: int = DAY,
    ):
        self.nodes = nodes
        self.sensors = sensors
        block_hour_schema = "cell_y int, cell_x int, hour_ts bigint"
        slicing = Slicing("hour_ts", slice_seconds)
        visit_schema = f"resident_id bigint, {block_hour_schema}, first_ping_ts bigint"
        visit_key = ("resident_id", *BLOCK_HOUR_KEYS)
        first_ping_agg = {"first_ping_ts": "min(first_ping_ts)"}
        peak_agg = {"peak": "max(peak)"}
        self.visits = warehouse.table(
            "resident_visits",
            visit_schema,
            slicing,
            fold=MergeSpec(visit_key, first_ping_agg),
        )
        self.poor_air = warehouse.table(
            "poor_air_blocks",
            f"{block_hour_schema}, peak double",
            slicing,
            fold=MergeSpec(BLOCK_HOUR_KEYS, peak_agg),
        )
        self.warnings = warehouse.table(
            "resident_alerts",
            f"{visit_schema}, peak double",
            slicing,
            fold=MergeSpec(visit_key, first_ping_agg | peak_agg),
        )

    def start(
        self, topic_messages: DataFrame, traces: DataFrame, schedule: Schedule
    ) -> StreamingQuery:
        return start_batches(
            union_readings_and_pings(topic_messages, traces), self.apply, schedule
        )

    def apply(self, batch: DataFrame, load: Load) -> None:
        """Join new visits to all PM2.5 exceedances, and existing visits to the new exceedances."""
        readings, pings = split(batch)
        exceedances = filter_valid_readings(
            readings.filter(col("value_hrf") > POOR_AIR_THRESHOLD), self.sensors(), PM25
        )
        exceedances = with_block(join_node_locations(exceedances, self.nodes()))
        new_peaks = exceedances.groupBy(*BLOCK_KEYS, hour_start()).agg(
            F.max("value_hrf").alias("peak")
        )
        new_visits = (
            with_block(pings)
            .groupBy("resident_id", *BLOCK_KEYS, hour_start())
            .agg(F.min("ts").alias("first_ping_ts"))
        )
        self.poor_air.append_batch(new_peaks, load)
        self.visits.append_batch(new_visits, load)

        hours = get_batch_hours(batch)
        new_visit_alerts = summary_join(
            new_visits, read_hours(self.poor_air, hours), BLOCK_HOUR_KEYS, "inner"
        )
        new_peak_alerts = lookup_join(
            read_hours(self.visits, hours, without=load),
            new_peaks,
            BLOCK_HOUR_KEYS,
            "inner",
        )
        self.warnings.append_batch(
            self.warnings.fold(new_visit_alerts.unionByName(new_peak_alerts)), load
        )

    def read(self) -> DataFrame:
        return self.warnings.read()
