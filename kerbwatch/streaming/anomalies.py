"""Streaming z-score anomaly detection against each sensor's historical baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, try_divide

from kerbwatch.analytics.readings import filter_valid_readings
from kerbwatch.functions.columns import all_not_null
from kerbwatch.functions.numbers import round_for_comparison
from kerbwatch.ingest import messages
from kerbwatch.operators.joins import lookup_join
from kerbwatch.schemas import MESSAGE_KEY, READING_COLUMNS
from kerbwatch.streaming.job import StreamingJob
from kerbwatch.warehouse.catalog import Warehouse
from kerbwatch.warehouse.loads import Load


class BaselineAnomalies(StreamingJob):
    """Flags readings more than ``z_threshold`` standard deviations from the baseline mean for their node and sensor."""

    def __init__(self, warehouse: Warehouse, z_threshold: float = 4.0):
        self.deviations = z_threshold
        key_schema = "node_id string, sensor_path string"
        baseline_schema = "base_mean double, base_std double"
        self.baselines = warehouse.table(
            "sensor_baselines", f"{key_schema}, {baseline_schema}"
        )
        self.table = warehouse.table(
            "baseline_anomalies",
            f"topic_partition int, topic_offset bigint, {key_schema}, "
            f"ts bigint, value_hrf double, {baseline_schema}, z_score double",
        )

    def learn(
        self, observations: DataFrame, sensors: DataFrame, min_readings: int = 30
    ) -> None:
        """Store a baseline for each series with at least ``min_readings`` valid readings and nonzero variance."""
        value = col("value_hrf")
        self.baselines.replace(
            filter_valid_readings(observations, sensors)
            .filter(all_not_null("vsn"))
            .groupBy(col("vsn").alias("node_id"), "sensor_path")
            .agg(
                avg(value).alias("base_mean"),
                stddev_samp(value).alias("base_std"),
                ((count("*") >= min_readings) & (F.min(value) < F.max(value))).alias(
                    "is_sound"
                ),
            )
            .filter("is_sound")
        )

    def prepare(self, topic_messages: DataFrame) -> DataFrame:
        return messages.parse_complete_readings(topic_messages).select(
            *MESSAGE_KEY, *READING_COLUMNS
        )

    def apply(self, batch: DataFrame, load: Load) -> None:
        scored = lookup_join(
            batch, self.baselines.read(), ["node_id", "sensor_path"], "inner"
        ).withColumn(
            "z_score", try_divide(col("value_hrf") - col("base_mean"), "base_std")
        )
        self.table.append_batch(
            scored.filter(round_for_comparison(F.abs("z_score")) > self.deviations),
            load,
        )

    def read(self) -> DataFrame:
        return self.table.read()
