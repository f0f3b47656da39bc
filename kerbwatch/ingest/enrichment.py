"""Convert readings to facts: filter by sensor, round values, and add location and unit."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from kerbwatch.functions.numbers import round_coordinate, round_measurement
from kerbwatch.functions.sensors import AIR_QUALITY_PATHS, path_matches
from kerbwatch.ingest import messages
from kerbwatch.operators.joins import lookup_join
from kerbwatch.schemas import FACT_COLUMNS

# A callable that reads the current snapshot of a dimension, such as ``warehouse.nodes.read``.
Dimension = Callable[[], DataFrame]


def enrich(
    readings: DataFrame,
    nodes: DataFrame,
    sensors: DataFrame,
    node_key: str = "vsn",
    keep_unknown_names: bool = False,
) -> DataFrame:
    """Join readings to the node and sensor dimensions, returning one fact per reading and matching node.

    ``node_key`` is the join key matched against the reading's ``node_id``. Messages use "vsn", which
    replacement hardware may share; digests use "node_id". A reading with no matching node or sensor
    is kept with a null location or unit. An unmatched node's ``vsn`` is also null, unless
    ``keep_unknown_names`` is set.
    """
    locations = nodes.select(
        col(node_key).alias("node_id"),
        "vsn",
        round_coordinate("lat").alias("lat"),
        round_coordinate("lon").alias("lon"),
        "community_area",
    )
    facts = readings.select(
        "ts",
        "node_id",
        "sensor_path",
        round_measurement("value_hrf").alias("value_hrf"),
    )
    facts = lookup_join(facts, locations, ["node_id"])
    facts = lookup_join(
        facts, sensors.select("sensor_path", "hrf_unit"), ["sensor_path"]
    )
    if keep_unknown_names:
        facts = facts.withColumn("vsn", coalesce("vsn", "node_id"))
    return facts.select(*FACT_COLUMNS)


@dataclass(frozen=True)
class Enrichment:
    """Transforms topic messages into facts. Shared by streaming and batch jobs.

    ``paths`` are SQL LIKE patterns for the sensors to keep. Null and out-of-range values are
    retained, as are late and duplicate readings.
    """

    nodes: Dimension
    sensors: Dimension
    paths: Sequence[str] = AIR_QUALITY_PATHS
    keep_unknown_names: bool = False

    def select(self, topic_messages: DataFrame) -> DataFrame:
        """Parse the messages and filter to the configured sensor paths.

        A message without a parseable path could belong to any sensor, so it is kept for quarantine.
        """
        path_filter = path_matches(self.paths) | col("sensor_path").isNull()
        return messages.drop_accepted_payloads(
            messages.parse(topic_messages).filter(path_filter)
        )

    def facts(self, selected_df: DataFrame) -> DataFrame:
        """Build facts from a batch returned by ``select``, using the current dimension snapshots."""
        readings = messages.filter_accepted(selected_df)
        return enrich(
            readings,
            self.nodes(),
            self.sensors(),
            keep_unknown_names=self.keep_unknown_names,
        )

    def __call__(self, topic_messages: DataFrame) -> DataFrame:
        """Transform a batch of messages into facts."""
        return self.facts(self.select(topic_messages))
