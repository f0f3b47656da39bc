"""Streaming deduplication of readings, regardless of how late a duplicate arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbwatch.functions.columns import all_not_null
from kerbwatch.functions.times import DAY
from kerbwatch.ingest import messages
from kerbwatch.operators.joins import lookup_join, null_safe_anti_join
from kerbwatch.schemas import READING_COLUMNS
from kerbwatch.streaming.job import StreamingJob, get_batch_hours, read_hours
from kerbwatch.warehouse.catalog import Warehouse
from kerbwatch.warehouse.loads import Load
from kerbwatch.warehouse.table import Slicing


class DistinctReadings(StreamingJob):
    """Deduplicates against the output table. Duplicates share a ``ts``, so only the batch's hours are scanned."""

    def __init__(self, warehouse: Warehouse, slice_seconds: int = DAY):
        self.table = warehouse.table(
            "distinct_readings",
            "ts bigint, node_id string, sensor_path string, value_hrf double",
            Slicing("ts", slice_seconds),
        )

    def prepare(self, topic_messages: DataFrame) -> DataFrame:
        return (
            messages.parse(topic_messages)
            .filter(all_not_null("ts", "node_id", "sensor_path"))
            .select(*READING_COLUMNS)
        )

    def apply(self, batch: DataFrame, load: Load) -> None:
        batch_keys = batch.select("node_id", "ts").distinct()
        existing = read_hours(self.table, get_batch_hours(batch), without=load)
        candidates = lookup_join(existing, batch_keys, batch_keys.columns, "left_semi")
        self.table.append_batch(
            null_safe_anti_join(batch.distinct(), candidates, READING_COLUMNS), load
        )

    def read(self) -> DataFrame:
        return self.table.read()
