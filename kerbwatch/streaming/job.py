"""Base class and helpers for jobs that incrementally update a result table from the topic."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from kerbwatch.functions.columns import any_of
from kerbwatch.functions.times import HOUR, period_number
from kerbwatch.ingest import messages
from kerbwatch.operators.joins import lookup_join
from kerbwatch.schemas import READING_COLUMNS
from kerbwatch.streaming.batches import Schedule, start_batches
from kerbwatch.warehouse.loads import Load
from kerbwatch.warehouse.table import Table

_MAX_PUSHDOWN_RANGES = 64


class StreamingJob(ABC):
    """Base class for jobs whose results are independent of message order, batch boundaries and restarts."""

    def prepare(self, topic_messages: DataFrame) -> DataFrame:
        """Build the input for ``apply``; by default, the readings with all four fields present."""
        return messages.parse_complete_readings(topic_messages).select(*READING_COLUMNS)

    @abstractmethod
    def apply(self, batch: DataFrame, load: Load) -> None:
        """Update the tables with one micro-batch. Must be idempotent for a given load."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(self, topic_messages: DataFrame, schedule: Schedule) -> StreamingQuery:
        return start_batches(self.prepare(topic_messages), self.apply, schedule)


def join_node_locations(readings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Inner join readings to node locations. If nodes share a ``vsn``, use the one with the smallest ``node_id``."""
    locations = (
        nodes.groupBy("vsn")
        .agg(min_by(struct("lat", "lon", "community_area"), "node_id").alias("place"))
        .select(col("vsn").alias("node_id"), "place.*")
    )
    return lookup_join(readings, locations, ["node_id"], "inner")


def get_batch_hours(batch: DataFrame, later: int = 0) -> set[int]:
    """Return the epoch hours of the batch's ``ts`` values, extended by a lookahead of ``later`` seconds."""
    batch_hours = [
        hour for (hour,) in batch.select(period_number("ts", HOUR)).distinct().collect()
    ]
    return {
        hour + offset for hour in batch_hours for offset in range(-(-later // HOUR) + 1)
    }


def is_in_hours(ts_col: str, hours: Collection[int], earlier: int = 0) -> Column:
    """Return whether ``ts_col`` falls in the given epoch ``hours``, extended by a lookback of ``earlier`` seconds.

    Consecutive hours become range filters for Parquet predicate pushdown. Too many ranges fall back to ``isin``.
    """
    hours = _expand_hours(hours, earlier)
    range_starts, range_ends = (
        sorted(hour for hour in hours if hour + step not in hours) for step in (-1, 1)
    )
    if len(range_starts) > _MAX_PUSHDOWN_RANGES:
        return period_number(ts_col, HOUR).isin(sorted(hours))
    return any_of(
        col(ts_col).between(
            max(start * HOUR, -(2**63)), min((end + 1) * HOUR, 2**63) - 1
        )
        for start, end in zip(range_starts, range_ends)
    )


def read_hours(
    table: Table, hours: Collection[int], earlier: int = 0, without: Load | None = None
) -> DataFrame:
    """Read rows matching ``is_in_hours`` from a time-partitioned table, excluding those from the load ``without``."""
    slice_size = table.slice_size
    slices = {
        slice_number
        for hour in _expand_hours(hours, earlier)
        for slice_number in range(
            hour * HOUR // slice_size, ((hour + 1) * HOUR - 1) // slice_size + 1
        )
    }
    partitions = [
        partition
        for partition in table.partitions(slices)
        if not without or partition.load_id != without.id
    ]
    return table.read(partitions).filter(is_in_hours(table.slicing.ts, hours, earlier))


def _expand_hours(hours: Collection[int], earlier: int) -> set[int]:
    return {hour + offset for hour in hours for offset in range(-earlier // HOUR, 1)}
