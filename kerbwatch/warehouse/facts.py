"""The fact table: enriched readings, partitioned into chunks by event time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, try_multiply

from kerbwatch import schemas
from kerbwatch.session import scans_of_at_most
from kerbwatch.warehouse.loads import Load
from kerbwatch.warehouse.table import Slicing, Table

CHUNK_SECONDS = 1_800_000
BYTES_PER_WRITER = 16 << 20


class FactTable(Table):
    """A table with no primary key. Late and duplicate readings are retained in the chunk for their ``ts``."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        chunk_seconds: int = CHUNK_SECONDS,
        keep_seconds: float = 0,
    ):
        if chunk_seconds < 1:
            raise ValueError("a chunk must be at least one second wide")
        slicing = Slicing("ts", chunk_seconds, "chunk")
        super().__init__(
            spark,
            name,
            schemas.OBSERVATIONS,
            slicing,
            ("ts", "sensor_path"),
            keep_seconds=keep_seconds,
        )

    def between(self, start_ts: int, end_ts: int) -> DataFrame:
        """Return the facts with ``start_ts <= ts < end_ts``. Other chunks are pruned before file listing."""
        first_chunk = start_ts // self.slice_size
        last_chunk = (end_ts - 1) // self.slice_size
        df = self.scan(
            [
                partition
                for partition in self.partitions()
                if first_chunk <= partition.slice <= last_chunk
            ]
        )
        is_in_range = (
            col("chunk").between(first_chunk, last_chunk)
            & (col("ts") >= start_ts)
            & (col("ts") < end_ts)
        )
        return df.filter(is_in_range).select(self.columns)

    def chunks(self) -> DataFrame:
        """Return one row per chunk with its start time, row count, event-time range and distinct node count."""
        return (
            self.scan()
            .groupBy(
                "chunk", try_multiply("chunk", lit(self.slice_size)).alias("start_ts")
            )
            .agg(
                count("*").alias("row_count"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                count_distinct("vsn").alias("node_count"),
            )
        )

    def _write(self, df: DataFrame, load: Load, sort_by: Sequence[str] = ()) -> None:
        # A few skewed clocks can push a task past its open-writer limit, forcing it to sort its remaining rows.
        # Facts are about 40x larger in the sort than in Parquet, so Spark's default input partition size is too large.
        with scans_of_at_most(df.sparkSession, BYTES_PER_WRITER):
            super()._write(df, load, sort_by)
