"""Partitioning helpers that maintain parallelism and limit the number of rows per task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

ROWS_PER_TASK = 500_000

_MIN_ROWS_PER_TASK = 10_000


def estimate_partition_count(df: DataFrame) -> int:
    """Count the rows in ``df`` and return a partition count that keeps per-task memory bounded.

    Spark sizes partitions by compressed bytes, but readings take about 30x that space in a sort or hash table.
    """
    row_count = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(row_count / ROWS_PER_TASK),
        min(row_count // _MIN_ROWS_PER_TASK, cores),
        1,
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Rebalance a scan that would leave most cores idle, such as a scan of a single gzip file.

    Adaptive query execution picks the partition count, so small inputs are not over-partitioned.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return rebalance(df) if 4 * df.rdd.getNumPartitions() <= cores else df


def rebalance(df: DataFrame) -> DataFrame:
    """Shuffle into evenly sized partitions by row hash, avoiding the sort that round-robin partitioning requires.

    The hash is a separate column so that Spark never treats the result as partitioned by a join key.
    """
    return (
        df.withColumn("_lane", F.hash(*df.columns))
        .hint("rebalance", col("_lane"))
        .drop("_lane")
    )
