"""Fact table maintenance: compaction, repair and retention. Each job is safe to interrupt and rerun."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    first,
    monotonically_increasing_id,
    struct,
    when,
)

from kerbwatch.functions.columns import all_of, any_of
from kerbwatch.functions.numbers import finite_or_null, round_coordinate
from kerbwatch.functions.times import DAY, day_start
from kerbwatch.operators.joins import lookup_join
from kerbwatch.schemas import FACT_COLUMNS
from kerbwatch.session import setting, materialize_to_parquet
from kerbwatch.warehouse import summaries
from kerbwatch.warehouse.catalog import Warehouse
from kerbwatch.warehouse.facts import FactTable
from kerbwatch.warehouse.loads import Load
from kerbwatch.warehouse.table import MergeSpec, Partition, Slicing, Table

ROWS_PER_FILE = 1_500_000

_SORT_COLUMNS = ("sensor_path", "ts")
_LOCATION_COLUMNS = ("lat", "lon", "community_area")
_SUMMARY_KEY = ("chunk", "day_ts", "community_area", "sensor_path")
_SUMMARY_SLICE_SECONDS = 30 * DAY
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_FILE_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"


def deduplicate_facts(df: DataFrame) -> DataFrame:
    """Deduplicate identical facts, recording the number of occurrences in ``copies``.

    Facts with a null vsn may come from different nodes, so they are all retained. A single shuffle
    range-partitions by time into about ``ROWS_PER_FILE`` rows per partition, ready to be written.
    """
    num_files = max(math.ceil(df.count() / ROWS_PER_FILE), 1)
    is_missing_vsn = col("vsn").isNull()
    double_cols = [
        name
        for name, data_type in df.select(*FACT_COLUMNS).dtypes
        if data_type == "double"
    ]
    return (
        df.repartitionByRange(num_files, "ts", "vsn", "sensor_path")
        .withColumn("alone", when(is_missing_vsn, monotonically_increasing_id()))
        .groupBy(*FACT_COLUMNS, "alone")
        .agg(
            count("*").alias("copies"),
            struct(*(first(name).alias(name) for name in double_cols)).alias("own"),
        )
        # Grouping normalizes -0.0 to 0.0, so restore the original values of rows exempt from deduplication.
        .withColumns(
            {
                name: when(is_missing_vsn, col("own")[name]).otherwise(col(name))
                for name in double_cols
            }
        )
        .select(*FACT_COLUMNS, "copies")
    )


def compact(facts: FactTable, chunks: Iterable[int] | None = None) -> None:
    """Compact chunks into a few evenly sized files, removing duplicates caused by redelivery.

    The files are sorted by sensor and time, which lets later scans skip most Parquet pages.
    """
    old_partitions = facts.partitions(chunks)
    facts.rewrite(
        old_partitions,
        deduplicate_facts(facts.read(old_partitions)),
        facts.new_load("compaction"),
        _SORT_COLUMNS,
    )


def compact_and_count(
    facts: FactTable, chunks: Iterable[int] | None = None
) -> DataFrame:
    """Like ``compact``, but return the new rows with their ``copies`` count, at the cost of writing them twice."""
    old_partitions = facts.partitions(chunks)
    deduplicated_df = materialize_to_parquet(
        deduplicate_facts(facts.read(old_partitions))
    )
    max_partition_bytes = facts.spark.conf.get(_MAX_PARTITION_BYTES_CONF)
    # Raise the file open cost so Spark doesn't pack many files into one task, which would have to sort them all at once.
    with setting(facts.spark, _FILE_OPEN_COST_CONF, max_partition_bytes):
        facts.rewrite(
            old_partitions, deduplicated_df, facts.new_load("compaction"), _SORT_COLUMNS
        )
    return deduplicated_df


def repair(facts: FactTable, nodes: DataFrame, sensors: DataFrame) -> DataFrame:
    """Backfill missing locations and units from the dimensions, and return the changed rows.

    A location is backfilled only if all its columns are null and exactly one node has the row's vsn.
    Only partitions containing a changed row are rewritten, and their complete rows are not shuffled.
    """
    locations = (
        nodes.groupBy("vsn")
        .agg(
            count("*").alias("nodes"),
            *(F.max(name).alias(name) for name in _LOCATION_COLUMNS),
        )
        .filter(
            (col("nodes") == 1)
            & any_of(col(name).isNotNull() for name in _LOCATION_COLUMNS)
        )
        .withColumns({"lat": round_coordinate("lat"), "lon": round_coordinate("lon")})
        .select("vsn", struct(*_LOCATION_COLUMNS).alias("place"))
    )
    units = sensors.select("sensor_path", col("hrf_unit").alias("unit"))
    is_missing_location = all_of(col(name).isNull() for name in _LOCATION_COLUMNS)
    is_missing_unit = col("hrf_unit").isNull()
    is_incomplete = is_missing_location | is_missing_unit

    incomplete_df = facts.scan(facts.partitions()).filter(is_incomplete)
    repaired_df = materialize_to_parquet(
        lookup_join(
            lookup_join(incomplete_df, locations, ["vsn"]), units, ["sensor_path"]
        )
        .withColumns(
            {
                "changed": (is_missing_location & col("place").isNotNull())
                | (is_missing_unit & col("unit").isNotNull()),
                "hrf_unit": coalesce("hrf_unit", "unit"),
                **{
                    name: when(is_missing_location, col("place")[name]).otherwise(
                        col(name)
                    )
                    for name in _LOCATION_COLUMNS
                },
            }
        )
        .drop("place", "unit")
    )
    changed_df = repaired_df.filter("changed")
    affected_partitions_df = changed_df.select("chunk", "load_id").distinct()
    if old_partitions := [Partition(*row) for row in affected_partitions_df.collect()]:
        complete_df = facts.read(old_partitions).filter(~is_incomplete)
        replacement_df = repaired_df.join(
            broadcast(affected_partitions_df),
            affected_partitions_df.columns,
            "left_semi",
        ).select(*FACT_COLUMNS)
        facts.rewrite(
            old_partitions,
            complete_df.unionByName(replacement_df),
            facts.new_load("repair"),
        )
    return changed_df.select(*FACT_COLUMNS)


def expire_chunks(warehouse: Warehouse, cutoff_ts: int) -> None:
    """Roll up chunks entirely before ``cutoff_ts`` into the daily summary, then drop them.

    Late-arriving facts for an expired chunk are added to its summary on the next run.
    """
    facts = warehouse.observations
    summary_table = _get_expired_days_table(warehouse)
    first_retained_chunk = cutoff_ts // facts.slice_size
    while expired_partitions := facts.hold(
        [
            partition
            for partition in facts.partitions()
            if partition.slice < first_retained_chunk
        ]
    ):
        daily_stats = (
            facts.scan(expired_partitions)
            .groupBy("chunk", day_start(), "community_area", "sensor_path")
            .agg(
                count("*").alias("row_count"),
                *summaries.aggregate_statistics(finite_or_null("value_hrf")),
            )
        )
        summary_table.append_batch(daily_stats, Load(f"expiry of {expired_partitions}"))
        facts.discard()


def read_expired_summary(warehouse: Warehouse) -> DataFrame:
    """Return summary statistics for the expired chunks per day, community area and sensor."""
    summary_table = _get_expired_days_table(warehouse)
    partitions = summary_table.partitions()
    loads_per_slice = Counter(partition.slice for partition in partitions)
    # Keys are unique within a load, so only slices written by multiple loads need a shuffle to merge them.
    daily_stats = summary_table.scan(
        [partition for partition in partitions if loads_per_slice[partition.slice] == 1]
    ).select(summary_table.columns)
    if partitions_to_merge := [
        partition for partition in partitions if loads_per_slice[partition.slice] > 1
    ]:
        daily_stats = daily_stats.unionByName(summary_table.read(partitions_to_merge))
    return daily_stats.select(
        *_SUMMARY_KEY,
        "row_count",
        "readings",
        summaries.mean_value(),
        "min_value",
        "max_value",
    )


def _get_expired_days_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "expired_days",
        "chunk bigint, day_ts bigint, community_area string, sensor_path string, "
        f"row_count bigint, {summaries.STATISTICS_SCHEMA}",
        Slicing("day_ts", _SUMMARY_SLICE_SECONDS),
        fold=MergeSpec(
            _SUMMARY_KEY,
            {"row_count": "sum(row_count)", **summaries.STATISTICS_MERGE_EXPRS},
        ),
    )
