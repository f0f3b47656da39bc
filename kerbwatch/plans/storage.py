"""Warehouse setup, loading and maintenance plans. Each runs on a scratch copy of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from kerbwatch.digest import records
from kerbwatch.functions.times import epoch_seconds
from kerbwatch.ingest import messages, topic_loads
from kerbwatch.plans.staging import TOPIC_LOAD, create_warehouse
from kerbwatch.sources.dataset import Dataset
from kerbwatch.warehouse import dimensions, maintenance
from kerbwatch.warehouse.catalog import Warehouse
from kerbwatch.warehouse.facts import CHUNK_SECONDS
from kerbwatch.warehouse.summaries import HourlyRollup


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a populated warehouse and list the columns of its three empty tables."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(
        spark,
        observations=dataset.observations(),
        sensors=dataset.sensors(),
        nodes=dataset.nodes(),
    )
    warehouse.reset()
    return warehouse.describe()


def insert_nodes_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new nodes from the digest and return the node dimension."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark, nodes=dataset.nodes())
    load = dimensions.insert_nodes(
        warehouse, records.stage_nodes(dataset.digest_nodes())
    )
    return dimensions.read_with_inserted_flag(warehouse.nodes, load)


def upsert_node_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each node's last digest record and return the node dimension."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark, nodes=dataset.nodes())
    return dimensions.upsert_nodes(
        warehouse, records.stage_nodes(dataset.digest_nodes())
    )


def insert_sensors_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert sensors from digest subsystems with no key violations and return the sensor dimension."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark, sensors=dataset.sensors())
    load = dimensions.insert_sensors(
        warehouse, records.stage_sensors(dataset.digest_sensors())
    )
    return dimensions.read_with_inserted_flag(warehouse.sensors, load)


def append_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic's readings without enrichment and count rows per chunk and sensor."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark, observations=dataset.observations())
    topic_loads.append_unenriched(dataset.topic().read(), warehouse, TOPIC_LOAD)
    return (
        warehouse.observations.scan()
        .groupBy("chunk", "sensor_path")
        .agg(
            count("*").alias("row_count"),
            count_if(col("load_id") == TOPIC_LOAD.id).alias("appended"),
            count("vsn").alias("with_vsn"),
            count("value_hrf").alias("with_value"),
            count("hrf_unit").alias("with_unit"),
        )
    )


def time_chunked_write(
    spark: SparkSession, data_dir: str, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """Write the facts partitioned by time chunk and list the chunks."""
    observations_df = Dataset(spark, data_dir).observations()
    return create_warehouse(
        spark, chunk_seconds, observations=observations_df
    ).observations.chunks()


def chunk_range_read(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-08-02T06:00:00",
    end: str = "2024-08-03T18:00:00",
) -> DataFrame:
    """Write the facts partitioned by time chunk and read back the range ``[start, end)``."""
    fact_table = create_warehouse(
        spark, observations=Dataset(spark, data_dir).observations()
    ).observations
    return fact_table.between(epoch_seconds(start), epoch_seconds(end))


def compact_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the fact table and return the deduplicated rows with their original copy counts."""
    fact_table = create_warehouse(
        spark, observations=Dataset(spark, data_dir).observations()
    ).observations
    return maintenance.compact_and_count(fact_table)


def repair_unenriched_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing locations and units from the current dimensions and return the repaired facts."""
    dataset = Dataset(spark, data_dir)
    fact_table = create_warehouse(
        spark, observations=dataset.observations()
    ).observations
    return maintenance.repair(fact_table, dataset.nodes(), dataset.sensors())


def chunk_retention(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-08-03"
) -> DataFrame:
    """Expire the chunks before ``cutoff`` and return their retained daily summary."""
    warehouse = create_warehouse(
        spark, observations=Dataset(spark, data_dir).observations()
    )
    maintenance.expire_chunks(warehouse, epoch_seconds(cutoff))
    return maintenance.read_expired_summary(warehouse)


def hourly_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly rollup, merge in the topic's readings and return the inserted or updated rows."""
    dataset = Dataset(spark, data_dir)
    rollup = HourlyRollup(Warehouse.scratch(spark))
    rollup.rebuild(dataset.observations())
    rollup.merge(
        messages.parse_complete_readings(dataset.topic().read()).withColumnRenamed(
            "node_id", "vsn"
        ),
        TOPIC_LOAD,
    )
    return rollup.changes(TOPIC_LOAD)
