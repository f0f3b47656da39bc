"""Helpers that stage dataset tables in new scratch folders, in the format each job expects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.operators.partitioning import ensure_parallelism
from kerbwatch.session import new_scratch_path
from kerbwatch.sources.digest_files import READINGS_FILE, DigestFolder
from kerbwatch.streaming.batches import Schedule
from kerbwatch.warehouse.catalog import Warehouse
from kerbwatch.warehouse.facts import CHUNK_SECONDS
from kerbwatch.warehouse.loads import Load

EXPORT_LOAD = Load("dataset export")
TOPIC_LOAD = Load("retained topic")


def create_warehouse(
    spark: SparkSession, chunk_seconds: int = CHUNK_SECONDS, **tables: DataFrame
) -> Warehouse:
    """Create a scratch warehouse with copies of the given ``observations``, ``nodes`` or ``sensors``."""
    warehouse = Warehouse.scratch(spark, chunk_seconds)
    for table_name, df in tables.items():
        getattr(warehouse, table_name).append_bulk(df, EXPORT_LOAD)
    return warehouse


def create_digest_folder(file_name: str, df: DataFrame) -> DigestFolder:
    """Create a scratch digest folder and write ``df`` as one of its CSV files."""
    digest = DigestFolder(df.sparkSession, new_scratch_path(df.sparkSession))
    return digest.write(
        file_name, ensure_parallelism(df) if file_name == READINGS_FILE else df
    )


def available_now_schedule(spark: SparkSession) -> Schedule:
    """Return a streaming schedule with a new checkpoint that processes all available input and then stops."""
    return Schedule(new_scratch_path(spark), interval_seconds=None)
