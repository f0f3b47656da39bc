"""Load the node and sensor dimensions, enforcing their primary keys because Parquet doesn't.

Incoming nodes have the dimension's columns and a ``line_no`` that gives their order of arrival.
Incoming sensors have the dimension's columns and the name of their ``batch``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from kerbwatch import schemas
from kerbwatch.functions.columns import all_of
from kerbwatch.operators.joins import null_safe_anti_join
from kerbwatch.session import checkpoint
from kerbwatch.warehouse.catalog import Warehouse
from kerbwatch.warehouse.loads import Load
from kerbwatch.warehouse.table import Table

log = logging.getLogger(__name__)

_NODE_ATTRIBUTE_COLUMNS = ("vsn", "lat", "lon", "community_area", "description")
_MAX_REPORTED_CONFLICTS = 10


class PrimaryKeyViolation(ValueError):
    """Raised when rows are rejected for violating a table's primary key."""


def get_rejected_nodes_table(warehouse: Warehouse) -> Table:
    """Return the table of incoming nodes rejected for a null ``node_id``."""
    return warehouse.table("rejected_nodes", f"line_no bigint, {schemas.NODES}")


def get_rejected_sensors_table(warehouse: Warehouse) -> Table:
    """Return the table with one row per sensor path that caused its batch to be rejected."""
    return warehouse.table(
        "refused_sensors", "batch string, sensor_path string, error string"
    )


def read_with_inserted_flag(table: Table, load: Load) -> DataFrame:
    """Read the table with an ``inserted`` flag marking the rows written by ``load``."""
    return table.scan().select(
        *table.columns, (col("load_id") == load.id).alias("inserted")
    )


def insert_nodes(warehouse: Warehouse, incoming_df: DataFrame) -> Load:
    """Insert nodes that don't already exist, keeping the first incoming row per ``node_id``."""
    nodes = warehouse.nodes
    get_rejected_nodes_table(warehouse).append_unseen(
        incoming_df.filter(col("node_id").isNull())
    )
    load = nodes.new_load("node inserts")
    nodes.append(
        _deduplicate_nodes(incoming_df, min_by).join(
            nodes.read(), "node_id", "left_anti"
        ),
        load,
    )
    return load


def upsert_nodes(warehouse: Warehouse, incoming_df: DataFrame) -> DataFrame:
    """Upsert the latest incoming row per node and return the merged dimension with a ``change`` column.

    Nulls never overwrite existing values and no node is deleted. Readers see the old table until
    the new one is complete.
    """
    nodes = warehouse.nodes
    get_rejected_nodes_table(warehouse).append_unseen(
        incoming_df.filter(col("node_id").isNull())
    )
    old_partitions = nodes.partitions()
    existing_df = nodes.read(old_partitions).alias("old")
    updates_df = _deduplicate_nodes(incoming_df, max_by).alias("new")
    merged_cols = {
        name: coalesce(f"new.{name}", f"old.{name}") for name in nodes.columns
    }
    change_type = (
        when(col("old.node_id").isNull(), "inserted")
        .when(
            all_of(
                merged_cols[name].eqNullSafe(col(f"old.{name}"))
                for name in _NODE_ATTRIBUTE_COLUMNS
            ),
            "unchanged",
        )
        .otherwise("updated")
    )
    merged_df = checkpoint(
        existing_df.join(
            updates_df, col("old.node_id") == col("new.node_id"), "full"
        ).select(
            *(value.alias(name) for name, value in merged_cols.items()),
            change_type.alias("change"),
        )
    )
    nodes.swap(old_partitions, merged_df, nodes.new_load("node upserts"))
    return merged_df


def insert_sensors(
    warehouse: Warehouse, incoming_df: DataFrame, strict: bool = False
) -> Load:
    """Insert sensors, accepting or rejecting each batch as a whole.

    A batch is rejected if any of its sensor paths is null, already exists or is duplicated in the
    input. Rejections are recorded in the ``refused_sensors`` table and logged as errors. With
    ``strict``, they raise ``PrimaryKeyViolation`` and no batch is inserted.
    """
    sensors = warehouse.sensors
    key_counts = (
        incoming_df.select("sensor_path", lit(False).alias("stored"))
        .union(sensors.read().select("sensor_path", lit(True)))
        .groupBy("sensor_path")
        .agg(count("*").alias("uses"), F.max("stored").alias("stored"))
    )
    error = (
        when(col("sensor_path").isNull(), "incomplete path")
        .when(col("stored"), "already stored")
        .when(col("uses") > 1, "listed twice")
    )
    conflicts = checkpoint(
        incoming_df.join(key_counts, "sensor_path", "left")
        .select("batch", "sensor_path", error.alias("error"))
        .filter(col("error").isNotNull())
        .distinct()
    )

    if reported_conflicts := conflicts.orderBy("batch", "sensor_path").take(
        _MAX_REPORTED_CONFLICTS
    ):
        rejected_table = get_rejected_sensors_table(warehouse)
        rejected_table.append(conflicts, rejected_table.new_load("sensor inserts"))
        details = "; ".join(
            f"batch {row.batch}: {row.sensor_path} ({row.error})"
            for row in reported_conflicts
        )
        message = f"sensor batches refused; {rejected_table.name} lists every offending path, among them {details}"
        if strict:
            raise PrimaryKeyViolation(message)
        log.error(message)

    load = sensors.new_load("sensor inserts")
    sensors.append(null_safe_anti_join(incoming_df, conflicts, ["batch"]), load)
    return load


def _deduplicate_nodes(
    incoming_df: DataFrame, agg_func: Callable[[Column, str], Column]
) -> DataFrame:
    return (
        incoming_df.filter(col("node_id").isNotNull())
        .groupBy("node_id")
        .agg(agg_func(struct(*_NODE_ATTRIBUTE_COLUMNS), "line_no").alias("chosen"))
        .select("node_id", "chosen.*")
    )
