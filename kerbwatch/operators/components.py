"""Connected components of adjacent grid cells and of general graphs."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from kerbwatch.functions.columns import all_of
from kerbwatch.functions.times import period_number
from kerbwatch.operators import kernels
from kerbwatch.operators.joins import summary_join
from kerbwatch.session import checkpoint, loop_storage

TILE_SIDE = 32
EDGES_PER_TASK = 100_000


def grid_components(
    cells: DataFrame,
    axes: Sequence[str],
    keys: Sequence[str] = (),
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Add ``component``, the label of the connected component that each cell belongs to.

    Two cells with the same ``keys`` are adjacent if each of their integer ``axes`` differs by at most
    one. Tiles are labelled independently, with a one-cell halo overlapping the next tiles. Cells
    shared between tiles then link the local components, in a graph far smaller than the grid.
    """
    tile_columns = {f"_tile_{axis}": axis for axis in axes}
    tiled = cells.withColumn("_cell", concat_ws(",", *keys, *axes))
    for name, axis in tile_columns.items():
        tile_index = period_number(axis, tile_side)
        is_boundary = pmod(axis, tile_side) == 0
        tiled = tiled.withColumn(
            name,
            explode(
                when(is_boundary, array(tile_index, tile_index - 1)).otherwise(
                    array(tile_index)
                )
            ),
        )
    label_tile = kernels.label_tile

    def label_local_components(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values(list(axes))
        return tile.assign(vertex=tile["_cell"].to_numpy()[label_tile(tile, axes)])

    schema = tiled.withColumn("vertex", col("_cell")).schema
    labelled = checkpoint(
        tiled.groupBy(*keys, *tile_columns).applyInPandas(
            label_local_components, schema
        )
    )
    is_primary_tile = all_of(
        col(name) == period_number(axis, tile_side)
        for name, axis in tile_columns.items()
    )
    halo_cells = labelled.where(~is_primary_tile).select(
        "_cell", col("vertex").alias("source")
    )
    edges = halo_cells.join(labelled.where(is_primary_tile), "_cell").select(
        "source", col("vertex").alias("target")
    )
    return (
        labelled.where(is_primary_tile)
        .join(connected_components(edges), "vertex", "left")
        .select(*cells.columns, coalesce("component", "vertex").alias("component"))
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return a (vertex, component) row for each vertex with a (source, target) edge to another vertex.

    The graph is contracted until it fits in a single task: each vertex merges into the
    neighbour with the smallest hash, which takes a logarithmic number of iterations even on long
    chains (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with loop_storage(edges.sparkSession) as materialize:
        merge_mappings = []
        edges = materialize(_normalize_edges(edges))
        while edges.count() > edges_per_task:
            merge_mappings.append(
                materialize(_select_merge_targets(edges, seed=len(merge_mappings)))
            )
            edges = materialize(
                _normalize_edges(
                    _relabel_vertices(
                        _relabel_vertices(edges, "source", merge_mappings[-1]),
                        "target",
                        merge_mappings[-1],
                    )
                )
            )

        schema = edges.toDF("vertex", "component").schema
        labels = edges.groupBy().applyInPandas(kernels.label_graph, schema)
        for mapping in reversed(merge_mappings):
            labels = materialize(_relabel_vertices(mapping, "component", labels))
        return checkpoint(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where(col("source") != col("target"))
        .select(
            least("source", "target").alias("source"),
            greatest("source", "target").alias("target"),
        )
        .distinct()
    )


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(column, lit(seed)), col(column).alias("name"))
        for column in ("source", "target")
    ]
    return (
        edges.select(
            explode(array("source", "target")).alias("vertex"),
            least(*endpoints).alias("choice"),
        )
        .groupBy("vertex")
        .agg(F.min("choice")["name"].alias("component"))
    )


def _relabel_vertices(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping = labels.select(
        col("vertex").alias(column), col("component").alias("_name")
    )
    return (
        summary_join(df, mapping, [column])
        .withColumn(column, coalesce("_name", column))
        .select(df.columns)
    )
