"""The city grid: blocks 0.01 degrees wide, indexed by ``cell_y`` and ``cell_x``."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from kerbwatch.functions.columns import all_of
from kerbwatch.functions.times import period_number

BLOCK_KEYS = ("cell_y", "cell_x")
BLOCK_HOUR_KEYS = (*BLOCK_KEYS, "hour_ts")
BLOCKS_PER_DEGREE = 100
TILE_KEYS = ("tile_y", "tile_x")
TILE_SIDE = 32


def offsets_within(max_squared_distance: int) -> list[tuple[int, int]]:
    """Return all (dy, dx) offsets within ``max_squared_distance``, including (0, 0)."""
    deltas = range(-max_squared_distance, max_squared_distance + 1)
    return [
        (dy, dx)
        for dy in deltas
        for dx in deltas
        if dy * dy + dx * dx <= max_squared_distance
    ]


VON_NEUMANN_OFFSETS = offsets_within(1)
MOORE_OFFSETS = offsets_within(2)


def has_valid_coordinates() -> Column:
    """Return whether ``lat`` and ``lon`` are in range. Null and NaN are not valid."""
    return col("lat").between(-90, 90) & col("lon").between(-180, 180)


def cell_of(degrees: Column) -> Column:
    """Return a coordinate's block index, rounding half away from zero. Exact for decimal inputs."""
    scaled = degrees * BLOCKS_PER_DEGREE
    half = lit(Decimal("0.5"))
    return when(degrees >= 0, scaled + half).otherwise(scaled - half).cast("int")


def with_block(df: DataFrame) -> DataFrame:
    """Filter to rows with valid coordinates and add their block keys."""
    return df.filter(has_valid_coordinates()).withColumns(
        {"cell_y": cell_of(col("lat")), "cell_x": cell_of(col("lon"))}
    )


def replicate_to_offsets(
    df: DataFrame,
    offsets: Sequence[tuple[int, int]],
    position_cols: Sequence[str] = BLOCK_KEYS,
) -> DataFrame:
    """Replicate each row once per offset, shifting its position and adding the offset as ``dy`` and ``dx``.

    Grouping the result by position aggregates each neighbourhood without a self-join.
    """
    offset_structs = ", ".join(
        f"named_struct('dy', {dy}, 'dx', {dx})" for dy, dx in offsets
    )
    y_col, x_col = position_cols
    return df.select("*", expr(f"inline(array({offset_structs}))")).withColumns(
        {y_col: col(y_col) + col("dy"), x_col: col(x_col) + col("dx")}
    )


def squared_offset() -> Column:
    """Return the squared offset of a ``replicate_to_offsets`` row: 0 if unshifted, 1 if orthogonal, 2 if diagonal."""
    return col("dy") * col("dy") + col("dx") * col("dx")


def replicate_to_tiles(df: DataFrame, radius: int) -> DataFrame:
    """Assign each row to the square tile containing its block and replicate it to tiles within ``radius`` blocks.

    Each tile then holds the full neighbourhood of its blocks, and only rows near a boundary are replicated.
    """
    for tile_col, cell_col in zip(TILE_KEYS, BLOCK_KEYS):
        tile_bounds = (
            period_number(col(cell_col) + shift, TILE_SIDE)
            for shift in (-radius, radius)
        )
        df = df.withColumn(tile_col, explode(sequence(*tile_bounds)))
    return df


def in_own_tile() -> Column:
    """Return whether a row's block is inside the tile assigned by ``replicate_to_tiles``."""
    return all_of(
        period_number(cell, TILE_SIDE) == col(tile)
        for tile, cell in zip(TILE_KEYS, BLOCK_KEYS)
    )
