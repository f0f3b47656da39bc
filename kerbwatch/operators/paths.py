"""Shortest paths over the city grid, exact for any distance.

The grid is partitioned into square tiles. Each task processes one tile and its eight neighbours, so
every pass advances a search by at least one tile. Unfinished searches continue in the next tile.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    explode,
    get,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from kerbwatch.functions.columns import ColumnOrName, as_column
from kerbwatch.functions.grid import (
    BLOCK_KEYS,
    MOORE_OFFSETS,
    replicate_to_offsets,
    squared_offset,
)
from kerbwatch.functions.times import period_number
from kerbwatch.operators import kernels
from kerbwatch.operators.components import grid_components
from kerbwatch.operators.joins import summary_join
from kerbwatch.session import checkpoint, loop_storage

JOURNEY_KEY = ("from_y", "from_x", "to_y", "to_x")

_TILE_KEY = ("tile_y", "tile_x")
_SEARCHES_PER_SHARD = 128
_CELL_BITS = 24
_CELL_OFFSET = 1 << (_CELL_BITS - 1)


def find_nearest_source(
    blocks: DataFrame, is_source: Column, keys: Sequence[str] = (), tile_side: int = 32
) -> DataFrame:
    """Find each block's nearest source and its distance in orthogonal ``moves`` through ``blocks``.

    Blocks with different ``keys`` form independent grids. Ties are broken by the smallest
    ``source_y``, then ``source_x``. All three columns are null if no source is reachable.
    """
    advance_front = kernels.advance_front

    def expand_frontier(window_pdf: pd.DataFrame) -> pd.DataFrame:
        return advance_front(window_pdf, tile_side)[window_pdf["wanted"]]

    active = blocks.select(
        *keys,
        *BLOCK_KEYS,
        when(is_source, _pack_cell(*BLOCK_KEYS)).otherwise(-1).alias("source"),
    )
    with loop_storage(blocks.sparkSession) as materialize:
        active = materialize(active.withColumn("steps", lit(0)))
        is_visited = col("source") >= 0
        visited_dfs = [active.where(is_visited).withColumn("moves", lit(0))]
        while not active.where(is_visited).isEmpty():
            windows = _replicate_to_neighbor_tiles(active, tile_side).withColumn(
                "wanted", (squared_offset() == 0) & ~is_visited
            )
            expanded = windows.groupBy(*keys, *_TILE_KEY).applyInPandas(
                expand_frontier, windows.schema
            )
            expanded = materialize(expanded.select(active.columns))
            moves = col("steps") + (len(visited_dfs) - 1) * tile_side
            visited_dfs.append(expanded.where(is_visited).withColumn("moves", moves))
            active = expanded.where(~is_visited | (col("steps") == tile_side))

        all_blocks = reduce(DataFrame.unionByName, visited_dfs).unionByName(
            active, allowMissingColumns=True
        )
        source_cols = _unpack_cell(
            when(is_visited, col("source")), "source_y", "source_x"
        )
        return checkpoint(all_blocks.select(*keys, *BLOCK_KEYS, "moves", *source_cols))


def find_least_cost_routes(
    journeys: DataFrame,
    cost_grid: DataFrame,
    keys: Sequence[str] = (),
    tile_side: int = 16,
) -> DataFrame:
    """Find the minimum ``cost`` and a ``route`` for each distinct journey between two blocks of ``cost_grid``.

    ``cost_grid`` lists the passable blocks with the positive ``cost`` of entering them from any of
    their eight neighbours; blocks with different ``keys`` form independent grids. A route lists its
    blocks as "cell_y,cell_x", including endpoints. Both columns are null if the endpoints are not connected.

    Journeys with the same origin share one search, which stops expanding once its cost exceeds
    that of its most expensive destination.
    """
    search_keys = [*keys, "origin"]
    with loop_storage(journeys.sparkSession) as materialize:
        cost_grid = materialize(cost_grid.select(*keys, *BLOCK_KEYS, "cost"))
        goals = materialize(_filter_passable_goals(journeys, cost_grid, keys))
        seeds = (
            goals.groupBy(*search_keys)
            .agg(count("*").alias("goals"))
            .select("*", *_unpack_cell("origin", *BLOCK_KEYS))
            .withColumns(
                {"cost": lit(0.0), "bound": lit(float("inf")), "moves": lit("")}
            )
        )
        passes = [
            materialize(_run_search_pass(seeds, cost_grid, goals, keys, tile_side))
        ]
        if not _union_passes_by_kind(passes, kernels.EXIT).isEmpty():
            # Drop unreachable destinations, which would make a search traverse the whole grid.
            reachable_goals = materialize(
                _filter_reachable_goals(goals, cost_grid, keys)
            )
            while not (
                seeds := materialize(
                    _select_next_seeds(passes, reachable_goals, search_keys)
                )
            ).isEmpty():
                passes.append(
                    materialize(
                        _run_search_pass(
                            seeds, cost_grid, reachable_goals, keys, tile_side
                        )
                    )
                )

        candidate_route = when(col("cost").isNotNull(), struct("cost", "moves"))
        return checkpoint(
            _union_passes_by_kind(passes, kernels.GOAL)
            .unionByName(goals, allowMissingColumns=True)
            .groupBy(
                *search_keys, col("cell_y").alias("to_y"), col("cell_x").alias("to_x")
            )
            .agg(F.min(candidate_route).alias("way"))
            .select("*", *_unpack_cell("origin", "from_y", "from_x"))
            .select(
                *keys,
                *JOURNEY_KEY,
                "way.cost",
                _decode_route(col("way.moves")).alias("route"),
            )
        )


def _decode_route(moves: Column) -> Column:
    """Decode a move string into an array of "cell_y,cell_x" blocks, starting at (from_y, from_x)."""
    dy, dx = (lit(list(axis)) for axis in zip(*kernels.MOVES))

    def apply_move(blocks: Column, move: Column) -> Column:
        last = element_at(blocks, -1)
        return array_append(
            blocks, array(last[0] + get(dy, move), last[1] + get(dx, move))
        )

    move_indices = regexp_extract_all(moves, lit("."), 0).cast("array<int>")
    blocks = aggregate(move_indices, array(array("from_y", "from_x")), apply_move)
    return transform(blocks, lambda block: concat_ws(",", block[0], block[1]))


def _union_passes_by_kind(passes: Sequence[DataFrame], kind: int) -> DataFrame:
    return reduce(DataFrame.unionByName, passes).where(col("kind") == kind)


def _pack_cell(y: str, x: str) -> Column:
    """Pack block coordinates into a non-negative integer that preserves (y, x) sort order."""
    return (
        shiftleft(col(y).cast("bigint") + _CELL_OFFSET, _CELL_BITS)
        + col(x)
        + _CELL_OFFSET
    )


def _unpack_cell(packed: ColumnOrName, y: str, x: str) -> list[Column]:
    coords = shiftright(packed, _CELL_BITS), as_column(packed) % (1 << _CELL_BITS)
    return [
        (coord - _CELL_OFFSET).cast("int").alias(name)
        for coord, name in zip(coords, (y, x))
    ]


def _with_tile(blocks: DataFrame, tile_side: int) -> DataFrame:
    return blocks.withColumns(
        {
            tile: period_number(cell, tile_side)
            for tile, cell in zip(_TILE_KEY, BLOCK_KEYS)
        }
    )


def _replicate_to_neighbor_tiles(blocks: DataFrame, tile_side: int) -> DataFrame:
    return replicate_to_offsets(_with_tile(blocks, tile_side), MOORE_OFFSETS, _TILE_KEY)


def _filter_passable_goals(
    journeys: DataFrame, cost_grid: DataFrame, keys: Sequence[str]
) -> DataFrame:
    goals = journeys.select(
        *keys,
        _pack_cell("from_y", "from_x").alias("origin"),
        col("to_y").alias("cell_y"),
        col("to_x").alias("cell_x"),
    ).distinct()
    origins = cost_grid.select(*keys, _pack_cell(*BLOCK_KEYS).alias("origin"))
    return goals.join(cost_grid, [*keys, *BLOCK_KEYS], "left_semi").join(
        origins, [*keys, "origin"], "left_semi"
    )


def _filter_reachable_goals(
    goals: DataFrame, cost_grid: DataFrame, keys: Sequence[str]
) -> DataFrame:
    components = grid_components(cost_grid.select(*keys, *BLOCK_KEYS), BLOCK_KEYS, keys)
    origins = components.select(
        *keys, _pack_cell(*BLOCK_KEYS).alias("origin"), "component"
    )
    return (
        goals.join(origins, [*keys, "origin"])
        .join(components, [*keys, *BLOCK_KEYS, "component"], "left_semi")
        .drop("component")
    )


def _run_search_pass(
    seeds: DataFrame,
    cost_grid: DataFrame,
    goals: DataFrame,
    keys: Sequence[str],
    tile_side: int,
) -> DataFrame:
    """Run one pass of each search over the tile windows around its seeds.

    A window with many searches is split into shards, with its part of the cost grid replicated to each.
    """
    window_keys = [*keys, *_TILE_KEY]
    shard_keys = [*window_keys, "shard"]
    seeds = _with_tile(seeds, tile_side).withColumn("kind", lit(kernels.SEED))
    searches = seeds.select(*window_keys, "origin").distinct()
    shard_counts = searches.groupBy(window_keys).agg(
        ceil(count("origin") / _SEARCHES_PER_SHARD).alias("shards")
    )
    cost_grid = _replicate_to_neighbor_tiles(cost_grid, tile_side).withColumn(
        "kind", lit(kernels.GROUND)
    )
    goals = _replicate_to_neighbor_tiles(goals, tile_side).withColumn(
        "kind", lit(kernels.GOAL)
    )
    origin_shard = array(pmod(xxhash64("origin"), "shards"))
    all_shards = sequence(lit(0), col("shards") - 1)
    input_df = (
        seeds.unionByName(cost_grid, allowMissingColumns=True)
        .unionByName(
            goals.join(searches, searches.columns, "left_semi"),
            allowMissingColumns=True,
        )
        .select(seeds.columns)
        .fillna({"origin": -1, "goals": 0})
    )
    input_df = summary_join(input_df, shard_counts, window_keys, "inner").withColumn(
        "shard",
        explode(
            when(col("kind") == kernels.GROUND, all_shards).otherwise(origin_shard)
        ),
    )
    search_window = kernels.search_window

    def search_shard(key: tuple, shard_pdf: pd.DataFrame) -> pd.DataFrame:
        key_values = dict(zip(shard_keys, key))
        top = (key_values["tile_y"] - 1) * tile_side
        left = (key_values["tile_x"] - 1) * tile_side
        return search_window(shard_pdf, top, left, tile_side).assign(
            **{name: key_values[name] for name in keys}
        )

    schema = input_df.select(
        *keys, "kind", "origin", *BLOCK_KEYS, "cost", "moves"
    ).schema
    return input_df.groupBy(shard_keys).applyInPandas(search_shard, schema)


def _select_next_seeds(
    passes: Sequence[DataFrame], goals: DataFrame, search_keys: Sequence[str]
) -> DataFrame:
    """Return the exits from the latest pass that lower their block's known cost and could still improve a route."""
    infinity = lit(float("inf"))
    bounds = (
        _union_passes_by_kind(passes, kernels.GOAL)
        .unionByName(goals.withColumn("cost", infinity), allowMissingColumns=True)
        .groupBy(*search_keys, *BLOCK_KEYS)
        .agg(F.min("cost").alias("cost"))
        .groupBy(*search_keys)
        .agg(count("*").alias("goals"), F.max("cost").alias("bound"))
    )
    known_costs = (
        _union_passes_by_kind(passes, kernels.BORDER)
        .groupBy(*search_keys, *BLOCK_KEYS)
        .agg(F.min("cost").alias("known"))
    )
    return (
        summary_join(
            _union_passes_by_kind(passes[-1:], kernels.EXIT),
            bounds,
            search_keys,
            "inner",
        )
        .where(col("cost") < col("bound"))
        .join(known_costs, [*search_keys, *BLOCK_KEYS], "left")
        .where(col("cost") < coalesce("known", infinity))
        .drop("known")
    )
