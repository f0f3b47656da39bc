"""Compare tiled graph algorithms with reference implementations, using small tiles so most work crosses boundaries."""

import itertools
import random
from collections import defaultdict

from pyspark.sql.functions import col, lit

from kerbwatch.operators.components import connected_components, grid_components
from kerbwatch.operators.paths import find_least_cost_routes, find_nearest_source
from tests import brute_force
from tests.builders import make_df
from tests.comparison import assert_same_rows

JOURNEYS_SCHEMA = "map int, from_y int, from_x int, to_y int, to_x int"
COST_GRID_SCHEMA = "map int, cell_y int, cell_x int, cost double"


def make_random_cells(seed: int, density: float, *extents: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        cell
        for cell in itertools.product(*(range(-extent, extent) for extent in extents))
        if rng.random() < density
    ]


def make_hairpin_cells(length: int) -> list[tuple]:
    """Return two parallel rows of cells, at y=0 and y=2, connected only in the last column."""
    return [(y, x) for y in (0, 2) for x in range(length)] + [(1, length - 1)]


def sides(cell: tuple) -> list[tuple]:
    return [
        neighbor
        for neighbor in brute_force.around(cell)
        if neighbor[0] == cell[0] or neighbor[1] == cell[1]
    ]


def group_by_component(pairs) -> set[frozenset]:
    groups = defaultdict(set)
    for member, label in pairs:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def test_components_across_tiles_in_three_dimensions(spark):
    cells = make_random_cells(1, 0.08, 5, 9, 9)
    labelled = grid_components(
        make_df(spark, "t bigint, y int, x int", cells), ["t", "y", "x"], tile_side=4
    ).collect()
    assert len(labelled) == len(cells)
    expected = brute_force.find_connected_components(set(cells), brute_force.around)
    assert group_by_component((row[:3], row.component) for row in labelled) == expected


def test_graph_too_large_for_one_task_is_contracted(spark):
    edges = (
        [(n, n + 1) for n in range(150) if n % 50]
        + [(200, n) for n in range(201, 240)]
        + [(3, 2), (300, 300)]
    )
    labels_df = connected_components(
        make_df(spark, "source bigint, target bigint", edges), edges_per_task=20
    )
    expected = [range(1, 51), range(51, 101), range(101, 151), range(200, 240)]
    assert group_by_component(labels_df.collect()) == set(map(frozenset, expected))


def test_finds_nearest_source_at_any_distance(spark):
    grids = {
        0: make_random_cells(2, 0.7, 7, 7),
        1: make_hairpin_cells(8),
        2: [(0, 0), (0, 1)],
    }
    sources = {0: grids[0][::25], 1: [(0, 0)], 2: []}
    expected = []
    for map_id, cells in grids.items():
        distances = {
            source: brute_force.compute_shortest_path_costs(
                dict.fromkeys(cells, 1), source, sides
            )
            for source in sources[map_id]
        }
        for cell in cells:
            candidates = (
                (costs[cell], *source)
                for source, costs in distances.items()
                if cell in costs
            )
            expected.append(
                (map_id, *cell, *min(candidates, default=(None, None, None)))
            )
    blocks = [
        (map_id, *cell, cell in sources[map_id])
        for map_id, cells in grids.items()
        for cell in cells
    ]
    blocks_df = make_df(spark, "map int, cell_y int, cell_x int, cool boolean", blocks)
    result_df = find_nearest_source(blocks_df, col("cool"), ["map"], tile_side=4)
    assert_same_rows(result_df, expected)


def test_least_cost_routes_with_long_detours_and_unreachable_cells(spark, monkeypatch):
    monkeypatch.setattr("kerbwatch.operators.paths._SEARCHES_PER_SHARD", 8)
    rng = random.Random(3)
    grids = [
        {
            cell: rng.choice((1.0, 1.5, 40.0))
            for cell in [*make_random_cells(4, 0.6, 8, 8), (30, 30)]
        },
        dict.fromkeys(make_hairpin_cells(9), 1.0),
    ]
    journeys = {
        (0, *start, *end)
        for start, end in (rng.sample(list(grids[0]), 2) for _ in range(60))
    }
    journeys |= {
        (0, *min(grids[0]), 30, 30),
        (0, 30, 30, *min(grids[0])),
        (1, 0, 0, 2, 0),
    }
    off_grid = [(0, 99, 99, 30, 30), (1, 0, 0, 1, 0)]
    grid_df = make_df(
        spark,
        COST_GRID_SCHEMA,
        [
            (map_id, *cell, cost)
            for map_id in (0, 1)
            for cell, cost in grids[map_id].items()
        ],
    )

    routes = find_least_cost_routes(
        make_df(spark, JOURNEYS_SCHEMA, [*journeys, *journeys, *off_grid]),
        grid_df,
        ["map"],
        3,
    ).collect()

    assert sorted(row[:5] for row in routes) == sorted(journeys)
    for row in routes:
        min_cost = brute_force.compute_shortest_path_costs(
            grids[row.map], row[1:3]
        ).get(row[3:5])
        brute_force.assert_least_cost_route(row, grids[row.map], min_cost)


def test_empty_grid_returns_no_rows(spark):
    grid_df = make_df(spark, COST_GRID_SCHEMA)
    assert grid_components(grid_df, ["cell_y", "cell_x"]).isEmpty()
    assert find_nearest_source(grid_df, lit(True)).isEmpty()
    assert find_least_cost_routes(
        make_df(spark, JOURNEYS_SCHEMA, [(0, 1, 1, 2, 2)]), grid_df
    ).isEmpty()
