"""Pure-Python reference implementations of the graph algorithms."""

from __future__ import annotations

import heapq
import itertools
import math


def around(cell: tuple) -> list[tuple]:
    """Return all neighbors of ``cell``, including diagonal ones, in any number of dimensions."""
    return [
        neighbor
        for neighbor in itertools.product(*((i - 1, i, i + 1) for i in cell))
        if neighbor != cell
    ]


def find_connected_components(vertices: set, neighbors) -> set[frozenset]:
    components, unvisited = set(), set(vertices)
    while unvisited:
        component = [unvisited.pop()]
        for vertex in component:
            discovered = unvisited.intersection(neighbors(vertex))
            unvisited -= discovered
            component.extend(discovered)
        components.add(frozenset(component))
    return components


def compute_shortest_path_costs(
    entry_cost: dict[tuple, float], origin: tuple, neighbors=around
) -> dict[tuple, float]:
    min_costs, queue = {}, [(0, origin)]
    while queue:
        cost, cell = heapq.heappop(queue)
        if cell not in min_costs:
            min_costs[cell] = cost
            for neighbor in neighbors(cell):
                if neighbor in entry_cost and neighbor not in min_costs:
                    heapq.heappush(queue, (cost + entry_cost[neighbor], neighbor))
    return min_costs


def assert_least_cost_route(
    row, entry_cost: dict[tuple, float], min_cost: float | None
) -> None:
    """Assert that the row's route is a valid minimum-cost path between its endpoints, or null if none exists."""
    if min_cost is None:
        assert (row.cost, row.route) == (None, None)
        return
    route = [tuple(map(int, block.split(","))) for block in row.route]
    assert (route[0], route[-1]) == ((row.from_y, row.from_x), (row.to_y, row.to_x))
    assert all(dst in around(src) for src, dst in itertools.pairwise(route))
    assert math.isclose(row.cost, min_cost) and math.isclose(
        sum(entry_cost[block] for block in route[1:]), min_cost
    )
