"""NumPy kernels that process one grid tile within a single task.

Tiles have a fixed size, so these functions only receive a bounded number of blocks. Spark
handles all cross-tile processing.
"""

from __future__ import annotations

import heapq
import itertools
import math
import sys
from collections.abc import Callable, Container, Sequence
from functools import cache, partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Row kinds in the input and output of ``search_window``.
GROUND, SEED, GOAL, EXIT, BORDER = range(5)

# During a search, a route is encoded as one digit per move: the index of its (dy, dx) in this tuple.
MOVES = ((-1, 0), (0, -1), (0, 1), (1, 0), (-1, -1), (-1, 1), (1, -1), (1, 1))


def label_components(
    num_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label vertices 0..num_vertices-1 with the smallest vertex in their connected component."""
    labels = np.arange(num_vertices)
    while not np.array_equal(labels[left], labels[right]):
        endpoint_labels = labels[left], labels[right]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
    return labels


def label_graph(edges: pd.DataFrame) -> pd.DataFrame:
    """Label each vertex of a small graph with the smallest vertex in its connected component."""
    codes, vertices = pd.factorize(
        pd.concat([edges["source"], edges["target"]]), sort=True
    )
    labels = label_components(len(vertices), codes[: len(edges)], codes[len(edges) :])
    return pd.DataFrame({"vertex": vertices, "component": vertices[labels]})


def label_tile(cells: pd.DataFrame, axes: Sequence[str]) -> np.ndarray:
    """Label each cell with the first row position in its component, counting diagonal cells as adjacent."""
    coords = cells[list(axes)].to_numpy(np.int64)
    coords = coords - coords.min(axis=0) + 1
    row_lookup = np.full(coords.max(axis=0) + 2, -1)
    row_lookup[tuple(coords.T)] = np.arange(len(cells))
    offsets = [
        offset
        for offset in itertools.product((-1, 0, 1), repeat=len(axes))
        if offset > (0,) * len(axes)
    ]
    neighbors = np.stack([row_lookup[tuple((coords + offset).T)] for offset in offsets])
    return label_components(
        len(cells), np.nonzero(neighbors >= 0)[1], neighbors[neighbors >= 0]
    )


def peer_medians(
    position: np.ndarray, node: np.ndarray, level: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the samples with at least two peers, and the median peer level for each of them.

    Peers are samples from other nodes in the same 3x3 neighbourhood. ``position`` has three rows:
    map index, y and x. A node has at most one sample per position. Each neighbourhood is sorted
    once and the median lookup skips the node's own samples, which avoids pairwise node comparisons.
    """
    count, sort_order = len(level), np.argsort(level)
    rank = np.argsort(sort_order)
    position = position - position.min(axis=1, keepdims=True) + 1
    shape = position.max(axis=1) + 2
    cell_idx = np.ravel_multi_index(position, shape)
    offsets = np.dot(((0, 0), *MOVES), (shape[2], 1))
    sorted_keys = np.sort(np.add.outer(offsets, cell_idx) * count + rank, axis=None)
    sizes = np.bincount(sorted_keys // count)

    sample_keys = node * shape.prod() + cell_idx
    own_rows = (
        pd.Index(sample_keys)
        .get_indexer(np.add.outer(sample_keys, offsets).ravel())
        .reshape(count, -1)
    )
    is_own = own_rows >= 0
    own_idx = np.full(own_rows.shape, len(sorted_keys))
    own_idx[is_own] = np.searchsorted(
        sorted_keys, cell_idx[np.nonzero(is_own)[0]] * count + rank[own_rows[is_own]]
    )
    start_idx = (np.cumsum(sizes) - sizes)[cell_idx]
    peer_counts = sizes[cell_idx] - is_own.sum(axis=1)
    median_idx = start_idx + np.stack([peer_counts - 1, peer_counts]) // 2
    for skipped_idx in np.sort(own_idx).T:
        median_idx += skipped_idx <= median_idx
    has_enough_peers = peer_counts >= 2
    return has_enough_peers, level[
        sort_order[sorted_keys[median_idx[:, has_enough_peers]] % count]
    ].mean(axis=0)


def advance_front(blocks: pd.DataFrame, steps: int) -> pd.DataFrame:
    """Advance a multi-source breadth-first search by up to ``steps`` orthogonal moves.

    A ``source`` of -1 marks an unvisited block. Each newly visited block gets its nearest source,
    with ties broken by the smallest source, and the ``steps`` column records the number of moves.
    """
    y, x = (
        blocks[axis].to_numpy() - blocks[axis].min() + 1
        for axis in ("cell_y", "cell_x")
    )
    unvisited = np.iinfo(np.int64).max
    source = np.full((y.max() + 2, x.max() + 2), unvisited)
    source[y, x] = np.where(blocks["source"] < 0, unvisited, blocks["source"])
    distances = np.zeros(len(blocks), np.int32)
    for step in range(1, steps + 1):
        candidates = np.minimum.reduce(
            [source[y - 1, x], source[y + 1, x], source[y, x - 1], source[y, x + 1]]
        )
        newly_visited = (source[y, x] == unvisited) & (candidates != unvisited)
        if not newly_visited.any():
            break
        source[y[newly_visited], x[newly_visited]] = candidates[newly_visited]
        distances[newly_visited] = step
    return blocks.assign(
        source=np.where(source[y, x] == unvisited, -1, source[y, x]), steps=distances
    )


def search_window(
    rows: pd.DataFrame, top: int, left: int, tile_side: int
) -> pd.DataFrame:
    """Extend shortest-path searches from several origins across a 3x3 window of tiles.

    ``rows`` holds the window's passable blocks (GROUND), the blocks where each search enters the
    central tile (SEED) and the destinations (GOAL). Returns the least-cost route to each goal, and
    to each block on the window boundary (EXIT) that could still lead to a cheaper route to a goal.
    Unfinished searches also return their costs on the central tile's BORDER, so they revisit the
    tile only if they can lower those costs.
    """
    width = 3 * tile_side + 2
    origins = pd.Index(rows.loc[rows["kind"] == SEED, "origin"].unique())
    rows = rows.assign(
        at=(rows["cell_y"] - top + 1) * width + rows["cell_x"] - left + 1,
        search=origins.get_indexer(rows["origin"]),
    )
    passable_blocks, seeds, goals = (
        rows[rows["kind"] == kind] for kind in (GROUND, SEED, GOAL)
    )
    seeds = seeds.sort_values(["search", "cost", "moves"]).drop_duplicates(
        ["search", "at"]
    )
    searches = seeds.drop_duplicates("search")

    entry_cost = np.full(width * width, np.inf)
    entry_cost[passable_blocks["at"]] = passable_blocks["cost"]
    cost = np.full((width * width, len(origins)), np.inf)
    cost[seeds["at"], seeds["search"]] = seeds["cost"]
    _relax(cost.reshape(width, width, -1), entry_cost.reshape(width, width))

    goals = goals[
        (goals["search"] >= 0) & np.isfinite(cost[goals["at"], goals["search"]])
    ]
    max_goal_cost = np.zeros(len(origins))
    np.maximum.at(
        max_goal_cost, goals["search"].to_numpy(), cost[goals["at"], goals["search"]]
    )
    has_all_goals = (
        np.bincount(goals["search"], minlength=len(origins))
        == searches["goals"].to_numpy()
    )
    upper_bound = np.minimum(
        searches["bound"].to_numpy(), np.where(has_all_goals, max_goal_cost, np.inf)
    )

    window_border = _boundary_indices(3 * tile_side, width)
    tile_border = _boundary_indices(tile_side, width)
    is_exit = cost[window_border] < upper_bound
    exits, exit_search_idx = np.nonzero(is_exit)
    borders, border_search_idx = np.nonzero(
        (cost[tile_border] < upper_bound) & is_exit.any(axis=0)
    )
    cell_idx = np.concatenate([goals["at"], window_border[exits], tile_border[borders]])
    search_idx = np.concatenate([goals["search"], exit_search_idx, border_search_idx])
    to_trace = np.s_[: len(goals) + len(exits)]
    result = {
        "kind": np.repeat([GOAL, EXIT, BORDER], [len(goals), len(exits), len(borders)]),
        "origin": origins[search_idx],
        "cell_y": cell_idx // width + top - 1,
        "cell_x": cell_idx % width + left - 1,
        "cost": cost[cell_idx, search_idx],
    }
    return pd.DataFrame(result).assign(
        moves=pd.Series(
            _trace_back(cost, seeds, cell_idx[to_trace], search_idx[to_trace], width)
        )
    )


def _boundary_indices(side: int, width: int) -> np.ndarray:
    """Return the flat indices of the boundary cells of a square centred in a ``width`` by ``width`` array."""
    boundary_mask = np.pad(np.zeros((side - 2, side - 2)), 1, constant_values=1)
    return np.flatnonzero(np.pad(boundary_mask, (width - side) // 2))


def _relax(cost: np.ndarray, entry_cost: np.ndarray) -> None:
    """Relax edges between neighbouring blocks, updating ``cost[y, x, search]`` in place until it converges."""
    ys, xs = np.nonzero(np.isfinite(entry_cost))
    bbox = np.s_[ys.min() - 1 : ys.max() + 2, xs.min() - 1 : xs.max() + 2]
    cost = cost[bbox]
    entry_cost = entry_cost[bbox][:, :, None]
    improved = True
    while improved:
        improved = False
        for rotation in range(4):
            cost_rows = np.rot90(cost, rotation)
            entry_rows = np.rot90(entry_cost, rotation)
            for prev_row, row, entry_row in zip(
                cost_rows, cost_rows[1:, 1:-1], entry_rows[1:, 1:-1]
            ):
                candidate_cost = (
                    np.minimum(np.minimum(prev_row[:-2], prev_row[1:-1]), prev_row[2:])
                    + entry_row
                )
                improved = improved or bool((candidate_cost < row).any())
                np.minimum(row, candidate_cost, out=row)


def _trace_back(
    cost: np.ndarray,
    seeds: pd.DataFrame,
    cell_idx: np.ndarray,
    search_idx: np.ndarray,
    width: int,
) -> np.ndarray:
    """Reconstruct the moves to each block in ``cell_idx`` by backtracking through the cheapest neighbours to a seed."""
    seeds = seeds[seeds["cost"] == cost[seeds["at"], seeds["search"]]]
    seed_lookup = np.full(cost.shape, -1, np.int32)
    seed_lookup[seeds["at"], seeds["search"]] = np.arange(len(seeds))
    offsets = np.dot(MOVES, (width, 1))
    digits = np.array([str(move) for move in range(len(MOVES))], object)
    cell_idx, suffix = cell_idx.copy(), np.full(len(cell_idx), "", object)
    for _ in range(len(cost)):
        active = np.flatnonzero(seed_lookup[cell_idx, search_idx] < 0)
        if not len(active):
            return seeds["moves"].to_numpy()[seed_lookup[cell_idx, search_idx]] + suffix
        move = cost[cell_idx[active, None] - offsets, search_idx[active, None]].argmin(
            axis=1
        )
        suffix[active] = digits[move] + suffix[active]
        cell_idx[active] -= offsets[move]
    raise ArithmeticError("block costs differ too widely to be added as doubles")


def ways_on(
    journeys: pd.DataFrame,
    passable_blocks: pd.DataFrame,
    reach: int,
    min_saving_ratio: float,
) -> pd.DataFrame:
    """Route each short journey to its goal, falling back to the reachable block nearest the goal.

    Uses the direct route unless it is blocked, or the least-cost route within ``reach`` blocks
    saves at least ``min_saving_ratio`` of the direct cost.
    """
    costs = dict(
        zip(
            zip(passable_blocks["cell_y"], passable_blocks["cell_x"]),
            passable_blocks["cost"],
        )
    )

    @cache
    def get_neighbors(block: tuple) -> list[tuple]:
        neighbors = ((block[0] + dy, block[1] + dx) for dy, dx in MOVES)
        return [
            (neighbor, costs[neighbor]) for neighbor in neighbors if neighbor in costs
        ]

    searches, results = {}, []
    for origin, goal in zip(
        zip(journeys["from_y"], journeys["from_x"]),
        zip(journeys["to_y"], journeys["to_x"]),
    ):
        if origin not in costs:
            results.append(("unmonitored", None, None, None, False))
            continue
        if origin not in searches:
            searches[origin] = _DijkstraSearch(get_neighbors, origin, reach)
        search = searches[origin]
        end = search.nearest(goal, costs)
        best_routes = search.found
        line = _straight_line(origin, end)
        direct_cost = (
            round(sum((costs[block] for block in line[1:]), 0.0), 6)
            if costs.keys() >= set(line)
            else None
        )
        rerouted = direct_cost is None or 0 < best_routes[end][0] <= round(
            (1 - min_saving_ratio) * direct_cost, 6
        )
        cost, route = best_routes[end] if rerouted else (direct_cost, line)
        results.append(
            (
                "goal" if end == goal else "nearest",
                [f"{y},{x}" for y, x in route],
                cost,
                direct_cost,
                rerouted,
            )
        )
    columns = ["status", "route", "cost", "direct_cost", "rerouted"]
    return journeys.join(pd.DataFrame(results, journeys.index, columns, dtype=object))


class _DijkstraSearch:
    """Incremental Dijkstra search within ``reach`` blocks of an origin, expanded only as far as each goal requires.

    A block's entry cost is the same from every direction, so the first route to discover it is
    optimal. ``found`` maps each discovered block to its cost and route.
    """

    def __init__(
        self, get_neighbors: Callable[[tuple], list[tuple]], origin: tuple, reach: int
    ):
        self.found = {origin: (0.0, (origin,))}
        self._front = [self.found[origin]]
        self._steps_from = get_neighbors
        self._ys, self._xs = (
            range(coord - reach, coord + reach + 1) for coord in origin
        )

    def nearest(self, goal: tuple, passable_blocks: Container[tuple]) -> tuple:
        """Return the goal if reachable, otherwise the reachable block nearest to it, breaking ties by cost."""
        if goal in passable_blocks and self._reaches(goal):
            return goal
        distance = partial(math.dist, goal)
        blocks = sorted(
            (
                block
                for block in itertools.product(self._ys, self._xs)
                if block in passable_blocks
            ),
            key=distance,
        )
        reachable_groups = (
            list(filter(self._reaches, group))
            for _, group in itertools.groupby(blocks, distance)
        )
        return min(next(filter(None, reachable_groups)), key=self.found.get)

    def _reaches(self, target: tuple) -> bool:
        best_routes, frontier = self.found, self._front
        while frontier and target not in best_routes:
            cost, route = heapq.heappop(frontier)
            for block, entry_cost in self._steps_from(route[-1]):
                if (
                    block not in best_routes
                    and block[0] in self._ys
                    and block[1] in self._xs
                ):
                    best_routes[block] = heap_item = round(cost + entry_cost, 6), (
                        *route,
                        block,
                    )
                    heapq.heappush(frontier, heap_item)
        return target in best_routes


def _straight_line(start: tuple, end: tuple) -> list[tuple]:
    (y, x), moves = start, _chebyshev_distance(start, end)
    dy, dx = end[0] - y, end[1] - x
    return [
        start,
        *(
            (round(y + dy * step / moves), round(x + dx * step / moves))
            for step in range(1, moves + 1)
        ),
    ]


def _chebyshev_distance(start: tuple, end: tuple) -> int:
    return max(abs(start[0] - end[0]), abs(start[1] - end[1]))
