"""Check routing and sensor site selection against brute-force implementations."""

import heapq
import math
import random
from collections import Counter
from decimal import Decimal
from functools import cache

import pandas as pd
import pytest

from kerbwatch import schemas
from kerbwatch.analytics import planning
from kerbwatch.functions.grid import VON_NEUMANN_OFFSETS
from kerbwatch.operators import kernels
from kerbwatch.operators.paths import JOURNEY_KEY
from kerbwatch.plans import live, residents
from kerbwatch.plans.shared_sql import PINGS, STORED_READINGS
from kerbwatch.streaming.matching import union_readings_and_pings
from kerbwatch.streaming.route_advice import RouteAdvice
from kerbwatch.warehouse.loads import Load
from tests import brute_force, builders
from tests.builders import DUST, TEMPERATURE, make_df, payload, make_topic_messages
from tests.comparison import assert_same_rows, fetch


def get_covered_cells(y: int, x: int) -> list[tuple]:
    return [(y + dy, x + dx) for dy, dx in VON_NEUMANN_OFFSETS]


def test_cleanest_routes(spark, odd_dir):
    pm25_query = f"""WITH {STORED_READINGS}
               SELECT cell_y, cell_x, avg(value_hrf) FROM placed WHERE sensor_measure = 'pm2_5' GROUP BY ALL"""
    costs = {(y, x): max(level, 1.0) for y, x, level in fetch(pm25_query, odd_dir)}
    endpoints = fetch(
        f"""WITH {PINGS} SELECT DISTINCT min_by(cell_y, ts), min_by(cell_x, ts), max_by(cell_y, ts), max_by(cell_x, ts)
        FROM positions GROUP BY resident_id, day_ts""",
        odd_dir,
    )
    routes = residents.cleanest_routes(spark, odd_dir).collect()
    journeys = [
        row
        for row in endpoints
        if row[:2] != row[2:] and {row[:2], row[2:]} <= costs.keys()
    ]
    assert_same_rows([row[:4] for row in routes], journeys)
    get_path_costs = cache(
        lambda origin: brute_force.compute_shortest_path_costs(costs, origin)
    )
    for row in routes:
        brute_force.assert_least_cost_route(
            row, costs, get_path_costs(row[:2]).get(row[2:4])
        )


def test_site_selection_matches_brute_force(spark, odd_dir):
    ping_counts = Counter(
        fetch(f"WITH {PINGS} SELECT cell_y, cell_x FROM pings", odd_dir)
    )
    existing_sites_query = """SELECT DISTINCT round(lat * 100)::INT, round(lon * 100)::INT FROM observations
                  WHERE sensor_path LIKE 'chemsense.%' AND abs(lat) <= 90 AND abs(lon) <= 180"""
    for site in fetch(existing_sites_query, odd_dir):
        for cell in get_covered_cells(*site):
            del ping_counts[cell]
    expected = []
    while ping_counts and len(expected) < 10:
        candidates = sorted(
            {site for cell in ping_counts for site in get_covered_cells(*cell)}
        )
        site = max(
            candidates,
            key=lambda candidate: sum(
                ping_counts[cell] for cell in get_covered_cells(*candidate)
            ),
        )
        coverage_gain = sum(
            ping_counts.pop(cell, 0) for cell in get_covered_cells(*site)
        )
        expected.append((len(expected) + 1, *site, coverage_gain, ping_counts.total()))
    assert_same_rows(residents.node_siting(spark, odd_dir), expected)


def test_site_selection_stops_at_full_coverage(spark):
    pings = [(1, 0, 1, 1), (1, 0, 1, 1), (2, 0, 1, Decimal("1.02")), (3, 0, 0, 0)]
    traces_df = make_df(spark, schemas.LOCATION_TRACES, pings)
    empty_observations_df = make_df(spark, schemas.OBSERVATIONS)
    assert planning.select_sensor_sites(traces_df, empty_observations_df).collect() == [
        (1, 100, 101, 3, 0)
    ]
    assert planning.select_sensor_sites(
        traces_df.limit(0), empty_observations_df
    ).isEmpty()


BLOCKS = {
    f"{y},{x}": (Decimal(y) / 100, Decimal(x) / 100)
    for y in (9, 10, 11)
    for x in range(10, 16)
}
BASELINE_PAYLOADS = [
    payload(0, name, path, 5) for name in BLOCKS for path in (DUST, TEMPERATURE)
]
EASTBOUND_PINGS = [(10, *BLOCKS["10,10"]), (70, *BLOCKS["10,11"])]


@pytest.fixture
def advice_after(spark, warehouse):
    """Return a function that applies the next micro-batch and returns route advice keyed by resident ID."""
    nodes_df = make_df(
        spark, schemas.NODES, [(name, name, *coords) for name, coords in BLOCKS.items()]
    )
    batch_ids = iter(range(9))

    def apply_batch(payloads, pings, plans=()):
        dimensions = (
            nodes_df,
            builders.sensors(spark),
            make_df(spark, schemas.TRIP_PLANS, plans),
        )
        advice = RouteAdvice(warehouse, *(lambda df=df: df for df in dimensions))
        batch_df = union_readings_and_pings(
            make_topic_messages(spark, *payloads),
            make_df(spark, schemas.LOCATION_TRACES, pings),
        )
        advice.apply(batch_df, Load("feed", next(batch_ids)))
        return {row.resident_id: row for row in advice.read().collect()}

    return apply_batch


def test_new_readings_reroute_moving_resident(advice_after):
    stationary_pings = [(2, ts, *BLOCKS["9,12"]) for ts in (10, 70)]
    (direct,) = advice_after(
        BASELINE_PAYLOADS, [(1, *ping) for ping in EASTBOUND_PINGS] + stationary_pings
    ).values()
    assert (
        direct.route == ["10,11", "10,12", "10,13", "10,14", "10,15"]
        and not direct.rerouted
    )

    (detour,) = advice_after(
        [payload(60, "10,13", DUST, 300), payload(60, "9,13", TEMPERATURE, 70)], []
    ).values()
    assert (
        detour.rerouted
        and "11,13" in detour.route
        and detour.cost == direct.cost < detour.direct_cost
    )
    assert not advice_after([], [(1, 99, *BLOCKS["10,10"])])


def test_route_advice_handles_trip_plans_and_unmonitored_locations(advice_after):
    far_north = (Decimal(50), Decimal("0.11"))
    nearby = BLOCKS["9,12"]
    unmonitored = (Decimal(3), Decimal(3))
    plans = [
        (1, 1, 0, 900, *nearby),
        (2, 1, 5, None, *far_north),
        (3, 2, 0, 900, *nearby),
    ]
    plans += [(4, 3, 0, 60, *far_north), (5, 3, 0, 0, 0, 0)]
    pings = [
        (resident_id, *ping) for resident_id in (1, 2, 3) for ping in EASTBOUND_PINGS
    ]
    pings += [(4, *EASTBOUND_PINGS[0]), (4, 70, *unmonitored)]
    advice = advice_after(BASELINE_PAYLOADS, pings, plans)
    actual = {
        resident_id: (row.planned, row.status, row.route)
        for resident_id, row in advice.items()
    }
    assert actual == {
        1: (True, "nearest", ["10,11", "11,11", "12,11"]),
        2: (True, "goal", ["10,11", "9,12"]),
        3: (False, "goal", ["10,11", "10,12", "10,13", "10,14", "10,15"]),
        4: (False, "unmonitored", None),
    }


def run_routing_kernel(costs: dict[tuple, float], journeys: list[tuple]) -> list:
    costs_pdf = pd.DataFrame(
        [(*cell, cost) for cell, cost in costs.items()],
        columns=["cell_y", "cell_x", "cost"],
    )
    return list(
        kernels.ways_on(
            pd.DataFrame(journeys, columns=JOURNEY_KEY), costs_pdf, 8, 0.0
        ).itertuples()
    )


@pytest.mark.parametrize(("goal", "status"), [((0, -2), "goal"), ((0, 4), "nearest")])
def test_search_terminates_early_for_nearby_goal(monkeypatch, goal, status):
    popped, original_heappop = [], heapq.heappop
    monkeypatch.setattr(
        heapq, "heappop", lambda heap: popped.append(heap[0]) or original_heappop(heap)
    )
    (result,) = run_routing_kernel(
        {(y, x): 1.0 for y in range(-8, 9) for x in range(-8, 3)}, [(0, 0, *goal)]
    )
    assert (result.status, result.cost) == (status, 2.0) and len(popped) <= 9


@pytest.mark.parametrize("share", [0.3, 0.5, 0.9])
def test_journeys_with_same_origin_each_get_least_cost_route(share):
    rng = random.Random(share)
    cells = [(y, x) for y in range(-8, 9) for x in range(-8, 9)]
    costs = {
        cell: rng.randrange(4, 20) / 4
        for cell in cells
        if cell == (0, 0) or rng.random() < share
    }
    path_costs = brute_force.compute_shortest_path_costs(costs, (0, 0))
    goals = rng.sample(cells, 60)
    for goal, result in zip(
        goals, run_routing_kernel(costs, [(0, 0, *goal) for goal in goals]), strict=True
    ):
        end_cell = tuple(map(int, result.route[-1].split(",")))
        assert (math.dist(end_cell, goal), result.cost) == min(
            (math.dist(cell, goal), cost) for cell, cost in path_costs.items()
        )


def test_route_advice_has_one_row_per_moving_resident_per_15_minute_window(
    spark, typical_dir
):
    moving_residents_query = f"""WITH {PINGS}, ends AS (
        SELECT resident_id, min((ts, lat, lon)) AS a, max((ts, lat, lon)) AS b FROM pings GROUP BY 1, floor(ts / 900))
        SELECT resident_id, b[1] FROM ends WHERE greatest(abs(b[2] - a[2]), abs(b[3] - a[3])) >= 0.002"""
    advice = live.live_route_advice(spark, typical_dir).collect()
    assert_same_rows(
        [(row.resident_id, row.ts) for row in advice],
        fetch(moving_residents_query, typical_dir),
    )
    for row in advice:
        assert (row.status == "unmonitored") == (row.route is None)
        assert row.route is None or (row.route[-1] == f"{row.to_y},{row.to_x}") == (
            row.status == "goal"
        )
