"""Streaming route recommendations that minimize combined heat, PM2.5, noise and traffic exposure."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    struct,
    try_add,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from kerbwatch.analytics.exposure import filter_valid_pings
from kerbwatch.analytics.readings import (
    PM25,
    NOISE_THRESHOLD,
    POOR_AIR_THRESHOLD,
    filter_valid_readings,
)
from kerbwatch.functions.columns import all_not_null
from kerbwatch.functions.grid import (
    BLOCK_KEYS,
    BLOCK_HOUR_KEYS,
    MOORE_OFFSETS,
    replicate_to_offsets,
    squared_offset,
    with_block,
)
from kerbwatch.functions.numbers import round_for_comparison
from kerbwatch.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    hour_start,
    period_number,
    period_start,
)
from kerbwatch.ingest.enrichment import Dimension
from kerbwatch.operators import kernels
from kerbwatch.operators.joins import summary_join
from kerbwatch.operators.partitioning import estimate_partition_count
from kerbwatch.operators.paths import JOURNEY_KEY
from kerbwatch.operators.series import asof_join
from kerbwatch.schemas import COORDINATE_TYPE
from kerbwatch.session import cached
from kerbwatch.streaming.batches import Schedule, start_batches
from kerbwatch.streaming.job import (
    is_in_hours,
    get_batch_hours,
    read_hours,
    join_node_locations,
)
from kerbwatch.streaming.matching import union_readings_and_pings, split
from kerbwatch.warehouse.catalog import Warehouse
from kerbwatch.warehouse.loads import Load
from kerbwatch.warehouse.table import MergeSpec, Slicing

# Per measure: (level up to which the penalty is 0, level at which the penalty reaches 1).
PENALTY_RANGES = {
    "temperature": (22.0, 32.0),
    PM25: (12.0, POOR_AIR_THRESHOLD),
    "noise": (50.0, NOISE_THRESHOLD),
    "vehicles": (10.0, 60.0),
}
DEFAULT_PENALTY = 0.5
ADVICE_WINDOW_SECONDS = 15 * MINUTE
BLOCKS_AHEAD = 4
DETOUR_BLOCKS = 2 * BLOCKS_AHEAD
MIN_COST_SAVING = 0.1
PLAN_TTL_SECONDS = DAY

# Minimum displacement in a 15-minute window for a resident to count as moving (a fifth of a block).
_MIN_MOVEMENT_DEGREES = 0.002
_TILE_SIZE = 32
_WINDOW_KEY = ("resident_id", "window_ts", "hour_ts")
_JOURNEY_SCHEMA = ", ".join(f"{name} int" for name in JOURNEY_KEY)
_ROUTE_SCHEMA = "status string, route array<string>, cost double, direct_cost double, rerouted boolean"


class RouteAdvice:
    """Recommend the least-cost route for each moving resident in each 15-minute window.

    The goal is up to four blocks towards the resident's latest destination in ``plans``, or four
    blocks along their heading if no plan is active. Entering a block costs 1 plus its four
    penalties, computed from the current and previous hour's readings; a block without a sensor uses
    the mean of its neighbours. A detour stays within eight blocks of the resident and is
    recommended only if it reduces the cost by 10%.

    Every moving resident gets a row whose ``status`` is "goal" (the route reaches the goal),
    "nearest" (it ends at the closest reachable block) or "unmonitored" (the resident is outside
    sensor coverage and has no route). Each micro-batch recomputes only the affected hours and
    writes only the changed rows.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        nodes: Dimension,
        sensors: Dimension,
        plans: Dimension | None = None,
        slice_seconds: int = DAY,
    ):
        self.nodes = nodes
        self.sensors = sensors
        self.plans = plans
        slicing = Slicing("hour_ts", slice_seconds)
        window_schema = "resident_id bigint, window_ts bigint, hour_ts bigint"
        position_type = (
            f"struct<ts: bigint, lat: {COORDINATE_TYPE}, lon: {COORDINATE_TYPE}>"
        )
        self.conditions = warehouse.table(
            "route_conditions",
            "cell_y int, cell_x int, hour_ts bigint, sensor_measure string, readings bigint, total double",
            slicing,
            fold=MergeSpec(
                (*BLOCK_HOUR_KEYS, "sensor_measure"),
                {"readings": "sum(readings)", "total": "sum(total)"},
            ),
        )
        self.movements = warehouse.table(
            "route_movements",
            f"{window_schema}, first {position_type}, last {position_type}",
            slicing,
            fold=MergeSpec(_WINDOW_KEY, {"first": "min(first)", "last": "max(last)"}),
        )
        self.revisions = warehouse.table(
            "route_revisions",
            f"{window_schema}, revision bigint, advice struct<ts bigint, {_JOURNEY_SCHEMA}, planned boolean, {_ROUTE_SCHEMA}>",
            slicing,
            fold=MergeSpec(
                _WINDOW_KEY,
                {"revision": "max(revision)", "advice": "max_by(advice, revision)"},
            ),
        )
        current_advice_sql = (
            "SELECT resident_id, advice.* FROM {revisions} WHERE advice IS NOT NULL"
        )
        self._advice = warehouse.view(
            "route_advice", current_advice_sql, revisions=self.revisions
        )

    def start(
        self, topic_messages: DataFrame, traces: DataFrame, schedule: Schedule
    ) -> StreamingQuery:
        return start_batches(
            union_readings_and_pings(topic_messages, traces), self.apply, schedule
        )

    def apply(self, batch_df: DataFrame, load: Load) -> None:
        readings, pings = split(batch_df)
        self.conditions.append_batch(self._conditions(readings), load)
        self.movements.append_batch(self._movements(pings), load)

        hours = get_batch_hours(batch_df, later=HOUR)
        plans = (
            self.plans().where(is_in_hours("start_ts", hours, earlier=PLAN_TTL_SECONDS))
            if self.plans
            else None
        )
        with cached(
            build_journeys(read_hours(self.movements, hours), plans)
        ) as journeys:
            routes = find_least_cost_routes(
                journeys, compute_block_costs(read_hours(self.conditions, hours))
            )
            advice = struct(
                "ts",
                *JOURNEY_KEY,
                "planned",
                "status",
                "route",
                "cost",
                "direct_cost",
                "rerouted",
            )
            new_df = summary_join(journeys, routes, ["hour_ts", *JOURNEY_KEY]).select(
                *_WINDOW_KEY, advice.alias("advice")
            )
            previous_df = read_hours(
                self.revisions, hours, without=load
            ).withColumnRenamed("advice", "before")
            changed_df = new_df.join(previous_df, list(_WINDOW_KEY), "full").where(
                ~col("advice").eqNullSafe(col("before"))
            )
            self.revisions.append_batch(
                changed_df.withColumn("revision", coalesce("revision", lit(0)) + 1),
                load,
            )

    def read(self) -> DataFrame:
        """Return the current route recommendations.

        ``direct_cost`` is the cost of the straight path to the route's endpoint, or null if that
        path leaves sensor coverage.
        """
        return self._advice()

    def _conditions(self, readings: DataFrame) -> DataFrame:
        located_df = with_block(
            join_node_locations(
                filter_valid_readings(readings, self.sensors(), *PENALTY_RANGES),
                self.nodes(),
            )
        )
        return (
            located_df.groupBy(*BLOCK_KEYS, hour_start(), "sensor_measure")
            .agg(count("*").alias("readings"), F.sum("value_hrf").alias("total"))
            .withColumn(
                "hour_ts",
                explode(array_compact(array("hour_ts", try_add("hour_ts", lit(HOUR))))),
            )
        )

    @staticmethod
    def _movements(pings: DataFrame) -> DataFrame:
        position = struct("ts", "lat", "lon")
        return (
            filter_valid_pings(pings)
            .groupBy(
                "resident_id",
                period_start("ts", ADVICE_WINDOW_SECONDS).alias("window_ts"),
                hour_start(),
            )
            .agg(F.min(position).alias("first"), F.max(position).alias("last"))
        )


def compute_block_costs(conditions: DataFrame) -> DataFrame:
    """Compute the hourly cost of entering each monitored block and each of its neighbours."""
    mean_level = col("total") / col("readings")

    def compute_penalty(
        measure: str, safe_level: float, unit_penalty_level: float
    ) -> Column:
        normalized_level = greatest(
            (mean_level - safe_level) / (unit_penalty_level - safe_level), lit(0.0)
        )
        penalty = when(col("sensor_measure") == measure, normalized_level)
        return coalesce(
            F.max(when(squared_offset() == 0, penalty)),
            avg(penalty),
            lit(DEFAULT_PENALTY),
        )

    cost = 1 + sum(
        compute_penalty(measure, *thresholds)
        for measure, thresholds in PENALTY_RANGES.items()
    )
    return (
        replicate_to_offsets(conditions, MOORE_OFFSETS)
        .groupBy(*BLOCK_HOUR_KEYS)
        .agg(round_for_comparison(cost).alias("cost"))
    )


def build_journeys(movements: DataFrame, plans: DataFrame | None) -> DataFrame:
    """Build a journey from each moving resident's last block in a 15-minute window to their next goal."""
    displacement = [
        col(f"last.{axis}") - col(f"first.{axis}") for axis in ("lat", "lon")
    ]
    distance_moved = greatest(*map(F.abs, displacement))
    moving_df = with_block(
        movements.where(distance_moved >= _MIN_MOVEMENT_DEGREES).select("*", "last.*")
    )
    if plans is None:
        moving_df = moving_df.withColumn(
            "latest", lit(None).cast("struct<cell_y int, cell_x int, end_ts bigint>")
        )
    else:
        moving_df = asof_join(
            moving_df, _get_destinations(plans), ["resident_id"], PLAN_TTL_SECONDS
        )

    has_active_plan = all_not_null("latest") & coalesce(
        col("ts") <= col("latest.end_ts"), lit(True)
    )
    dest_offsets = [
        col(f"latest.{cell_col}") - col(cell_col) for cell_col in BLOCK_KEYS
    ]
    dest_distance = greatest(*map(F.abs, dest_offsets), lit(BLOCKS_AHEAD))
    direction = [
        when(has_active_plan, offset / dest_distance).otherwise(delta / distance_moved)
        for offset, delta in zip(dest_offsets, displacement)
    ]
    goal = [
        col(cell_col) + F.round(BLOCKS_AHEAD * component).cast("int")
        for cell_col, component in zip(BLOCK_KEYS, direction)
    ]
    endpoint_cols = [
        column.alias(name)
        for column, name in zip([*map(col, BLOCK_KEYS), *goal], JOURNEY_KEY)
    ]
    return moving_df.select(
        *_WINDOW_KEY, "ts", *endpoint_cols, has_active_plan.alias("planned")
    )


def find_least_cost_routes(journeys: DataFrame, block_costs: DataFrame) -> DataFrame:
    """Find the least-cost route for each distinct journey.

    Each tile's journeys are cogrouped with the costs of the blocks within detour range of the tile.
    """
    tile_cols = [f"tile_{cell_col}" for cell_col in BLOCK_KEYS]
    distinct_journeys = journeys.select("hour_ts", *JOURNEY_KEY).distinct()
    for tile_col, cell_col, origin_col in zip(tile_cols, BLOCK_KEYS, JOURNEY_KEY):
        distinct_journeys = distinct_journeys.withColumn(
            tile_col, period_number(origin_col, _TILE_SIZE)
        )
        tile_bounds = (
            period_number(col(cell_col) + offset, _TILE_SIZE)
            for offset in (-DETOUR_BLOCKS, DETOUR_BLOCKS)
        )
        block_costs = block_costs.withColumn(tile_col, explode(sequence(*tile_bounds)))
    routing_kernel = kernels.ways_on
    search_radius = DETOUR_BLOCKS
    min_saving = MIN_COST_SAVING

    def find_tile_routes(
        journeys_pdf: pd.DataFrame, costs_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        return routing_kernel(
            journeys_pdf.drop(columns=tile_cols), costs_pdf, search_radius, min_saving
        )

    # Journeys are small but compute-heavy, so base the partition count on their number, not their size in bytes.
    num_partitions = estimate_partition_count(journeys)
    group_keys = ("hour_ts", *tile_cols)
    grouped_journeys, grouped_costs = (
        df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in (distinct_journeys, block_costs)
    )
    return grouped_journeys.cogroup(grouped_costs).applyInPandas(
        find_tile_routes, f"hour_ts bigint, {_JOURNEY_SCHEMA}, {_ROUTE_SCHEMA}"
    )


def _get_destinations(plans: DataFrame) -> DataFrame:
    """Return the destination block and end time of the latest valid plan per resident and start time."""
    plans_df = plans.withColumnsRenamed(
        {"start_ts": "ts", "dest_lat": "lat", "dest_lon": "lon"}
    )
    plans_df = filter_valid_pings(plans_df).where(
        coalesce(col("end_ts") >= col("ts"), lit(True))
    )
    latest_plan = max_by(struct(*BLOCK_KEYS, "end_ts"), "plan_id").alias("plan")
    return (
        plans_df.groupBy("resident_id", "ts")
        .agg(latest_plan)
        .select("resident_id", "ts", "plan.*")
    )
