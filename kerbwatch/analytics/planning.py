"""Planning analytics based on resident location traces: least-polluted routes and sensor placement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
)

from kerbwatch.analytics.exposure import filter_valid_pings
from kerbwatch.analytics.readings import (
    PM25,
    compute_block_means,
    filter_valid_readings,
)
from kerbwatch.functions.grid import (
    BLOCK_KEYS,
    VON_NEUMANN_OFFSETS,
    replicate_to_offsets,
    offsets_within,
    with_block,
)
from kerbwatch.functions.sensors import path_matches
from kerbwatch.functions.times import day_start
from kerbwatch.operators.paths import JOURNEY_KEY, find_least_cost_routes
from kerbwatch.session import checkpoint, create_local_dataframe

GAS_SENSOR_PATHS = ("chemsense.%",)

# Keep costs positive so that detours through zero-pollution blocks are not free.
MIN_BLOCK_COST = 1.0


def extract_daily_journeys(traces: DataFrame) -> DataFrame:
    """Return each resident's first and last block per day, where the two differ.

    Timestamp ties are broken by the smallest (lat, lon).
    """
    block = struct(*BLOCK_KEYS)
    return (
        filter_valid_pings(traces)
        .groupBy("resident_id", day_start())
        .agg(
            min_by(block, struct("ts", "lat", "lon")).alias("first"),
            max_by(block, struct("ts", -col("lat"), -col("lon"))).alias("last"),
        )
        .filter(col("first") != col("last"))
        .select("first.*", "last.*")
        .toDF(*JOURNEY_KEY)
    )


def find_cleanest_routes(
    traces: DataFrame, observations: DataFrame, sensors: DataFrame
) -> DataFrame:
    """For each distinct daily journey, find the route over measured blocks that minimizes the sum of mean PM2.5."""
    pm25_means = compute_block_means(filter_valid_readings(observations, sensors, PM25))
    block_costs = pm25_means.withColumn("cost", greatest("level", lit(MIN_BLOCK_COST)))
    return find_least_cost_routes(extract_daily_journeys(traces), block_costs)


def select_sensor_sites(
    traces: DataFrame, observations: DataFrame, num_sites: int = 10
) -> DataFrame:
    """Greedily select sites that cover the most pings not yet covered by a gas sensor.

    A site covers its block and the four adjacent ones, so each selection lowers the gain of at most
    13 candidates. After k selections, one of the top 13k + 1 candidates is therefore unaffected and
    outranks all those below it. Collecting only 13 candidates per site thus gives the exact greedy result.
    """
    existing_sites = (
        with_block(observations.filter(path_matches(GAS_SENSOR_PATHS)))
        .select(*BLOCK_KEYS)
        .distinct()
    )
    uncovered_blocks = checkpoint(
        filter_valid_pings(traces)
        .groupBy(*BLOCK_KEYS)
        .count()
        .join(
            replicate_to_offsets(existing_sites, VON_NEUMANN_OFFSETS),
            list(BLOCK_KEYS),
            "left_anti",
        )
    )
    remaining_pings = uncovered_blocks.agg(F.sum("count")).first()[0] or 0
    candidates = (
        replicate_to_offsets(
            uncovered_blocks.withColumn("covers", struct(*BLOCK_KEYS, "count")),
            VON_NEUMANN_OFFSETS,
        )
        .groupBy(*BLOCK_KEYS)
        .agg(F.sum("count").alias("gain"), collect_list("covers").alias("covers"))
        .orderBy(desc("gain"), *BLOCK_KEYS)
        .take(num_sites * len(offsets_within(4)))
    )

    coverage = {(row.cell_y, row.cell_x): set(row.covers) for row in candidates}
    selected, covered = [], set()
    while remaining_pings and len(selected) < num_sites:
        gains = {
            site: sum(block["count"] for block in blocks - covered)
            for site, blocks in sorted(coverage.items())
        }
        best_site = max(gains, key=gains.get)
        covered |= coverage[best_site]
        remaining_pings -= gains[best_site]
        selected.append(
            (len(selected) + 1, *best_site, gains[best_site], remaining_pings)
        )
    return create_local_dataframe(
        traces.sparkSession,
        "pick int, cell_y int, cell_x int, gained bigint, uncovered bigint",
        selected,
    )
