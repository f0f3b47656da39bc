"""Resident exposure analytics, joining location traces to sensor readings by place and time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from kerbwatch.analytics.readings import (
    PM25,
    POOR_AIR_THRESHOLD,
    compute_hourly_block_pm25,
    is_poor_air,
    build_mean_aggregates,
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
from kerbwatch.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    day_start,
    hour_start,
    period_number,
    seconds_between,
)
from kerbwatch.operators.joins import summary_join
from kerbwatch.operators.series import label_runs, asof_join
from kerbwatch.session import checkpoint
from kerbwatch.warehouse.catalog import Warehouse
from kerbwatch.warehouse.table import MergeSpec, Slicing

CONTAMINANTS = (PM25, "no2", "o3")
MAX_PING_GAP = 10 * MINUTE

# 2^14 registers give a standard error of 0.8 percent in at most 16 KiB.
_HLL_LG_CONFIG_K = 14


def filter_valid_pings(traces: DataFrame) -> DataFrame:
    """Keep pings with a resident, timestamp and location, and add their block. Phones report (0, 0) without a GPS fix."""
    return with_block(
        traces.filter(
            all_not_null("resident_id", "ts") & ((col("lat") != 0) | (col("lon") != 0))
        )
    )


def deduplicate_positions(traces: DataFrame) -> DataFrame:
    """Return one block per resident and second, taken from the ping with the smallest (lat, lon)."""
    return (
        filter_valid_pings(traces)
        .groupBy("resident_id", "ts")
        .agg(F.min(struct("lat", "lon", *BLOCK_KEYS)).alias("ping"))
        .select("resident_id", "ts", "ping.cell_y", "ping.cell_x")
    )


def compute_daily_exposure(
    traces: DataFrame,
    observations: DataFrame,
    sensors: DataFrame,
    measures: Sequence[str] = CONTAMINANTS,
) -> DataFrame:
    """Compute each resident's daily dose of each contaminant, in concentration-hours.

    Each ping contributes its block's hourly mean until the next ping, capped at ten minutes. Each
    resident-day is sorted and aggregated in one shuffle; only its last ping depends on later days.
    """
    block_means = (
        with_block(filter_valid_readings(observations, sensors, *measures))
        .groupBy(*BLOCK_KEYS, hour_start())
        .agg(*build_mean_aggregates(measures))
    )
    pings = summary_join(
        deduplicate_positions(traces).select("*", hour_start(), day_start()),
        block_means,
        BLOCK_HOUR_KEYS,
    )
    day_window = Window.partitionBy("resident_id", "day_ts")
    resident_window = Window.partitionBy("resident_id").orderBy("day_ts")

    def capped_duration(ts_col: str, next_ts: Column) -> Column:
        return least(
            coalesce(seconds_between(ts_col, next_ts), lit(0)), lit(MAX_PING_GAP)
        )

    seconds = col("seconds")

    def covered_seconds(measure_col: str) -> Column:
        return when(all_not_null(measure_col), seconds).otherwise(0)

    def dose(measure_col: str) -> Column:
        return when(seconds > 0, col(measure_col) * seconds)

    daily_totals = (
        pings.withColumn(
            "seconds", capped_duration("ts", lead("ts").over(day_window.orderBy("ts")))
        )
        .groupBy("resident_id", "day_ts")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max(struct("ts", *measures)).alias("last"),
            F.sum(seconds).alias("tracked"),
            struct(
                *(F.sum(covered_seconds(name)).alias(name) for name in measures)
            ).alias("covered"),
            struct(*(F.sum(dose(name)).alias(name) for name in measures)).alias(
                "doses"
            ),
        )
        .withColumn(
            "seconds",
            capped_duration("last.ts", lead("first_ts").over(resident_window)),
        )
    )

    def totals_with_last_ping(name: str) -> Column:
        prior_dose = col("doses")[name]
        last_dose = dose(f"last.{name}")
        return struct(
            lit(name).alias("sensor_measure"),
            (col("tracked") + seconds).alias("tracked_seconds"),
            (col("covered")[name] + covered_seconds(f"last.{name}")).alias(
                "covered_seconds"
            ),
            (coalesce(prior_dose + last_dose, prior_dose, last_dose) / HOUR).alias(
                "dose"
            ),
        )

    return daily_totals.select(
        "resident_id", "day_ts", inline(array(*map(totals_with_last_ping, measures)))
    ).withColumn("mean_level", try_divide(col("dose") * HOUR, "covered_seconds"))


def sessionize_trips(
    traces: DataFrame, observations: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Split traces into trips at gaps longer than ten minutes and compute the PM2.5 exposure per trip."""
    pings = summary_join(
        deduplicate_positions(traces).select("*", hour_start()),
        compute_hourly_block_pm25(observations, sensors),
        BLOCK_HOUR_KEYS,
    ).drop("hour_ts")
    sessionized_pings = label_runs(
        pings,
        ["resident_id"],
        lambda previous, current: seconds_between(previous["ts"], current["ts"])
        > MAX_PING_GAP,
    )
    gap_seconds = when(col("ts") > col("run_start"), col("ts") - col("previous.ts"))
    return sessionized_pings.groupBy(
        "resident_id", col("run_start").alias("start_ts")
    ).agg(
        F.max("ts").alias("end_ts"),
        count("*").alias("pings"),
        count_distinct(*BLOCK_KEYS).alias("blocks"),
        F.max("level").alias("peak_level"),
        coalesce(F.sum(col("previous.level") * gap_seconds) / HOUR, lit(0.0)).alias(
            "dose"
        ),
    )


def find_nearest_reading(
    traces: DataFrame, observations: DataFrame, sensors: DataFrame, max_age: int = HOUR
) -> DataFrame:
    """Match each position to the latest PM2.5 reading in its block, falling back to edge, then diagonal neighbours.

    Lookups are deduplicated by block and second, and neighbours are searched only for positions
    with no match in their own block.
    """
    pings = checkpoint(deduplicate_positions(traces))
    readings = checkpoint(
        with_block(
            filter_valid_readings(observations, sensors, PM25).filter(
                all_not_null("vsn")
            )
        )
        .groupBy(*BLOCK_KEYS, "ts")
        .agg(F.min(struct("vsn", -col("value_hrf"), "value_hrf")).alias("best"))
        .select(*BLOCK_KEYS, "ts", "best.vsn", "best.value_hrf")
    )
    block_lookups = checkpoint(
        asof_join(
            pings.select(*BLOCK_KEYS, "ts").distinct(), readings, BLOCK_KEYS, max_age
        )
    )
    probes = replicate_to_offsets(
        block_lookups.filter(col("latest").isNull()).drop("latest"), MOORE_OFFSETS
    )
    age = col("ts") - col("latest.ts")
    sort_key = struct(squared_offset(), age, "latest.vsn", -col("latest.value_hrf"))
    neighbour_matches = (
        asof_join(probes.filter(squared_offset() > 0), readings, BLOCK_KEYS, max_age)
        .filter(all_not_null("latest"))
        .withColumns(
            {"cell_y": col("cell_y") - col("dy"), "cell_x": col("cell_x") - col("dx")}
        )
        .groupBy(*BLOCK_KEYS, "ts")
        .agg(min_by("latest", sort_key).alias("latest"))
    )
    return summary_join(
        pings,
        block_lookups.filter(all_not_null("latest")).unionByName(neighbour_matches),
        [*BLOCK_KEYS, "ts"],
    ).select(
        "resident_id",
        "ts",
        "latest.vsn",
        col("latest.ts").alias("reading_ts"),
        "latest.value_hrf",
    )


def count_block_visits(
    traces: DataFrame, observations: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Count hourly visits (total, poor-air and unmeasured) and residents (total and exposed) per block and day."""
    visits = (
        filter_valid_pings(traces)
        .select("resident_id", *BLOCK_KEYS, hour_start())
        .distinct()
    )
    air_quality = compute_hourly_block_pm25(observations, sensors).select(
        *BLOCK_HOUR_KEYS, is_poor_air("level").alias("poor")
    )
    return (
        summary_join(visits, air_quality, BLOCK_HOUR_KEYS)
        .groupBy(*BLOCK_KEYS, day_start("hour_ts"), "resident_id")
        .agg(
            count("*").alias("all"),
            count_if("poor").alias("poor"),
            count("poor").alias("measured"),
        )
        .groupBy(*BLOCK_KEYS, "day_ts")
        .agg(
            F.sum("all").alias("visits"),
            F.sum("poor").alias("poor_visits"),
            F.sum(col("all") - col("measured")).alias("unmeasured_visits"),
            count("*").alias("residents"),
            count_if(col("poor") > 0).alias("exposed_residents"),
        )
    )


class ExposedResidents:
    """Daily HyperLogLog sketches of the residents seen in the same block and hour as a poor-air reading."""

    def __init__(self, warehouse: Warehouse):
        yearly_partitioning = Slicing("day_ts", 365 * DAY)
        merge_spec = MergeSpec(["day_ts"], {"residents": "hll_union_agg(residents)"})
        self.table = warehouse.table(
            "exposed_residents",
            "day_ts bigint, residents binary",
            yearly_partitioning,
            fold=merge_spec,
        )

    def record(
        self, traces: DataFrame, observations: DataFrame, sensors: DataFrame
    ) -> None:
        """Add exposed residents to the daily sketches. This operation is idempotent."""
        poor_readings = with_block(
            filter_valid_readings(observations, sensors, PM25).filter(
                col("value_hrf") > POOR_AIR_THRESHOLD
            )
        )
        pings = filter_valid_pings(traces).select(
            "resident_id", *BLOCK_KEYS, hour_start()
        )
        sketches = (
            summary_join(
                pings,
                poor_readings.select(*BLOCK_KEYS, hour_start()).distinct(),
                BLOCK_HOUR_KEYS,
                "left_semi",
            )
            .groupBy(day_start("hour_ts"))
            .agg(hll_sketch_agg("resident_id", _HLL_LG_CONFIG_K).alias("residents"))
        )
        self.table.append_batch(sketches, self.table.new_load("exposure"))

    def counts(self) -> DataFrame:
        """Estimate daily and trailing seven-day distinct resident counts using only the stored sketches."""
        is_same_day = col("days_later") == 0
        return (
            self.table.read()
            .withColumn("days_later", explode(lit(list(range(7)))))
            .groupBy(period_number("day_ts", DAY) + col("days_later"))
            .agg(
                F.max(when(is_same_day, col("day_ts"))).alias("day_ts"),
                F.max(when(is_same_day, hll_sketch_estimate("residents"))).alias(
                    "day_residents"
                ),
                hll_sketch_estimate(hll_union_agg("residents")).alias("week_residents"),
            )
            .filter(all_not_null("day_ts"))
            .select("day_ts", "day_residents", "week_residents")
        )
