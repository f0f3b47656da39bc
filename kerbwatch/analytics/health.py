"""Sensor network health checks: node outages, stuck sensors, spikes and incorrect metadata."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    bool_and,
    bool_or,
    call_function,
    col,
    count_if,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from kerbwatch.analytics.readings import (
    REQUIRED_COVERAGE,
    SERIES_KEYS,
    is_valid_reading,
    get_sensor_limits,
    deduplicate_series_points,
    compute_tiled_block_means,
    filter_valid_readings,
)
from kerbwatch.functions.columns import (
    any_of,
    all_not_null,
    with_columns_evaluated_once,
)
from kerbwatch.functions.grid import (
    BLOCK_KEYS,
    BLOCK_HOUR_KEYS,
    TILE_KEYS,
    in_own_tile,
    with_block,
)
from kerbwatch.functions.numbers import round_for_comparison
from kerbwatch.functions.sensors import equipment_letters
from kerbwatch.functions.times import (
    HOUR,
    day_start,
    epoch_seconds,
    hour_of_day,
    hour_start,
    seconds_between,
)
from kerbwatch.operators import kernels
from kerbwatch.operators.joins import lookup_join
from kerbwatch.operators.series import label_runs, with_window_columns

# Maps each equipment type to its letter code in node descriptions and its reporting subsystem.
EQUIPMENT = {
    "chemical": ("C", "chemsense"),
    "optical": ("A", "alphasense"),
    "dustbox": ("P", "dustbox"),
}

# A node with a clock failure resets to 1970 or 2000, or reports times beyond the 32-bit epoch limit.
PLAUSIBLE_TIME_RANGE = (epoch_seconds("2010-01-01"), 2**31 - 1)


def find_outages(observations: DataFrame, gap_threshold: int = 2 * HOUR) -> DataFrame:
    """Find reporting gaps longer than ``gap_threshold`` seconds, along with each node's median gap."""
    report_times = (
        observations.filter(all_not_null("vsn")).select("vsn", "ts").distinct()
    )
    gaps = with_window_columns(
        report_times, ["vsn"], 1, lambda window: {"back_at": lead("ts").over(window)}
    )
    gap = seconds_between("ts", "back_at")
    outage = when(gap > gap_threshold, struct(col("ts").alias("last_seen"), "back_at"))

    # Pre-aggregate non-outage gaps by length so the median is computed over few rows per node.
    cumulative_window = Window.partitionBy("vsn").orderBy("gap_seconds")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        gaps.filter(all_not_null("back_at"))
        .groupBy("vsn", gap.alias("gap_seconds"), outage.alias("outage"))
        .count()
        .withColumn(
            "upper_half",
            2 * F.sum("count").over(cumulative_window)
            >= F.sum("count").over(full_window),
        )
        .withColumn(
            "usual_gap",
            F.min(when(col("upper_half"), col("gap_seconds"))).over(full_window),
        )
        .filter(all_not_null("outage"))
        .select("vsn", "outage.*", "gap_seconds", "usual_gap")
    )


def compute_completeness(observations: DataFrame, sensors: DataFrame) -> DataFrame:
    """Count total readings, valid readings and hours with a valid reading per sensor and day.

    A day is ``complete`` if at least 75% of its hours have a valid reading, the coverage required
    for a representative daily mean.
    """
    hour_bit = when(
        is_valid_reading(), call_function("shiftleft", lit(1), hour_of_day())
    ).otherwise(0)
    return (
        lookup_join(
            observations.filter(all_not_null("vsn")),
            get_sensor_limits(sensors),
            ["sensor_path"],
        )
        .groupBy(*SERIES_KEYS, day_start())
        .agg(
            F.count("*").alias("readings"),
            count_if(is_valid_reading()).alias("usable"),
            bit_count(bit_or(hour_bit)).alias("usable_hours"),
        )
        .withColumn("complete", col("usable_hours") >= REQUIRED_COVERAGE * 24)
    )


def build_location_history(
    observations: DataFrame, valid_time_range: tuple[int, int] = PLAUSIBLE_TIME_RANGE
) -> DataFrame:
    """Build each node's location history from its observations, with one row per continuous stay in a block.

    If a node reports several blocks in the same second, the smallest is used, so devices that
    share a VSN and report concurrently don't look like constant movement. Observations outside
    ``valid_time_range`` cannot be ordered relative to the rest. They form separate stays,
    which are flagged ``wrong_clock`` and never count as moves.
    """
    positions = (
        with_block(observations.filter(all_not_null("vsn")))
        .select("vsn", "ts", *BLOCK_KEYS)
        .distinct()
        .groupBy("vsn", "ts")
        .agg(F.min(struct(*BLOCK_KEYS)).alias("block"))
        .withColumn("wrong_clock", ~col("ts").between(*valid_time_range))
    )
    return (
        label_runs(
            positions,
            ["vsn", "wrong_clock"],
            lambda previous, current: previous["block"] != current["block"],
        )
        .groupBy(
            "vsn", col("run_start").alias("start_ts"), "block.cell_y", "block.cell_x"
        )
        .agg(
            F.max("ts").alias("end_ts"),
            bool_and(all_not_null("previous") & ~col("wrong_clock")).alias(
                "moved_here"
            ),
            bool_or("wrong_clock").alias("wrong_clock"),
        )
    )


def find_stuck_runs(
    observations: DataFrame, min_points: int = 6, min_seconds: int = 6 * HOUR
) -> DataFrame:
    """Find runs of consecutive identical values from a sensor.

    Few points repeat the previous value, so the series is filtered to those before grouping into runs.
    """
    repeated_points = with_window_columns(
        deduplicate_series_points(observations),
        SERIES_KEYS,
        1,
        lambda window: {
            "earlier_ts": lag("ts").over(window),
            "earlier_value": lag("value_hrf").over(window),
        },
        keep=col("earlier_value") == col("value_hrf"),
    ).drop("earlier_value")
    return (
        label_runs(
            repeated_points,
            SERIES_KEYS,
            lambda previous, current: current["earlier_ts"] != previous["ts"],
        )
        .groupBy(*SERIES_KEYS, "run_start")
        .agg(
            F.min("earlier_ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            (F.count("*") + 1).alias("points"),
            F.max("value_hrf").alias("value_hrf"),
        )
        .filter(
            (col("points") >= min_points)
            & (seconds_between("start_ts", "end_ts") >= min_seconds)
        )
        .drop("run_start")
    )


def detect_spikes(
    observations: DataFrame,
    half_window: int = 3,
    mad_multiplier: float = 6.0,
    margin: float = 5.0,
) -> DataFrame:
    """Detect outliers in each sensor's time series with a Hampel filter.

    A spike differs from the rolling median by more than ``mad_multiplier`` median absolute deviations plus ``margin``.
    """
    offsets = {
        f"near_{offset + half_window}": offset
        for offset in range(-half_window, half_window + 1)
        if offset
    }
    window_values = [col(name) for name in (*offsets, "value_hrf")]

    def median(values: list[Column]) -> Column:
        return sort_array(array(values))[half_window]

    candidates = with_window_columns(
        deduplicate_series_points(observations),
        SERIES_KEYS,
        half_window,
        lambda window: {
            name: lead("value_hrf", offset).over(window)
            for name, offset in offsets.items()
        },
        keep=all_not_null(*offsets)
        & (F.abs(col("value_hrf") - median(window_values)) > margin),
    )
    deviations = [F.abs(value - col("local_median")) for value in window_values]
    return (
        with_columns_evaluated_once(candidates, local_median=median(window_values))
        .withColumn("local_spread", median(deviations))
        .filter(
            round_for_comparison(deviations[-1] - mad_multiplier * col("local_spread"))
            > margin
        )
        .select(*SERIES_KEYS, "ts", "value_hrf", "local_median", "local_spread")
    )


def compute_thermometer_bias(
    observations: DataFrame, sensors: DataFrame, bias_threshold: float = 4.0
) -> DataFrame:
    """Compare each node's hourly temperature with the median of the other nodes in its 3x3 block neighbourhood."""
    return (
        with_peer_level(filter_valid_readings(observations, sensors, "temperature"))
        .groupBy("vsn")
        .agg(
            F.count("*").alias("samples"),
            avg("level").alias("own_mean"),
            avg("peer").alias("peer_mean"),
        )
        .withColumn(
            "suspect",
            round_for_comparison(F.abs(col("own_mean") - col("peer_mean")))
            > bias_threshold,
        )
    )


def with_peer_level(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each node's mean ``level`` per block, hour and ``keys``, where at least two peer nodes have data.

    ``peer`` is the median level of the other nodes in the 3x3 block neighbourhood. Readings are
    shuffled once, and medians are computed per tile and day.
    """
    partition_keys = (*keys, "day_ts")
    output_cols = [*keys, *BLOCK_HOUR_KEYS, "vsn", "level"]
    bucketed_readings = readings.filter(all_not_null("vsn")).withColumns(
        {"day_ts": day_start(), "hour_ts": hour_start()}
    )
    samples = compute_tiled_block_means(
        bucketed_readings, 1, partition_keys, ["vsn", "hour_ts"]
    ).withColumn("inside", in_own_tile())
    peer_medians = kernels.peer_medians

    def add_peer_medians(tile: pa.Table) -> pa.Table:
        coordinates = np.stack(
            [
                tile["hour_ts"].to_numpy() // HOUR,
                *(tile[key].to_numpy() for key in BLOCK_KEYS),
            ]
        )
        node_codes = (
            tile["vsn"]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        has_enough_peers, medians = peer_medians(
            coordinates, node_codes, tile["level"].to_numpy()
        )
        tile = tile.filter(has_enough_peers).append_column("peer", pa.array(medians))
        return tile.select([*output_cols, "peer"]).filter(tile["inside"])

    schema = samples.select(*output_cols, col("level").alias("peer")).schema
    return samples.groupBy(*TILE_KEYS, *partition_keys).applyInArrow(
        add_peer_medians, schema
    )


def parse_declared_equipment(nodes: DataFrame) -> DataFrame:
    """Parse each node's description into one boolean flag per equipment type."""
    letters = equipment_letters("description")
    flags = [
        letters.contains(letter).alias(f"has_{kind}")
        for kind, (letter, _) in EQUIPMENT.items()
    ]
    return nodes.select("node_id", *flags)


def check_equipment(nodes: DataFrame, digest_readings: DataFrame) -> DataFrame:
    """Compare each node's declared equipment with its reading counts per equipment type and flag mismatches."""
    count_exprs = {
        f"{kind}_readings": count_if(col("subsystem") == name)
        for kind, (_, name) in EQUIPMENT.items()
    }
    reading_counts = (
        digest_readings.filter(
            col("subsystem").isin([subsystem for _, subsystem in EQUIPMENT.values()])
        )
        .groupBy("node_id")
        .agg(*(count.alias(name) for name, count in count_exprs.items()))
    )
    mismatch = any_of(
        col(f"has_{kind}") != (col(f"{kind}_readings") > 0) for kind in EQUIPMENT
    )
    joined = (
        parse_declared_equipment(nodes)
        .join(reading_counts, "node_id", "left")
        .fillna(0, list(count_exprs))
    )
    return joined.withColumn("mismatch", mismatch)
