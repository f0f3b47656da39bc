"""Enrichment and validation of digest readings using node and sensor metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lit, struct, when

from kerbwatch import schemas
from kerbwatch.digest import records
from kerbwatch.functions.columns import (
    all_of,
    all_not_null,
    with_columns_evaluated_once,
)
from kerbwatch.functions.numbers import parse_number
from kerbwatch.functions.sensors import PATH_PARTS, build_sensor_path
from kerbwatch.operators.intervals import (
    DISTANT_FUTURE,
    count_events_in_periods,
    flatten_periods,
    merge_periods,
    period_join,
)
from kerbwatch.operators.joins import lookup_join
from kerbwatch.session import checkpoint
from kerbwatch.warehouse.catalog import Warehouse
from kerbwatch.warehouse.table import Table

_TRACKED_COLUMNS = ("project_id", "vsn", "lat", "lon")


def with_location_and_unit(
    readings: DataFrame, nodes: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Enrich each reading with its unit and its node's location as of the reading time.

    Where installations overlap, the last one in the file takes precedence.
    """
    installations = records.installations(nodes).select(
        "node_id", "line_no", "start_ts", "end_ts", "vsn", "lat", "lon"
    )
    timeline = checkpoint(
        flatten_periods(installations, ["node_id"], priority="line_no")
    )
    units = sensors.groupBy(*PATH_PARTS).agg(F.min("hrf_unit").alias("hrf_unit"))
    readings_with_unit = lookup_join(
        records.with_timestamp(readings.drop("value_raw")), units, PATH_PARTS
    )
    return period_join(readings_with_unit, timeline, ["node_id"]).select(
        "ts",
        "node_id",
        build_sensor_path(),
        "value_hrf",
        "vsn",
        "lat",
        "lon",
        "hrf_unit",
    )


def node_versions_table(warehouse: Warehouse) -> Table:
    """Return the SCD Type 2 node dimension, where each version is valid over [``from_ts``, ``to_ts``)."""
    return warehouse.table(
        "node_versions",
        "node_id string, version int, from_ts bigint, to_ts bigint, project_id string, vsn string, "
        f"lat {schemas.COORDINATE_TYPE}, lon {schemas.COORDINATE_TYPE}",
    )


def build_node_versions(nodes: DataFrame) -> DataFrame:
    """Build one row per node and contiguous period with the same project, VSN and location.

    ``to_ts`` is null for open-ended versions. Where installations overlap, the last one in the file
    takes precedence, so an earlier one can become active again once it ends.
    """
    installations = records.installations(nodes).select(
        "node_id", "line_no", "start_ts", "end_ts", *_TRACKED_COLUMNS
    )
    window = Window.partitionBy("node_id").orderBy("start_ts")
    attributes = struct(*_TRACKED_COLUMNS)
    is_continuation = (lag("end_ts").over(window) == col("start_ts")) & (
        lag(attributes).over(window) == attributes
    )
    return (
        flatten_periods(installations, ["node_id"], priority="line_no")
        .withColumn("is_new", ~coalesce(is_continuation, lit(False)))
        .withColumn("version", count_if("is_new").over(window).cast("int"))
        .groupBy("node_id", "version", *_TRACKED_COLUMNS)
        .agg(F.min("start_ts").alias("from_ts"), F.max("end_ts").alias("to_ts"))
        .withColumn("to_ts", when(col("to_ts") < DISTANT_FUTURE, col("to_ts")))
    )


def with_reading_counts(versions: DataFrame, readings: DataFrame) -> DataFrame:
    """Add a ``readings`` column counting the digest readings within each node version's validity period."""
    end_ts = coalesce("to_ts", lit(DISTANT_FUTURE))
    periods = versions.select(
        "node_id", "version", col("from_ts").alias("start_ts"), end_ts.alias("end_ts")
    )
    timestamped_readings = records.with_timestamp(
        readings.select("node_id", "timestamp").filter(
            all_not_null("node_id", "timestamp")
        )
    )
    counts = (
        period_join(timestamped_readings, periods, ["node_id"], "inner")
        .groupBy("node_id", "version")
        .count()
    )
    versions_with_counts = versions.join(counts, ["node_id", "version"], "left")
    return versions_with_counts.select(
        *versions.columns, coalesce("count", lit(0)).alias("readings")
    )


def filter_within_sensor_limits(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return numeric readings within all of their sensor's bounds, treating a missing bound as unbounded."""
    bounds = sensors.groupBy(*PATH_PARTS).agg(
        F.max(parse_number("hrf_minval")).alias("lowest"),
        F.min(parse_number("hrf_maxval")).alias("highest"),
    )
    value = col("value_hrf")
    available_readings = readings.drop("value_raw").filter(value != records.UNAVAILABLE)
    parsed_readings = with_columns_evaluated_once(
        available_readings, value_hrf=records.parse_measurement("value_hrf")
    )
    return (
        lookup_join(parsed_readings.filter(value.isNotNull()), bounds, PATH_PARTS)
        .filter(value.between(coalesce("lowest", value), coalesce("highest", value)))
        .select("timestamp", "node_id", *PATH_PARTS, value)
    )


def get_commissioned_periods(nodes: DataFrame) -> DataFrame:
    """Return each node's merged installation periods, regardless of location."""
    return checkpoint(merge_periods(records.installations(nodes), ["node_id"]))


def build_quality_report(
    readings: DataFrame, nodes: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Count each node's readings by status: the first publication rule they violate, or 'ok'."""
    known_sensors = (
        sensors.select(*PATH_PARTS).distinct().withColumn("sensor_listed", lit(True))
    )
    known_nodes = (
        nodes.select("node_id").distinct().withColumn("node_listed", lit(True))
    )
    is_value_missing = all_of(
        records.is_blank(field) | (col(field) == records.UNAVAILABLE)
        for field in ("value_raw", "value_hrf")
    )
    status = (
        when(col("ts").isNull(), "bad_time")
        .when(col("start_ts").isNull(), "not_commissioned")
        .when(col("sensor_listed").isNull(), "unlisted_sensor")
        .when(is_value_missing, "no_value")
        .otherwise("ok")
    )
    flagged_readings = lookup_join(
        records.with_timestamp(readings), known_sensors, PATH_PARTS
    )
    counts = (
        period_join(flagged_readings, get_commissioned_periods(nodes), ["node_id"])
        .groupBy("node_id", status.alias("status"))
        .agg(count("*").alias("readings"))
    )
    is_unknown_node = (col("status") == "not_commissioned") & col(
        "node_listed"
    ).isNull()
    return counts.join(known_nodes, "node_id", "left").select(
        "node_id",
        when(is_unknown_node, "unlisted_node").otherwise(col("status")).alias("status"),
        "readings",
    )


def compute_provenance_coverage(
    provenance: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return each digest's provenance with the number of readings in its publishing date range."""
    return count_events_in_periods(
        records.provenance(provenance),
        records.with_timestamp(readings),
        "readings_within",
    )
