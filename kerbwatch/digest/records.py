"""Parse a digest's string fields into typed records. Invalid values become null; no rows are dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, when

from kerbwatch import schemas
from kerbwatch.functions.columns import with_columns_evaluated_once
from kerbwatch.functions.numbers import parse_decimal, parse_integer, parse_number
from kerbwatch.functions.sensors import PATH_PARTS, build_sensor_path
from kerbwatch.functions.times import parse_digest_time

UNAVAILABLE = "NA"


def parse_measurement(column: str) -> Column:
    """Parse a value column as a number. Serial numbers become null, even if they look numeric (``1407E8``)."""
    return when(~col("parameter").eqNullSafe("id"), parse_number(column))


def is_blank(column: str) -> Column:
    return coalesce(column, lit("")) == ""


def with_timestamp(df: DataFrame) -> DataFrame:
    """Parse the ``timestamp`` column of the readings file into ``ts`` (epoch seconds)."""
    return with_columns_evaluated_once(df, ts=parse_digest_time("timestamp"))


def readings(df: DataFrame) -> DataFrame:
    """Return each reading's timestamp, node ID, sensor path, and raw and HRF values as both text and numbers."""
    return with_timestamp(df).select(
        "ts",
        "node_id",
        build_sensor_path(),
        nullif("value_raw", lit(UNAVAILABLE)).alias("raw_text"),
        nullif("value_hrf", lit(UNAVAILABLE)).alias("hrf_text"),
        parse_measurement("value_raw").alias("raw_number"),
        parse_measurement("value_hrf").alias("hrf_number"),
    )


def installations(df: DataFrame) -> DataFrame:
    """Parse each node's location and installation period. Only a blank end timestamp means it is still installed."""
    return df.select(
        "line_no",
        "node_id",
        "project_id",
        "vsn",
        "address",
        parse_decimal("lat", schemas.COORDINATE_TYPE).alias("lat"),
        parse_decimal("lon", schemas.COORDINATE_TYPE).alias("lon"),
        "description",
        parse_digest_time("start_timestamp").alias("start_ts"),
        parse_digest_time("end_timestamp").alias("end_ts"),
        is_blank("end_timestamp").alias("still_installed"),
    )


def sensors(df: DataFrame) -> DataFrame:
    """Return each sensor's full path, path components, unit and datasheet bounds."""
    return df.select(
        build_sensor_path(),
        *PATH_PARTS,
        "ontology",
        "hrf_unit",
        parse_decimal("hrf_minval", schemas.BOUND_TYPE).alias("hrf_min"),
        parse_decimal("hrf_maxval", schemas.BOUND_TYPE).alias("hrf_max"),
        "datasheet",
    )


def stage_nodes(df: DataFrame) -> DataFrame:
    """Stage the node file for the node dimension. Digests have no community areas, so that column is null."""
    return installations(df).withColumn("community_area", lit(None).cast("string"))


def stage_sensors(df: DataFrame) -> DataFrame:
    """Stage the sensor file for the sensor dimension, with one batch per subsystem and null type and measure."""
    null_str = lit(None).cast("string")
    return sensors(df).withColumns(
        {"batch": col("subsystem"), "sensor_type": null_str, "sensor_measure": null_str}
    )


def provenance(df: DataFrame) -> DataFrame:
    """Parse each digest's source and publication dates. A missing end date defaults to the creation date."""
    created_ts = parse_digest_time("creation_date")
    return df.select(
        "project_id",
        parse_integer("data_format_version", "int").alias("data_format_version"),
        parse_digest_time("data_start_date").alias("start_ts"),
        coalesce(parse_digest_time("data_end_date"), created_ts).alias("end_ts"),
        created_ts.alias("created_ts"),
        "url",
    )
