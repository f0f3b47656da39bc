"""Expressions for sensor paths (``subsystem.sensor.parameter``) and node equipment letters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract

from kerbwatch.functions.columns import ColumnOrName, any_of

# SQL LIKE patterns for the gas and particulate sensors; "_" matches any single character.
AIR_QUALITY_PATHS = ("chemsense.%", "alphasense.opc_n2.pm%")
ALL_PATHS = ("%",)

PATH_PARTS = ("subsystem", "sensor", "parameter")


def path_matches(patterns: Sequence[str]) -> Column:
    """Return whether ``sensor_path`` matches any of the SQL LIKE ``patterns``. A null path never matches."""
    return any_of(col("sensor_path").like(pattern) for pattern in patterns)


def build_sensor_path() -> Column:
    """Build ``sensor_path`` from its three component columns. Return null if any of them is null."""
    return concat("subsystem", lit("."), "sensor", lit("."), "parameter").alias(
        "sensor_path"
    )


def equipment_letters(description: ColumnOrName) -> Column:
    """Extract the text in a description's first pair of square brackets, or an empty string if there is none."""
    return coalesce(regexp_extract(description, r"\A[^\[]*+\[([^\]]*+)\]", 1), lit(""))
