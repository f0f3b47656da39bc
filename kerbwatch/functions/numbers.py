"""Numeric parsing, and rounding rules for stored facts and comparisons."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from kerbwatch.functions.columns import ColumnOrName, as_column

# A plain cast would also accept padded strings, "NaN", hex floats and suffixes such as "1d".
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(value: ColumnOrName) -> Column:
    """Return whether ``value`` is finite. NaN fails the check because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    return when(is_finite(value), as_column(value))


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an integer string as ``data_type``. Return null for fractions, invalid input or overflow."""
    text = as_column(text)
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_decimal(text: ColumnOrName, data_type: str) -> Column:
    """Parse a decimal string with optional sign and exponent as ``data_type``; null if invalid or out of range."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL), text.try_cast(data_type))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double. Return null if it is invalid or not finite."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def to_single_precision(value: ColumnOrName) -> Column:
    """Cast to a 32-bit float, the precision that sensors report. Return null on overflow."""
    return finite_or_null(as_column(value).cast("float"))


def round_measurement(value: ColumnOrName) -> Column:
    """Round a reading's 32-bit value to two decimal places for the fact table, so 2.675 becomes 2.67."""
    return F.round(to_single_precision(value).cast("double"), 2)


def round_coordinate(degrees: ColumnOrName) -> Column:
    """Round a latitude or longitude to two decimal places (about one city block) for the fact table."""
    return F.round(degrees, 2).cast("double")


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round to six decimal places so that summation order does not affect comparisons."""
    return F.round(value, 6)


def zero_if_tiny(value: Column) -> Column:
    """Replace values within floating-point tolerance of zero with 0."""
    return when(F.abs(value) <= 1e-9, 0.0).otherwise(value)


def mean_from_totals(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Compute the mean from a stored sum and count. Return null if there are no values, or 0 if they cancel out."""
    return zero_if_tiny(try_divide(total, count))


def has_variance(variance: Column, mean: Column) -> Column:
    """Return whether the variance exceeds floating-point error, relative to the mean."""
    return variance > (mean * 1e-12) ** 2
