"""Small helpers for writing column expressions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return whether all ``columns`` are non-null."""
    return all_of(as_column(column).isNotNull() for column in columns)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns that must be evaluated only once per row.

    Spark inlines a column's expression into every downstream filter that references it, unless the
    column comes from a generator. A single-row generator therefore acts as an optimization barrier.
    Filters on the other columns are still pushed down to the scan.
    """
    df, temp_names = df.withColumns(columns), {
        name: f"_costly_{name}" for name in columns
    }
    generator = inline(
        array(struct(*(col(name).alias(temp_names[name]) for name in columns)))
    )
    return df.select("*", generator).select(
        *(col(temp_names.get(name, name)).alias(name) for name in df.columns)
    )
