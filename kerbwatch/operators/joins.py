"""Skew-resistant joins between large DataFrames and lookup tables."""

from __future__ import annotations

import re
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, octet_length

from kerbwatch.functions.columns import all_of
from kerbwatch.operators.partitioning import rebalance
from kerbwatch.sources.files import Location

_BYTES_PER_FIELD = 8
_UNIT_SHIFT = {"": 0, "k": 10, "m": 20, "g": 30, "t": 40}
_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# Size cache for lookups with few input files, keyed by plan and files. Entries expire in case a plan has other inputs.
_REMEMBERED_FILES = 32
_REMEMBERED_SIZES = 256
_REMEMBERED_SECONDS = 3600
_sizes: dict[tuple, tuple[int, float]] = {}


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if switched off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting).groups()
    return int(number) << _UNIT_SHIFT[unit]


def fits_in_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the broadcast threshold, reusing the cached size for the same plan and files.

    Size estimates are unreliable: compressed files understate a table, and database scans have none.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    if threshold < 0:
        return False
    files = sorted(df.inputFiles())
    if not 0 < len(files) <= _REMEMBERED_FILES:
        return measured_size(df) <= threshold
    cache_key = (
        df.semanticHash(),
        *((file, Location.of_uri(df.sparkSession, file).version()) for file in files),
    )
    size, expiry = _sizes.get(cache_key, (0, 0.0))
    if expiry <= time.monotonic():
        if len(_sizes) >= _REMEMBERED_SIZES:
            _sizes.clear()
        size, _ = _sizes[cache_key] = (
            measured_size(df),
            time.monotonic() + _REMEMBERED_SECONDS,
        )
    return size <= threshold


def measured_size(df: DataFrame) -> int:
    """Return the approximate in-memory size of ``df`` in bytes."""
    text = concat_ws("", *(col(name).cast("string") for name in df.columns))
    return (
        df.agg(F.sum(octet_length(text) + _BYTES_PER_FIELD * len(df.columns))).first()[
            0
        ]
        or 0
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``df`` to a dimension table, using a broadcast join if it fits and a skew-aware sort-merge join otherwise.

    Rows match if their ``keys`` are equal and ``condition`` holds. ``how`` is inner, left,
    left_semi or left_anti. No action is triggered on ``df``, so it may be a streaming DataFrame.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = all_of(
        col(key) == col(alias) for key, alias in key_aliases.items()
    )
    if condition is not None:
        join_condition &= condition
    lookup = (
        broadcast(lookup)
        if fits_in_broadcast(lookup)
        else _prepare_skew_join(lookup, df).hint("merge")
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def summary_join(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to an aggregate whose size is too expensive to measure up front.

    Adaptive query execution (AQE) broadcasts the summary if it turns out to be small, and otherwise
    splits skewed partitions across several tasks.
    """
    return df.join(_prepare_skew_join(summary, df), list(keys), how)


def null_safe_anti_join(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``keys`` do not occur in ``existing``, treating nulls as equal."""
    existing_keys = existing.select(
        *(col(key).alias(f"_seen_{key}") for key in keys)
    ).distinct()
    return df.join(
        existing_keys,
        all_of(col(key).eqNullSafe(col(f"_seen_{key}")) for key in keys),
        "left_anti",
    )


def _prepare_skew_join(right: DataFrame, left: DataFrame) -> DataFrame:
    """Rebalance ``right`` so that AQE can split skewed partitions when it is joined to ``left``.

    Spark only splits joins that read both sides directly from a shuffle, which an aggregate on the
    join keys would prevent. It also skips splits that introduce an extra shuffle unless forced, so
    this enables ``forceOptimizeSkewedJoin`` if the session has not set it explicitly.
    """
    if left.sparkSession.conf.get(_FORCE_SKEW_JOIN_CONF, None) is None:
        left.sparkSession.conf.set(_FORCE_SKEW_JOIN_CONF, "true")
    return rebalance(right)
