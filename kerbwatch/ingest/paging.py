"""Time-ordered views of the landed API pages."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    coalesce,
    col,
    greatest,
    lit,
    struct,
    transform,
    unix_seconds,
)

from kerbwatch.functions.columns import with_columns_evaluated_once
from kerbwatch.functions.times import HOUR, parse_iso_time, period_number
from kerbwatch.ingest.loader import explode_pages
from kerbwatch.operators.ordering import max_before, sum_before
from kerbwatch.session import checkpoint

PAGE_SIZE = 5000
TIME_ORDER = ("ts", "page_id", "item_no")

# Rows with the same timestamp are sorted in groups of at most this many source pages.
_PAGES_PER_RANGE = 128


def get_next_page(
    pages: DataFrame, after: Sequence[int], page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the next ``page_size`` readings in time order, using keyset pagination.

    ``after`` is the (ts, page_id, item_no) of the last reading seen, so timestamp ties at a page
    boundary are neither skipped nor duplicated. Pass just (ts,) to start after a whole second.
    """
    sort_key = array(*(col(name).cast("bigint") for name in TIME_ORDER[: len(after)]))
    return (
        explode_pages(pages)
        .filter(
            col("ts").isNotNull() & (sort_key > lit(list(after)).cast("array<bigint>"))
        )
        .select("page_id", "item_no", "ts", "node_vsn", "sensor_path", "value")
        .orderBy(*TIME_ORDER)
        .limit(page_size)
    )


def repaginate(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Number readings in time order (``seq``) and assign them to pages of ``page_size`` rows (``out_page``).

    Timestamp ties are broken by source page and position, so no rows are lost at a page boundary.
    """
    readings = checkpoint(
        explode_pages(pages)
        .filter(col("ts").isNotNull())
        .select("page_id", "item_no", "ts", "node_vsn", "sensor_path")
    )
    range_keys = [
        period_number("ts", HOUR),
        struct("ts", period_number("page_id", _PAGES_PER_RANGE)),
    ]
    return sum_before(readings, lit(1), TIME_ORDER, range_keys).select(
        *readings.columns,
        (col("before") + 1).alias("seq"),
        (period_number("before", page_size) + 1).alias("out_page"),
    )


def trace_cursor(pages: DataFrame, start_ts: int) -> DataFrame:
    """Simulate a timestamp cursor over the pages in fetch order.

    For each page, return the cursor before and after it, and the number of readings that are newer
    than the cursor (``fresh``) or would be skipped as equal (``tied``) or older (``behind``).
    """
    page_times = transform(
        "data", lambda record: unix_seconds(parse_iso_time(record["timestamp"]))
    )
    times_df = checkpoint(
        with_columns_evaluated_once(pages, times=page_times).select(
            "page_id", "fetched_at", "times"
        )
    )
    range_keys = [
        period_number(unix_seconds("fetched_at"), HOUR),
        unix_seconds("fetched_at"),
        struct("fetched_at", period_number("page_id", _PAGES_PER_RANGE)),
    ]
    cursor = col("cursor_before")

    def count_readings(predicate: Callable[[Column], Column]) -> Column:
        return coalesce(array_size(F.filter("times", predicate)), lit(0)).cast("bigint")

    return (
        max_before(times_df, array_max("times"), ["fetched_at", "page_id"], range_keys)
        .withColumn("cursor_before", greatest("before", lit(start_ts)))
        .select(
            "page_id",
            cursor,
            greatest(cursor, array_max("times")).alias("cursor_after"),
            count_readings(lambda ts: ts > cursor).alias("fresh"),
            count_readings(lambda ts: ts == cursor).alias("tied"),
            count_readings(lambda ts: ts < cursor).alias("behind"),
        )
    )
