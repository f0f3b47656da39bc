"""String and array column expressions that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    concat,
    floor,
    get,
    lit,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, normalized first because Spark splits fastest on a single literal character."""
    normalized = replace(text, lit("\n"), lit(" "))
    for char in "\t\r\v\f":
        normalized = replace(normalized, lit(char), lit(" "))
    return array_remove(split(normalized, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for each element of an array."""
    return transform(array(value), lambda x: body(x))[0]


def total(numbers: Column, data_type: str = "bigint") -> Column:
    return aggregate(numbers, lit(0).cast(data_type), lambda acc, x: acc + x)


def with_prefix_sums(
    numbers: Column, body: Callable[[Callable[[Column], Column]], Column]
) -> Column:
    """Return ``body(prefix_sum)``, where ``prefix_sum(index)`` is the exclusive prefix sum of ``numbers``.

    Spark has no array scan function. Precomputing sums for blocks of sqrt(n) elements makes each
    lookup O(sqrt(n)) instead of O(n).
    """

    def scan(values: Column, width: Column) -> Column:
        blocks = sequence(lit(0), floor(size(values) / width).cast("int"))
        block_sums = transform(
            blocks, lambda block: total(F.slice(values, block * width + 1, width))
        )

        def prefix_sum(sums: Column, index: Column) -> Column:
            full_block_sums = F.slice(sums, 1, floor(index / width).cast("int"))
            return total(full_block_sums) + total(
                F.slice(values, index - index % width + 1, index % width)
            )

        return let(block_sums, lambda sums: body(lambda index: prefix_sum(sums, index)))

    return let(
        numbers,
        lambda values: let(
            sqrt(size(values)).cast("int") + 1, lambda width: scan(values, width)
        ),
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans (start, end, ...) into a sorted array of disjoint spans.

    Starts and ends are sorted independently, so a merged span ends wherever the next start exceeds
    the current end. Each merged span keeps the other fields of its first input span.
    """

    def merge(ordered: Column, ends: Column) -> Column:
        first_spans = F.filter(
            ordered,
            lambda span, i: coalesce(span["start"] > get(ends, i - 1), lit(True)),
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(ordered, i + 1)["start"] > end, lit(True))
        )
        return zip_with(
            first_spans, merged_ends, lambda span, end: span.withField("end", end)
        )

    return let(
        sort_array(spans),
        lambda ordered: let(
            sort_array(ordered["end"]), lambda ends: merge(ordered, ends)
        ),
    )


def map_span_gaps(
    spans: Column, length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(position, size)`` to the gaps before, between and after sorted spans. Positions are 1-based."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length))
    return zip_with(starts, ends, lambda start, end: func(start + 1, end - start))
