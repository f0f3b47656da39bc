"""Upsample and downsample documents so that each source gets its target share of a training mix."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substr,
    try_divide,
    when,
    xxhash64,
)

from kerbwatch.operators.joins import lookup_join
from kerbwatch.session import (
    loop_storage,
    create_local_dataframe,
    materialize_to_parquet,
)

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_DRAW_BITS = 53


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up weights by source name. The key ``None`` matches the null source."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(lit(name)), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return assign_weights


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Return a weighting that assigns the weights in ``cycle`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sorted_sources = sources.orderBy(asc_nulls_last("source"))
        sorted_sources = materialize_to_parquet(
            sorted_sources.withColumns(
                {"part": spark_partition_id(), "row": monotonically_increasing_id()}
            )
        )
        partition_offsets, preceding_rows = [], 0
        for partition_id, first_row_id, row_count in sorted(
            sorted_sources.groupBy("part").agg(F.min("row"), count("*")).collect()
        ):
            partition_offsets.append((partition_id, preceding_rows - first_row_id))
            preceding_rows += row_count
        ranked = sorted_sources.join(
            broadcast(
                create_local_dataframe(
                    sources.sparkSession, "part int, shift bigint", partition_offsets
                )
            ),
            "part",
        )
        weight_index = ((col("row") + col("shift")) % len(cycle)).cast("int")
        return ranked.select(
            *sources.columns,
            lit([float(weight) for weight in cycle])[weight_index].alias("weight"),
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    size: Column,
    weighting: Weighting,
    budget: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
    draws: int = 64,
    hashed_columns: Sequence[str] = ("doc_id", "text"),
    source_column: str = "source",
) -> DataFrame:
    """Compute the number of copies of each document in a mix of ``budget`` times the corpus' total ``size``.

    The budget is allocated to sources by weight. A source's target is capped at ``max_rate`` times
    its size, and the excess is redistributed by weight among the others until none exceeds its cap.
    A document from a source with sampling rate r (target / size) is included floor(r) times, and once
    more with probability r - floor(r), based on a hash of its ``hashed_columns``. Each source tries
    ``draws`` hash seeds and uses the one that comes closest to its target, which reduces sampling
    error for small sources; ``draws=1`` gives plain Bernoulli sampling. The result is deterministic
    and independent of partitioning.

    Returns one row per input row: ``document`` (the row as a struct, to avoid column name collisions),
    ``size``, ``source_size``, ``target`` and ``copies``. A null or negative size counts as 0, null
    is treated as a regular source, and a source with no size or weight has target 0. Distinct texts
    are sampled independently, even if their ids are equal or null; duplicate rows get the same
    outcome. An empty input gives an empty result.
    """
    if budget < 0 or max_rate < 0 or draws < 1:
        raise ValueError(
            "budget and max_rate must not be negative, and draws must be positive"
        )
    source = col(source_column).cast("string")
    keyed_docs = docs.select(
        struct("*").alias("document"),
        # Encode the source as a non-null join key.
        coalesce(concat(lit("="), source), lit("")).alias("key"),
        xxhash64(*hashed_columns, lit(seed)).alias("ticket"),
        greatest(size.cast("bigint"), lit(0)).alias("size"),
    )
    with loop_storage(docs.sparkSession) as materialize:
        doc_sizes = materialize(keyed_docs.drop("document"))
        sources = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
        sources = sources.withColumn(
            "source", when(col("key") != "", substr("key", lit(2)))
        )
        targets = materialize(
            _with_targets(materialize(weighting(sources)), budget, max_rate)
        )
        rates = materialize_to_parquet(
            targets.join(_select_best_draws(doc_sizes, targets, draws), "key")
        )
    copies = floor("rate") + _gets_extra_copy(col("draw")).cast("bigint")
    docs_with_rates = lookup_join(keyed_docs, rates, ["key"], "inner")
    return docs_with_rates.select(
        "document", "size", "source_size", "target", copies.alias("copies")
    )


def build_mix(
    docs: DataFrame, size: Column, weighting: Weighting, **options
) -> DataFrame:
    """Resample ``docs``, emitting the number of copies of each row that ``plan_mix`` computes for these arguments."""
    plan = plan_mix(docs, size, weighting, **options).filter("copies > 0")
    return plan.select("document", explode(sequence(lit(1), "copies"))).select(
        "document.*"
    )


def _with_targets(sources: DataFrame, budget: float, max_rate: float) -> DataFrame:
    """Compute each source's target size and sampling rate by water-filling.

    The size allocated per unit of weight is raised until the sources, each up to its cap, fill the budget.
    """
    weight = greatest("weight", lit(0.0))
    size_cap = col("source_size") * float(max_rate)
    size_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = (weight > 0) & (size_cap <= weight * size_per_weight)
        corpus_size, capped_count, capped_source_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, weight).cast("decimal(38, 18)")),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            break
        size_per_weight = max(
            size_per_weight,
            (budget * corpus_size - max_rate * capped_source_size)
            / float(uncapped_weight),
        )
        prev_capped_count = capped_count
    target = least(weight * size_per_weight, size_cap)
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    return sources.select(
        "key", "source_size", target.alias("target"), rate.alias("rate")
    )


def _gets_extra_copy(draw: Column) -> Column:
    """Check whether a document gets an extra copy by comparing a hash-derived uniform value to the rate's fractional part."""
    uniform = shiftrightunsigned(xxhash64("ticket", draw), 64 - _DRAW_BITS) / float(
        1 << _DRAW_BITS
    )
    return uniform < col("rate") % 1


def _select_best_draws(
    doc_sizes: DataFrame, targets: DataFrame, draws: int
) -> DataFrame:
    """For each source, select the draw whose extra copies bring the sampled size closest to its target."""
    trials = lookup_join(doc_sizes, targets.select("key", "rate"), ["key"], "inner")
    trials = trials.withColumn("draw", explode(sequence(lit(0), lit(draws - 1))))
    extra_size = F.sum(when(_gets_extra_copy(col("draw")), col("size")).otherwise(0))
    sampling_errors = trials.groupBy("key", "draw").agg(
        F.abs(extra_size - F.sum("size") * (first("rate") % 1)).alias("miss")
    )
    return sampling_errors.groupBy("key").agg(
        F.min(struct("miss", "draw"))["draw"].alias("draw")
    )
