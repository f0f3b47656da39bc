"""Test source mixing against hand-computed target sizes and the resulting copy counts."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, first

from kerbwatch.llm import queries, queries_sql
from kerbwatch.llm.mixing import cyclic_weights, build_mix, named_weights, plan_mix
from tests.builders import make_df
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, table


def make_corpus(spark, source_sizes):
    """Create enough ten-word documents for each source to reach its word count in ``source_sizes``."""
    sources = [
        source for source, size in source_sizes.items() for _ in range(size // 10)
    ]
    return table(
        spark,
        [(doc_id, "w " * 10, None, source) for doc_id, source in enumerate(sources)],
    )


def summarize_by_source(plan_df):
    sampled_size = F.sum(col("size") * col("copies"))
    rows = (
        plan_df.groupBy("document.source")
        .agg(first("target"), sampled_size, collect_set("copies"))
        .collect()
    )
    return {
        source: (target, word_count, set(copies))
        for source, target, word_count, copies in rows
    }


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, no_broadcast):
    # Of 15,000 words, "B" would get 5,769 but is capped at 1,000. Then null would get 8,750 but is capped at 6,000.
    docs_df = make_corpus(spark, {"B": 500, "a": 3000, "é": 3500, None: 3000})
    summary = summarize_by_source(
        plan_mix(docs_df, queries.word_count(), **queries.MIX_OPTIONS)
    )
    expected = {
        "B": (1000, {2}),
        "a": (16000 / 3, {1, 2}),
        "é": (8000 / 3, {0, 1}),
        None: (6000, {2}),
    }
    for source, (target, copies) in expected.items():
        assert summary[source] == (
            pytest.approx(target),
            pytest.approx(target, rel=0.01),
            copies,
        )


def test_single_draw_samples_extra_copy_at_fractional_rate(spark):
    docs_df = make_corpus(spark, {"kept": 50_000, "left out": 1000})
    summary = summarize_by_source(
        plan_mix(
            docs_df,
            queries.word_count(),
            named_weights({"kept": 1}),
            budget=3.25,
            draws=1,
        )
    )
    assert summary == {
        "kept": (165_750, pytest.approx(165_750, abs=1000), {3, 4}),
        "left out": (0, 0, {0}),
    }


@pytest.mark.parametrize("doc_id", [None, 7])
def test_source_reaches_target_with_null_or_duplicate_ids(spark, doc_id):
    docs_df = table(spark, [(doc_id, f"text {i}", None, "crawl") for i in range(1000)])
    summary = summarize_by_source(
        plan_mix(docs_df, queries.word_count(), **queries.MIX_OPTIONS)
    )
    assert summary == {"crawl": (3000, pytest.approx(3000, rel=0.01), {1, 2})}


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs_df = make_corpus(spark, {"a": 700, "b": 900, "": 400, None: 800})
    plan_df = plan_mix(docs_df, queries.word_count(), **queries.MIX_OPTIONS).filter(
        "copies > 0"
    )
    mixed_df = build_mix(
        docs_df.repartition(5, "source"), queries.word_count(), **queries.MIX_OPTIONS
    )
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(
        mixed_df.groupBy("doc_id").count(), plan_df.select("document.doc_id", "copies")
    )


def test_cyclic_weights_follow_code_point_order_across_partitions(spark):
    names = sorted(["", "Z", "a", "￿", "😀", *(f"s{i}" for i in range(500))]) + [None]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        weights_df = cyclic_weights([5, 2, 1])(
            make_df(spark, "source string", [(name,) for name in reversed(names)])
        )
        assert_same_rows(
            weights_df,
            [(name, (5.0, 2.0, 1.0)[index % 3]) for index, name in enumerate(names)],
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_computes_sizes_and_targets_for_edge_case_rows(spark):
    rows = [
        *((None, text, None, "odd") for text in EDGE_CASE_TEXTS),
        *[(1, None, None, "void")] * 2,
        (2, "w\n" * 10**6),
    ]
    plan_df = plan_mix(table(spark, rows), queries.word_count(), **queries.MIX_OPTIONS)
    expected = (
        [(size, 9, 18.0) for size in (0, 0, 0, 1, 2, 3, 3)]
        + [(0, 0, 0.0)] * 2
        + [(10**6, 10**6, 1_499_995.5)]
    )
    assert_same_rows(plan_df.select("size", "source_size", "target"), expected)


def test_mix_meets_targets_on_sample_dataset(spark, typical_dir):
    result_df = queries.source_mix(spark, typical_dir).cache()
    assert_matches_sql(
        result_df.select("doc_id", "size", "source_size"),
        queries_sql.SOURCE_SIZES,
        typical_dir,
    )
    source_stats = (
        result_df.groupBy("source")
        .agg(first("source_size"), first("target"), F.sum("taken"))
        .collect()
    )
    assert sum(row[2] for row in source_stats) == pytest.approx(
        1.5 * sum(row[1] for row in source_stats)
    )
    assert all(
        target <= 2 * size and sampled_size == pytest.approx(target, rel=0.03)
        for _, size, target, sampled_size in source_stats
    )


def test_empty_input_returns_no_rows(spark):
    assert build_mix(
        table(spark, []), queries.word_count(), **queries.MIX_OPTIONS
    ).isEmpty()
