"""Tests that pivot search returns the same results as brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from kerbwatch.llm import pivot_search, queries, queries_sql
from kerbwatch.llm.pivot_search import (
    PivotTable,
    compute_pivot_distances,
    quantize,
    top_k,
)
from kerbwatch.session import setting
from tests.builders import make_df
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import table

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def make_clustered_vectors(count):
    rng = np.random.default_rng(count)
    points = rng.normal(size=(20, 8))[rng.integers(20, size=count)] + rng.normal(
        scale=0.05, size=(count, 8)
    )
    return (1024 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(
        np.int64
    )


def brute_force_top_k(rows, query_rows, k):
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
        )
        neighbors = [(vec_id, -score) for score, vec_id in scored if vec_id != query_id]
        yield from ((query_id, rank, *hit) for rank, hit in enumerate(neighbors[:k], 1))


@pytest.mark.parametrize("block_cells", [1 << 20, 1500])
def test_matches_brute_force_with_clusters_ties_and_mixed_dimensions(
    spark, block_cells
):
    rng = np.random.default_rng(0)
    vectors = [
        *make_clustered_vectors(300).tolist(),
        *rng.integers(-2, 3, (150, 3)).tolist(),
        *[[5, 5]] * 200,
        [],
        [0],
        [2**30, 1],
    ]
    rows = list(enumerate(vectors, -50))
    query_rows = rows[::9] + rows[-3:]
    result = top_k(
        table(spark, rows, VECTORS_SCHEMA),
        table(spark, query_rows, VECTORS_SCHEMA),
        block_cells=block_cells,
    )
    assert_same_rows(result, brute_force_top_k(rows, query_rows, 10))


@pytest.mark.parametrize("block_cells", [1 << 20, 1500])
def test_searches_all_blocks_across_partitions(spark, block_cells):
    rows = list(enumerate(make_clustered_vectors(200).tolist()))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        result = top_k(
            table(spark, rows, VECTORS_SCHEMA),
            table(spark, rows[::4], VECTORS_SCHEMA),
            block_cells=block_cells,
        )
        assert_same_rows(result, brute_force_top_k(rows, rows[::4], 10))


def test_supports_large_components_when_score_does_not_overflow(spark):
    rows = [(0, [3, 1]), (1, [2**40 + 1, 2**40]), (2, [2**40, -(2**40)]), (3, [-1, 2])]
    vectors = table(spark, rows, VECTORS_SCHEMA)
    assert_same_rows(top_k(vectors, vectors, k=2), brute_force_top_k(rows, rows, 2))


def test_prunes_most_candidates_for_clustered_vectors():
    vectors = make_clustered_vectors(5000)
    distances = compute_pivot_distances(vectors, vectors[:32])
    ids, scores, n_scored = PivotTable.of(np.arange(5000), vectors, distances).search(
        vectors[99], distances[99], 10, 99
    )
    assert n_scored < 500
    assert list(zip(ids, scores)) == [
        hit[2:]
        for hit in brute_force_top_k(enumerate(vectors), [(99, vectors[99])], 10)
    ]


def test_skips_invalid_vectors_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [3e38, 1.0],
        [1e15, 1.0],
    ]
    rows = [
        (0, [1.0, -0.0001]),
        (1, [0.5, 0.5]),
        (1, [0.5, 0.5]),
        (1, [0.1, 0.0]),
        (None, [1.0]),
        *enumerate(invalid_vectors, 2),
    ]
    vectors = make_df(spark, "vec_id bigint, x array<float>", rows).withColumn(
        "vector", quantize(col("x"), 1024)
    )
    assert_same_rows(
        top_k(vectors, vectors), [(0, 1, 1, 1023 * 512), (1, 1, 0, 1023 * 512)]
    )


def test_skewed_id_is_distributed_across_blocks(spark, monkeypatch):
    original_search_block = pivot_search._search_block

    def search_block_with_size_limit(query_vectors, vectors, *options):
        if vectors.num_rows > 100:
            raise MemoryError(f"a block of {vectors.num_rows} vectors")
        return original_search_block(query_vectors, vectors, *options)

    monkeypatch.setattr(pivot_search, "_search_block", search_block_with_size_limit)
    rows = [*((1, [i]) for i in range(600)), *((i, [i]) for i in range(2, 400))]
    result = top_k(
        table(spark, rows, VECTORS_SCHEMA),
        table(spark, [(0, [2])] * 50, VECTORS_SCHEMA),
        k=3,
        block_cells=1500,
    )
    assert_same_rows(result, [(0, 1, 1, 1198), (0, 2, 399, 798), (0, 3, 398, 796)])


def test_vectors_are_not_padded_to_outlier_dimension(spark):
    # Padding all vectors to the same length would take 32 GB.
    rows = [(0, [1] * 200_000), *((i, [i, 1]) for i in range(1, 20_000))]
    result = top_k(
        table(spark, rows, VECTORS_SCHEMA),
        table(spark, rows[:2], VECTORS_SCHEMA),
        k=2,
        exclude_self=False,
    )
    expected = [
        (0, 1, 0, 200_000),
        (0, 2, 19_999, 20_000),
        (1, 1, 19_999, 20_000),
        (1, 2, 19_998, 19_999),
    ]
    assert_same_rows(result, expected)


def test_matches_sql_on_typical_dataset(spark, typical_dir):
    assert_matches_sql(
        queries.top_k_vectors(spark, typical_dir),
        queries_sql.TOP_K_VECTORS,
        typical_dir,
    )


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_df = table(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert (
        top_k(single_df, empty_df).isEmpty()
        and top_k(empty_df, single_df).isEmpty()
        and top_k(single_df, single_df).isEmpty()
    )
