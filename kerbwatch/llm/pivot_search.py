"""Exact top-k inner-product search with pivot-based pruning.

Based on LAESA (Micó, Oncina and Vidal, 1994). Every vector's distances to a few dozen pivots are
precomputed. By the triangle inequality, the largest difference between two vectors' pivot
distances is a lower bound on their distance d. Since q·x = (|q|² + |x|² - d²) / 2, this gives an
upper bound on their score. Candidates are scored in descending order of that bound, until it falls
below the current k-th best score.

Pruning efficiency depends on the data: most candidates are pruned when vectors cluster, and almost
none when they are spread uniformly over many dimensions. The result is exact either way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from kerbwatch.llm.arrays import concat_ranges
from kerbwatch.session import materialize_to_parquet

PIVOT_SAMPLE = 2048
BLOCK_CELLS = 1 << 20

# Well above the rounding error of a distance, so that bounds computed in floating point remain valid.
_EPSILON = 1e-9
_HITS_SCHEMA = "query_id bigint, id bigint, score bigint"


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to floor(scale * x). Null, non-finite or int64-overflowing values become null."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    pivots: int = 32,
    exclude_self: bool = True,
    block_cells: int = BLOCK_CELLS,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> DataFrame:
    """Return the ``k`` vectors with the highest inner product for each query, or all if there are fewer.

    Both inputs have an integer id and an integer array. Returns ``query_id``, ``rank`` (1-based),
    the vector's id and the exact ``score``; ties go to the smaller id. With ``exclude_self``, a
    query skips the vector with its own id. Both inputs are partitioned into blocks of about
    ``block_cells`` values, and each task searches one vector block for one query block. The
    ``pivots`` are selected from at most ``PIVOT_SAMPLE`` vectors, which affects only performance.

    Rows with a null id, vector or component are dropped, as are pairs whose score overflows
    int64. Shorter vectors are treated as zero-padded, and a very long vector does not increase
    the memory used by others. Duplicate ids appear once per query, with their best score.
    Other columns are ignored, and empty input produces an empty result.
    """
    if k < 1 or pivots < 1:
        raise ValueError("k and pivots must be positive")
    sample_modulus = vectors.count() // PIVOT_SAMPLE + 1
    vectors, queries = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    sample = (
        vectors.filter(xxhash64("id") % sample_modulus == 0)
        .limit(PIVOT_SAMPLE)
        .toArrow()
    )
    largest_bucket = max(_bucket_by_length(sample), key=len, default=sample)
    add_distances = partial(
        _with_distances,
        pivots=_select_farthest_pivots(
            _to_padded_matrix(largest_bucket["vector"]), pivots
        ),
    )
    schema = "id bigint, vector array<bigint>, distances array<double>"
    # Assign blocks by salt to avoid skew from duplicate ids. The salt is materialized so it is stable across retries.
    salt = xxhash64(monotonically_increasing_id())
    vectors, queries = (
        materialize_to_parquet(
            df.mapInArrow(add_distances, schema).withColumn("lot", salt)
        )
        for df in (vectors, queries.distinct())
    )

    def count_blocks(df: DataFrame) -> int:
        n_cells = df.agg(F.sum(size("vector") + pivots)).first()[0]
        return math.ceil((n_cells or 1) / block_cells)

    def group_by_block_pair(
        df: DataFrame,
        block_column: str,
        n_blocks: int,
        other_column: str,
        n_other_blocks: int,
    ) -> DataFrame:
        # Spark hashes equal int and bigint values differently, so cogroup keys must have the same type on both sides.
        block_id = pmod("lot", lit(n_blocks)).cast("int")
        other_block_ids = explode(sequence(lit(0), lit(n_other_blocks - 1)))
        return (
            df.withColumn(block_column, block_id)
            .withColumn(other_column, other_block_ids)
            .groupBy("query_block", "vector_block")
        )

    def search_block_pair(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return _search_block(query_block, vector_block, k, exclude_self)

    query_blocks = ("query_block", count_blocks(queries))
    vector_blocks = ("vector_block", count_blocks(vectors))
    block_pairs = group_by_block_pair(queries, *query_blocks, *vector_blocks).cogroup(
        group_by_block_pair(vectors, *vector_blocks, *query_blocks)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    hits = (
        block_pairs.applyInArrow(search_block_pair, _HITS_SCHEMA)
        .groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
    )
    ranked = hits.withColumn("rank", rank).filter(col("rank") <= k)
    return ranked.select("query_id", "rank", col("id").alias(id_column), "score")


class PivotTable(NamedTuple):
    """A block of vectors with their squared norms and pivot distances (one row per pivot)."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray
    ) -> PivotTable:
        return cls(
            ids,
            vectors,
            np.square(vectors, dtype=float).sum(axis=1),
            np.ascontiguousarray(distances.T),
        )

    def search(
        self, query: np.ndarray, distances: np.ndarray, k: int, exclude_id: int | None
    ) -> tuple[np.ndarray, ...]:
        """Return the top ``k`` ids other than ``exclude_id``, their scores, and the number of candidates scored."""
        lower_bounds = np.zeros(len(self.ids))
        for vector_distances, query_distance in zip(self.distances, distances):
            np.maximum(
                lower_bounds,
                np.abs(vector_distances - query_distance),
                out=lower_bounds,
            )
        lower_bounds = np.maximum(
            lower_bounds * (1 - _EPSILON) - _EPSILON * distances.max(), 0
        )
        query_norm_sq = np.square(query, dtype=float).sum()
        score_bounds = (
            (self.squares + query_norm_sq) * (1 + _EPSILON) - lower_bounds**2
        ) / 2
        order = np.argsort(-score_bounds)
        order = order if exclude_id is None else order[self.ids[order] != exclude_id]

        ids = scores = np.empty(0, np.int64)
        n_dims = min(len(query), self.vectors.shape[1])
        n_scored = 0
        batch_size = 4 * k
        threshold = -np.inf
        while n_scored < len(order) and score_bounds[order[n_scored]] >= threshold:
            indices = order[n_scored : n_scored + batch_size]
            # Scores are bounded by the product of the norms. Fall back to Python integers if that may overflow int64.
            dtype = (
                np.int64
                if math.sqrt(self.squares[indices].max() * query_norm_sq) < 2.0**62
                else object
            )
            batch_scores = self.vectors[indices, :n_dims] @ query[:n_dims].astype(dtype)
            mask = (batch_scores >= threshold) & (
                np.abs(batch_scores) <= np.iinfo(np.int64).max
            )
            ids, scores = _select_top_k(
                np.r_[ids, self.ids[indices[mask]]],
                np.r_[scores, batch_scores[mask].astype(np.int64)],
                k,
            )
            n_scored = n_scored + len(indices)
            batch_size = 2 * batch_size
            threshold = int(scores[-1]) if len(scores) == k else threshold
        return ids, scores, n_scored


def compute_pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance from each vector to each pivot."""
    n_dims = min(vectors.shape[1], pivots.shape[1])
    vectors, pivots = vectors.astype(float), pivots.astype(float)
    shared_dims_sq = np.stack(
        [
            np.square(vectors[:, :n_dims] - pivot).sum(axis=1)
            for pivot in pivots[:, :n_dims]
        ],
        axis=1,
    )
    extra_dims_sq = np.add.outer(
        *(np.square(matrix[:, n_dims:]).sum(axis=1) for matrix in (vectors, pivots))
    )
    return np.sqrt(shared_dims_sq + extra_dims_sq)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        col(id_column).cast("bigint"), col(vector_column).cast("array<bigint>")
    ).toDF("id", "vector")
    return df.filter(
        col("id").isNotNull() & forall("vector", lambda value: value.isNotNull())
    )


def _bucket_by_length(
    table: pa.Table | pa.RecordBatch,
) -> list[pa.Table | pa.RecordBatch]:
    """Group rows into power-of-two buckets by vector length to limit padding overhead."""
    _, exponents = np.frexp(pc.list_value_length(table["vector"]).to_numpy())
    return [table.filter(exponents == exponent) for exponent in np.unique(exponents)]


def _to_padded_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    lengths = pc.list_value_length(list_array).to_numpy()
    values = pc.list_flatten(list_array).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.repeat(np.arange(len(lengths)), lengths), concat_ranges(0, lengths)] = (
        values
    )
    return matrix


def _select_farthest_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select pivots by farthest-first traversal of the sample, with the origin as the first pivot."""
    pivots = [np.zeros(sample.shape[1], np.int64)]
    min_distances = np.full(len(sample), np.inf)
    while len(pivots) < min(count, len(sample) + 1):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()])
    return np.stack(pivots)


def _with_distances(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in chain.from_iterable(map(_bucket_by_length, batches)):
        distances = compute_pivot_distances(_to_padded_matrix(batch["vector"]), pivots)
        offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * len(pivots)
        yield batch.append_column(
            "distances", pa.ListArray.from_arrays(offsets, distances.ravel())
        )


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[order], scores[order]


def _search_block(
    queries: pa.Table, vectors: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    def to_arrays(bucket: pa.Table) -> tuple[np.ndarray, ...]:
        return (
            bucket["id"].to_numpy(),
            _to_padded_matrix(bucket["vector"]),
            _to_padded_matrix(bucket["distances"]),
        )

    pivot_tables = [
        PivotTable.of(*to_arrays(bucket)) for bucket in _bucket_by_length(vectors)
    ]
    query_rows = [
        query
        for bucket in _bucket_by_length(queries)
        for query in zip(*to_arrays(bucket))
    ]
    hits: dict[int, np.ndarray] = {}
    empty_hits = np.empty((2, 0), np.int64)
    for pivot_table, (query_id, query, distances) in product(pivot_tables, query_rows):
        new_hits = pivot_table.search(
            query, distances, k, query_id if exclude_self else None
        )[:2]
        hits[query_id] = np.stack(
            _select_top_k(*np.hstack([hits.get(query_id, empty_hits), new_hits]), k)
        )
    ids, scores = np.hstack([empty_hits, *hits.values()])
    query_ids = np.repeat(
        np.array(list(hits), np.int64),
        [query_hits.shape[1] for query_hits in hits.values()],
    )
    return pa.table({"query_id": query_ids, "id": ids, "score": scores})
