"""Self-join of documents on the Jaccard similarity of their word n-gram sets.

1. Documents are deduplicated by n-gram set, so exact duplicates add no further cost.
2. The sets are shuffled on their MinHash band hashes. Those that share a band are candidates.
3. Candidates are grouped by *home*, the smallest id that each shares a band with, and the groups
   are split into blocks of bounded size. A *tile* is a pair of blocks. A document is replicated to
   the tiles that pair its own block with the blocks of every group that it shares a band with, so
   each candidate pair is compared in exactly one tile.
4. Each tile verifies its pairs on the full sets and returns one row per document, never the pairs.

This spreads a large group of near-duplicates over many tasks of bounded size, but the number of
tiles is quadratic in the number of blocks. Skewed groups are therefore first resolved as far as
possible in linear time, and the tiles within the resolved subset are skipped. If links are counted,
that subset is the group's *core*: the sets so close to its common text that every pair provably
meets the threshold. If only clusters are needed, it is the sets connected by a ring of tiles over
adjacent blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from kerbwatch.llm.arrays import slice_batches
from kerbwatch.llm.expressions import text_or_empty
from kerbwatch.llm.minhash import (
    Banding,
    compute_band_hashes,
    choose_banding,
    in_core,
    compute_majority_set,
    compute_ngram_sets,
    compute_intersection_sizes,
)
from kerbwatch.operators.components import connected_components
from kerbwatch.operators.joins import lookup_join, summary_join
from kerbwatch.operators.kernels import label_components
from kerbwatch.operators.partitioning import rebalance
from kerbwatch.session import loop_storage, materialize_to_parquet

BLOCK_NGRAMS = 500_000
BLOCK_DOCUMENTS = 500

# Small enough for a slice's n-grams to stay in the CPU cache through all permutations.
_SLICE_BYTES = 1 << 19
_SKEW_THRESHOLD_BLOCKS = 3
_SIGNATURE_SCHEMA = (
    "id bigint, version bigint, digest binary, size bigint, bands array<bigint>"
)

Materializer = Callable[[DataFrame], DataFrame]


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.99999,
    max_hashes: int = 256,
    count_links: bool = True,
    block_documents: int = BLOCK_DOCUMENTS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Link documents whose sets of ``width``-word n-grams have a Jaccard similarity of at least ``threshold``.

    Returns one row per integer id with ``class_id`` (the smallest id in its connected component),
    ``n_links`` (the number of other documents linked to it), ``copy_of`` (the smallest id with an
    identical set) and ``n_ngrams``. A pair exactly at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability. There are no false positives, barring
    a collision of 64-bit n-gram hashes. With ``count_links=False`` the clusters are the same, but
    ``n_links`` is omitted.

    Words are split on ASCII whitespace and are not normalized. A text of fewer than ``width`` words
    is a single n-gram, and long texts are not truncated. Null or blank texts match nothing. Rows
    with a null id are dropped. Rows with the same id are deduplicated, keeping the text with the
    smallest hash. Other columns are ignored, and an empty input gives an empty result.
    """
    banding = choose_banding(threshold, recall, max_hashes)
    texts = docs.select(
        col(id_column).cast("bigint").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    texts = texts.filter(col("id").isNotNull()).withColumn("version", xxhash64("text"))
    with loop_storage(docs.sparkSession) as materialize:
        signatures = texts.mapInArrow(
            partial(_compute_signatures, width=width, banding=banding),
            _SIGNATURE_SCHEMA,
        )
        signatures = materialize(
            _deduplicate_by_key(signatures, "id", "version").drop("copies")
        )
        unique_sets = materialize(
            _deduplicate_by_key(signatures.filter(col("size") > 0), "digest", "id")
        )
        verify_tiles = partial(_verified, texts, width=width, threshold=threshold)

        members, homes = _find_candidates(unique_sets, block_documents, materialize)
        block_counts, block_assignments = _assign_blocks(homes, materialize)
        skew_links = []
        if not block_counts.filter(col("blocks") >= _SKEW_THRESHOLD_BLOCKS).isEmpty():
            skewed_sets = block_assignments.filter(
                col("blocks") >= _SKEW_THRESHOLD_BLOCKS
            )
            if count_links:
                skew_links = [
                    materialize(
                        _compute_core_links(
                            texts, skewed_sets, width, threshold, materialize
                        )
                    )
                ]
                clusters = skew_links[0].select("id", col("root").alias("class_id"))
            else:
                skew_links = [
                    materialize(verify_tiles(_assign_ring_tiles(skewed_sets)))
                ]
                clusters = _resolve_classes(skew_links[0], materialize)
            homes = materialize(_with_closed_homes(homes, clusters))
            block_counts, block_assignments = _assign_blocks(homes, materialize)
        links = reduce(
            DataFrame.union,
            skew_links,
            materialize(
                verify_tiles(
                    _assign_candidate_tiles(
                        members, homes, block_counts, block_assignments
                    )
                )
            ),
        )

        clustered_sets = unique_sets.join(
            _resolve_classes(links, materialize), "id", "left"
        ).withColumnRenamed("id", "copy_of")
        result = summary_join(
            signatures,
            clustered_sets.select("digest", "copy_of", "copies", "class_id", "links"),
            ["digest"],
        )
        link_count = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
        return materialize_to_parquet(
            result.select(
                col("id").alias(id_column),
                coalesce("class_id", "copy_of", "id").alias("class_id"),
                *([link_count.alias("n_links")] if count_links else []),
                coalesce("copy_of", "id").alias("copy_of"),
                col("size").alias("n_ngrams"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Drop near-duplicates from ``docs``, keeping the smallest id in each cluster.

    ``options`` are passed to ``jaccard_join``. Rows are filtered by id: those with a null id are
    retained, as are all rows that share a retained id.
    """
    clusters = jaccard_join(docs, count_links=False, id_column=id_column, **options)
    duplicate_ids = clusters.filter(col(id_column) != col("class_id")).select(
        col(id_column).alias("id")
    )
    keyed_docs = docs.select(
        col(id_column).cast("bigint").alias("id"), struct("*").alias("row")
    )
    return lookup_join(keyed_docs, duplicate_ids, ["id"], "left_anti").select("row.*")


def _deduplicate_by_key(df: DataFrame, key: str, order_column: str) -> DataFrame:
    """Keep the row with the smallest ``order_column`` per ``key``, adding the key's row count as ``copies``."""
    first_row = min_by(struct(*df.columns), order_column).alias("row")
    return (
        df.groupBy(key)
        .agg(first_row, count("*").alias("copies"))
        .select("row.*", "copies")
    )


def _find_candidates(
    unique_sets: DataFrame, block_documents: int, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the (id, band) members of non-singleton LSH buckets, and each candidate's ``home`` and ``share`` of a block."""
    members = unique_sets.select("id", explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(
        F.min("id").alias("leader"), count("*").alias("members")
    )
    members = materialize(
        summary_join(
            members, buckets.filter("members > 1").drop("members"), ["band"], "inner"
        )
    )
    homes = members.groupBy("id").agg(
        _home_key(F.min("leader"), closed=False).alias("home")
    )
    block_share = greatest(
        least("size", lit(BLOCK_NGRAMS)), lit(BLOCK_NGRAMS // block_documents)
    )
    return members, materialize(
        homes.join(
            unique_sets.select("id", "version", "copies", block_share.alias("share")),
            "id",
        )
    )


def _home_key(leader: Column, closed: bool) -> Column:
    """Build the ``home`` grouping key. ``closed`` marks a group whose internal pairs need no further verification."""
    return struct(leader.alias("leader"), lit(closed).alias("closed"))


def _assign_blocks(
    homes: DataFrame, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the number of ``blocks`` per home group, and the sets with that count and their hash-assigned ``block``."""
    block_counts = materialize(
        homes.groupBy("home").agg(ceil(F.sum("share") / BLOCK_NGRAMS).alias("blocks"))
    )
    candidates = summary_join(homes, block_counts, ["home"], "inner")
    return block_counts, candidates.withColumn(
        "block", pmod(xxhash64("id"), col("blocks"))
    )


def _tile_assignment(target_home: Column, target_block: Column) -> Column:
    """Build the key of the tile pairing a set's block with the target block, and the set's side: -1, 1, or 0 for both."""
    source = struct("home", "block")
    target = struct(target_home.alias("home"), target_block.alias("block"))
    tile_key = to_json(array(least(source, target), greatest(source, target)))
    return struct(
        tile_key.alias("tile"),
        when(source < target, -1).when(source > target, 1).otherwise(0).alias("side"),
    )


def _assign_ring_tiles(skewed_sets: DataFrame) -> DataFrame:
    """Assign each set to the tiles pairing its block with the previous and next blocks of its group, wrapping around."""
    adjacent_tiles = [
        _tile_assignment(col("home"), pmod(col("block") + offset, col("blocks")))
        for offset in (-1, 1)
    ]
    return skewed_sets.withColumn("seats", array(*adjacent_tiles))


def _compute_core_links(
    texts: DataFrame,
    skewed_sets: DataFrame,
    width: int,
    threshold: float,
    materialize: Materializer,
) -> DataFrame:
    """For each set in a large core, derive the ``root`` and ``links`` that pairwise verification of the core would give.

    A group's centre is computed from its first block. The choice of centre affects how many links
    are found, but not their correctness.
    """

    def compute_centre(block: pa.Table) -> pa.Table:
        centre = compute_majority_set(_extract_ngram_sets(block, width)).tobytes()
        return pa.table({"leader": block["leader"][:1], "centre": [centre]})

    def filter_core_members(block: pa.Table, centres: pa.Table) -> pa.Table:
        centre = np.frombuffer(b"".join(centres["centre"].to_pylist()), np.uint64)
        core_mask = in_core(_extract_ngram_sets(block, width), centre, threshold)
        return block.select(["id", "copies", "share", "leader"]).filter(core_mask)

    skewed_docs = lookup_join(
        texts, materialize(skewed_sets), ["id", "version"], "inner"
    ).dropDuplicates(["id", "version"])
    skewed_docs = materialize(
        skewed_docs.select("id", "copies", "share", "home.leader", "block", "text")
    )
    centres = (
        skewed_docs.filter("block = 0")
        .groupBy("leader")
        .applyInArrow(compute_centre, "leader bigint, centre binary")
    )
    centres = summary_join(
        skewed_docs.select("leader", "block").distinct(), centres, ["leader"], "inner"
    )
    blocks = skewed_docs.groupBy("leader", "block").cogroup(
        materialize(centres).groupBy("leader", "block")
    )
    core_members = materialize(
        blocks.applyInArrow(
            filter_core_members, "id bigint, copies bigint, share bigint, leader bigint"
        )
    )
    cores = core_members.groupBy("leader").agg(
        F.min("id").alias("root"), F.sum("copies").alias("documents"), _exceeds_block()
    )
    large_core_members = summary_join(
        core_members, cores.filter("large"), ["leader"], "inner"
    )
    return large_core_members.select(
        "id", "root", (col("documents") - col("copies")).alias("links")
    )


def _exceeds_block() -> Column:
    """Build an aggregate that checks whether a group of sets exceeds the capacity of one block."""
    return (F.sum("share") > BLOCK_NGRAMS).alias("large")


def _with_closed_homes(homes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Reassign each cluster larger than one block to its own home group, marked ``closed``."""
    homes = homes.join(clusters, "id", "left")
    size_flags = homes.groupBy("class_id").agg(_exceeds_block())
    home_key = when(col("large"), _home_key(col("class_id"), closed=True)).otherwise(
        col("home")
    )
    return summary_join(homes, size_flags, ["class_id"]).select(
        "id", "version", "copies", "share", home_key.alias("home")
    )


def _assign_candidate_tiles(
    members: DataFrame, homes: DataFrame, block_counts: DataFrame, residents: DataFrame
) -> DataFrame:
    """Assign each set to the tiles pairing its block with all blocks of every group that it shares a band with."""
    members = members.join(homes.select("id", "home"), "id")
    bucket_homes = members.select(
        col("band").alias("bucket"), col("home").alias("host")
    ).distinct()
    join_condition = (col("band") == col("bucket")) & (col("home") != col("host"))
    target_homes = members.join(rebalance(bucket_homes), join_condition).select(
        "id", "host"
    )
    target_homes = target_homes.union(
        homes.filter("NOT home.closed").select("id", "home")
    ).distinct()
    target_homes = summary_join(
        target_homes, block_counts.toDF("host", "host_blocks"), ["host"], "inner"
    )
    tile_assignments = transform(
        sequence(lit(0), col("host_blocks") - 1),
        lambda block: _tile_assignment(col("host"), block),
    )
    by_set = target_homes.join(residents, "id").groupBy("id", "version", "copies")
    return by_set.agg(flatten(collect_list(tile_assignments)).alias("seats"))


def _verified(
    texts: DataFrame, tile_assignments: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Replicate each text to the tiles listed in ``seats``, and verify the pairs in every tile."""

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, width, threshold)

    candidates = texts.join(tile_assignments, ["id", "version"]).dropDuplicates(
        ["id", "version"]
    )
    tiles = candidates.select("id", "copies", "text", inline("seats")).groupBy("tile")
    return tiles.applyInArrow(verify, "id bigint, root bigint, links bigint")


def _resolve_classes(links: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each linked set's cluster and link count, merging per-tile components that have a set in common."""
    linked_sets = materialize(
        links.groupBy("id").agg(
            F.min("root").alias("vertex"), F.sum("links").alias("links")
        )
    )
    edges = links.join(linked_sets, "id").select(
        col("root").alias("source"), col("vertex").alias("target")
    )
    components = connected_components(edges)
    min_vertices = components.groupBy("component").agg(
        F.min("vertex").alias("smallest")
    )
    clusters = summary_join(
        linked_sets, summary_join(components, min_vertices, ["component"]), ["vertex"]
    )
    return clusters.select(
        "id", "links", coalesce("smallest", "vertex").alias("class_id")
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], width: int, banding: Banding
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        sets = compute_ngram_sets(batch["text"], width)
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * banding.bands
        yield pa.record_batch(
            {
                "id": batch["id"],
                "version": batch["version"],
                "digest": pa.array(
                    [xxhash.xxh3_128_digest(values) for values in sets], pa.binary()
                ),
                "size": pa.array([len(values) for values in sets], pa.int64()),
                "bands": pa.ListArray.from_arrays(
                    offsets, compute_band_hashes(sets, banding).ravel()
                ),
            }
        )


def _extract_ngram_sets(table: pa.Table, width: int) -> list[np.ndarray]:
    batches = slice_batches(table.to_batches(), "text", _SLICE_BYTES)
    return [
        values
        for batch in batches
        for values in compute_ngram_sets(batch["text"], width)
    ]


def _verify_tile(tile: pa.Table, width: int, threshold: float) -> pa.Table:
    """Return each linked document's link count and the smallest id in its connected component, within this tile."""
    sets = _extract_ngram_sets(tile, width)
    order = np.argsort(tile["id"].to_numpy())
    ids, copies, side = (
        tile[name].to_numpy()[order] for name in ("id", "copies", "side")
    )
    sets = [sets[row] for row in order]
    sizes = np.array([len(values) for values in sets])

    left, right = np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)
    is_match = np.zeros((len(left), len(right)), bool)
    if is_match.size:
        left_sets, right_sets = (
            ([sets[row] for row in left], [sets[row] for row in right])
            if side.any()
            else (sets, sets)
        )
        intersection_sizes = compute_intersection_sizes(left_sets, right_sets)
        is_match = (
            intersection_sizes / (sizes[left, None] + sizes[right] - intersection_sizes)
            >= threshold
        )
    rows, columns = np.nonzero(is_match if side.any() else np.triu(is_match, 1))
    left, right = left[rows], right[columns]

    link_counts = np.bincount(
        np.r_[left, right], np.r_[copies[right], copies[left]], len(ids)
    ).astype(np.int64)
    roots = ids[label_components(len(ids), left, right)]
    return pa.table(
        {
            "id": ids[link_counts > 0],
            "root": roots[link_counts > 0],
            "links": link_counts[link_counts > 0],
        }
    )
