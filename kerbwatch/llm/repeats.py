"""Exact substring deduplication: remove long repeated byte strings from a corpus using suffix sorting.

Only the first ``length`` bytes of a suffix, its *window*, are compared. Suffixes are partitioned
by their *anchor*, the third of the window with the minimum hash. Equal windows share an anchor,
as do long runs of adjacent suffixes, so each run is shuffled as a single *segment* of text
instead of one row per window.

1. Split each text into segments. A segment whose anchor is unique in the corpus is the only one
   in its bucket and needs no sorting.
2. Deduplicate identical segments, keeping a count, so that duplicates do not skew a partition.
3. Split buckets that are still too large, keying on progressively longer parts of their windows.
4. Sort each partition's suffixes bucket by bucket (``suffix_sort``) and emit adjacent duplicates.

Repeated word-level passages are found with the same steps, after replacing each word with a
fixed-width hash code.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    floor,
    greatest,
    inline,
    lit,
    md5,
    sequence,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from kerbwatch.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sizes_to_offsets,
    changes,
    flatten_bytes,
    concat_ranges,
    slice_batches,
    sliding_byte_windows,
)
from kerbwatch.llm.expressions import map_span_gaps, let, merge_spans, text_or_empty
from kerbwatch.llm.suffix_sort import PERIOD, SuffixSorter, in_duplicate_run
from kerbwatch.operators.joins import summary_join
from kerbwatch.session import loop_storage, materialize_to_parquet

MIN_LENGTH = PERIOD + 3
BUCKET_BYTES = 2 << 20

_CHUNK_WINDOWS = 1 << 15
_POSITION_BITS = 20
_MAX_LENGTH = (1 << _POSITION_BITS) - _CHUNK_WINDOWS
_BLOCK_BYTES = 1 << 19
_CODE_BYTES = 6
_ROW_KEY = ["owner", "version"]
# A segment covers `windows` suffixes beginning at `start`; `lead` is the anchor's byte offset in its first window.
_OCCURRENCE_SCHEMA = "owner bigint, version bigint, start int, windows int, repeats int, lead int, anchor bigint, digest binary"
_RANGE_SCHEMA = "digest binary, first int, stop int"
_ENCODED_SCHEMA = "owner bigint, version bigint, text binary"


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    bucket_bytes: int = BUCKET_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same text and may overlap, but
    never cross a text boundary. All occurrences are removed. Returns one row per input row with the
    id, ``n_bytes``, ``spans`` (the maximal removed ranges as byte offsets ``start`` and ``end``) and
    ``kept``, the remaining bytes. ``kept`` is binary because a span may split a multi-byte character.
    ``bucket_bytes`` limits the amount of text that must be sorted together.

    A duplicated paragraph of short words may be under ``length`` bytes and so is not removed. Set
    ``passage_words`` to flag it in an extra ``passages`` column: the maximal ranges, as word offsets
    ``start`` and ``end``, covered by repeated n-grams of that many words. Words are split on ASCII
    whitespace, regardless of its type or amount.

    Null text is treated as empty. Ids are passed through and may be null or duplicated; duplicate
    rows count as repeats of each other. Other columns are ignored, and empty input gives an empty
    result. The result is exact, barring a collision in the 128-bit digests used to deduplicate
    segments or, for passages, in the 48-bit word codes.
    """
    if not MIN_LENGTH <= length <= _MAX_LENGTH:
        raise ValueError(
            f"length must be at least {MIN_LENGTH} bytes and less than a million"
        )
    min_words = math.ceil(MIN_LENGTH / _CODE_BYTES)
    max_words = _MAX_LENGTH // _CODE_BYTES
    if passage_words is not None and not min_words <= passage_words <= max_words:
        raise ValueError(f"passage_words must lie between {min_words} and {max_words}")
    texts = docs.select(
        col(id_column).alias("id"),
        text_or_empty(text_column).cast("binary").alias("text"),
    )
    texts = texts.withColumns({"owner": xxhash64("id"), "version": xxhash64("text")})

    repeated_spans = _find_repeated_spans(texts, length, bucket_bytes)
    extra_columns = []
    if passage_words:
        encoded = texts.drop("id").mapInArrow(_encode_words, _ENCODED_SCHEMA)
        passages = _find_repeated_spans(
            encoded, passage_words * _CODE_BYTES, bucket_bytes, _CODE_BYTES
        )
        repeated_spans = repeated_spans.join(
            passages.withColumnRenamed("spans", "passages"), _ROW_KEY, "full"
        )
        extra_columns = [coalesce("passages", array()).alias("passages")]

    annotated = texts.join(repeated_spans, _ROW_KEY, "left").withColumn(
        "spans", coalesce("spans", array())
    )
    parts = let(
        col("text"),
        lambda text: map_span_gaps(col("spans"), F.length(text), text.substr),
    )
    deduped_text = (
        when(size("spans") == 0, col("text"))
        .otherwise(_concat_binary(parts))
        .alias("kept")
    )
    return annotated.select(
        col("id").alias(id_column),
        F.length("text").alias("n_bytes"),
        "spans",
        deduped_text,
        *extra_columns,
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, bucket_bytes: int, symbol_bytes: int = 1
) -> DataFrame:
    """Return the ``spans`` covered by repeated windows, omitting texts that have none.

    Offsets are in symbols of ``symbol_bytes`` bytes, and only symbol-aligned windows are considered.
    """
    with loop_storage(texts.sparkSession) as materialize:
        long_texts = texts.filter(F.length("text") >= length).drop("id")
        occurrences = materialize(
            long_texts.mapInArrow(
                partial(_split_into_segments, length=length), _OCCURRENCE_SCHEMA
            )
        )
        repeated_anchors = (
            occurrences.groupBy("anchor")
            .agg(F.sum("repeats").alias("times"))
            .filter("times > 1")
        )
        occurrences = materialize(
            summary_join(
                occurrences, repeated_anchors.select("anchor"), ["anchor"], "left_semi"
            )
        )
        segments = materialize(_deduplicate_segments(occurrences, texts, length))
        repeated_ranges = _find_repeated_ranges(
            segments, length, length // 12, bucket_bytes, materialize
        )
        matches = summary_join(occurrences, repeated_ranges, ["digest"], "inner")
        first_byte = col("start") + col("first")
        end_byte = (
            col("start")
            + (col("repeats") - 1) * col("windows")
            + col("stop")
            + (length - 1)
        )
        start = ceil(first_byte / symbol_bytes).cast("int")
        end = floor(end_byte / symbol_bytes).cast("int")
        span = struct(start.alias("start"), end.alias("end"))
        spans = (
            matches.filter(end - start >= length // symbol_bytes)
            .groupBy(*_ROW_KEY)
            .agg(collect_set(span).alias("spans"))
        )
        return materialize_to_parquet(
            spans.withColumn("spans", merge_spans(col("spans")))
        )


def _encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text with the concatenated fixed-width hash codes of its words."""
    for batch in slice_batches(batches, "text", _BLOCK_BYTES):
        parts = pc.ascii_split_whitespace(
            batch["text"].cast(pa.large_binary()).view(pa.large_string())
        )
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        words = parts.values.filter(is_word).dictionary_encode()
        digests = b"".join(
            map(
                xxhash.xxh3_64_digest,
                words.dictionary.view(pa.large_binary()).to_numpy(False),
            )
        )
        codes = (
            np.frombuffer(digests, np.uint8)
            .reshape(-1, 8)[:, :_CODE_BYTES]
            .take(words.indices.to_numpy(), 0)
        )
        offsets = sizes_to_offsets(is_word)[parts.offsets.to_numpy()] * _CODE_BYTES
        yield batch.select(_ROW_KEY).append_column(
            "text", to_binary_array(codes.ravel(), offsets)
        )


def _concat_binary(parts: Column) -> Column:
    # Casting between binary and string preserves the bytes, even if they are not valid UTF-8.
    return concat_ws("", parts.cast("array<string>")).cast("binary")


def _deduplicate_segments(
    occurrences: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Return one row per distinct segment, with its bytes and its occurrence count in ``copies``."""
    # Any occurrence would work, but the choice must be deterministic across task retries.
    representative = F.min(
        struct(*_ROW_KEY, "start", "windows", "lead", "anchor")
    ).alias("place")
    deduped = (
        occurrences.groupBy("digest")
        .agg(F.sum("repeats").alias("copies"), representative)
        .select("*", "place.*")
    )
    segment_spec = struct("digest", "anchor", "lead", "copies", "start", "windows")
    specs_by_text = deduped.groupBy(*_ROW_KEY).agg(
        collect_list(segment_spec).alias("cuts")
    )

    def extract_segment(text: Column, spec: Column) -> Column:
        content = text.substr(spec["start"] + 1, spec["windows"] + (length - 1)).alias(
            "content"
        )
        return struct(
            *(
                spec[name].alias(name)
                for name in ("digest", "anchor", "lead", "copies")
            ),
            content,
        )

    segments = let(
        col("text"),
        lambda text: transform("cuts", lambda spec: extract_segment(text, spec)),
    )
    return (
        texts.join(specs_by_text, _ROW_KEY)
        .dropDuplicates(_ROW_KEY)
        .select(inline(segments))
    )


def _find_repeated_ranges(
    segments: DataFrame,
    length: int,
    stripe_size: int,
    bucket_bytes: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each segment's ranges (digest, first, stop) of repeated windows, recursively splitting skewed anchors."""
    sizes = segments.groupBy("anchor").agg(F.sum(F.length("content")).alias("size"))
    skewed_anchors = (
        materialize(sizes.filter(col("size") > bucket_bytes).select("anchor"))
        if stripe_size
        else None
    )
    if skewed_anchors is None or skewed_anchors.isEmpty():
        return _sort_and_find_ranges(segments, length)

    stripes = materialize(
        _split_into_stripes(
            summary_join(segments, skewed_anchors, ["anchor"], "left_semi"),
            length,
            stripe_size,
        )
    )
    first_aggs = [F.first(name).alias(name) for name in ("anchor", "lead", "content")]
    deduped = materialize(
        stripes.groupBy("digest").agg(F.sum("copies").alias("copies"), *first_aggs)
    )
    next_stripe_size = max(stripe_size // 8, 1) if stripe_size > 1 else 0
    matches = summary_join(
        stripes,
        _find_repeated_ranges(
            deduped, length, next_stripe_size, bucket_bytes, materialize
        ),
        ["digest"],
        "inner",
    )
    parent_ranges = matches.select(
        "parent", col("offset") + col("first"), col("offset") + col("stop")
    )
    return _sort_and_find_ranges(
        summary_join(segments, skewed_anchors, ["anchor"], "left_anti"), length
    ).union(parent_ranges)


def _split_into_stripes(
    segments: DataFrame, length: int, stripe_size: int
) -> DataFrame:
    """Split segments into stripes of ``stripe_size`` windows, anchor-aligned so equal windows split identically.

    A stripe's new anchor is the substring shared by all windows of a full stripe. With a stripe size
    of one, that is the entire window, so no bucket can be skewed.
    """

    def build_stripe(stripe_index: Column) -> Column:
        last = col("lead") - stripe_index * stripe_size
        first = greatest(last - (stripe_size - 1), lit(0))
        content = col("content").substr(first + 1, last - first + length)
        shared_bytes = col("content").substr(last + 1, lit(length - stripe_size + 1))
        return struct(
            first.alias("offset"),
            unhex(md5(content)).alias("digest"),
            xxhash64(stripe_index, shared_bytes).alias("anchor"),
            (col("lead") - first).alias("lead"),
            content.alias("content"),
        )

    last_anchor_offset = col("lead") - (F.length("content") - length)
    stripe_indices = sequence(
        (last_anchor_offset / stripe_size).cast("int"),
        (col("lead") / stripe_size).cast("int"),
    )
    return segments.select(
        col("digest").alias("parent"),
        "copies",
        inline(transform(stripe_indices, build_stripe)),
    )


def _sort_and_find_ranges(segments: DataFrame, length: int) -> DataFrame:
    by_anchor = (
        segments.drop("lead").repartition("anchor").sortWithinPartitions("anchor")
    )
    return by_anchor.mapInArrow(partial(_find_ranges, length=length), _RANGE_SCHEMA)


def _find_ranges(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_anchor(batches):
        batch = batch.filter(
            in_duplicate_run(changes(batch["anchor"].to_numpy()))
            | (batch["copies"].to_numpy() > 1)
        )
        if not batch.num_rows:
            continue
        text, offsets = flatten_bytes(batch["content"])
        window_counts = np.diff(offsets) - length + 1
        suffixes = concat_ranges(offsets[:-1], window_counts)
        is_repeated = np.zeros(len(text), bool)
        is_repeated[suffixes] = np.repeat(batch["copies"].to_numpy() > 1, window_counts)
        for sorted_suffixes, is_run_start in SuffixSorter(text, length).buckets(
            suffixes
        ):
            is_repeated[sorted_suffixes[in_duplicate_run(is_run_start)]] = True
        boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False))
        rows = np.searchsorted(offsets, boundaries[::2], "right") - 1
        first, stop = (
            (positions - offsets[rows]).astype(np.int32)
            for positions in (boundaries[::2], boundaries[1::2])
        )
        yield pa.record_batch(
            {"digest": batch["digest"].take(rows), "first": first, "stop": stop}
        )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup anchor-sorted segments into small batches without splitting an anchor across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, "content", _BLOCK_BYTES):
        anchors = batch["anchor"].to_numpy()
        last_anchor_start = int(np.searchsorted(anchors, anchors[-1]))
        if last_anchor_start or (
            pending and pending[-1]["anchor"][-1].as_py() != anchors[-1]
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_anchor_start)])
            pending = []
        pending.append(batch.slice(last_anchor_start))
    if pending:
        yield pa.concat_batches(pending)


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _BLOCK_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        chunk_starts = range(0, len(data) - length + 1, _CHUNK_WINDOWS)
        chunk_segments = [
            _segment_chunk(data, offsets, chunk_start, length)
            for chunk_start in chunk_starts
        ]
        rows, starts, window_counts, repeats, anchor_offsets, anchors, digests = map(
            np.concatenate, zip(*chunk_segments)
        )
        int_columns = {
            "start": starts - offsets[rows],
            "windows": window_counts,
            "repeats": repeats,
            "lead": anchor_offsets,
        }
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in _ROW_KEY},
                **{
                    name: values.astype(np.int32)
                    for name, values in int_columns.items()
                },
                "anchor": anchors.view(np.int64),
                "digest": to_binary_array(
                    digests.view(np.uint8), digests.itemsize * np.arange(len(rows) + 1)
                ),
            }
        )


def _segment_chunk(
    data: np.ndarray, offsets: np.ndarray, chunk_start: int, length: int
) -> tuple[np.ndarray, ...]:
    """Group the windows that start in one chunk of the concatenated texts into segments."""
    width = 8 << (length // 24).bit_length() - 1
    hashes = _hash_windows(
        data[chunk_start : chunk_start + _CHUNK_WINDOWS + length - 1], width
    )
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    minimizers = _sliding_minimum(
        hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64),
        length - width + 1,
    )

    # Also split at text boundaries, and where windows start to overlap the next text.
    is_start = changes(minimizers)
    boundaries = np.concatenate([offsets, offsets - length + 1]) - chunk_start
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
    starts = np.flatnonzero(is_start)
    window_counts = np.diff(starts, append=len(is_start))
    rows = np.searchsorted(offsets, chunk_start + starts, "right") - 1
    in_bounds = chunk_start + starts + length <= offsets[rows + 1]
    starts = starts[in_bounds]
    window_counts = window_counts[in_bounds]
    rows = rows[in_bounds]

    view = memoryview(data)[chunk_start:]
    extents = zip(starts.tolist(), (starts + window_counts + length - 1).tolist())
    digests = np.frombuffer(
        b"".join([xxhash.xxh3_128_digest(view[start:end]) for start, end in extents]),
        "S16",
    )
    # Run-length encode the segments: periodic text repeats the same one, as often as once per byte.
    run_starts = np.flatnonzero(changes(digests) | changes(rows))
    repeats = np.diff(run_starts, append=len(rows))
    starts = starts[run_starts]
    anchor_pos = (minimizers[starts] & position_mask).astype(np.int64)
    return (
        rows[run_starts],
        chunk_start + starts,
        window_counts[run_starts],
        repeats,
        anchor_pos - starts,
        hashes[anchor_pos],
        digests[run_starts],
    )


def _hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` bytes starting at each position. ``width`` must be 8 times a power of two."""
    hashes = sliding_byte_windows(data, "<u8")[:-7] * GOLDEN_GAMMA
    current_width = 8
    while current_width < width:
        left = hashes[:-current_width]
        hashes = (left ^ (left >> np.uint64(29))) * GOLDEN_GAMMA + hashes[
            current_width:
        ]
        current_width = 2 * current_width
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
