"""Pack tokenized documents into fixed-length training sequences with bounded-space best-fit bin packing.

Each task keeps a fixed number of sequences open. A document's full-length chunks are emitted
immediately, and its remainder goes to the best-fitting open sequence. If none has room, the fullest
is evicted. When a task finishes, it merges its open sequences, leaving one partial sequence. These
leftovers are then merged across tasks, and they are the only data that is shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    floor,
    make_valid_utf8,
    shiftright,
    sort_array,
    struct,
)

from kerbwatch.llm.expressions import text_or_empty
from kerbwatch.llm.tokenizing import Vocabulary
from kerbwatch.session import materialize_to_parquet

MAX_OPEN_WINDOWS = 256
TASKS_PER_MERGE = 256

_ID_BYTES = 4
_TASK_SHIFT = 32
_NUMERIC_COLUMNS = ("id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECES_SCHEMA = (
    ", ".join(f"{name} bigint" for name in _NUMERIC_COLUMNS)
    + ", ids binary, leftover boolean"
)


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    eos_id: int = 0,
    open_windows: int = MAX_OPEN_WINDOWS,
    max_padding: float = 0.01,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack each document's token ids, followed by ``eos_id``, into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the integer document id, ``start`` (token offset in the document),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (contiguous from 0 in the sequence) and
    ``ids`` encoded as little-endian uint32. Every token belongs to exactly one piece.

    If an evicted sequence's padding fraction would exceed ``max_padding``, it is first filled with a
    prefix of the document that did not fit. At most one sequence per merge of ``TASKS_PER_MERGE``
    tasks therefore exceeds the limit. With ``max_padding=1``, documents are split only at multiples
    of ``capacity``. The layout depends on how ``docs`` is partitioned; it is materialized to shared
    storage so that it does not change when an executor is lost.

    Null or empty text produces only the EOS token. Each row is a separate document, even if its id
    is null or duplicated. Other columns are ignored, and empty input produces an empty result.
    """
    if capacity < 1 or open_windows < 1 or not 0 <= max_padding <= 1:
        raise ValueError(
            "capacity and open_windows must be positive, and max_padding between 0 and 1"
        )
    make_packer = partial(_Packer, capacity, open_windows, int(max_padding * capacity))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = make_packer()
        sequence_ids = count(TaskContext.get().partitionId() << _TASK_SHIFT)
        for batch, token_ids, offsets in vocabulary.encode(batches, "text"):
            token_bytes = (
                np.insert(token_ids, offsets[1:], eos_id)
                .astype("<u4", copy=False)
                .tobytes()
            )
            byte_ranges = pairwise(
                (_ID_BYTES * (offsets + np.arange(len(offsets)))).tolist()
            )
            closed_windows = []
            for doc_id, (start, end) in zip(batch["id"].to_pylist(), byte_ranges):
                closed_windows += packer.add(
                    _Piece(
                        doc_id, 0, (end - start) // _ID_BYTES, token_bytes[start:end]
                    )
                )
            yield _to_record_batch(closed_windows, sequence_ids, leftover=False)
        merged_windows = sorted(
            make_packer().merge(packer.open), key=attrgetter("free")
        )
        yield _to_record_batch(merged_windows[:-1], sequence_ids, leftover=False)
        yield _to_record_batch(merged_windows[-1:], sequence_ids, leftover=True)

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        rows = leftovers.sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        ).to_pylist()
        windows = {
            sequence_id: _Window(
                capacity,
                [
                    _Piece(*(row[field] for field in _Piece._fields))
                    for row in piece_rows
                ],
            )
            for sequence_id, piece_rows in groupby(rows, itemgetter("sequence_id"))
        }
        return pa.table(
            _to_record_batch(
                make_packer().merge(windows.values()), iter(windows), leftover=False
            )
        )

    texts = docs.select(
        col(id_column).cast("bigint").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    pieces = materialize_to_parquet(
        texts.withColumn("text", make_valid_utf8("text")).mapInArrow(
            pack_partition, _PIECES_SCHEMA
        )
    )
    group_key = floor(shiftright("sequence_id", _TASK_SHIFT) / TASKS_PER_MERGE)
    merged = (
        pieces.filter("leftover")
        .withColumn("group", group_key)
        .groupBy("group")
        .applyInArrow(merge_leftovers, _PIECES_SCHEMA)
    )
    return (
        pieces.filter("NOT leftover")
        .union(merged)
        .drop("leftover")
        .withColumnRenamed("id", id_column)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate the output of ``pack`` into one row per sequence, with unpadded ``ids`` and piece ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", col("ids").cast("string").alias("ids")))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concat_ws("", "pieces.ids").cast("binary").alias("ids"),
            col("pieces.length").alias("lengths"),
        )
    )


class _Piece(NamedTuple):
    id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, offset: int, length: int) -> _Piece:
        token_bytes = self.ids[_ID_BYTES * offset : _ID_BYTES * (offset + length)]
        return _Piece(self.id, self.start + offset, self.doc_tokens, token_bytes)


class _Window:
    """A sequence that is being filled."""

    def __init__(self, capacity: int, pieces: list[_Piece]):
        self.pieces = pieces
        self.free = capacity - sum(piece.length for piece in pieces)

    def take(self, piece: _Piece) -> _Piece | None:
        """Append as much of ``piece`` as fits and return the remainder, if any."""
        n_tokens = min(piece.length, self.free)
        self.pieces.append(piece.part(0, n_tokens))
        self.free -= n_tokens
        return piece.part(n_tokens, piece.length) if n_tokens < piece.length else None


class _Packer:
    """Best-fit bin packer with a bounded number of open windows, sorted by ascending free space."""

    def __init__(self, capacity: int, max_open: int, max_free: int):
        self.capacity = capacity
        self.max_open = max_open
        self.max_free = max_free
        self.open: list[_Window] = []

    def add(self, document: _Piece) -> Iterator[_Window]:
        """Pack a document and yield any windows that are closed as a result."""
        aligned_length = document.length - document.length % self.capacity
        for offset in range(0, aligned_length, self.capacity):
            yield _Window(self.capacity, [document.part(offset, self.capacity)])
        if aligned_length == document.length:
            return
        remainder = document.part(aligned_length, self.capacity)
        best_index = bisect_left(self.open, remainder.length, key=attrgetter("free"))
        if best_index == self.max_open:
            fullest = self.open.pop(0)
            if fullest.free > self.max_free:
                remainder = fullest.take(remainder)
            yield fullest
            best_index = bisect_left(
                self.open, remainder.length, key=attrgetter("free")
            )
        window = (
            self.open.pop(best_index)
            if best_index < len(self.open)
            else _Window(self.capacity, [])
        )
        window.take(remainder)
        if window.free:
            insort(self.open, window, key=attrgetter("free"))
        else:
            yield window

    def merge(self, leftovers: Iterable[_Window]) -> list[_Window]:
        """Repack partially filled windows using best-fit decreasing. Never increases the number of windows."""
        leftovers = list(leftovers)
        self.max_open = len(leftovers)
        pieces = sorted(
            (piece for window in leftovers for piece in window.pieces),
            key=lambda piece: -piece.length,
        )
        repacked = [
            window for piece in pieces for window in self.add(piece)
        ] + self.open
        return self._close_gaps(min(repacked, leftovers, key=len))

    def _close_gaps(self, windows: list[_Window]) -> list[_Window]:
        """Fill windows that exceed the padding limit with pieces from the emptiest window."""
        pending = deque(sorted(windows, key=attrgetter("free")))
        closed_windows = []
        while pending:
            closed_windows.append(window := pending.popleft())
            while pending and window.free > self.max_free:
                *other_pieces, last_piece = pending.pop().pieces
                remainder = window.take(last_piece)
                if remaining_pieces := other_pieces + (
                    [remainder] if remainder else []
                ):
                    pending.append(_Window(self.capacity, remaining_pieces))
        return closed_windows


def _to_record_batch(
    windows: Iterable[_Window], sequence_ids: Iterator[int], leftover: bool
) -> pa.RecordBatch:
    rows, ids = [], []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for piece in window.pieces:
            rows.append(
                (
                    piece.id,
                    piece.start,
                    piece.length,
                    piece.doc_tokens,
                    sequence_id,
                    offset,
                )
            )
            ids.append(piece.ids)
            offset += piece.length
    columns = {
        name: pa.array([row[index] for row in rows], pa.int64())
        for index, name in enumerate(_NUMERIC_COLUMNS)
    }
    return pa.record_batch(
        {
            **columns,
            "ids": pa.array(ids, pa.binary()),
            "leftover": np.full(len(ids), leftover),
        }
    )
