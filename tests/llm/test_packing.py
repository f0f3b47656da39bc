"""Tests that packing preserves the tokenizer's token IDs and produces little padding."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_list, crc32, sort_array
from tokenizers import Tokenizer

from kerbwatch.llm import queries, tokenizing
from kerbwatch.llm.packing import pack, assemble_sequences
from kerbwatch.llm.tokenizing import Vocabulary
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    load_texts,
    generate_text,
    table,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def reference_token_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def validate_and_get_lengths(pieces, ids_by_document, capacity):
    """Assert that pieces cover documents and sequences without gaps or overlaps; return sorted sequence lengths."""
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = ids_by_document[piece.doc_id] + [0]
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(ids),
        ) and piece.length > 0
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start : piece.start + piece.length], "<u4")
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(ids) + 1 for doc_id, ids in ids_by_document.items()
    }
    assert max(sequence_lengths.values()) <= capacity
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_matches_tokenizer_on_edge_cases(file, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    rng = random.Random(0)
    parts = [
        *"    \n\t\r\x00\x1c\x85\xa0  　aZ1.'é汉😀",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(5000)),
        None,
        "",
    ]
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], file))
    batches = pa.table({"text": texts}).to_batches(1001)
    encoded = vocabulary.encode(batches, "text")
    actual = [
        doc_tokens.tolist()
        for _, ids, offsets in encoded
        for doc_tokens in np.split(ids, offsets[1:-1])
    ]
    assert vocabulary.wordwise == file.startswith(
        "byte"
    ) and actual == reference_token_ids(vocabulary, texts)


@pytest.mark.parametrize(
    ("open_windows", "max_padding"), [(1, 0.0), (4, 0.05), (16, 1.0)]
)
def test_pieces_reconstruct_documents(spark, vocabulary, open_windows, max_padding):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text(20_000, 0),
        *(generate_text(n % 37, n) for n in range(300)),
    ]
    pieces = pack(
        make_documents(spark, texts),
        vocabulary,
        64,
        open_windows=open_windows,
        max_padding=max_padding,
    )
    rows = pieces.withColumn("ids_crc32", crc32("ids")).collect()
    lengths = validate_and_get_lengths(
        rows, dict(enumerate(reference_token_ids(vocabulary, texts))), 64
    )
    assert lengths[1] >= 64 * (1 - max_padding)
    assert max_padding < 1 or all(row.start % 64 == 0 for row in rows)

    expected = defaultdict(bytes)
    for row in sorted(rows, key=lambda row: row.offset):
        expected[row.sequence_id] += row.ids
    assert {
        row.sequence_id: bytes(row.ids) for row in assemble_sequences(pieces).collect()
    } == expected


def test_uses_best_fit_and_emits_fullest_window(spark, vocabulary):
    texts = [" a" * (size - 1) for size in (5, 7, 2, 8, 5, 1)]
    docs = make_documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    pieces = pack(docs, vocabulary, 10, open_windows=2, max_padding=1)
    groups = (
        pieces.groupBy("sequence_id")
        .agg(sort_array(collect_list("doc_id")))
        .orderBy("sequence_id")
    )
    assert [doc_ids for _, doc_ids in groups.collect()] == [[1, 2], [0, 4], [3, 5]]


def test_null_and_duplicate_ids_are_packed_as_separate_documents(spark, vocabulary):
    pieces = pack(
        table(spark, [(None, "a"), (7, "a b"), (7, "a b"), (8, None)]), vocabulary
    )
    assert_same_rows(
        pieces.select("doc_id", "length"), [(None, 2), (7, 3), (7, 3), (8, 1)]
    )
    assert pieces.select("sequence_id").distinct().count() == 1


def test_packs_typical_dataset_with_under_one_percent_padding(
    spark, vocabulary, typical_dir
):
    texts = load_texts(typical_dir)
    ids = dict(zip(texts, reference_token_ids(vocabulary, texts.values())))
    lengths = validate_and_get_lengths(
        queries.packed_pieces(spark, typical_dir).collect(), ids, 1024
    )
    assert sum(lengths) > 0.99 * 1024 * len(lengths)


def test_empty_input(spark, vocabulary):
    assert pack(make_documents(spark, []), vocabulary).isEmpty()
