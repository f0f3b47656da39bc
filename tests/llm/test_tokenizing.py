"""Tests that the per-task cache of encoded words stays small and does not affect token IDs."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kerbwatch.llm import tokenizing
from kerbwatch.llm.tokenizing import Vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text


def generate_unspaced_text(length, seed):
    return "".join(random.Random(seed).choices("汉字文本没有空格。", k=length))


@pytest.mark.parametrize("room", [0, 30, tokenizing.REMEMBERED_WORDS])
def test_ids_match_tokenizer_for_any_cache_size(monkeypatch, room):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", room)
    vocabulary = Vocabulary.load()
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    text_batches = [
        [
            generate_text(80, seed),
            f"{generate_unspaced_text(40, seed % 2)} {generate_text(9, seed, 'zz')}",
            *EDGE_CASE_TEXTS,
        ]
        for seed in range(5)
    ]
    batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())})
        for texts in [*text_batches, text_batches[0], [None]]
    ]
    for batch, ids, offsets in vocabulary.encode(iter(batches), "text"):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in batch["text"].to_pylist()
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == expected


def test_memory_stays_bounded_for_texts_without_spaces():
    batches = (
        pa.record_batch({"text": [generate_unspaced_text(3000, seed)]})
        for seed in range(60)
    )
    allocated_bytes = [
        pa.total_allocated_bytes() for _ in Vocabulary.load().encode(batches, "text")
    ]
    assert allocated_bytes[-1] - allocated_bytes[1] < 50_000
