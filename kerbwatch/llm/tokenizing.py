"""Text tokenization on executors, using the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from kerbwatch.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    slice_batches,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
REMEMBERED_WORDS = 1_000_000
# In bytes. A text without spaces counts as one long word, which is unlikely to produce a cache hit.
MAX_CACHED_WORD_LENGTH = 32

_SLICE_BYTES = 4 << 20
_WORDS_PER_CALL = 64


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition. It is serialized with each task, so executors do not need the tokenizer file."""

    name: str
    definition: str
    wordwise: bool

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a tokenizer file, defaulting to the byte-level BPE in the ``TOKENIZER_DIR`` directory."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        definition = file.read_text(encoding="utf-8")
        return cls(
            file.stem, definition, _supports_per_word_encoding(json.loads(definition))
        )

    @property
    def version(self) -> str:
        """The name plus a digest of the definition, so counts from a modified file are tracked separately."""
        return f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:8]}"

    def encode(
        self, batches: Iterator[pa.RecordBatch], column: str
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield small slices of ``batches``, each with its flattened token ids and per-text offsets.

        No special tokens are added, truncation is disabled, and null text produces no ids.
        """
        tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        cached_encoder = _CachedWordEncoder(tokenizer) if self.wordwise else None
        for batch in slice_batches(batches, column, _SLICE_BYTES):
            if cached_encoder:
                yield batch, *cached_encoder.encode(*flatten_bytes(batch[column]))
            else:
                ids = [
                    np.array(_ids(tokenizer, text or ""), np.uint32)
                    for text in batch[column].to_pylist()
                ]
                yield batch, np.concatenate(ids), sizes_to_offsets(
                    [len(text_ids) for text_ids in ids]
                )


def _supports_per_word_encoding(definition: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, whose tokens never cross a word boundary."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and set(tokenizers.pre_tokenizers.ByteLevel.alphabet()) <= model["vocab"].keys()
        and all(
            token["content"].isascii()
            and " " not in token["content"]
            and not (token["lstrip"] or token["rstrip"])
            for token in definition.get("added_tokens", ())
        )
    )


def _ids(tokenizer: tokenizers.Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


class _CachedWordEncoder:
    """Caches token ids per distinct word, so about 90% of words skip the tokenizer."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2], is_boundary[offsets] = (
            _is_word_start(data[:-1], data[1:]),
            True,
        )
        word_offsets = np.flatnonzero(is_boundary)
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, to_binary_array(data, word_offsets)]
        ).dictionary_encode()
        new_words = dict_encoded.dictionary[num_cached:]
        new_ids = self._encode_words(new_words)
        ids = pa.concat_arrays([self._ids, new_ids]).take(
            dict_encoded.indices[num_cached:]
        )
        self._remember(new_words, new_ids)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, offsets)
        ].astype(np.int64)

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache short words until the cache is full. The most frequent words tend to be seen first."""
        short_indices = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= MAX_CACHED_WORD_LENGTH
        )
        if len(
            indices_to_cache := short_indices[: REMEMBERED_WORDS - len(self._words)]
        ):
            self._words = pa.concat_arrays([self._words, words.take(indices_to_cache)])
            self._ids = pa.concat_arrays([self._ids, ids.take(indices_to_cache)])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then split the ids per word using each token's byte length."""
        data, offsets = flatten_bytes(words)
        starts = offsets[:-1]
        continues_chunk = _is_word_start(
            data[starts], data.take(starts + 1, mode="clip")
        ) & (np.diff(offsets) > 1)
        continues_chunk[::_WORDS_PER_CALL] = False
        text = data.tobytes()
        chunks = (
            text[start:end].decode()
            for start, end in pairwise([*starts[~continues_chunk].tolist(), len(text)])
        )
        ids = np.fromiter(
            chain.from_iterable(_ids(self._tokenizer, chunk) for chunk in chunks),
            np.uint32,
        )
        id_offsets = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)


def _is_word_start(byte: np.ndarray, next_byte: np.ndarray) -> np.ndarray:
    """Flag spaces followed by a byte that cannot start whitespace. Non-ASCII whitespace starts with C2 or E1 to E3."""
    maybe_whitespace = (
        (next_byte <= ord(" "))
        | (next_byte == 0xC2)
        | ((next_byte >= 0xE1) & (next_byte <= 0xE3))
    )
    return (byte == ord(" ")) & ~maybe_whitespace
