"""Tests repeat removal against brute-force window counts and the suffix sorter against a naive sort."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbwatch.llm import queries
from kerbwatch.llm.repeats import remove_repeats
from kerbwatch.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    load_texts,
    generate_text,
    table,
)


def brute_force_byte_dedup(rows, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    windows = [
        [hash(data[pos : pos + length]) for pos in range(len(data) - length + 1)]
        for _, data in encoded
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, data), doc_windows in zip(encoded, windows):
        duplicate_mask = bytearray(len(data))
        for pos in (
            pos for pos, window in enumerate(doc_windows) if window_counts[window] > 1
        ):
            duplicate_mask[pos : pos + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def brute_force_passage_dedup(rows, length):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    windows = [
        [
            hash(tuple(words[pos : pos + length]))
            for pos in range(len(words) - length + 1)
        ]
        for _, words in tokenized
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, words), doc_windows in zip(tokenized, windows):
        duplicate_mask = bytearray(len(words))
        for pos in (
            pos for pos, window in enumerate(doc_windows) if window_counts[window] > 1
        ):
            duplicate_mask[pos : pos + length] = b"x" * length
        yield doc_id, [match.span() for match in re.finditer(b"x+", duplicate_mask)]


def assert_matches_brute_force(spark, rows, length=400, **options):
    result = remove_repeats(table(spark, rows), length, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_byte_dedup(rows, length), key=repr
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a" * 30, b"ab" * 20, b"\0", b"b", b"\xff"]), min_size=1
    ),
    st.integers(PERIOD, 130),
)
def test_concatenated_buckets_form_suffix_array(parts, depth):
    text = b"".join(parts) + b"a" * depth
    suffixes = np.arange(len(text) - depth + 1)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8), depth).buckets(
        suffixes, size=16
    )
    suffix_array, is_group_start = map(np.concatenate, zip(*buckets))
    prefixes = [text[pos : pos + depth] for pos in suffix_array]
    assert sorted(suffix_array) == list(suffixes) and prefixes == sorted(prefixes)
    assert list(is_group_start) == [a != b for a, b in zip([None, *prefixes], prefixes)]


def test_handles_boundaries_overlaps_and_edge_case_rows(spark):
    rng = random.Random(0)
    passage, near_miss, split_passage, intra_doc_repeat = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (400, 399, 600, 450)
    )
    texts = [
        *(f"1{passage}2", f"3{passage}4", f"5{near_miss}6", f"7{near_miss}8"),
        # The first two documents would only duplicate the third if concatenated.
        *(
            generate_text(90, 1) + split_passage[:300],
            split_passage[300:] + generate_text(90, 2),
            split_passage,
        ),
        f"{intra_doc_repeat} between {intra_doc_repeat}",
        *("x" * 400, "y" * 401, "zw" * 200 + "z", "😀" * 101),
        # Both characters end in the same UTF-8 byte, so the removed span starts mid-character.
        *("é" + generate_text(90, 3), "ũ" + generate_text(90, 3)),
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_brute_force(
        spark,
        [
            *enumerate(texts),
            (None, passage),
            (0, generate_text(99, 4)),
            (99, generate_text(99, 5)),
            (99, generate_text(99, 5)),
        ],
    )


def test_handles_long_and_periodic_texts(spark):
    long_text = generate_text(120_000, "long")
    assert_matches_brute_force(
        spark,
        list(
            enumerate(
                [
                    long_text,
                    long_text[300_000:345_678],
                    "a" * 700_000,
                    "start " + "ab c" * 50_000 + ".",
                ]
            )
        ),
    )


@pytest.mark.parametrize("length", [24, 61, 400])
def test_detects_common_passage_when_skewed_buckets_are_split(
    spark, length, no_broadcast
):
    rng = random.Random(length)
    passage = generate_text(150, "shared")
    texts = [
        generate_text(rng.randrange(40), seed)
        + passage[rng.randrange(60) : -rng.randrange(1, 60)]
        + generate_text(20, -seed)
        for seed in range(150)
    ]
    low_entropy_texts = ["".join(rng.choices("ab", (9, 1), k=500)) for _ in range(20)]
    assert_matches_brute_force(
        spark,
        list(enumerate(texts + low_entropy_texts)),
        length,
        bucket_bytes=3 * length,
    )


def test_shared_passage_of_short_words_is_reported_but_not_removed(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(51))
    texts = [
        f"{generate_text(30, 1)} left {passage} right",
        f"before {passage} after {generate_text(30, 2)}",
        generate_text(200, 3),
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = queries.repeated_text_report(spark, str(tmp_path))
    assert_same_rows(
        report.select("doc_id", "n_removed", "n_passage_words"),
        [(0, 0, 51), (1, 0, 51), (2, 0, 0)],
    )


def test_passages_match_brute_force(spark):
    passage, near_miss = (
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in (("é", 50), ("m", 49))
    )
    texts = [
        *(
            f"a {passage} b",
            " \n" + passage.replace(" ", "\t\r\n\v\f") + " ",
            passage.replace(" ", "\xa0"),
        ),
        *(f"c {near_miss} d", f"e {near_miss} f", "x " * 50, "y " * 51, "z w " * 9000),
        f"{generate_text(60, 1)} between {generate_text(60, 1)}",
        # With this many numbers, some word codes share a prefix or suffix; partial matches must not extend a passage.
        *(f"{passage} {number} {generate_text(55, 2)}" for number in range(200)),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (None, passage),
        (0, generate_text(70, 3)),
        (999, generate_text(52, 4)),
        (999, generate_text(52, 4)),
    ]
    result = remove_repeats(
        table(spark, rows), bucket_bytes=20_000, passage_words=50
    ).collect()
    actual = [(row.doc_id, list(map(tuple, row.passages))) for row in result]
    assert sorted(actual, key=repr) == sorted(
        brute_force_passage_dedup(rows, 50), key=repr
    )


def test_texts_without_words_have_no_passages(spark):
    result = remove_repeats(make_documents(spark, [None, "", " \n"]), passage_words=50)
    assert [row.passages for row in result.collect()] == [[], [], []]


def test_matches_brute_force_on_typical_dataset(spark, typical_dir):
    rows = load_texts(typical_dir).items()
    passage_word_counts = {
        doc_id: sum(end - start for start, end in spans)
        for doc_id, spans in brute_force_passage_dedup(rows, 50)
    }
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
            passage_word_counts[doc_id],
        )
        for doc_id, size, spans, deduplicated in brute_force_byte_dedup(rows, 400)
    ]
    assert_same_rows(queries.repeated_text_report(spark, typical_dir), expected)


def test_empty_input(spark):
    assert remove_repeats(make_documents(spark, [])).isEmpty()
