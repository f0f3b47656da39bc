"""Test that the Jaccard join finds the same matches and clusters as a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations, compress

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import explode

from kerbwatch.llm import jaccard_join as join_module
from kerbwatch.llm import minhash, queries
from kerbwatch.llm.expressions import WORD_PATTERN
from kerbwatch.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    load_texts,
    generate_text,
    table,
    words,
)


def ngrams(text):
    tokens = re.findall(WORD_PATTERN, text or "")
    return frozenset(
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    )


def brute_force_jaccard_join(texts, threshold=0.8):
    ngram_sets = {doc_id: ngrams(text) for doc_id, text in texts.items()}
    class_ids, link_counts = {doc_id: doc_id for doc_id in texts}, Counter()
    for (left_id, left_set), (right_id, right_set) in combinations(
        ngram_sets.items(), 2
    ):
        if left_set and threshold <= len(right_set) / len(left_set) <= 1 / threshold:
            intersection_size = len(left_set & right_set)
            if (
                intersection_size / (len(left_set) + len(right_set) - intersection_size)
                >= threshold
            ):
                link_counts.update((left_id, right_id))
                min_id, max_id = sorted((class_ids[left_id], class_ids[right_id]))
                class_ids = {
                    doc_id: min_id if class_id == max_id else class_id
                    for doc_id, class_id in class_ids.items()
                }
    return [(doc_id, class_ids[doc_id], link_counts[doc_id]) for doc_id in texts]


def apply_random_edits(base_words, num_edits, seed):
    rng = random.Random(seed)
    edited_words = list(base_words)
    for index in rng.sample(range(len(base_words)), num_edits):
        edited_words[index] = f"edit{rng.randrange(3)}"
    return " ".join(edited_words)


@pytest.mark.parametrize(
    ("block_documents", "count_links"), [(500, True), (8, True), (8, False)]
)
def test_matches_brute_force_on_duplicates_chains_and_edge_cases(
    spark, block_documents, count_links, no_broadcast
):
    base_words = words(300, "base")
    chain_words = words(700, "chain")
    texts = [
        *(apply_random_edits(base_words, 1 + seed % 7, seed) for seed in range(70)),
        *(" ".join(chain_words[start : start + 200]) for start in range(480, -1, -20)),
        *[generate_text(60, "copied")] * 40,
        generate_text(60, "copied").replace(" ", "\n \t"),
        *(
            generate_text(40, seed) + " " + generate_text(80, "shared passage")
            for seed in range(30)
        ),
        *EDGE_CASE_TEXTS * 2,
        generate_text(200_000, "long"),
        generate_text(200_000, "long") + " and more",
    ]
    result_df = jaccard_join(
        make_documents(spark, texts),
        count_links=count_links,
        block_documents=block_documents,
    )
    expected = brute_force_jaccard_join(dict(enumerate(texts)))
    assert_same_rows(
        result_df.drop("copy_of", "n_ngrams"),
        [row if count_links else row[:2] for row in expected],
    )


def test_counts_links_in_large_cluster_without_pairwise_comparison(spark, monkeypatch):
    original_verify = join_module._verified
    assignment_counts = []

    def verify_spy(texts_df, assignments_df, **options):
        assignment_counts.append(assignments_df.select(explode("seats")).count())
        return original_verify(texts_df, assignments_df, **options)

    monkeypatch.setattr(join_module, "_verified", verify_spy)
    base_words = words(300, "form letter")
    near_duplicates = [" ".join([*base_words, f"signed{i}"]) for i in range(300)]
    texts = [
        apply_random_edits(base_words, 6, 0),
        *near_duplicates,
        *near_duplicates[:20],
        apply_random_edits(base_words, 7, 1),
    ]
    result_df = jaccard_join(make_documents(spark, texts), block_documents=8)
    assert_same_rows(
        result_df.drop("copy_of", "n_ngrams"),
        brute_force_jaccard_join(dict(enumerate(texts))),
    )
    assert sum(assignment_counts) < 2 * len(texts)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_all_pairs_in_core_meet_similarity_threshold(threshold):
    centre = np.arange(100)
    edits = [(removed, added) for removed in range(30) for added in range(60)]
    # Worst case: the two sides remove different values and add different ones.
    left = [
        np.r_[centre[removed:], 1000 + np.arange(added)] for removed, added in edits
    ]
    right = [
        np.r_[centre[: 100 - removed], 2000 + np.arange(added)]
        for removed, added in edits
    ]
    left, right = (
        list(compress(map(set, side), minhash.in_core(side, centre, threshold)))
        for side in (left, right)
    )
    min_similarity = min(
        len(left_set & right_set) / len(left_set | right_set)
        for left_set in left
        for right_set in right
    )
    assert threshold <= min_similarity < threshold + 0.01


def test_matches_brute_force_on_sample_dataset(spark, typical_dir):
    result_df = queries.near_duplicate_classes(spark, typical_dir)
    assert_same_rows(
        result_df.select("doc_id", "class_id", "n_links"),
        brute_force_jaccard_join(load_texts(typical_dir)),
    )


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    tokens = [f"w{i}" for i in range(104)]
    rows = [
        (1, " ".join(tokens)),
        (2, " ".join(tokens[:84])),
        (3, " ".join(tokens[21:])),
        (None, " ".join(tokens)),
    ]
    docs_df = table(spark, [*rows, (4, "said twice"), (4, "said twice")])
    assert_same_rows(
        jaccard_join(docs_df),
        [(1, 1, 1, 1, 100), (2, 1, 1, 2, 80), (3, 3, 0, 3, 79), (4, 4, 0, 4, 1)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(1,), (3,), (None,), (4,), (4,)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


@given(st.lists(st.none() | st.text("ab \n\x00é", max_size=60), min_size=1))
def test_ngram_hashing_preserves_intersection_sizes(texts):
    hashed_sets = minhash.compute_ngram_sets(pa.array(texts, pa.string()), 5)
    for left_set, text in zip(hashed_sets, texts):
        expected = [len(ngrams(text) & ngrams(other)) for other in texts]
        assert [
            len(np.intersect1d(left_set, right_set)) for right_set in hashed_sets
        ] == expected


def test_lsh_banding_meets_target_recall():
    banding = minhash.choose_banding(0.8, 0.9, 64)
    assert (
        banding.recall(0.8)
        >= 0.9
        > banding._replace(bands=banding.bands - 1).recall(0.8)
    )
    values = np.random.default_rng(1).integers(0, 1 << 63, (4000, 100), np.uint64)
    left, right = (
        minhash.compute_band_hashes(list(side), banding)
        for side in (values[:, :90], values[:, 10:])
    )
    assert (left == right).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.02
    )
    with pytest.raises(ValueError, match="cannot reach"):
        minhash.choose_banding(0.1, 0.999999, 8)
