"""Tests that quality metrics match reference counts and that profile distances separate prose from junk."""

import math
import re
import unicodedata
from collections import Counter

import pytest

from kerbwatch.llm import queries
from kerbwatch.llm.expressions import WORD_PATTERN
from kerbwatch.llm.quality import QualityRules, evaluate_quality, learn_profiles
from tests.builders import get_query_plan
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    load_texts,
    generate_text,
    table,
    words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CORPUS = [
    (seed, generate_text(300, seed, lang), lang)
    for lang in ("de", "fr")
    for seed in range(40)
]


def reference_quality_counts(doc_id, text):
    doc_words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(doc_words) < 50 or 2 * n_repeat_words > len(doc_words)
    return (
        doc_id,
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def distance(counts, shares):
    pairs = [
        (count / sum(counts), share)
        for count, share in zip(counts, shares, strict=True)
    ]
    return math.sqrt(
        sum(p * math.log2(2 * p / sum(pair)) for pair in pairs for p in pair if p) / 2
    )


@pytest.fixture(scope="module")
def profiles(spark):
    return learn_profiles(
        table(spark, [*CORPUS, (None, None, "xx"), (None, "no label", None)])
    )


def test_counts_match_reference_on_edge_cases_and_long_texts(spark, profiles):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "a a a",
            "a a a a",
            "a b c x a b c",
            "x\n\n \n \nx\r\nx\n x\nx",
            "#*$%&|<>!? <a>",
        ),
        *(
            " ".join(unique_words[:49]),
            " ".join(unique_words),
            " ".join(unique_words + ["r"] * 50),
            " ".join(unique_words + ["r"] * 51),
        ),
        *(generate_text(150_000, "long"), "spam\n" * 100_000, "x" * 1_000_000),
    ]
    rows = [*enumerate(texts), (None, "a b"), (None, "a b")]
    assert_same_rows(
        evaluate_quality(table(spark, rows), profiles).select(*BASE_COLUMNS),
        [reference_quality_counts(*row) for row in rows],
    )


def test_profiles_aggregate_all_documents_per_language(profiles):
    assert [profile.lang for profile in profiles] == ["de", "fr"]
    counts = Counter(
        word for _, text, lang in CORPUS if lang == "fr" for word in text.split()
    )
    top_words = sorted(
        (word for word in counts if len(word) <= 6),
        key=lambda word: (-counts[word], word),
    )[:24]
    assert profiles[1].words == top_words
    assert profiles[1].shares[:-1] == [
        counts[word] / counts.total() for word in top_words
    ]


def test_distances_match_jensen_shannon_formula(spark, profiles):
    text, profile = (
        generate_text(120, "new", "fr") + " Él a 12 ans, non?! #😀",
        profiles[1],
    )
    row = evaluate_quality(table(spark, [(1, text, "fr")]), profiles).first()
    counts = [text.split().count(word) for word in profile.words]
    assert row.word_distance == pytest.approx(
        distance([*counts, row.n_words - sum(counts)], profile.shares)
    )
    n_lowercase = sum(unicodedata.category(character) == "Ll" for character in text)
    char_class_counts = [1, 2, 2, 1, 1, 1, n_lowercase, text.count(" ")]
    assert row.character_distance == pytest.approx(
        distance(char_class_counts, profile.characters)
    )


def test_keeps_prose_and_rejects_profile_outliers(spark, profiles):
    # The junk documents are synthetic.
    junk = [
        generate_text(200, 1).upper(),
        " ".join(f"{word}###" for word in words(200, 2)),
        " ".join(word for word in words(400, 3) if len(word) > 6),
        " ".join(f"{7**power:x}" for power in range(80)),
        generate_text(200, 4, "fr"),
    ]
    labels = {"de": "de", "fr": None}
    clean = [
        (generate_text(size, size, lang), label)
        for size in range(50, 500, 9)
        for lang, label in labels.items()
    ]
    rows = [(doc_id, text, "de") for doc_id, text in enumerate(junk)] + [
        (-1, *row) for row in clean
    ]
    result = evaluate_quality(table(spark, rows), profiles).select(
        "doc_id", "base_failed", "kept", "profile_lang"
    )
    expected = [(doc_id, False, False, "de") for doc_id in range(len(junk))]
    assert_same_rows(
        result.distinct(), [*expected, (-1, False, True, "de"), (-1, False, True, "fr")]
    )


def test_ignores_distance_when_histogram_has_too_few_samples(spark, profiles):
    docs = make_documents(spark, ["NO!! WAY!!"])
    assert evaluate_quality(docs, profiles, QualityRules(min_words=1)).first().kept
    assert (
        not evaluate_quality(
            docs, profiles, QualityRules(min_words=1, guard_characters=5)
        )
        .first()
        .kept
    )


def test_matches_reference_on_typical_dataset_without_python_udfs_or_shuffle(
    spark, typical_dir, capsys
):
    result = queries.quality_report(spark, typical_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_query_plan(result, capsys))
    assert_same_rows(
        result.select(*BASE_COLUMNS),
        [reference_quality_counts(*row) for row in load_texts(typical_dir).items()],
    )


def test_empty_input_yields_no_profiles_and_only_base_rules_apply(spark):
    assert (
        learn_profiles(make_documents(spark, [])) == []
        and evaluate_quality(make_documents(spark, []), []).isEmpty()
    )
    row = evaluate_quality(make_documents(spark, [generate_text(99, 0)]), []).first()
    assert row.kept and row.word_distance is None
    assert [
        profile.lang for profile in learn_profiles(make_documents(spark, ["no label"]))
    ] == [None]
