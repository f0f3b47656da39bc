"""Quality rules based on how far a document's character and word distributions diverge from its language's.

Prose in a given language has stable frequencies of lowercase and uppercase letters, digits, punctuation
and common words. Keyword lists, tables, all-caps text and encoded noise do not. Both histograms are
compared with the language profile using the Jensen-Shannon distance, which ranges from 0 to 1.
Only built-in Spark expressions are used, and evaluation requires no shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    arrays_zip,
    btrim,
    coalesce,
    col,
    desc,
    exists,
    explode,
    flatten,
    from_json,
    greatest,
    inline,
    length,
    lit,
    log2,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from kerbwatch.llm.expressions import let, text_or_empty, total, split_words

SYMBOLS = r"[#*$%&|<>]"
# Character classes other than whitespace, lowercase letters and "other". The first matching class takes precedence.
CHARACTER_CLASSES = (r"[\p{Lu}\p{Lt}]", r"\p{N}", r"[!?]", SYMBOLS, r"\p{P}")

_PLAIN_TEXT_PATTERN = r"[a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_PROFILES_SCHEMA = "array<struct<lang: string, characters: array<double>, words: array<string>, shares: array<double>>>"


@dataclass(frozen=True)
class LanguageProfile:
    """A language's relative frequencies of character classes and common ``words``, plus a final bin for other words."""

    lang: str | None
    characters: Sequence[float]
    words: Sequence[str]
    shares: Sequence[float]


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A document fails below ``min_words`` or above ``max_repeat_percent`` or a distance limit.

    A distance check is skipped when its histogram has fewer than ``guard_characters`` or
    ``guard_words`` observations, since the sample is too small to be reliable.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.2
    max_word_distance: float = 0.2
    guard_characters: int = 200
    guard_words: int = 50


def learn_profiles(
    docs: DataFrame,
    n_common_words: int = 24,
    max_word_length: int = 6,
    max_languages: int = 200,
    text_column: str = "text",
    lang_column: str = "lang",
) -> list[LanguageProfile]:
    """Build frequency profiles from all of ``docs`` for the top ``max_languages`` languages by word count.

    Common words are the most frequent alphabetic words of at most ``max_word_length`` letters; ties
    are broken lexicographically. The null language is profiled only if there is no other, and input
    without words produces no profiles.
    """
    df = docs.select(
        col(lang_column).cast("string").alias("lang"),
        text_or_empty(text_column).alias("text"),
    )
    df = _with_character_counts(df.withColumn("words", split_words(col("text"))))
    char_counts = array(
        *(
            F.sum(col("characters")[index])
            for index in range(len(CHARACTER_CLASSES) + 3)
        )
    )
    lang_totals = (
        df.groupBy("lang")
        .agg(F.sum(size("words")).alias("n_words"), char_counts)
        .filter("n_words > 0")
    )
    top_langs = (
        lang_totals.orderBy(desc("n_words"), "lang").limit(max_languages).collect()
    )
    top_langs = [row for row in top_langs if row.lang is not None] or top_langs

    is_top_lang = exists(
        lit([row.lang for row in top_langs]).cast("array<string>"),
        lambda x: x.eqNullSafe(df.lang),
    )
    words = df.filter(is_top_lang).select("lang", explode("words").alias("word"))
    word_counts = (
        words.filter(length("word") <= max_word_length).groupBy("lang", "word").count()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    ranked = word_counts.filter(_is_alphabetic(col("word"), col("count"))).withColumn(
        "rank", rank
    )
    top_words = sorted(
        ranked.filter(col("rank") <= n_common_words).collect(), key=lambda row: row.rank
    )

    profiles = []
    for lang, n_words, char_counts in top_langs:
        counts_by_word = {
            row.word: row["count"] for row in top_words if row.lang == lang
        }
        word_freqs = [
            count / n_words
            for count in (
                *counts_by_word.values(),
                n_words - sum(counts_by_word.values()),
            )
        ]
        profiles.append(
            LanguageProfile(
                lang,
                [count / sum(char_counts) for count in char_counts],
                list(counts_by_word),
                word_freqs,
            )
        )
    return profiles


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Return one row per input row with its id, quality metrics and a ``kept`` flag.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in
    a repeated trigram). ``base_failed`` flags documents with too few words or too much repetition.
    ``character_distance`` and ``word_distance`` are measured against the ``profile_lang`` profile:
    the document's language or, if that is null or has no profile, the nearest one. Each threshold
    is raised to allow for sampling noise at the document's length.

    Null text has no words and fails. Without words or profiles, the distances are null and are not
    checked. Rows are evaluated independently, regardless of id. Other columns are ignored, and empty
    input produces an empty result.
    """
    df = docs.select(
        col(id_column).alias("id"),
        col(lang_column).cast("string").alias("lang"),
        text_or_empty(text_column).alias("text"),
    )
    df = _with_character_counts(df.withColumn("words", split_words(col("text"))))
    lines = F.filter(
        split("text", "\n"), lambda line: btrim(line, lit(" \t\v\f\r")) != ""
    )
    df = df.withColumns({"lines": lines, "triples": _sorted_trigrams(col("words"))})
    # Exploding a single-struct array prevents Spark from recomputing the metrics for each downstream reference.
    metrics = struct(
        size("words").cast("bigint").alias("n_words"),
        col("word_chars").cast("bigint").alias("word_chars"),
        col("characters")[CHARACTER_CLASSES.index(SYMBOLS)]
        .cast("bigint")
        .alias("n_symbols"),
        (size("lines") - size(array_distinct("lines")))
        .cast("bigint")
        .alias("n_dup_lines"),
        _count_repeated_words(col("triples")).cast("bigint").alias("n_repeat_words"),
        col("n_chars"),
        _nearest_profile(profiles).alias("nearest"),
    )
    df = df.select("id", inline(array(metrics)))

    n_words = col("n_words")
    nearest = col("nearest")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    n_char_bins = lit(len(CHARACTER_CLASSES) + 3)
    is_outlier = _exceeds_divergence_limit(
        nearest["characters"],
        n_char_bins,
        col("n_chars"),
        rules.guard_characters,
        rules.max_character_distance,
    ) | _exceeds_divergence_limit(
        nearest["words"],
        nearest["word_bins"],
        n_words,
        rules.guard_words,
        rules.max_word_distance,
    )
    return df.select(
        col("id").alias(id_column),
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & ~is_outlier).alias("kept"),
        nearest["lang"].alias("profile_lang"),
        sqrt(nearest["characters"]).alias("character_distance"),
        sqrt(nearest["words"]).alias("word_distance"),
    )


def jensen_shannon(
    counts: Column, n_samples: Column, reference_freqs: Column
) -> Column:
    """Compute the divergence (squared distance) in bits between ``counts / n_samples`` and ``reference_freqs``."""

    def compute_term(count: Column, expected: Column) -> Column:
        observed = count / n_samples
        kl_terms = [
            when(p > 0, p * log2(2 * p / (observed + expected))).otherwise(0.0)
            for p in (observed, expected)
        ]
        return (kl_terms[0] + kl_terms[1]) / 2

    return greatest(
        total(zip_with(counts, reference_freqs, compute_term), "double"), lit(0.0)
    )


def _is_alphabetic(word: Column, count: Column) -> Column:
    # Referencing the count blocks predicate pushdown below the aggregation, so the regex runs once per distinct word.
    return when(count > 0, word).rlike(r"^[\p{L}\p{M}]+\z")


def _exceeds_divergence_limit(
    divergence: Column,
    n_bins: Column,
    n_samples: Column,
    min_samples: int,
    max_distance: float,
) -> Column:
    """Check whether divergence exceeds the limit, allowing for a bias of about (n_bins - 1) / (8 n_samples ln 2)."""
    sampling_bias = (n_bins - 1) / (8 * math.log(2) * greatest(n_samples, lit(1)))
    return (n_samples >= min_samples) & coalesce(
        divergence > max_distance**2 + 2 * sampling_bias, lit(False)
    )


def _with_character_counts(df: DataFrame) -> DataFrame:
    """Add ``characters``: counts for each character class, then for other characters, lowercase and whitespace."""
    df = df.withColumns(
        {
            "n_chars": length("text"),
            "word_chars": length(array_join("words", "")),
            "left_0": regexp_replace("text", _PLAIN_TEXT_PATTERN, ""),
        }
    )
    for step, pattern in enumerate(CHARACTER_CLASSES):
        df = df.withColumn(
            f"left_{step + 1}", regexp_replace(f"left_{step}", f"{pattern}+", "")
        )
    remaining_lengths = [
        length(f"left_{step}") for step in range(len(CHARACTER_CLASSES) + 1)
    ]
    class_counts = [
        before - after
        for before, after in zip(remaining_lengths, remaining_lengths[1:])
    ]
    other_counts = [
        remaining_lengths[-1],
        col("word_chars") - remaining_lengths[0],
        col("n_chars") - col("word_chars"),
    ]
    return df.withColumn("characters", array(*class_counts, *other_counts))


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = greatest(size(words) - 2, lit(0))
    trigrams = arrays_zip(*(F.slice(words, start, n_trigrams) for start in (1, 2, 3)))
    return sort_array(
        arrays_zip(
            trigrams.alias("run"),
            F.slice(sequence(lit(0), n_trigrams), 1, n_trigrams).alias("at"),
        )
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def count_covered_words(sorted_trigrams: Column) -> Column:
        def get_word_positions(index: Column) -> Column:
            return array(
                *(
                    sorted_trigrams[index - lag]["at"] + offset
                    for lag in (0, 1)
                    for offset in range(3)
                )
            )

        indices = sequence(lit(1), size(sorted_trigrams) - 1)
        duplicate_indices = F.filter(
            indices,
            lambda i: sorted_trigrams[i]["run"] == sorted_trigrams[i - 1]["run"],
        )
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
        )

    return when(size(trigrams) > 1, let(trigrams, count_covered_words)).otherwise(0)


def _nearest_profile(profiles: Sequence[LanguageProfile]) -> Column:
    """Compute both divergences from the row's language profile, falling back to the nearest by word divergence."""
    profile_array = from_json(
        lit(json.dumps([asdict(profile) for profile in profiles])), _PROFILES_SCHEMA
    )
    has_profile = coalesce(
        array_contains(profile_array["lang"], col("lang")), lit(False)
    )
    candidates = F.filter(
        profile_array, lambda profile: ~has_profile | (profile["lang"] == col("lang"))
    )
    vocabulary = sorted({word for profile in profiles for word in profile.words})
    n_words = size("words")

    def compute_divergences(words: Column, profile: Column) -> Column:
        word_counts = transform(
            profile["words"], lambda word: size(words) - size(array_remove(words, word))
        )
        histogram = let(
            word_counts.cast("array<bigint>"),
            lambda counts: array_append(counts, n_words - total(counts)),
        )
        return struct(
            jensen_shannon(histogram, n_words, profile["shares"]).alias("words"),
            jensen_shannon(
                col("characters"), col("n_chars"), profile["characters"]
            ).alias("characters"),
            profile["lang"].alias("lang"),
            size(profile["shares"]).alias("word_bins"),
        )

    common_words = F.filter("words", lambda word: word.isin(vocabulary))
    nearest = let(
        common_words,
        lambda words: array_min(
            transform(candidates, lambda profile: compute_divergences(words, profile))
        ),
    )
    return when(n_words > 0, nearest)
