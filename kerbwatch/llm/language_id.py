"""Hierarchical language identification: predict the family first, then the language within it.

Both stages use one-vs-one classification, with a linear support vector machine (SVM) on hashed byte
n-grams for each pair of families and each pair of languages within a family. A classifier trained on
only two closely related languages can focus its weights on the features that distinguish them.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    broadcast,
    col,
    inline,
    make_valid_utf8,
    row_number,
    struct,
    xxhash64,
)

from kerbwatch.llm.arrays import flatten_bytes, slice_batches, sliding_byte_windows

UNDETERMINED = "und"
MAX_LANGUAGES = 200

# ISO 639-1 codes of closely related languages. Any other language is a family of its own.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_LETTER = r"\p{L}"
_MAX_NGRAM_LENGTH = 4
# Augment each sampled text with excerpts of these word counts, so that short texts also get an adequate margin.
_EXCERPT_WORDS = (2, 6, 24)
_SLICE_BYTES = 1 << 18
_EPOCHS = 8
# Map all non-letter ASCII bytes to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)

LanguageGroup = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages grouped by family, and the weights of each pairwise SVM.

    The bias is the last weight, and a positive margin favours the first class of the pair.
    """

    families: tuple[LanguageGroup, ...]
    machines: Mapping[tuple[LanguageGroup, LanguageGroup], np.ndarray]
    feature_bits: int

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and a confidence score from 0 to 1 that grows with its minimum pairwise margin."""
        languages = np.full(len(texts), UNDETERMINED, object)
        margins = np.zeros(len(texts))
        valid_indices = np.flatnonzero(
            pc.match_substring_regex(texts, _LETTER).fill_null(False)
        )
        if self.families and len(valid_indices):
            features = _extract_features(texts.take(valid_indices), self.feature_bits)
            family_indices, family_margins = self._tournament(features, self.families)
            for family_index in np.unique(family_indices):
                mask, family = (
                    family_indices == family_index,
                    self.families[family_index],
                )
                language_indices, language_margins = self._tournament(
                    features, [(language,) for language in family]
                )
                languages[valid_indices[mask]] = np.array(family, object)[
                    language_indices[mask]
                ]
                margins[valid_indices[mask]] = np.minimum(
                    family_margins, language_margins
                )[mask]
        return languages, np.tanh(np.maximum(margins, 0))

    def _tournament(
        self, features: np.ndarray, classes: Sequence[LanguageGroup]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, per row, the index of the class with the largest minimum pairwise margin, and that margin.

        A class that wins all of its pairwise comparisons is always selected.
        """
        min_margins = np.full((len(classes), len(features)), np.inf)
        for first, second in combinations(range(len(classes)), 2):
            weights = self.machines[classes[first], classes[second]]
            # Unlike a matrix product, einsum gives the same sum for a row regardless of how rows are batched.
            margin = np.einsum("ij,j->i", features, weights[:-1]) + weights[-1]
            min_margins[first], min_margins[second] = np.minimum(
                min_margins[first], margin
            ), np.minimum(min_margins[second], -margin)
        return min_margins.argmax(axis=0), min_margins.max(axis=0)


def fit_language_model(
    labelled: DataFrame,
    sample_size: int = 1000,
    families: Mapping[str, Collection[str]] = FAMILIES,
    feature_bits: int = 13,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a model on at most ``sample_size`` distinct texts per language, sampled by hash.

    Each pairwise classifier is trained in its own task, on about ``sample_size`` texts per class.
    Rows with a null label or no letters are dropped, and duplicate rows count once. Without training
    data, the model labels every text undetermined. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` labels.
    """
    labelled_texts = labelled.select(
        col(label_column).cast("string").alias("lang"),
        _to_valid_utf8(text_column).alias("text"),
    )
    labelled_texts = labelled_texts.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    ).withColumn("hash", xxhash64("text"))
    text_counts = labelled_texts.groupBy("lang").agg(
        approx_count_distinct("hash").alias("texts")
    )
    text_counts = text_counts.limit(MAX_LANGUAGES + 1).toArrow()
    languages = sorted(text_counts["lang"].to_pylist())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_column} has more than {MAX_LANGUAGES} different values"
        )

    language_groups = _group_by_family(languages, families)
    class_pairs = [
        *combinations(language_groups, 2),
        *(pair for family in language_groups for pair in combinations(zip(family), 2)),
    ]
    if not class_pairs:
        return LanguageModel(language_groups, {}, feature_bits)
    pair_assignments = [
        {
            "contest": pair_index,
            "lang": language,
            "sign": sign,
            "quota": math.ceil(sample_size / len(group)),
        }
        for pair_index, pair in enumerate(class_pairs)
        for sign, group in zip((1, -1), pair)
        for language in group
    ]
    spark = labelled.sparkSession
    # Hashes are uniform, so a text's hash estimates its rank well enough to filter out nearly all texts before the shuffle.
    expected_rank = (col("hash") / 2.0**64 + 0.5) * col("texts")
    sample = (
        labelled_texts.join(broadcast(spark.createDataFrame(text_counts)), "lang")
        .filter(expected_rank <= 1.2 * sample_size + 20)
        .dropDuplicates(["lang", "hash"])
        .withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy("hash"))
        )
        .filter(col("rank") <= sample_size)
    )
    examples = sample.select("lang", "rank", "text").mapInArrow(
        partial(_build_training_examples, bits=feature_bits),
        "lang string, rank int, excerpt int, columns binary, values binary",
    )
    examples = examples.join(
        broadcast(spark.createDataFrame(pa.Table.from_pylist(pair_assignments))), "lang"
    )

    def train_classifier(pair_examples: pa.Table) -> pa.Table:
        weights = _train_svm(pair_examples, feature_bits)
        return pa.table(
            {"contest": pair_examples["contest"][:1], "weights": [weights.tobytes()]}
        )

    trained_weights = (
        examples.filter("rank <= quota")
        .groupBy("contest")
        .applyInArrow(train_classifier, "contest bigint, weights binary")
    )
    classifiers = {
        class_pairs[pair_index]: np.frombuffer(weights, np.float32)
        for pair_index, weights in trained_weights.collect()
    }
    return LanguageModel(language_groups, classifiers, feature_bits)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns, using the full text as the only input.

    A text that is null or has no letters is undetermined (``und``) with score 0. Ties go to the
    language that sorts first. Rows are classified independently, and an empty input gives an empty result.
    """
    prediction = _predict_language(model, text_column)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.25,
    languages: Collection[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows for which ``identify_language`` predicts a language with a score of at least ``min_score``.

    If ``languages`` is given, the predicted language must be one of them.
    """
    predictions = docs.select(
        struct("*").alias("row"), inline(array(_predict_language(model, text_column)))
    )
    language_filter = (
        col("language") != UNDETERMINED
        if languages is None
        else col("language").isin(list(languages))
    )
    return predictions.filter(language_filter & (col("score") >= min_score)).select(
        "row.*"
    )


def _predict_language(model: LanguageModel, text_column: str) -> Column:
    @arrow_udf("language string, score double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"text": texts})],
            "text",
            _SLICE_BYTES,
            row_bytes=1 << model.feature_bits - 3,
        )
        languages, scores = map(
            np.concatenate, zip(*(model.predict(batch["text"]) for batch in batches))
        )
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["language", "score"]
        )

    return predict_udf(_to_valid_utf8(text_column))


def _to_valid_utf8(column: str) -> Column:
    return make_valid_utf8(col(column).cast("string"))


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Collection[str]]
) -> tuple[LanguageGroup, ...]:
    family_by_language = {
        language: name for name, members in families.items() for language in members
    }
    languages_by_family: dict[object, list[str]] = {}
    for language in languages:
        languages_by_family.setdefault(
            family_by_language.get(language, (language,)), []
        ).append(language)
    return tuple(map(tuple, languages_by_family.values()))


def _extract_features(texts: pa.Array, bits: int) -> np.ndarray:
    """Return a unit-length feature vector per text: the square roots of its hashed byte n-grams' relative frequencies."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    padding = _MAX_NGRAM_LENGTH - 1
    # Pad each text with leading spaces so that n-grams never span two texts.
    ngrams = sliding_byte_windows(
        np.insert(
            _BYTE_NORMALIZATION_TABLE[data], np.repeat(offsets, padding), ord(" ")
        ),
        "<u4",
    )[:-padding]
    offsets = offsets + padding * np.arange(len(offsets))
    row_starts = np.arange(len(texts), dtype=np.uint32) << np.uint32(bits)

    counts = np.zeros(len(texts) << bits, np.float32)
    for start in range(0, len(ngrams), _SLICE_BYTES):
        row_offsets = np.repeat(
            row_starts, np.diff(offsets.clip(start, start + _SLICE_BYTES))
        )
        flat_indices = (
            _hash_ngrams(ngrams[start : start + _SLICE_BYTES].copy(), bits)
            + row_offsets
        )
        counts += np.bincount(flat_indices.ravel(), minlength=len(counts))
    counts = counts.reshape(len(texts), -1)
    counts[
        :, _hash_ngrams(np.frombuffer(b" " * _MAX_NGRAM_LENGTH, "<u4"), bits).ravel()
    ] = 0
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


def _hash_ngrams(byte_windows: np.ndarray, bits: int) -> np.ndarray:
    """Map the one- to four-byte prefixes of each window to feature indices by multiplicative hashing."""
    masks = np.array(
        [[(1 << 8 * length) - 1] for length in range(1, _MAX_NGRAM_LENGTH + 1)],
        np.uint32,
    )
    return (byte_windows & masks) * np.uint32(0x9E3779B1) >> np.uint32(32 - bits)


def _build_training_examples(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield sparse feature vectors for each text and its excerpts."""
    for batch in slice_batches(batches, "text", _SLICE_BYTES, row_bytes=1 << bits - 1):
        texts = []
        for text in batch["text"].to_pylist():
            words = text.split()
            texts += [
                text,
                *(
                    " ".join(words[len(words) // size :][:size])
                    for size in _EXCERPT_WORDS
                ),
            ]
        features = _extract_features(pa.array(texts), bits)
        row_indices, excerpt_indices = np.divmod(
            np.arange(len(texts), dtype=np.int32), 1 + len(_EXCERPT_WORDS)
        )
        yield pa.record_batch(
            {
                "lang": batch["lang"].take(row_indices),
                "rank": batch["rank"].take(row_indices),
                "excerpt": excerpt_indices,
                "columns": [
                    np.flatnonzero(row).astype(np.int32).tobytes() for row in features
                ],
                "values": [row[row > 0].tobytes() for row in features],
            }
        )


def _train_svm(examples: pa.Table, bits: int) -> np.ndarray:
    """Train a linear SVM with hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by(
        [(name, "ascending") for name in ("lang", "rank", "excerpt")]
    )
    columns = [
        np.append(np.frombuffer(row, np.int32), 1 << bits)
        for row in examples["columns"].to_pylist()
    ]
    values = [
        np.append(np.frombuffer(row, np.float32), np.float32(1))
        for row in examples["values"].to_pylist()
    ]
    labels = examples["sign"].to_pylist()
    # Balance the classes so that both have the same total weight, regardless of their example counts.
    class_weights = {
        label: len(labels) / (2 * labels.count(label)) for label in set(labels)
    }

    weights = np.zeros((1 << bits) + 1)
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for row in rng.permutation(len(labels)).tolist():
            gradient = labels[row] * (weights[columns[row]] @ values[row]) - 1
            dual = min(
                max(duals[row] - gradient / (values[row] @ values[row]), 0),
                class_weights[labels[row]],
            )
            if dual != duals[row]:
                weights[columns[row]] += (dual - duals[row]) * labels[row] * values[row]
                duals[row] = dual
    return weights.astype(np.float32)
