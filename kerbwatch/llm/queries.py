"""Predefined queries that run the corpus operators on a directory of ``documents``, ``pages`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from kerbwatch.llm import (
    jaccard_join,
    language_id,
    mixing,
    packing,
    personal_data,
    pivot_search,
    quality,
    repeats,
)
from kerbwatch.llm.expressions import text_or_empty, total, split_words
from kerbwatch.llm.tokenizing import Vocabulary
from kerbwatch.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
MIX_OPTIONS = {
    "weighting": mixing.cyclic_weights([5, 2, 1]),
    "budget": 1.5,
    "max_rate": 2.0,
}
VECTOR_SCALE = 1024
QUERY_SPACING = 100
PASSAGE_WORDS = 50


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(sf_dir).rstrip('/')}/{name}.parquet")


def word_count() -> Column:
    return size(split_words(text_or_empty("text")))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return jaccard_join.jaccard_join(read_table(spark, sf_dir, "documents"))


def repeated_text_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document is in duplicated 400-byte substrings, with a hash of the remaining text.

    ``n_passage_words`` counts the words in duplicated 50-word passages, including passages too short to be removed.
    """
    return repeats.remove_repeats(
        read_table(spark, sf_dir, "documents"), passage_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        col("n_bytes").cast("bigint"),
        (col("n_bytes") - length("kept")).cast("bigint").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        total(
            transform("passages", lambda passage: passage["end"] - passage["start"])
        ).alias("n_passage_words"),
    )


def url_filter_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the allow or block decision for each page, based on URL rules or host reputation."""
    return filter_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = packing.pack(read_table(spark, sf_dir, "documents"), Vocabulary.load())
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix 1.5 times the corpus size, with source weights 5, 2 and 1."""
    plan = mixing.plan_mix(
        read_table(spark, sf_dir, "documents"), word_count(), **MIX_OPTIONS
    )
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words,
        "document.source",
        "copies",
    )


def top_k_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th embedding by quantized inner product, excluding self-matches."""
    vector = pivot_search.quantize(col("embedding"), VECTOR_SCALE)
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    return pivot_search.top_k(
        vectors, vectors.filter(col("vec_id") % QUERY_SPACING == 0)
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are flagged ``held_out`` and not used for training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn(
        "held_out", (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    )
    model = language_id.fit_language_model(docs.filter("NOT held_out"))
    return language_id.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail result, using language profiles learned from the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    return quality.evaluate_quality(docs, quality.learn_profiles(docs))


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash for the four kinds reported regardless of score."""
    always_reported_kinds = [
        recognizer.kind
        for recognizer in personal_data.RECOGNIZERS
        if recognizer.certain
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])),
            ",",
        )

    return personal_data.find_personal_data(
        read_table(spark, sf_dir, "documents")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in always_reported_kinds
        ),
        sha2(serialize_spans(filter_spans(*always_reported_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )
