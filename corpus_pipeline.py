"""From raw documents to packed training sequences, in five stages.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage consumes the full output of the previous one. Results are materialized to shared storage,
so losing an executor only reruns tasks of the current stage. Stages can also run standalone on raw
documents. No stage truncates long texts, and empty input produces empty output. Extra columns,
regardless of name, pass through to the last stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from kerbwatch.llm import jaccard_join, language_id, mixing, packing, personal_data
from kerbwatch.llm.queries import MIX_OPTIONS, read_table, word_count
from kerbwatch.llm.tokenizing import Vocabulary
from kerbwatch.session import build_session, loop_storage, materialize_to_parquet


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages.

    Texts that are null, contain no letters or tie between two languages are dropped. Duplicate rows
    and rows with a null id, source or label are classified normally. If no document is labelled,
    the result is empty.
    """
    return language_id.filter_by_language(docs, language_id.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null and blank texts are not treated as duplicates. Rows with a null id are kept, as are all
    rows that share a retained id.
    """
    return jaccard_join.drop_near_duplicates(docs)


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``.

    All rows are kept, including duplicates. A null text stays null and has a null ``n_chars``.
    """
    return personal_data.mask_personal_data(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. Copies keep their ``doc_id``.

    Null is treated as its own source. Null and empty texts count as zero words but are sampled normally,
    and sources with no words are dropped. Rows with the same id and text share a sampling decision.
    """
    return mixing.build_mix(docs, word_count(), **MIX_OPTIONS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 1,024-token sequences, with one row of token ids per segment.

    Rows with null or duplicate ids are packed too. A null or empty text yields only the end-of-text token.
    """
    return packing.pack(docs, Vocabulary.load())


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``, then delete the intermediate tables."""
    docs = read_table(spark, data_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with loop_storage(spark) as materialize:
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, data_dir))
        return materialize_to_parquet(final_stage(spark, docs, data_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
