"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\v\f ",
    "one",
    "two words",
    "ünï 😀 汉字 nbsp em\x00nul",
    "12 34 !!",
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "row",
    "key",
    "size",
    "copies",
    "spans",
    "score",
    "words",
    "version",
    "document",
    "rank",
    "host",
)

SYLLABLES = {
    "de": ("sch", "ung", "ein", "keit", "ü", "ber", "ge", "ich", "en"),
    "nl": ("sch", "ing", "een", "heid", "ij", "ver", "ge", "oo", "en"),
    "fr": ("eau", "é", "ment", "que", "ou", "tion", "le", "ai", "de"),
    "es": ("ción", "os", "mente", "que", "ñ", "ado", "la", "ue", "de"),
    "zz": ("ко", "ст", "ра", "ни", "ль", "ов", "да", "ю", "же"),
}


def words(count: int, seed: object, lang: str = "de") -> list[str]:
    """Generate ``count`` synthetic words, with short words occurring most often."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice((1, 1, 2, 3, 4))))
        for _ in range(count)
    ]


def generate_text(word_count: int, seed: object, lang: str = "de") -> str:
    return " ".join(words(word_count, seed, lang))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return table(spark, list(enumerate(texts)))


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    return (
        make_df(spark, schema, rows)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
        .repartition(3)
    )


def load_texts(data_dir: str) -> dict[int, str | None]:
    documents = pq.read_table(Path(data_dir, "documents.parquet"))
    return dict(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))
