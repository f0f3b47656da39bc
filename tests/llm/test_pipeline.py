"""Tests that each pipeline stage is applied to the full output of the previous stage."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from kerbwatch.llm.tokenizing import Vocabulary
from kerbwatch.session import materialize_to_parquet
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table

CLEAN_DOCUMENTS = [
    (seed, generate_text(120, seed, lang), lang, f"s{seed % 3}")
    for seed, lang in enumerate(["de", "fr"] * 45)
]
INJECTED_DOCUMENTS = [
    (100, CLEAN_DOCUMENTS[0][1], None, None),
    (101, CLEAN_DOCUMENTS[1][1] + " encore", "fr", "s0"),
    *((102 + i, text, "de", "s1") for i, text in enumerate([None, "", "12 34 !!"])),
    # The email address is fictitious.
    *[(110, generate_text(99, 110) + " jo@example.org", "de", "s0")] * 2,
    (None, generate_text(99, 111), None, "s0"),
    (112, generate_text(100_000, 112), "de", None),
]


@pytest.fixture(scope="module")
def outputs(spark):
    docs = table(spark, CLEAN_DOCUMENTS + INJECTED_DOCUMENTS).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize_to_parquet(stage(spark, docs, "unused"))
    return results


def collect_doc_ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_all_stages_except_last_preserve_schema(outputs):
    assert all(
        df.dtypes == outputs["input"].dtypes for df in list(outputs.values())[:-1]
    )


def test_drops_only_unreadable_and_duplicate_documents(outputs):
    assert collect_doc_ids(outputs["input"]) - collect_doc_ids(
        outputs["language_id"]
    ) == {102, 103, 104}
    assert collect_doc_ids(outputs["language_id"]) - collect_doc_ids(
        outputs["near_duplicates"]
    ) == {100, 101}


def test_masks_only_personal_data(outputs):
    changed = outputs["personal_data"].exceptAll(outputs["near_duplicates"]).collect()
    masked = generate_text(99, 110) + " [EMAIL]"
    assert [(row.doc_id, row.text, row.n_chars) for row in changed] == [
        (110, masked, len(masked))
    ] * 2


def test_packed_tokens_match_source_mix(outputs):
    mixed_rows = outputs["source_mix"].collect()
    tokenizer = Tokenizer.from_str(Vocabulary.load().definition)
    assert sum(row.doc_id == 110 for row in mixed_rows) == 4
    expected = [
        token for row in mixed_rows for token in (*tokenizer.encode(row.text).ids, 0)
    ]
    packed = np.frombuffer(
        b"".join(row.ids for row in outputs["packing"].collect()), "<u4"
    )
    assert np.array_equal(np.sort(packed), np.sort(expected))


@pytest.fixture(scope="module")
def uncleaned(spark):
    """Return edge-case rows with nulls in every column, most of which the first stage would drop."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "one"),
        *[(20, "said twice")] * 2,
    ]
    return table(spark, rows).withColumn("n_chars", length("text").cast("bigint"))


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.mask_personal_data]
)
def test_cleaning_stages_leave_edge_case_rows_unchanged(spark, uncleaned, stage):
    assert_same_rows(stage(spark, uncleaned, "unused"), uncleaned)


def test_single_source_mix_samples_edge_case_rows_once_or_twice(spark, uncleaned):
    mixed_df = materialize_to_parquet(
        corpus_pipeline.mix_sources(spark, uncleaned, "unused")
    )
    assert (
        uncleaned.exceptAll(mixed_df).isEmpty()
        and mixed_df.exceptAll(uncleaned.union(uncleaned)).isEmpty()
    )


def test_packs_all_edge_case_rows(spark, uncleaned):
    pieces = corpus_pipeline.pack_sequences(spark, uncleaned, "unused").filter(
        "start = 0"
    )
    assert_same_rows(pieces.select("doc_id"), uncleaned.select("doc_id"))
    assert_same_rows(
        pieces.filter("doc_tokens = 1").select("doc_id"), [(0,), (1,), (None,)]
    )


def test_run_deletes_intermediate_tables_but_keeps_input_and_output(
    spark, tmp_path, monkeypatch
):
    input_files = []

    def passthrough_stage(spark, docs, sf_dir):
        input_files.append(Path(urlparse(docs.inputFiles()[0]).path))
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("passing_on", passthrough_stage)] * 3
    )
    table(spark, CLEAN_DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(CLEAN_DOCUMENTS)
    assert [file.exists() for file in input_files] == [True, False, False]


def test_empty_corpus(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
