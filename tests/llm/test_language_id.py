"""Test language identification, including its accuracy on held-out texts."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from kerbwatch.llm import queries
from kerbwatch.llm.language_id import (
    fit_language_model,
    identify_language,
    filter_by_language,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    generate_text,
    table,
)


def make_labelled_rows(seeds, word_count):
    return [
        (seed, generate_text(word_count, (lang, seed), lang), lang)
        for lang in SYLLABLES
        for seed in seeds
    ]


TRAINING_ROWS = [
    *make_labelled_rows(range(60), 80),
    *((None, text, "de") for text in EDGE_CASE_TEXTS),
    (1, generate_text(80, 0), None),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(table(spark, TRAINING_ROWS), sample_size=40)


def test_trains_pairwise_classifiers_between_and_within_language_families(model):
    germanic, romance, singleton = model.families
    assert (germanic, romance, singleton) == (("de", "nl"), ("es", "fr"), ("zz",))
    within_family_pairs = {(("de",), ("nl",)), (("es",), ("fr",))}
    assert model.machines.keys() == {
        (germanic, romance),
        (germanic, singleton),
        (romance, singleton),
        *within_family_pairs,
    }


def test_distinguishes_similar_languages_on_short_held_out_texts(spark, model):
    result_df = identify_language(
        table(spark, make_labelled_rows(range(100, 200), 8)), model
    )
    assert (
        result_df.filter("lang = lang_pred AND score BETWEEN 0 AND 1").count()
        >= 0.98 * result_df.count()
    )


def test_training_ignores_row_order_and_duplicates(spark, model):
    retrained_model = fit_language_model(
        table(spark, TRAINING_ROWS[::-1] + TRAINING_ROWS[:50]), sample_size=40
    )
    assert all(
        (retrained_model.machines[class_pair] == weights).all()
        for class_pair, weights in model.machines.items()
    )


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    texts = [
        generate_text(60_000, 1, "fr") + " " + generate_text(400_000, 1, "nl"),
        "é",
        *(generate_text(5, seed, "es") for seed in range(9)),
    ]
    languages, scores = model.predict(pa.array(texts))
    assert languages[0] == "nl"
    assert list(scores[1:]) == [
        model.predict(pa.array([text]))[1][0] for text in texts[1:]
    ]


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    docs_df = make_documents(
        spark,
        [
            None,
            "",
            " \n",
            "12 34 !! 😀",
            generate_text(30, 1, "fr").upper(),
            generate_text(30, 1, "zz"),
        ],
    )
    predictions_df = identify_language(docs_df, model).select(
        "doc_id", "lang_pred", col("score") > 0
    )
    assert_same_rows(
        predictions_df,
        [
            *((doc_id, "und", False) for doc_id in range(4)),
            (4, "fr", True),
            (5, "zz", True),
        ],
    )
    assert_same_rows(filter_by_language(docs_df, model), docs_df.filter("doc_id >= 4"))
    assert_same_rows(
        filter_by_language(docs_df, model, languages=["fr"]),
        docs_df.filter("doc_id = 4"),
    )


def test_handles_empty_input_and_single_language_training_data(spark):
    docs_df = make_documents(spark, ["word"])
    assert (
        identify_language(docs_df, fit_language_model(table(spark, [])))
        .first()
        .lang_pred
        == "und"
    )
    assert (
        identify_language(docs_df, fit_language_model(table(spark, [(1, "mot", "fr")])))
        .first()
        .lang_pred
        == "fr"
    )
    assert identify_language(
        make_documents(spark, []), fit_language_model(docs_df)
    ).isEmpty()


def test_held_out_accuracy_on_sample_dataset(spark, typical_dir):
    labelled_df = queries.read_table(spark, typical_dir, "documents").dropna(
        subset=["lang", "text"]
    )
    held_out_df = (
        queries.predicted_languages(spark, typical_dir)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    assert (
        held_out_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        >= 0.98
    )
