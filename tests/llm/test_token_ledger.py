"""Tests that ledger totals match a full recomputation after any sequence of changes, replays and failures."""

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from kerbwatch.llm import token_ledger
from kerbwatch.llm.token_ledger import TokenLedger, build_upserts, build_deletes
from kerbwatch.llm.tokenizing import Vocabulary
from kerbwatch.sources.files import Location
from tests.builders import crash_in
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table

CHANGES_SCHEMA = (
    "doc_id bigint, tokenizer string, source string, lang string, tokens bigint"
)


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


def test_totals_match_recomputation_after_each_random_batch(spark, ledger, monkeypatch):
    monkeypatch.setattr(token_ledger, "RUNS_PER_LEVEL", 2)
    rng, expected_state = random.Random(0), {}
    for batch_id in range(6):
        changes = {
            (rng.randrange(30), rng.choice("vw")): (
                rng.choice(["a", None]),
                "en",
                rng.choice([None, 0, 5, 8]),
            )
            for _ in range(25)
        }
        assert ledger.commit(
            table(
                spark,
                [(*key, *state) for key, state in changes.items()],
                CHANGES_SCHEMA,
            ),
            batch_id,
        )
        expected_state = {
            key: state
            for key, state in (expected_state | changes).items()
            if state[2] is not None
        }
        doc_counts, token_counts = Counter(), Counter()
        for (_, version), (source, lang, count) in expected_state.items():
            doc_counts[source, lang, version] += 1
            token_counts[source, lang, version] += count
        assert ledger.last_batch() == batch_id
        assert_same_rows(
            ledger.totals(),
            [(*group, doc_counts[group], token_counts[group]) for group in doc_counts],
        )


@pytest.mark.parametrize(
    "afterwards", [False, True], ids=["before the commit", "after the commit"]
)
def test_batch_is_applied_exactly_once_after_crash(spark, ledger, afterwards):
    first_batch, second_batch = (
        table(spark, [(1, "v", "a", "en", n), (n, "v", "a", "en", 1)], CHANGES_SCHEMA)
        for n in (5, 9)
    )
    ledger.commit(first_batch, 0)
    with crash_in(Location, "rename", afterwards=afterwards):
        ledger.commit(second_batch, 1)
    assert ledger.totals().first().tokens == (11 if afterwards else 6)
    assert ledger.commit(second_batch, 1) != afterwards
    assert not ledger.commit(first_batch, 0)
    assert_same_rows(ledger.totals(), [("a", "en", "v", 3, 11)])
    assert_same_rows(ledger.totals(0), [("a", "en", "v", 2, 6)])


def test_handles_conflicts_unknown_ids_and_empty_batches(spark, ledger):
    assert ledger.totals().isEmpty() and ledger.commit(
        table(spark, [], CHANGES_SCHEMA), 0
    )
    rows = [
        (1, "v", "a", "en", 5),
        (1, "v", "a", "en", 5),
        (2, "v", "a", "en", 3),
        (2, "v", "b", "en", 4),
    ]
    rows += [(3, "v", "a", "en", 7), (3, "v"), (4, "v"), (None, "v", "a", "en", 9)]
    ledger.commit(table(spark, rows, CHANGES_SCHEMA), 1)
    ledger.commit(table(spark, [], CHANGES_SCHEMA), 2)
    assert_same_rows(ledger.totals(), [("a", "en", "v", 1, 5), ("b", "en", "v", 1, 4)])
    with pytest.raises(ValueError, match="does not follow"):
        ledger.commit(table(spark, rows, CHANGES_SCHEMA), 4)


def test_counts_match_tokenizer_and_deletes_apply_to_all_versions(spark, ledger):
    vocabulary = Vocabulary.load()
    texts = [*EDGE_CASE_TEXTS, generate_text(100_000, 0), "withdrawn"]
    docs = table(spark, list(enumerate(texts)))
    ledger.commit(build_upserts(docs, vocabulary), 0)
    ledger.commit(
        table(spark, [(len(texts) - 1, "older", "a", "en", 3)], CHANGES_SCHEMA), 1
    )
    ledger.commit(build_deletes(docs.filter("text = 'withdrawn'")), 2)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    n_tokens = sum(
        len(tokenizer.encode(text or "", add_special_tokens=False))
        for text in texts[:-1]
    )
    assert_same_rows(
        ledger.totals(), [(None, None, vocabulary.version, len(texts) - 1, n_tokens)]
    )


def test_commits_streaming_micro_batches(spark, ledger, tmp_path):
    for n_tokens in (5, 9):
        table(spark, [(1, "v", "a", "en", n_tokens)], CHANGES_SCHEMA).write.parquet(
            str(tmp_path / "feed"), mode="append"
        )
        writer = (
            spark.readStream.schema(CHANGES_SCHEMA)
            .parquet(str(tmp_path / "feed"))
            .writeStream.foreachBatch(ledger.commit)
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "progress")
        ).awaitTermination()
    assert_same_rows(ledger.totals(), [("a", "en", "v", 1, 9)])
