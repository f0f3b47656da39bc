"""Token totals by source, language and tokenizer version, updated incrementally from batches of changes.

Each change becomes signed delta entries: +1 document and its tokens for an insert, the negated
current values for a delete, and both for an update. A batch's deltas are added to the previous
totals, so texts are never retokenized and totals are never recomputed from the corpus.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
    when,
)

from kerbwatch.llm.expressions import text_or_empty
from kerbwatch.llm.tokenizing import Vocabulary
from kerbwatch.session import loop_storage, create_local_dataframe
from kerbwatch.sources.files import Location, count_numbered_files

GROUP = ("source", "lang", "tokenizer")
RUNS_PER_LEVEL = 8

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents bigint, tokens bigint"
)
_ENTRIES_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"


def build_upserts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build upsert records with token counts for ``docs`` (doc_id, source, lang, text). Null text has 0 tokens."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, offsets in vocabulary.encode(batches, "text"):
            yield batch.drop_columns(["text"]).append_column(
                "tokens", pa.array(np.diff(offsets))
            )

    normalized = docs.select(
        col("doc_id").cast("bigint"),
        col("source").cast("string"),
        col("lang").cast("string"),
        make_valid_utf8(text_or_empty("text")).alias("text"),
    )
    counts = normalized.mapInArrow(
        count_tokens, "doc_id bigint, source string, lang string, tokens bigint"
    )
    return counts.withColumn("tokenizer", lit(vocabulary.version))


def build_deletes(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Build a delete record for each ``doc_id``, for one tokenizer version or, by default, all versions."""
    null_columns = {name: lit(None).cast("string") for name in ("source", "lang")}
    columns = {
        **null_columns,
        "tokens": lit(None).cast("bigint"),
        "tokenizer": lit(tokenizer).cast("string"),
    }
    return docs.select(col("doc_id").cast("bigint")).withColumns(columns)


class TokenLedger:
    """A ledger stored in ``folder``, which must be shared by all executors. Concurrent writers are not supported.

    Each batch writes its entries and the new totals to unique paths, followed by a small commit file
    that lists them. Commits are atomic and idempotent: nothing is visible until that file exists, and
    once it does, the batch is never reapplied. The totals as of every batch remain readable.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Location(spark, folder)

    def commit(self, changes: DataFrame, batch: int) -> bool:
        """Apply ``changes`` as the given batch, or return False if it is already committed.

        Batches are numbered consecutively from 0. Compatible with ``foreachBatch``.

        A change (doc_id, tokenizer, source, lang, tokens) upserts a document's count and group for
        that tokenizer version. Null ``tokens`` deletes it for that version, or for all versions if
        ``tokenizer`` is also null. If a batch has several changes for the same key, a delete takes
        precedence, then the largest count. Deleting a missing document is a no-op. Null sources and
        languages are valid group keys. Rows with a null id are dropped, other columns are ignored,
        and empty batches are committed normally.
        """
        if self._commit_file(batch).exists():
            return False
        if batch < 0 or batch and not self._commit_file(batch - 1).exists():
            raise ValueError(
                f"batch {batch} does not follow the last committed one, {self.last_batch()}"
            )
        runs = self._manifest(batch - 1)["runs"]
        with loop_storage(self.spark) as materialize:
            columns = [col(name).cast("bigint") for name in ("doc_id", "tokens")]
            changes = changes.select(
                *columns, *(col(name).cast("string") for name in GROUP)
            )
            changes = materialize(changes.filter(col("doc_id").isNotNull()))
            run_name = self._write(
                _compute_delta_entries(
                    changes, self._held(changes, runs)
                ).sortWithinPartitions("doc_id")
            )
        deltas = self._read(_ENTRIES_SCHEMA, [run_name]).drop("doc_id")
        totals_name = self._write(
            _aggregate_deltas(self.totals(batch - 1).unionByName(deltas), *GROUP)
        )
        with self._folder.temporary_child() as temp_file:
            temp_file.create(
                json.dumps(
                    {
                        "totals": totals_name,
                        "runs": self._merged([*runs, [run_name, 0]]),
                    }
                )
            )
            (self._folder / "commits").make_folder()
            temp_file.rename(self._commit_file(batch))
        return True

    def totals(self, batch: int | None = None) -> DataFrame:
        """Return ``documents`` and ``tokens`` for each non-empty group as of ``batch`` (default: the latest)."""
        totals_name = self._manifest(self.last_batch() if batch is None else batch)[
            "totals"
        ]
        return self._read(_TOTALS_SCHEMA, [totals_name] if totals_name else [])

    def last_batch(self) -> int:
        """Return the last committed batch number, or -1 if there is none."""
        return count_numbered_files(self._commit_file) - 1

    def _held(self, changes: DataFrame, runs: list[list]) -> DataFrame:
        """Return the current counts of the changed documents. Runs are sorted, so the scan skips other id ranges."""
        entries = self._read(_ENTRIES_SCHEMA, [name for name, _ in runs])
        if runs:
            min_id, max_id = changes.agg(F.min("doc_id"), F.max("doc_id")).first()
            entries = entries.filter(col("doc_id").between(min_id, max_id))
        return _aggregate_deltas(
            entries.join(changes.select("doc_id").distinct(), "doc_id", "left_semi"),
            "doc_id",
            *GROUP,
        )

    def _merged(self, runs: list[list]) -> list[list]:
        """Compact the latest runs whenever a level is full, keeping the run count logarithmic in the batch count."""
        while (
            len(latest_runs := runs[-RUNS_PER_LEVEL:]) == RUNS_PER_LEVEL
            and latest_runs[0][1] == latest_runs[-1][1]
        ):
            compacted = _aggregate_deltas(
                self._read(_ENTRIES_SCHEMA, [name for name, _ in latest_runs]),
                "doc_id",
                *GROUP,
            )
            runs = [
                *runs[:-RUNS_PER_LEVEL],
                [self._write(compacted.orderBy("doc_id")), latest_runs[0][1] + 1],
            ]
        return runs

    def _commit_file(self, batch: int) -> Location:
        return self._folder / "commits" / f"{batch:012d}.json"

    def _manifest(self, batch: int) -> dict:
        return (
            json.loads(self._commit_file(batch).first_line())
            if batch >= 0
            else {"totals": None, "runs": []}
        )

    def _write(self, df: DataFrame) -> str:
        name = uuid.uuid4().hex
        df.write.parquet(f"{self._folder.path}/data/{name}")
        return name

    def _read(self, schema: str, names: list[str]) -> DataFrame:
        paths = [f"{self._folder.path}/data/{name}" for name in names]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, schema)
        )


def _compute_delta_entries(changes: DataFrame, current_counts: DataFrame) -> DataFrame:
    """Return the signed delta entries that apply ``changes`` to ``current_counts``."""
    key = ["doc_id", "tokenizer"]
    is_delete = col("tokens").isNull()
    state = struct("tokens", "source", "lang")
    combined = changes.select(
        *key, state.alias("new"), is_delete.alias("removed")
    ).unionByName(
        current_counts.select(*key, state.alias("old")), allowMissingColumns=True
    )
    counts = combined.groupBy(key).agg(
        *(F.max(name).alias(name) for name in ("old", "new", "removed"))
    )
    global_deletes = changes.filter(is_delete & col("tokenizer").isNull()).select(
        "doc_id", lit(True).alias("gone")
    )
    counts = counts.join(global_deletes.distinct(), "doc_id", "left")

    is_retained = ~coalesce("gone", "removed", lit(False))
    counts = counts.withColumn("new", when(is_retained, coalesce("new", "old"))).filter(
        "NOT old <=> new"
    )
    signs = {"old": -1, "new": 1}
    signed_states = [
        struct(col(name).alias("state"), lit(sign).alias("sign"))
        for name, sign in signs.items()
    ]
    return (
        counts.select(*key, inline(array(*signed_states)))
        .filter(col("state").isNotNull())
        .select(
            "doc_id",
            "state.source",
            "state.lang",
            "tokenizer",
            col("sign").cast("bigint").alias("documents"),
            (col("sign") * col("state.tokens")).alias("tokens"),
        )
    )


def _aggregate_deltas(entries: DataFrame, *key: str) -> DataFrame:
    sums = entries.groupBy(*key).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    return sums.filter("documents != 0 OR tokens != 0")
