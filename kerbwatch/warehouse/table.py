"""Managed Parquet tables with idempotent writes that are safe to interrupt and retry.

Each write goes to its own partitions, identified by its ``Load``, so a retry overwrites only its
own output. The partitions are stored in the table ``NAME_loads``, and ``NAME`` is a view over the
active ones. Updates are copy-on-write: replacement rows are staged, the view is switched to them,
and the old partitions are dropped during a later update. All of this is plain Spark SQL, so the
catalog manages the files.

Any number of jobs may append to a table concurrently, but only one at a time may update its rows.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, pmod, raise_error
from pyspark.sql.types import StructType

from kerbwatch.functions.times import period_number
from kerbwatch.operators.joins import null_safe_anti_join
from kerbwatch.operators.partitioning import estimate_partition_count
from kerbwatch.sources.files import Location
from kerbwatch.warehouse.loads import Load, split_load_id

SMALL_LOADS_PER_SLICE = 8
SMALL_LOAD_BYTES = 256 << 20
REQUIRED_PROPERTY = "kerbwatch.required"

# A slice below the advisory partition size is still written by this many tasks; larger ones get more.
_WRITERS_PER_SLICE = 8
# Concurrent slice writers per task. Only beyond this limit does Spark sort the task's remaining rows by slice.
_MAX_OPEN_SLICES = 32
_MAX_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_STATE_PROPERTY = "kerbwatch.state"
_SLICING_PROPERTY = "kerbwatch.slice_size"


@dataclass(frozen=True)
class Slicing:
    """Time partitioning on ``ts`` into slices of ``size`` seconds, numbered in the partition column ``column``."""

    ts: str
    size: int
    column: str = "period"


@dataclass(frozen=True)
class MergeSpec:
    """Merges rows with the same ``key``, using one SQL aggregate per non-key column.

    The aggregates must be commutative and associative, like sum and max. A job can then update the
    table incrementally by appending partial aggregates, without reading or rewriting existing rows.
    """

    key: Sequence[str]
    aggregates: Mapping[str, str]

    def __call__(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(
            *(expr(sql).alias(name) for name, sql in self.aggregates.items())
        )


class Partition(NamedTuple):
    """The partition written by one load to one time slice. Tables without slicing have only slice 0."""

    slice: int
    load_id: str


@dataclass
class _TableState:
    """Commit metadata, stored as JSON in a table property."""

    staged: str = ""
    retired: list[Partition] = field(default_factory=list)
    # [timestamp, partition count] for each commit that still has partitions in ``retired``, oldest first.
    changes: list[list[int]] = field(default_factory=list)
    held: list[Partition] = field(default_factory=list)
    absorbed: dict[str, int] = field(default_factory=dict)

    def absorb(self, load_ids: Iterable[str]) -> None:
        for source_id, load_number in map(split_load_id, load_ids):
            self.absorbed[source_id] = max(
                load_number, self.absorbed.get(source_id, -1)
            )

    def has_absorbed(self, load: Load) -> bool:
        return load.number <= self.absorbed.get(load.source_id, -1)


class Table:
    """A table in the session's catalog, created if it does not exist.

    An existing table keeps the slice size it was created with. ``required`` columns must not be
    null; Parquet doesn't enforce that, so every write validates them. Replaced partitions are
    retained for ``keep_seconds``, and at least until the next update, so in-flight reads can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: str,
        slicing: Slicing | None = None,
        required: Sequence[str] = (),
        fold: MergeSpec | None = None,
        keep_seconds: float = 0,
    ):
        self.spark = spark
        self.name = name
        self.storage = f"{name}_loads"
        self.columns = StructType.fromDDL(schema).names
        self.required = tuple(required)
        self.slicing = slicing
        self.fold = fold
        self.keep_seconds = keep_seconds
        self.slice_size = slicing.size if slicing else 0
        self._schema = schema
        self._partition_columns = (
            f"{slicing.column} bigint, " if slicing else ""
        ) + "load_id string"
        self._sizes: dict[Partition, int] = {}
        if spark.catalog.tableExists(name):
            if not spark.catalog.tableExists(self.storage):
                raise ValueError(f"{name} exists but was not created by this library")
        else:
            self._create()
        self.slice_size = int(self.setting(_SLICING_PROPERTY))

    @property
    def slice_of_row(self) -> Column:
        """Column expression for a row's time slice number."""
        return (
            period_number(self.slicing.ts, self.slice_size) if self.slicing else lit(0)
        )

    def setting(self, key: str) -> str:
        """Read a table property from the catalog."""
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.storage}").collect()
        )
        if key not in properties:
            raise ValueError(
                f"{self.storage} exists but was not created by this library"
            )
        return properties[key]

    def partitions(self, slices: Iterable[int] | None = None) -> list[Partition]:
        """List the partitions visible to readers, optionally filtered to the given slices."""
        state = self._state()
        stored_partitions = self._stored_partitions()
        while (latest_state := self._state()) != state:
            state, stored_partitions = latest_state, self._stored_partitions()
        retired = set(state.retired)
        requested_slices = None if slices is None else set(slices)
        return [
            partition
            for partition in stored_partitions
            if partition.load_id != state.staged
            and partition not in retired
            and (requested_slices is None or partition.slice in requested_slices)
        ]

    def partitions_of(self, load: Load) -> list[Partition]:
        """List the active partitions written by ``load``."""
        return [
            partition for partition in self.partitions() if partition.load_id == load.id
        ]

    def read(self, partitions: Sequence[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given partitions.

        Later writes are not visible in the result. If its partitions are replaced and dropped,
        evaluating it fails on the missing files.
        """
        df = self.scan(partitions)
        return (self.fold(df) if self.fold else df).select(self.columns)

    def scan(self, partitions: Sequence[Partition] | None = None) -> DataFrame:
        """Like ``read``, but include the partition columns and do not merge rows by key."""
        paths = list(
            map(
                self._folder_of, self.partitions() if partitions is None else partitions
            )
        )
        if not paths:
            return self.spark.table(self.storage).limit(0)
        reader = self.spark.read.schema(f"{self._schema}, {self._partition_columns}")
        return reader.option("basePath", self._location).parquet(*paths)

    def new_load(self, source: str) -> Load:
        """Return a load for ``source`` with the next unused load number."""
        state = self._state()
        state.absorb(partition.load_id for partition in self._stored_partitions())
        return Load(source, state.absorbed.get(Load(source).source_id, -1) + 1)

    def append(self, df: DataFrame, load: Load) -> None:
        """Append ``df`` idempotently: replaying the same load adds no rows, even after a rewrite."""
        state = self._state()
        if not state.has_absorbed(load):
            if any(partition.load_id == load.id for partition in state.retired):
                self.drop_hidden(at_once=True)
            self._write(df, load)

    def append_batch(self, df: DataFrame, load: Load) -> None:
        """Append a micro-batch, then compact earlier loads so small files don't accumulate."""
        self.append(df, load)
        self.consolidate(spare=load)

    def append_bulk(self, df: DataFrame, load: Load) -> None:
        """Append a large DataFrame, which must be deterministic (e.g. stored or cached data).

        Task memory is independent of both the number of rows read and the number of slices they span.
        """
        self.append(self._without_large_sorts(df) if self.slicing else df, load)

    def append_unseen(self, df: DataFrame) -> None:
        """Append only the rows not already in the table, for jobs that reprocess the same input on every run."""
        self.append(
            null_safe_anti_join(df, self.read(), self.columns),
            self.new_load("unseen rows"),
        )

    def swap(
        self,
        old_partitions: Sequence[Partition],
        df: DataFrame,
        load: Load,
        sort_by: Sequence[str] = (),
    ) -> None:
        """Atomically replace ``old_partitions`` with ``df``, at most once per load.

        The new rows are rebalanced into a few files per slice. With ``sort_by``, intended for
        long-lived data, the files are sorted and sized to Spark's advisory partition size.
        """
        salt_columns = (
            [] if sort_by else [pmod(F.hash(*self.columns), _WRITERS_PER_SLICE)]
        )
        file_group = F.hash(self.slice_of_row, *salt_columns)
        rebalanced_df = df.withColumn("_file_group", file_group).hint(
            "rebalance", col("_file_group")
        )
        self._switch(old_partitions, rebalanced_df, load, sort_by)

    def rewrite(
        self,
        old_partitions: Sequence[Partition],
        df: DataFrame,
        load: Load,
        sort_by: Sequence[str] = (),
    ) -> None:
        """Like ``swap``, but skip the shuffle for well-partitioned input. Each task writes its own partition."""
        self._switch(old_partitions, df, load, sort_by)

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the whole table with ``df``. Earlier loads can then be appended again."""
        load = self.new_load("replacement")
        self._switch(self.partitions(), df, load)
        state = self._state()
        state.absorbed = {load.source_id: load.number}
        self._save(state)

    def consolidate(
        self, max_loads: int = SMALL_LOADS_PER_SLICE, spare: Load | None = None
    ) -> None:
        """Compact the small loads in each slice that has more than ``max_loads`` of them, excluding ``spare``.

        A load is compacted only with others whose combined size is at least its own, so each row is
        rewritten a logarithmic number of times. Loads of ``SMALL_LOAD_BYTES`` or more are skipped
        unless the table merges rows by key. This is a no-op while another job is updating the table.
        """
        to_compact = []
        for _, slice_partitions in groupby(
            self.partitions(), lambda partition: partition.slice
        ):
            candidates = [
                partition
                for partition in slice_partitions
                if not spare or partition.load_id != spare.id
            ]
            if (
                len(candidates) > max_loads
                and len(small_partitions := self._worth_merging(candidates)) > max_loads
            ):
                to_compact += small_partitions
        if to_compact:
            load = self.new_load(
                f"consolidation by {spare.source if spare else 'hand'}"
            )
            state = self._state()
            if not state.held and (
                not state.staged or state.staged.startswith(load.source_id)
            ):
                self.swap(
                    to_compact,
                    self.read(to_compact),
                    load,
                    [self.slicing.ts] if self.slicing else (),
                )

    def hold(self, partitions: Sequence[Partition]) -> list[Partition]:
        """Mark partitions for deletion by ``discard`` and return them. They stay readable but cannot be swapped.

        If an interrupted job left partitions on hold, those are returned instead.
        """
        state = self.drop_hidden()
        if partitions and not state.held:
            state.held = list(partitions)
            self._save(state)
        return state.held

    def discard(self) -> None:
        """Drop the partitions marked by ``hold``."""
        state = self.drop_hidden()
        held_partitions, state.held = state.held, []
        self._retire(state, held_partitions)
        self.drop_hidden(at_once=True)

    def drop_hidden(self, at_once: bool = False) -> _TableState:
        """Drop partitions staged by a failed swap and replaced ones past retention. ``at_once`` ignores retention."""
        state = self._state()
        expired_counts = [
            count
            for ts, count in state.changes
            if at_once or ts + self.keep_seconds <= time.time()
        ]
        if state.staged or state.retired:
            # A job may have stopped between saving the state and updating the view.
            self._show(state)
        if state.staged or expired_counts:
            to_drop = [
                partition
                for partition in self._stored_partitions()
                if partition.load_id == state.staged
            ]
            to_drop += state.retired[: sum(expired_counts)]
            if specs := ", ".join(
                f"PARTITION ({self._spec(partition)})" for partition in to_drop
            ):
                self.spark.sql(f"ALTER TABLE {self.storage} DROP IF EXISTS {specs}")
            state.staged, state.retired, state.changes = (
                "",
                state.retired[sum(expired_counts) :],
                state.changes[len(expired_counts) :],
            )
            self._save(state)
        return state

    def drop(self) -> None:
        """Drop the view and its storage table, including all data."""
        self.spark.sql(f"DROP VIEW {self.name}")
        self.spark.sql(f"DROP TABLE {self.storage}")

    def _create(self) -> None:
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.storage} ({self._schema}) USING parquet
            OPTIONS (partitionOverwriteMode 'dynamic')
            PARTITIONED BY ({self._partition_columns})
            TBLPROPERTIES (
                '{REQUIRED_PROPERTY}' = '{",".join(self.required)}',
                '{_SLICING_PROPERTY}' = '{self.slice_size}',
                '{_STATE_PROPERTY}' = '{json.dumps(asdict(_TableState()))}'
            )
            """)
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.name} AS {self._view(self._state())}"
        )

    def _view(self, state: _TableState) -> str:
        partition_key = (
            f"concat_ws('/', {self.slicing.column if self.slicing else 0}, load_id)"
        )
        retired_keys = (
            ", ".join(f"'{slice_id}/{load_id}'" for slice_id, load_id in state.retired)
            or "''"
        )
        source_sql = f"{self.storage} WHERE load_id != '{state.staged}' AND {partition_key} NOT IN ({retired_keys})"
        if not self.fold:
            return f"SELECT * FROM {source_sql}"
        select_list = ", ".join(
            f"{self.fold.aggregates.get(name, name)} AS {name}" for name in self.columns
        )
        return f"SELECT {select_list} FROM {source_sql} GROUP BY {', '.join(self.fold.key)}"

    def _worth_merging(self, partitions: Sequence[Partition]) -> list[Partition]:
        for partition in set(partitions) - self._sizes.keys():
            self._sizes[partition] = Location(
                self.spark, self._folder_of(partition)
            ).size()
        candidates = sorted(
            (p for p in partitions if self.fold or self._sizes[p] < SMALL_LOAD_BYTES),
            key=self._sizes.get,
        )
        running_totals = enumerate(
            zip(candidates, accumulate(map(self._sizes.get, candidates))), start=1
        )
        return candidates[
            : max(
                (
                    count
                    for count, (p, total) in running_totals
                    if 2 * self._sizes[p] <= total
                ),
                default=0,
            )
        ]

    def _without_large_sorts(self, df: DataFrame) -> DataFrame:
        """Avoid large writer sorts: leave the largest slices unshuffled and range-partition the rest by time."""
        max_writers = max(
            int(
                df.sparkSession.conf.get(
                    _MAX_CONCURRENT_WRITERS_CONF, str(_MAX_OPEN_SLICES)
                )
            ),
            1,
        )
        counts_df = df.groupBy(self.slice_of_row.alias("slice")).count().dropna()
        largest_slices = [
            slice_id
            for slice_id, _ in counts_df.orderBy(desc("count"), "slice").take(
                max_writers
            )
        ]
        if len(largest_slices) < max_writers:
            return df
        # Spark falls back to sorting as soon as a task reaches the writer limit, so stay one slice below it.
        in_large_slice = coalesce(
            self.slice_of_row.isin(largest_slices[:-1]), lit(False)
        )
        remaining_df = df.filter(~in_large_slice)
        # If both sides of the union had a single partition, Spark would run them in the same task.
        repartitioned_df = remaining_df.repartitionByRange(
            max(estimate_partition_count(remaining_df), 2),
            self.slicing.ts,
            F.hash(*self.columns),
        )
        return df.filter(in_large_slice).unionByName(repartitioned_df)

    def _switch(
        self,
        old_partitions: Sequence[Partition],
        df: DataFrame,
        load: Load,
        sort_by: Sequence[str] = (),
    ) -> None:
        state = self.drop_hidden()
        if state.has_absorbed(load):
            return
        stored_partitions = self._stored_partitions()
        if set(old_partitions) & set(state.held):
            raise RuntimeError(
                f"{self.name} has an unfinished expiry; run it again first"
            )
        if any(partition.load_id == load.id for partition in stored_partitions):
            raise ValueError(
                f"{load} was already appended to {self.name}; a swap needs a load of its own"
            )
        state.staged = load.id
        self._save(state)
        self._write(df, load, sort_by)
        if self._state() != state or not set(old_partitions) <= set(
            stored_partitions
        ) - set(state.retired):
            raise RuntimeError(
                f"another job changed {self.name} meanwhile; run this one again"
            )
        state.staged = ""
        state.absorb([load.id])
        self._retire(state, old_partitions)

    def _write(self, df: DataFrame, load: Load, sort_by: Sequence[str] = ()) -> None:
        null_checks = {
            name: coalesce(name, raise_error(f"{self.name}.{name} must not be null"))
            for name in self.required
        }
        slice_columns = {self.slicing.column: self.slice_of_row} if self.slicing else {}
        df = df.select(self.columns).withColumns(
            {**null_checks, **slice_columns, "load_id": lit(load.id)}
        )
        if sort_by:
            df = df.sortWithinPartitions(*slice_columns, "load_id", *sort_by)
        # Leave the config set: Spark reads it twice per write, so resetting it would break another thread's write.
        if df.sparkSession.conf.get(_MAX_CONCURRENT_WRITERS_CONF, None) is None:
            df.sparkSession.conf.set(
                _MAX_CONCURRENT_WRITERS_CONF, str(_MAX_OPEN_SLICES)
            )
        df.write.insertInto(self.storage, overwrite=True)
        # Streaming micro-batches run in a separate session, and the write refreshes the table only in that session.
        self.spark.catalog.refreshTable(self.storage)

    def _retire(self, state: _TableState, partitions: Sequence[Partition]) -> None:
        if partitions:
            state.retired += partitions
            state.changes.append([int(time.time()), len(partitions)])
        state.absorb(partition.load_id for partition in partitions)
        self._save(state)
        for partition in partitions:
            self._sizes.pop(partition, None)

    @cached_property
    def _location(self) -> str:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.storage}").collect()
        return [row.data_type for row in details if row.col_name == "Location"][-1]

    def _values_of(self, partition: Partition) -> dict[str, object]:
        return ({self.slicing.column: partition.slice} if self.slicing else {}) | {
            "load_id": partition.load_id
        }

    def _folder_of(self, partition: Partition) -> str:
        return "/".join(
            [
                self._location,
                *(
                    f"{name}={value}"
                    for name, value in self._values_of(partition).items()
                ),
            ]
        )

    def _spec(self, partition: Partition) -> str:
        return ", ".join(
            f"{name} = '{value}'" for name, value in self._values_of(partition).items()
        )

    def _stored_partitions(self) -> list[Partition]:
        partitions = []
        for (path,) in self.spark.sql(f"SHOW PARTITIONS {self.storage}").collect():
            values = dict(part.split("=") for part in path.split("/"))
            partitions.append(
                Partition(
                    int(values[self.slicing.column]) if self.slicing else 0,
                    values["load_id"],
                )
            )
        return sorted(partitions)

    def _state(self) -> _TableState:
        state = _TableState(**json.loads(self.setting(_STATE_PROPERTY)))
        state.retired, state.held = (
            [Partition(*pair) for pair in pairs]
            for pairs in (state.retired, state.held)
        )
        return state

    def _save(self, state: _TableState) -> None:
        state_json = json.dumps(asdict(state))
        self.spark.sql(
            f"ALTER TABLE {self.storage} SET TBLPROPERTIES ('{_STATE_PROPERTY}' = '{state_json}')"
        )
        self._show(state)

    def _show(self, state: _TableState) -> None:
        self.spark.sql(f"ALTER VIEW {self.name} AS {self._view(state)}")
