"""Incremental loader that publishes one project's readings from landed API pages to the topic."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    posexplode,
    posexplode_outer,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from kerbwatch import schemas
from kerbwatch.functions import times
from kerbwatch.functions.columns import with_columns_evaluated_once
from kerbwatch.ingest import messages
from kerbwatch.ingest.enrichment import Dimension
from kerbwatch.operators.joins import lookup_join
from kerbwatch.session import cached, create_local_dataframe
from kerbwatch.sources.cursor import Cursor
from kerbwatch.sources.pages import CORRUPT_PAGE_COLUMN, PageFolder
from kerbwatch.sources.topics import Topic
from kerbwatch.streaming.batches import Schedule, start_batches
from kerbwatch.warehouse.catalog import Warehouse
from kerbwatch.warehouse.loads import Load
from kerbwatch.warehouse.table import Table

DEFAULT_PROJECT = "chicago"
DEFAULT_LOOKBACK = timedelta(minutes=60)

_RUN_KEY_SCHEMA = "cursor_id string, run_no bigint"
_FILES_SCHEMA = (
    f"{_RUN_KEY_SCHEMA}, position bigint, path string, length bigint, modified bigint"
)
_LOG_SCHEMA = (
    f"{_RUN_KEY_SCHEMA}, run_ts bigint, cursor_before bigint, cursor_after bigint, "
    "pages bigint, messages bigint, nodes bigint, skipped bigint"
)


def explode_pages(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode pages into one row per element, with a 1-based ``item_no``.

    ``taken_at`` and ``ts`` are null if the element has no valid timestamp. A corrupt page produces
    one such row. With ``keep_empty``, an empty page produces one row with a null ``item_no``.
    """
    elements = col("data")
    if CORRUPT_PAGE_COLUMN in pages.columns:
        placeholder = array(lit(None).cast(schemas.API_RECORD))
        elements = when(col(CORRUPT_PAGE_COLUMN).isNull(), elements).otherwise(
            placeholder
        )
    page_cols = [name for name in pages.columns if name != "data"]
    explode = posexplode_outer if keep_empty else posexplode
    records = pages.select(
        *page_cols, explode(elements).alias("place", "record")
    ).select(*page_cols, (col("place") + 1).alias("item_no"), "record.*")
    parsed_df = with_columns_evaluated_once(
        records, taken_at=times.parse_iso_time("timestamp")
    )
    return parsed_df.withColumn("ts", unix_seconds("taken_at"))


def filter_by_project(
    records: DataFrame, installations: DataFrame, project: str
) -> DataFrame:
    """Return the records whose ``node_vsn`` matches one of the project's nodes."""
    return lookup_join(
        records, _get_node_names(installations, project), ["node_vsn"], "left_semi"
    )


def filter_after_cursor(records: DataFrame, position: datetime) -> DataFrame:
    """Return the records taken strictly after ``position``, at microsecond precision."""
    return records.filter(unix_micros("taken_at") > times.epoch_micros(position))


def to_readings(records: DataFrame) -> DataFrame:
    """Map API records to the message field names, keeping the value as the original string."""
    return records.select(
        "ts",
        col("node_vsn").alias("node_id"),
        "sensor_path",
        col("value").alias("value_hrf"),
    )


def lookback_start(
    now: datetime | None = None, lookback: timedelta = DEFAULT_LOOKBACK
) -> datetime:
    """Return the start time for a loader with no saved cursor, truncated to whole seconds."""
    return ((now or datetime.now(UTC)) - lookback).replace(microsecond=0)


def rejected_records_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table for corrupt pages and API records without a valid timestamp."""
    return warehouse.table(
        "rejected_records",
        "page_id bigint, item_no int, timestamp string, node_vsn string, sensor_path string, value string, "
        f"{CORRUPT_PAGE_COLUMN} string",
    )


@dataclass(frozen=True)
class Loader:
    """Publishes readings from the nodes that ``installations`` lists for ``project``."""

    pages: PageFolder
    installations: Dimension
    topic: Topic
    warehouse: Warehouse
    project: str = DEFAULT_PROJECT

    def __post_init__(self) -> None:
        self.topic.create()

    def load_since(
        self,
        cursor: Cursor,
        now: datetime | None = None,
        lookback: timedelta = DEFAULT_LOOKBACK,
    ) -> datetime:
        """Publish readings newer than the cursor, commit the cursor, and return this run's start position.

        Only unprocessed files are read. The cursor is committed after the messages are written, and
        also when there are none, so the first run sets the start of the history. A reading that
        arrives after the cursor has passed its timestamp is never published. ``run_log`` counts
        these late readings; ``follow`` does not skip them.
        """
        if receipt := self.topic.receipt(cursor.next_load()):
            # Recover from a run that stopped after publishing but before committing the cursor.
            cursor.advance(times.parse_instant(receipt))
        now = now or datetime.now(UTC)
        start = cursor.position() or lookback_start(now, lookback)
        load = cursor.next_load()
        spark = self.pages.spark
        manifest = self.warehouse.table("loaded_page_files", _FILES_SCHEMA)

        # If the cursor was rewound, files loaded beyond its position are reprocessed.
        processed_files = _read_committed_runs(manifest, load).filter(
            col("position") <= times.epoch_micros(start)
        )
        landed_files = self.pages.files()
        new_files = landed_files.join(
            processed_files, landed_files.columns, "left_anti"
        ).collect()
        records = explode_pages(
            self.pages.read([file.path for file in new_files]), keep_empty=True
        ).drop("fetched_at")
        node_names = (
            _get_node_names(self.installations(), self.project)
            .distinct()
            .withColumn("ours", lit(True))
        )
        is_new = unix_micros("taken_at") > times.epoch_micros(start)
        should_publish = col("ours") & is_new

        with cached(lookup_join(records, node_names, ["node_vsn"])) as records:
            is_invalid = col("item_no").isNotNull() & col("taken_at").isNull()
            latest_micros, rejected_count, *counts = records.agg(
                F.max(when(should_publish, unix_micros("taken_at"))),
                count_if(is_invalid),
                count_if(coalesce("item_no", lit(1)) == 1),
                count_if(should_publish),
                count_distinct(when(should_publish, col("node_vsn"))),
                count_if(col("ours") & ~is_new),
            ).first()
            position = (
                start
                if latest_micros is None
                else times.instant_from_micros(latest_micros)
            )

            # These rows take effect only once the cursor is committed. Until then, a retry overwrites them.
            run_key = (load.source_id, load.number)
            if rejected_count:
                rejected_records_table(self.warehouse).append_batch(
                    records.filter(is_invalid), load
                )
            if new_files:
                manifest_rows = [
                    (*run_key, times.epoch_micros(position), *file)
                    for file in new_files
                ]
                manifest.append_batch(
                    create_local_dataframe(
                        spark, _FILES_SCHEMA, manifest_rows
                    ).coalesce(1),
                    load,
                )
            log_row = (
                *run_key,
                *map(times.epoch_seconds, (now, start, position)),
                *counts,
            )
            self.warehouse.table("loader_runs", _LOG_SCHEMA).append_batch(
                create_local_dataframe(spark, _LOG_SCHEMA, [log_row]), load
            )
            if latest_micros is not None:
                payloads = messages.encode(to_readings(records.filter(should_publish)))
                self.topic.publish(
                    payloads, load, receipt=times.format_instant(position)
                )
        cursor.advance(position)
        return start

    def run_log(self, cursor: Cursor) -> DataFrame:
        """Return one row per committed ``load_since`` run, with counts of new pages and published and late readings."""
        return _read_committed_runs(
            self.warehouse.table("loader_runs", _LOG_SCHEMA), cursor.next_load()
        )

    def follow(self, schedule: Schedule) -> StreamingQuery:
        """Start a stream that tracks processed files to publish each reading once, regardless of its age."""
        quarantine = rejected_records_table(self.warehouse)

        def publish_batch(records: DataFrame, load: Load) -> None:
            quarantine.append_batch(records.filter(col("ts").isNull()), load)
            project_df = filter_by_project(
                records.filter(col("ts").isNotNull()),
                self.installations(),
                self.project,
            )
            self.topic.publish(messages.encode(to_readings(project_df)), load)

        return start_batches(
            explode_pages(self.pages.stream()).drop("fetched_at", "taken_at"),
            publish_batch,
            schedule,
        )


def _get_node_names(installations: DataFrame, project: str) -> DataFrame:
    return installations.filter(col("project_id") == project).select(
        col("vsn").alias("node_vsn")
    )


def _read_committed_runs(table: Table, next_load: Load) -> DataFrame:
    is_committed = (col("cursor_id") == next_load.source_id) & (
        col("run_no") < next_load.number
    )
    return table.read().filter(is_committed).drop("cursor_id", "run_no")
