"""Test that the loader publishes each reading exactly once, regardless of when it is interrupted."""

import json
import os
from datetime import UTC, datetime, timedelta

import pytest

from kerbwatch.functions.times import parse_instant
from kerbwatch.ingest import messages
from kerbwatch.ingest.enrichment import Enrichment
from kerbwatch.ingest.loader import Loader, rejected_records_table
from kerbwatch.sources.cursor import Cursor
from kerbwatch.sources.pages import PageFolder
from kerbwatch.sources.topics import (
    FolderTopic,
    KafkaTopic,
    kafka_records_to_messages,
    open_topic,
)
from kerbwatch.streaming.batches import Schedule
from tests import builders
from tests.builders import GAS, crash_in, make_df
from tests.comparison import assert_same_rows

NOON = "2024-08-07T12:00:00"


@pytest.fixture
def land(tmp_path):
    """Return a function that writes a page of (timestamp, value[, node]) records to the landing directory."""
    landing_dir = tmp_path / "pages"
    landing_dir.mkdir()

    def make_record(timestamp, value, node="004"):
        return {
            "timestamp": timestamp,
            "node_vsn": node,
            "sensor_path": GAS,
            "value": value,
            "uom": "ppm",
        }

    def write_page(page_id, *records):
        (landing_dir / f"{page_id}.json").write_text(
            json.dumps({"page_id": page_id, "data": [make_record(*r) for r in records]})
        )

    return write_page


@pytest.fixture
def loader(spark, warehouse, tmp_path, land):
    nodes_df = make_df(
        spark,
        "vsn string, project_id string",
        [("004", "chicago"), ("004", "chicago"), ("XYZ", "other")],
    )
    pages = PageFolder(spark, str(tmp_path / "pages"))
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    return Loader(pages, lambda: nodes_df, topic, warehouse)


@pytest.fixture
def cursor(spark, tmp_path):
    cursor = Cursor(spark, str(tmp_path / "cursor"))
    cursor.advance(parse_instant(NOON))
    return cursor


def get_published_values(loader) -> list[str]:
    return sorted(
        row.value_hrf for row in messages.decode(loader.topic.read()).collect()
    )


def test_incremental_runs_append_and_empty_run_preserves_cursor(
    loader, cursor, land, tmp_path
):
    skipped = (NOON, "tied"), ("2024-08-07T13:00:00", "theirs", "XYZ"), ("soon", "?")
    land(1, (f"{NOON}.25", "a"), (f"{NOON}.25", "a"), *skipped)
    (tmp_path / "pages" / "cut.json").write_text('{"page_id": 9, "data": [{"timest')
    loader.load_since(cursor)
    loader.load_since(cursor)
    assert get_published_values(loader) == ["a", "a"]
    assert max((tmp_path / "cursor").glob("*.txt")).read_text() == f"{NOON}.250000\n"

    land(2, ("2024-08-07T07:00:01-05:00", 1.5))
    loader.load_since(cursor)
    assert get_published_values(loader) == ["1.5", "a", "a"]
    assert (
        loader.topic.read().select("topic_partition", "topic_offset").distinct().count()
        == 3
    )
    rejected = rejected_records_table(loader.warehouse).read().collect()
    assert sorted(row.timestamp or row.broken_page[:13] for row in rejected) == [
        "soon",
        '{"page_id": 9',
    ]


@pytest.mark.parametrize("after_publishing", [False, True])
def test_failed_run_preserves_cursor_and_retry_is_idempotent(
    loader, cursor, land, after_publishing
):
    land(1, ("2024-08-07T12:00:01", "a"))
    with crash_in(FolderTopic, "publish", afterwards=after_publishing):
        loader.load_since(cursor)
    assert cursor.position() == parse_instant(NOON)

    land(2, ("2024-08-07T12:00:02", "b"))
    loader.load_since(cursor)
    assert get_published_values(loader) == ["a", "b"]
    assert_same_rows(
        loader.run_log(cursor).groupBy().sum("pages", "messages", "skipped"),
        [(2, 2, 0)],
    )


def test_empty_first_run_saves_start_position(spark, loader, land, tmp_path):
    cursor = Cursor(spark, str(tmp_path / "fresh"))
    loader.load_since(cursor, parse_instant(NOON))
    land(1, ("2024-08-07T12:30:00", "between the runs"))
    loader.load_since(cursor, parse_instant("2024-08-07T14:00:00"))
    assert get_published_values(loader) == ["between the runs"]


def test_processed_file_is_reread_only_after_modification_or_cursor_rewind(
    loader, cursor, land, tmp_path
):
    land("a [1] {*}", ("2024-08-07T12:00:01", "odd name"))
    land(1, ("2024-08-07T12:00:01", "a"))
    loader.load_since(cursor)
    original_stat = (tmp_path / "pages" / "1.json").stat()
    land(1, ("2024-08-07T12:00:09", "x"))
    os.utime(
        tmp_path / "pages" / "1.json",
        ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
    )
    land(2, ("2024-08-07T12:00:02", "b"), ("2024-08-07T12:00:01", "late"))
    loader.load_since(cursor)
    land(2, ("2024-08-07T12:00:03", "c"))
    loader.load_since(cursor)
    assert get_published_values(loader) == ["a", "b", "c"]
    assert_same_rows(
        loader.run_log(cursor).select("pages", "messages", "skipped"),
        [(2, 1, 0), (1, 1, 1), (1, 1, 0)],
    )

    cursor.advance(parse_instant(NOON))
    loader.load_since(cursor)
    assert get_published_values(loader) == ["a", "b", "c", "c", "x"]


def test_lookback_applies_only_without_saved_cursor(spark, loader, land, tmp_path):
    land(1, ("2024-08-07T11:30:00", "tied"), ("2024-08-07T11:30:00.1", "a"))
    cursor = Cursor(spark, str(tmp_path / "fresh"))
    now = parse_instant(f"{NOON}.9")
    assert loader.load_since(cursor, now, timedelta(minutes=30)) == parse_instant(
        "2024-08-07T11:30:00"
    )
    assert loader.load_since(cursor, now, timedelta(days=1)) == parse_instant(
        "2024-08-07T11:30:00.1"
    )
    assert get_published_values(loader) == ["a"]


def test_streaming_load_keeps_late_and_same_timestamp_readings(loader, land, tmp_path):
    schedule = Schedule(str(tmp_path / "progress"), None)
    land(1, (NOON, "a"))
    with crash_in(FolderTopic, "publish", afterwards=True):
        loader.follow(schedule).awaitTermination()
    loader.follow(schedule).awaitTermination()

    land(2, (NOON, "tied"), ("2000-01-01T00:00:00", "late"))
    query = loader.follow(schedule)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 1
    assert get_published_values(loader) == ["a", "late", "tied"]


def test_kafka_url_parsing_and_record_conversion(spark):
    topic = open_topic(spark, "kafka://one.invalid:9092,two.invalid:9092/readings")
    assert isinstance(topic, KafkaTopic)
    assert (
        topic.read_options["kafka.bootstrap.servers"]
        == "one.invalid:9092,two.invalid:9092"
    )
    assert (topic.read_options["subscribe"], topic.read_options["startingOffsets"]) == (
        "readings",
        "earliest",
    )
    with pytest.raises(ValueError, match="host:port/name"):
        open_topic(spark, "kafka://one.invalid:9092")

    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = make_df(
        spark,
        schema,
        [(None, b"{}", "readings", 0, 0, datetime(2024, 8, 5, tzinfo=UTC))],
    )
    assert (
        kafka_records_to_messages(records_df).collect()
        == builders.make_topic_messages(spark, b"{}").collect()
    )
