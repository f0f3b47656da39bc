"""Ingestion plans that publish API pages to the topic and load topic messages into the fact table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, unix_micros, unix_seconds

from kerbwatch import schemas
from kerbwatch.digest import records
from kerbwatch.functions import times
from kerbwatch.functions.sensors import ALL_PATHS
from kerbwatch.ingest import audits, messages, paging, topic_loads
from kerbwatch.ingest.enrichment import Enrichment
from kerbwatch.ingest.loader import DEFAULT_LOOKBACK, Loader
from kerbwatch.plans.staging import TOPIC_LOAD, available_now_schedule, create_warehouse
from kerbwatch.session import new_scratch_path
from kerbwatch.sources.cursor import Cursor
from kerbwatch.sources.database import Database
from kerbwatch.sources.dataset import Dataset
from kerbwatch.sources.pages import PageFolder
from kerbwatch.sources.topics import FolderTopic
from kerbwatch.streaming.batches import Schedule, catch_up
from kerbwatch.streaming.enrichment import pages_to_facts, start_enrichment
from kerbwatch.warehouse import dimensions
from kerbwatch.warehouse.catalog import Warehouse
from kerbwatch.warehouse.loads import Load

SAVED_CURSOR = "2024-08-07T02:00:00"


def enrich_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the topic's air-quality readings with node location and sensor unit in a single batch."""
    data = Dataset(spark, data_dir)
    return Enrichment(data.nodes, data.sensors)(data.topic().read())


def enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic's air-quality readings into a new fact table, and return that table."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    enrichment = Enrichment(data.nodes, data.sensors)
    start_enrichment(
        data.topic(), enrichment, warehouse, available_now_schedule(spark)
    ).awaitTermination()
    return warehouse.observations.read()


def enrich_stream_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment with dimensions and facts in a relational database, and read the facts back.

    The embedded database is only visible to this process, so this requires a single-process
    session. On a cluster, pass a database server URL to ``python -m kerbwatch enrich``.
    """
    data = Dataset(spark, data_dir)
    database = Database.embedded(spark, new_scratch_path(spark))
    database.reset()
    database.append("nodes", data.nodes())
    database.append("sensors", data.sensors())
    enrichment = Enrichment(database.nodes, database.sensors)
    query = start_enrichment(
        data.topic(),
        enrichment,
        Warehouse.scratch(spark),
        available_now_schedule(spark),
        database,
    )
    query.awaitTermination()
    return database.read_facts()


def enrich_stream_live_dimensions(
    spark: SparkSession, data_dir: str, registered_at: str = "2024-08-06"
) -> DataFrame:
    """Register the digest's new nodes at ``registered_at`` while the stream runs, and count the facts.

    Readings received before registration are not backfilled and keep their null vsn.
    """
    data = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark, nodes=data.nodes())
    retained_messages = data.topic().read()
    topic = FolderTopic(spark, new_scratch_path(spark))
    is_before_registration = unix_seconds("received_at") < times.epoch_seconds(
        registered_at
    )

    topic.deliver(
        retained_messages.filter(is_before_registration), Load(TOPIC_LOAD.source, 0)
    )
    enrichment = Enrichment(warehouse.nodes.read, data.sensors)
    query = start_enrichment(
        topic,
        enrichment,
        warehouse,
        Schedule(new_scratch_path(spark), interval_seconds=0),
    )
    try:
        catch_up(query)
        dimensions.insert_nodes(warehouse, records.stage_nodes(data.digest_nodes()))
        topic.deliver(
            retained_messages.filter(~is_before_registration),
            Load(TOPIC_LOAD.source, 1),
        )
        catch_up(query)
    finally:
        query.stop()
    return (
        warehouse.observations.read()
        .groupBy("vsn", "sensor_path")
        .agg(
            count("*").alias("facts"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def ingest_api_pages(
    spark: SparkSession, data_dir: str, saved_cursor: str = SAVED_CURSOR
) -> DataFrame:
    """Publish the readings after a saved cursor and return the messages with the updated cursor position."""
    data = Dataset(spark, data_dir)
    cursor = _create_cursor(spark, saved_cursor)
    loader = _loader(data, data.api_pages(), Warehouse.scratch(spark))
    loader.load_since(cursor)
    cursor_ts = lit(times.epoch_seconds(cursor.position())).cast("bigint")
    return messages.decode(loader.topic.read()).withColumn("cursor_ts", cursor_ts)


def ingest_cold_start(
    spark: SparkSession, data_dir: str, lookback: timedelta = DEFAULT_LOOKBACK
) -> DataFrame:
    """Run the initial load as of the latest fetch time and count the published messages per node."""
    data = Dataset(spark, data_dir)
    now = times.instant_from_micros(
        data.api_pages().agg(F.max(unix_micros("fetched_at"))).first()[0] or 0
    )
    loader = _loader(data, data.api_pages(), Warehouse.scratch(spark))
    start = loader.load_since(Cursor(spark, new_scratch_path(spark)), now, lookback)
    return (
        messages.decode(loader.topic.read())
        .groupBy("node_id", lit(times.format_instant(start)).alias("start_cursor"))
        .agg(
            count("*").alias("messages"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def scheduled_ingest(
    spark: SparkSession,
    data_dir: str,
    first_run_at: str = "2024-08-07",
    runs: int = 5,
    interval_hours: int = 6,
) -> DataFrame:
    """Run scheduled incremental loads as pages land, and return the run log."""
    data = Dataset(spark, data_dir)
    cursor = Cursor(spark, new_scratch_path(spark))
    start = times.parse_instant(first_run_at)
    interval = timedelta(hours=interval_hours)
    missed_runs = (
        unix_micros("fetched_at") > times.epoch_micros(start + run * interval)
        for run in range(runs - 1)
    )
    assigned_run = sum((missed.cast("int") for missed in missed_runs), lit(0))
    pages = PageFolder(spark, new_scratch_path(spark))
    topic = FolderTopic(spark, new_scratch_path(spark))
    loader = Loader(pages, data.digest_nodes, topic, Warehouse.scratch(spark))
    for run in range(runs):
        pages.land(data.api_pages().filter(assigned_run == run))
        loader.load_since(cursor, start + run * interval)
    return loader.run_log(cursor)


def resumable_ingest(
    spark: SparkSession, data_dir: str, first_run_at: str = "2024-08-07T12:00:00"
) -> DataFrame:
    """Stream pages in three checkpointed runs (initial pages, remaining pages, no new data); return all messages."""
    data = Dataset(spark, data_dir)
    schedule = available_now_schedule(spark)
    is_before_first_run = unix_seconds("fetched_at") < times.epoch_seconds(first_run_at)
    loader = _loader(
        data, data.api_pages().filter(is_before_first_run), Warehouse.scratch(spark)
    )
    loader.follow(schedule).awaitTermination()
    loader.pages.land(data.api_pages().filter(~is_before_first_run))
    loader.follow(schedule).awaitTermination()
    loader.follow(schedule).awaitTermination()
    return messages.decode(loader.topic.read())


def api_to_observations(
    spark: SparkSession, data_dir: str, saved_cursor: str = SAVED_CURSOR
) -> DataFrame:
    """Run the end-to-end pipeline: create the tables, publish and enrich new readings, and return the facts."""
    data = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark, nodes=data.nodes(), sensors=data.sensors())
    facts, sensors, nodes = warehouse.star_schema().values()
    loader = _loader(data, data.api_pages(), warehouse)
    pages_to_facts(
        loader,
        _create_cursor(spark, saved_cursor),
        Enrichment(nodes.read, sensors.read),
        new_scratch_path(spark),
    )
    return facts.read()


def replay_topic_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a fact table for all sensors from the retained topic, preserving the names of unknown nodes."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    enrichment = Enrichment(
        data.nodes, data.sensors, ALL_PATHS, keep_unknown_names=True
    )
    topic_loads.replay(data.topic().read(), enrichment, warehouse)
    return warehouse.observations.read()


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all messages and return the key and rejection reason of each quarantined message."""
    warehouse = Warehouse.scratch(spark)
    topic_loads.validate(Dataset(spark, data_dir).topic().read(), warehouse, TOPIC_LOAD)
    return (
        messages.quarantine_table(warehouse)
        .read()
        .select(*schemas.MESSAGE_KEY, "reason")
    )


def cursor_high_water(
    spark: SparkSession, data_dir: str, start: str = "2024-08-07"
) -> DataFrame:
    """Return the high-water mark per page, with counts of the readings a strict timestamp cursor would skip."""
    return paging.trace_cursor(
        Dataset(spark, data_dir).api_pages(), times.epoch_seconds(start)
    )


def time_ordered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all landed readings in timestamp order and repaginate them into pages of 5,000."""
    return paging.repaginate(Dataset(spark, data_dir).api_pages())


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's unresolved dimension keys: unknown nodes, ambiguous node names and unknown sensors."""
    data = Dataset(spark, data_dir)
    return audits.find_unresolved_keys(
        data.topic().read(), data.nodes(), data.sensors()
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: nodes that sent at least 1% of a day's messages."""
    return audits.find_heavy_hitters(Dataset(spark, data_dir).topic().read())


def _loader(data: Dataset, pages: DataFrame, warehouse: Warehouse) -> Loader:
    """Write ``pages`` to a JSON landing folder and return a loader that publishes them to a new topic."""
    page_folder = PageFolder(data.spark, new_scratch_path(data.spark)).land(pages)
    return Loader(
        page_folder,
        data.digest_nodes,
        FolderTopic(data.spark, new_scratch_path(data.spark)),
        warehouse,
    )


def _create_cursor(spark: SparkSession, position: str) -> Cursor:
    cursor = Cursor(spark, new_scratch_path(spark))
    cursor.advance(times.parse_instant(position))
    return cursor
