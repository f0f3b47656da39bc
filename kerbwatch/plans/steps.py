"""Plans that expose the output of individual ingestion steps, for tracing a reading through the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbwatch import schemas
from kerbwatch.digest import publishing, records
from kerbwatch.functions.numbers import round_measurement
from kerbwatch.functions.times import epoch_seconds, parse_instant
from kerbwatch.ingest import loader, messages, paging
from kerbwatch.ingest.enrichment import Enrichment
from kerbwatch.ingest.loader import DEFAULT_PROJECT
from kerbwatch.plans.ingestion import SAVED_CURSOR
from kerbwatch.plans.staging import EXPORT_LOAD
from kerbwatch.session import new_scratch_path
from kerbwatch.sources.dataset import Dataset
from kerbwatch.sources.pages import PageFolder
from kerbwatch.sources.topics import FolderTopic

_RECORD_COLUMNS = (
    "page_id",
    "item_no",
    "timestamp",
    "ts",
    "node_vsn",
    "sensor_path",
    "value",
)


def api_pages_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read API pages from JSON and explode them into records, with epoch seconds where the timestamp is valid."""
    page_folder = PageFolder(spark, new_scratch_path(spark)).land(
        Dataset(spark, data_dir).api_pages()
    )
    return loader.explode_pages(page_folder.read()).select(*_RECORD_COLUMNS)


def project_filter(
    spark: SparkSession, data_dir: str, project: str = DEFAULT_PROJECT
) -> DataFrame:
    """Return the API records from the project's nodes."""
    dataset = Dataset(spark, data_dir)
    return loader.filter_by_project(
        loader.explode_pages(dataset.api_pages()), dataset.digest_nodes(), project
    ).select(*_RECORD_COLUMNS)


def since_cursor_filter(
    spark: SparkSession, data_dir: str, cursor: str = SAVED_CURSOR
) -> DataFrame:
    """Return the API records with a timestamp strictly after the cursor."""
    records_df = loader.explode_pages(Dataset(spark, data_dir).api_pages())
    return loader.filter_after_cursor(records_df, parse_instant(cursor)).select(
        *_RECORD_COLUMNS
    )


def bounded_page(
    spark: SparkSession, data_dir: str, cursor: str = SAVED_CURSOR
) -> DataFrame:
    """Return the first page of up to 5,000 readings after the cursor's epoch second, in time order."""
    return paging.get_next_page(
        Dataset(spark, data_dir).api_pages(), after=(epoch_seconds(cursor),)
    )


def message_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each API record to a topic, then read and parse the messages as a consumer would."""
    topic = FolderTopic(spark, new_scratch_path(spark))
    readings_df = loader.to_readings(
        loader.explode_pages(Dataset(spark, data_dir).api_pages())
    )
    topic.publish(messages.encode(readings_df), EXPORT_LOAD)
    return messages.parse(topic.read()).select(*schemas.READING_COLUMNS)


def parse_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four reading fields from each message in the topic."""
    parsed_df = messages.parse(Dataset(spark, data_dir).topic().read())
    return parsed_df.select(*schemas.MESSAGE_KEY, *schemas.READING_COLUMNS)


def air_quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to the enrichment joins: rounded air-quality readings that have the required fields."""
    dataset = Dataset(spark, data_dir)
    readings_df = messages.filter_accepted(
        Enrichment(dataset.nodes, dataset.sensors).select(dataset.topic().read())
    )
    rounded_df = readings_df.withColumn("value_hrf", round_measurement("value_hrf"))
    return rounded_df.select(*schemas.MESSAGE_KEY, *schemas.READING_COLUMNS)


def published_readings(
    spark: SparkSession, data_dir: str, project: str = DEFAULT_PROJECT
) -> DataFrame:
    """Return the historical readings taken by the project's nodes during their commissioned periods."""
    dataset = Dataset(spark, data_dir)
    return publishing.filter_by_commissioned_periods(
        records.with_timestamp(dataset.digest_readings()),
        dataset.digest_nodes(),
        project,
    )


def provenance_bounds_filter(
    spark: SparkSession, data_dir: str, project: str = DEFAULT_PROJECT
) -> DataFrame:
    """Return the historical readings within the project's publishing date range."""
    dataset = Dataset(spark, data_dir)
    timestamped_df = records.with_timestamp(dataset.digest_readings())
    return publishing.filter_by_publishing_dates(
        timestamped_df, dataset.digest_provenance(), project
    )
