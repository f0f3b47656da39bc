"""Plans that run each streaming job until it has processed all available topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.plans.staging import available_now_schedule
from kerbwatch.schemas import MESSAGE_KEY, READING_COLUMNS
from kerbwatch.session import new_scratch_path
from kerbwatch.sources.dataset import Dataset
from kerbwatch.streaming.air_alerts import AirAlerts
from kerbwatch.streaming.anomalies import BaselineAnomalies
from kerbwatch.streaming.archive import LatenessRouter, TopicArchive
from kerbwatch.streaming.deduplication import DistinctReadings
from kerbwatch.streaming.job import StreamingJob
from kerbwatch.streaming.matching import DustHumidityPairs, ResidentAlerts
from kerbwatch.streaming.route_advice import RouteAdvice
from kerbwatch.streaming.status import LatestReadings, NodeSessions
from kerbwatch.streaming.windows import BlockWindows, SlidingAirMeans
from kerbwatch.warehouse.catalog import Warehouse


def archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic to daily partitions, and return every message's parsed fields."""
    archive = TopicArchive(spark, new_scratch_path(spark))
    archive.start(
        Dataset(spark, data_dir).topic().stream(), available_now_schedule(spark)
    ).awaitTermination()
    return archive.read().select(
        *MESSAGE_KEY, "received_day", "payload_bytes", *READING_COLUMNS
    )


def stream_late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages by lateness and report hourly ingestion delay."""
    router = LatenessRouter(spark, new_scratch_path(spark))
    router.start(
        Dataset(spark, data_dir).topic().stream(), available_now_schedule(spark)
    ).awaitTermination()
    return router.report()


def stream_block_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings per block and measure in 15-minute tumbling windows."""
    data = Dataset(spark, data_dir)
    return _run_to_completion(
        data, BlockWindows(Warehouse.scratch(spark), data.nodes, data.sensors)
    )


def stream_sliding_air_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's mean PM2.5 over a one-hour window sliding every 15 minutes."""
    data = Dataset(spark, data_dir)
    return _run_to_completion(
        data, SlidingAirMeans(Warehouse.scratch(spark), data.nodes, data.sensors)
    )


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's readings."""
    data = Dataset(spark, data_dir)
    return _run_to_completion(data, DistinctReadings(Warehouse.scratch(spark)))


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each node and sensor."""
    data = Dataset(spark, data_dir)
    return _run_to_completion(data, LatestReadings(Warehouse.scratch(spark)))


def stream_node_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each node's messages to find the periods when it was online."""
    data = Dataset(spark, data_dir)
    return _run_to_completion(data, NodeSessions(Warehouse.scratch(spark)))


def stream_air_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per node and episode of poor air quality, with the times it was raised and cleared."""
    data = Dataset(spark, data_dir)
    return _run_to_completion(data, AirAlerts(Warehouse.scratch(spark), data.sensors))


def stream_dust_humidity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each PM2.5 message to its node's latest humidity reading."""
    data = Dataset(spark, data_dir)
    return _run_to_completion(
        data, DustHumidityPairs(Warehouse.scratch(spark), data.sensors)
    )


def stream_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect messages that are outliers relative to their sensor's historical baseline."""
    data = Dataset(spark, data_dir)
    job = BaselineAnomalies(Warehouse.scratch(spark))
    job.learn(data.observations(), data.sensors())
    return _run_to_completion(data, job)


def stream_resident_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per resident, block and hour with poor air quality."""
    data = Dataset(spark, data_dir)
    job = ResidentAlerts(Warehouse.scratch(spark), data.nodes, data.sensors)
    job.start(
        data.topic().stream(), data.trace_stream(), available_now_schedule(spark)
    ).awaitTermination()
    return job.read()


def live_route_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend routes for residents in transit that minimize the combined heat, PM2.5, noise and traffic cost."""
    data = Dataset(spark, data_dir)
    job = RouteAdvice(
        Warehouse.scratch(spark), data.nodes, data.sensors, data.trip_plans
    )
    job.start(
        data.topic().stream(), data.trace_stream(), available_now_schedule(spark)
    ).awaitTermination()
    return job.read()


def _run_to_completion(data: Dataset, job: StreamingJob) -> DataFrame:
    job.start(
        data.topic().stream(), available_now_schedule(data.spark)
    ).awaitTermination()
    return job.read()
