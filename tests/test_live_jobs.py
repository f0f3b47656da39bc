"""Test that streaming jobs produce the same tables as a single batch over the whole topic.

Messages arrive in two batches that each span the full event-time range, so every window,
session and alert is updated. The stream is stopped between batches and fails during the second.
"""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from kerbwatch import schemas
from kerbwatch.plans import live, live_sql
from kerbwatch.sources.topics import FolderTopic, stream_files
from kerbwatch.streaming.air_alerts import AirAlerts
from kerbwatch.streaming.anomalies import BaselineAnomalies
from kerbwatch.streaming.archive import LatenessRouter, TopicArchive
from kerbwatch.streaming.batches import Schedule
from kerbwatch.streaming.deduplication import DistinctReadings
from kerbwatch.streaming.matching import (
    DustHumidityPairs,
    ResidentAlerts,
    union_readings_and_pings,
)
from kerbwatch.streaming.route_advice import RouteAdvice
from kerbwatch.streaming.status import LatestReadings, NodeSessions
from kerbwatch.streaming.windows import BlockWindows, SlidingAirMeans
from kerbwatch.warehouse.catalog import Warehouse
from kerbwatch.warehouse.loads import Load
from tests.builders import crash_in, make_df, payload, make_topic_messages
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.odd_rows import DAMP, DUST


class DatasetFeeder:
    """Feed a dataset's messages and location pings to a streaming job in two batches."""

    def __init__(self, data, base_dir):
        self.data = data
        self.topic = FolderTopic(data.spark, str(base_dir / "topic"))
        self.traces = str(base_dir / "traces")
        self.schedule = Schedule(str(base_dir / "progress"), None)

    def deliver(self, batch_index: int) -> None:
        in_batch = pmod(F.hash("*"), 2) == batch_index
        self.data.topic().read().filter(in_batch).write.parquet(
            self.topic.path, mode="append"
        )
        self.data.traces().filter(in_batch).write.parquet(self.traces, mode="append")

    def run(self, job) -> None:
        streams = [self.topic.stream()]
        if isinstance(job, ResidentAlerts | RouteAdvice):
            streams.append(
                stream_files(self.data.spark, self.traces, schemas.LOCATION_TRACES)
            )
        job.start(*streams, self.schedule).awaitTermination()

    def run_with_stop_and_failure(self, job) -> None:
        self.deliver(0)
        self.run(job)
        self.deliver(1)
        with crash_in(type(job), "apply", afterwards=True):
            self.run(job)
        self.run(job)


def with_baselines(warehouse, data):
    job = BaselineAnomalies(warehouse)
    job.learn(data.observations(), data.sensors())
    return job


JOBS = {
    "routes": (
        lambda warehouse, data: RouteAdvice(
            warehouse, data.nodes, data.sensors, data.trip_plans
        ),
        None,
    ),
    "windows": (
        lambda warehouse, data: BlockWindows(warehouse, data.nodes, data.sensors),
        live_sql.BLOCK_WINDOWS,
    ),
    "sliding": (
        lambda warehouse, data: SlidingAirMeans(warehouse, data.nodes, data.sensors),
        live_sql.SLIDING_AIR_MEANS,
    ),
    "distinct": (
        lambda warehouse, _: DistinctReadings(warehouse),
        live_sql.DISTINCT_READINGS,
    ),
    "latest": (
        lambda warehouse, _: LatestReadings(warehouse),
        live_sql.LATEST_READINGS,
    ),
    "sessions": (lambda warehouse, _: NodeSessions(warehouse), live_sql.NODE_SESSIONS),
    "alerts": (
        lambda warehouse, data: AirAlerts(warehouse, data.sensors),
        live_sql.AIR_ALERTS,
    ),
    "pairs": (
        lambda warehouse, data: DustHumidityPairs(warehouse, data.sensors),
        live_sql.DUST_HUMIDITY_PAIRS,
    ),
    "anomalies": (with_baselines, live_sql.BASELINE_ANOMALIES),
    "residents": (
        lambda warehouse, data: ResidentAlerts(warehouse, data.nodes, data.sensors),
        live_sql.RESIDENT_ALERTS,
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, odd, tmp_path_factory, side_by_side):
    base_dir = tmp_path_factory.mktemp("feeds")

    def check_job(name: str) -> None:
        make_job, sql = JOBS[name]
        job = make_job(Warehouse.scratch(spark), odd)
        DatasetFeeder(odd, base_dir / name).run_with_stop_and_failure(job)
        assert not job.read().isEmpty()
        if sql:
            assert_matches_sql(job.read(), sql, odd.folder)
        else:
            assert_same_rows(job.read(), live.live_route_advice(spark, odd.folder))

    return side_by_side("name", check_job)


@pytest.mark.parametrize("name", JOBS)
def test_streaming_output_matches_batch_after_restarts(outcomes, name):
    outcomes[name].result()


@pytest.fixture(scope="module")
def rows_written(spark, odd, tmp_path_factory, side_by_side):
    """Count the rows written by a one-hour batch after 2 and after 20 hours of same-day history."""
    base_dir = tmp_path_factory.mktemp("steady")

    def apply_batch(job, hours, batch_id):
        timestamps = [
            hour * 3600 + minute * 60 for hour in hours for minute in range(0, 60, 5)
        ]
        series_keys = [(node, path) for node in ("T00", "T01") for path in (DUST, DAMP)]
        payloads = [
            payload(ts, *key, ts % 7 * 10) for ts in timestamps for key in series_keys
        ]
        ping_rows = [
            (1, ts, Decimal("-0.01"), Decimal(-(ts % 7 % 2)) / 100) for ts in timestamps
        ]
        pings_df = make_df(spark, schemas.LOCATION_TRACES, ping_rows)
        batch_df = make_topic_messages(spark, *payloads, first_offset=batch_id * 10**6)
        needs_pings = isinstance(job, ResidentAlerts | RouteAdvice)
        batch_df = (
            union_readings_and_pings(batch_df, pings_df)
            if needs_pings
            else job.prepare(batch_df)
        )
        job.apply(spark.createDataFrame(batch_df.toArrow()), Load("feed", batch_id))

    def count_rows_by_file(directory: Path) -> dict:
        return {
            file: pq.read_metadata(file).num_rows
            for file in directory.rglob("*.parquet")
        }

    def measure_rows_written(name: str) -> list[int]:
        row_counts = []
        for history_hours in (2, 20):
            warehouse_dir = base_dir / f"{name}_{history_hours}"
            job = JOBS[name][0](
                Warehouse(spark, f"steady_{warehouse_dir.name}", str(warehouse_dir)),
                odd,
            )
            apply_batch(job, range(20 - history_hours, 20), 0)
            existing_files = count_rows_by_file(warehouse_dir)
            apply_batch(job, [20], 1)
            row_counts.append(
                sum(
                    count
                    for file, count in count_rows_by_file(warehouse_dir).items()
                    if file not in existing_files
                )
            )
        return row_counts

    return side_by_side("steady", measure_rows_written)


@pytest.mark.parametrize("steady", [name for name in JOBS if name != "anomalies"])
def test_rows_written_per_batch_do_not_grow_with_history(rows_written, steady):
    short_history_count, long_history_count = rows_written[steady].result()
    assert 0 < long_history_count <= short_history_count


def test_file_sinks_resume_without_data_loss(spark, odd, tmp_path):
    archive = TopicArchive(spark, str(tmp_path / "archive"))
    router = LatenessRouter(spark, str(tmp_path / "routes"))
    for job in (archive, router):
        feeder = DatasetFeeder(odd, tmp_path / type(job).__name__)
        for batch_index in (0, 1):
            feeder.deliver(batch_index)
            feeder.run(job)
        assert_same_rows(
            job.read().select(odd.topic().read().columns), odd.topic().read()
        )

    assert (tmp_path / "archive" / "received_day=2024-08-05").is_dir() and (
        tmp_path / "routes" / "route=late"
    ).is_dir()
    assert_matches_sql(router.report(), live_sql.DELAYS_BY_ROUTE, odd.folder)
