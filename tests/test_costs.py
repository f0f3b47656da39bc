"""Tests that jobs on the largest tables keep shuffle volume and rows per task bounded."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, input_file_name, lit

from kerbwatch import schemas
from kerbwatch.analytics import air, health, resampling
from kerbwatch.functions.grid import TILE_SIDE, offsets_within
from kerbwatch.functions.times import HOUR
from kerbwatch.ingest import topic_loads
from kerbwatch.operators import partitioning
from kerbwatch.plans import storage
from kerbwatch.plans.staging import create_warehouse
from kerbwatch.session import scans_of_at_most, setting
from kerbwatch.sources.dataset import Dataset
from kerbwatch.warehouse import maintenance
from kerbwatch.warehouse.facts import CHUNK_SECONDS
from tests import builders
from tests.builders import DUST, make_df, payload, make_topic_messages
from tests.comparison import assert_same_rows
from tests.costs import recorded_tasks

FACT_COUNT = 6000
MAX_ROWS_PER_TASK = 500
# One row in 100 arrives late, with a timestamp in one of 40 earlier chunks.
TIMESTAMPS_WITH_LATE_ROWS = [
    n if n % 100 else n - (n // 100 % 40 + 1) * CHUNK_SECONDS for n in range(FACT_COUNT)
]


@pytest.fixture
def small_shares(monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", MAX_ROWS_PER_TASK)


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory) -> str:
    """Write a dataset with one fact file that interleaves three chunks. The first three rows have a null unit."""
    folder = tmp_path_factory.mktemp("export")
    rows = [
        (
            n % 3 * CHUNK_SECONDS + n,
            f"{n % 1000:03}",
            DUST,
            1.0,
            None if n < 3 else "µg/m³",
            1.0,
            2.0,
            "Loop",
        )
        for n in range(FACT_COUNT)
    ]
    tables = {
        "observations": make_df(spark, schemas.OBSERVATIONS, rows),
        "nodes": builders.nodes(spark),
        "sensors": builders.sensors(spark),
        "obs_messages": make_topic_messages(spark, payload(5)),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def scattered_export(spark, tmp_path_factory) -> str:
    """Write a dataset with 12 equally sized fact files, each spanning 40 chunks."""
    folder = tmp_path_factory.mktemp("scattered")
    ts = col("id") % 40 * CHUNK_SECONDS + col("id")
    facts_df = spark.range(FACT_COUNT, numPartitions=12).select(
        ts, *map(lit, ("004", DUST, 1.0, "µg/m³", 1.0, 2.0, "Loop"))
    )
    facts_df.toDF(*schemas.FACT_COLUMNS).write.parquet(
        str(folder / "observations.parquet")
    )
    make_topic_messages(spark, payload(5)).write.parquet(
        str(folder / "obs_messages.parquet")
    )
    return str(folder)


@pytest.fixture(scope="module")
def straying_export(spark, tmp_path_factory) -> str:
    """Write a dataset whose facts include late rows and form a single, unsplittable Parquet row group."""
    folder = tmp_path_factory.mktemp("straying")
    facts_df = make_df(
        spark,
        schemas.OBSERVATIONS,
        [(ts, "004", DUST, 1.0) for ts in TIMESTAMPS_WITH_LATE_ROWS],
    )
    facts_df.coalesce(1).write.parquet(str(folder / "observations.parquet"))
    return str(folder)


@pytest.fixture
def full_scans(spark):
    """Make Spark pack files into full scan partitions, as it does when files far outnumber cores."""
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield
    spark.conf.unset("spark.sql.files.minPartitionNum")


def assert_fact_writes_are_distributed(tasks) -> None:
    assert 0 < max(task.written for task in tasks) <= FACT_COUNT // 3


def assert_facts_are_stored_unsorted(tasks) -> None:
    assert [task.memory for task in tasks if task.written == FACT_COUNT] == [0]


def assert_only_late_rows_are_sorted(tasks) -> None:
    assert sum(task.written for task in tasks if not task.heap) >= 0.99 * FACT_COUNT


def max_buffered_rows(tasks) -> int:
    """Return the largest input row count of any task that sorts or aggregates."""
    return max(task.taken for task in tasks if task.memory)


def levels_around_tile_corners(count: int, hours: int) -> dict[tuple, float]:
    """Generate levels keyed by (hour_ts, vsn, y, x) for a few nodes that appear in several cells at once."""
    rng = random.Random(count)
    cells = [edge + offset for edge in (0, TILE_SIDE) for offset in range(-3, 3)]
    times = rng.choices(range(-HOUR, hours * HOUR, HOUR), k=count)
    return {
        (ts, rng.choice("abcd"), *rng.choices(cells, k=2)): rng.randrange(9) / 2
        for ts in times
    }


def levels_to_facts(spark, levels: dict[tuple, float]):
    rows = [
        (ts, vsn, DUST, level, None, y / 100, x / 100)
        for (ts, vsn, y, x), level in levels.items()
    ]
    return make_df(spark, schemas.OBSERVATIONS, rows)


def test_peer_lookup_spans_tiles_without_shuffling_nine_copies(spark):
    levels = levels_around_tile_corners(500, hours=2)
    expected = []
    for (ts, vsn, y, x), level in levels.items():
        peers = [
            key
            for key in levels
            if key[0] == ts
            and key[1] != vsn
            and max(abs(key[2] - y), abs(key[3] - x)) <= 1
        ]
        if len(peers) >= 2:
            expected.append(
                (y, x, ts, vsn, level, statistics.median(map(levels.get, peers)))
            )
    with recorded_tasks(spark) as tasks:
        assert_same_rows(
            health.with_peer_level(levels_to_facts(spark, levels)), expected
        )
    assert 0 < sum(task.shuffled for task in tasks) < 2 * len(levels)


def test_reset_stages_facts_without_sorting(spark, export):
    with recorded_tasks(spark) as tasks:
        assert {
            row.row_count for row in storage.reset_tables(spark, export).collect()
        } == {0}
    assert_facts_are_stored_unsorted(tasks)


def test_compaction_shuffles_facts_once(spark, export):
    with recorded_tasks(spark) as tasks:
        compacted_df = storage.compact_observations(spark, export)
    assert_same_rows(
        compacted_df, Dataset(spark, export).observations().withColumn("copies", lit(1))
    )
    assert sum(task.shuffled for task in tasks) < 1.1 * FACT_COUNT


def test_compaction_writes_one_evenly_sized_file_per_task(spark, export, monkeypatch):
    monkeypatch.setattr(maintenance, "ROWS_PER_FILE", FACT_COUNT // 2)
    source_df = Dataset(spark, export).observations()
    fact_table = create_warehouse(
        spark, 3 * CHUNK_SECONDS, observations=source_df.union(source_df)
    ).observations
    with recorded_tasks(spark) as tasks:
        compacted_df = maintenance.compact_and_count(fact_table)
    assert_same_rows(compacted_df, source_df.withColumn("copies", lit(2)))
    assert_same_rows(fact_table.read(), source_df)
    row_counts = [
        count
        for _, count in fact_table.read().groupBy(input_file_name()).count().collect()
    ]
    assert len(row_counts) == 4 and max(row_counts) < 2 * min(row_counts)
    assert sum(task.shuffled for task in tasks) < 2.1 * FACT_COUNT


def test_repair_does_not_shuffle_enriched_facts(spark, export):
    with recorded_tasks(spark) as tasks:
        assert [
            row.hrf_unit
            for row in storage.repair_unenriched_facts(spark, export).collect()
        ] == ["µg/m³"] * 3
    assert sum(task.shuffled for task in tasks) < FACT_COUNT / 10


def test_append_does_not_buffer_facts_in_memory(spark, export):
    with recorded_tasks(spark) as tasks:
        assert (
            sum(
                row.row_count
                for row in storage.append_observations(spark, export).collect()
            )
            == FACT_COUNT + 1
        )
    assert {task.memory for task in tasks if task.written} == {0}


def test_range_read_stages_facts_without_sorting(spark, export):
    with recorded_tasks(spark) as tasks:
        assert (
            storage.chunk_range_read(spark, export, "1970-01-01", "1970-01-02").count()
            == FACT_COUNT // 3
        )
    assert_facts_are_stored_unsorted(tasks)


def test_chunked_write_partitions_facts_without_sorting(spark, export):
    with recorded_tasks(spark) as tasks:
        chunks_df = storage.time_chunked_write(spark, export).select(
            "chunk", "row_count"
        )
    assert_same_rows(chunks_df, [(chunk, FACT_COUNT // 3) for chunk in range(3)])
    assert_facts_are_stored_unsorted(tasks)


def test_retention_does_not_sort_or_shuffle_facts(spark, export):
    with recorded_tasks(spark) as tasks:
        assert (
            sum(
                row.row_count
                for row in storage.chunk_retention(spark, export).collect()
            )
            == FACT_COUNT
        )
    assert_facts_are_stored_unsorted(tasks)
    assert sum(task.shuffled for task in tasks) < FACT_COUNT / 100


def test_rollup_does_not_aggregate_whole_file_in_one_task(spark, export, small_shares):
    with recorded_tasks(spark) as tasks:
        upserted_rows = storage.hourly_rollup_refresh(spark, export).collect()
    assert_same_rows(
        upserted_rows, [("004", builders.GAS, 0, 1, 1.0, 1.0, 1.0, "inserted")]
    )
    assert max_buffered_rows(tasks) < 2 * MAX_ROWS_PER_TASK


def test_interpolation_spans_tiles_with_bounded_rows_per_task(spark, small_shares):
    levels = levels_around_tile_corners(2000, hours=100)
    measured = defaultdict(list)
    neighbors_by_cell = defaultdict(list)
    for (ts, _, y, x), level in levels.items():
        measured[y, x, ts].append(level)
    for (y, x, ts), values in measured.items():
        for dy, dx in offsets_within(4):
            if (y + dy, x + dx, ts) not in measured:
                neighbors_by_cell[y + dy, x + dx, ts].append(
                    (statistics.fmean(values), 1 / (dy * dy + dx * dx))
                )
    expected = [
        (*key, len(neighbors), statistics.fmean(*zip(*neighbors)))
        for key, neighbors in neighbors_by_cell.items()
    ]
    with recorded_tasks(spark) as tasks:
        assert_same_rows(
            air.interpolate_pm25(
                levels_to_facts(spark, levels), builders.sensors(spark)
            ),
            expected,
        )
    assert max_buffered_rows(tasks) < 4 * MAX_ROWS_PER_TASK


def test_hourly_resampling_does_not_shuffle_sensor_paths(spark):
    def measure_shuffle_bytes(path):
        facts_df = make_df(
            spark,
            schemas.OBSERVATIONS,
            [(hour * HOUR, "004", path, 1.0) for hour in range(100)],
        )
        actual_df = resampling.resample_hourly(
            facts_df, make_df(spark, schemas.SENSORS, [(path, "dust", "pm2_5")])
        )
        with recorded_tasks(spark) as tasks:
            assert [row.sensor_path for row in actual_df.collect()] == [path] * 100
        return sum(task.sent for task in tasks)

    # The long path is synthetic, and random so that it does not compress.
    assert measure_shuffle_bytes(
        random.Random(0).randbytes(200).hex()
    ) < 1.1 * measure_shuffle_bytes(DUST)


def test_resampling_frequent_readings_shuffles_fewer_rows_than_hours(spark):
    hours = range(-FACT_COUNT // 40, FACT_COUNT // 40)
    rows = [
        (hour * HOUR + second, "004", DUST, float(hour + second))
        for hour in hours
        for second in range(20)
    ]
    actual_df = resampling.resample_hourly(
        make_df(spark, schemas.OBSERVATIONS, rows), builders.sensors(spark)
    )
    with recorded_tasks(spark) as tasks:
        assert_same_rows(
            actual_df,
            [("004", DUST, hour * HOUR, hour + 9.5, 20, False) for hour in hours],
        )
    assert sum(task.shuffled for task in tasks) < len(hours)


def test_chunked_write_of_many_chunks_is_distributed_across_tasks(
    spark, scattered_export, full_scans
):
    with recorded_tasks(spark) as tasks:
        chunks_df = storage.time_chunked_write(spark, scattered_export).select(
            "chunk", "row_count"
        )
    assert_same_rows(chunks_df, [(chunk, FACT_COUNT // 40) for chunk in range(40)])
    assert_fact_writes_are_distributed(tasks)


@pytest.mark.parametrize(("own", "inside"), [("1g", "2048"), ("1k", "1k")])
def test_scan_limit_is_temporary_and_only_lowers_max_partition_bytes(
    spark, own, inside
):
    key = "spark.sql.files.maxPartitionBytes"
    with setting(spark, key, own):
        with scans_of_at_most(spark, 2048):
            assert spark.conf.get(key) == inside
        assert spark.conf.get(key) == own


def test_append_stages_facts_across_multiple_tasks(spark, scattered_export, full_scans):
    with recorded_tasks(spark) as tasks:
        counts_df = storage.append_observations(spark, scattered_export).select(
            "chunk", "row_count", "appended"
        )
    assert_same_rows(
        counts_df, [(0, 1, 1), *((chunk, FACT_COUNT // 40, 0) for chunk in range(40))]
    )
    assert_fact_writes_are_distributed(tasks)


def test_range_read_stages_facts_across_multiple_tasks(
    spark, scattered_export, full_scans
):
    with recorded_tasks(spark) as tasks:
        actual_df = storage.chunk_range_read(
            spark, scattered_export, "1970-01-01", "1970-01-02"
        )
    assert_same_rows(actual_df.select("ts"), [(ts,) for ts in range(0, FACT_COUNT, 40)])
    assert_fact_writes_are_distributed(tasks)


def test_retention_stages_facts_across_multiple_tasks(
    spark, scattered_export, full_scans
):
    with recorded_tasks(spark) as tasks:
        summary_df = storage.chunk_retention(spark, scattered_export, "1970-02-01")
    assert_same_rows(summary_df.select("chunk", "row_count"), [(0, FACT_COUNT // 40)])
    assert_fact_writes_are_distributed(tasks)


def test_range_read_of_large_row_group_sorts_only_late_rows(spark, straying_export):
    with recorded_tasks(spark) as tasks:
        actual_df = storage.chunk_range_read(
            spark, straying_export, "1960-01-01", "1970-01-02"
        )
    assert_same_rows(actual_df, Dataset(spark, straying_export).observations())
    assert_only_late_rows_are_sorted(tasks)
    assert sum(task.shuffled for task in tasks) < FACT_COUNT / 50


@pytest.mark.parametrize("open_files", ["0", "2"])
def test_bulk_load_exceeding_max_concurrent_writers_sorts_in_small_partitions(
    spark, export, small_shares, open_files
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", open_files)
    source_df = Dataset(session, export).observations()
    with recorded_tasks(session) as tasks:
        fact_table = create_warehouse(session, observations=source_df).observations
    assert_same_rows(fact_table.read(), source_df)
    assert max(task.written for task in tasks if task.heap) < 2 * MAX_ROWS_PER_TASK


def test_bulk_load_with_late_rows_rejects_null_timestamp(spark, warehouse):
    fact_table = warehouse.observations
    rows = [(ts, "004", DUST) for ts in [*TIMESTAMPS_WITH_LATE_ROWS[::100], None]]
    with pytest.raises(Exception, match="ts must not be null"):
        fact_table.append_bulk(
            make_df(spark, schemas.OBSERVATIONS, rows), fact_table.new_load("export")
        )
    assert fact_table.partitions() == []


def test_topic_append_sorts_only_late_rows(spark, warehouse):
    fact_table = warehouse.observations
    messages_df = make_topic_messages(
        spark, *map(payload, TIMESTAMPS_WITH_LATE_ROWS)
    ).coalesce(1)
    with recorded_tasks(spark) as tasks:
        topic_loads.append_unenriched(
            messages_df, warehouse, fact_table.new_load("topic")
        )
    assert_same_rows(
        fact_table.read(),
        [
            (ts, "004", builders.GAS, 1.0, None, None, None, None)
            for ts in TIMESTAMPS_WITH_LATE_ROWS
        ],
    )
    assert_only_late_rows_are_sorted(tasks)


def test_retention_sorts_only_late_rows(spark, straying_export):
    with recorded_tasks(spark) as tasks:
        assert (
            sum(
                row.row_count
                for row in storage.chunk_retention(spark, straying_export).collect()
            )
            == FACT_COUNT
        )
    assert_only_late_rows_are_sorted(tasks)


def test_expired_summary_shuffles_only_days_with_late_facts(spark, warehouse):
    fact_table = warehouse.observations
    later_ts = 12 * CHUNK_SECONDS
    for rows in (
        [(1, "004", DUST, 1.0), (later_ts, "004", DUST, 5.0)],
        [(2, "004", DUST, 3.0)],
    ):
        fact_table.append(
            make_df(spark, schemas.OBSERVATIONS, rows), fact_table.new_load("stream")
        )
        maintenance.expire_chunks(warehouse, later_ts + CHUNK_SECONDS)
    with recorded_tasks(spark) as tasks:
        summary_rows = maintenance.read_expired_summary(warehouse).collect()
    assert_same_rows(
        summary_rows,
        [
            (0, 0, None, DUST, 2, 2, 2.0, 1.0, 3.0),
            (12, later_ts, None, DUST, 1, 1, 5.0, 5.0, 5.0),
        ],
    )
    assert sum(task.shuffled for task in tasks) == 2
