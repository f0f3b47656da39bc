"""Check that warehouse table writes are idempotent and can recover from a failure at any step."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from kerbwatch.warehouse.loads import Load
from kerbwatch.warehouse.table import SMALL_LOADS_PER_SLICE, MergeSpec, Slicing, Table
from tests.builders import crash_in, make_df
from tests.comparison import assert_same_rows

COUNTS_SCHEMA = "ts bigint, count bigint"


def merge(table, updates_df, load):
    """Rewrite the partitions affected by ``updates_df``, summing existing and new counts per timestamp."""
    old_partitions = table.partitions(row.ts // 10 for row in updates_df.collect())
    table.swap(
        old_partitions,
        table.read(old_partitions)
        .union(updates_df)
        .groupBy("ts")
        .agg(F.sum("count").alias("count")),
        load,
    )


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("counts", COUNTS_SCHEMA, Slicing("ts", 10), required=["ts"])
    table.append(
        make_df(spark, COUNTS_SCHEMA, [(-1, 1), (5, 1), (25, 1)]), Load("first")
    )
    return table


def test_append_is_idempotent_even_after_rewrite(spark, table):
    df = make_df(spark, COUNTS_SCHEMA, [(5, 2), (25, 2)])
    table.append(df, Load("hourly url with a 'quote'"))
    table.append(df, Load("hourly url with a 'quote'"))
    merge(table, make_df(spark, COUNTS_SCHEMA, [(5, 4)]), Load("merge"))
    table.append(df, Load("hourly url with a 'quote'"))
    assert_same_rows(table.read(), [(-1, 1), (5, 7), (25, 1), (25, 2)])


def test_single_task_can_append_to_more_partitions_than_open_writers(spark, warehouse):
    table = warehouse.table("counts", COUNTS_SCHEMA, Slicing("ts", 10))
    rows = [(n % 50 * 10, n) for n in range(200)]
    table.append(make_df(spark, COUNTS_SCHEMA, rows).coalesce(1), Load("scattered"))
    assert len(table.partitions()) == 50
    assert_same_rows(
        table.scan().select("ts", "count", "period"),
        [(ts, n, ts // 10) for ts, n in rows],
    )


def test_merge_is_idempotent_and_preserves_unaffected_partitions(spark, table):
    unaffected_partitions = table.partitions([-1, 2])
    for load_name in ("a", "b", "a"):
        merge(table, make_df(spark, COUNTS_SCHEMA, [(5, 1), (15, 1)]), Load(load_name))
    assert_same_rows(table.read(), [(-1, 1), (5, 3), (15, 2), (25, 1)])
    assert table.partitions([-1, 2]) == unaffected_partitions


@pytest.mark.parametrize(
    ("step", "call", "visible"),
    [
        ("_save", 1, False),
        ("_write", 1, False),
        ("_save", 2, True),
        ("_retire", 1, True),
    ],
    ids=["announced", "written", "switched", "cleaned up"],
)
def test_interrupted_merge_is_atomic_and_retryable(spark, table, step, call, visible):
    before = [(-1, 1), (5, 1), (25, 1)]
    after = [(-1, 2), (5, 2), (25, 1)]
    updates_df = make_df(spark, COUNTS_SCHEMA, [(-1, 1), (5, 1)])
    with crash_in(Table, step, call, afterwards=True):
        merge(table, updates_df, Load("merge"))
    assert_same_rows(table.read(), after if visible else before)

    merge(table, updates_df, Load("merge"))
    assert_same_rows(spark.table(table.name).select("ts", "count"), after)


def test_compaction_preserves_rows_and_skips_excluded_load(spark, table):
    for batch_id in range(3):
        table.append(make_df(spark, COUNTS_SCHEMA, [(5, 1)]), Load("stream", batch_id))
    before = table.read().collect()
    table.consolidate(max_loads=2, spare=Load("stream", 2))
    assert_same_rows(table.read(), before)
    assert len(table.partitions([0])) == 2 and table.partitions_of(Load("stream", 2))


def test_auto_compaction_bounds_partition_count_without_rewriting_large_load(
    spark, warehouse
):
    table = warehouse.table("counts", COUNTS_SCHEMA, Slicing("ts", 10))
    large_load = Load("backfill")
    table.append(
        spark.range(200_000).select(lit(5).alias("ts"), xxhash64("id").alias("count")),
        large_load,
    )
    for batch_id in range(100):
        table.append_batch(
            make_df(spark, COUNTS_SCHEMA, [(5, batch_id)]), Load("stream", batch_id)
        )
    assert table.partitions_of(large_load) and table.read().count() == 200_100
    assert (
        spark.sql(f"SHOW PARTITIONS {table.storage}").count()
        <= 3 * SMALL_LOADS_PER_SLICE
    )


def test_merge_on_read_is_consistent_across_readers_before_and_after_compaction(
    spark, warehouse
):
    table = warehouse.table(
        "sums", COUNTS_SCHEMA, fold=MergeSpec(["ts"], {"count": "sum(count)"})
    )
    for batch_id in (0, 1, 1, 2):
        table.append_batch(
            make_df(spark, COUNTS_SCHEMA, [(5, 1), (batch_id, 1)]),
            Load("stream", batch_id),
        )
    for _ in range(2):
        for df in (table.read(), spark.table(table.name)):
            assert_same_rows(df, [(0, 1), (1, 1), (2, 1), (5, 3)])
        table.consolidate(max_loads=1)
    assert table.scan().count() == 4


def test_snapshot_is_readable_while_replaced_files_are_retained(spark, table):
    table.keep_seconds, snapshot_df = 3600, table.read()
    for load_name in "abc":
        merge(table, make_df(spark, COUNTS_SCHEMA, [(5, 1)]), Load(load_name))
    assert_same_rows(snapshot_df, [(-1, 1), (5, 1), (25, 1)])
    assert_same_rows(
        spark.table(table.name).select("ts", "count"), [(-1, 1), (5, 4), (25, 1)]
    )

    table.keep_seconds = 0
    table.drop_hidden()
    assert spark.sql(f"SHOW PARTITIONS {table.storage}").count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        snapshot_df.select("count").collect()


def test_concurrent_writers_do_not_lose_updates(spark, table):
    for batch_id in range(3):
        table.append(make_df(spark, COUNTS_SCHEMA, [(5, 1)]), Load("stream", batch_id))
    old_partitions = table.partitions()
    before = table.read().collect()
    with crash_in(Table, "_retire"):
        merge(table, make_df(spark, COUNTS_SCHEMA, [(5, 1)]), Load("slow"))
    table.consolidate(max_loads=1)
    assert table.partitions() == old_partitions

    table.drop_hidden()
    table.consolidate(max_loads=1)
    with pytest.raises(RuntimeError, match="another job changed"):
        table.swap(old_partitions, make_df(spark, COUNTS_SCHEMA, before), Load("stale"))
    assert_same_rows(table.read(), before)


def test_merge_rejects_load_id_used_by_append(spark, table):
    with pytest.raises(ValueError, match="a load of its own"):
        merge(table, make_df(spark, COUNTS_SCHEMA, [(5, 1)]), Load("first"))
    assert table.read().count() == 3


def test_replace_clears_load_history(spark, table):
    table.replace(make_df(spark, COUNTS_SCHEMA))
    assert table.read().isEmpty()
    table.append(make_df(spark, COUNTS_SCHEMA, [(5, 1)]), Load("first"))
    assert_same_rows(table.read(), [(5, 1)])


def test_null_in_required_column_fails_entire_write(spark, table):
    with pytest.raises(PySparkException, match="ts must not be null"):
        table.append(make_df(spark, COUNTS_SCHEMA, [(7, 1), (None, 1)]), Load("second"))
    assert table.read().count() == 3


def test_existing_table_keeps_its_slice_size(warehouse, table):
    assert warehouse.table("counts", COUNTS_SCHEMA, Slicing("ts", 999)).slice_size == 10


def test_rejects_table_not_created_by_library(spark, warehouse):
    spark.range(3).write.saveAsTable(f"{warehouse.name}.foreign")
    with pytest.raises(ValueError, match="not created by this library"):
        warehouse.table("foreign", "id bigint")
