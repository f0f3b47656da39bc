"""Test that lookup joins return the same rows as a standard join, regardless of join strategy."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    repeat,
    spark_partition_id,
    when,
    xxhash64,
)

from kerbwatch.operators import joins
from tests.builders import make_df, get_query_plan
from tests.comparison import assert_same_rows


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows are duplicates with key 0, and a third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 50)
    return spark.range(3000, numPartitions=16).select(
        key.alias("key"), (col("id") % 3).alias("payload")
    )


@pytest.fixture
def lookup(spark):
    return make_df(
        spark,
        "key bigint, label string",
        [(0, "twin"), (None, "null"), *((key, "one") for key in range(40))],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_shuffle_strategy_matches_standard_join(rows, lookup, how, no_broadcast):
    assert_same_rows(
        joins.lookup_join(rows, lookup, ["key"], how), rows.join(lookup, "key", how)
    )


def test_skewed_key_is_split_across_partitions_without_session_defaults(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "20k")
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000).alias("key")
    skewed_df = session.range(100_000, numPartitions=16).select(
        key, xxhash64("id").alias("payload")
    )
    joined_df = joins.lookup_join(
        skewed_df, session.range(1000).toDF("key").distinct(), ["key"], "inner"
    )
    by_key = joined_df.withColumn("task", spark_partition_id()).groupBy("key")
    partitions_df = by_key.agg(collect_set("task"), F.max("payload"))
    assert len(min(partitions_df.collect())[1]) >= 4


def test_dimension_size_is_cached_until_its_files_change(
    spark, rows, lookup, tmp_path, monkeypatch
):
    row_counts = []
    original_measured_size = joins.measured_size
    monkeypatch.setattr(
        joins,
        "measured_size",
        lambda df: row_counts.append(df.count()) or original_measured_size(df),
    )
    for _ in range(2):
        lookup.coalesce(1).write.parquet(str(tmp_path / "a folder"), mode="append")
        for _ in range(3):
            joins.lookup_join(
                rows,
                spark.read.parquet(str(tmp_path / "a folder")).filter("key < 5"),
                ["key"],
            )
    assert row_counts == [6, 12]


def test_lookup_is_broadcast_only_within_size_threshold(spark, rows, lookup, capsys):
    assert "SortMergeJoin" not in get_query_plan(
        joins.lookup_join(rows, lookup, ["key"]), capsys
    )
    large_lookup_df = lookup.withColumn("label", repeat("label", 100_000))
    assert "SortMergeJoin" in get_query_plan(
        joins.lookup_join(rows, large_lookup_df, ["key"]), capsys
    )


def test_lookup_join_handles_empty_inputs(rows, lookup, no_broadcast):
    assert joins.lookup_join(rows.limit(0), lookup, ["key"]).count() == 0
    assert joins.lookup_join(rows, lookup.limit(0), ["key"]).count() == 3000


def test_null_safe_anti_join_treats_null_keys_as_equal(rows, lookup):
    assert_same_rows(
        joins.null_safe_anti_join(rows, lookup, ["key"]), rows.filter("key >= 40")
    )
