"""Check that rows are written exactly once when tasks fail partway through and are retried."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count, count_distinct, lit

from kerbwatch import session
from kerbwatch.sources.topics import FolderTopic
from kerbwatch.warehouse.loads import Load
from tests.builders import GAS

ROW_COUNT = 24_000


@pytest.fixture
def flaky_facts(spark):
    """Return a fact DataFrame whose tasks all fail on their first attempt, after emitting their rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("planned loss")

    facts_df = (
        spark.range(ROW_COUNT, numPartitions=2)
        .mapInArrow(fail_once, "id bigint")
        .toDF("ts")
    )
    string_columns = {
        "vsn": lit("004"),
        "sensor_path": lit(GAS),
        "hrf_unit": lit("ppm"),
        "community_area": lit("Loop"),
    }
    return facts_df.withColumns(
        {**string_columns, **dict.fromkeys(("value_hrf", "lat", "lon"), lit(1.0))}
    )


def assert_exactly_once(df, *key_columns: str) -> None:
    assert df.agg(count("*"), count_distinct(*key_columns)).first() == (
        ROW_COUNT,
        ROW_COUNT,
    )


def test_warehouse_append_is_exactly_once_on_task_retry(flaky_facts, warehouse):
    warehouse.observations.append(flaky_facts, Load("flaky"))
    assert_exactly_once(warehouse.observations.read(), "ts")


def test_topic_publish_is_exactly_once_on_task_retry(spark, flaky_facts, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    topic.publish(
        flaky_facts.select(col("ts").cast("string").cast("binary").alias("value")),
        Load("flaky"),
    )
    assert_exactly_once(topic.read(), "value")
    assert_exactly_once(topic.read(), "topic_partition", "topic_offset")


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with session.loop_storage(spark) as materialize:
        assert all(
            checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
        )
    assert (
        checkpoint_dir in spark.sparkContext.getCheckpointDir()
        and session.new_scratch_path(spark).startswith(checkpoint_dir)
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
