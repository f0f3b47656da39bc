"""Tests that messages are loaded as facts exactly once, into a warehouse or a database."""

import pytest

from kerbwatch import schemas
from kerbwatch.functions.sensors import ALL_PATHS
from kerbwatch.ingest import messages, topic_loads
from kerbwatch.ingest.enrichment import Enrichment
from kerbwatch.sources.topics import FolderTopic
from kerbwatch.streaming.batches import Schedule, catch_up
from kerbwatch.warehouse.loads import Load
from kerbwatch.warehouse.table import Table
from tests import builders
from tests.builders import (
    GAS,
    TEMPERATURE,
    make_df,
    payload,
    get_query_plan,
    make_topic_messages,
)
from tests.comparison import assert_same_rows

FIRST_BATCH = (
    *[payload(1799999, value_hrf=2.675)] * 2,
    payload("soon"),
    payload(5, sensor_path=TEMPERATURE),
)
SECOND_BATCH = (
    payload(2**31, "00D", value_hrf=None),
    payload(7, "???", "chemsense.new", -999),
    b"{",
)
EXPECTED_FACTS = [
    (1799999, "004", GAS, 2.67, "ppm", 41.88, -87.63, "Loop"),
    (1799999, "004", GAS, 2.67, "ppm", 41.88, -87.63, "Loop"),
    (2**31, "00D", GAS, None, "ppm", 41.81, -87.59, "Shore"),
    (2**31, "00D", GAS, None, "ppm", None, None, None),
    (7, None, "chemsense.new", -999.0, None, None, None, None),
]


@pytest.fixture
def enrichment(spark):
    return Enrichment(lambda: builders.nodes(spark), lambda: builders.sensors(spark))


@pytest.fixture
def topic(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    topic.deliver(make_topic_messages(spark, *FIRST_BATCH), Load("sender", 0))
    return topic


def send_second_batch(spark, topic):
    topic.deliver(
        make_topic_messages(spark, *SECOND_BATCH, first_offset=len(FIRST_BATCH)),
        Load("sender", 1),
    )


def test_batch_enrichment(spark, enrichment):
    assert_same_rows(
        enrichment(make_topic_messages(spark, *FIRST_BATCH, *SECOND_BATCH)),
        EXPECTED_FACTS,
    )


def test_small_dimensions_are_broadcast_without_shuffle_or_python_udfs(odd, capsys):
    plan = get_query_plan(
        Enrichment(odd.nodes, odd.sensors)(odd.topic().read()), capsys
    )
    assert plan.count(") BroadcastHashJoin") == 2
    assert ") Exchange" not in plan and "Python" not in plan


def test_streaming_enrichment_without_broadcast_joins(
    spark, topic, enrichment, tmp_path, no_broadcast
):
    send_second_batch(spark, topic)
    writer = enrichment(topic.stream()).writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "facts"),
        "parquet",
        checkpointLocation=str(tmp_path / "progress"),
    ).awaitTermination()
    assert_same_rows(spark.read.parquet(str(tmp_path / "facts")), EXPECTED_FACTS)


def test_replay_overwrites_fact_table(spark, topic, enrichment, warehouse):
    warehouse.observations.append(
        make_df(spark, schemas.OBSERVATIONS, [(-5, "old", GAS)]), Load("earlier")
    )
    send_second_batch(spark, topic)
    for _ in range(2):
        topic_loads.replay(
            topic.read(),
            Enrichment(enrichment.nodes, enrichment.sensors, ALL_PATHS, True),
            warehouse,
        )
    assert sorted(row.vsn for row in warehouse.observations.read().collect()) == [
        "004"
    ] * 3 + ["00D"] * 2 + ["???"]
    assert messages.quarantine_table(warehouse).read().count() == 2


def test_strict_append_fails_before_writing(topic, warehouse):
    with pytest.raises(topic_loads.InvalidMessage, match="offset 2: bad_ts"):
        topic_loads.append_unenriched(topic.read(), warehouse, Load("raw"), strict=True)
    assert (
        warehouse.observations.read().isEmpty()
        and messages.quarantine_table(warehouse).read().isEmpty()
    )


def test_validation_routes_each_message_to_exactly_one_table(topic, warehouse):
    topic_loads.validate(topic.read(), warehouse, Load("check"))
    tables = topic_loads.accepted_messages_table(warehouse), messages.quarantine_table(
        warehouse
    )
    assert [
        sorted(row.topic_offset for row in table.read().collect()) for table in tables
    ] == [[0, 1, 3], [2]]
