"""Data quality audits for topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, inline, lit, when

from kerbwatch.functions.times import utc_date
from kerbwatch.ingest import messages


def find_unresolved_keys(
    topic_messages: DataFrame, nodes: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Find node and sensor join keys that have no dimension match or would fan out readings during enrichment."""
    message_keys = (
        messages.parse(topic_messages)
        .filter(col("ts").isNotNull())
        .selectExpr(
            "ts",
            "stack(2, 'node', node_id, 'sensor', sensor_path) AS (kind, key_value)",
        )
        .filter(col("key_value").isNotNull())
        .groupBy("kind", "key_value")
        .agg(
            count("*").alias("messages"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    dimension_keys = (
        nodes.select(lit("node").alias("kind"), col("vsn").alias("key_value"))
        .union(sensors.select(lit("sensor"), "sensor_path"))
        .groupBy("kind", "key_value")
        .agg(count("*").alias("matches"))
    )
    problem = when(col("matches") == 0, concat(lit("unknown_"), "kind")).when(
        (col("matches") > 1) & (col("kind") == "node"), "shared_vsn"
    )
    return (
        message_keys.join(dimension_keys, ["kind", "key_value"], "left")
        .fillna({"matches": 0})
        .select(
            problem.alias("problem"),
            "key_value",
            "matches",
            "messages",
            "first_ts",
            "last_ts",
        )
        .filter(col("problem").isNotNull())
    )


def find_heavy_hitters(topic_messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all nodes that sent at least ``min_share`` of a day's messages. Nodes below half that share are excluded.

    Each task keeps a fixed-size frequent-items sketch, so the shuffle doesn't grow with the
    number of nodes. A sketch with m counters has an error of at most 3.5/m of the day's messages;
    m is chosen to bound that error at a tenth of ``min_share``.
    """
    num_counters = round(35 / min_share)
    top_k = round(2 / min_share)
    return (
        messages.parse(topic_messages)
        .filter(col("node_id").isNotNull())
        .groupBy(utc_date("received_at").alias("received_day"))
        .agg(
            count("*").alias("day_messages"),
            expr(f"approx_top_k(node_id, {top_k}, {num_counters})").alias("top"),
        )
        .select(
            "received_day", "day_messages", inline("top").alias("node_id", "messages")
        )
        .filter(col("messages") >= 0.75 * min_share * col("day_messages"))
        .select("received_day", "node_id", "day_messages", "messages")
    )
