"""Streaming queries that archive every message using Spark's built-in exactly-once file sink."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from kerbwatch import schemas
from kerbwatch.functions.numbers import to_single_precision
from kerbwatch.functions.times import (
    HOUR,
    MINUTE,
    period_start,
    seconds_between,
    utc_date,
)
from kerbwatch.ingest import messages
from kerbwatch.streaming.batches import Schedule

CLOCK_SKEW_TOLERANCE = 5 * MINUTE
LATENESS_THRESHOLD = HOUR

_PARSED_SCHEMA = f"{schemas.MESSAGES}, ts bigint, node_id string, sensor_path string"


def arrival_delay_seconds() -> Column:
    """Return the seconds from event time to arrival in the topic; negative if the node's clock runs ahead."""
    return seconds_between("ts", unix_seconds("received_at"))


class TopicArchive:
    """Archives raw payloads and parsed fields beyond the topic's retention period, partitioned by arrival date."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(self, topic_messages: DataFrame, schedule: Schedule) -> StreamingQuery:
        parsed = messages.parse(topic_messages).withColumns(
            {
                "value_hrf": to_single_precision("value_hrf"),
                "payload_bytes": length("value"),
                "received_day": utc_date("received_at"),
            }
        )
        return schedule.writer(parsed.drop("reason")).start(
            self.path, "parquet", partitionBy="received_day"
        )

    def read(self) -> DataFrame:
        schema = (
            f"{_PARSED_SCHEMA}, value_hrf float, payload_bytes int, received_day date"
        )
        return self.spark.read.schema(schema).parquet(self.path)


class LatenessRouter:
    """Routes each message to a partition by arrival delay: on_time, late, future or no_time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(self, topic_messages: DataFrame, schedule: Schedule) -> StreamingQuery:
        route = (
            when(col("delay").isNull(), "no_time")
            .when(col("delay") < -CLOCK_SKEW_TOLERANCE, "future")
            .when(col("delay") > LATENESS_THRESHOLD, "late")
            .otherwise("on_time")
        )
        routed = (
            messages.parse(topic_messages)
            .withColumn("delay", arrival_delay_seconds())
            .withColumn("route", route)
        )
        return schedule.writer(routed.drop("reason")).start(
            self.path, "parquet", partitionBy="route"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(
            f"{_PARSED_SCHEMA}, value_hrf double, delay bigint, route string"
        ).parquet(self.path)

    def report(self) -> DataFrame:
        """Return the message count and minimum and maximum delay per arrival hour and route."""
        return (
            self.read()
            .groupBy(
                period_start(unix_seconds("received_at"), HOUR).alias("received_hour"),
                "route",
            )
            .agg(
                count("*").alias("messages"),
                F.min("delay").alias("min_delay"),
                F.max("delay").alias("max_delay"),
            )
        )
