"""Current network status: the latest reading per sensor and the uptime sessions of each node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from kerbwatch.functions.columns import all_not_null
from kerbwatch.functions.times import DAY, HOUR, period_number
from kerbwatch.ingest import messages
from kerbwatch.schemas import READING_COLUMNS
from kerbwatch.streaming.archive import CLOCK_SKEW_TOLERANCE, arrival_delay_seconds
from kerbwatch.streaming.job import StreamingJob
from kerbwatch.warehouse.catalog import Warehouse
from kerbwatch.warehouse.loads import Load
from kerbwatch.warehouse.table import MergeSpec, Slicing

SESSION_GAP = 2 * HOUR


class LatestReadings(StreamingJob):
    """Track the latest value per node and sensor.

    Future-dated readings are dropped because they would block subsequent updates to the row.
    """

    NEWEST = MergeSpec(
        ("node_id", "sensor_path"),
        {"ts": "max(ts)", "value_hrf": "max(struct(ts, value_hrf)).value_hrf"},
    )

    def __init__(self, warehouse: Warehouse):
        schema = "node_id string, sensor_path string, ts bigint, value_hrf double"
        self.table = warehouse.table("latest_readings", schema, fold=self.NEWEST)

    def prepare(self, topic_messages: DataFrame) -> DataFrame:
        return (
            messages.parse_complete_readings(topic_messages)
            .filter(arrival_delay_seconds() >= -CLOCK_SKEW_TOLERANCE)
            .select(*READING_COLUMNS)
        )

    def apply(self, batch_df: DataFrame, load: Load) -> None:
        self.table.append_batch(self.NEWEST(batch_df), load)

    def read(self) -> DataFrame:
        return self.table.read()


class NodeSessions(StreamingJob):
    """Sessionize each node's messages, ending a session after at least ``gap_seconds`` of inactivity.

    Messages in the same gap-sized time bucket (``stretch``) always belong to one session, so only
    one partial aggregate per node, bucket and sensor is stored. The ``node_sessions`` view merges
    the buckets into sessions.
    """

    PIECES = MergeSpec(
        ("node_id", "stretch", "sensor_path"),
        {
            "start_ts": "min(start_ts)",
            "end_ts": "max(end_ts)",
            "messages": "sum(messages)",
        },
    )

    def __init__(
        self,
        warehouse: Warehouse,
        gap_seconds: int = SESSION_GAP,
        slice_seconds: int = DAY,
    ):
        self.gap = gap_seconds
        self.pieces = warehouse.table(
            "session_pieces",
            "node_id string, stretch bigint, sensor_path string, start_ts bigint, end_ts bigint, messages bigint",
            Slicing("start_ts", slice_seconds),
            fold=self.PIECES,
        )
        self._sessions = warehouse.view(
            "node_sessions",
            f"""
            WITH stretches AS (
                SELECT node_id, stretch, min(start_ts) AS start_ts, max(end_ts) AS end_ts
                FROM {{pieces}} GROUP BY node_id, stretch
            ), silences AS (
                SELECT *, lag(end_ts) OVER (PARTITION BY node_id ORDER BY stretch) AS heard_until FROM stretches
            ), numbered AS (
                SELECT node_id, stretch, count_if(start_ts >= try_add(heard_until, {gap_seconds:d}))
                           OVER (PARTITION BY node_id ORDER BY stretch) AS session
                FROM silences
            )
            SELECT node_id, min(start_ts) AS start_ts, max(end_ts) AS end_ts, sum(messages) AS messages,
                   count(DISTINCT sensor_path) AS sensor_count
            FROM {{pieces}} JOIN numbered USING (node_id, stretch) GROUP BY node_id, session
            """,
            pieces=self.pieces,
        )

    def prepare(self, topic_messages: DataFrame) -> DataFrame:
        return (
            messages.parse(topic_messages)
            .filter(all_not_null("ts", "node_id"))
            .select("ts", "node_id", "sensor_path")
        )

    def apply(self, batch_df: DataFrame, load: Load) -> None:
        partial_sessions = batch_df.groupBy(
            "node_id", period_number("ts", self.gap).alias("stretch"), "sensor_path"
        ).agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("messages"),
        )
        self.pieces.append_batch(partial_sessions, load)

    def read(self) -> DataFrame:
        return self._sessions()
