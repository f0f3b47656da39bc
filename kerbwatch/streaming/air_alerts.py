"""Air quality alerts per node, using hysteresis to prevent flapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, last, struct, when

from kerbwatch.analytics.readings import PM25, POOR_AIR_THRESHOLD, filter_valid_readings
from kerbwatch.functions.columns import all_not_null
from kerbwatch.functions.times import DAY, hour_start
from kerbwatch.ingest.enrichment import Dimension
from kerbwatch.operators.joins import lookup_join
from kerbwatch.streaming.job import StreamingJob, get_batch_hours, read_hours
from kerbwatch.warehouse.catalog import Warehouse
from kerbwatch.warehouse.loads import Load
from kerbwatch.warehouse.table import MergeSpec, Slicing

RECOVERY_THRESHOLD = 25.0

_NODE_HOUR_KEY = ("node_id", "hour_ts")
_EPISODE_FIELDS = {
    "first_ts": "bigint",
    "raised_ts": "bigint",
    "cleared_ts": "bigint",
    "points": "bigint",
    "raised_points": "bigint",
    "peak": "double",
    "opens_hour": "boolean",
}
# An episode between two low values is already a complete alert; episodes at hour boundaries are merged.
_ALERTS_SQL = """
WITH spells AS (
    SELECT node_id, inline(spells) FROM {hours}
), ends AS (
    SELECT *, max(cleared_ts) OVER earlier AS last_low,
           last(CASE WHEN cleared_ts IS NOT NULL THEN false WHEN raised_ts IS NOT NULL THEN true END, true)
               OVER earlier AS was_open
    FROM spells WHERE opens_hour OR cleared_ts IS NULL
    WINDOW earlier AS (PARTITION BY node_id ORDER BY first_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT node_id, raised_ts, cleared_ts, raised_points AS points, peak
FROM spells WHERE NOT opens_hour AND cleared_ts IS NOT NULL
UNION ALL
SELECT node_id, min(raised_ts) AS raised_ts, max(cleared_ts) AS cleared_ts,
       sum(if(was_open, points, raised_points)) AS points, max(peak) AS peak
FROM ends GROUP BY node_id, last_low HAVING count(ends.raised_ts) > 0
"""


class AirAlerts(StreamingJob):
    """Raises an alert when PM2.5 exceeds ``raise_above`` and clears it at the next value below ``clear_below``.

    A late reading can split or extend any past alert, so all points are retained. To avoid a full
    rescan, each node-hour is summarized as episodes delimited by low values. A batch recomputes
    only the affected hours, and the ``air_alerts`` view merges episodes across hours.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        sensors: Dimension,
        raise_above: float = POOR_AIR_THRESHOLD,
        clear_below: float = RECOVERY_THRESHOLD,
        slice_seconds: int = DAY,
    ):
        self.sensors = sensors
        self.raise_above = raise_above
        self.clear_below = clear_below
        self.points = warehouse.table(
            "air_alert_points",
            "node_id string, ts bigint, value_hrf double",
            Slicing("ts", slice_seconds),
        )
        episode_schema = ", ".join(
            f"{name}: {data_type}" for name, data_type in _EPISODE_FIELDS.items()
        )
        self.hours = warehouse.table(
            "air_alert_hours",
            f"node_id string, hour_ts bigint, readings bigint, spells array<struct<{episode_schema}>>",
            Slicing("hour_ts", slice_seconds),
            # Readings are append-only, so the version of an hour with the highest count is the latest.
            fold=MergeSpec(
                _NODE_HOUR_KEY,
                {"readings": "max(readings)", "spells": "max_by(spells, readings)"},
            ),
        )
        self._alerts = warehouse.view("air_alerts", _ALERTS_SQL, hours=self.hours)

    def apply(self, batch: DataFrame, load: Load) -> None:
        pm25_readings = filter_valid_readings(batch, self.sensors(), PM25)
        self.points.append_batch(pm25_readings, load)
        if hours := get_batch_hours(pm25_readings):
            affected_keys = pm25_readings.select("node_id", hour_start()).distinct()
            points = read_hours(self.points, hours).select("*", hour_start())
            self.hours.append_batch(
                self._condensed(
                    lookup_join(points, affected_keys, _NODE_HOUR_KEY, "left_semi")
                ),
                load,
            )

    def read(self) -> DataFrame:
        return self._alerts()

    def _condensed(self, points: DataFrame) -> DataFrame:
        """Aggregate each node-hour into episodes, splitting after every value below ``clear_below``.

        Episodes that never exceed ``raise_above`` are dropped, except the first, which may continue an open alert.
        """
        value = col("value_hrf")
        is_low = value < self.clear_below
        window = Window.partitionBy(*_NODE_HOUR_KEY).orderBy("ts")
        last_low_ts = F.max(when(is_low, col("ts"))).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        alert_signal = when(is_low, False).when(value > self.raise_above, True)
        is_open = last(alert_signal, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        episode = when(
            col("opens_hour") | all_not_null("raised_ts"), struct(*_EPISODE_FIELDS)
        )
        return (
            points.groupBy(*_NODE_HOUR_KEY, "ts")
            .agg(F.max(value).alias("value_hrf"), count("*").alias("readings"))
            .withColumns({"last_low": last_low_ts, "is_open": is_open})
            .groupBy(*_NODE_HOUR_KEY, "last_low")
            .agg(
                F.sum("readings").alias("readings"),
                F.min("ts").alias("first_ts"),
                F.min(when(col("is_open"), col("ts"))).alias("raised_ts"),
                F.max(when(is_low, col("ts"))).alias("cleared_ts"),
                count_if(~is_low).alias("points"),
                count_if("is_open").alias("raised_points"),
                F.max(value).alias("peak"),
            )
            .withColumn("opens_hour", col("last_low").isNull())
            .groupBy(*_NODE_HOUR_KEY)
            .agg(
                F.sum("readings").alias("readings"),
                collect_list(episode).alias("spells"),
            )
        )
