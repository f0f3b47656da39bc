"""DuckDB SQL equivalents of the queries in ``plans.live``, run as a single batch over the whole topic."""

from kerbwatch.plans.shared_sql import (
    MESSAGES,
    PINGS,
    STORED_READINGS,
    STREAMED_READINGS,
    floor_to,
)

ARCHIVED_MESSAGES = f"""
WITH {MESSAGES}
SELECT topic_partition, topic_offset, received_day, octet_length(value)::INT AS payload_bytes,
       ts, node_id, sensor_path, TRY_CAST(value_hrf AS FLOAT) AS value_hrf
FROM messages
"""

DELAYS_BY_ROUTE = f"""
WITH {MESSAGES}
SELECT {floor_to("received_ts", 3600)} AS received_hour,
       CASE WHEN ts IS NULL THEN 'no_time' WHEN delay < -300 THEN 'future' WHEN delay > 3600 THEN 'late'
            ELSE 'on_time' END AS route,
       count(*) AS messages, min(delay) AS min_delay, max(delay) AS max_delay
FROM (SELECT *, received_ts - ts AS delay FROM messages) GROUP BY ALL
"""

BLOCK_WINDOWS = f"""
WITH {STREAMED_READINGS}
SELECT cell_y, cell_x, sensor_measure, {floor_to("ts", 900)} AS window_ts,
       count(*) AS readings, avg(value_hrf) AS mean_value, max(value_hrf) AS max_value
FROM in_blocks GROUP BY ALL
"""

SLIDING_AIR_MEANS = f"""
WITH {STREAMED_READINGS},
windows AS (
    SELECT *, {floor_to("ts", 900)} - unnest([0, 900, 1800, 2700]) AS window_ts
    FROM located WHERE sensor_measure = 'pm2_5' AND community_area IS NOT NULL
)
SELECT community_area, window_ts, count(*) AS readings, avg(value_hrf) AS mean_value, round(mean_value, 6) > 35 AS poor
FROM windows GROUP BY community_area, window_ts
"""

DISTINCT_READINGS = f"""
WITH {MESSAGES}
SELECT DISTINCT ts, node_id, sensor_path, value_hrf FROM messages
WHERE ts IS NOT NULL AND node_id IS NOT NULL AND sensor_path IS NOT NULL
"""

LATEST_READINGS = f"""
WITH {MESSAGES}
SELECT node_id, sensor_path, ts, value_hrf FROM complete WHERE ts <= received_ts + 300
QUALIFY row_number() OVER (PARTITION BY node_id, sensor_path ORDER BY ts DESC, value_hrf DESC) = 1
"""

NODE_SESSIONS = f"""
WITH {MESSAGES},
gaps AS (
    SELECT node_id, ts, sensor_path, ts - lag(ts) OVER (PARTITION BY node_id ORDER BY ts) AS silence
    FROM messages WHERE ts IS NOT NULL AND node_id IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (silence >= 7200) OVER (PARTITION BY node_id ORDER BY ts) AS spell FROM gaps)
SELECT node_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS messages,
       count(DISTINCT sensor_path) AS sensor_count
FROM numbered GROUP BY node_id, spell
"""

AIR_ALERTS = f"""
WITH {STREAMED_READINGS},
dust AS (SELECT node_id, ts, max(value_hrf) AS level FROM streamed WHERE sensor_measure = 'pm2_5' GROUP BY ALL),
until_low AS (
    SELECT *, min(ts) FILTER (level < 25) OVER (PARTITION BY node_id ORDER BY ts DESC) AS cleared_ts FROM dust
),
raised AS (
    SELECT *, min(ts) FILTER (level > 35) OVER (PARTITION BY node_id, cleared_ts) AS raised_ts
    FROM until_low WHERE level >= 25
)
SELECT node_id, raised_ts, cleared_ts, count(*) AS points, max(level) AS peak
FROM raised WHERE ts >= raised_ts GROUP BY ALL
"""

DUST_HUMIDITY_PAIRS = f"""
WITH {STREAMED_READINGS},
damp AS (SELECT node_id, ts, max(value_hrf) AS level FROM streamed WHERE sensor_measure = 'humidity' GROUP BY ALL)
SELECT topic_partition, topic_offset, d.node_id, d.ts, value_hrf AS pm2_5,
       if(d.ts - h.ts <= 1800, h.ts, NULL) AS humidity_ts, if(d.ts - h.ts <= 1800, level, NULL) AS humidity
FROM (FROM streamed WHERE sensor_measure = 'pm2_5') d ASOF LEFT JOIN damp h ON h.node_id = d.node_id AND h.ts <= d.ts
"""

BASELINE_ANOMALIES = f"""
WITH {MESSAGES}, {STORED_READINGS},
baselines AS (
    SELECT vsn AS node_id, sensor_path, avg(value_hrf) AS base_mean, stddev_samp(value_hrf) AS base_std
    FROM usable GROUP BY ALL HAVING count(*) >= 30 AND count(DISTINCT value_hrf) > 1
)
SELECT topic_partition, topic_offset, node_id, sensor_path, ts, value_hrf, base_mean, base_std,
       (value_hrf - base_mean) / base_std AS z_score
FROM complete JOIN baselines USING (node_id, sensor_path) WHERE round(abs(z_score), 6) > 4
"""

RESIDENT_ALERTS = f"""
WITH {STREAMED_READINGS}, {PINGS}
SELECT resident_id, cell_y, cell_x, hour_ts, min(f.ts) AS first_ping_ts, max(value_hrf) AS peak
FROM fixes f JOIN in_blocks USING (cell_y, cell_x, hour_ts)
WHERE sensor_measure = 'pm2_5' AND value_hrf > 35
GROUP BY ALL
"""
