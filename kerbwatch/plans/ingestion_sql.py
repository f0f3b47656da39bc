"""DuckDB SQL equivalents of the queries in ``plans.ingestion``."""

from kerbwatch.plans.shared_sql import (
    API_READINGS,
    IS_AIR_QUALITY,
    MESSAGES,
    epoch_seconds,
    facts,
    number,
)

_AIR_READINGS = f"SELECT * FROM messages WHERE ts IS NOT NULL AND {IS_AIR_QUALITY}"
_AFTER_CURSOR = "micros > epoch_us(TIMESTAMP '2024-08-07 02:00:00')"

AIR_QUALITY_FACTS = f"WITH {MESSAGES} {facts(_AIR_READINGS)}"

FACTS_OF_ALL_SENSORS = f"""
WITH {MESSAGES}
{facts("SELECT * FROM messages WHERE ts IS NOT NULL AND sensor_path IS NOT NULL", vsn="r.node_id")}
"""

FACT_COUNTS_WITH_LATE_NODES = f"""
WITH {MESSAGES},
known AS (
    SELECT vsn, false AS is_new FROM nodes
    UNION ALL
    SELECT vsn, true FROM digest_nodes
    WHERE node_id IS NOT NULL AND node_id NOT IN (SELECT node_id FROM nodes)
    QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY line_no) = 1
)
SELECT vsn, sensor_path, count(*) AS facts, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({_AIR_READINGS}) r
LEFT JOIN known ON vsn = r.node_id AND (NOT is_new OR received_ts >= epoch(TIMESTAMP '2024-08-06'))
GROUP BY ALL
"""

MESSAGES_AFTER_CURSOR = f"""
WITH {API_READINGS}
SELECT ts, node_id, sensor_path, value_hrf, max(ts) OVER () AS cursor_ts FROM project_readings WHERE {_AFTER_CURSOR}
"""

MESSAGES_OF_LAST_HOUR = f"""
WITH {API_READINGS},
lookback AS (SELECT ({epoch_seconds("max(fetched_at)")} - 3600) * 1000000 AS start_micros FROM api_pages)
SELECT node_id, strftime(make_timestamp(start_micros), '%Y-%m-%dT%H:%M:%S') AS start_cursor,
       count(*) AS messages, min(ts) AS first_ts, max(ts) AS last_ts
FROM project_readings JOIN lookback ON micros > start_micros
GROUP BY ALL
"""

LOG_OF_SCHEDULED_RUNS = f"""
WITH {API_READINGS},
runs AS (SELECT 1722988800 + 21600 * range AS run_ts FROM range(5)),
landed AS (
    SELECT page_id, coalesce(min(run_ts), 1722988800 + 4 * 21600) AS run_ts
    FROM api_pages LEFT JOIN runs ON run_ts * 1000000 >= epoch_us(fetched_at) GROUP BY page_id
),
offered AS (FROM project_readings JOIN landed USING (page_id)),
cursors AS (
    SELECT r.run_ts, greatest(1722985200000000, max(micros)) AS start
    FROM runs r LEFT JOIN offered o ON o.run_ts < r.run_ts GROUP BY ALL
)
SELECT run_ts, start // 1000000 AS cursor_before, greatest(start, max(micros)) // 1000000 AS cursor_after,
       (SELECT count(*) FROM landed l WHERE l.run_ts = c.run_ts) AS pages,
       count(*) FILTER (micros > start) AS messages, count(DISTINCT node_id) FILTER (micros > start) AS nodes,
       count(*) FILTER (micros <= start) AS skipped
FROM cursors c LEFT JOIN offered USING (run_ts) GROUP BY run_ts, start
"""

MESSAGES_OF_ALL_PAGES = f"WITH {API_READINGS} SELECT ts, node_id, sensor_path, value_hrf FROM project_readings"

FACTS_OF_PAGES = f"""
WITH {API_READINGS},
published AS (
    SELECT ts, node_id, sensor_path, {number("value_hrf")} AS value_hrf
    FROM project_readings WHERE {_AFTER_CURSOR} AND {IS_AIR_QUALITY}
)
{facts("FROM published")}
"""

REJECTED_MESSAGES = f"""
WITH {MESSAGES}
SELECT topic_partition, topic_offset,
       CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'malformed'
            WHEN ts_text IS NULL THEN 'missing_ts'
            WHEN ts IS NULL THEN 'bad_ts'
            ELSE 'missing_path' END AS reason
FROM messages WHERE ts IS NULL OR sensor_path IS NULL
"""

CURSOR_PER_PAGE = f"""
WITH {API_READINGS},
newest AS (
    SELECT page_id, fetched_at, max(ts) AS newest_ts FROM api_pages LEFT JOIN api_readings USING (page_id) GROUP BY ALL
),
cursors AS (
    SELECT page_id,
           greatest(1722988800, max(newest_ts) OVER (fetched ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
               AS cursor_before,
           greatest(1722988800, max(newest_ts) OVER fetched) AS cursor_after
    FROM newest WINDOW fetched AS (ORDER BY fetched_at, page_id)
)
SELECT page_id, cursor_before, cursor_after, count(*) FILTER (ts > cursor_before) AS fresh,
       count(*) FILTER (ts = cursor_before) AS tied, count(*) FILTER (ts < cursor_before) AS behind
FROM cursors LEFT JOIN api_readings USING (page_id)
GROUP BY ALL
"""

READINGS_IN_TIME_ORDER = f"""
WITH {API_READINGS}
SELECT page_id, item_no, ts, node_id AS node_vsn, sensor_path,
       row_number() OVER (ORDER BY ts, page_id, item_no) AS seq, (seq - 1) // 5000 + 1 AS out_page
FROM api_readings
"""

UNRESOLVED_KEYS = f"""
WITH {MESSAGES},
uses AS (
    SELECT 'node' AS kind, node_id AS key_value, ts, (SELECT count(*) FROM nodes n WHERE n.vsn = m.node_id) AS matches
    FROM messages m
    UNION ALL
    SELECT 'sensor', sensor_path, ts, (SELECT count(*) FROM sensors s WHERE s.sensor_path = m.sensor_path)
    FROM messages m
)
SELECT if(matches = 0, 'unknown_' || kind, 'shared_vsn') AS problem, key_value, matches,
       count(*) AS messages, min(ts) AS first_ts, max(ts) AS last_ts
FROM uses WHERE ts IS NOT NULL AND key_value IS NOT NULL AND matches <> 1
GROUP BY ALL
"""
