"""DuckDB reference queries for ``plans.storage``."""

from kerbwatch.plans.shared_sql import (
    CHUNK,
    DAY_TS,
    DIGEST,
    DIGEST_PATH,
    HOUR_TS,
    MESSAGES,
    number,
)

_STATISTICS = """count(value_hrf) AS readings, if(abs(avg(value_hrf)) <= 1e-9, 0, avg(value_hrf)) AS mean_value,
       min(value_hrf) AS min_value, max(value_hrf) AS max_value"""

EMPTY_TABLE_COLUMNS = """
SELECT table_name, column_name, ordinal_position::INT AS ordinal,
       replace(lower(data_type), 'varchar', 'string') AS data_type,
       table_name || '.' || column_name
           IN ('observations.ts', 'observations.sensor_path', 'sensors.sensor_path', 'nodes.node_id') AS required,
       0::BIGINT AS row_count
FROM information_schema.columns WHERE table_name IN ('observations', 'sensors', 'nodes')
"""

NODES_AFTER_INSERT = f"""
WITH {DIGEST}
SELECT *, false AS inserted FROM nodes
UNION ALL
SELECT node_id, vsn, lat, lon, NULL, description, true FROM installations
WHERE node_id IS NOT NULL AND node_id NOT IN (SELECT node_id FROM nodes)
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY line_no) = 1
"""

NODES_AFTER_UPSERT = f"""
WITH {DIGEST},
newest AS (
    FROM installations WHERE node_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY line_no DESC) = 1
),
merged AS (
    SELECT node_id, coalesce(i.vsn, n.vsn) AS vsn, coalesce(i.lat, n.lat) AS lat, coalesce(i.lon, n.lon) AS lon,
           community_area, coalesce(i.description, n.description) AS description
    FROM nodes n FULL JOIN newest i USING (node_id)
)
SELECT *, CASE WHEN node_id NOT IN (SELECT node_id FROM nodes) THEN 'inserted'
               WHEN node_id IN (SELECT node_id FROM (FROM merged EXCEPT FROM nodes)) THEN 'updated'
               ELSE 'unchanged' END AS change
FROM merged
"""

SENSORS_AFTER_INSERT = f"""
WITH incoming AS (
    SELECT *, {DIGEST_PATH} AS sensor_path, count(*) OVER (PARTITION BY {DIGEST_PATH}) AS listings FROM digest_sensors
)
SELECT *, false AS inserted FROM sensors
UNION ALL
SELECT sensor_path, NULL, NULL, hrf_unit, {number("hrf_minval", "DECIMAL(18,6)")},
       {number("hrf_maxval", "DECIMAL(18,6)")}, true
FROM incoming
QUALIFY NOT bool_or(sensor_path IS NULL OR listings > 1 OR sensor_path IN (SELECT sensor_path FROM sensors))
            OVER (PARTITION BY subsystem)
"""

ROW_COUNTS_AFTER_APPEND = f"""
WITH {MESSAGES},
afterwards AS (
    SELECT ts, vsn, sensor_path, value_hrf, hrf_unit, false AS is_new FROM observations
    UNION ALL
    SELECT ts, node_id, sensor_path, value_hrf, NULL, true FROM messages
    WHERE ts IS NOT NULL AND sensor_path IS NOT NULL
)
SELECT {CHUNK} AS chunk, sensor_path, count(*) AS row_count, count(*) FILTER (is_new) AS appended,
       count(vsn) AS with_vsn, count(value_hrf) AS with_value, count(hrf_unit) AS with_unit
FROM afterwards GROUP BY ALL
"""

CHUNKS = f"""
SELECT {CHUNK} AS chunk, {CHUNK} * 1800000 AS start_ts, count(*) AS row_count,
       min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT vsn) AS node_count
FROM observations GROUP BY ALL
"""

FACTS_IN_RANGE = "SELECT * FROM observations WHERE ts >= 1722578400 AND ts < 1722708000"

DEDUPLICATED_FACTS = """
SELECT *, count(*) AS copies FROM observations WHERE vsn IS NOT NULL GROUP BY ALL
UNION ALL
SELECT *, 1 FROM observations WHERE vsn IS NULL
"""

REPAIRED_FACTS = """
WITH unique_nodes AS (FROM nodes QUALIFY count(*) OVER (PARTITION BY vsn) = 1)
SELECT o.ts, o.vsn, o.sensor_path, o.value_hrf, coalesce(o.hrf_unit, s.hrf_unit) AS hrf_unit,
       coalesce(o.lat, round(n.lat, 2)::DOUBLE) AS lat, coalesce(o.lon, round(n.lon, 2)::DOUBLE) AS lon,
       coalesce(o.community_area, n.community_area) AS community_area
FROM observations o
LEFT JOIN unique_nodes n ON n.vsn = if(o.lat IS NULL AND o.lon IS NULL AND o.community_area IS NULL, o.vsn, NULL)
LEFT JOIN sensors s ON s.sensor_path = if(o.hrf_unit IS NULL, o.sensor_path, NULL)
WHERE s.hrf_unit IS NOT NULL OR n.lat IS NOT NULL OR n.lon IS NOT NULL OR n.community_area IS NOT NULL
"""

EXPIRED_DAYS = f"""
SELECT {CHUNK} AS chunk, {DAY_TS} AS day_ts, community_area, sensor_path, count(*) AS row_count, {_STATISTICS}
FROM (SELECT * REPLACE (if(isfinite(value_hrf), value_hrf, NULL) AS value_hrf) FROM observations)
WHERE ({CHUNK} + 1) * 1800000 <= 1722643200
GROUP BY ALL
"""

REFRESHED_ROLLUP_HOURS = f"""
WITH {MESSAGES},
together AS (
    SELECT ts, vsn, sensor_path, value_hrf, false AS is_new FROM observations
    WHERE vsn IS NOT NULL AND isfinite(value_hrf)
    UNION ALL
    SELECT ts, node_id, sensor_path, value_hrf, true FROM complete
)
SELECT vsn, sensor_path, {HOUR_TS} AS hour_ts, {_STATISTICS}, if(bool_and(is_new), 'inserted', 'updated') AS change
FROM together GROUP BY ALL HAVING bool_or(is_new)
"""
