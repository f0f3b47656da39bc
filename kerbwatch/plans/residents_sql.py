"""DuckDB reference queries for ``plans.residents``."""

from kerbwatch.plans.shared_sql import PINGS, STORED_READINGS

DAILY_EXPOSURE = f"""
WITH {STORED_READINGS}, {PINGS},
levels AS (SELECT cell_y, cell_x, hour_ts, sensor_measure, avg(value_hrf) AS level FROM placed GROUP BY ALL),
stays AS (
    SELECT *, least(coalesce(lead(ts) OVER (PARTITION BY resident_id ORDER BY ts) - ts, 0), 600) AS seconds
    FROM positions
)
SELECT resident_id, day_ts, sensor_measure, sum(seconds)::BIGINT AS tracked_seconds,
       sum(if(level IS NULL, 0, seconds))::BIGINT AS covered_seconds,
       if(covered_seconds > 0, sum(level * seconds / 3600), NULL) AS dose, dose / (covered_seconds / 3600) AS mean_level
FROM (SELECT *, unnest(['pm2_5', 'no2', 'o3']) AS sensor_measure FROM stays)
LEFT JOIN levels USING (cell_y, cell_x, hour_ts, sensor_measure)
GROUP BY resident_id, day_ts, sensor_measure
"""

TRIPS = f"""
WITH {STORED_READINGS}, {PINGS},
gaps AS (
    SELECT *, ts - lag(ts) OVER trace AS since, lead(ts) OVER trace - ts AS until
    FROM positions WINDOW trace AS (PARTITION BY resident_id ORDER BY ts)
),
numbered AS (SELECT *, count(*) FILTER (since > 600) OVER (PARTITION BY resident_id ORDER BY ts) AS trip FROM gaps)
SELECT resident_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pings,
       count(DISTINCT (cell_y, cell_x)) AS blocks, max(level) AS peak_level,
       coalesce(sum(level * until / 3600) FILTER (until <= 600), 0) AS dose
FROM numbered LEFT JOIN block_dust USING (cell_y, cell_x, hour_ts)
GROUP BY resident_id, trip
"""

NEAREST_READINGS = f"""
WITH {STORED_READINGS}, {PINGS},
dust AS (
    SELECT *, hour_ts + unnest([0, 3600]) AS valid_hour FROM placed WHERE sensor_measure = 'pm2_5' AND vsn IS NOT NULL
),
best AS (
    SELECT resident_id, p.ts, vsn, d.ts AS reading_ts, value_hrf
    FROM positions p JOIN dust d ON valid_hour = p.hour_ts
    WHERE p.ts - d.ts BETWEEN 0 AND 3600 AND abs(p.cell_y - d.cell_y) <= 1 AND abs(p.cell_x - d.cell_x) <= 1
    QUALIFY 1 = row_number() OVER (
        PARTITION BY resident_id, p.ts
        ORDER BY abs(p.cell_y - d.cell_y) + abs(p.cell_x - d.cell_x), d.ts DESC, vsn, value_hrf DESC
    )
)
SELECT resident_id, ts, vsn, reading_ts, value_hrf FROM positions LEFT JOIN best USING (resident_id, ts)
"""

BLOCK_VISITS = f"""
WITH {STORED_READINGS}, {PINGS}
SELECT cell_y, cell_x, day_ts, count(*) AS visits, count(*) FILTER (round(level, 6) > 35) AS poor_visits,
       count(*) FILTER (level IS NULL) AS unmeasured_visits, count(DISTINCT resident_id) AS residents,
       count(DISTINCT resident_id) FILTER (round(level, 6) > 35) AS exposed_residents
FROM (SELECT DISTINCT resident_id, cell_y, cell_x, hour_ts, day_ts FROM pings)
LEFT JOIN block_dust USING (cell_y, cell_x, hour_ts)
GROUP BY ALL
"""
