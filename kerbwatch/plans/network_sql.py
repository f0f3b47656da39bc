"""DuckDB reference queries for ``plans.network``."""

from kerbwatch.plans.shared_sql import (
    DAY_TS,
    OLDER_READINGS,
    STORED_READINGS,
    zero_if_tiny,
)

_POINTS = """
series AS (
    SELECT vsn, sensor_path, ts, max(value_hrf) AS value_hrf FROM observations
    WHERE vsn IS NOT NULL AND isfinite(value_hrf) GROUP BY ALL
)"""
_SERIES_WINDOW = "PARTITION BY vsn, sensor_path ORDER BY ts"

OUTAGES = """
WITH gaps AS (
    SELECT vsn, ts AS last_seen, lead(ts) OVER (PARTITION BY vsn ORDER BY ts) AS back_at, back_at - ts AS gap_seconds
    FROM (SELECT DISTINCT vsn, ts FROM observations WHERE vsn IS NOT NULL)
),
usual AS (
    SELECT vsn, list(gap_seconds ORDER BY gap_seconds)[(count(*) + 1) // 2] AS usual_gap
    FROM gaps WHERE gap_seconds IS NOT NULL GROUP BY vsn
)
FROM gaps JOIN usual USING (vsn) WHERE gap_seconds > 7200
"""

COMPLETENESS = f"""
WITH {STORED_READINGS},
sent AS (
    SELECT vsn, sensor_path, {DAY_TS} AS day_ts, count(*) AS readings FROM observations WHERE vsn IS NOT NULL
    GROUP BY ALL
)
SELECT sent.*, count(ts) AS usable, count(DISTINCT hour_ts)::INT AS usable_hours,
       count(DISTINCT hour_ts) >= 18 AS complete
FROM sent LEFT JOIN usable USING (vsn, sensor_path, day_ts) GROUP BY ALL
"""

NODE_LOCATION_PERIODS = """
WITH moments AS (
    SELECT vsn, ts, ts < epoch(DATE '2010-01-01') OR ts >= 2 ** 31 AS wrong_clock,
           min([round(lat * 100)::INT, round(lon * 100)::INT]) AS block
    FROM observations WHERE vsn IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY ALL
),
changes AS (SELECT *, block <> lag(block) OVER (PARTITION BY vsn, wrong_clock ORDER BY ts) AS moved FROM moments),
numbered AS (SELECT *, count(*) FILTER (moved) OVER (PARTITION BY vsn, wrong_clock ORDER BY ts) AS moves FROM changes)
SELECT vsn, min(ts) AS start_ts, block[1] AS cell_y, block[2] AS cell_x, max(ts) AS end_ts,
       moves > 0 AND NOT wrong_clock AS moved_here, wrong_clock
FROM numbered GROUP BY vsn, wrong_clock, moves, block
"""

STUCK_RUNS = f"""
WITH {_POINTS},
changes AS (SELECT *, value_hrf <> lag(value_hrf) OVER ({_SERIES_WINDOW}) AS changed FROM series),
runs AS (SELECT *, count(*) FILTER (changed) OVER ({_SERIES_WINDOW}) AS run FROM changes)
SELECT vsn, sensor_path, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS points, max(value_hrf) AS value_hrf
FROM runs GROUP BY vsn, sensor_path, run HAVING count(*) >= 6 AND max(ts) - min(ts) >= 21600
"""

SPIKES = f"""
WITH {_POINTS},
surrounded AS (
    SELECT *, list(value_hrf) OVER ({_SERIES_WINDOW} ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS around FROM series
),
centred AS (SELECT *, list_sort(around)[4] AS local_median FROM surrounded WHERE len(around) = 7),
spread AS (SELECT *, list_sort([abs(v - local_median) FOR v IN around])[4] AS local_spread FROM centred)
SELECT * EXCLUDE (around) FROM spread WHERE round(abs(value_hrf - local_median) - 6 * local_spread, 6) > 5
"""

THERMOMETER_BIAS = f"""
WITH {STORED_READINGS},
means AS (
    SELECT vsn, cell_y, cell_x, hour_ts, avg(value_hrf) AS level FROM placed WHERE sensor_measure = 'temperature'
    GROUP BY ALL
),
compared AS (
    SELECT s.*, median(p.level) AS peer_level
    FROM means s JOIN means p USING (hour_ts)
    WHERE p.vsn <> s.vsn AND abs(p.cell_y - s.cell_y) <= 1 AND abs(p.cell_x - s.cell_x) <= 1
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT vsn, count(*) AS samples, avg(level) AS own_mean, avg(peer_level) AS peer_mean,
       round(abs(own_mean - peer_mean), 6) > 4 AS suspect
FROM compared GROUP BY vsn
"""

SENSOR_DRIFT = f"""
WITH {OLDER_READINGS},
samples AS (
    SELECT vsn, sensor_path, cell_y, cell_x, hour_ts, day, avg(value_hrf) AS level FROM older_placed GROUP BY ALL
),
compared AS (
    SELECT s.*, median(p.level) AS peer
    FROM samples s JOIN samples p USING (sensor_path, hour_ts)
    WHERE p.vsn <> s.vsn AND abs(p.cell_y - s.cell_y) <= 1 AND abs(p.cell_x - s.cell_x) <= 1
    GROUP BY ALL HAVING count(*) >= 2
),
offsets AS (
    SELECT vsn, sensor_path, floor((day + 3) / 7) AS week, median(level - peer) AS gap FROM compared
    GROUP BY ALL HAVING count(*) >= 5
),
changes AS (
    SELECT vsn, sensor_path, a.week, b.week - a.week AS elapsed, {zero_if_tiny("b.gap - a.gap")} AS change
    FROM offsets a JOIN offsets b USING (vsn, sensor_path) WHERE b.week > a.week
),
drifts AS (
    SELECT vsn, sensor_path, count(DISTINCT week) + 1 AS weeks, median(change / elapsed) AS drift_per_week,
           avg(sign(change)) AS steadiness
    FROM changes GROUP BY ALL
)
SELECT *, abs(steadiness) >= 0.5 AND abs(drift_per_week) - abs(peer_level) / 100 > 1e-9 AS drifting
FROM drifts
JOIN (SELECT vsn, sensor_path, median(peer) AS peer_level FROM compared GROUP BY ALL) USING (vsn, sensor_path)
WHERE weeks >= 4
"""

EQUIPMENT_CHECK = r"""
WITH counted AS (
    SELECT node_id, coalesce(regexp_extract(description, '\[([^\]]*)\]', 1), '') AS letters,
           count(*) FILTER (subsystem = 'chemsense') AS chemical_readings,
           count(*) FILTER (subsystem = 'alphasense') AS optical_readings,
           count(*) FILTER (subsystem = 'dustbox') AS dustbox_readings
    FROM nodes LEFT JOIN digest_readings USING (node_id) GROUP BY ALL
)
SELECT node_id, contains(letters, 'C') AS has_chemical, contains(letters, 'A') AS has_optical,
       contains(letters, 'P') AS has_dustbox, chemical_readings, optical_readings, dustbox_readings,
       [has_chemical, has_optical, has_dustbox]
           <> [chemical_readings > 0, optical_readings > 0, dustbox_readings > 0] AS mismatch
FROM counted
"""

HOURLY_SERIES = f"""
WITH {STORED_READINGS},
hours AS (
    SELECT vsn, sensor_path, hour_ts, avg(value_hrf) AS hour_value, count(*) AS readings FROM usable
    WHERE vsn IS NOT NULL GROUP BY ALL
),
gaps AS (
    SELECT *, lead(hour_ts) OVER later AS next_ts, lead(hour_value) OVER later AS next_value
    FROM hours WINDOW later AS (PARTITION BY vsn, sensor_path ORDER BY hour_ts)
),
missing AS (
    SELECT *, unnest(range(hour_ts + 3600, next_ts, 3600)) AS missing_ts FROM gaps WHERE next_ts - hour_ts <= 7 * 3600
)
SELECT *, false AS filled FROM hours
UNION ALL
SELECT vsn, sensor_path, missing_ts,
       hour_value + (next_value - hour_value) * (missing_ts - hour_ts) / (next_ts - hour_ts), 0, true
FROM missing
"""
