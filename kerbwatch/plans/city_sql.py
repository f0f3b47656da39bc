"""DuckDB SQL equivalents of the queries in ``plans.city``."""

from kerbwatch.plans.shared_sql import OLDER_READINGS, STORED_READINGS, zero_if_tiny

_SUMMARY = "avg(value_hrf) AS mean_value, min(value_hrf) AS min_value, max(value_hrf) AS max_value"
_WIDE_COLUMNS = ", ".join(
    f"avg(value_hrf) FILTER (sensor_measure = '{measure}') AS {measure}"
    for measure in (
        "temperature",
        "humidity",
        "pm2_5",
        "pm10",
        "co",
        "no2",
        "o3",
        "noise",
        "vehicles",
    )
)
_BLOCK_TEMPERATURES = """
daily AS (
    SELECT day_ts, cell_y, cell_x, avg(value_hrf) AS block_mean FROM placed WHERE sensor_measure = 'temperature'
    GROUP BY ALL
),
blocks AS MATERIALIZED (
    SELECT *, round(block_mean - avg(block_mean) OVER (PARTITION BY day_ts), 6) AS excess FROM daily
)"""

BLOCK_CONDITIONS = f"""
WITH {STORED_READINGS}
SELECT cell_y, cell_x, hour_ts, sensor_measure, count(*) AS readings, count(DISTINCT vsn) AS node_count, {_SUMMARY}
FROM placed GROUP BY ALL
"""

AREA_ROLLUP = f"""
WITH {STORED_READINGS}
SELECT ['area_day', 'area', 'day', 'city'][grouping(community_area, day_ts) + 1] AS level,
       sensor_measure, community_area, day_ts, count(*) AS readings, {_SUMMARY}
FROM usable GROUP BY sensor_measure, CUBE (community_area, day_ts)
"""

NODE_HOURS = f"""
WITH {STORED_READINGS}
SELECT vsn, hour_ts, count(*) AS readings, {_WIDE_COLUMNS}
FROM usable
WHERE vsn IS NOT NULL
  AND sensor_measure IN ('temperature', 'humidity', 'pm2_5', 'pm10', 'co', 'no2', 'o3', 'noise', 'vehicles')
GROUP BY ALL
"""

EXCEEDANCE_RANKING = f"""
WITH {STORED_READINGS},
areas AS (
    SELECT sensor_measure, day_ts, community_area, count(*) AS readings,
           count(*) FILTER (value_hrf > if(sensor_measure = 'noise', 65, 35)) AS exceeding,
           exceeding / readings AS share, max(value_hrf) AS peak
    FROM usable WHERE sensor_measure IN ('pm2_5', 'noise') AND community_area IS NOT NULL
    GROUP BY sensor_measure, day_ts, community_area
)
SELECT *, rank() OVER (PARTITION BY sensor_measure, day_ts ORDER BY share DESC) AS area_rank
FROM areas WHERE exceeding > 0
"""

NOISE_LEVELS = f"""
WITH {STORED_READINGS}
SELECT cell_y, cell_x, day_ts, if(ts - day_ts >= 7 * 3600 AND ts - day_ts < 22 * 3600, 'day', 'night') AS period,
       count(*) AS readings, 10 * log10(avg(pow(10, value_hrf / 10))) AS leq,
       list(value_hrf ORDER BY value_hrf)[(count(*) + 9) // 10] AS background,
       list(value_hrf ORDER BY value_hrf)[(9 * count(*) + 9) // 10] AS loud
FROM placed WHERE sensor_measure = 'noise' GROUP BY ALL
"""

CONGESTION_PROFILE = f"""
WITH {STORED_READINGS},
hours AS (
    SELECT cell_y, cell_x, isodow(make_timestamp(ts * 1000000)) >= 6 AS weekend,
           ((ts - day_ts) // 3600)::INT AS hour_of_day, count(*) AS readings, avg(value_hrf) AS mean_vehicles
    FROM placed WHERE sensor_measure = 'vehicles' GROUP BY ALL
)
SELECT *, mean_vehicles / nullif(avg(mean_vehicles) OVER profile, 0) AS load_ratio,
       row_number() OVER (profile ORDER BY round(mean_vehicles, 6) DESC, hour_of_day) = 1 AS is_peak
FROM hours WINDOW profile AS (PARTITION BY cell_y, cell_x, weekend)
"""

LIVABILITY = f"""
WITH {STORED_READINGS},
levels AS (
    SELECT cell_y, cell_x, sensor_measure, round(avg(value_hrf), 6) AS level FROM placed
    WHERE sensor_measure IN ('temperature', 'pm2_5', 'noise', 'vehicles') GROUP BY ALL
),
standings AS (
    SELECT *, (rank() OVER (measure ORDER BY level) - 1) / count(*) OVER measure AS standing
    FROM levels WINDOW measure AS (PARTITION BY sensor_measure)
)
SELECT cell_y, cell_x, max(standing) FILTER (sensor_measure = 'temperature') AS heat,
       max(standing) FILTER (sensor_measure = 'pm2_5') AS air, max(standing) FILTER (sensor_measure = 'noise') AS noise,
       max(standing) FILTER (sensor_measure = 'vehicles') AS congestion, avg(standing) AS burden
FROM standings GROUP BY ALL
"""

CORRELATIONS = f"""
WITH {STORED_READINGS},
means AS (
    SELECT community_area, hour_ts, sensor_measure, avg(value_hrf) AS level FROM usable
    WHERE sensor_measure IN ('humidity', 'no2', 'noise', 'o3', 'pm2_5', 'temperature', 'vehicles') GROUP BY ALL
)
SELECT community_area, a.sensor_measure AS measure_a, b.sensor_measure AS measure_b, count(*) AS hours,
       if(count(DISTINCT round(a.level, 6)) > 1 AND count(DISTINCT round(b.level, 6)) > 1, corr(a.level, b.level), NULL)
           AS correlation
FROM means a JOIN means b USING (community_area, hour_ts)
WHERE a.sensor_measure < b.sensor_measure
GROUP BY ALL HAVING count(*) >= 24
"""

ROLLING_MEANS = f"""
WITH {STORED_READINGS},
hours AS (
    SELECT vsn, sensor_measure, hour_ts, if(sensor_measure IN ('o3', 'co'), 8, 24) AS span, avg(value_hrf) AS hour_mean
    FROM usable WHERE sensor_measure IN ('pm2_5', 'pm10', 'o3', 'co') GROUP BY ALL
)
SELECT vsn, sensor_measure, h.hour_ts, h.hour_mean, count(*)::INT AS hours_present,
       if(4 * count(*) >= 3 * max(h.span), avg(e.hour_mean), NULL) AS rolling_mean
FROM hours h JOIN hours e USING (vsn, sensor_measure)
WHERE e.hour_ts <= h.hour_ts AND e.hour_ts > h.hour_ts - 3600 * h.span
GROUP BY ALL
"""

AIR_QUALITY_INDEX = f"""
WITH {STORED_READINGS},
scales(sensor_measure, span, places, lows, highs) AS (
    VALUES ('pm2_5', 24, 10, [0, 91, 355, 555, 1255, 2255], [90, 354, 554, 1254, 2254, 3254]),
           ('pm10', 24, 1, [0, 55, 155, 255, 355, 425], [54, 154, 254, 354, 424, 604]),
           ('co', 8, 10, [0, 45, 95, 125, 155, 305], [44, 94, 124, 154, 304, 504]),
           ('o3', 8, 1, [0, 55, 71, 86, 106], [54, 70, 85, 105, 200]),
           ('o3', 1, 1, [NULL, NULL, 125, 165, 205, 405], [NULL, NULL, 164, 204, 404, 604]),
           ('no2', 1, 1, [0, 54, 101, 361, 650, 1250], [53, 100, 360, 649, 1249, 2049]),
           ('so2', 1, 1, [0, 36, 76, 186], [35, 75, 185, 304]),
           ('so2', 24, 1, [NULL, NULL, NULL, NULL, 305, 605], [NULL, NULL, NULL, NULL, 604, 1004])
),
pieces AS (
    SELECT *, unnest(lows) AS low, unnest(highs) AS high, unnest([0, 51, 101, 151, 201, 301]) AS index_low,
           unnest([50, 100, 150, 200, 300, 500]) AS index_high,
           unnest(['good', 'moderate', 'unhealthy for sensitive groups', 'unhealthy', 'very unhealthy', 'hazardous'])
               AS category
    FROM scales
),
hours AS (SELECT vsn, sensor_measure, hour_ts, avg(value_hrf) AS hour_mean FROM usable GROUP BY ALL),
cut AS (
    SELECT vsn, sensor_measure, span, h.hour_ts, greatest(floor(round(avg(e.hour_mean) * max(places), 6)), 0) AS level
    FROM hours h JOIN hours e USING (vsn, sensor_measure) JOIN scales USING (sensor_measure)
    WHERE e.hour_ts <= h.hour_ts AND e.hour_ts > h.hour_ts - 3600 * span
    GROUP BY ALL HAVING 4 * count(*) >= 3 * span
),
lines AS (
    SELECT *, round(index_low + (level - low) * (index_high - index_low) / (high - low)) AS line
    FROM cut JOIN pieces USING (sensor_measure, span) WHERE level >= low
)
SELECT vsn, hour_ts, if(category = 'hazardous', line, least(line, index_high))::INT AS air_index,
       sensor_measure AS main_pollutant, category
FROM lines QUALIFY row_number() OVER (PARTITION BY vsn, hour_ts ORDER BY air_index DESC, sensor_measure DESC) = 1
"""

AREA_TRENDS = f"""
WITH {OLDER_READINGS},
node_days AS (
    SELECT community_area, sensor_measure, day, vsn, avg(value_hrf) AS level FROM older
    WHERE sensor_measure IN ('pm2_5', 'no2', 'o3', 'co') GROUP BY ALL
),
levels AS (SELECT community_area, sensor_measure, day, avg(level) AS level FROM node_days GROUP BY ALL),
counted AS (SELECT *, count(*) OVER (PARTITION BY community_area, sensor_measure) AS days FROM levels),
slopes AS (
    SELECT community_area, sensor_measure, days, {zero_if_tiny("(b.level - a.level) / ((b.day - a.day) / 7)")} AS slope
    FROM counted a JOIN levels b USING (community_area, sensor_measure) WHERE b.day > a.day AND (b.day - a.day) % 7 = 0
)
SELECT community_area, sensor_measure, days, count(*) AS pairs, count(*) FILTER (slope > 0) AS rising,
       count(*) FILTER (slope < 0) AS falling, {zero_if_tiny("median(slope)")} AS change_per_week
FROM slopes GROUP BY community_area, sensor_measure, days
"""

EPISODES = f"""
WITH {STORED_READINGS},
poor AS (
    SELECT community_area, hour_ts, avg(value_hrf) AS level FROM usable
    WHERE sensor_measure = 'pm2_5' AND community_area IS NOT NULL GROUP BY ALL HAVING round(avg(value_hrf), 6) > 35
),
starts AS (
    SELECT community_area, hour_ts AS start_ts FROM poor p
    WHERE NOT EXISTS (FROM poor e WHERE e.community_area = p.community_area AND e.hour_ts = p.hour_ts - 3600)
)
SELECT p.community_area, start_ts, max(hour_ts) + 3600 AS end_ts, count(*)::INT AS hours, max(level) AS peak,
       first(hour_ts ORDER BY round(level, 6) DESC, hour_ts) AS peak_ts
FROM poor p ASOF JOIN starts s ON p.community_area = s.community_area AND hour_ts >= start_ts
GROUP BY ALL HAVING count(*) >= 2
"""

INTERPOLATED_BLOCKS = f"""
WITH {STORED_READINGS},
reach AS (SELECT *, unnest(range(-2, 3)) AS dx FROM (SELECT *, unnest(range(-2, 3)) AS dy FROM block_dust)),
estimates AS (
    SELECT (cell_y + dy)::INT AS cell_y, (cell_x + dx)::INT AS cell_x, hour_ts, count(*)::INT AS sources,
           sum(level / (dy * dy + dx * dx)) / sum(1 / (dy * dy + dx * dx)) AS estimate
    FROM reach WHERE dy * dy + dx * dx BETWEEN 1 AND 4 GROUP BY ALL
)
FROM estimates ANTI JOIN block_dust USING (cell_y, cell_x, hour_ts)
"""

PLUMES = f"""
WITH RECURSIVE {STORED_READINGS},
poor AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY hour_ts, cell_y, cell_x) AS id FROM block_dust WHERE round(level, 6) > 35
),
touches AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM (SELECT *, hour_ts + unnest([-3600, 0, 3600]) AS near_ts FROM poor) a
    JOIN poor b ON b.hour_ts = near_ts AND abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
),
linked(id, origin) AS (
    SELECT id, id FROM touches GROUP BY id HAVING min(other) = id
    UNION
    SELECT other, origin FROM linked JOIN touches USING (id) WHERE origin < other
),
members AS (SELECT id, min(origin) AS origin FROM linked GROUP BY id)
SELECT o.hour_ts AS first_hour_ts, o.cell_y, o.cell_x, max(p.hour_ts) AS last_hour_ts, count(*) AS block_hours,
       count(DISTINCT (p.cell_y, p.cell_x)) AS blocks, max(p.level) AS peak
FROM members m JOIN poor p ON p.id = m.id JOIN poor o ON o.id = m.origin
GROUP BY ALL
"""

WARM_AREAS = f"""
WITH {STORED_READINGS},
means AS (
    SELECT community_area, hour_ts, avg(value_hrf) AS area_mean FROM usable
    WHERE sensor_measure = 'temperature' AND community_area IS NOT NULL GROUP BY ALL
)
SELECT *, avg(area_mean) OVER city AS city_mean, count(*) OVER city AS areas,
       round(area_mean - city_mean, 6) >= 1 AS is_island
FROM means WINDOW city AS (PARTITION BY hour_ts)
"""

HOT_REGIONS = f"""
WITH RECURSIVE {STORED_READINGS}, {_BLOCK_TEMPERATURES},
hot AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY day_ts, cell_y, cell_x) AS id FROM blocks WHERE excess >= 1),
touches AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM hot a JOIN hot b ON a.day_ts = b.day_ts AND abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
),
linked(id, origin) AS (
    SELECT id, id FROM touches GROUP BY id HAVING min(other) = id
    UNION
    SELECT other, origin FROM linked JOIN touches USING (id) WHERE origin < other
),
members AS (SELECT id, min(origin) AS origin FROM linked GROUP BY id)
SELECT h.day_ts, h.cell_y, h.cell_x, h.block_mean, o.cell_y AS region_y, o.cell_x AS region_x,
       count(*) OVER (PARTITION BY origin) AS region_blocks
FROM members m JOIN hot h ON h.id = m.id JOIN hot o ON o.id = m.origin
"""

NEAREST_COOL_BLOCKS = f"""
WITH RECURSIVE {STORED_READINGS}, {_BLOCK_TEMPERATURES},
reached(day_ts, cell_y, cell_x, moves, cool) USING KEY (day_ts, cell_y, cell_x) AS (
    SELECT day_ts, cell_y, cell_x, 0, [cell_y, cell_x] FROM blocks WHERE excess <= -2
    UNION ALL
    SELECT b.day_ts, b.cell_y, b.cell_x, min(r.moves) + 1, min(r.cool)
    FROM reached r JOIN blocks b ON b.day_ts = r.day_ts AND abs(b.cell_y - r.cell_y) + abs(b.cell_x - r.cell_x) = 1
    ANTI JOIN recurring.reached k ON k.day_ts = b.day_ts AND k.cell_y = b.cell_y AND k.cell_x = b.cell_x
    GROUP BY b.day_ts, b.cell_y, b.cell_x
)
SELECT day_ts, cell_y, cell_x, moves, cool[1] AS cool_y, cool[2] AS cool_x
FROM blocks LEFT JOIN reached USING (day_ts, cell_y, cell_x)
"""
