"""DuckDB SQL equivalents of the queries in ``plans.history``."""

from kerbwatch.plans.shared_sql import (
    DAY_TS,
    DIGEST,
    DIGEST_PATH,
    IS_AIR_QUALITY,
    parse_digest_time,
    facts,
    number,
)


def _csv_round_trip_cte(table: str) -> str:
    """Return a CTE that shadows ``table`` to simulate a CSV round trip, where empty fields become null."""
    return (
        f"{table} AS (SELECT nullif(COLUMNS(*)::VARCHAR, '') AS \"\\0\" FROM {table})"
    )


_INSTALLED_AT_READING_TIME = "i.node_id = h.node_id AND i.start_ts <= h.ts AND (i.end_ts IS NULL OR h.ts < i.end_ts)"
_SENSOR_JOIN_CONDITION = (
    "s.subsystem = h.subsystem AND s.sensor = h.sensor AND s.parameter = h.parameter"
)
_HISTORY_WITH_VSN = """
named AS (
    SELECT ts, node_id, vsn, sensor_path, hrf_number AS value_hrf FROM history JOIN nodes USING (node_id)
    WHERE ts IS NOT NULL AND sensor_path IS NOT NULL AND vsn IS NOT NULL
)"""
PUBLISHING_DATES = f"""
dates AS (
    SELECT *, {parse_digest_time("data_start_date")} AS start_ts, {parse_digest_time("creation_date")} AS created_ts,
           coalesce({parse_digest_time("data_end_date")}, created_ts) AS end_ts
    FROM digest_provenance
)"""
_WITHIN_DATES = "h.ts BETWEEN coalesce(d.start_ts, h.ts) AND coalesce(d.end_ts, h.ts)"
IS_COMMISSIONED = f"EXISTS (FROM installations i WHERE project_id = 'chicago' AND {_INSTALLED_AT_READING_TIME})"
IS_WITHIN_DATES = (
    f"EXISTS (FROM dates d WHERE project_id = 'chicago' AND {_WITHIN_DATES})"
)

TYPED_READINGS = f"""
WITH {_csv_round_trip_cte("digest_readings")}, {DIGEST}
SELECT ts, node_id, sensor_path, nullif(value_raw, 'NA') AS raw_text, nullif(value_hrf, 'NA') AS hrf_text,
       raw_number, hrf_number
FROM history
"""

TYPED_INSTALLATIONS = f"""
WITH {_csv_round_trip_cte("digest_nodes")}, {DIGEST}
SELECT line_no::BIGINT AS line_no, node_id, project_id, vsn, address, lat, lon, description, start_ts, end_ts,
       end_timestamp IS NULL AS still_installed
FROM installations
"""

TYPED_SENSORS = f"""
WITH {_csv_round_trip_cte("digest_sensors")}
SELECT {DIGEST_PATH} AS sensor_path, ontology, hrf_unit, {number("hrf_minval", "DECIMAL(18,6)")} AS hrf_min,
       {number("hrf_maxval", "DECIMAL(18,6)")} AS hrf_max, datasheet
FROM digest_sensors
"""

PROVENANCE_COVERAGE = f"""
WITH {_csv_round_trip_cte("digest_provenance")}, {DIGEST}, {PUBLISHING_DATES}
SELECT project_id,
       if(regexp_full_match(data_format_version, '[+-]?[0-9]+'), TRY_CAST(data_format_version AS INT), NULL)
           AS data_format_version,
       start_ts, end_ts, created_ts, url, (SELECT count(*) FROM history h WHERE {_WITHIN_DATES}) AS readings_within
FROM dates d
"""

READINGS_WITH_PLACE_AND_UNIT = f"""
WITH {DIGEST}
SELECT ts, h.node_id, sensor_path, value_hrf, vsn, lat, lon,
       (SELECT min(hrf_unit) FROM digest_sensors s WHERE {_SENSOR_JOIN_CONDITION}) AS hrf_unit
FROM history h LEFT JOIN installations i ON {_INSTALLED_AT_READING_TIME}
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY line_no DESC) = 1
"""

READINGS_WITHIN_DATASHEET = f"""
WITH {DIGEST}
SELECT timestamp, node_id, subsystem, sensor, parameter, hrf_number AS value_hrf
FROM history h
WHERE hrf_number IS NOT NULL AND NOT EXISTS (
    FROM digest_sensors s
    WHERE {_SENSOR_JOIN_CONDITION} AND (hrf_number < {number("hrf_minval")} OR hrf_number > {number("hrf_maxval")})
)
"""

RULE_VIOLATIONS = f"""
WITH {DIGEST},
checked AS (
    SELECT node_id,
           CASE WHEN ts IS NULL THEN 'bad_time'
                WHEN NOT EXISTS (FROM installations i WHERE i.node_id = h.node_id) THEN 'unlisted_node'
                WHEN NOT EXISTS (FROM installations i WHERE {_INSTALLED_AT_READING_TIME}) THEN 'not_commissioned'
                WHEN NOT EXISTS (FROM digest_sensors s WHERE {_SENSOR_JOIN_CONDITION}) THEN 'unlisted_sensor'
                WHEN coalesce(value_raw, '') IN ('', 'NA') AND coalesce(value_hrf, '') IN ('', 'NA') THEN 'no_value'
                ELSE 'ok' END AS status
    FROM history h
)
SELECT node_id, status, count(*) AS readings FROM checked GROUP BY ALL
"""

BACKFILLED_FACTS = f"""
WITH {_csv_round_trip_cte("digest_readings")}, {DIGEST},
chosen AS (
    SELECT ts, node_id, sensor_path, hrf_number AS value_hrf FROM history WHERE ts IS NOT NULL AND {IS_AIR_QUALITY}
)
{facts("FROM chosen", node_key="node_id")}
"""

MISSING_FACTS = f"""
WITH {DIGEST}, {_HISTORY_WITH_VSN},
missing AS (
    FROM named ANTI JOIN observations USING (ts, vsn, sensor_path)
    QUALIFY row_number() OVER (PARTITION BY ts, vsn, sensor_path ORDER BY value_hrf DESC NULLS LAST, node_id) = 1
)
{facts("FROM missing", node_key="node_id")}
"""

DIFFERENCES_FROM_FACTS = f"""
WITH {DIGEST}, {_HISTORY_WITH_VSN},
published AS (SELECT ts, vsn, sensor_path, max(value_hrf) AS value_hrf FROM named GROUP BY ALL),
stored AS (
    SELECT ts, vsn, sensor_path, max(value_hrf) FILTER (isfinite(value_hrf)) AS value_hrf
    FROM observations WHERE vsn IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT ts, vsn,
           CASE WHEN s.ts IS NULL THEN 'digest' WHEN p.ts IS NULL THEN 'facts'
                WHEN coalesce(p.value_hrf, s.value_hrf) IS NULL OR abs(p.value_hrf - s.value_hrf) <= 0.0075 THEN 'same'
                ELSE 'different' END AS outcome
    FROM published p FULL JOIN stored s USING (ts, vsn, sensor_path)
)
SELECT vsn, {DAY_TS} AS day_ts, count(*) FILTER (outcome = 'digest') AS only_digest,
       count(*) FILTER (outcome = 'facts') AS only_facts, count(*) FILTER (outcome = 'same') AS agreeing,
       count(*) FILTER (outcome = 'different') AS differing
FROM compared GROUP BY ALL
"""

PUBLISHED_READINGS = f"""
WITH {DIGEST}, {PUBLISHING_DATES}
SELECT timestamp, nullif(node_id, '') AS node_id, nullif(subsystem, '') AS subsystem, nullif(sensor, '') AS sensor,
       nullif(parameter, '') AS parameter, coalesce(nullif(value_raw, ''), 'NA') AS value_raw,
       coalesce(nullif(value_hrf, ''), 'NA') AS value_hrf
FROM history h
WHERE {IS_COMMISSIONED} AND {IS_WITHIN_DATES}
"""

NODE_VERSIONS = f"""
WITH {DIGEST},
moments AS (SELECT DISTINCT node_id, unnest([start_ts, end_ts]) AS ts FROM installations WHERE node_id IS NOT NULL),
ruled AS (
    SELECT h.node_id, h.ts, max_by(struct_pack(project_id, vsn, lat, lon), line_no) AS ruling
    FROM moments h LEFT JOIN installations i ON {_INSTALLED_AT_READING_TIME} WHERE h.ts IS NOT NULL GROUP BY ALL
),
changes AS (FROM ruled QUALIFY ruling IS DISTINCT FROM lag(ruling) OVER (PARTITION BY node_id ORDER BY ts)),
periods AS (SELECT *, lead(ts) OVER (PARTITION BY node_id ORDER BY ts) AS to_ts FROM changes)
SELECT node_id, row_number() OVER (PARTITION BY node_id ORDER BY ts)::INT AS version, ts AS from_ts, to_ts,
       ruling.project_id, ruling.vsn, ruling.lat, ruling.lon,
       (SELECT count(*) FROM history h WHERE h.node_id = p.node_id AND h.ts >= p.ts AND coalesce(h.ts < to_ts, true))
           AS readings
FROM periods p WHERE ruling IS NOT NULL
"""
