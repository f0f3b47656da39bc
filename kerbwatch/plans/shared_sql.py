"""DuckDB fragments that several of the SQL statements of results share.

The statements read a dataset's tables as views of the same names. They spell each result out in
the most direct way, with no regard for scale, which makes them an independent check on the jobs.
"""


def floor_to(ts: str, seconds: int) -> str:
    return f"({ts} - (({ts} % {seconds}) + {seconds}) % {seconds})"


def number(text: str, data_type: str = "DOUBLE") -> str:
    is_decimal = f"regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_decimal} AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS {data_type}) END"


def parse_digest_time(text: str) -> str:
    parsed = f"try_strptime({text}, '%Y/%m/%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y/%m/%d %H:%M:%S') = {text} THEN epoch({parsed})::BIGINT END"


def epoch_seconds(instant: str) -> str:
    return f"({floor_to(f'epoch_us({instant})', 1_000_000)} // 1000000)"


def zero_if_tiny(value: str) -> str:
    return f"if(abs({value}) <= 1e-9, 0, {value})"


def facts(readings: str, node_key: str = "vsn", vsn: str = "n.vsn") -> str:
    """The facts of ``readings``, which has the four fields of a message."""
    return f"""
SELECT r.ts, {vsn} AS vsn, r.sensor_path, round(TRY_CAST(r.value_hrf AS FLOAT)::DOUBLE, 2) AS value_hrf,
       s.hrf_unit, round(n.lat, 2)::DOUBLE AS lat, round(n.lon, 2)::DOUBLE AS lon, n.community_area
FROM ({readings}) r
LEFT JOIN nodes n ON n.{node_key} = r.node_id
LEFT JOIN sensors s ON s.sensor_path = r.sensor_path"""


HOUR_TS = floor_to("ts", 3600)
DAY_TS = floor_to("ts", 86400)
CHUNK = f"({floor_to('ts', 1800000)} // 1800000)"
DIGEST_PATH = "(subsystem || '.' || sensor || '.' || parameter)"
IS_AIR_QUALITY = (
    "(sensor_path LIKE 'chemsense.%' OR sensor_path LIKE 'alphasense.opc_n2.pm%')"
)

_IN_RANGE = """sensor_measure IS NOT NULL AND isfinite(value_hrf)
      AND (hrf_min IS NULL OR value_hrf >= hrf_min) AND (hrf_max IS NULL OR value_hrf <= hrf_max)"""
_HAS_VALID_COORDINATES = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
_CELLS = "round(lat * 100)::INT AS cell_y, round(lon * 100)::INT AS cell_x"

STORED_READINGS = f"""
usable AS (
    SELECT o.*, sensor_measure, {HOUR_TS} AS hour_ts, {DAY_TS} AS day_ts
    FROM observations o JOIN sensors USING (sensor_path)
    WHERE {_IN_RANGE}
),
placed AS (SELECT *, {_CELLS} FROM usable WHERE {_HAS_VALID_COORDINATES}),
block_dust AS (
    SELECT cell_y, cell_x, hour_ts, avg(value_hrf) AS level FROM placed WHERE sensor_measure = 'pm2_5' GROUP BY ALL
)"""

OLDER_READINGS = f"""
older AS (
    SELECT o.*, sensor_measure, {HOUR_TS} AS hour_ts, {DAY_TS} // 86400 AS day
    FROM observation_history o JOIN (SELECT * REPLACE (coalesce(sensor_measure, '') AS sensor_measure) FROM sensors)
        USING (sensor_path)
    WHERE vsn IS NOT NULL AND {_IN_RANGE}
),
older_placed AS (SELECT *, {_CELLS} FROM older WHERE {_HAS_VALID_COORDINATES})"""

PINGS = f"""
fixes AS (
    SELECT *, {_CELLS}, {HOUR_TS} AS hour_ts, {DAY_TS} AS day_ts
    FROM location_traces WHERE ts IS NOT NULL AND {_HAS_VALID_COORDINATES}
),
pings AS (SELECT * FROM fixes WHERE lat <> 0 OR lon <> 0),
positions AS (SELECT * FROM pings QUALIFY row_number() OVER (PARTITION BY resident_id, ts ORDER BY lat, lon) = 1)"""

# DuckDB would also take NaN and Infinity outside quotes, which JSON does not allow.
_TEXT_WITHOUT_STRINGS = r"""regexp_replace(text, '"([^"\\]|\\.)*"', '', 'g')"""
_IS_JSON = (
    f"json_valid(text) AND NOT regexp_matches({_TEXT_WITHOUT_STRINGS}, '(?i)nan|inf')"
)

MESSAGES = f"""
texts AS (SELECT *, try(decode(value)) AS text FROM obs_messages),
bodies AS (
    SELECT *, CASE WHEN {_IS_JSON} THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body FROM texts
),
fields AS (
    SELECT *, body ->> '$.ts' AS ts_text, body ->> '$.node_id' AS node_id,
           body ->> '$.sensor_path' AS sensor_path, body ->> '$.value_hrf' AS value_text
    FROM bodies
),
messages AS MATERIALIZED (
    SELECT *, {epoch_seconds("received_at")} AS received_ts,
           make_timestamp(epoch_us(received_at))::DATE AS received_day,
           CASE WHEN regexp_full_match(ts_text, '[+-]?[0-9]+') THEN TRY_CAST(ts_text AS BIGINT) END AS ts,
           {number("value_text")} AS value_hrf
    FROM fields
),
complete AS (
    SELECT topic_partition, topic_offset, received_ts, ts, node_id, sensor_path, value_hrf FROM messages
    WHERE ts IS NOT NULL AND node_id IS NOT NULL AND sensor_path IS NOT NULL AND value_hrf IS NOT NULL
)"""

STREAMED_READINGS = f"""{MESSAGES},
streamed AS (SELECT c.*, sensor_measure FROM complete c JOIN sensors USING (sensor_path) WHERE {_IN_RANGE}),
located AS (
    SELECT s.*, lat, lon, community_area
    FROM streamed s
    JOIN (FROM nodes QUALIFY row_number() OVER (PARTITION BY vsn ORDER BY node_id) = 1) n ON n.vsn = s.node_id
),
in_blocks AS (SELECT *, {_CELLS}, {HOUR_TS} AS hour_ts FROM located WHERE {_HAS_VALID_COORDINATES})"""

_ISO_TIME = "^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})(?:[.]([0-9]+))?(?:Z|([+-])([0-9]{2}):([0-9]{2}))?$"

API_READINGS = f"""
elements AS (SELECT page_id, unnest(data) AS record, generate_subscripts(data, 1)::INT AS item_no FROM api_pages),
pieces AS (
    SELECT *, regexp_extract(record.timestamp, '{_ISO_TIME}', ['clock', 'fraction', 'sign', 'h', 'm']) AS iso
    FROM elements
),
instants AS (
    SELECT *, epoch_us(try_strptime(iso.clock, '%Y-%m-%dT%H:%M:%S')) + rpad(coalesce(iso.fraction, ''), 6, '0')::BIGINT
              - coalesce(TRY_CAST(iso.sign || iso.h AS BIGINT) * 60 + TRY_CAST(iso.sign || iso.m AS BIGINT), 0)
                * 60000000 AS micros
    FROM pieces
),
api_readings AS (
    SELECT page_id, item_no, micros, {floor_to("micros", 1_000_000)} // 1000000 AS ts, record.node_vsn AS node_id,
           record.sensor_path AS sensor_path, record.value AS value_hrf
    FROM instants WHERE micros IS NOT NULL
),
project_readings AS (
    SELECT * FROM api_readings WHERE node_id IN (SELECT vsn FROM digest_nodes WHERE project_id = 'chicago')
)"""

DIGEST = f"""
history AS (
    SELECT *, row_number() OVER () AS row_id, {parse_digest_time("timestamp")} AS ts, {DIGEST_PATH} AS sensor_path,
           CASE WHEN parameter IS DISTINCT FROM 'id' THEN {number("value_raw")} END AS raw_number,
           CASE WHEN parameter IS DISTINCT FROM 'id' THEN {number("value_hrf")} END AS hrf_number
    FROM digest_readings
),
installations AS (
    SELECT * REPLACE ({number("lat", "DECIMAL(9,6)")} AS lat, {number("lon", "DECIMAL(9,6)")} AS lon),
           {parse_digest_time("start_timestamp")} AS start_ts, {parse_digest_time("end_timestamp")} AS end_ts
    FROM digest_nodes
)"""
