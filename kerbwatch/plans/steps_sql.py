"""DuckDB reference queries for ``plans.steps``."""

from kerbwatch.plans.history_sql import (
    IS_COMMISSIONED,
    IS_WITHIN_DATES,
    PUBLISHING_DATES,
)
from kerbwatch.plans.shared_sql import (
    API_READINGS,
    DIGEST,
    IS_AIR_QUALITY,
    MESSAGES,
    number,
)

_CURSOR = "TIMESTAMP '2024-08-07 02:00:00'"
_TIMED_HISTORY = f"""
WITH {DIGEST}, {PUBLISHING_DATES}
SELECT timestamp, node_id, subsystem, sensor, parameter, value_raw, value_hrf, ts FROM history h"""

API_RECORDS = f"""
WITH {API_READINGS}
SELECT page_id, item_no, record.timestamp, ts, record.node_vsn, record.sensor_path, record.value
FROM elements LEFT JOIN api_readings USING (page_id, item_no)
"""

PROJECT_RECORDS = f"{API_RECORDS} WHERE record.node_vsn IN (SELECT vsn FROM digest_nodes WHERE project_id = 'chicago')"

RECORDS_AFTER_CURSOR = f"{API_RECORDS} WHERE micros > epoch_us({_CURSOR})"

FIRST_PAGE_AFTER_CURSOR = f"""
WITH {API_READINGS}
SELECT page_id, item_no, ts, node_id AS node_vsn, sensor_path, value_hrf AS value FROM api_readings
WHERE ts > epoch({_CURSOR}) ORDER BY ts, page_id, item_no LIMIT 5000
"""

RECORDS_AS_MESSAGES = f"""
SELECT ts, node_vsn AS node_id, sensor_path, {number("value")} AS value_hrf FROM ({API_RECORDS})
"""

PARSED_MESSAGES = f"""
WITH {MESSAGES}
SELECT topic_partition, topic_offset, ts, node_id, sensor_path, value_hrf FROM messages
"""

AIR_QUALITY_READINGS = f"""
SELECT * REPLACE (round(TRY_CAST(value_hrf AS FLOAT)::DOUBLE, 2) AS value_hrf) FROM ({PARSED_MESSAGES})
WHERE ts IS NOT NULL AND {IS_AIR_QUALITY}
"""

COMMISSIONED_READINGS = f"{_TIMED_HISTORY} WHERE {IS_COMMISSIONED}"

READINGS_WITHIN_PUBLISHING_DATES = f"{_TIMED_HISTORY} WHERE {IS_WITHIN_DATES}"
