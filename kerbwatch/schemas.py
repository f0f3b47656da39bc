"""Schemas of the records that the library reads and stores.

``ts`` and every column ending in ``_ts`` hold epoch seconds. ``hrf`` is a sensor's converted,
physical value. A ``vsn`` is the public name of a node. ``node_id`` holds that name in topic
messages, but the hardware id in the node dimension and in digests.
"""

OBSERVATIONS = (
    "ts bigint, vsn string, sensor_path string, value_hrf double, hrf_unit string, "
    "lat double, lon double, community_area string"
)
FACT_COLUMNS = (
    "ts",
    "vsn",
    "sensor_path",
    "value_hrf",
    "hrf_unit",
    "lat",
    "lon",
    "community_area",
)

COORDINATE_TYPE = "decimal(9,6)"
NODES = (
    f"node_id string, vsn string, lat {COORDINATE_TYPE}, lon {COORDINATE_TYPE}, "
    "community_area string, description string"
)

BOUND_TYPE = "decimal(18,6)"
SENSORS = (
    "sensor_path string, sensor_type string, sensor_measure string, hrf_unit string, "
    f"hrf_min {BOUND_TYPE}, hrf_max {BOUND_TYPE}"
)

MESSAGES = (
    "topic_partition int, topic_offset bigint, received_at timestamp, value binary"
)
MESSAGE_KEY = ("topic_partition", "topic_offset")
READING_COLUMNS = ("ts", "node_id", "sensor_path", "value_hrf")

API_RECORD = (
    "struct<timestamp: string, node_vsn: string, sensor_path: string, value: string>"
)
API_PAGES = f"page_id bigint, fetched_at timestamp, data array<{API_RECORD}>"

LOCATION_TRACES = (
    f"resident_id bigint, ts bigint, lat {COORDINATE_TYPE}, lon {COORDINATE_TYPE}"
)
TRIP_PLANS = f"plan_id bigint, resident_id bigint, start_ts bigint, end_ts bigint, dest_lat {COORDINATE_TYPE}, dest_lon {COORDINATE_TYPE}"

# Column headers of a digest's four CSV files.
DIGEST_READING_FIELDS = (
    "timestamp",
    "node_id",
    "subsystem",
    "sensor",
    "parameter",
    "value_raw",
    "value_hrf",
)
DIGEST_NODE_FIELDS = (
    "node_id",
    "project_id",
    "vsn",
    "address",
    "lat",
    "lon",
    "description",
    "start_timestamp",
    "end_timestamp",
)
DIGEST_SENSOR_FIELDS = (
    "ontology",
    "subsystem",
    "sensor",
    "parameter",
    "hrf_unit",
    "hrf_minval",
    "hrf_maxval",
    "datasheet",
)
DIGEST_PROVENANCE_FIELDS = (
    "data_format_version",
    "project_id",
    "data_start_date",
    "data_end_date",
    "creation_date",
    "url",
)


def build_string_schema(fields: tuple[str, ...]) -> str:
    """Build a DDL schema with a string column for each of ``fields``."""
    return ", ".join(f"`{field}` string" for field in fields)
