"""Smoke tests that run every job on empty tables and on timestamps and values at their type limits."""

from datetime import UTC, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbwatch.cli import REPORTS
from tests.builders import payload
from tests.comparison import TABLES
from tests.odd_rows import SENSOR_VALUES

EXTREME_TIMESTAMPS = (-(2**63), -(2**63) + 5, 1722816000123, 2**63 - 3000, 2**63 - 1)
READINGS = [
    (ts, "0A7", path, value)
    for ts in EXTREME_TIMESTAMPS
    for path in SENSOR_VALUES
    for value in (40.0, 1e300)
]
NOW = datetime(2024, 8, 7, tzinfo=UTC)
PAGE = [
    (time, "0A7", "chemsense.a", "1")
    for time in ("0001-01-01T00:00:00", "9999-12-31T23:59:59")
]
EXTREME_ROWS_BY_TABLE = {
    "observations": [(*reading, None, 34.0, -48.0, "Area") for reading in READINGS],
    "observation_history": [
        (*reading, None, 34.0, -48.0, "Area") for reading in READINGS
    ],
    "trip_plans": [
        (ts, 2**63 - 1, ts, ts, Decimal(90), Decimal(180)) for ts in EXTREME_TIMESTAMPS
    ],
    "obs_messages": [
        (offset, 0, NOW, payload(*reading)) for offset, reading in enumerate(READINGS)
    ],
    "location_traces": [
        (2**63 - 1, ts, Decimal(34), Decimal(-48)) for ts in EXTREME_TIMESTAMPS
    ],
    "api_pages": [(page_id, NOW, PAGE) for page_id in (-(2**63), 2**63 - 1)],
    "digest_readings": [
        (
            "9999/12/31 23:59:59",
            "hw",
            "chemsense",
            "co",
            "concentration",
            "1e300",
            "1e300",
        )
    ],
}


@pytest.fixture(scope="module")
def outcomes(spark, data_root, tmp_path_factory, side_by_side):
    empty_dir = tmp_path_factory.mktemp("empty")
    extreme_dir = tmp_path_factory.mktemp("extreme")
    for table_name in TABLES:
        file_name = f"{table_name}.parquet"
        table = pq.read_table(data_root / "sf0.001" / file_name)
        rows = [
            dict(zip(table.column_names, row))
            for row in EXTREME_ROWS_BY_TABLE.get(table_name, ())
        ]
        pq.write_table(table.slice(0, 0), empty_dir / file_name)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema) if rows else table,
            extreme_dir / file_name,
        )

    def run_report(name: str) -> None:
        for folder in (empty_dir, extreme_dir):
            REPORTS[name](spark, str(folder)).collect()

    return side_by_side("name", run_report)


@pytest.mark.parametrize("name", REPORTS)
def test_query_runs(outcomes, name):
    outcomes[name].result()
