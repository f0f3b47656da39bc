"""Tests for externally produced digest files and the jobs that load and publish them."""

import csv
import gzip
from pathlib import Path

import pytest

from kerbwatch import schemas
from kerbwatch.digest import metadata, records
from kerbwatch.ingest.enrichment import Enrichment
from kerbwatch.warehouse.table import Table
from tests.builders import get_query_plan, make_topic_messages

HEADER = ",".join(schemas.DIGEST_READING_FIELDS)
READINGS_CSV = f"""{HEADER}
1970/01/01 00:00:05,hw4,chemsense,co,concentration,NA,2.675
1970/01/01 00:00:05,hw4,chemsense,co,concentration,NA,NA
1970/01/01 00:00:06,hw4,chemsense,board,id,0181407E8,0181407E8
1970/01/01 00:00:07,hw4,weatherkit,th40,temperature,1,20
yesterday,hw4,chemsense,co,concentration,1,1
1970/01/01 00:00:08,hw4,chemsense,,concentration,1,1
"""


def read_rows(folder: Path) -> list[dict]:
    rows = []
    for part in sorted(folder.glob("part-*")):
        with (gzip.open if part.suffix == ".gz" else open)(
            part, "rt", newline=""
        ) as csv_file:
            rows.extend(csv.DictReader(csv_file))
    return rows


def test_simple_filters_are_pushed_down(odd, capsys):
    single_node_df = records.readings(odd.digest_readings()).filter(
        "node_id = 'x' AND ts > 0"
    )
    assert "PushedFilters: [IsNotNull(node_id), EqualTo(node_id,x)]" in get_query_plan(
        single_node_df, capsys
    )
    in_range_df = metadata.filter_within_sensor_limits(
        odd.digest_readings(), odd.digest_sensors()
    )
    assert "Not(EqualTo(value_hrf,NA))" in get_query_plan(in_range_df, capsys)
