"""Helpers for building small test inputs and injecting failures."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame, SparkSession

from kerbwatch import schemas
from kerbwatch.session import create_local_dataframe

GAS = "chemsense.co.concentration"
DUST = "alphasense.opc_n2.pm2_5"
TEMPERATURE = "weatherkit.th40.temperature"


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple] = ()) -> DataFrame:
    """Create a DataFrame from ``rows``, padding missing trailing values with nulls."""
    return create_local_dataframe(spark, schema, rows)


def payload(ts, node_id="004", sensor_path=GAS, value_hrf=1.0) -> bytes:
    return json.dumps(
        {
            "ts": ts,
            "node_id": node_id,
            "sensor_path": sensor_path,
            "value_hrf": value_hrf,
        }
    ).encode()


def make_topic_messages(
    spark: SparkSession, *payloads: bytes | None, first_offset: int = 0
) -> DataFrame:
    received_at = datetime(2024, 8, 5, tzinfo=UTC)
    return make_df(
        spark,
        schemas.MESSAGES,
        [
            (0, offset, received_at, value)
            for offset, value in enumerate(payloads, first_offset)
        ],
    )


def nodes(spark: SparkSession) -> DataFrame:
    """Create a nodes DataFrame with node 004 and two devices that share the name 00D."""
    rows = [
        ("hw4", "004", Decimal("41.875"), Decimal("-87.625"), "Loop"),
        ("hw5", "00D", Decimal("41.81"), Decimal("-87.59"), "Shore"),
        ("hw6", "00D"),
    ]
    return make_df(spark, schemas.NODES, rows)


def sensors(spark: SparkSession) -> DataFrame:
    rows = [
        (GAS, "gas", "co", "ppm", 0, 60),
        (DUST, "dust", "pm2_5", "µg/m³"),
        (TEMPERATURE, "weather", "temperature", "C"),
    ]
    return make_df(spark, schemas.SENSORS, rows)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@contextmanager
def crash_in(
    target: object, method_name: str, call_number: int = 1, afterwards: bool = False
) -> Iterator[None]:
    """Inject a failure before or after the ``call_number``-th call to a method, and assert that the block raises it."""
    original, calls = getattr(target, method_name), []

    def inject_failure(*args, **kwargs):
        calls.append(method_name)
        if len(calls) != call_number:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise RuntimeError("planned crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planned crash"
    ):
        patch.setattr(target, method_name, inject_failure)
        yield
