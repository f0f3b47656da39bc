"""Message serialization: one UTF-8 JSON object per reading, with ts, node_id, sensor_path and value_hrf."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    is_valid_utf8,
    length,
    lit,
    md5,
    struct,
    substring_index,
    to_json,
    when,
)

from kerbwatch import schemas
from kerbwatch.functions.columns import all_not_null, with_columns_evaluated_once
from kerbwatch.functions.numbers import parse_integer, parse_number
from kerbwatch.warehouse.catalog import Warehouse
from kerbwatch.warehouse.table import Table

# Fast path: nearly all payloads have these four fields in this order, with plain numbers and no escapes.
# Splitting them on delimiters takes a third of the time of the JSON parser.
_PLAIN_TEXT = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_INTEGER = r"-?+(?:0|[1-9][0-9]{0,17}+)"
_PLAIN_NUMBER = rf"{_PLAIN_INTEGER}(?:\.[0-9]{{1,20}}+)?+"
_PLAIN_PAYLOAD = (
    rf'\A\{{"ts": ?+{_PLAIN_INTEGER}, ?+"node_id": ?+{_PLAIN_TEXT}, ?+"sensor_path": ?+{_PLAIN_TEXT},'
    rf' ?+"value_hrf": ?+("?+){_PLAIN_NUMBER}\1\}}\z'
)

# For all other payloads, fields are parsed as strings first because producers quote some numbers.
_FIELDS_SCHEMA = (
    f"array<struct<{schemas.build_string_schema(schemas.READING_COLUMNS)}>>"
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode(readings: DataFrame) -> DataFrame:
    """Serialize each reading to a JSON payload in ``value``, writing all four fields even when null."""
    text = to_json(struct(*schemas.READING_COLUMNS), {"ignoreNullFields": "false"})
    return readings.select(text.cast("binary").alias("value"))


def decode(messages: DataFrame) -> DataFrame:
    """Deserialize payloads from ``encode`` into the loader's readings, keeping each value as the original string."""
    schema = "ts bigint, node_id string, sensor_path string, value_hrf string"
    fields = from_json(col("value").cast("string"), schema)
    return messages.select(inline(array(fields)))


def parse(messages: DataFrame) -> DataFrame:
    """Add the four fields of each payload and a rejection ``reason``, which is null for valid messages.

    Missing or invalid fields are null, as are all fields of a payload that is not exactly one
    complete JSON object. Supports batch and streaming input, and parses each payload once.
    """
    text = col("value").cast("string")
    is_plain = col("_plain")
    # Spark's parser ignores content after the first value. Parsing a sentinel appended to the payload
    # proves there is no trailing content. The sentinel is the payload's own hash, which it cannot contain.
    sentinel = md5("value")
    wrapped_json = concat(lit("["), text, lit(', {"ts": "'), sentinel, lit('"}]'))
    objects = when(~is_plain, from_json(wrapped_json, _FIELDS_SCHEMA, _STRICT_JSON))
    body_expr = when(
        ~is_plain & (get("_objects", 1)["ts"] == sentinel), get("_objects", 0)
    )
    body = col("_body")

    def extract_between(
        start_delim: str, end_delim: str, end_occurrence: int
    ) -> Column:
        return substring_index(
            substring_index(text, end_delim, end_occurrence), start_delim, -1
        )

    plain_value = btrim(substring_index(text, ":", -1), lit(' "}'))
    df = messages.withColumn(
        "_plain", when(is_valid_utf8(text), text.rlike(_PLAIN_PAYLOAD))
    )
    df = with_columns_evaluated_once(
        df.withColumn("_objects", objects).withColumn("_body", body_expr),
        ts=when(is_plain, extract_between(":", ",", 1).cast("bigint")).otherwise(
            parse_integer(body["ts"])
        ),
        node_id=when(is_plain, extract_between('"', '"', 6)).otherwise(body["node_id"]),
        sensor_path=when(is_plain, extract_between('"', '"', 10)).otherwise(
            body["sensor_path"]
        ),
        value_hrf=when(is_plain, plain_value.cast("double")).otherwise(
            parse_number(body["value_hrf"])
        ),
    )
    reason = (
        when(is_plain, None)
        .when(coalesce(length("value"), lit(0)) == 0, "empty")
        .when(body.isNull(), "malformed")
        .when(body["ts"].isNull(), "missing_ts")
        .when(col("ts").isNull(), "bad_ts")
        .when(col("sensor_path").isNull(), "missing_path")
    )
    return df.select(
        *messages.columns, *schemas.READING_COLUMNS, reason.alias("reason")
    )


def parse_complete_readings(messages: DataFrame) -> DataFrame:
    """Parse messages, keep those with all four fields, and drop the raw payloads."""
    return (
        parse(messages)
        .filter(all_not_null(*schemas.READING_COLUMNS))
        .drop("value", "reason")
    )


def drop_accepted_payloads(parsed_df: DataFrame) -> DataFrame:
    """Null out accepted payloads to make the batch cheaper to cache. Only quarantined messages need theirs."""
    return parsed_df.withColumn("value", when(col("reason").isNotNull(), col("value")))


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("reason").isNull())


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("reason").isNotNull())


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of rejected messages, with their payloads and rejection reasons."""
    return warehouse.table("rejected_messages", f"{schemas.MESSAGES}, reason string")
