"""Test message encoding and parsing, using Python's json module as the reference."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from kerbwatch.ingest import messages
from kerbwatch.schemas import READING_COLUMNS
from tests.builders import make_df, payload, get_query_plan, make_topic_messages
from tests.comparison import assert_same_rows

TEXTS = (
    st.none()
    | st.text(st.characters(codec="utf-8"), max_size=6)
    | st.text('ab":,{} \\', max_size=6)
)
TIMES = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 2**32)
VALUES = (
    st.none()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.decimals(-999, 999, places=3).map(float)
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(TIMES, TEXTS, TEXTS, VALUES), min_size=40, max_size=60))
def test_json_formatting_does_not_affect_parsing(spark, readings):
    dump_options = (
        {},
        {"ensure_ascii": False},
        {"separators": (",", ":")},
        {"indent": 1, "sort_keys": True},
    )
    records = [dict(zip(READING_COLUMNS, row)) for row in readings]
    payloads = [
        json.dumps(record, **options).encode()
        for options in dump_options
        for record in records
    ]
    parsed_df = (
        messages.parse(make_topic_messages(spark, *payloads))
        .orderBy("topic_offset")
        .select(*READING_COLUMNS)
    )
    assert [tuple(row) for row in parsed_df.collect()] == readings * len(dump_options)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(TIMES, TEXTS, TEXTS, TEXTS), min_size=40, max_size=60))
def test_encode_decode_round_trip(spark, readings):
    encoded_df = messages.encode(
        make_df(
            spark,
            "ts bigint, node_id string, sensor_path string, value_hrf string",
            readings,
        )
    )
    assert all(
        tuple(json.loads(row.value)) == READING_COLUMNS for row in encoded_df.collect()
    )
    assert_same_rows(messages.decode(encoded_df), readings)


def test_truncated_payloads_are_malformed(spark):
    full_payload = payload(1, value_hrf=12.5)
    parsed_df = messages.parse(
        make_topic_messages(
            spark, *(full_payload[:end] for end in range(1, len(full_payload)))
        )
    )
    assert parsed_df.select(*READING_COLUMNS, "reason").distinct().collect() == [
        (None, None, None, None, "malformed")
    ]


def test_rejection_reason_is_first_validation_failure(spark):
    # The invalid payloads are synthetic.
    expected = {
        None: "empty",
        b"": "empty",
        b"\xff\xfe": "malformed",
        b"[" + payload(1) + b"]": "malformed",
        payload(1) + b"]": "malformed",
        b"{}": "missing_ts",
        payload(None, sensor_path=None): "missing_ts",
        payload(1.5, sensor_path=None): "bad_ts",
        payload("2024-08-05"): "bad_ts",
        payload(1, sensor_path=None): "missing_path",
        payload("1", None, value_hrf="NA"): None,
        payload(1, value_hrf="NaN"): None,
        payload(1, value_hrf=float("nan")): "malformed",
        b'{"ts":1,"sensor_path":"a","x":+INF}': "malformed",
        b'{"ts":1,"sensor_path":"a"}, {"ts":"end of payload"}] junk': "malformed",
    }
    parsed_df = messages.parse(make_topic_messages(spark, *expected)).orderBy(
        "topic_offset"
    )
    assert [row.reason for row in parsed_df.collect()] == list(expected.values())


def test_filters_do_not_reparse_payloads(odd, capsys):
    assert (
        get_query_plan(
            messages.parse_complete_readings(odd.topic().read()), capsys
        ).count("from_json")
        == 1
    )
