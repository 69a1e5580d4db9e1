"""Tests for message decoding. All bodies are synthetic, and many are deliberately malformed."""

import json
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kelvinlake.functions.payload import quoted_temperature, rejection_reason
from kelvinlake.plans.bronze import filter_accepted, decode, rejected
from tests.support import (
    INF,
    NAN,
    at,
    make_messages_df,
    get_physical_plan,
    collect_sorted_tuples,
)

TIME = at(8, 15, 2)
NULL_READING = (None, None, None)


def payload(timestamp='"2025-03-03 08:15:02"', device="7", temperature="18.5") -> bytes:
    text = f'{{"temperature": {temperature}, "timestamp": {timestamp}, "deviceId": {device}}}'
    return text.encode()


DECODE_CASES = {
    payload(): (TIME, 7, 18.5),
    payload(timestamp='"2025-03-03 08:15:02.25"'): (at(8, 15, 2.25), 7, 18.5),
    payload(timestamp='"2025-03-03T08:15:02"'): (TIME, 7, 18.5),
    payload(timestamp='"2025-03-03T08:15:02Z"'): (TIME, 7, 18.5),
    payload(timestamp='"2025-03-03T13:45:02+05:30"'): (TIME, 7, 18.5),
    payload(timestamp=str(int(TIME.timestamp()))): (TIME, 7, 18.5),
    payload(timestamp="-60"): (datetime(1969, 12, 31, 23, 59, tzinfo=UTC), 7, 18.5),
    payload(timestamp="1740989702.5"): (None, 7, 18.5),
    payload(timestamp='"1740989702"'): (None, 7, 18.5),
    payload(timestamp="1740989702000"): (None, 7, 18.5),
    payload(timestamp=str(2**63 - 1)): (None, 7, 18.5),
    payload(timestamp='"08:15:02"'): (None, 7, 18.5),
    payload(timestamp='"2025-02-30 08:15:02"'): (None, 7, 18.5),
    payload(timestamp='"not synced"'): (None, 7, 18.5),
    payload(timestamp='""'): (None, 7, 18.5),
    payload(timestamp='{"deviceId": 9}'): (None, 7, 18.5),
    payload(device=str(-(2**31))): (TIME, -(2**31), 18.5),
    payload(device=str(2**31)): (TIME, None, 18.5),
    payload(device=str(10**30)): (TIME, None, 18.5),
    payload(device='"7"'): (TIME, None, 18.5),
    payload(device="7.0"): (TIME, None, 18.5),
    payload(temperature="18"): (TIME, 7, 18.0),
    payload(temperature="-1.85e1"): (TIME, 7, -18.5),
    payload(temperature="NaN"): (TIME, 7, NAN),
    payload(temperature='"NaN"'): (TIME, 7, NAN),
    payload(temperature="Infinity"): (TIME, 7, INF),
    payload(temperature='"-Infinity"'): (TIME, 7, -INF),
    payload(temperature='"+INF"'): (TIME, 7, None),
    payload(temperature='"nan"'): (TIME, 7, None),
    payload(temperature='"ERROR"'): (TIME, 7, None),
    payload(temperature='"18.5"'): (TIME, 7, None),
    payload(temperature="null"): (TIME, 7, None),
    payload(temperature="false"): (TIME, 7, None),
    payload(temperature='[18.5, {"deviceId": 9}]'): (TIME, 7, None),
    b'{"board": {"temperature": 40}, "deviceID": 7, "Timestamp": 0}': NULL_READING,
    b'{"meta": {"timestamp": "2025-01-01 00:00:00"}, "timestamp": "12:30:00"}': NULL_READING,
    b'{"meta": {"timestamp": 5}, "timestamp": 18446744073710}': NULL_READING,
    b'{"time\\u0073tamp": "12:30:00", "meta": {"timestamp": 5}}': NULL_READING,
    b'{"meta": {"timestamp": "x"}, "timestamp": "2025-03-03 08:15:02"}': (
        TIME,
        None,
        None,
    ),
    b' {"note": "\xff",\n"temperature": 3}\n': (None, None, 3.0),
    payload()[:-1]: NULL_READING,
    payload(temperature='"ERROR"')[:-1]: NULL_READING,
    payload()[:-1] + b', "note": "cut he': NULL_READING,
    b'{"deviceId": 7, "temperature": 18.5, "timestamp": "2025-03-03 08:1': NULL_READING,
    b"[" + payload() + b"]": NULL_READING,
    b"null": NULL_READING,
    b"\x00\xfe": NULL_READING,
    b"": NULL_READING,
    None: NULL_READING,
}
ERROR_REASON_CASES = {
    None: "empty",
    b"": "empty",
    b" ": "malformed",
    b"null": "malformed",
    b"[]": "malformed",
    b'"ERROR"': "malformed",
    b'[{"temperature": "ERROR"}]': "malformed",
    b'{"temperature": "ERROR"': "malformed",
    b"{}": "missing",
    b'{"temperature": null}': "missing",
    b'{"Temperature": "ERROR"}': "missing",
    b'{"deviceId": "seven", "temperature": "ERROR"}': "sensor_error",
    b'{"temperature": "ERROR "}': "wrong_type",
    b'{"temperature": ""}': "wrong_type",
    b'{"temperature": "null"}': "wrong_type",
    b'{"temperature": ["ERROR"]}': "wrong_type",
}
QUOTED_NUMBER_CASES = {
    "21.5": 21.5,
    "  -3,25 ": -3.25,
    "007": 7.0,
    "ERROR": None,
    "21.5 C": None,
    "+4": None,
    "4.": None,
    ",5": None,
    "1e3": None,
    "4\n": None,
    "\t4": None,
    "٤": None,
}

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text("0123456789.ER"),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.just("temperature"), children),
    max_leaves=3,
)
JSON_OBJECTS = st.dictionaries(
    st.sampled_from(["timestamp", "deviceId", "temperature"]), JSON_VALUES
)


def apply_expression(spark, expression, bodies) -> list:
    decoded_df = decode(make_messages_df(spark, *bodies))
    result_df = decoded_df.select(
        "sequence_number", expression(F.col("payload")).alias("result")
    )
    return [result for _, result in collect_sorted_tuples(result_df)]


def test_invalid_value_nulls_only_its_own_column(spark, either_way):
    columns = ("sequence_number", "event_time", "device_id", "temperature")
    actual = collect_sorted_tuples(
        decode(make_messages_df(spark, *DECODE_CASES)), *columns
    )
    for (body, (event_time, device, temperature)), row in zip(
        DECODE_CASES.items(), actual, strict=True
    ):
        assert row[1:] == (
            event_time,
            device,
            pytest.approx(temperature, nan_ok=True),
        ), body


def test_payload_preserves_full_body_and_replaces_invalid_utf8(spark):
    long_text = " Tür ❄ " * 10_000
    bodies = [None, b"", b"a\xffb", long_text.encode()]
    assert apply_expression(spark, lambda col: col, bodies) == [
        None,
        "",
        "a�b",
        long_text,
    ]


def test_rejected_message_gets_first_applicable_reason(spark):
    assert (
        dict(
            zip(
                ERROR_REASON_CASES,
                apply_expression(spark, rejection_reason, ERROR_REASON_CASES),
            )
        )
        == ERROR_REASON_CASES
    )


def test_quoted_temperature_parses_only_plain_decimal_strings(spark):
    bodies = [payload(temperature=json.dumps(text)) for text in QUOTED_NUMBER_CASES]
    assert (
        dict(
            zip(
                QUOTED_NUMBER_CASES, apply_expression(spark, quoted_temperature, bodies)
            )
        )
        == QUOTED_NUMBER_CASES
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    objects=st.lists(JSON_OBJECTS, min_size=20),
    junk=st.lists(st.binary(max_size=12), min_size=5),
)
def test_accepts_messages_with_numeric_temperature_and_rejects_others(
    spark, objects, junk
):
    decoded_df = decode(
        make_messages_df(spark, *(json.dumps(item).encode() for item in objects), *junk)
    )
    all_indices = range(len(objects) + len(junk))
    numeric_indices = [
        n
        for n, item in enumerate(objects)
        if type(item.get("temperature")) in (int, float)
    ]
    assert collect_sorted_tuples(filter_accepted(decoded_df), "sequence_number") == [
        (n,) for n in numeric_indices
    ]
    assert collect_sorted_tuples(rejected(decoded_df), "sequence_number") == [
        (n,) for n in all_indices if n not in numeric_indices
    ]


def test_filters_on_decoded_fields_do_not_reparse_json(spark, bus):
    readings_df = filter_accepted(decode(bus.source.read(spark))).dropna(
        subset=["device_id", "event_time"]
    )
    assert (
        get_physical_plan(readings_df).count(
            "from_json(StructField(timestamp,TimestampType"
        )
        == 1
    )
