"""Tests for message validation against Python's JSON parser. Malformed payloads are synthetic."""

import json
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gaugeworks.functions.times import MAX_EPOCH_MILLIS
from gaugeworks.operators import messages
from gaugeworks.operators.frames import create_literal_df
from gaugeworks.schemas import FLAGS, MEASURES, MESSAGE_SCHEMA, VALUE_COLUMNS
from tests.comparing import assert_same_rows
from tests.samples import (
    at,
    create_deliveries_df,
    epoch_millis_at,
    payload,
    collect_sorted_rows,
)


def create_payloads_df(spark, payloads):
    return create_deliveries_df(
        spark, [(index, at(0), body) for index, body in enumerate(payloads)]
    )


def with_temp(text):
    return payload(temp=777).replace(b"777", text)


def get_expected_verdict(body):
    try:
        message = json.loads(body.decode("utf-8"))
    except UnicodeDecodeError:
        return "encoding"
    except ValueError:
        return "syntax"
    if not isinstance(message, dict):
        return "syntax"
    if set(message) != set(MESSAGE_SCHEMA.names):
        return "keys"
    has_valid_values = (
        type(message["sensor"]) is str
        and type(message["timestamp"]) is int
        and 0 <= message["timestamp"] <= MAX_EPOCH_MILLIS
        and all(type(message[name]) is bool for name in FLAGS)
        and all(type(message[name]) in (int, float) for name in MEASURES)
    )
    return "valid" if has_valid_values else "value"


CASES = {
    "valid": [
        payload(),
        payload(temp=27),
        payload(timestamp=0),
        payload(timestamp=MAX_EPOCH_MILLIS),
        payload(sensor='"+INF" \\ ~sótano'),
        b' \r\n{"temp": [1, {"a": null}],\t' + payload()[1:] + b"\n",
        payload().replace(b'"co"', b'"\\u0063o"'),
        *map(
            with_temp, [b"NaN", b"Infinity", b"-Infinity", b"1e999", b"-0", b"2.5E+1"]
        ),
    ],
    "encoding": [payload().replace(b'"a"', b'"s\xf3tano"'), b"\xed\xa0\x80"],
    "syntax": [
        b"",
        b"null",
        b'"text"',
        b"[" + payload() + b"]",
        payload()[:-1],
        payload() + b" x",
        payload() + b"," + payload(),
        payload() + b',{"end":0}]}',
        payload() + b'],"more":[1',
        b"\xef\xbb\xbf" + payload(),
        payload().replace(b'"', b"'"),
        payload().replace(b'"a"', b'"a\tb"'),
        *map(
            with_temp,
            [b"+INF", b"-INF", b"+Infinity", b"nan", b"01", b"1.", b"[1,,2]", b"1,"],
        ),
    ],
    "keys": [b"{}", payload(battery=3), payload().replace(b'"co"', b'"Co"')],
    "value": [
        *(payload(temp=value) for value in (None, "27.5", "NaN", True, [1])),
        *(
            payload(timestamp=value)
            for value in (-1, 1.0, "1", MAX_EPOCH_MILLIS + 1, 10**30)
        ),
        payload(timestamp=777).replace(b"777", b"1e3"),
        payload(light=1),
        payload(light="true"),
        payload(sensor=5),
        payload()[:-1] + b', "temp": null}',
    ],
}


@pytest.mark.parametrize("verdict", CASES)
def test_validate_messages_assigns_expected_verdict(spark, verdict):
    validated_df = messages.validate_messages(create_payloads_df(spark, CASES[verdict]))
    assert collect_sorted_rows(validated_df, "payload", "verdict") == sorted(
        (p, verdict) for p in CASES[verdict]
    )


def test_fuzzed_message_validation_and_parsing_match_python_json(spark):
    rng = random.Random(1)
    fragments = [bytes([byte]) for byte in b'{}[]",:\\ \n0-+.e\xc3~'] + [
        b"",
        b"null",
        b'"x":[{}],',
    ]
    bodies = []
    for _ in range(6000):
        body = rng.choice(CASES["valid"])
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(body) + 1)
            body = (
                body[:offset]
                + rng.choice(fragments)
                + body[offset + rng.choice([0, 0, 1, 4]) :]
            )
        bodies.append(body)

    validated_df = messages.validate_messages(create_payloads_df(spark, bodies))
    assert collect_sorted_rows(validated_df, "payload", "verdict") == sorted(
        (body, get_expected_verdict(body)) for body in bodies
    )
    valid_messages = {
        index: json.loads(body)
        for index, body in enumerate(bodies)
        if get_expected_verdict(body) == "valid"
    }
    expected = [
        (
            index,
            *(
                float(m[name]) if name in MEASURES else m[name]
                for name in MESSAGE_SCHEMA.names
            ),
        )
        for index, m in valid_messages.items()
    ]
    assert len(expected) > 200
    assert_same_rows(
        messages.filter_accepted_messages(validated_df).drop("publish_time").collect(),
        expected,
    )


reading_strategy = st.tuples(
    st.text() | st.sampled_from(["NaN", "Infinity", '":"NaN"']),
    st.integers(0, MAX_EPOCH_MILLIS),
    *(st.booleans() if name in FLAGS else st.floats() for name in VALUE_COLUMNS),
)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(reading_strategy, min_size=20, max_size=40))
def test_encoded_readings_round_trip_exactly(spark, readings):
    encoded_df = messages.encode_messages(
        create_literal_df(spark, readings, MESSAGE_SCHEMA.toDDL())
    )
    decoded_rows = messages.filter_accepted_messages(
        messages.validate_messages(encoded_df)
    ).collect()
    assert sorted(repr(tuple(row)) for row in decoded_rows) == sorted(
        map(repr, readings)
    )


def test_encoded_keys_are_in_schema_order(spark):
    row = ("NaN", 5, 0.5, math.nan, True, -math.inf, False, 5e-5, 27.0)
    ((body,),) = collect_sorted_rows(
        messages.encode_messages(
            create_literal_df(spark, [row], MESSAGE_SCHEMA.toDDL())
        )
    )
    assert repr(json.loads(body)) == repr(dict(zip(MESSAGE_SCHEMA.names, row)))


def test_repair_applies_only_safe_fixes(spark):
    repairable = [
        payload(temp="27.5"),
        payload(temp=27.5, firmware="2"),
        payload(temp=1, TEMP=27.5),
        payload(temp="2.75e1").replace(b'"sensor"', b'"Sensor"'),
    ]
    unrepairable = [
        *(payload(temp=text) for text in ("27 C", " 27", "NaN", "1e999", "027", None)),
        payload(timestamp="5"),
        payload(light="true"),
        payload().replace(b'"co"', b'"carbon"'),
        b"\xff",
        b"[]",
    ]
    repaired_df = messages.repair_messages(
        create_payloads_df(spark, repairable + unrepairable)
    )
    accepted_rows = collect_sorted_rows(
        messages.filter_accepted_messages(repaired_df), "message_id", "temp"
    )
    assert accepted_rows == [(index, 27.5) for index in range(len(repairable))]
    assert collect_sorted_rows(
        messages.filter_rejected_messages(repaired_df), "payload"
    ) == sorted(zip(unrepairable))


def test_processing_timestamp_uses_given_clock_and_preserves_event_time(spark):
    accepted_df = messages.filter_accepted_messages(
        messages.validate_messages(create_payloads_df(spark, [payload(7)]))
    )
    timestamped_df = messages.add_processing_timestamp(accepted_df, lit(at(3661.9)))
    assert collect_sorted_rows(
        timestamped_df, "event_timestamp", "processing_timestamp"
    ) == [(epoch_millis_at(7), "2025-03-31 01:01:01")]
