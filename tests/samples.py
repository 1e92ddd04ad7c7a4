"""Builders for small test inputs. All sensors, characters and URLs are synthetic."""

import json
from datetime import UTC, datetime, timedelta

from gaugeworks.operators.frames import create_literal_df
from gaugeworks.sources.datasets import CHARACTERS, MESSAGES, PAGES, READINGS

START = datetime(2025, 3, 31, tzinfo=UTC)
CSV_HEADER = "ts,device,co,humidity,light,lpg,motion,smoke,temp"
DEFAULT_VALUES = {
    "co": 0.004,
    "humidity": 51.0,
    "light": False,
    "lpg": 0.007,
    "motion": False,
    "smoke": 0.02,
    "temp": 20.0,
}


def at(seconds):
    return START + timedelta(seconds=seconds)


def epoch_millis_at(seconds):
    return round(at(seconds).timestamp() * 1000)


def reading(seconds, temp=20.0, sensor="a", **overrides):
    ts = None if seconds is None else at(seconds)
    return (sensor, ts, *{**DEFAULT_VALUES, "temp": temp, **overrides}.values())


def payload(seconds=0, temp=20.0, sensor="a", **fields):
    message = {
        "sensor": sensor,
        "timestamp": epoch_millis_at(seconds),
        **DEFAULT_VALUES,
        "temp": temp,
    }
    return json.dumps(message | fields).encode()


def delivery(message_id, published, temp=20.0, taken=None, **fields):
    body = payload(published if taken is None else taken, temp, **fields)
    return (message_id, at(published), body)


def make_csv_line(seconds, temp=20.0, device="a"):
    return (
        f"{at(seconds).timestamp()},{device},0.004,51.0,false,0.007,false,0.02,{temp}"
    )


def make_character(character_id, **fields):
    return {
        "id": character_id,
        "name": f"Figure {character_id}",
        "status": "active",
        "species": "Moth",
        "type": "",
        "gender": "none",
        "origin": {"name": "Attic", "url": "place/1"},
        "location": {"name": "Porch", "url": "place/2"},
        "image": f"portrait/{character_id}",
        "episode": ["episode/2", "episode/1"],
        "url": f"character/{character_id}",
        "created": "2020-01-02T03:04:05.678Z",
    } | fields


def make_response(fetch_id, page, records=None, body=None, fetched=0):
    text = body if records is None else json.dumps({"info": {}, "results": records})
    return (fetch_id, page, at(fetched), 200, text)


def create_readings_df(spark, rows):
    return create_literal_df(spark, rows, READINGS.ddl)


def create_deliveries_df(spark, rows):
    return create_literal_df(spark, rows, MESSAGES.ddl)


def create_responses_df(spark, rows):
    return create_literal_df(spark, rows, PAGES.ddl)


def create_characters_df(spark, records):
    return create_literal_df(
        spark, [tuple(record.values()) for record in records], CHARACTERS.ddl
    )


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples, with UTC timestamps regardless of session or system time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    utc_columns = [
        [
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in c.to_pylist()
        ]
        for c in table.columns
    ]
    return sorted(
        zip(*utc_columns), key=lambda row: [(value is None, value) for value in row]
    )
