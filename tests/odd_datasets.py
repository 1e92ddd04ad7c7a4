"""Small edge-case datasets. All data, including the malformed text, is synthetic."""

import math
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeworks.sources import datasets
from tests.samples import (
    CSV_HEADER,
    at,
    make_character,
    make_csv_line,
    delivery,
    payload,
    reading,
    make_response,
)

SENSORS = ["a"] * 4 + ["b", "c", "d", "A", " a", "", "sótano", "\U0001f321"]
TEMPS = [
    20.0,
    20.0,
    25.0,
    25.5,
    26.0,
    26.0000001,
    28.0,
    28.0,
    31.5,
    0.0,
    -127.0,
    math.nan,
]
SECONDS_PER_YEAR = 365 * 86_400


def write_datasets(output_dir, empty=False):
    builders = {
        datasets.READINGS: _generate_readings,
        datasets.MESSAGES: _generate_messages,
        datasets.CSV_LINES: _generate_csv_lines,
        datasets.ROSTER: _generate_roster,
        datasets.PAGES: _generate_pages,
        datasets.CHARACTERS: _generate_characters,
        datasets.SNAPSHOTS: _generate_snapshots,
    }
    for dataset, build_rows in builders.items():
        rng = random.Random(dataset.name)
        rows = [] if empty else build_rows(rng)
        rng.shuffle(rows)
        schema = to_arrow_schema(StructType.fromDDL(dataset.ddl))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        location = Path(dataset.location(output_dir))
        location.mkdir()
        for name, part in (("a", table[:20]), ("b", table[20:])):
            pq.write_table(part, location / f"{name}.parquet", write_statistics=False)
    return str(output_dir)


def _generate_readings(rng):
    rows = [
        reading(
            rng.randrange(-60, 60) * 300 + rng.choice([0, 0, 0.000001, 59.999]),
            rng.choice([*TEMPS, None, math.inf, -math.inf]),
            rng.choice([*SENSORS, None]),
            co=rng.choice([None, math.nan, *[rng.random() / 100] * 8]),
            humidity=rng.uniform(30, 105),
            smoke=rng.random() / 20,
            motion=rng.choice([True, False, False, None]),
        )
        for _ in range(600)
    ]
    stuck_rows = [reading(-4000 + 720 * step, 21.5, "stuck") for step in range(12)]
    # Timestamps on the day before the Unix epoch, far in the future, and null.
    timestamp_edge_cases = [
        reading(-at(0).timestamp() - 100.5, 27.0),
        reading(11 * SECONDS_PER_YEAR),
        reading(None, 30.0),
    ]
    return rows + rows[:40] + stuck_rows + timestamp_edge_cases


def _generate_messages(rng):
    rows = []
    for message_id in rng.sample(range(-50, 5000), 400):
        published = rng.choice([0, 43_200, 86_400]) + rng.randrange(-60, 60) * 30
        rows.append(
            delivery(
                message_id,
                published,
                rng.choice([*TEMPS, math.inf]),
                taken=published
                + rng.choice(
                    [0, 0, 0, -30, -60, -1200, -90_000, 300, 301, SECONDS_PER_YEAR]
                ),
                sensor=rng.choice(SENSORS),
                smoke=rng.choice([0.02, 0.04, 0.05, math.nan]),
                motion=rng.random() < 0.5,
                light=rng.random() < 0.5,
            )
        )
    malformed_payloads = [
        b"",
        b"\xff{}",
        b"{}",
        payload()[:-9],
        payload(temp="27.5"),
        payload(temp=None),
        payload(battery=[3, {"volts": 1}]),
        payload(timestamp=-1),
        payload().replace(b'"co"', b'"CO"'),
        b'{"temp": "warm",\n' + payload(temp=33)[1:],
    ]
    rows += [
        (6000 + index, at(index * 45), body)
        for index, body in enumerate(malformed_payloads)
    ]
    return rows + rng.sample(rows, 60)


def _generate_csv_lines(rng):
    malformed_lines = [
        "",
        "1,a",
        CSV_HEADER,
        make_csv_line(0, "n/a"),
        make_csv_line(0, '"2,5"'),
        '1,"open,1,1',
    ]
    rows = [(-7, 1, CSV_HEADER), (9, 5, make_csv_line(0, 40.0, '"x, ""y"""'))]
    for file_id in range(4):
        lines = [
            make_csv_line(
                rng.randrange(-30, 30) * 300, rng.choice(TEMPS), rng.choice(SENSORS)
            )
            for _ in range(50)
        ]
        rows += [
            (file_id, line_no, line)
            for line_no, line in enumerate(lines + malformed_lines, start=1)
        ]
    return rows


def _generate_roster(_rng):
    site_by_sensor = {
        "a": "hall",
        "b": "hall",
        "c": "hall",
        "": "hall",
        "d": None,
        "sótano": "cellar",
    }
    return [
        (sensor, site, sensor != "b")
        for sensor, site in {**site_by_sensor, "mute": "attic"}.items()
    ]


def _generate_record(rng):
    locations = [
        {"name": name, "url": url}
        for name in ("Den", "den")
        for url in ("", "p/1", "p/2")
    ]
    character_id = rng.randrange(-2, 40)
    episode_urls = [
        f"episode/{character_id // 10 * 10 + offset}" for offset in range(6)
    ] + [f"pilot{character_id % 9}"]
    return make_character(
        character_id,
        name=rng.choice(
            ["Ana", "ANA ", "Anna", "Aná", "Naa", "a\tna", "A na", " ", "Бор", "бар"]
        ),
        status=rng.choice(["active"] * 4 + ["Active"]),
        type=rng.choice([None, "", "", "kin"]),
        origin=rng.choice(locations[:2]),
        location=rng.choice(locations),
        episode=rng.choices(episode_urls, k=rng.choice([0, 1, 2, 9])),
        created=rng.choice(
            ["2020-02-29T23:59:59+05:30", "2020-01-02T03:04:05.000001"] * 9 + [""]
        ),
    )


def _generate_pages(rng):
    invalid_records = [
        None,
        7,
        make_character("1"),
        make_character(2**31),
        make_character(1, origin={"name": "x"}),
    ]
    unusable_bodies = [
        None,
        "<html>",
        '{"results": null}',
        '{"results": [{"id": 1',
        '{"results": []}',
    ]
    rows = []
    for fetch_id in rng.sample(range(100), 30):
        records = [_generate_record(rng) for _ in range(3)] + rng.sample(
            invalid_records, 1
        )
        response_kwargs = (
            {"records": records}
            if rng.random() < 0.5
            else {"body": rng.choice(unusable_bodies)}
        )
        fetched = rng.randrange(2 * 3600, 4 * 3600)
        page = rng.choice([1, 2, 3, 4, 6, 9, 12])
        rows.append(make_response(fetch_id, page, **response_kwargs, fetched=fetched))
    return [*rows, make_response(200, 13, [make_character(99)])]


def _generate_characters(rng):
    record_with_nulls = make_character(
        50, origin={"name": None, "url": None}, episode=[None, "episode/1/"]
    )
    records = [_generate_record(rng) for _ in range(50)] + [
        record_with_nulls,
        make_character(99),
        make_character(2**40),
    ]
    return [tuple(record.values()) for record in records + records[-10:]]


def _generate_snapshots(rng):
    rows = []
    for day in (3, 10, 17, 18):
        records = [_generate_record(rng) for _ in range(30)] + [make_character(99)] * 2
        valid_records = [record for record in records if record["created"]]
        snapshot_records = (
            valid_records
            if day in (10, 18)
            else [*valid_records, make_character(7, created="soon")]
        )
        rows += [(*record.values(), date(2025, 3, day)) for record in snapshot_records]
    return rows
