import json
import os
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, struct, when

from gaugeworks.errors import JobError
from gaugeworks.operators.frames import conform_to_schema, create_literal_df
from gaugeworks.schemas import CHARACTER_SCHEMA
from gaugeworks.scratch import materialize
from gaugeworks.sources.avro import read_avro, write_avro
from gaugeworks.sources.tables import TableLayout, Table
from gaugeworks.sources.topics import (
    JsonLinesTopic,
    KafkaTopic,
    kafka_records_to_deliveries,
    open_topic,
)
from tests.crashes import crash_in
from tests.samples import at, make_character, create_characters_df, collect_sorted_rows

UNPARTITIONED_LAYOUT = TableLayout("key int, value string, part int")
PARTITIONED_LAYOUT = TableLayout(UNPARTITIONED_LAYOUT.ddl, ("part",))


def create_df(spark, *rows):
    return create_literal_df(spark, rows, UNPARTITIONED_LAYOUT.ddl)


def create_failing_df(spark):
    value = when(col("id") == 3, raise_error("made-up failure")).otherwise("new")
    return spark.range(4).withColumns({"key": lit(9), "value": value, "part": lit(1)})


def test_replace_creates_table_and_overwrites_all_rows(spark, work):
    table = Table(spark, work.table("t"), UNPARTITIONED_LAYOUT)
    table.replace(create_df(spark, (1, "a", 1), (2, "b", 1)))
    table.replace(table.read().filter("key = 2"))
    assert collect_sorted_rows(table.read()) == [(2, "b", 1)]
    table.replace(create_df(spark))
    assert table.read().isEmpty()


@pytest.mark.parametrize(
    ("layout", "write"),
    [
        (UNPARTITIONED_LAYOUT, Table.replace),
        (PARTITIONED_LAYOUT, Table.replace_partitions),
    ],
)
def test_failed_write_preserves_data_even_without_metastore(spark, work, layout, write):
    table = Table(spark, work.table("t"), layout).create()
    write(table, create_df(spark, (1, "a", 1)))
    with pytest.raises(Exception, match="made-up failure"):
        write(table, create_failing_df(spark))
    assert collect_sorted_rows(table.read()) == [(1, "a", 1)]
    spark.sql(f"DROP TABLE {table.name}")
    assert collect_sorted_rows(table.create().read()) == [(1, "a", 1)]


def test_upsert_rewrites_only_partitions_with_changes(spark, work):
    table = Table(spark, work.table("t"), PARTITIONED_LAYOUT).create()
    table.append(
        create_df(spark, (1, "a", 1), (1, "b", 1), (None, "c", 1), (3, "d", 2))
    )
    unchanged_files = {file for file in table.read().inputFiles() if "part=2" in file}
    table.upsert(create_df(spark, (1, "x", 1), (4, "y", 3)), ["key"])
    assert collect_sorted_rows(table.read()) == [
        (1, "x", 1),
        (3, "d", 2),
        (4, "y", 3),
        (None, "c", 1),
    ]
    assert unchanged_files < set(table.read().inputFiles())


def test_create_recovers_upsert_interrupted_during_partition_overwrite(spark, work):
    table = Table(spark, work.table("t"), PARTITIONED_LAYOUT).create()
    table.append(create_df(spark, (1, "a", 1), (2, "b", 1)))
    with crash_in("gaugeworks.sources.tables.Table.replace_partitions"):
        table.upsert(create_df(spark, (1, "x", 1)), ["key"])
    for file in table.read().inputFiles():
        Path(urlsplit(file).path).unlink()
    assert collect_sorted_rows(table.create().read()) == [(1, "x", 1), (2, "b", 1)]


@pytest.mark.parametrize(
    "columns",
    ["(other int) USING parquet", f"({UNPARTITIONED_LAYOUT.ddl}) USING parquet"],
)
def test_create_rejects_schema_or_partitioning_mismatch(spark, work, columns):
    table_name = work.table("t")
    spark.sql(f"CREATE TABLE {table_name} {columns}")
    with pytest.raises(JobError):
        Table(spark, table_name, PARTITIONED_LAYOUT).create()


def test_conform_to_schema_matches_by_name_and_enforces_required_fields(spark):
    reordered_origin = struct("origin.url", "origin.name")
    df = (
        create_characters_df(spark, [make_character(1)])
        .withColumn("origin", reordered_origin)
        .drop("type")
    )
    conformed_df = conform_to_schema(df.withColumn("extra", lit(1)), CHARACTER_SCHEMA)
    assert conformed_df.first().asDict(recursive=True) == make_character(1, type=None)
    with pytest.raises(PySparkException, match="required field name"):
        conform_to_schema(
            create_characters_df(spark, [make_character(1, name=None)]),
            CHARACTER_SCHEMA,
        ).collect()


def test_avro_files_embed_declared_schema(spark, tmp_path):
    records = [
        make_character(1, type=None, episode=[]),
        make_character(2, name='"Ær"\nb'),
    ]
    output_dir = tmp_path / "extract"
    write_avro(
        create_characters_df(spark, records),
        str(output_dir),
        CHARACTER_SCHEMA,
        "Character",
    )

    actual_rows = read_avro(spark, str(output_dir)).orderBy("id").collect()
    assert [row.asDict(recursive=True) for row in actual_rows] == records
    header = next(output_dir.glob("*.avro")).read_bytes().decode("latin-1")
    writer_schema, _ = json.JSONDecoder().raw_decode(
        header, header.index('{"type":"record"')
    )
    assert json.dumps(writer_schema).count('"null"') == 1
    assert writer_schema["fields"][4] == {"name": "type", "type": ["null", "string"]}


def test_write_avro_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(JobError, match="notes.txt"):
        write_avro(
            create_characters_df(spark, []),
            str(tmp_path),
            CHARACTER_SCHEMA,
            "Character",
        )
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("kind", ["", "parquet:"])
def test_file_topic_appends_are_idempotent_per_segment(spark, work, kind):
    topic = open_topic(spark, kind + work.path("topic"))
    for segment in ("first", "first", None):
        topic.publish(
            create_literal_df(spark, [["ó".encode()]], "payload binary"), segment
        )
    assert collect_sorted_rows(topic.read(), "payload") == [("ó".encode(),)] * 2


def test_json_lines_topic_uses_file_mtime_as_publish_time(spark, tmp_path):
    file = tmp_path / "messages.jsonl"
    file.write_bytes(b"{}\n\xff\n")
    os.utime(file, (at(90).timestamp(),) * 2)
    deliveries_df = JsonLinesTopic(spark, str(tmp_path)).read()
    assert collect_sorted_rows(deliveries_df, "publish_time", "payload") == [
        (at(90), b"{}"),
        (at(90), b"\xff"),
    ]


def test_kafka_url_parsing_and_record_conversion(spark):
    topic = open_topic(
        spark, "kafka://one:9092,two:9092/sensors?maxOffsetsPerTrigger=5"
    )
    assert topic == KafkaTopic(
        spark, "one:9092,two:9092", "sensors", {"maxOffsetsPerTrigger": "5"}
    )
    records_df = create_literal_df(
        spark,
        [(0, 7, at(1), b"{}"), (1, 7, at(2), None)],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    assert collect_sorted_rows(kafka_records_to_deliveries(records_df)) == [
        (7, at(1), b"{}"),
        (2**48 + 7, at(2), b""),
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        urlsplit(file).path.startswith(urlsplit(checkpoint_dir).path)
        for file in df.inputFiles()
    )


def test_workspace_drops_its_tables_from_catalog(spark, work):
    table = Table(spark, work.table("t"), UNPARTITIONED_LAYOUT).create()
    work.drop_tables()
    assert not table.exists()
