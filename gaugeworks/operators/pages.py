"""Parse responses from the paginated catalog API and validate their records.

A response is a row with ``fetch_id``, ``page`` and ``body``. It is *usable* if the body is one JSON
object whose ``results`` is an array, regardless of the HTTP status.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    from_json,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from gaugeworks.functions import json_values as J
from gaugeworks.functions.binding import let
from gaugeworks.operators.frames import cached, expand_struct
from gaugeworks.operators.joins import join_side
from gaugeworks.schemas import CHARACTER_SCHEMA

RESULTS_KEY = "results"


def count_records(responses: DataFrame) -> DataFrame:
    """Add ``records``, the length of the results array; null if the response is unusable."""
    return expand_struct(
        responses.drop("records"),
        struct(J.array_length(_extract_results()).alias("records")),
    )


def validate_records(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per element and validate each against the character schema.

    Besides ``fetch_id``, ``page`` and ``usable``, each row has:

    * ``position``: the element's 1-based index in the array;
    * ``bad_field``: its first invalid field, ``record`` if it is not an object, or null if valid;
    * ``extra_keys``: its keys that are not in the schema, sorted and comma-separated;
    * ``record``: its typed fields;
    * ``content``: the text of an invalid element, or the body of an unusable response.

    An unusable or empty response produces a single row with a null position.
    """
    items_df = responses.select(
        "fetch_id", "page", "body", _parse_result_items().alias("items")
    )
    is_usable = col("items").isNotNull()
    flagged_df = items_df.withColumns(
        {"usable": is_usable, "body": when(~is_usable, col("body"))}
    )
    parsed_df = (
        flagged_df.select("*", posexplode_outer("items").alias("index", "item"))
        .withColumn("object", J.as_object(col("item.element")))
        .withColumn("record", coalesce("item.record", _parse_record()))
    )
    validated_df = expand_struct(parsed_df, _findings())
    content = when(col("bad_field").isNotNull(), J.to_text(col("item.element")))
    return validated_df.select(
        "fetch_id",
        "page",
        "usable",
        (col("index") + 1).alias("position"),
        "bad_field",
        "extra_keys",
        "record",
        coalesce(content, "body").alias("content"),
    )


@contextmanager
def first_answers(responses: DataFrame) -> Iterator[DataFrame]:
    """Yield ``validate_records`` output for each page's first usable response, or else its last.

    Bodies are parsed once and cached for the duration of the context. Responses are deduplicated
    using ids alone, which avoids shuffling the records.
    """
    first_usable_id = F.min(when(col("usable"), col("fetch_id")))
    selected_id = coalesce(first_usable_id, F.max("fetch_id")).alias("fetch_id")
    with cached(validate_records(responses), fill=True) as validated_df:
        first_rows = validated_df.filter(coalesce("position", lit(1)) == 1)
        selected_df = first_rows.groupBy("page").agg(selected_id)
        with join_side(
            first_rows.select("fetch_id").join(selected_df, "fetch_id", "left_anti")
        ) as discarded_ids:
            yield validated_df.join(discarded_ids, "fetch_id", "left_anti")


def is_valid_record() -> Column:
    """Check whether a row from ``validate_records`` contains a valid record."""
    return col("position").isNotNull() & col("bad_field").isNull()


def filter_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return ``page``, ``position`` and the twelve fields of each valid record."""
    return validated_df.filter(is_valid_record()).select("page", "position", "record.*")


def rejects(validated_df: DataFrame) -> DataFrame:
    """The unusable responses and invalid records, each with a ``reason``."""
    reason = when(col("usable"), concat(lit("invalid "), "bad_field"))
    with_reason = validated_df.withColumn(
        "reason", reason.otherwise("unusable response")
    )
    rejected_df = with_reason.filter(col("reason").isNotNull())
    return rejected_df.select("page", "fetch_id", "position", "reason", "content")


@cache
def _extract_results() -> Column:
    return let(J.parse_object(col("body")), lambda obj: J.get_member(obj, RESULTS_KEY))


@cache
def _parse_result_items() -> Column:
    """Parse the results into structs with either a valid ``record`` or an unvalidated ``element``.

    A page in the API's canonical format is valid by construction and is parsed in a single pass.
    """
    record_type = CHARACTER_SCHEMA.toNullable()
    page_type = StructType().add(RESULTS_KEY, ArrayType(record_type))
    null_record = lit(None).cast(record_type)
    null_element = lit(None).cast("string")

    def build_item(record: Column, element: Column) -> Column:
        return struct(record.alias("record"), element.alias("element"))

    records = from_json("body", page_type)[RESULTS_KEY]
    elements = let(_extract_results(), J.as_array)
    return when(
        _is_canonical_page(),
        transform(records, lambda record: build_item(record, null_element)),
    ).otherwise(transform(elements, lambda element: build_item(null_record, element)))


def _is_canonical_page() -> Column:
    """Check for a flat ``info`` object, then records with exactly the schema's keys, in order."""
    scalar = f"(?:{J.STRING_PATTERN}|{J.NUMBER_PATTERN}|null)"
    info = _build_list_pattern(f"{J.STRING_PATTERN}: ?+{scalar}")
    results = _build_canonical_pattern(ArrayType(CHARACTER_SCHEMA))
    return col("body").rlike(
        rf'\A\{{"info": ?+\{{{info}\}}, ?+"{RESULTS_KEY}": ?+{results}\}}\z'
    )


def _build_canonical_pattern(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        members = ""
        for field in data_type:
            key = f'{members and ", ?+"}"{field.name}": ?+'
            value = _build_canonical_pattern(field.dataType)
            members += f"(?:{key}(?:{value}|null))?+" if field.nullable else key + value
        return rf"\{{{members}\}}"
    if isinstance(data_type, ArrayType):
        return rf"\[{_build_list_pattern(_build_canonical_pattern(data_type.elementType))}\]"
    return J.STRING_PATTERN if isinstance(data_type, StringType) else r"[1-9]\d{0,8}+"


def _build_list_pattern(pattern: str) -> str:
    return f"(?:{pattern}(?:, ?+{pattern})*+)?+"


@cache
def _parse_record() -> Column:
    return _cast_json_fields(col("object"), CHARACTER_SCHEMA)


@cache
def _findings() -> Column:
    obj, record = col("object"), col("record")
    skip_validation = isnull("index") | isnotnull("item.record")
    bad_field = when(skip_validation, None).when(obj.isNull(), "record")
    for field in CHARACTER_SCHEMA:
        is_invalid = record[field.name].isNull()
        if field.nullable:
            is_invalid &= J.get_member(obj, field.name).isNotNull()
        bad_field = bad_field.when(is_invalid, field.name)
    extra_keys = sort_array(array_except(J.key_set(obj), lit(CHARACTER_SCHEMA.names)))
    return struct(
        bad_field.alias("bad_field"), concat_ws(",", extra_keys).alias("extra_keys")
    )


def _cast_json_fields(obj: Column, schema: StructType) -> Column:
    return struct(
        *(
            _cast_json_value(J.get_member(obj, f.name), f.dataType).alias(f.name)
            for f in schema
        )
    )


def _cast_json_value(value: Column, data_type: DataType) -> Column:
    """Cast a JSON value to ``data_type``; null if any part of it is null or of the wrong type."""
    if isinstance(data_type, StructType):
        fields = let(J.as_object(value), lambda obj: _cast_json_fields(obj, data_type))
        return let(
            fields,
            lambda f: when(
                reduce(and_, (f[n].isNotNull() for n in data_type.names)), f
            ),
        )
    if isinstance(data_type, ArrayType):
        items = transform(
            J.as_array(value),
            lambda item: _cast_json_value(item, data_type.elementType),
        )
        return let(
            items, lambda all_items: when(forall(all_items, isnotnull), all_items)
        )
    if isinstance(data_type, StringType):
        return J.as_string(value)
    return J.as_integer(value, data_type.simpleString())
