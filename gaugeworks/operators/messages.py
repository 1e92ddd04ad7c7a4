"""Encode, validate and repair the JSON messages of the sensor topic, in batch or in a stream."""

from collections.abc import Callable
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    format_string,
    is_valid_utf8,
    isnull,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    substring_index,
    timestamp_millis,
    to_json,
    when,
)

from gaugeworks.functions import json_values as J
from gaugeworks.functions.binding import let
from gaugeworks.functions.times import MAX_EPOCH_MILLIS, format_utc
from gaugeworks.operators.frames import expand_struct
from gaugeworks.schemas import FLAGS, MEASURES, MESSAGE_SCHEMA, VALUE_COLUMNS

VALID = "valid"

# The canonical format that publishers normally emit: keys in schema order, a single line, and a
# sensor in printable ASCII without commas or escapes. Such text is valid by construction, and its
# fields can be extracted individually, so a query skips JSON parsing and pays only for those it uses.
_CANONICAL_VALUE_PATTERNS = {
    "sensor": r'"[\p{Print}&&[^",\\]]*+"',
    "timestamp": r"[1-9]\d{0,13}+",
    **{
        name: "(?:true|false)" if name in FLAGS else J.NUMBER_PATTERN
        for name in VALUE_COLUMNS
    },
}
_CANONICAL_MEMBERS_PATTERN = ", ?+".join(
    f'"{key}": ?+{value}' for key, value in _CANONICAL_VALUE_PATTERNS.items()
)
_CANONICAL_MESSAGE_PATTERN = rf"\A\{{{_CANONICAL_MEMBERS_PATTERN}\}}\z"


def encode_messages(readings: DataFrame) -> DataFrame:
    """Serialize each reading as a UTF-8 JSON ``payload``, with the keys in schema order."""
    json_text = to_json(struct(*MESSAGE_SCHEMA.names), {"ignoreNullFields": "false"})
    # Spark quotes NaN and the infinities, which would turn them into strings.
    unquoted = regexp_replace(
        json_text, r'":"(?<!^\{"sensor":")(NaN|-?Infinity)"', '":$1'
    )
    return readings.select(unquoted.cast("binary").alias("payload"))


def is_canonical_message(text: Column) -> Column:
    """Check whether text is a valid message in canonical format. Other formats may be valid too."""
    return text.rlike(_CANONICAL_MESSAGE_PATTERN)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Validate each ``payload``, adding a ``verdict`` and the nine message fields.

    The fields are reliable only for valid messages. The verdict is the first of these that applies:

    * ``encoding``: the payload is not UTF-8;
    * ``syntax``: it is not exactly one JSON object;
    * ``keys``: its keys are not exactly those of the message schema;
    * ``value``: a value is null or of the wrong type, or the timestamp is outside 1970 to 9999;
    * ``valid``.
    """
    validated_df = expand_struct(_with_payload_text(messages), _build_validation_expr())
    return validated_df.select(*messages.columns, "verdict", *_fields())


def filter_accepted_messages(checked: DataFrame) -> DataFrame:
    """Return valid messages with their nine fields; ``timestamp`` is in epoch milliseconds."""
    return checked.filter(col("verdict") == VALID).drop("payload", "verdict")


def filter_rejected_messages(checked: DataFrame) -> DataFrame:
    """Return invalid messages with their raw payload and the verdict as ``reason``."""
    rejected = checked.filter(col("verdict") != VALID)
    return rejected.drop(*MESSAGE_SCHEMA.names).withColumnRenamed("verdict", "reason")


def as_readings(checked: DataFrame) -> DataFrame:
    """Apply ``filter_accepted_messages`` and convert ``timestamp`` to a Spark timestamp."""
    return filter_accepted_messages(checked).withColumn(
        "timestamp", timestamp_millis("timestamp")
    )


def decode_readings(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Decode valid messages into their nine fields, with ``timestamp`` as a Spark timestamp.

    In strict mode an invalid message fails the query.
    """
    checked = validate_messages(messages)
    if strict:
        error_message = format_string(
            "message %s is invalid: %s", "message_id", "verdict"
        )
        verdict = when(col("verdict") == VALID, VALID).otherwise(
            raise_error(error_message)
        )
        checked = checked.withColumn("verdict", verdict)
    return as_readings(checked)


def repair_messages(rejected: DataFrame) -> DataFrame:
    """Repair unambiguous errors, then validate as in ``validate_messages``.

    Keys are lowercased, unknown keys are dropped, and measures that are quoted finite numbers are
    cast to double. Missing values are never imputed.
    """

    def repair_and_validate(obj: Column) -> Column:
        reading = let(
            J.lower_keys(obj),
            lambda normalized: _reading(normalized, _coerce_to_double),
        )
        return _validate_reading(obj, reading, wrong_keys=lit(False))

    repaired = when(
        is_valid_utf8("_text"), let(J.parse_object(col("_text")), repair_and_validate)
    )
    checked = expand_struct(
        _with_payload_text(rejected),
        repaired.otherwise(_build_verdict_only_struct("encoding")),
    )
    return checked.select(*rejected.columns, "verdict", "reading.*")


def add_processing_timestamp(
    messages: DataFrame, clock: Column | None = None
) -> DataFrame:
    """Rename ``timestamp`` to ``event_timestamp`` and add ``processing_timestamp`` as a UTC string.

    The default clock is evaluated once per query or micro-batch.
    """
    processing_time = format_utc(
        current_timestamp() if clock is None else clock, separator=" "
    )
    renamed = messages.withColumnRenamed("timestamp", "event_timestamp")
    return renamed.withColumn("processing_timestamp", processing_time)


def _with_payload_text(messages: DataFrame) -> DataFrame:
    return messages.withColumn("_text", col("payload").cast("string"))


@cache
def _build_validation_expr() -> Column:
    """Build a struct of the verdict and, for non-canonical messages, the parsed reading.

    Cached because the expression is slow to build.
    """

    def validate(obj: Column) -> Column:
        wrong_keys = sort_array(J.key_set(obj)) != lit(sorted(MESSAGE_SCHEMA.names))
        return _validate_reading(obj, _reading(obj, J.as_double), wrong_keys)

    text = col("_text")
    return (
        when(is_canonical_message(text), _build_verdict_only_struct(VALID))
        .when(~is_valid_utf8(text), _build_verdict_only_struct("encoding"))
        .otherwise(let(J.parse_object(text), validate))
    )


@cache
def _fields() -> list[Column]:
    """Return each field from the parsed ``reading``, or from the text of a canonical message."""
    is_canonical = isnull("reading") & (col("verdict") == VALID)
    return [
        when(is_canonical, _extract_canonical_field(name))
        .otherwise(col("reading")[name])
        .alias(name)
        for name in MESSAGE_SCHEMA.names
    ]


def _extract_canonical_field(name: str) -> Column:
    """Extract a field from a canonical message by counting commas from the nearer end."""
    text = col("_text")
    index = MESSAGE_SCHEMA.names.index(name)
    if index < len(MESSAGE_SCHEMA) // 2:
        member = substring_index(text, ",", index + 1)
    else:
        member = substring_index(
            substring_index(text, ",", index - len(MESSAGE_SCHEMA)), ",", 1
        )
    if name == "sensor":
        return substring_index(substring_index(member, '"', -2), '"', 1)
    value = substring_index(substring_index(member, ":", -1), "}", 1)
    return value.cast(MESSAGE_SCHEMA[name].dataType)


def _build_verdict_only_struct(verdict: str) -> Column:
    null_reading = lit(None).cast(MESSAGE_SCHEMA.toNullable())
    return struct(lit(verdict).alias("verdict"), null_reading.alias("reading"))


def _validate_reading(obj: Column, reading: Column, wrong_keys: Column) -> Column:
    def validate(fields: Column) -> Column:
        verdict = (
            when(obj.isNull(), "syntax")
            .when(wrong_keys, "keys")
            .when(
                reduce(or_, (fields[name].isNull() for name in MESSAGE_SCHEMA.names)),
                "value",
            )
            .otherwise(VALID)
        )
        return struct(verdict.alias("verdict"), fields.alias("reading"))

    return let(reading, validate)


def _reading(obj: Column, convert_measure: Callable[[Column], Column]) -> Column:
    """Build a struct of the nine message fields, each null if missing or of the wrong type."""
    converters = {
        "sensor": J.as_string,
        "timestamp": _parse_epoch_millis,
        **dict.fromkeys(FLAGS, J.as_boolean),
        **dict.fromkeys(MEASURES, convert_measure),
    }
    return struct(
        *(
            let(J.get_member(obj, key), converters[key]).alias(key)
            for key in MESSAGE_SCHEMA.names
        )
    )


def _parse_epoch_millis(value: Column) -> Column:
    millis = J.as_integer(value)
    return when(millis.between(0, MAX_EPOCH_MILLIS), millis)


def _coerce_to_double(value: Column) -> Column:
    number = regexp_extract(J.as_string(value), rf"\A{J.NUMBER_PATTERN}\z", 0).try_cast(
        "double"
    )
    return coalesce(J.as_double(value), when(F.abs(number) < float("inf"), number))
