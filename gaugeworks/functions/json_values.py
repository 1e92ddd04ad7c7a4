"""Strict JSON parsing with typed accessors.

``from_json`` is too permissive for validation: it ignores trailing text and returns the same string
for ``27`` and ``"27"``. To preserve types, every string literal is prefixed with a one-character
tag before parsing. A parsed *value* is a string column whose first character identifies its JSON
type, or null for JSON null. A parsed *object* is a struct of ``keys`` and ``values`` in reverse
order, so that a lookup returns the last value of a duplicate key.

Unquoted ``NaN``, ``Infinity`` and ``-Infinity`` are treated as numbers, matching Python publishers.
The ``as_*`` functions return null on a type mismatch.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    btrim,
    coalesce,
    concat,
    element_at,
    from_json,
    get,
    json_array_length,
    lit,
    lower,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    struct,
    substr,
    transform,
    when,
)

from gaugeworks.functions.binding import let

NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'

_TAG = "~"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# Rejects unquoted +Infinity, +INF and -INF, which Spark would parse as numbers.
_KNOWN_TOKENS = rf'\A(?:[^"+F]++|"{_STRING_BODY}"|(?<=[eE])\+)*+\z'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_object(text: Column) -> Column:
    """Parse ``text``, returning null unless it is exactly one JSON object."""
    tagged = regexp_replace(text, f'"({_STRING_BODY}"?)', f'"{_TAG}$1')
    # The untagged key "end" is a sentinel that the input cannot forge. Finding it in the second
    # element proves that the input was parsed as exactly one element.
    wrapped = concat(lit('{"items":['), tagged, lit(',{"end":0}]}'))
    parsed = from_json(
        wrapped, "items array<map<string,string>>, error string", _STRICT_JSON_OPTIONS
    )

    def unwrap_object(wrapper: Column) -> Column:
        is_valid = (
            wrapper["error"].isNull() & get(wrapper["items"], 1)["end"].isNotNull()
        )
        return when(is_valid, _to_object(get(wrapper["items"], 0)))

    return when(text.rlike(_KNOWN_TOKENS), let(parsed, unwrap_object))


def _to_object(members: Column) -> Column:
    keys = reverse(map_keys(members))
    values = reverse(map_values(members))
    return when(members.isNotNull(), struct(keys.alias("keys"), values.alias("values")))


def get_member(obj: Column, key: str) -> Column:
    """Return the value for ``key``, or null if the key is absent."""
    position = array_position(obj["keys"], _TAG + key).cast("int")
    return get(obj["values"], position - 1)


def key_set(obj: Column) -> Column:
    """Return the distinct keys of an object."""
    return transform(array_distinct(obj["keys"]), lambda key: as_string(key))


def lower_keys(obj: Column) -> Column:
    """Return the object with its keys lowercased."""
    keys = transform(obj["keys"], lambda key: lower(key))
    return struct(keys.alias("keys"), obj["values"].alias("values"))


def member_types(obj: Column) -> Column:
    """Return a ``(key_name, json_type)`` struct for each distinct key of an object."""

    def describe_member(key: Column) -> Column:
        value = element_at(obj["values"], array_position(obj["keys"], key).cast("int"))
        return struct(
            as_string(key).alias("key_name"), let(value, type_of).alias("json_type")
        )

    return transform(array_distinct(obj["keys"]), describe_member)


def type_of(value: Column) -> Column:
    """Return the JSON type: ``null``, ``string``, ``object``, ``array``, ``boolean`` or ``number``."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_string(value: Column) -> Column:
    """Return the untagged text of a JSON string."""
    return when(value.startswith(_TAG), substr(value, lit(2)))


def as_double(value: Column) -> Column:
    """Cast a JSON number to a double."""
    # Spark quotes NaN and infinite values when it returns them as strings.
    return btrim(value, lit('"')).try_cast("double")


def as_integer(value: Column, integer_type: str = "bigint") -> Column:
    """Cast a JSON number with no fraction or exponent to ``integer_type``; null on overflow."""
    return value.try_cast(integer_type)


def as_boolean(value: Column) -> Column:
    """Parse a JSON boolean."""
    return when(value.isin("true", "false"), value == "true")


def as_object(value: Column) -> Column:
    """Parse a nested JSON object."""
    members = from_json(when(value.startswith("{"), value), "map<string,string>")
    return let(members, _to_object)


def as_array(value: Column) -> Column:
    """Parse a JSON array into an array of values."""
    return from_json(when(value.startswith("["), value), "array<string>")


def array_length(value: Column) -> Column:
    """Return the length of a JSON array without materializing its elements."""
    return json_array_length(value)


def to_text(value: Column) -> Column:
    """Format a value as human-readable text, with the tags removed."""
    untagged = regexp_replace(value, f'"{_TAG}?({_STRING_BODY}")', '"$1')
    return coalesce(as_string(value), untagged, lit("null"))
