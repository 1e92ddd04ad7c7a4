"""Record schemas shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MEASURES = ("co", "humidity", "lpg", "smoke", "temp")
FLAGS = ("light", "motion")
# Measures and flags in the column order used by CSV files, messages and tables.
VALUE_COLUMNS = ("co", "humidity", "light", "lpg", "motion", "smoke", "temp")
VALUES_DDL = ", ".join(
    f"{name} {'boolean' if name in FLAGS else 'double'}" for name in VALUE_COLUMNS
)


def _required_field(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _build_message_schema(time_type: DataType, measure_type: DataType) -> StructType:
    value_fields = [
        _required_field(name, BooleanType() if name in FLAGS else measure_type)
        for name in VALUE_COLUMNS
    ]
    return StructType(
        [
            _required_field("sensor", StringType()),
            _required_field("timestamp", time_type),
            *value_fields,
        ]
    )


# A reading on the topic, with its timestamp in epoch milliseconds.
MESSAGE_SCHEMA = _build_message_schema(LongType(), DoubleType())
# A reading in the Avro archive of the topic, with 32-bit measures.
ARCHIVED_MESSAGE_SCHEMA = _build_message_schema(TimestampType(), FloatType())

_LOCATION_SCHEMA = StructType(
    [_required_field("name", StringType()), _required_field("url", StringType())]
)

# A catalog record as returned by the API and staged in Avro.
CHARACTER_SCHEMA = StructType(
    [
        _required_field("id", IntegerType()),
        _required_field("name", StringType()),
        _required_field("status", StringType()),
        _required_field("species", StringType()),
        StructField("type", StringType()),
        _required_field("gender", StringType()),
        _required_field("origin", _LOCATION_SCHEMA),
        _required_field("location", _LOCATION_SCHEMA),
        _required_field("image", StringType()),
        _required_field("episode", ArrayType(StringType(), containsNull=False)),
        _required_field("url", StringType()),
        _required_field("created", StringType()),
    ]
)


def build_character_ddl(**type_overrides: str) -> str:
    """Return the character schema as DDL, with optional per-field type overrides."""
    return ", ".join(
        f"{field.name} {type_overrides.get(field.name, field.dataType.simpleString())}"
        for field in CHARACTER_SCHEMA
    )
