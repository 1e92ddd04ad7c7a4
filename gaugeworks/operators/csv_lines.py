"""Parse lines from logger CSV files into typed readings."""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, isnull, size, struct, when

from gaugeworks.functions.csv_fields import split_fields, to_flag, to_number
from gaugeworks.functions.times import seconds_to_millis
from gaugeworks.operators.frames import expand_struct
from gaugeworks.operators.joins import lookup
from gaugeworks.schemas import FLAGS, MEASURES, MESSAGE_SCHEMA, VALUE_COLUMNS

GOOD = "good"
HEADER = "header"
# CSV fields in positional order; extra fields are ignored. ts is in epoch seconds.
CSV_FIELDS = ("ts", "device", *VALUE_COLUMNS)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` and the nine message fields to rows of ``line_no`` and ``line``.

    The first matching verdict is used. Parsed fields are only reliable for ``good`` lines.

    * ``header``: line 1, regardless of content;
    * ``short``: fewer than nine fields;
    * ``time``: the first field is not a timestamp in the years 1970 to 9999;
    * ``number``: a measure is not numeric;
    * ``good``: all checks passed.
    """
    return mark_headers(parse_lines(lines))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines like ``validate_lines``, but skip header detection, which needs line numbers."""
    fields, reading, parse_result = _build_parsing_exprs()
    parsed = lines.withColumn("_fields", fields).withColumn("_reading", reading)
    return expand_struct(parsed, parse_result).drop("_fields", "_reading")


def mark_headers(parsed: DataFrame) -> DataFrame:
    """Set the verdict to ``header`` for the first line of each file."""
    verdict = when(col("line_no") == 1, HEADER).otherwise(col("verdict"))
    return parsed.withColumn("verdict", verdict)


def filter_valid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the valid readings, with ``timestamp`` in epoch milliseconds."""
    return validated_df.filter(col("verdict") == GOOD).drop("line", "verdict")


def bad_lines(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines, excluding headers, with ``verdict`` renamed to ``reason``."""
    invalid_df = validated_df.filter(~col("verdict").isin(GOOD, HEADER))
    return invalid_df.drop(*MESSAGE_SCHEMA.names).withColumnRenamed("verdict", "reason")


def filter_devices(readings: DataFrame, devices: DataFrame | None) -> DataFrame:
    """Keep readings with an exact ``sensor`` match in ``devices``, or all if it is None or empty."""
    if devices is None or devices.isEmpty():
        return readings
    matched_df = lookup(readings, devices.select("sensor"), "sensor", how="left_semi")
    return matched_df.select(*readings.columns)


@cache
def _build_parsing_exprs() -> tuple[Column, Column, Column]:
    """Build the split, parse and validate expressions, each reading the previous one's output.

    Cached because the expressions are slow to build.
    """
    raw_fields = {
        name: get("_fields", position) for position, name in enumerate(CSV_FIELDS)
    }
    reading = struct(
        raw_fields["device"].alias("sensor"),
        to_number(raw_fields["ts"]).alias("seconds"),
        *(
            (to_flag if name in FLAGS else to_number)(raw_fields[name]).alias(name)
            for name in VALUE_COLUMNS
        ),
    )
    millis = seconds_to_millis(col("_reading.seconds"))
    verdict = (
        when(size("_fields") < len(CSV_FIELDS), "short")
        .when(millis.isNull(), "time")
        .when(reduce(or_, (isnull(f"_reading.{name}") for name in MEASURES)), "number")
        .otherwise(GOOD)
    )
    parse_result = struct(
        verdict.alias("verdict"),
        "_reading.sensor",
        millis.alias("timestamp"),
        *(f"_reading.{name}" for name in VALUE_COLUMNS),
    )
    return split_fields(col("line")), reading, parse_result
