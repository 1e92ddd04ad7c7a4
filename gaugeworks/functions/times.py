"""UTC timestamp arithmetic, using epoch values to stay independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    regexp_extract,
    replace,
    rint,
    substring,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS = 1_000_000
# The last millisecond of the year 9999.
MAX_EPOCH_MILLIS = 253_402_300_799_999

_ZONE = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"
_ISO_INSTANT = rf"\A((?!0000)\d{{4}}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{{1,6}})?){_ZONE}?\z"


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the zero-based index of the timestamp's epoch-aligned period of length ``seconds``."""
    micros = unix_micros(timestamp)
    period_micros = lit(seconds * MICROS)
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned period of length ``seconds``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS)))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_number(timestamp, HOUR), lit(24))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole milliseconds from ``start`` to ``end``."""
    return call_function("div", micros_between(start, end), lit(1000))


def seconds_to_millis(seconds: Column) -> Column:
    """Convert epoch seconds to milliseconds, rounding half to even; null outside years 1970-9999."""
    millis = rint(seconds * 1000)
    return when(millis.between(0, MAX_EPOCH_MILLIS), millis.cast("bigint"))


def parse_instant(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with optional fractional seconds and offset (default UTC).

    Other formats and invalid dates return null. The offset is applied manually because
    Spark's parser rejects offsets beyond 18 hours.
    """
    wall_clock = concat(regexp_extract(text, _ISO_INSTANT, 1), lit("Z")).try_cast(
        "timestamp"
    )
    offset = when(
        substring(text, -6, 1).isin("+", "-"),
        substring(text, -6, 6).try_cast("interval hour to minute"),
    )
    offset_minutes = coalesce(offset.cast("bigint"), lit(0))
    return timestamp_micros(
        unix_micros(wall_clock) - offset_minutes * (MINUTE * MICROS)
    )


def format_utc(timestamp: Column | str, separator: str = "T") -> Column:
    """Format a timestamp in UTC as ``yyyy-MM-dd<separator>HH:mm:ss``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    wall_clock = timestamp_add("SECOND", period_number(timestamp, 1), epoch)
    return replace(wall_clock.cast("string"), lit(" "), lit(separator))
