"""Split a CSV line into fields and convert them to typed values.

Spark's CSV reader cannot distinguish missing fields from empty ones, and its casts accept text
such as ``72.5F``. These expressions make both cases detectable.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Values parsed as true (case-insensitive). Anything else is false.
TRUE_VALUES = ("yes", "true", "t", "1")

_QUOTED_BODY = r'(?:[^"]++|"")*+'
_FIELD = rf',((?:"{_QUOTED_BODY}"?)?+[^,]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_BODY})"?(.*)'
_SIMPLE_FIELD = r'(?:"[^",]*+"|[^",]*+)'
_SIMPLE_LINE = rf"\A{_SIMPLE_FIELD}(?:,{_SIMPLE_FIELD})*+\z"
_DECIMAL = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_INFINITY = r"(?i)\A *+[+-]?+inf(?:inity)?+ *+\z"
_NAN = r"(?i)\A *+[+-]?+nan *+\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, removing enclosing quotes.

    Inside double quotes, commas are literal and a doubled quote is an escaped quote. An unclosed
    quote runs to the end of the line. Most lines need no such handling and use a plain split.
    """
    quoted_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD), 1)
    return (
        when(~line.contains('"'), split(line, ","))
        .when(line.rlike(_SIMPLE_LINE), split(replace(line, lit('"')), ","))
        .otherwise(transform(quoted_fields, _unquote))
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def to_number(field: Column) -> Column:
    """Parse decimal or scientific notation, ``nan``, ``inf`` or ``infinity`` as a double, else null."""
    castable = field.rlike(_DECIMAL) | field.rlike(_INFINITY)
    return when(castable, field.try_cast("double")).when(
        field.rlike(_NAN), float("nan")
    )


def to_flag(field: Column) -> Column:
    """Return whether the untrimmed field is in ``TRUE_VALUES``, ignoring case. Never null."""
    return coalesce(field.rlike(rf"(?i)\A(?:{'|'.join(TRUE_VALUES)})\z"), lit(False))
