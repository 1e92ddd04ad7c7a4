"""Let bindings for reusing an expensive subexpression within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark does not eliminate common subexpressions across conditional branches, so a parsing
    expression defined once in Python can otherwise be evaluated a dozen times per row.
    """
    return transform(array(value), body)[0]
