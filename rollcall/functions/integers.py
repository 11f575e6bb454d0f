"""Exact integer arithmetic and parsing over the full 64-bit range."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, when

LONG_MAX = 2**63 - 1

# Wide enough for the sum or difference of any two 64-bit values.
WIDE_DECIMAL = "decimal(20,0)"


def div(value: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return call_function("div", value, lit(divisor))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide by a positive divisor, rounding towards negative infinity."""
    return div(value, divisor) - (value % divisor < 0).cast("long")


def parse_id(line: Column) -> Column:
    """Parse a line of an id list, returning null unless it is a valid 64-bit integer.

    A cast alone would accept surrounding whitespace, so the format is validated first.
    """
    return when(line.rlike(r"\A[+-]?[0-9]+\z"), line.try_cast("long"))
