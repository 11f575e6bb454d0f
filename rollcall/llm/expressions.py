"""Column expressions over arrays, from built-in functions alone."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    greatest,
    lit,
    log2,
    sequence,
    sha2,
    size,
    transform,
    when,
)


def bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, even where ``use`` loops over it."""
    return transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, by doubling: n log n steps rather than n²."""

    def double_reach(totals: Column, power: Column) -> Column:
        reach = call_function("shiftleft", lit(1), power)

        def extend(total: Column, at: Column) -> Column:
            return when(at < reach, total).otherwise(combine(totals[at - reach], total))

        return transform(totals, extend)

    def scan(array: Column) -> Column:
        powers = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(powers, array, double_reach)

    return bind_once(values, scan)


def array_sha256(values: Column) -> Column:
    """The SHA-256 of an array's elements as text, joined by commas."""
    return sha2(array_join(values.cast("array<string>"), ","), 256)
