"""Expanding integer ranges whose lengths differ by many orders of magnitude."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, sequence

from rollcall.session import get_task_count

_CHUNK_BITS = 10
_STEP_BITS = 20


def split_ranges(
    ranges: DataFrame, first: str, last: str, chunk_bits: int
) -> DataFrame:
    """Split each inclusive range at multiples of ``2**chunk_bits``, repeating other columns.

    Splitting goes from coarse to fine, so no row builds an array of more than 2**20 elements.
    """
    for shift in reversed(range(chunk_bits, 64, _STEP_BITS)):
        explode_expr = (
            f"explode(sequence({first} >> {shift}, {last} >> {shift})) AS _cell"
        )
        clipped_bounds = {
            first: expr(f"greatest({first}, _cell << {shift})"),
            last: expr(f"least({last}, (_cell << {shift}) | {(1 << shift) - 1})"),
        }
        ranges = (
            ranges.selectExpr("*", explode_expr)
            .withColumns(clipped_bounds)
            .drop("_cell")
        )
    return ranges


def explode_range(
    df: DataFrame, output_column: str, first: Column, last: Column
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last``, stored in ``output_column``.

    Ranges are split into small chunks and repartitioned before exploding, so a very long one is
    distributed across the cluster. Spark estimates the output size from the input: join the
    result with a ``merge`` hint, or it may be underestimated and broadcast.
    """
    ranges = df.withColumns({"_first": first.cast("long"), "_last": last.cast("long")})
    chunks = split_ranges(
        ranges.where("_first <= _last"), "_first", "_last", _CHUNK_BITS
    )
    return (
        chunks.repartition(get_task_count(df.sparkSession))
        .withColumn(output_column, explode(sequence("_first", "_last")))
        .drop("_first", "_last")
    )
