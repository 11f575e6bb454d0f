"""Lookup joins for join keys that are heavily skewed on one side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from rollcall.session import get_task_count

# Half a million rows of a few numeric columns use tens of megabytes of executor memory.
BROADCAST_ROWS = 500_000


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table of a few fixed-width columns is small enough to broadcast."""
    return table.count() <= BROADCAST_ROWS


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join ``table``, broadcasting it if it fits and using ``salted_lookup`` otherwise."""
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(keys), "left")
    return salted_lookup(rows, table, keys, spread_by)


def salted_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join ``rows`` to a ``table`` with few rows per key; neither side has to be small.

    AQE does not split a skewed key when an aggregation on that key comes directly before or
    after the join. Rows are therefore salted by the ``spread_by`` column, and each lookup row
    is replicated only for the salt values that occur with its key.
    """
    salt = pmod(xxhash64(spread_by), lit(4 * get_task_count(rows.sparkSession)))
    salted = rows.withColumn("_salt", salt)
    salted_table = salted.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted.join(salted_table, [*keys, "_salt"], "left").drop("_salt")
