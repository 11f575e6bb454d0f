"""Deduplication that keeps the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

# Columns that order an account's stored rows by recency, most significant first.
RECENCY_ORDER = ("run_id", "last_seen.time", "last_seen.platform")


def keep_latest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *values: str | Column
) -> DataFrame:
    """Return the keys and ``values`` of each group's latest row by ``order``; nulls sort lowest.

    Spark also applies a constant rank limit before the shuffle (``WindowGroupLimit``), so
    a hot key shuffles one row per task. Ties are broken by the greatest values, which keeps the
    result deterministic when a partition is recomputed.
    """
    sort_columns = {f"_rank_{index}": col(name) for index, name in enumerate(order)}
    candidates = df.withColumns(sort_columns).select(*keys, *sort_columns, *values)
    window = Window.partitionBy(*keys).orderBy(
        *map(desc, candidates.columns[len(keys) :])
    )
    ranked = candidates.withColumn("_place", row_number().over(window))
    return ranked.where(col("_place") == 1).drop("_place", *sort_columns)


def get_latest_per_account(users: DataFrame, *values: str | Column) -> DataFrame:
    """Return ``id`` and ``values`` of each account's latest row; unused columns aren't shuffled."""
    return keep_latest(users, ["id"], RECENCY_ORDER, *values)
