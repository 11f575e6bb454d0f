"""Approximate distinct account counts using bounded-size HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
)

from rollcall.functions.accounts import type_name
from rollcall.functions.integers import floor_div
from rollcall.functions.times import DAY_S

# 2**14 registers: 16 KB at most, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def _id_sketch_agg() -> Column:
    return hll_sketch_agg("id", _HLL_LG_CONFIG_K).alias("sketch")


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate cardinality deterministically. An unmerged sketch's estimate depends on insertion
    order; a self-union retains only the registers, which depend solely on the set of ids.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_types_by_city(classified: DataFrame) -> DataFrame:
    """Estimate distinct accounts per city and type without shuffling ids."""
    sketches = classified.groupBy(col("city.id").alias("city_id"), "user_type").agg(
        _id_sketch_agg()
    )
    return sketches.select(
        "city_id",
        type_name(col("user_type")).alias("type"),
        _estimate_cardinality(col("sketch")).alias("approx_accounts"),
    )


def daily_sketches(users: DataFrame, runs: DataFrame) -> DataFrame:
    """Build one ``sketch`` of ids per run start date (UTC), excluding rows from unknown runs.

    Profiles are pre-aggregated per run before the join, so a very large run does not cause skew.
    """
    run_days = runs.select(
        "run_id", floor_div(col("started_ms"), DAY_S * 1000).alias("day_no")
    )
    run_sketches = users.groupBy("run_id").agg(_id_sketch_agg())
    merged_sketch = hll_union_agg("sketch").alias("sketch")
    return run_sketches.join(run_days, "run_id").groupBy("day_no").agg(merged_sketch)


def estimate_crawl_growth(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct accounts using only the daily sketches.

    The unpartitioned window processes just one small row per crawl day.
    """
    cumulative_window = Window.orderBy("day_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.withColumn(
        "so_far", hll_union_agg("sketch").over(cumulative_window)
    ).select(
        "day_no",
        _estimate_cardinality(col("sketch")).alias("day_accounts"),
        _estimate_cardinality(col("so_far")).alias("total_accounts"),
    )
