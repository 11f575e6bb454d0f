"""Approximate quantiles and frequent items using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    spark_partition_id,
)

PERCENTILES = (10, 25, 50, 75, 90, 99)

# KLL accuracy parameter: gives a rank error of about 0.15%.
_QUANTILE_ACCURACY = 2000

# Each scan task builds partial sketches. Merge them into this many groups first, so that no
# single task has to read the sketches from the entire cluster.
_MERGE_GROUPS = 256


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def estimate_last_visit_quantiles(
    users: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate last-visit time quantiles per platform. Each is a value observed in its group."""
    visits = users.select("last_seen.*", _merge_group()).where(col("time").isNotNull())
    sketch = col("sketch")
    quantiles = kll_sketch_get_quantile_bigint(
        sketch, lit([p / 100 for p in percentiles])
    )
    percentile = lit(list(percentiles))[col("index")].alias("percent")
    return (
        visits.groupBy("platform", "merge_group")
        .agg(kll_sketch_agg_bigint("time", _QUANTILE_ACCURACY).alias("sketch"))
        .groupBy("platform")
        .agg(kll_merge_agg_bigint("sketch", _QUANTILE_ACCURACY).alias("sketch"))
        .select(
            "platform",
            kll_sketch_get_n_bigint(sketch).alias("row_count"),
            posexplode(quantiles).alias("index", "seen_time"),
        )
        .select("platform", percentile, "row_count", "seen_time")
    )


def find_frequent_last_names(
    users: DataFrame, min_support: float = 0.0015
) -> DataFrame:
    """Estimate row counts for last names whose relative frequency exceeds ``min_support``.

    Deactivated accounts and null last names are excluded. The Misra-Gries sketch tracks
    ``15 / min_support`` names regardless of cardinality, keeping the error below ``min_support / 4``.
    """
    top_k = int(2 / min_support)
    max_tracked = int(15 / min_support)
    live_users = users.where(col("deactivated").isNull() & col("last_name").isNotNull())
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("last_name"), lit(max_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("summary"), lit(max_tracked)
    )
    top_names = call_function("approx_top_k_estimate", col("summary"), lit(top_k))
    return (
        live_users.select("last_name", _merge_group())
        .groupBy("merge_group")
        .agg(partial_sketch.alias("summary"), count(lit(1)).alias("rows"))
        # Group by a constant so empty input yields no groups; merging zero sketches would fail.
        .groupBy(lit(True).alias("everyone"))
        .agg(merged_sketch.alias("summary"), F.sum("rows").alias("rows"))
        .select("rows", inline(top_names))
        .where(col("count") > col("rows") * min_support)
        .select(col("item").alias("last_name"), col("count").alias("approx_rows"))
    )
