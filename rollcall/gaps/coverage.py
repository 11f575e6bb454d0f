"""Coverage, overlap and gap analysis for the id ranges of crawl runs.

Ranges are never exploded into individual ids, so the cost is independent of range length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    try_add,
    try_subtract,
    when,
)

from rollcall.functions.bitmaps import (
    bit_mask,
    mask_below,
    mask_through,
    range_mask,
    clear_bits,
    word_index,
)
from rollcall.operators.id_sets import pack_ids, set_size
from rollcall.operators.joins import lookup, salted_lookup
from rollcall.operators.ordering import add_running_total
from rollcall.operators.ranges import explode_range
from rollcall.plans.settings import get_id_ranges


def _explode_endpoints(ranges: DataFrame) -> DataFrame:
    """Explode each range into two rows, each with an endpoint ``id`` and an ``is_last`` flag."""
    return ranges.selectExpr(
        "*", "stack(2, first_id, false, last_id, true) AS (id, is_last)"
    )


def _count_stored_ids(ranges: DataFrame, users: DataFrame) -> DataFrame:
    """Count stored ids per range as the difference of the prefix sums at its endpoints."""
    id_col, bits = col("id"), col("bits")
    endpoints = _explode_endpoints(ranges).withColumn("word", word_index(id_col))
    words = (
        users.select(word_index(id_col).alias("word"), bit_mask(id_col).alias("bits"))
        .unionByName(endpoints.select("word", lit(0).alias("bits")))
        .groupBy("word")
        .agg(bit_or(bits).alias("bits"))
    )
    running_totals, _ = add_running_total(words, ["word"], "through", bit_count(bits))
    prefix_mask = when(col("is_last"), mask_through(id_col)).otherwise(
        mask_below(id_col)
    )
    prefix_count = col("through") - bit_count(clear_bits(bits, prefix_mask))
    signed_count = when(col("is_last"), prefix_count).otherwise(-prefix_count)
    joined = salted_lookup(endpoints, running_totals, ["word"], spread_by="run_id")
    return joined.groupBy(*ranges.columns).agg(F.sum(signed_count).alias("present"))


def _count_saved_ids_by_run(ranges: DataFrame, users: DataFrame) -> DataFrame:
    in_range_mask = range_mask(col("word"), col("first_id"), col("last_id"))
    return (
        lookup(pack_ids(users, "run_id"), ranges, ["run_id"], spread_by="word")
        .where(col("first_id").isNotNull())
        .groupBy("run_id")
        .agg(set_size(col("bits").bitwiseAND(in_range_mask)).alias("saved_by_run"))
    )


def coverage(runs: DataFrame, users: DataFrame) -> DataFrame:
    """Count the ``wanted``, ``present``, ``saved_by_run`` and ``missing`` ids per range run.

    ``present`` includes ids stored by any run.
    """
    ranges = get_id_ranges(runs)
    range_size = try_add(col("last_id") - col("first_id"), lit(1))
    return (
        _count_stored_ids(ranges, users)
        .join(_count_saved_ids_by_run(ranges, users), "run_id", "left")
        .select(
            "run_id",
            range_size.alias("wanted"),
            "present",
            coalesce("saved_by_run", lit(0)).alias("saved_by_run"),
            (range_size - col("present")).alias("missing"),
        )
    )


def find_range_overlaps(runs: DataFrame) -> DataFrame:
    """Return each pair of overlapping range runs and their intersection.

    Ranges are ranked by first id. A range overlaps a later one if and only if that one starts
    at or before its end, and those ranges have consecutive ranks. The join therefore produces
    only overlapping pairs, and the pairs of a very wide range are distributed across all tasks.
    """
    start_flag = (~col("is_last")).cast("long")
    endpoints, _ = add_running_total(
        _explode_endpoints(get_id_ranges(runs)),
        ["id", "is_last", "run_id"],
        "started",
        start_flag,
    )
    ranked = endpoints.groupBy("run_id", "first_id", "last_id").agg(
        F.min("started").alias("number"), F.max("started").alias("started_by_end")
    )
    earlier = explode_range(ranked, "partner", col("number") + 1, col("started_by_end"))
    later = ranked.select(
        col("number").alias("partner"),
        struct("run_id", "first_id", "last_id").alias("later"),
    )
    overlap_start = col("later.first_id")
    overlap_end = least("last_id", "later.last_id")
    return (
        earlier.hint("merge")
        .join(later, "partner")
        .select(
            least("run_id", "later.run_id").alias("run_a"),
            greatest("run_id", "later.run_id").alias("run_b"),
            overlap_start.alias("first_id"),
            overlap_end.alias("last_id"),
            try_add(overlap_end - overlap_start, lit(1)).alias("shared_ids"),
        )
    )


def find_uncovered_ranges(runs: DataFrame) -> DataFrame:
    """Return the maximal uncovered intervals between ranges, which missing-id lists omit.

    Range starts and ends are sorted independently. If start n + 1 comes after end n, then n
    ranges have started and n have ended, so no range covers the ids in between.
    """
    ranges = get_id_ranges(runs)
    ranked_by_end, _ = add_running_total(
        ranges, ["last_id", "run_id"], "number", lit(1)
    )
    ranked_by_start, _ = add_running_total(
        ranges, ["first_id", "run_id"], "number", lit(1)
    )
    gap_starts = ranked_by_end.selectExpr(
        "number + 1 AS number", "try_add(last_id, 1) AS first_id"
    )
    gap_ends = ranked_by_start.selectExpr(
        "number", "try_subtract(first_id, 1) AS last_id"
    )
    gap_size = try_add(try_subtract("last_id", "first_id"), lit(1))
    return (
        gap_starts.join(gap_ends, "number")
        .where(col("first_id") <= col("last_id"))
        .select("first_id", "last_id", gap_size.alias("uncrawled"))
    )
