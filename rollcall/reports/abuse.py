"""Reports on bots and mass sign-ups."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    shiftright,
    size,
    when,
)

from rollcall.functions.accounts import is_banned
from rollcall.functions.photos import BurstRule, first_time, is_burst, sorted_times
from rollcall.functions.times import DAY_S, HOUR_S
from rollcall.operators.components import banded_components
from rollcall.operators.id_sets import count_ids, pack_ids, pack_ranges, stretches
from rollcall.operators.joins import salted_lookup
from rollcall.operators.latest import get_latest_per_account
from rollcall.sources.storage import materialize

RULE_GRID = tuple(
    BurstRule(*row) for row in product((2, 3, 5), (600, HOUR_S, DAY_S), (50, 70, 90))
)

# Maximum differences in id and first photo time for linking two accounts with photo bursts.
FARM_ID_GAP = 24
FARM_TIME_GAP_S = HOUR_S


def sweep_bot_rules(
    users: DataFrame, rules: Sequence[BurstRule] = RULE_GRID
) -> DataFrame:
    """Count the live accounts each rule flags as ``bots``, using one scan and one sort per row."""
    min_photos_over = min(rule.photos_over for rule in rules)
    candidates = users.where(
        col("deactivated").isNull() & (size("photos") > min_photos_over)
    )
    candidates = candidates.withColumn("times", sorted_times(col("photos")))
    flags = {
        f"rule_{index}": is_burst(col("times"), rule)
        for index, rule in enumerate(rules)
    }
    stack_args = ", ".join(
        f"{rule.photos_over}, {rule.window_s}, {rule.percent_over}, {flag}"
        for flag, rule in zip(flags, rules)
    )
    unpivot_expr = f"stack({len(rules)}, {stack_args}) AS (photos_over, window_s, percent_over, bots)"
    return count_ids(candidates, **flags).selectExpr(unpivot_expr)


def find_ban_waves(users: DataFrame, min_length: int = 5) -> DataFrame:
    """Find ranges of consecutive banned ids and count the distinct cities in each range."""
    banned = users.where(is_banned(col("deactivated")))
    account_count = (col("last_id") - col("first_id") + 1).alias("accounts")
    waves = (
        stretches(pack_ids(banned))
        .select("*", account_count)
        .where(col("accounts") >= min_length)
    )
    city_bitmaps = pack_ids(banned, "city.id").toDF("city_id", "word", "residents")
    return (
        pack_ranges(waves)
        .hint("merge")
        .join(city_bitmaps, "word")
        .where(col("bits").bitwiseAND(col("residents")) != 0)
        .groupBy(*waves.columns)
        .agg(count_distinct("city_id").alias("city_count"))
    )


def _build_farm_links(suspects: DataFrame) -> DataFrame:
    """Build edges to nearby higher ids. Ids are unique, which bounds bucket size and join fan-out."""
    id_bucket = shiftright("id", FARM_ID_GAP.bit_length())
    low = suspects.select(
        col("id").alias("low"),
        col("first_photo").alias("low_photo"),
        explode(array(id_bucket, id_bucket + 1)).alias("cell"),
    )
    high = suspects.select(
        col("id").alias("high"), "first_photo", id_bucket.alias("cell")
    )
    within_id_gap = (col("high") - col("low")).between(1, FARM_ID_GAP)
    within_time_gap = F.abs(col("first_photo") - col("low_photo")) <= FARM_TIME_GAP_S
    return low.join(high, "cell").where(within_id_gap & within_time_gap)


def find_bot_farms(users: DataFrame) -> DataFrame:
    """Group accounts whose latest row has a photo burst into connected components.

    Accounts are linked when their ids and first photo times are close. ``farm_id`` is the
    minimum id in the component. Accounts with no links are excluded.
    """
    times = col("times")
    burst_start = when(is_burst(times), first_time(times)).alias("first_photo")
    with_times = users.withColumn("times", sorted_times(col("photos")))
    latest = get_latest_per_account(with_times, burst_start)
    members = banded_components(_build_farm_links(latest.dropna())).withColumnRenamed(
        "root", "farm_id"
    )
    members = materialize(members, "farm-members")
    farm_sizes = members.groupBy("farm_id").agg(count(lit(1)).alias("farm_size"))
    return salted_lookup(members, farm_sizes, ["farm_id"], "id").select(
        "id", "farm_id", "farm_size"
    )
