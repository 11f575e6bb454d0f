"""Reports on account retention and recent activity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    try_subtract,
    when,
)

from rollcall.functions.accounts import ACTIVE, NON_ACTIVE, TYPE_COLUMNS, is_idle
from rollcall.functions.integers import WIDE_DECIMAL, div
from rollcall.functions.times import YEAR_S, utc_date
from rollcall.operators.id_sets import count_ids
from rollcall.operators.latest import get_latest_per_account
from rollcall.store.classify import with_user_type

IDLE_THRESHOLDS_DAYS = (7, 30, 90, 180, 365, 730)


def platform_shares(users: DataFrame) -> DataFrame:
    """Compute platform shares by last-seen year, using each account's latest row."""
    year = F.year(utc_date(col("last_seen.time"))).alias("year")
    year_total = F.sum("accounts").over(Window.partitionBy("year"))
    return (
        get_latest_per_account(users, year, col("last_seen.platform").alias("platform"))
        .where(col("year").isNotNull())
        .groupBy("year", "platform")
        .agg(count(lit(1)).alias("accounts"))
        .withColumn("share", col("accounts") / year_total)
    )


def cohort_retention(users: DataFrame) -> DataFrame:
    """Compute retention of live accounts, with cohorts defined by the year of the first photo.

    ``retained_share`` is the share of the cohort active for at least ``years_active`` years.
    """
    first_photo = when(col("deactivated").isNull(), array_min("photos")).alias(
        "first_photo"
    )
    latest = get_latest_per_account(
        users, first_photo, col("last_seen.time").alias("seen")
    ).dropna()
    years_active = div(col("seen").cast(WIDE_DECIMAL) - col("first_photo"), YEAR_S)
    cohort_window = Window.partitionBy("cohort_year")
    retained_count = F.sum("accounts").over(cohort_window.orderBy(desc("years_active")))
    return (
        latest.groupBy(
            F.year(utc_date(col("first_photo"))).alias("cohort_year"),
            greatest(years_active, lit(0)).alias("years_active"),
        )
        .agg(count(lit(1)).alias("accounts"))
        .withColumn(
            "retained_share", retained_count / F.sum("accounts").over(cohort_window)
        )
    )


def types_by_block(users: DataFrame, now: int, block_size: int = 1000) -> DataFrame:
    """Count accounts by type per block of consecutive ids, using each account's latest row."""
    block_start = try_subtract("id", pmod("id", lit(block_size))).alias("block_start")
    type_counts = (
        count_if(col("user_type") == code).alias(name)
        for code, name in TYPE_COLUMNS.items()
    )
    latest = get_latest_per_account(with_user_type(users, now), "user_type")
    return latest.groupBy(block_start).agg(
        count(lit(1)).alias("accounts"), *type_counts
    )


def sweep_idle_thresholds(
    users: DataFrame, now: int, thresholds: Sequence[int] = IDLE_THRESHOLDS_DAYS
) -> DataFrame:
    """Count active and non-active accounts for each idle threshold (in days) in a single scan."""
    is_eligible = col("user_type").isin(ACTIVE, NON_ACTIVE)
    last_seen = col("last_seen.time")
    conditions = {"never_seen": is_eligible & last_seen.isNull()}
    for days in thresholds:
        idle = is_idle(last_seen, now, days)
        conditions[f"active_{days}"] = is_eligible & (last_seen.isNull() | ~idle)
        conditions[f"idle_{days}"] = is_eligible & idle
    threshold_rows = (
        struct(
            lit(days).alias("idle_days"),
            col(f"active_{days}").alias("active"),
            col(f"idle_{days}").alias("non_active"),
            "never_seen",
        )
        for days in thresholds
    )
    live_users = with_user_type(users.where(col("deactivated").isNull()), now)
    return count_ids(live_users, **conditions).select(inline(array(*threshold_rows)))
