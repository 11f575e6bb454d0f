"""Classify stored profiles by account type."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, when

from rollcall.functions.accounts import account_type, is_idle
from rollcall.functions.photos import BOT_RULE, is_burst, sorted_times
from rollcall.schemas import CLASSIFIED_PROFILE
from rollcall.sources.storage import write_new
from rollcall.store.aggregate import MAX_FILES


def with_user_type(profiles: DataFrame, now: int | None) -> DataFrame:
    """Add ``user_type``, classifying each row independently as of ``now`` (epoch seconds).

    In order of precedence: deleted, banned, bot (photos match ``BOT_RULE``), non-active (not seen
    for 180 days) and active. An unknown last-seen time counts as active. If ``now`` is None, no
    account is classified as non-active.
    """
    deactivated = col("deactivated")
    is_bot_candidate = deactivated.isNull() & (size("photos") > BOT_RULE.photos_over)
    photo_times = sorted_times(when(is_bot_candidate, col("photos")))
    idle = lit(False) if now is None else is_idle(col("last_seen.time"), now)
    return (
        profiles.withColumn("_times", photo_times)
        .withColumn(
            "user_type", account_type(deactivated, is_burst(col("_times")), idle)
        )
        .drop("_times")
    )


def classify(profiles: DataFrame, now: int) -> DataFrame:
    """Build the narrow reporting table: one row per profile, with platform and account type."""
    classified = with_user_type(profiles, now).withColumn(
        "platform", col("last_seen.platform")
    )
    return classified.select(*CLASSIFIED_PROFILE.names)


def write_classified(
    profiles: DataFrame, output_path: str, now: int, max_files: int = MAX_FILES
) -> DataFrame:
    """Write the classified table to a new directory and return its contents.

    Each input partition is classified in its own task. If there are more than ``max_files``
    partitions, the projected rows are then repartitioned into that many files.
    """
    classified = classify(profiles, now)
    if classified.rdd.getNumPartitions() > max_files:
        classified = classified.repartition(max_files)
    return write_new(classified, output_path)
