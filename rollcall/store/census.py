"""Daily counts of known accounts by type, reconstructed from the stored profiles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    explode,
    inline,
    lead,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from rollcall.functions.accounts import ACTIVE, IDLE_DAYS, NON_ACTIVE, TYPE_NAMES
from rollcall.functions.integers import floor_div
from rollcall.functions.times import DAY_S
from rollcall.operators.joins import lookup
from rollcall.operators.latest import keep_latest
from rollcall.schemas import INT, LONG, build_struct
from rollcall.sources.batch_table import BatchTable, keep_last_update
from rollcall.store.classify import with_user_type

_DAY_SCHEMA = build_struct(
    day_no=LONG, counts=ArrayType(build_struct(user_type=INT, accounts=LONG))
)


def get_run_days(runs: DataFrame) -> DataFrame:
    """Return each ``run_id`` with its start date as ``day_no``, in days since the Unix epoch."""
    return runs.select(
        "run_id", floor_div(col("started_ms"), 1000 * DAY_S).alias("day_no")
    )


def _compute_type_deltas(users: DataFrame, runs: DataFrame) -> DataFrame:
    """Emit a ``change`` of +1 on the day an account enters a type and -1 on the day it leaves.

    Rows are deduplicated to one per account and day before the window is applied.
    """
    classified_df = with_user_type(users, now=None)
    dated_df = lookup(classified_df, get_run_days(runs), ["run_id"], "id").where(
        "day_no IS NOT NULL"
    )
    row = struct("run_id", "last_seen.time", "last_seen.platform", "user_type")
    account_window = Window.partitionBy("id").orderBy("day_no")
    intervals_df = keep_latest(dated_df, ["id", "day_no"], [], row.alias("row")).select(
        col("day_no").alias("since"),
        lead("day_no").over(account_window).alias("until"),
        F.max("row").over(account_window).alias("newest"),
    )
    since = col("since")
    until = col("until")
    base_type = col("newest.user_type")
    idle_day = when(
        base_type == ACTIVE, floor_div(col("newest.time"), DAY_S) + IDLE_DAYS
    )
    cutoff = least(when(idle_day < since, since).otherwise(idle_day), until)

    def build_deltas(user_type: Column, start: Column, end: Column) -> list[Column]:
        return [
            struct(
                day.alias("day_no"),
                user_type.alias("user_type"),
                lit(delta).alias("change"),
            )
            for day, delta in ((start, 1), (end, -1))
        ]

    events = array(
        *build_deltas(base_type, since, cutoff),
        *build_deltas(lit(NON_ACTIVE), cutoff, until)
    )
    return intervals_df.select(inline(events)).where("day_no IS NOT NULL")


def compute_daily_census(
    users: DataFrame, runs: DataFrame, days: DataFrame
) -> DataFrame:
    """Count ``accounts`` per ``user_type`` at the end of each ``day_no`` in ``days``.

    Each account is classified as of that day using its latest row from the runs started by then,
    so it can become non-active without being fetched again. Rows from unknown runs are dropped.
    Counts are a running sum of daily deltas, which avoids a cross join of accounts and days.
    """
    all_types = explode(lit(list(TYPE_NAMES))).alias("user_type")
    date_spine_df = days.select("day_no", all_types, lit(0).alias("change"))
    net_changes_df = (
        _compute_type_deltas(users, runs)
        .unionByName(date_spine_df)
        .groupBy("day_no", "user_type")
        .agg(F.sum("change").alias("net"), bool_or(col("change") == 0).alias("wanted"))
    )
    running_sum = F.sum("net").over(Window.partitionBy("user_type").orderBy("day_no"))
    return (
        net_changes_df.withColumn("accounts", running_sum)
        .where("wanted")
        .drop("net", "wanted")
    )


class CensusTable:
    """The stored daily census. Saving a day again overwrites it and leaves other days unchanged."""

    def __init__(self, spark: SparkSession, path: str):
        self._days = BatchTable(spark, path, _DAY_SCHEMA, keep_last_update("day_no"))

    def save(self, census: DataFrame) -> None:
        """Write a ``compute_daily_census`` result as a single batch."""
        nonzero_count = when(col("accounts") > 0, struct("user_type", "accounts"))
        daily_df = census.groupBy("day_no").agg(
            collect_list(nonzero_count).alias("counts")
        )
        self._days.append(daily_df, self._days.next_batch())

    def read(self) -> DataFrame:
        """Return ``day_no``, ``user_type`` and ``accounts``, omitting zero counts."""
        return self._days.read().select("day_no", inline("counts"))
