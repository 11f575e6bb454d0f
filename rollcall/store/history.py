"""Track account changes across crawl runs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    lit,
    struct,
)

from rollcall.functions.accounts import type_name
from rollcall.operators.joins import fits_broadcast
from rollcall.operators.latest import keep_latest
from rollcall.operators.ordering import OrderedGroups, needs_slices
from rollcall.sources.storage import materialize
from rollcall.store.classify import with_user_type


def _transform_histories(
    users: DataFrame,
    value: str | Column,
    transform: Callable[[OrderedGroups], OrderedGroups],
) -> DataFrame:
    """Apply ``transform`` to each account's ``value`` history: one row per run, in run order.

    Only histories too long for a single window task are sliced. History length is bounded by the
    run count, which is cheap to estimate, so the per-id count is skipped when there are few runs.
    """

    def apply_transform(rows: DataFrame, max_group_size: int) -> DataFrame:
        per_run = keep_latest(rows, ["id", "run_id"], ["last_seen.time"], value)
        return transform(
            OrderedGroups.of(per_run, ["id"], ["run_id"], max_group_size)
        ).rows

    run_count = users.agg(approx_count_distinct("run_id")).first()[0]
    if not needs_slices(run_count):
        return apply_transform(users, run_count)
    lengths = users.select("id", "run_id").distinct().groupBy("id").count()
    skewed_ids = materialize(
        lengths.where(needs_slices(col("count"))).select("id"), "long-ids"
    )
    if skewed_ids.isEmpty():
        return apply_transform(users, 0)
    if fits_broadcast(skewed_ids):
        skewed_ids = broadcast(skewed_ids)
    regular, skewed = (
        users.join(skewed_ids, "id", how) for how in ("left_anti", "left_semi")
    )
    return apply_transform(regular, 0).unionByName(apply_transform(skewed, run_count))


def build_profile_versions(users: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each account's names, city, privacy and deactivation status.

    Each row is one version, valid from ``from_run_id`` until ``to_run_id`` (null if current).
    """
    city_id = col("city.id").alias("city_id")
    tracked = struct("first_name", "last_name", city_id, "is_closed", "deactivated")

    def assign_versions(history: OrderedGroups) -> OrderedGroups:
        return (
            history.with_neighbour("before", col("tracked"), -1)
            .where(~col("tracked").eqNullSafe(col("before")))
            .with_position("version_no")
            .with_neighbour("to_run_id", col("run_id"), 1)
        )

    return _transform_histories(
        users, tracked.alias("tracked"), assign_versions
    ).select(
        "id",
        col("version_no").cast("int").alias("version_no"),
        col("run_id").alias("from_run_id"),
        "to_run_id",
        "tracked.*",
    )


def _count_transitions(users: DataFrame, value: Column) -> DataFrame:
    """Count transitions (``steps``) and distinct ``accounts`` per (``before``, ``after``) pair.

    Runs in which the value is null are skipped.
    """
    after = col("after")

    def with_previous_value(history: OrderedGroups) -> OrderedGroups:
        return history.where(after.isNotNull()).with_neighbour("before", after, -1)

    return (
        _transform_histories(users, value.alias("after"), with_previous_value)
        .where(col("before").isNotNull())
        .groupBy("before", "after", "id")
        .count()
        .groupBy("before", "after")
        .agg(F.sum("count").alias("steps"), count(lit(1)).alias("accounts"))
    )


def count_type_transitions(users: DataFrame, now: int) -> DataFrame:
    """Count run-to-run transitions and distinct accounts for each pair of account types."""
    return _count_transitions(with_user_type(users, now), col("user_type")).select(
        type_name(col("before")).alias("from_type"),
        type_name(col("after")).alias("to_type"),
        col("steps").alias("step_count"),
        "accounts",
    )


def count_city_transitions(users: DataFrame) -> DataFrame:
    """Count moves across runs and distinct accounts for each pair of cities.

    City reports double-count these accounts. Runs with a null city are skipped.
    """
    return (
        _count_transitions(users, col("city.id"))
        .where(col("before") != col("after"))
        .toDF("from_city_id", "to_city_id", "moves", "accounts")
    )
