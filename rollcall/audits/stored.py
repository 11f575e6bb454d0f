"""Audits of the stored profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    sqrt,
    when,
)

from rollcall.functions.accounts import NAME_PLACEHOLDERS, PLATFORM_NAMES
from rollcall.functions.integers import WIDE_DECIMAL
from rollcall.operators.joins import fits_broadcast, salted_lookup
from rollcall.plans.settings import RANGE
from rollcall.schemas import PERSONAL_COLUMNS, PROFILE_COLUMNS
from rollcall.store.classify import with_user_type

# The values of ``deactivated`` that the service documents.
KNOWN_DEACTIVATIONS = ("deleted", "banned")

# Flag a field when a run's non-null count is over this many standard deviations below expected.
_STDDEV_THRESHOLD = 4


def repeated_ids(users: DataFrame, now: int) -> DataFrame:
    """Return duplicate account ids with their row, run, variant and type counts.

    Reports count an account once per distinct type, so ``type_count`` above 1 identifies
    accounts that are double-counted.
    """
    variants = with_user_type(users.groupBy(*PROFILE_COLUMNS).count(), now)
    type_bit = call_function("shiftleft", lit(1), col("user_type"))
    return (
        variants.select("id", "count", type_bit.alias("type_bit"))
        .unionByName(users.select("id", "run_id").distinct(), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.sum("count").alias("row_count"),
            count("run_id").alias("run_count"),
            count("count").alias("variants"),
            bit_count(bit_or("type_bit")).cast("long").alias("type_count"),
        )
        .where(col("row_count") > 1)
    )


def _row_level_checks() -> dict[str, Column]:
    """Return the violation predicates that need no join, keyed by violation name."""
    first_name = col("first_name")
    last_name = col("last_name")
    return {
        "raw_name": first_name.isin(*NAME_PLACEHOLDERS)
        | last_name.isin(*NAME_PLACEHOLDERS),
        "kept_title": coalesce("city.title", "country.title").isNotNull(),
        "odd_deactivated": ~col("deactivated").isin(*KNOWN_DEACTIVATIONS),
        "unknown_platform": ~col("last_seen.platform").isin(*PLATFORM_NAMES),
    }


def _cross_table_checks() -> dict[str, Column]:
    """Return the violation predicates that apply after joining a row to its city and run."""
    user_id, start_id = col("id"), col("start_id")
    out_of_range = (user_id < start_id) | (
        user_id > start_id.cast(WIDE_DECIMAL) + col("id_count")
    )
    return {
        "unknown_city": col("code").isNotNull() & col("is_listed").isNull(),
        "country_mismatch": col("country_id") != col("country_code"),
        "unknown_run": col("is_range").isNull(),
        "outside_range": col("is_range") & out_of_range,
    }


def find_integrity_violations(
    users: DataFrame, runs: DataFrame, cities: DataFrame
) -> DataFrame:
    """Find rows that violate ingestion invariants or that reports would silently drop.

    Returns row counts per id, run and violation. A check that evaluates to null is not a violation.
    """
    row_checks = _row_level_checks()
    join_checks = _cross_table_checks()
    location_cols = {
        "code": col("city.id").cast("long"),
        "country_id": col("country.id"),
    }
    df = users.withColumns({**row_checks, **location_cols}).select(
        "id", "run_id", *row_checks, *location_cols
    )

    city_lookup = cities.select("code", "country_code", lit(True).alias("is_listed"))
    is_range = (col("kind") == RANGE).alias("is_range")
    run_bounds = runs.select("run_id", "start_id", "id_count", is_range)
    if fits_broadcast(city_lookup) and fits_broadcast(run_bounds):
        df = df.withColumn("count", lit(1))
        df = df.join(broadcast(city_lookup), "code", "left")
        df = df.join(broadcast(run_bounds), "run_id", "left")
    else:
        # Pre-aggregate duplicates, since salting by id cannot spread rows that share an id.
        df = df.groupBy(*df.columns).count()
        df = salted_lookup(df, city_lookup, ["code"], spread_by="id")
        df = salted_lookup(df, run_bounds, ["run_id"], spread_by="id")

    violations = array(*(when(col(name), name) for name in (*row_checks, *join_checks)))
    return (
        df.withColumns(join_checks)
        .where(greatest(*row_checks, *join_checks))
        .select("id", "run_id", "count", explode(violations).alias("fault"))
        .where(col("fault").isNotNull())
        .groupBy("id", "run_id", "fault")
        .agg(F.sum("count").alias("row_count"))
    )


def compute_field_coverage(users: DataFrame) -> DataFrame:
    """Count non-null values (``filled``) among the ``live_rows`` per run and optional field.

    A response missing an optional field is still valid, so no error is raised if the service stops
    sending one. A run is flagged ``suspect`` if its fill rate is far below the overall ``usual_share``.
    """
    non_null_counts = {field: count(field).alias(field) for field in PERSONAL_COLUMNS}
    counts = (
        users.where(col("deactivated").isNull())
        .groupBy("run_id")
        .agg(count(lit(1)).alias("live_rows"), *non_null_counts.values())
        .unpivot(["run_id", "live_rows"], list(non_null_counts), "field", "filled")
    )
    baseline = counts.groupBy("field").agg(
        (F.sum("filled") / F.sum("live_rows")).alias("usual_share")
    )
    expected = col("live_rows") * col("usual_share")
    stddev = sqrt(expected * (1 - col("usual_share")))
    # The baseline has one row per field, so it is safe to broadcast.
    return (
        counts.join(broadcast(baseline), "field")
        .select(*counts.columns, "usual_share")
        .withColumn("suspect", col("filled") < expected - _STDDEV_THRESHOLD * stddev)
    )
