"""Rate limit audits for API calls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, unix_micros

from rollcall.functions.integers import floor_div
from rollcall.ingest.retry import CALLS_PER_SECOND
from rollcall.operators.joins import salted_lookup

_SECOND_US = 1_000_000


def find_rate_limit_violations(
    responses: DataFrame, limit: int = CALLS_PER_SECOND
) -> DataFrame:
    """Return calls that exceed ``limit`` for their credential in a trailing one-second window.

    Each call is counted from its timestamp until the same microsecond of the next clock second.
    A running sum of these deltas within each clock second yields every count, which bounds a
    window partition at two million rows regardless of a credential's call volume.
    """
    sent_us = col("at")
    calls = responses.select(
        "response_id", "credential", unix_micros("sent_at").alias("at")
    )
    calls = calls.distinct()
    call_counts = calls.groupBy("credential", sent_us).count()

    start_event = struct(
        sent_us.alias("step_at"), col("count").alias("begins"), lit(0).alias("ends")
    )
    end_event = struct(
        (sent_us + _SECOND_US).alias("step_at"),
        lit(0).alias("begins"),
        col("count").alias("ends"),
    )
    events = call_counts.select("credential", inline(array(start_event, end_event)))
    per_second_window = Window.partitionBy(
        "credential", floor_div(col("step_at"), _SECOND_US)
    )
    previous_second_count = F.sum("ends").over(per_second_window)
    running_delta = F.sum(col("begins") - col("ends")).over(
        per_second_window.orderBy("step_at")
    )
    violations = (
        events.withColumn("calls_in_second", previous_second_count + running_delta)
        .where((col("begins") > 0) & (col("calls_in_second") > limit))
        .select("credential", col("step_at").alias("at"), "calls_in_second")
    )
    joined = salted_lookup(
        calls, violations, ["credential", "at"], spread_by="response_id"
    )
    return joined.select("response_id", "credential", "calls_in_second").dropna()
