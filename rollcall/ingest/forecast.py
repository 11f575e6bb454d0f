"""Estimate the workload and duration of a crawl without calling the service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, least, lit

from rollcall.functions.integers import div
from rollcall.ingest.retry import CALLS_PER_SECOND
from rollcall.plans.lists import list_sizes
from rollcall.plans.requests import last_request_no, plan_runs
from rollcall.plans.settings import IDS_PER_REQUEST, LIST, RANGE, get_runnable_runs


def _ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return div(dividend + divisor - 1, divisor)


def workload(runs: DataFrame, id_lines: DataFrame) -> DataFrame:
    """Return the planned slot, request and id counts for each runnable run.

    ``least_s`` is the minimum duration that the rate limit imposes on the run's busiest slot.
    """
    per_slot = (
        plan_runs(runs, id_lines)
        .groupBy("run_id", "out_folder", "slot")
        .agg(count(lit(1)).alias("requests"), F.sum(F.size("ids")).alias("ids"))
    )
    return per_slot.groupBy("run_id", "out_folder").agg(
        count("slot").alias("busy_slots"),
        F.sum("requests").alias("requests"),
        F.sum("ids").alias("asked_ids"),
        ceil(F.max("requests") / CALLS_PER_SECOND).alias("least_s"),
    )


def estimate_run_durations(
    runs: DataFrame, id_lines: DataFrame, workers: int = 4
) -> DataFrame:
    """Estimate the duration of each runnable run with at most ``workers`` concurrent slots.

    A batch takes as long as its busiest slot, times the number of task waves needed to run all
    its slots. A list counts as one batch. All batches of a range except the last have the same
    size, so the estimate is computed from the settings without planning requests. It assumes
    that no request fails.
    """
    if workers < 1:
        raise ValueError("a crawl needs at least one worker")
    requests = col("requests")
    per_batch = col("per_batch")
    slots = col("slots")
    range_runs = get_runnable_runs(runs, RANGE).select(
        "run_id",
        slots,
        (last_request_no() + 1).alias("requests"),
        div(col("batch_size"), IDS_PER_REQUEST).alias("per_batch"),
    )
    list_requests = _ceil_div(col("line_count"), IDS_PER_REQUEST)
    list_runs = get_runnable_runs(runs, LIST).join(
        list_sizes(id_lines).where("accepted"), "run_id"
    )

    def estimate_seconds(concurrency: Column | int) -> Column:
        def count_sequential_calls(size: Column) -> Column:
            return _ceil_div(size, slots) * _ceil_div(least(size, slots), concurrency)

        full_batch_calls = div(requests, per_batch) * count_sequential_calls(per_batch)
        return (
            full_batch_calls + count_sequential_calls(requests % per_batch)
        ) / CALLS_PER_SECOND

    workers_needed = least(requests, per_batch, slots)
    return range_runs.union(
        list_runs.select("run_id", slots, list_requests, list_requests)
    ).select(
        "run_id",
        requests,
        _ceil_div(requests, per_batch).alias("batches"),
        workers_needed.cast("int").alias("workers_needed"),
        (workers_needed > workers).alias("short_of_workers"),
        estimate_seconds(slots).alias("ideal_s"),
        estimate_seconds(workers).alias("expected_s"),
    )
