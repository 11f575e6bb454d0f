"""Jobs that orchestrate the ingestion of all pending runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollcall.gaps.missing import write_missing_ids
from rollcall.ingest.forecast import workload
from rollcall.ingest.lists import ListIngest, get_runnable_list_runs
from rollcall.ingest.ranges import RangeIngest, get_runnable_range_runs
from rollcall.ingest.record import CrawlStateReader
from rollcall.plans.settings import LIST, RANGE
from rollcall.reports.standard import accounts_by_type
from rollcall.session import get_task_count
from rollcall.sources.service import ProfileService
from rollcall.sources.storage import Storage, materialize
from rollcall.store.aggregate import ID_BOUND, write_aggregate
from rollcall.store.classify import classify, write_classified


def crawl(
    runs: DataFrame, id_lines: DataFrame, service: ProfileService, output: str
) -> DataFrame:
    """Ingest range runs into ``output``/ranges and list runs into ``output``/lists.

    Returns all profiles in both directories. A rerun resumes interrupted jobs and ingests new
    runs as an additional job with its own state directory. Fails before calling the service if
    the bounds or id list of a previously planned run have changed.
    """
    spark = runs.sparkSession

    def plan_jobs(
        job_class: type, run_type: str, requested: DataFrame, *inputs: DataFrame
    ) -> list:
        output_dir = f"{output}/{run_type}s"
        state_root = f"{output}/{run_type}_state"
        job_count = len(Storage(spark).matching(f"{state_root}/*/plan"))
        *existing_jobs, new_job = (
            job_class(spark, output_dir, f"{state_root}/{n}")
            for n in range(job_count + 1)
        )
        state = CrawlStateReader(spark, f"{state_root}/*")
        if existing_jobs:
            state.require_planned(requested.join(state.runs, "run_id", "left_semi"))
            if requested.join(state.runs, "run_id", "left_anti").isEmpty():
                return existing_jobs
        new_job.plan(runs.join(state.runs, "run_id", "left_anti"), *inputs)
        return [*existing_jobs, new_job]

    range_jobs = plan_jobs(RangeIngest, RANGE, get_runnable_range_runs(runs))
    list_jobs = plan_jobs(
        ListIngest, LIST, get_runnable_list_runs(runs, id_lines), id_lines
    )
    for job in (*range_jobs, *list_jobs):
        job.run(service)
    return range_jobs[0].profiles.unionByName(list_jobs[0].profiles)


def read_crawl_state(spark: SparkSession, output: str) -> CrawlStateReader:
    """Return a reader for the totals, failures and rejected bodies of all crawls in ``output``."""
    return CrawlStateReader(spark, f"{output}/*_state/*")


def crawl_and_count(
    runs: DataFrame, id_lines: DataFrame, service: ProfileService | None, output: str
) -> DataFrame:
    """Run ``crawl`` and return the ``workload`` with each run's ``saved_rows``.

    If ``service`` is None, do a dry run: nothing is fetched or written, and ``saved_rows`` is null.
    """
    planned_workload = workload(runs, id_lines)
    if service is None:
        return planned_workload.withColumn("saved_rows", lit(None).cast("long"))
    crawl(runs, id_lines, service, output)
    row_counts = (
        read_crawl_state(runs.sparkSession, output)
        .totals("run_id")
        .select("run_id", "saved_rows")
    )
    return planned_workload.join(row_counts, "run_id", "left").fillna({"saved_rows": 0})


def crawl_and_compare(
    users: DataFrame,
    runs: DataFrame,
    id_lines: DataFrame,
    service: ProfileService,
    output: str,
    now: int,
) -> DataFrame:
    """Run the full pipeline on pending runs and return account counts by type before and after.

    In addition to the ``crawl`` directories, writes three datasets under ``output``:
    ``aggregated`` (existing and new profiles), ``classified`` (those profiles with account types)
    and ``missing`` (ids still missing from the stored ranges).
    """
    pending, stored = (
        runs.where(col("state") == state) for state in ("pending", "stored")
    )
    # Materialize so the per-run directories are read once for both the aggregate and missing ids.
    crawled = materialize(crawl(pending, id_lines, service, output), "crawled")
    all_profiles = users.unionByName(crawled)

    num_files = get_task_count(users.sparkSession)
    aggregated = write_aggregate(
        all_profiles, f"{output}/aggregated", max_files=num_files
    )
    classified = write_classified(
        aggregated, f"{output}/classified", now, max_files=num_files
    )
    write_missing_ids(stored, all_profiles, f"{output}/missing", num_files)

    counts_before = accounts_by_type(classify(users.where(col("id") < ID_BOUND), now))
    return (
        accounts_by_type(classified)
        .withColumnRenamed("amount", "amount_after")
        .join(
            counts_before.withColumnRenamed("amount", "amount_before"), "type", "left"
        )
        .fillna(0)
        .select("type", "amount_before", "amount_after")
    )
