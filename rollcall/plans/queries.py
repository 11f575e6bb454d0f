"""Named queries on run settings and request plans."""

from pyspark.sql import DataFrame, SparkSession
from rollcall.plans.refresh import find_stale_ids
from rollcall.plans.requests import plan_id_set, plan_lists, plan_ranges, user_ids
from rollcall.plans.settings import DEFAULTS, resolve_settings
from rollcall.sources.storage import new_work_folder, write_new
from rollcall.sources.tables import CRAWL_END, Tables


def resolve_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's settings with defaults applied, first validation error and output folder."""
    resolved = resolve_settings(Tables(spark, data_dir).crawl_runs)
    return resolved.select("run_id", "finish_id", *DEFAULTS, "problem", "out_folder")


def plan_range_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the requests of every range run, with their batch and credential slot."""
    plan = plan_ranges(Tables(spark, data_dir).crawl_runs)
    return plan.select("run_id", "request_no", "batch_no", "slot", user_ids())


def plan_list_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the requests of every list run whose list is accepted, with their credential slot."""
    tables = Tables(spark, data_dir)
    plan = plan_lists(tables.crawl_runs, tables.id_lines)
    return plan.select("run_id", "request_no", "slot", user_ids())


def plan_stale_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one request plan for the live accounts that were last fetched over 30 days ago."""
    tables = Tables(spark, data_dir)
    plan = plan_id_set(find_stale_ids(tables.users, tables.crawl_runs, CRAWL_END))
    return plan.select("request_no", "slot", user_ids())
