"""Named queries for gaps in the stored range runs."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.gaps.coverage import coverage, find_uncovered_ranges, find_range_overlaps
from rollcall.plans.requests import plan_id_set, plan_runs, user_ids
from rollcall.session import get_task_count
from rollcall.sources.storage import new_work_folder
from rollcall.sources.tables import Tables


def range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the present and missing ids in each stored range."""
    tables = Tables(spark, data_dir)
    return coverage(tables.stored_runs, tables.users)


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of runs with overlapping id ranges."""
    return find_range_overlaps(Tables(spark, data_dir).crawl_runs)


def uncrawled_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id intervals between ranges that no range run covers."""
    return find_uncovered_ranges(Tables(spark, data_dir).crawl_runs)
