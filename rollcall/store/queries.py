"""Named queries that build and maintain stored tables."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.schemas import PROFILE
from rollcall.sources.account_table import AccountTable
from rollcall.sources.storage import new_work_folder, write_new
from rollcall.sources.tables import CRAWL_END, Tables
from rollcall.store.census import CensusTable, compute_daily_census, get_run_days
from rollcall.store.classify import classify, write_classified
from rollcall.store.current import (
    get_last_fetched_profiles,
    get_latest_rows,
    upsert_profiles,
)
from rollcall.store.history import (
    count_city_transitions,
    build_profile_versions,
    count_type_transitions,
)
from rollcall.store.scrub import find_deleted_ids, scrub_personal_data


def classify_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the classified table and return its contents."""
    users = Tables(spark, data_dir).users
    return write_classified(users, new_work_folder(spark, "classified"), CRAWL_END)


def preview_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary classified rows as a preview."""
    return classify(Tables(spark, data_dir).users, CRAWL_END).limit(10)


def newest_row_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of each account's latest row and return its contents."""
    return write_new(
        get_latest_rows(Tables(spark, data_dir).users), new_work_folder(spark, "newest")
    )


def upsert_fresh_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store current accounts, upsert newly fetched ones, and return rows with their change type."""
    tables = Tables(spark, data_dir)
    current = AccountTable(spark, new_work_folder(spark, "current-accounts"), PROFILE)
    current.merge(get_latest_rows(tables.users))
    return upsert_profiles(current, get_last_fetched_profiles(tables.responses))


def scrub_deleted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the stored rows with the personal data of deleted accounts removed."""
    users = Tables(spark, data_dir).users
    return write_new(
        scrub_personal_data(users, find_deleted_ids(users)),
        new_work_folder(spark, "scrubbed"),
    )


def backfill_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill end-of-day counts of known accounts by type for every day a run started."""
    tables = Tables(spark, data_dir)
    census = CensusTable(spark, new_work_folder(spark, "census"))
    census.save(
        compute_daily_census(
            tables.users, tables.crawl_runs, get_run_days(tables.crawl_runs)
        )
    )
    return census.read()


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each account's names, city, privacy and deactivation status."""
    return build_profile_versions(Tables(spark, data_dir).users)


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count account type transitions between crawl runs."""
    return count_type_transitions(Tables(spark, data_dir).users, CRAWL_END)


def city_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count account city changes between crawl runs."""
    return count_city_transitions(Tables(spark, data_dir).users)
