"""Named queries for the reports."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.reports import (
    abuse,
    activity,
    names,
    photos,
    places,
    spellings,
    standard,
    views,
)
from rollcall.session import get_task_count
from rollcall.sources.storage import new_work_folder
from rollcall.sources.tables import CRAWL_END, Tables
from rollcall.store.classify import classify, write_classified

# Default first and last name for the namesake report.
FIRST_NAME, LAST_NAME = "Velmira", "Tosvarek"


def _load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).users


def _load_classified_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify(_load_users(spark, data_dir), CRAWL_END)


def report_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by type: active, non-active, bot, deleted and banned."""
    return standard.accounts_by_type(_load_classified_users(spark, data_dir))


def report_types_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by type in ten large cities."""
    return standard.types_by_city(
        _load_classified_users(spark, data_dir), Tables(spark, data_dir).cities
    )


def report_types_by_city_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts in ten large cities, pivoted to one column per type."""
    cities = Tables(spark, data_dir).cities
    return standard.types_by_city_matrix(
        _load_classified_users(spark, data_dir), cities
    )


def report_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by the platform of their last visit."""
    return standard.accounts_by_platform(_load_classified_users(spark, data_dir))


def report_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the top ten cities by account count and return those that have a title."""
    tables = Tables(spark, data_dir)
    return standard.top_cities(tables.users, tables.cities)


def report_open_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count public and private profiles among accounts that are not deactivated."""
    return standard.open_and_closed(_load_users(spark, data_dir))


def report_namesakes(
    spark: SparkSession,
    data_dir: str,
    first_name: str = FIRST_NAME,
    last_name: str = LAST_NAME,
) -> DataFrame:
    """Count accounts with the given first and last name."""
    return standard.count_accounts_by_name(
        _load_users(spark, data_dir), first_name, last_name
    )


def report_top_last_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common last names of live accounts."""
    return standard.top_last_names(_load_users(spark, data_dir))


def report_top_first_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common first names of live accounts."""
    return standard.top_first_names(_load_users(spark, data_dir))


def report_photos_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profile photo uploads per 365-day year."""
    return standard.photos_by_year(_load_users(spark, data_dir))


def report_no_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live accounts with no profile photo."""
    return standard.count_accounts_without_photos(_load_users(spark, data_dir))


def report_recent_visits(
    spark: SparkSession, data_dir: str, cutoff: int = standard.RECENT_CUTOFF
) -> DataFrame:
    """Count accounts last seen at or after the cutoff."""
    return standard.recent_visitors(_load_users(spark, data_dir), cutoff)


def report_recent_by_type(
    spark: SparkSession, data_dir: str, cutoff: int = standard.RECENT_CUTOFF
) -> DataFrame:
    """Count accounts last seen at or after the cutoff, by type."""
    users = _load_users(spark, data_dir)
    return standard.recent_visitors_by_type(users, classify(users, CRAWL_END), cutoff)


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the classified table, register both temp views, and run the twelve standard reports."""
    tables = Tables(spark, data_dir)
    output_dir = new_work_folder(spark, "classified")
    classified = write_classified(
        tables.users, output_dir, CRAWL_END, get_task_count(spark)
    )
    views.register_views(tables.users, classified)
    return standard.all_reports(
        tables.users, classified, tables.cities, FIRST_NAME, LAST_NAME
    )


def accounts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts per city, including cities with no title and profiles with no city."""
    tables = Tables(spark, data_dir)
    return places.city_shares(tables.users, tables.cities)


def types_by_place_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by type per city, per country and overall."""
    return places.types_by_location(
        _load_classified_users(spark, data_dir), Tables(spark, data_dir).countries
    )


def top_names_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most common first names of live accounts in each city."""
    return names.top_first_names_per_city(_load_users(spark, data_dir))


def answer_name_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching accounts for every entry in the name search log."""
    tables = Tables(spark, data_dir)
    return names.count_search_matches(tables.name_searches, tables.users)


def suggest_name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search, suggest stored names whose first and last names are each within one edit."""
    tables = Tables(spark, data_dir)
    return spellings.suggest_spellings(tables.name_searches, tables.users)


def namesake_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that share a full name, ignoring case, padding and Unicode form."""
    return names.namesakes_by_key(_load_users(spark, data_dir))


def photo_burst_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the burst metrics used by the bot rule for every stored row with photos."""
    return photos.burst_evidence(_load_users(spark, data_dir))


def photos_by_calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct uploads and uploaders per calendar month."""
    return photos.uploads_by_month(_load_users(spark, data_dir))


def photo_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each account's uploads into sessions."""
    return photos.sessionize_uploads(_load_users(spark, data_dir))


def platform_share_by_last_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's share of accounts by year of last visit."""
    return activity.platform_shares(_load_users(spark, data_dir))


def photo_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account retention, with cohorts defined by the year of the first photo."""
    return activity.cohort_retention(_load_users(spark, data_dir))


def types_by_id_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by type per block of 1,000 ids."""
    return activity.types_by_block(_load_users(spark, data_dir), CRAWL_END)


def idle_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and non-active accounts for each idle threshold."""
    return activity.sweep_idle_thresholds(_load_users(spark, data_dir), CRAWL_END)


def bot_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bots for each combination of the bot rule's three thresholds."""
    return abuse.sweep_bot_rules(_load_users(spark, data_dir))


def banned_id_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of five or more consecutive banned ids, which indicate mass sign-ups."""
    return abuse.find_ban_waves(_load_users(spark, data_dir))


def bot_farm_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bot farms: clusters of nearby ids whose photo bursts began at nearly the same time."""
    return abuse.find_bot_farms(_load_users(spark, data_dir))
