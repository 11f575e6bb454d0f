"""Named queries for the audits."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.audits.calls import find_rate_limit_violations
from rollcall.audits.replies import (
    summarize_city_titles,
    summarize_errors,
    find_unknown_fields,
)
from rollcall.audits.stored import (
    compute_field_coverage,
    repeated_ids,
    find_integrity_violations,
)
from rollcall.sources.tables import CRAWL_END, Tables


def rate_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls that exceeded the rate limit of three per second per credential."""
    return find_rate_limit_violations(Tables(spark, data_dir).responses)


def service_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the partial failures reported in valid responses."""
    return summarize_errors(Tables(spark, data_dir).responses)


def harvest_city_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract city names from the title fields in responses, which ingestion discards."""
    tables = Tables(spark, data_dir)
    return summarize_city_titles(tables.responses, tables.cities)


def unknown_body_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of response fields that the decoder ignores."""
    return find_unknown_fields(Tables(spark, data_dir).responses)


def repeated_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate account ids and whether their rows conflict."""
    return repeated_ids(Tables(spark, data_dir).users, CRAWL_END)


def validate_stored_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integrity violations in the users table."""
    tables = Tables(spark, data_dir)
    return find_integrity_violations(tables.users, tables.crawl_runs, tables.cities)


def run_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each optional field's coverage per run and flag abnormally low values."""
    return compute_field_coverage(Tables(spark, data_dir).users)
