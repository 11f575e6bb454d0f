"""Named queries that fetch and parse responses. All but the live crawl use recorded calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from rollcall.errors import RunConfigError
from rollcall.ingest.cycle import crawl_and_compare, crawl_and_count
from rollcall.ingest.fetch import Fetcher, judge, replay
from rollcall.ingest.forecast import estimate_run_durations
from rollcall.ingest.losses import (
    classify_failed_requests,
    lost_ids,
    simulate_retry_limits,
    compute_run_metrics,
)
from rollcall.ingest.ranges import RangeIngest, ingest_ranges
from rollcall.ingest.record import BATCH_KEY
from rollcall.ingest.replies import (
    flatten,
    parse_ok_responses,
    get_rejected_with_errors,
    recover_valid_users,
    validate_responses,
)
from rollcall.ingest.retry import ANSWERED
from rollcall.plans.requests import plan_runs
from rollcall.plans.settings import resolve_settings
from rollcall.schemas import PROFILE_COLUMNS
from rollcall.sources.service import OUTPUT_SETTING, get_configured_service
from rollcall.sources.storage import new_work_folder, write_new
from rollcall.sources.tables import CRAWL_END, Tables


def _get_valid_runs(tables: Tables) -> DataFrame:
    return resolve_settings(tables.pending_runs).where(col("problem").isNull())


def _plan_pending_requests(tables: Tables) -> DataFrame:
    return plan_runs(tables.pending_runs, tables.id_lines)


def _replay_pending_requests(tables: Tables) -> DataFrame:
    max_retries = _get_valid_runs(tables).agg(F.max("max_retries")).first()[0] or 0
    return judge(replay(tables.responses, _plan_pending_requests(tables), max_retries))


def explain_lost_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each id that a pending request failed to fetch, with the reason."""
    return lost_ids(_replay_pending_requests(Tables(spark, data_dir)))


def explain_failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last status and error text of every pending request that failed."""
    return classify_failed_requests(
        _replay_pending_requests(Tables(spark, data_dir)), "response_id", "credential"
    )


def run_yield_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize calls, backoff time and delivered ids for each pending run."""
    return compute_run_metrics(_replay_pending_requests(Tables(spark, data_dir)))


def retry_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare answered requests and total calls of the pending runs across retry limits."""
    tables = Tables(spark, data_dir)
    return simulate_retry_limits(tables.responses, _plan_pending_requests(tables))


def forecast_crawl_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pending run's duration with four workers and flag runs that could use more."""
    tables = Tables(spark, data_dir)
    return estimate_run_durations(tables.pending_runs, tables.id_lines)


def explain_rejected_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected bodies with their validation errors; list each error and its location."""
    rejected = get_rejected_with_errors(
        parse_ok_responses(Tables(spark, data_dir).responses), "response_id"
    )
    quarantine = write_new(rejected, new_work_folder(spark, "quarantine"))
    return quarantine.select("response_id", inline("faults"))


def validate_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every HTTP 200 response body and write rejected bodies to a quarantine table."""
    return validate_responses(
        Tables(spark, data_dir).responses, new_work_folder(spark, "quarantine")
    )


def flatten_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned profiles from all valid response bodies."""
    return flatten(parse_ok_responses(Tables(spark, data_dir).responses), "response_id")


def salvage_rejected_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid profiles from response bodies that failed schema validation."""
    return recover_valid_users(
        parse_ok_responses(Tables(spark, data_dir).responses), "response_id"
    )


def crawl_live_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the pending runs from the live service and report each run's workload and saved rows.

    If the session configures a service, it must also set a persistent output folder, from which
    a restarted crawl resumes. Without a service, this is a dry run that reports only the workload.
    """
    tables = Tables(spark, data_dir)
    service = get_configured_service(spark)
    output = spark.conf.get(OUTPUT_SETTING, "")
    if service and not output:
        raise RunConfigError(
            f"set {OUTPUT_SETTING} to the folder in which the crawl is kept"
        )
    return crawl_and_count(tables.pending_runs, tables.id_lines, service, output)
