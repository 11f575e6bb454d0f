"""Run settings: defaults, validation and output folder naming."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollcall.errors import RunConfigError

RANGE, LIST = "range", "list"

# API limit on the number of ids per request.
IDS_PER_REQUEST = 24

# Defaults for optional settings: ids per saved batch, initial retry backoff, retry limit.
DEFAULTS = {"batch_size": 100008, "backoff_s": 5, "max_retries": 10}

_FINISH_ID = "CASE WHEN id_count >= 0 THEN try_add(start_id, id_count) END"

_PROBLEM = f"""CASE
    WHEN finish_id IS NULL THEN 'bad_range'
    WHEN slots IS NULL OR slots < 1 THEN 'no_slots'
    WHEN kind = '{RANGE}' AND batch_size < {IDS_PER_REQUEST} THEN 'small_batch'
    WHEN backoff_s < 0 OR max_retries < 0 THEN 'bad_retry'
END"""

_FOLDER = "concat_ws('_', 'data', start_id, finish_id, started_ms)"


def resolve_settings(runs: DataFrame) -> DataFrame:
    """Apply defaults and add ``finish_id``, ``problem`` (first failed check) and ``out_folder``.

    A range ends at ``start_id + id_count`` inclusive. ``out_folder`` is null for invalid runs.
    """
    return (
        runs.fillna(DEFAULTS)
        .selectExpr("*", f"{_FINISH_ID} AS finish_id")
        .selectExpr("*", f"{_PROBLEM} AS problem")
        .selectExpr("*", f"CASE WHEN problem IS NULL THEN {_FOLDER} END AS out_folder")
    )


def get_runnable_runs(runs: DataFrame, kind: str) -> DataFrame:
    """Return the resolved settings of the runs of the given kind that pass validation."""
    return resolve_settings(runs).where((col("kind") == kind) & col("problem").isNull())


def require_runnable(runs: DataFrame) -> None:
    """Raise ``RunConfigError`` with the validation error if any run is invalid."""
    invalid_run = resolve_settings(runs).where(col("problem").isNotNull()).first()
    if invalid_run:
        raise RunConfigError(
            f"run {invalid_run.run_id} cannot start: {invalid_run.problem}"
        )


def get_id_ranges(runs: DataFrame) -> DataFrame:
    """Return ``run_id``, ``first_id`` and ``last_id`` of the range runs with valid bounds."""
    return (
        runs.where(col("kind") == RANGE)
        .selectExpr("run_id", "start_id AS first_id", f"{_FINISH_ID} AS last_id")
        .where(col("last_id").isNotNull())
    )
