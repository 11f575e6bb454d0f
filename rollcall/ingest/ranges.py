"""Ingest accounts by id range."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.types import StructType

from rollcall.functions.integers import div
from rollcall.ingest.batched import BATCH_ROW_SCHEMA, BatchedIngest
from rollcall.ingest.record import BATCH_KEY
from rollcall.plans.requests import expand_batch_requests, plan_batches
from rollcall.plans.settings import RANGE, get_runnable_runs
from rollcall.schemas import CRAWL_RUN, LONG, build_struct
from rollcall.sources.folders import read_folders, write_subfolders
from rollcall.sources.service import ProfileService
from rollcall.sources.storage import StagingFolder

# Maximum requests per output file, so that oversized batches are written by multiple tasks.
_REQUESTS_PER_FILE = 1 << 13

_FETCHED_ROW_SCHEMA = StructType([*BATCH_ROW_SCHEMA, *build_struct(batch_no=LONG)])


def get_runnable_range_runs(runs: DataFrame) -> DataFrame:
    """Return the runnable range runs as ``PLANNED_RUN_SCHEMA`` rows."""
    return get_runnable_runs(runs, RANGE).selectExpr(
        *CRAWL_RUN.names, "bigint(NULL) AS list_checksum"
    )


class RangeIngest(BatchedIngest):
    """Ingestion job for range runs. Each batch is written to a ``batch=<run>_<number>`` folder."""

    def plan(self, runs: DataFrame) -> None:
        """Plan the runnable range runs. Raises if any of their output folders already exists.

        An existing plan in ``state`` is reused and must contain these runs with the same bounds.
        """
        if self.is_planned:
            self.require_planned(get_runnable_range_runs(runs))
            return
        with self._new_plan(get_runnable_runs(runs, RANGE)) as plan_dir:
            get_runnable_range_runs(runs).write.parquet(f"{plan_dir}/runs")

    def _planned_batches(self) -> DataFrame:
        return plan_batches(self.runs)

    def _requests_of(self, batches: DataFrame) -> DataFrame:
        return expand_batch_requests(batches)

    def _keep(self, staging: StagingFolder, part: str) -> None:
        if part != "batches":
            super()._keep(staging, part)
            return
        fetched = read_folders(
            self._spark, [f"{staging.path}/part={part}"], _FETCHED_ROW_SCHEMA
        )
        with_partition_key = fetched.withColumn("batch", concat_ws("_", *BATCH_KEY))
        file_no = div(col("request_no"), _REQUESTS_PER_FILE)
        write_subfolders(
            with_partition_key,
            f"{staging.path}/{part}",
            "batch",
            file_no,
            BATCH_ROW_SCHEMA.names,
        )
        staging.discard(f"part={part}")


def ingest_ranges(
    runs: DataFrame,
    service: ProfileService,
    output: str,
    state: str,
    batches_per_save: int | None = None,
) -> RangeIngest:
    """Ingest all runnable range runs and return the completed job.

    Resumes an interrupted crawl from ``state``. Raises if that state belongs to different runs.
    """
    job = RangeIngest(runs.sparkSession, output, state)
    job.plan(runs)
    job.run(service, batches_per_save)
    return job
