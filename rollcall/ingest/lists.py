"""Ingest accounts by id list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, bool_or, isnull, xxhash64

from rollcall.ingest.batched import BatchedIngest
from rollcall.ingest.record import BATCH_KEY, PLANNED_RUN_SCHEMA
from rollcall.plans.lists import bad_lines, with_ids
from rollcall.plans.requests import RUN_REQUEST, plan_lists
from rollcall.plans.settings import LIST, get_runnable_runs
from rollcall.schemas import ID_LINE
from rollcall.sources.service import ProfileService
from rollcall.sources.storage import materialize, write_new


def get_runnable_list_runs(runs: DataFrame, id_lines: DataFrame) -> DataFrame:
    """Return the runnable list runs with no invalid lines, as ``PLANNED_RUN_SCHEMA`` rows."""
    lines_by_run = with_ids(id_lines).groupBy("run_id")
    list_summaries = lines_by_run.agg(
        bool_or(isnull("id")).alias("refused"),
        bit_xor(xxhash64("line_no", "id")).alias("list_checksum"),
    )
    list_runs = get_runnable_runs(runs, LIST).join(list_summaries, "run_id", "left")
    return list_runs.where("refused IS NOT TRUE").select(*PLANNED_RUN_SCHEMA.names)


class ListIngest(BatchedIngest):
    """Ingestion job for list runs.

    The plan stores all requests, so a source list can be deleted while the job is running.
    """

    def plan(self, runs: DataFrame, id_lines: DataFrame) -> None:
        """Plan the runnable list runs. Raises if any of their output folders already exists.

        Runs whose list has an invalid line are skipped. An existing plan in ``state`` is reused
        and must contain these runs with the same lists.
        """
        if self.is_planned:
            self.require_planned(get_runnable_list_runs(runs, id_lines))
            return
        runnable_runs = get_runnable_runs(runs, LIST)
        with self._new_plan(runnable_runs) as plan_dir:
            lines = materialize(
                id_lines.join(runnable_runs, "run_id", "left_semi"), "listed-ids"
            )
            bad_lines(lines).write.parquet(f"{plan_dir}/bad_lines")
            accepted_runs = write_new(
                get_runnable_list_runs(runs, lines), f"{plan_dir}/runs"
            )
            plan_lists(accepted_runs, lines).write.parquet(f"{plan_dir}/requests")

    @property
    def bad_lines(self) -> DataFrame:
        """The invalid lines that caused a list to be rejected."""
        return self._read("plan/bad_lines", ID_LINE)

    def _planned_batches(self) -> DataFrame:
        return self._read("plan/requests", RUN_REQUEST).select(*BATCH_KEY).distinct()

    def _requests_of(self, batches: DataFrame) -> DataFrame:
        return self._read("plan/requests", RUN_REQUEST).join(
            batches, BATCH_KEY, "left_semi"
        )

    def _write_batches(self, profiles: DataFrame, path: str) -> None:
        profiles.select(*BATCH_ROW.names).write.parquet(path)


def ingest_lists(
    runs: DataFrame,
    id_lines: DataFrame,
    service: ProfileService,
    output: str,
    state: str,
    batches_per_save: int | None = None,
) -> ListIngest:
    """Ingest all runnable list runs and return the completed job.

    Resumes an interrupted crawl from ``state``. Raises if that state belongs to different lists.
    """
    job = ListIngest(runs.sparkSession, output, state)
    job.plan(runs, id_lines)
    job.run(service, batches_per_save)
    return job
