"""Checkpointed batch ingestion, so a multi-day crawl can be interrupted and resumed at any time."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, explode, expr, lit
from pyspark.sql.types import StructType

from rollcall.ingest.fetch import Fetcher, judge
from rollcall.ingest.record import BATCH_KEY, COMPLETED_REQUEST_SCHEMA, CrawlStateReader
from rollcall.ingest.replies import flatten, valid_users
from rollcall.operators.ordering import add_running_total
from rollcall.plans.settings import resolve_settings
from rollcall.schemas import LONG, PROFILE_COLUMNS, STORED_PROFILE, TEXT, build_struct
from rollcall.sources.folders import (
    NO_CHECKSUM_OPTIONS,
    list_existing_folders,
    publish_run_folders,
    read_run_folders,
    require_new_folders,
)
from rollcall.sources.service import ProfileService
from rollcall.sources.storage import StagingFolder

log = logging.getLogger(__name__)

BATCH_ROW_SCHEMA = StructType(
    [*STORED_PROFILE, *build_struct(out_folder=TEXT, request_no=LONG)]
)


def _build_batch_rows(validated_responses: DataFrame) -> DataFrame:
    """Build one row per profile and one per request, tagged by ``part`` so one job writes both."""
    with_counts = validated_responses.withColumn(
        "saved_rows", array_size(valid_users())
    )
    partitions_sql = """CASE WHEN entry_no > 0 THEN array('batches')
                    WHEN entry_no = 0 THEN array('batches', 'requests')
                    ELSE array('requests') END"""
    entries = flatten(with_counts, *COMPLETED_REQUEST_SCHEMA.names, outer=True)
    profile_exprs = (
        f"IF(part = 'batches', {name}, NULL) AS {name}" for name in PROFILE_COLUMNS
    )
    rows = entries.withColumn("part", explode(expr(partitions_sql)))
    return rows.selectExpr("part", *COMPLETED_REQUEST_SCHEMA.names, *profile_exprs)


class BatchedIngest(CrawlStateReader, ABC):
    """Base class for resumable crawls that write each run to its own directory under ``output``.

    The ``state`` directory holds everything needed to resume. A checkpoint is committed with a
    single rename after all its partitions are written, so a partially written batch is ignored
    and fetched again on restart. Responses are materialized before the partitioned write, so a
    retried write task never calls the service.
    """

    def __init__(self, spark: SparkSession, output: str, state: str):
        super().__init__(spark, state)
        self._output = output

    @property
    def is_planned(self) -> bool:
        """Whether ``state`` contains a crawl plan, regardless of completion status."""
        return self._has("plan")

    def run(
        self,
        service: ProfileService,
        batches_per_save: int | None = None,
        stop_after: int | None = None,
    ) -> bool:
        """Fetch the pending batches and compact each run. Return True if the crawl is complete.

        ``batches_per_save`` limits the work lost to an interruption or executor failure. By
        default, each batch is checkpointed immediately for a rate-limited service; otherwise one
        job writes all batches. ``stop_after`` limits the number of batches fetched by this call.
        Once the output is complete, the intermediate batches written by this call are deleted.
        """
        if self._has("complete"):
            return True
        if batches_per_save is None and service.waits:
            batches_per_save = 1
        fetcher = Fetcher.for_runs(service, resolve_settings(self.runs))
        batch_groups = self._portions(batches_per_save, stop_after)
        checkpoints = [self._save(batches, fetcher) for batches in batch_groups]
        if stop_after is not None and not self._unfinished.isEmpty():
            return False
        self._compact()
        self._storage.make_folder(f"{self._state}/complete")
        for checkpoint in checkpoints:
            checkpoint.discard("batches")
        return True

    @property
    def profiles(self) -> DataFrame:
        """The profiles currently stored in ``output``."""
        return read_run_folders(self._spark, self._output)

    @property
    def batches(self) -> DataFrame:
        """All planned batches with their totals, which are null until the batch completes."""
        return self._batches.join(self.totals(*BATCH_KEY), BATCH_KEY, "left")

    @abstractmethod
    def _planned_batches(self) -> DataFrame:
        """Return one row per ``BATCH_KEY`` in the stored plan."""

    @abstractmethod
    def _requests_of(self, batches: DataFrame) -> DataFrame:
        """Return the requests for the given planned batches."""

    def _keep(self, checkpoint: StagingFolder, partition: str) -> None:
        """Move a checkpoint partition to a directory named after its partition value."""
        self._storage.rename(
            f"{checkpoint.path}/part={partition}", f"{checkpoint.path}/{partition}"
        )

    @contextmanager
    def _new_plan(self, runs: DataFrame) -> Iterator[str]:
        """Yield a staging path, then publish it as the plan. Fail if an output directory exists."""
        require_new_folders(runs, self._output)
        staging = StagingFolder(self._spark, self._state)
        yield staging.path
        staging.publish("plan")

    def _has(self, name: str) -> bool:
        return self._storage.exists(f"{self._state}/{name}")

    @cached_property
    def _batches(self) -> DataFrame:
        return self._planned_batches()

    @property
    def _unfinished(self) -> DataFrame:
        return self._batches.join(self.totals(*BATCH_KEY), BATCH_KEY, "left_anti")

    def _portions(
        self, group_size: int | None, stop_after: int | None
    ) -> Iterator[DataFrame]:
        """Yield the pending batches in order, one group per checkpoint."""
        if group_size is None and stop_after is None:
            yield self._unfinished
            return
        numbered, batch_count = add_running_total(
            self._unfinished, BATCH_KEY, "turn", lit(1)
        )
        if stop_after is not None:
            batch_count = min(batch_count, stop_after)
        group_size = group_size or max(batch_count, 1)
        for offset in range(0, batch_count, group_size):
            end = min(offset + group_size, batch_count)
            log.info("fetching batches %d to %d of %d", offset + 1, end, batch_count)
            yield numbered.where(col("turn").between(offset + 1, end))

    def _save(self, batches: DataFrame, fetcher: Fetcher) -> StagingFolder:
        checkpoint = StagingFolder(self._spark, f"{self._state}/saves")
        rows = _build_batch_rows(judge(fetcher.fetch(self._requests_of(batches))))
        rows.write.partitionBy("part").options(**NO_CHECKSUM_OPTIONS).parquet(
            checkpoint.path, mode="append"
        )
        for name in self._storage.names_in(checkpoint.path):
            self._keep(checkpoint, name.removeprefix("part="))
        checkpoint.publish(checkpoint.name)
        log.info("saved finished batches in %s", checkpoint.path)
        return checkpoint

    def _compact(self) -> None:
        """Compact each run's batches into its directory, creating an empty one if it has none."""
        all_runs = resolve_settings(self.runs).select(
            "out_folder", lit(0).alias("saved_rows")
        )
        expected_counts = all_runs.unionByName(self.requests.select(*all_runs.columns))
        profiles = self._saved_batches(BATCH_ROW_SCHEMA)
        if self._has("compacting"):
            # No run's directory existed when compaction began, so any found now are ours to skip.
            published = list_existing_folders(self._spark, self._output)
            expected_counts = expected_counts.join(published, "out_folder", "left_anti")
            profiles = profiles.join(published, "out_folder", "left_anti")
        else:
            require_new_folders(all_runs, self._output)
            self._storage.make_folder(f"{self._state}/compacting")
        publish_run_folders(profiles, expected_counts, self._output)
