"""Persisted crawl state, used for resuming and reporting. The state folder layout is::

plan/                     the planned runs and any other data that defines what to fetch
saves/<save>/batches/     the profiles of the batches in one checkpoint
saves/<save>/requests/    the outcome of each request in those batches
compacting/, complete/    empty markers for the last two stages
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit
from pyspark.sql.types import StructType

from rollcall.errors import RunConfigError
from rollcall.ingest.fetch import OUTCOME_SCHEMA
from rollcall.ingest.losses import classify_failed_requests
from rollcall.ingest.replies import is_rejected, get_rejected_with_errors
from rollcall.ingest.retry import ANSWERED
from rollcall.schemas import CRAWL_RUN, INT, LONG, TEXT, build_struct
from rollcall.sources.folders import read_folders, read_subfolders
from rollcall.sources.storage import Storage

BATCH_KEY = ["run_id", "batch_no"]

PLANNED_RUN_SCHEMA = StructType([*CRAWL_RUN, *build_struct(list_checksum=LONG)])
COMPLETED_REQUEST_SCHEMA = StructType(
    [
        *build_struct(run_id=LONG, out_folder=TEXT, request_no=LONG, batch_no=LONG),
        *OUTCOME_SCHEMA,
        *build_struct(verdict=TEXT, saved_rows=INT),
    ]
)

# Settings that determine what a run fetches and where it writes. The rest only affect execution.
_RUN_IDENTITY_COLUMNS = (
    "run_id",
    "kind",
    "started_ms",
    "start_id",
    "id_count",
    "list_checksum",
)


class CrawlStateReader:
    """Reads a single state folder, or all state folders matching a glob."""

    def __init__(self, spark: SparkSession, state: str):
        self._spark = spark
        self._storage = Storage(spark)
        self._state = state

    @property
    def runs(self) -> DataFrame:
        """The planned runs, as ``PLANNED_RUN_SCHEMA`` rows."""
        return self._read("plan/runs", PLANNED_RUN_SCHEMA)

    @property
    def requests(self) -> DataFrame:
        """The requests of all completed batches, as ``COMPLETED_REQUEST_SCHEMA`` rows."""
        return self._read("saves/[^_]*/requests", COMPLETED_REQUEST_SCHEMA)

    @property
    def failures(self) -> DataFrame:
        """The failed requests, with the status and error text of their last attempt."""
        return classify_failed_requests(self.requests)

    @property
    def rejected(self) -> DataFrame:
        """The raw bodies of rejected responses, with their validation errors."""
        return get_rejected_with_errors(
            self.requests, "run_id", "request_no", "response_id"
        )

    def totals(self, *group_cols: str) -> DataFrame:
        """Count saved profiles, rejected bodies and abandoned requests by ``group_cols``."""
        return self.requests.groupBy(*group_cols).agg(
            coalesce(F.sum("saved_rows"), lit(0)).alias("saved_rows"),
            count_if(is_rejected()).alias("rejected_bodies"),
            count_if(col("outcome") != ANSWERED).alias("given_up"),
        )

    def require_planned(self, runs: DataFrame) -> None:
        """Raise ``RunConfigError`` unless every run is in the plan with the same ids to fetch."""
        if (
            unplanned := runs.select(*_RUN_IDENTITY_COLUMNS)
            .subtract(self.runs.select(*_RUN_IDENTITY_COLUMNS))
            .first()
        ):
            raise RunConfigError(
                f"{self._state} holds a plan without run {unplanned.run_id} as it is now"
            )

    def _saved_batches(self, schema: StructType) -> DataFrame:
        batch_dirs = self._storage.matching(f"{self._state}/saves/[^_]*/batches")
        return read_subfolders(self._spark, batch_dirs, schema)

    def _read(self, pattern: str, schema: StructType) -> DataFrame:
        return read_folders(
            self._spark, self._storage.matching(f"{self._state}/{pattern}"), schema
        )
