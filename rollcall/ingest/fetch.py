"""The fetch stage: the only place where the service is called."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, length, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall.errors import RunConfigError
from rollcall.functions.bodies import VALID
from rollcall.ingest.replies import with_validation_result
from rollcall.ingest.retry import ANSWERED, EXHAUSTED, UNANSWERED, SlotClient
from rollcall.schemas import INT, LONG, TEXT, build_struct
from rollcall.sources.recorded import RecordedService
from rollcall.sources.service import HTTP_OK, ProfileService

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = build_struct(
    outcome=TEXT, tries=INT, waited_s=LONG, status=INT, body=TEXT, response_id=LONG
)
REJECTED_SCHEMA = build_struct(
    run_id=LONG, request_no=LONG, response_id=LONG, verdict=TEXT, body=TEXT
)

# Maximum number of response bodies a task buffers before yielding a batch.
_CHUNK_ROWS = 1024


def _fetch_partition(
    service: ProfileService, kept: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_client = cache(partial(SlotClient, service))
    arrow_schema = to_arrow_schema(OUTCOME_SCHEMA)
    for batch in batches:
        for start in range(0, batch.num_rows, _CHUNK_ROWS):
            chunk = batch.slice(start, _CHUNK_ROWS)
            outcomes = [
                get_client(request["slot"]).fetch(request)
                for request in chunk.to_pylist()
            ]
            result = chunk.select(kept)
            for field, values in zip(arrow_schema, zip(*outcomes)):
                result = result.append_column(field, pa.array(values, field.type))
            yield result


@dataclass(frozen=True)
class Fetcher:
    """Sends planned requests to a service. No run may exceed ``slots`` or ``max_retries``."""

    service: ProfileService
    slots: int
    max_retries: int

    def __post_init__(self) -> None:
        self.service.credential(self.slots - 1)

    @classmethod
    def for_runs(cls, service: ProfileService, resolved_runs: DataFrame) -> "Fetcher":
        """A fetcher for these runs; refuses if the service has too few credentials."""
        slots, max_retries = resolved_runs.agg(
            F.max("slots"), F.max("max_retries")
        ).first()
        return cls(service, slots or 1, max_retries or 0)

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Send each request and append the ``OUTCOME_SCHEMA`` columns.

        A failed request does not stop the others. A rate-limited service gets exactly one task
        per slot, shared by all runs, since its limit is per credential. Otherwise, requests are
        not repartitioned. Every action on the result calls the service again, so materialize
        it before reuse.
        """
        prepared = self.service.before_fetch(requests, self.max_retries + 1)
        if self.service.waits:
            self._check_cluster(requests.sparkSession)
            prepared = prepared.repartitionById(self.slots, "slot")
            prepared = prepared.sortWithinPartitions("run_id", "request_no")
        fetch_partition = partial(_fetch_partition, self.service, requests.columns)
        outcomes = prepared.mapInArrow(
            fetch_partition, StructType([*requests.schema, *OUTCOME_SCHEMA])
        )
        return self.service.after_fetch(outcomes)

    def _check_cluster(self, spark: SparkSession) -> None:
        if spark.conf.get("spark.speculation", "false").lower() == "true":
            raise RunConfigError(
                "speculative tasks would break the rate limit: turn them off"
            )
        if self.slots > (cores := spark.sparkContext.defaultParallelism):
            task_waves = -(-self.slots // cores)
            log.warning(
                "%d slots on %d cores take %d times as long",
                self.slots,
                cores,
                task_waves,
            )


def replay(responses: DataFrame, requests: DataFrame, max_retries: int) -> DataFrame:
    """Compute fetch outcomes from recorded responses using column expressions, without calls.

    The result also includes the ``credential`` of the last attempt. ``max_retries`` must be at
    least the retry limit of every request.
    """
    service = RecordedService(responses)
    attempts = col("recorded_tries")
    outcome = (
        when(col("last_call.status") == HTTP_OK, ANSWERED)
        .when(attempts > col("max_retries"), EXHAUSTED)
        .otherwise(UNANSWERED)
    )
    # Exponential backoff: the multiplier doubles on each retry, capped at ``max_retries``.
    retries = greatest(attempts - 1, lit(0))
    retry_limit = col("max_retries")
    uncapped_retries = least(retries, length(F.bin(retry_limit)))
    backoff_units = (
        F.pow(2, uncapped_retries).cast("long")
        - 1
        + (retries - uncapped_retries) * retry_limit
    )
    outcomes = service.before_fetch(requests, max_retries + 1).select(
        *requests.columns,
        outcome.alias("outcome"),
        attempts.cast("int").alias("tries"),
        (backoff_units * col("backoff_s")).alias("waited_s"),
        "last_call.*",
    )
    return service.after_fetch(outcomes)


def judge(outcomes: DataFrame) -> DataFrame:
    """Validate the bodies of answered requests, adding ``verdict`` and the parsed ``reply``.

    ``body`` is retained only for rejected responses and abandoned requests, for troubleshooting.
    """
    with_last_body = outcomes.withColumn("last_body", col("body"))
    validated = with_validation_result(with_last_body, col("outcome") == ANSWERED)
    error_body = when(~col("verdict").eqNullSafe(VALID), col("last_body"))
    return validated.withColumn("body", error_body).drop("last_body")
