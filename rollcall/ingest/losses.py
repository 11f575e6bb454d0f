"""Report on failed requests and missing ids. ``validated`` is the output of ``fetch.judge``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    schema_of_variant,
    size,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from rollcall.functions.bodies import BAD_SHAPE
from rollcall.ingest.fetch import replay
from rollcall.ingest.replies import is_rejected, valid_users
from rollcall.ingest.retry import ANSWERED
from rollcall.sources.service import HTTP_OK

RETRY_LIMITS = (0, 1, 2, 3, 5, 10, 20)


def _undelivered_ids() -> Column:
    return array_except("ids", coalesce(valid_users()["id"], array()))


def lost_ids(validated: DataFrame) -> DataFrame:
    """Return each distinct ``id`` that a request failed to fetch, with the ``reason``.

    The reason is the outcome of an abandoned request, the verdict of a rejected body, or
    'omitted' otherwise.
    """
    reason = (
        when(col("outcome") != ANSWERED, col("outcome"))
        .when(is_rejected(), col("verdict"))
        .otherwise("omitted")
    )
    missing_id = explode(_undelivered_ids())
    return validated.select(
        "run_id", "request_no", missing_id.alias("id"), reason.alias("reason")
    )


def classify_failed_requests(validated: DataFrame, *keep_cols: str) -> DataFrame:
    """Return each failed request with its ``cause``, ``keep_cols`` and last attempt's details.

    The cause is 'not_sent', 'no_connection', 'http_error' or, if the response contains an error
    object, 'service_error'. Its ``error_code`` is populated if it is a 32-bit integer.
    """
    document = when(col("verdict") == BAD_SHAPE, try_parse_json("body"))
    error, status = col("error"), col("status")
    code = try_variant_get(error, "$.error_code", "variant")
    cause = (
        when(col("tries") == 0, "not_sent")
        .when(status.isNull(), "no_connection")
        .when(status != HTTP_OK, "http_error")
        .when(schema_of_variant(error).startswith("OBJECT"), "service_error")
    )
    failures = validated.withColumn(
        "error", try_variant_get(document, "$.error", "variant")
    ).select(
        "run_id",
        "request_no",
        cause.alias("cause"),
        *keep_cols,
        status,
        when(schema_of_variant(code) == "BIGINT", code.try_cast("int")).alias(
            "error_code"
        ),
        col("body").alias("error_text"),
    )
    return failures.where(col("cause").isNotNull())


def compute_run_metrics(validated: DataFrame) -> DataFrame:
    """Aggregate calls, backoff time, failures and the fraction of ids delivered for each run.

    An id that appears in two requests of a run is counted twice.
    """
    totals = validated.groupBy("run_id").agg(
        count(lit(1)).alias("requests"),
        F.sum("tries").alias("calls"),
        F.sum("waited_s").alias("waited_s"),
        count_if(col("outcome") != ANSWERED).alias("given_up"),
        count_if(is_rejected()).alias("rejected_bodies"),
        F.sum(size(array_distinct("ids"))).alias("asked_ids"),
        F.sum(size(_undelivered_ids())).alias("lost_ids"),
    )
    return totals.withColumn("delivered_share", 1 - col("lost_ids") / col("asked_ids"))


def simulate_retry_limits(
    responses: DataFrame, requests: DataFrame, limits: Sequence[int] = RETRY_LIMITS
) -> DataFrame:
    """Count the ``answered`` requests and total ``calls`` under each retry limit.

    A lower limit only truncates the same sequence of attempts, so a single replay at the highest
    limit is enough.
    """
    max_retry_requests = requests.withColumn("max_retries", lit(max(limits)))
    outcomes = replay(responses, max_retry_requests, max(limits))
    attempts = col("tries")
    is_answered = col("outcome") == ANSWERED
    metrics_per_limit = (
        struct(
            lit(limit).alias("max_retries"),
            count(attempts).alias("requests"),
            count_if(is_answered & (attempts <= limit + 1)).alias("answered"),
            coalesce(F.sum(least(attempts, lit(limit + 1))), lit(0)).alias("calls"),
        )
        for limit in limits
    )
    return outcomes.agg(array(*metrics_per_limit).alias("rows")).select(inline("rows"))
