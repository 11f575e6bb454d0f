"""Streaming jobs that monitor the API calls of a running crawl.

Each is an aggregation in update mode: a micro-batch writes only the groups that changed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    unix_micros,
    when,
)

from rollcall.functions.bitmaps import id_at, lowest_clear_bit, range_mask, word_index
from rollcall.functions.bodies import VALID
from rollcall.functions.integers import floor_div
from rollcall.ingest.replies import is_rejected, valid_users, with_validation_result
from rollcall.operators.copies import deduplicate_within_batches
from rollcall.operators.id_sets import pack_ids, set_size
from rollcall.operators.joins import lookup
from rollcall.plans.requests import last_request_no
from rollcall.plans.settings import RANGE, get_runnable_runs
from rollcall.schemas import LONG, TEXT, build_struct
from rollcall.sources.batch_table import keep_last_update
from rollcall.sources.service import HTTP_OK
from rollcall.streaming.job import StreamJob

_MICROS_PER_SECOND = 1_000_000


def _is_successful() -> Column:
    return col("status").eqNullSafe(HTTP_OK)


def _time_bucket(seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``seconds`` containing ``sent_at``."""
    return floor_div(unix_micros("sent_at"), seconds * _MICROS_PER_SECOND)


class FetchHealthMonitor(StreamJob):
    """Counts calls, failures, rejected bodies and profiles per credential and tumbling window."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, window_s: int = 600):
        super().__init__(spark, folder)
        self._window_s = window_s
        count_fields = dict.fromkeys(("calls", "failed", "rejected", "profiles"), LONG)
        schema = build_struct(credential=TEXT, window_start=LONG, **count_fields)
        self._updates = self.table(
            "windows", schema, keep_last_update("credential", "window_start")
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # Validate response bodies first so that only a few metrics per call are shuffled.
        calls = with_validation_result(
            deduplicate_within_batches(stream, "response_id"), _is_successful()
        ).select(
            "response_id",
            "credential",
            (_time_bucket(self._window_s) * self._window_s).alias("window_start"),
            (~_is_successful()).alias("failed"),
            is_rejected().alias("rejected"),
            coalesce(array_size(valid_users()), lit(0)).alias("profiles"),
        )
        return (
            calls.dropDuplicates(["response_id"])
            .groupBy("credential", "window_start")
            .agg(
                count(lit(1)).alias("calls"),
                count_if("failed").alias("failed"),
                count_if("rejected").alias("rejected"),
                F.sum("profiles").alias("profiles"),
            )
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self._updates.append(rows, batch_id)

    def windows(self) -> DataFrame:
        """Return the current metrics for every window with at least one call."""
        return self._updates.read()


class RunProgressMonitor(StreamJob):
    """Tracks the progress of range runs against their request plans.

    The state is a per-run bitmap of requests with a valid response, so duplicates have no effect.
    It is joined to the plans only at read time, so response bodies are never shuffled and runs
    that start later do not require a stream restart.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = build_struct(run_id=LONG, word=LONG, bits=LONG)
        self._updates = self.table("done", schema, keep_last_update("run_id", "word"))

    def transform(self, stream: DataFrame) -> DataFrame:
        successful = deduplicate_within_batches(
            stream.where(_is_successful()), "response_id"
        )
        valid = with_validation_result(successful).where(col("verdict") == VALID)
        return pack_ids(valid, "run_id", id_column="request_no")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self._updates.append(rows, batch_id)

    def progress(self, runs: DataFrame) -> DataFrame:
        """Return the ``planned`` and ``done`` request counts for each runnable range run, plus
        ``first_open``, the first incomplete request, where a restart should resume."""
        word = col("word")
        bits = col("bits")
        planned = col("planned")
        plans = get_runnable_runs(runs, RANGE).select(
            "run_id", (last_request_no() + 1).alias("planned")
        )
        bits_in_plan = bits.bitwiseAND(range_mask(word, lit(0), planned - 1)).alias(
            "bits"
        )
        done = lookup(
            self._updates.read().where(word >= 0), plans, ["run_id"], spread_by="word"
        )
        # The first incomplete request is in bitmap word 0, a non-empty word, or the word after one.
        zero_bits = lit(0).alias("bits")
        candidate_words = (
            done.select(*plans.columns, word, bits_in_plan)
            .unionByName(
                done.select(*plans.columns, (word + 1).alias("word"), zero_bits)
            )
            .unionByName(plans.select(*plans.columns, lit(0).alias("word"), zero_bits))
        )
        first_unset = id_at(word, lowest_clear_bit(bits))
        return (
            candidate_words.where(word <= word_index(planned))
            .groupBy(*plans.columns, word)
            .agg(bit_or(bits).alias("bits"))
            .groupBy(*plans.columns)
            .agg(
                set_size().alias("done"),
                F.min(when(first_unset < planned, first_unset)).alias("first_open"),
            )
        )


class FailureSessionMonitor(StreamJob):
    """Sessionizes failures per credential, grouping those less than ``gap_s`` seconds apart.

    Failures in the same ``gap_s``-second bucket always share a session, so the state holds only
    the first timestamp, last timestamp and count per bucket. Unlike a session window, this
    distributes a skewed credential across all tasks, and a late call can still merge two sessions.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, gap_s: int = 120):
        super().__init__(spark, folder)
        self._gap_s = gap_s
        schema = build_struct(
            credential=TEXT, step=LONG, first_us=LONG, last_us=LONG, failures=LONG
        )
        self._updates = self.table(
            "steps", schema, keep_last_update("credential", "step")
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        sent_us = unix_micros("sent_at")
        failures = stream.where(~_is_successful()).select(
            "response_id", "credential", "sent_at"
        )
        return (
            deduplicate_within_batches(failures, "response_id")
            .dropDuplicates(["response_id"])
            .groupBy("credential", _time_bucket(self._gap_s).alias("step"))
            .agg(
                F.min(sent_us).alias("first_us"),
                F.max(sent_us).alias("last_us"),
                count(lit(1)).alias("failures"),
            )
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self._updates.append(rows, batch_id)

    def spells(self, min_failures: int = 3) -> DataFrame:
        """Return sessions with at least ``min_failures`` failures so far, with times in epoch ms.

        The number of buckets per credential is bounded by crawl duration, not by traffic.
        """
        window = Window.partitionBy("credential").orderBy("step")
        within_gap = (
            col("first_us") - lag("last_us").over(window)
            < self._gap_s * _MICROS_PER_SECOND
        )
        return (
            self._updates.read()
            .withColumn("starts", when(within_gap, 0).otherwise(1))
            .withColumn("spell", F.sum("starts").over(window))
            .groupBy("credential", "spell")
            .agg(
                floor_div(F.min("first_us"), 1000).alias("first_ms"),
                floor_div(F.max("last_us"), 1000).alias("last_ms"),
                F.sum("failures").alias("failures"),
            )
            .where(col("failures") >= min_failures)
            .drop("spell")
        )
