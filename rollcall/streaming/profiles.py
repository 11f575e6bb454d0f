"""Streaming jobs that maintain profile tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, lit, struct
from pyspark.sql.types import StructType, TimestampType

from rollcall.functions.accounts import type_name
from rollcall.functions.bitmaps import bit_mask, word_index
from rollcall.ingest.fetch import REJECTED_SCHEMA
from rollcall.ingest.replies import flatten, is_rejected, with_validation_result
from rollcall.operators.copies import deduplicate_within_batches
from rollcall.operators.id_sets import set_size
from rollcall.schemas import CLASSIFIED_PROFILE, INT, LONG, PROFILE, build_struct
from rollcall.sources.account_table import AccountTable
from rollcall.sources.service import HTTP_OK
from rollcall.store.classify import classify
from rollcall.store.current import FETCH_ORDER, get_last_fetched_profiles
from rollcall.streaming.job import StreamJob


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for multiple writes; lost partitions are recomputed from source files."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class ProfileIngestionJob(StreamJob):
    """Ingests each response once: profiles go to ``landed``, rejected bodies to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        metadata = build_struct(response_id=LONG, entry_no=INT, run_id=LONG)
        self.landed = self.table("landed", StructType([*metadata, *PROFILE]))
        self.quarantine = self.table("quarantine", REJECTED_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        successful = stream.where(col("status") == HTTP_OK)
        return deduplicate_within_batches(successful, "response_id").dropDuplicates(
            ["response_id"]
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        with _cached(rows) as responses:
            self.landed.append(
                flatten(with_validation_result(responses), "response_id", "run_id"),
                batch_id,
            )
            # Reparse only the few response bodies that produced no profiles.
            ingested = self.landed.read_batch(batch_id).where(col("entry_no") == 0)
            unmatched = with_validation_result(
                responses.join(ingested, "response_id", "left_anti")
            )
            self.quarantine.append(unmatched.where(is_rejected()), batch_id)


def _union_id_bitmaps(members: DataFrame) -> DataFrame:
    aggregations = bit_or("bits").alias("bits"), F.sum("rows").alias("rows")
    return members.groupBy("user_type", "word").agg(*aggregations)


class ProfileClassificationJob(StreamJob):
    """Classifies newly stored profiles into ``classified`` and maintains counts by type.

    Each micro-batch also appends an id bitmap per type. Bitmap union is order-independent, so
    exact counts require neither streaming state nor a rescan of the classified rows.
    """

    source_schema = PROFILE

    def __init__(self, spark: SparkSession, folder: str, now: int):
        super().__init__(spark, folder)
        self._now = now
        self.classified = self.table("classified", CLASSIFIED_PROFILE)
        bitmap_schema = build_struct(user_type=INT, word=LONG, bits=LONG, rows=LONG)
        self._members = self.table("members", bitmap_schema, _union_id_bitmaps)

    def transform(self, stream: DataFrame) -> DataFrame:
        return classify(stream, self._now)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self.classified.append(rows, batch_id)
        grouped = self.classified.read_batch(batch_id).groupBy(
            "user_type", word_index(col("id")).alias("word")
        )
        bits = bit_or(bit_mask(col("id"))).alias("bits")
        self._members.append(grouped.agg(bits, count(lit(1)).alias("rows")), batch_id)

    def counts(self) -> DataFrame:
        """Return the running ``row_count`` and distinct account count (``amount``) per type."""
        return (
            self._members.read()
            .groupBy(type_name(col("user_type")).alias("type"))
            .agg(F.sum("rows").alias("row_count"), set_size().alias("amount"))
        )


def _fetch_order(row: Column) -> Column:
    return struct(*(row[name] for name in FETCH_ORDER))


def _is_fetched_later(fresh: Column, held: Column) -> Column:
    return _fetch_order(fresh) > _fetch_order(held)


class CurrentProfilesJob(StreamJob):
    """Upserts the most recently fetched profile for each id into ``accounts``.

    Each row stores its fetch metadata and is overwritten only by a later fetch, so stale,
    duplicate and replayed batches have no effect and no streaming state is needed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        metadata = build_struct(sent_at=TimestampType(), response_id=LONG, entry_no=INT)
        self.accounts = AccountTable(
            spark, f"{folder}/accounts", StructType([*PROFILE, *metadata])
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self.accounts.merge(get_last_fetched_profiles(rows), _is_fetched_later)
