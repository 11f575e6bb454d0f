"""Reports on profile photo upload times."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    size,
    trunc,
    when,
    year,
)

from rollcall.functions.integers import floor_div
from rollcall.functions.photos import burst_count, first_time, has_photo, sorted_times
from rollcall.functions.times import HOUR_S, utc_date
from rollcall.session import get_task_count

# Each upload uses a few hundred bytes of task memory in hash tables and sort buffers.
UPLOADS_PER_TASK = 500_000


def _uploads_per_period(users: DataFrame, name: str, period: Column) -> DataFrame:
    """Aggregate uploads by ``id`` and ``period``, an expression over ``time``.

    Returns the ``first`` and ``last`` upload times and the upload count as ``size``. Uploads are
    deduplicated across crawls of the same account. The partition count scales with the number
    of uploads, so per-task memory does not grow with the table.
    """
    total_uploads = users.agg(F.sum(array_size("photos"))).first()[0] or 0
    num_partitions = max(
        get_task_count(users.sparkSession), -(-total_uploads // UPLOADS_PER_TASK)
    )
    upload_time = col("time").cast("long")
    return (
        users.select("id", explode("photos").alias("time"))
        .dropna()
        .withColumn(name, period)
        .repartition(num_partitions, "id", name)
        .distinct()
        .groupBy("id", name)
        .agg(
            F.min(upload_time).alias("first"),
            F.max(upload_time).alias("last"),
            count(lit(1)).alias("size"),
        )
        .repartition(num_partitions, "id")
    )


def burst_evidence(users: DataFrame) -> DataFrame:
    """For each stored row with photos, compute the share uploaded within an hour of the first."""
    times = col("times")
    return (
        users.where(has_photo(col("photos")))
        .withColumn("times", sorted_times(col("photos")))
        .select(
            "id",
            "run_id",
            size(times).alias("photo_count"),
            first_time(times).alias("first_photo"),
            burst_count(times).alias("burst_count"),
        )
        .withColumn("burst_ratio", col("burst_count") / col("photo_count"))
    )


def uploads_by_month(users: DataFrame) -> DataFrame:
    """Count uploads, uploaders and first-time uploaders per UTC calendar month."""
    month = trunc(utc_date(col("time")), "month")
    # 32-bit timestamps span about 1,600 months, which bounds the size of each window partition.
    is_first_month = col("starts") == F.min("starts").over(Window.partitionBy("id"))
    return (
        _uploads_per_period(users, "starts", month)
        .withColumn("is_first", is_first_month)
        .groupBy(year("starts").alias("year"), F.month("starts").alias("month"))
        .agg(
            F.sum("size").alias("uploads"),
            count(lit(1)).alias("uploaders"),
            count_if("is_first").alias("first_uploaders"),
        )
    )


def sessionize_uploads(users: DataFrame, gap_s: int = HOUR_S) -> DataFrame:
    """Group each account's uploads into sessions, splitting on gaps longer than ``gap_s``.

    Uploads in the same ``gap_s``-second bucket always belong to one session, so they are
    pre-aggregated. This limits each account's window partition to 2**32 / ``gap_s`` rows.
    """
    time_buckets = _uploads_per_period(
        users, "step", floor_div(col("time").cast("long"), gap_s)
    )
    account_window = Window.partitionBy("id").orderBy("step")
    is_same_session = col("first") - lag("last").over(account_window) <= gap_s
    return (
        time_buckets.withColumn("starts", when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("starts").over(account_window).cast("int"))
        .groupBy("id", "session_no")
        .agg(
            F.min("first").alias("first_time"),
            F.max("last").alias("last_time"),
            F.sum("size").alias("uploads"),
        )
    )
