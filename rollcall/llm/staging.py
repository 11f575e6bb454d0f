"""Staging, join and deduplication helpers shared by the corpus-wide operators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from rollcall.operators.joins import fits_broadcast
from rollcall.operators.latest import keep_latest
from rollcall.session import preferred_settings
from rollcall.sources.storage import materialize

_WRITE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # A step's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def store(df: DataFrame, name: str) -> DataFrame:
    """Write rows below ``spark.checkpoint.dir`` and read them back, so they outlive executors."""
    with preferred_settings(df.sparkSession, _WRITE_SETTINGS):
        return materialize(df, name)


def join_narrow_table(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join a narrow lookup table, broadcasting it if it fits to avoid shuffling the wide ``df``."""
    return df.join(
        broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df, join_key, how
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null key and keep the greatest row per key, comparing columns in order.

    Only rows with duplicate keys are sorted, and each task emits one of them per key.
    """
    non_null_df = df.where(col(key).isNotNull())
    duplicate_keys_df = non_null_df.groupBy(key).count().where("count > 1").select(key)
    if duplicate_keys_df.isEmpty():
        return non_null_df
    duplicate_keys_df = store(duplicate_keys_df, "repeated-ids")
    value_columns = [name for name in df.columns if name != key]
    deduplicated_df = keep_latest(
        join_narrow_table(non_null_df, duplicate_keys_df, key, "left_semi"),
        [key],
        [],
        *value_columns
    )
    return join_narrow_table(
        non_null_df, duplicate_keys_df, key, "left_anti"
    ).unionByName(deduplicated_df)
