"""Read Parquet profile folders as a single table and write one folder per run."""

import fnmatch
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from rollcall.errors import IncompleteOutputError, OutputExistsError
from rollcall.functions.integers import div
from rollcall.schemas import LONG, PROFILE, STORED_PROFILE, TEXT, build_struct
from rollcall.session import preferred_settings, get_task_count
from rollcall.sources.small_files import read_files, write_files
from rollcall.sources.storage import StagingFolder, Storage, list_visible_names

# Run folders are named data_<first id>_<last id>_<start time>.
RUN_FOLDER_GLOB = "data_*_*_*"

# About three million profiles per file; larger runs are split across several files.
_REQUESTS_PER_FILE = 1 << 17

# A rename is a few metadata-only remote calls, so many can run concurrently.
_PUBLISH_WORKERS = 16

# Up to this many folders, the per-file overhead of Spark's reader is negligible.
FEW_FOLDERS = 200

# Writer options for many small folders. On a mounted file system Hadoop writes a checksum file
# for every data file, although Parquet pages have their own. Other stores are not affected.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of one per folder."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return preferred_settings(spark, {config_key: get_task_count(spark)})


def read_folders(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType = PROFILE,
    base_path: str | None = None,
) -> DataFrame:
    """Read folders or glob patterns as a single table with an explicit schema.

    Columns and nested fields are matched by name: missing ones are null, extra ones are ignored,
    and 32-bit ids in older folders are widened. No footers are read to plan the scan. Returns an
    empty DataFrame if ``paths`` is empty. If ``base_path`` is set, partition columns are populated
    from the ``<column>=<value>`` folder names below it.
    """
    if not paths:
        null_cols = (
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return spark.range(1).select(*null_cols).limit(0)
    options = {"basePath": base_path} if base_path else {"recursiveFileLookup": True}
    with limit_listing_parallelism(spark):
        return spark.read.schema(schema).options(**options).parquet(*paths)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Hive-style partitioned table, returning no rows if it has no partitions."""
    return read_folders(
        spark, [path] if Storage(spark).holds(path) else [], schema, path
    )


def read_subfolders(
    spark: SparkSession,
    parents: Sequence[str],
    schema: StructType,
    pattern: str | None = None,
) -> DataFrame:
    """Read the entries of existing folders like ``read_folders``, optionally filtered by a glob."""
    local_paths = list(map(Storage(spark).mounted, parents))
    if all(local_paths):
        entries = {
            path: fnmatch.filter(list_visible_names(path), pattern or "*")
            for path in local_paths
        }
        if sum(map(len, entries.values())) > FEW_FOLDERS:
            return read_files(spark, entries, schema)
    return read_folders(
        spark, [f"{p}/{pattern}" for p in parents] if pattern else parents, schema
    )


def write_subfolders(
    profiles: DataFrame,
    path: str,
    partition_col: str,
    file_no: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Write ``columns`` of stored profiles, partitioned by ``partition_col`` and sorted by id.

    ``file_no`` splits a partition across tasks. Returns each partition value with the row count
    read back from its files as ``found``.
    """
    spark = profiles.sparkSession
    sorted_df = (
        profiles.repartition(get_task_count(spark), partition_col, file_no)
        .select(partition_col, *columns)
        .sortWithinPartitions(partition_col, "id")
    )
    if local_path := Storage(spark).mounted(path):
        counts_df = write_files(sorted_df, local_path, partition_col)
    else:
        sorted_df.write.partitionBy(partition_col).options(
            **NO_CHECKSUM_OPTIONS
        ).parquet(path, mode="append")
        written_df = read_partitioned(
            spark, path, build_struct(id=LONG, **{partition_col: TEXT})
        )
        counts_df = written_df.withColumn("found", lit(1))
    return counts_df.groupBy(partition_col).agg(F.sum("found").alias("found"))


def read_run_folders(spark: SparkSession, output: str) -> DataFrame:
    """Read the profiles, including ``run_id``, from all run folders under ``output``."""
    parents = [output] if Storage(spark).holds(output, RUN_FOLDER_GLOB) else []
    return read_subfolders(spark, parents, STORED_PROFILE, RUN_FOLDER_GLOB)


def list_existing_folders(spark: SparkSession, output: str) -> DataFrame:
    """Return the existing entry names in ``output`` as an ``out_folder`` column."""
    names = pa.array(Storage(spark).names_in(output), pa.string())
    return spark.createDataFrame(pa.table({"out_folder": names}))


def require_new_folders(runs: DataFrame, output: str) -> None:
    """Raise OutputExistsError if any run's ``out_folder`` already exists."""
    if not Storage(runs.sparkSession).holds(output):
        return
    existing_df = list_existing_folders(runs.sparkSession, output)
    if conflict := runs.join(existing_df, "out_folder", "left_semi").first():
        raise OutputExistsError(f"{output}/{conflict.out_folder}")


def publish_run_folders(profiles: DataFrame, expected: DataFrame, output: str) -> None:
    """Write each run's profiles to its ``out_folder``, using a single job for all runs.

    ``expected`` has ``out_folder`` and ``saved_rows``, which is summed per folder. Row counts are
    validated for all staged folders before any is published, so a visible folder is complete.
    A run without profiles gets an empty folder.
    """
    spark = profiles.sparkSession
    storage = Storage(spark)
    staging = StagingFolder(spark, output)
    file_no = div(col("request_no"), _REQUESTS_PER_FILE)
    actual_counts = write_subfolders(
        profiles, staging.path, "out_folder", file_no, STORED_PROFILE.names
    )
    expected_counts = expected.groupBy("out_folder").agg(
        F.sum("saved_rows").alias("wanted")
    )
    counts_df = expected_counts.join(actual_counts, "out_folder", "full").fillna(0)
    if (
        mismatch := counts_df.where("found != wanted")
        .agg(F.min(struct("*")))
        .first()[0]
    ):
        name, expected_rows, actual_rows = mismatch
        raise IncompleteOutputError(
            f"{name} holds {actual_rows} rows instead of {expected_rows}"
        )

    def publish(folder: Row) -> None:
        target = f"{output}/{folder.out_folder}"
        if folder.wanted:
            storage.rename(f"{staging.path}/out_folder={folder.out_folder}", target)
        else:
            storage.make_folder(target)

    with ThreadPoolExecutor(_PUBLISH_WORKERS) as pool:
        for chunk in batched(expected_counts.toLocalIterator(), 64 * _PUBLISH_WORKERS):
            list(pool.map(publish, chunk))
    staging.discard()
