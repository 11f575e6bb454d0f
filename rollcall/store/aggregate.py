"""Compact many run folders into a single table with a small number of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollcall.errors import RunConfigError
from rollcall.schemas import PROFILE_COLUMNS
from rollcall.sources.folders import read_folders
from rollcall.sources.storage import Storage, write_new

# Exclusive upper bound: the first id the service had not assigned when the crawl was set up.
ID_BOUND = 837015103

# Each file is written by one task, so increase this as the table grows.
MAX_FILES = 32


def write_aggregate(
    profiles: DataFrame,
    output: str,
    id_bound: int = ID_BOUND,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Write the profiles with ``id < id_bound`` to a new folder and read them back.

    Rows are not deduplicated. The filter is pushed down to the scan and there is no shuffle.
    """
    filtered_df = profiles.select(*PROFILE_COLUMNS).where(col("id") < id_bound)
    return write_new(filtered_df.coalesce(max_files), output)


def aggregate_run_folders(
    spark: SparkSession,
    pattern: str,
    output: str,
    id_bound: int = ID_BOUND,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Run ``write_aggregate`` on all folders matching a glob pattern.

    Rejects an output path covered by the pattern, since the next run would double-count its rows.
    """
    if Storage(spark).is_covered_by(output, pattern):
        raise RunConfigError(
            f"{output} would be read as input by {pattern}; choose another name"
        )
    return write_aggregate(read_folders(spark, [pattern]), output, id_bound, max_files)
