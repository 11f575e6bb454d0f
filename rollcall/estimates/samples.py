"""Deterministic stratified sampling of accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from rollcall.functions.accounts import type_name
from rollcall.operators.id_sets import pack_ids, set_size, unpack_ids
from rollcall.operators.ordering import top_n_per_group


def _take_lowest_hashes(
    df: DataFrame, sample_size: int, tiebreak_column: str
) -> DataFrame:
    return top_n_per_group(
        df, ["user_type"], ["luck", tiebreak_column], sample_size, "draw"
    )


def sample_by_type(
    classified: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` distinct accounts per type, with each type's ``population``.

    Selects the accounts with the lowest seeded hashes, so duplicate rows and row order do not
    affect the sample. These accounts always fall within the ``sample_size`` bitmap words with
    the lowest minimum hashes, so only the ids in those words need to be sorted.
    """
    bitmaps = pack_ids(classified, "user_type")
    populations = bitmaps.groupBy("user_type").agg(set_size().alias("population"))
    id_hash = xxhash64(lit(seed), "user_type", "id")
    words = (
        unpack_ids(bitmaps).groupBy(*bitmaps.columns).agg(F.min(id_hash).alias("luck"))
    )
    candidates = unpack_ids(_take_lowest_hashes(words, sample_size, "word")).withColumn(
        "luck", id_hash
    )
    return (
        _take_lowest_hashes(candidates, sample_size, "id")
        .join(populations, "user_type")
        .select(type_name(col("user_type")).alias("type"), "id", "population")
    )
