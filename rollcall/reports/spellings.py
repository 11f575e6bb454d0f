"""Fuzzy matching of searches to stored names, allowing one edit in each name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    inline,
    left,
    levenshtein,
    lit,
    right,
    shiftright,
    struct,
    xxhash64,
)

from rollcall.functions.accounts import DELETED_NAME
from rollcall.functions.names import normalize_name
from rollcall.operators.id_sets import ALL_ROWS, count_ids
from rollcall.operators.joins import salted_lookup
from rollcall.reports.names import FULL_NAME

_STORED_KEY_COLUMNS = ("first_key", "last_key")
_SEARCH_KEY_COLUMNS = ("first_typed", "last_typed")


def _with_name_keys(df: DataFrame, id_column: str, keys: Sequence[str]) -> DataFrame:
    """Select ``id_column`` and both normalized names, dropping rows where either name is null or empty."""
    key_exprs = (
        normalize_name(col(name)).alias(key) for name, key in zip(FULL_NAME, keys)
    )
    # Emit the keys through a generator (inline) so Spark cannot recompute them for the filter.
    normalized = df.select(id_column, inline(array(struct(*key_exprs))))
    return normalized.where((col(keys[0]) != "") & (col(keys[1]) != ""))


def _hash_halves(key: str, length_deltas: Sequence[int]) -> Column:
    """Explode a name into prefix and suffix hashes, each sized to half of its length plus a delta."""
    hashes = []
    for delta in length_deltas:
        length = F.length(key) + delta
        prefix_length = shiftright(length, 1)
        hashes.append(xxhash64(length, lit("front"), left(col(key), prefix_length)))
        hashes.append(
            xxhash64(length, lit("back"), right(col(key), length - prefix_length))
        )
    return explode(array(*hashes))


def _with_blocking_keys(
    names: DataFrame, keys: Sequence[str], length_deltas: Sequence[int]
) -> DataFrame:
    """Add a ``probe`` blocking key, with one row per pair of first-name and last-name halves."""
    first_hashes, last_hashes = (_hash_halves(key, length_deltas) for key in keys)
    with_hashes = names.withColumn("first_half", first_hashes).withColumn(
        "last_half", last_hashes
    )
    return with_hashes.select(
        *names.columns, xxhash64("first_half", "last_half").alias("probe")
    )


def suggest_spellings(searches: DataFrame, users: DataFrame) -> DataFrame:
    """For each search, find stored names whose first and last name keys are each within one edit.

    ``edits`` is the sum of both Levenshtein distances, and ``accounts`` counts the distinct ids
    with the stored keys. A single edit leaves one half of a name unchanged, so an equi-join on
    halves finds every match. Blocking produces 4 rows per stored key pair and 36 per distinct
    search, regardless of name length.
    """
    has_valid_name = (col("first_name") != DELETED_NAME) & (
        col("last_name") != DELETED_NAME
    )
    name_counts = count_ids(
        _with_name_keys(users.where(has_valid_name), "id", _STORED_KEY_COLUMNS),
        *_STORED_KEY_COLUMNS,
        accounts=ALL_ROWS
    )
    normalized_searches = _with_name_keys(searches, "search_id", _SEARCH_KEY_COLUMNS)
    probes = _with_blocking_keys(
        normalized_searches.select(*_SEARCH_KEY_COLUMNS).distinct(),
        _SEARCH_KEY_COLUMNS,
        (-1, 0, 1),
    )

    first_distance, last_distance = (
        levenshtein(search_key, stored_key, 1)
        for search_key, stored_key in zip(_SEARCH_KEY_COLUMNS, _STORED_KEY_COLUMNS)
    )
    suggestion = struct(
        *_STORED_KEY_COLUMNS,
        (first_distance + last_distance).alias("edits"),
        "accounts"
    )
    # Spark estimates both join sides from compressed file sizes and ignores the exploded rows.
    # Without the merge hints it would collect millions of probes on the driver to broadcast them.
    matches = (
        probes.join(
            _with_blocking_keys(name_counts, _STORED_KEY_COLUMNS, (0,)).hint("merge"),
            "probe",
        )
        .where((first_distance >= 0) & (last_distance >= 0))
        .groupBy(*_SEARCH_KEY_COLUMNS)
        .agg(collect_set(suggestion).alias("suggestions"))
    )
    search_results = salted_lookup(
        normalized_searches.hint("merge"),
        matches,
        _SEARCH_KEY_COLUMNS,
        spread_by="search_id",
    )
    return search_results.select("search_id", inline("suggestions"))
