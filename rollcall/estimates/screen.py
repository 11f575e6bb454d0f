"""Bloom filter checks for listed ids that were never fetched, without scanning the profiles."""

from pyspark.sql import DataFrame

from rollcall.operators.bloom import build_filter, probe_filter
from rollcall.plans.lists import with_ids
from rollcall.sources.storage import write_new


def write_id_bloom_filter(users: DataFrame, path: str) -> DataFrame:
    """Write and return a Bloom filter of the stored ids, using under three bytes per id."""
    return write_new(build_filter(users), path)


def probe_id_bloom_filter(bloom_filter: DataFrame, id_lines: DataFrame) -> DataFrame:
    """Return the distinct listed ids with a ``maybe_stored`` flag that has no false negatives."""
    listed_ids = with_ids(id_lines).select("id").dropna().distinct()
    return probe_filter(bloom_filter, listed_ids, "maybe_stored")
