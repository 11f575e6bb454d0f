"""Reports on account names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    desc,
    grouping,
    row_number,
    when,
    xxhash64,
)

from rollcall.functions.accounts import DELETED_NAME, null_if_placeholder
from rollcall.functions.bitmaps import bit_mask, word_index
from rollcall.functions.names import normalize_name
from rollcall.operators.id_sets import ALL_ROWS, count_ids, set_size
from rollcall.operators.joins import fits_broadcast, salted_lookup

FULL_NAME = ["first_name", "last_name"]


def top_first_names_per_city(users: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the most common first names of live accounts in each city.

    The rank filter uses a constant limit, so each task emits only its local top N per city.
    """
    first_name = null_if_placeholder(col("first_name")).alias("first_name")
    named_users = (
        users.where(col("deactivated").isNull())
        .select("id", col("city.id").alias("city_id"), first_name)
        .dropna()
    )
    city_window = Window.partitionBy("city_id").orderBy(desc("amount"), "first_name")
    return (
        count_ids(named_users, "city_id", "first_name", amount=ALL_ROWS)
        .select(
            "city_id",
            row_number().over(city_window).alias("place"),
            "first_name",
            "amount",
        )
        .where(col("place") <= top_n)
    )


def count_search_matches(searches: DataFrame, users: DataFrame) -> DataFrame:
    """Count the total and live accounts that exactly match each search's first and last name."""
    is_live = col("deactivated").isNull()
    named_users = users.dropna(subset=FULL_NAME)
    # Most names are never searched for, so pre-filter by name hash to reduce the shuffle.
    name_hash = xxhash64(*FULL_NAME).alias("name_hash")
    search_hashes = searches.select(name_hash).distinct()
    if fits_broadcast(search_hashes):
        named_users = named_users.select("*", name_hash).join(
            broadcast(search_hashes), "name_hash", "left_semi"
        )
    counts = count_ids(named_users, *FULL_NAME, amount=ALL_ROWS, live_amount=is_live)
    search_results = salted_lookup(searches, counts, FULL_NAME, spread_by="search_id")
    return search_results.select("search_id", "amount", "live_amount").fillna(0)


def namesakes_by_key(users: DataFrame) -> DataFrame:
    """Find full names shared by two or more accounts, ignoring case, padding and Unicode form."""
    first_name, last_name = map(col, FULL_NAME)
    named_users = users.where(
        (first_name != DELETED_NAME) & (last_name != DELETED_NAME)
    )
    keys = ["first_key", "last_key"]
    normalized = named_users.select(
        *FULL_NAME,
        normalize_name(first_name).alias("first_key"),
        normalize_name(last_name).alias("last_key"),
        word_index(col("id")).alias("word"),
        bit_mask(col("id")).alias("bits"),
    )
    # Compute both counts per key in one pass: ids by bitmap word, and spellings by raw name.
    is_word_group = grouping("word") == 0
    return (
        normalized.groupingSets(
            [[*keys, "word"], [*keys, *FULL_NAME]], *keys, "word", *FULL_NAME
        )
        .agg(when(is_word_group, bit_or("bits")).alias("ids"))
        .groupBy(*keys)
        .agg(set_size("ids").alias("accounts"), count("first_name").alias("spellings"))
        .where(
            (col("accounts") > 1) & (col("first_key") != "") & (col("last_key") != "")
        )
    )
