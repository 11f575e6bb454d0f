"""Account counts by city and country. Titles are joined after aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, grouping, when

from rollcall.functions.accounts import type_name
from rollcall.functions.bitmaps import bit_mask, word_index
from rollcall.operators.id_sets import ALL_ROWS, count_ids, set_size


def city_shares(users: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute each city's account count and share of all accounts; a null city is its own group."""
    total_accounts = count_ids(users, accounts=ALL_ROWS).scalar()
    user_cities = users.select("id", col("city.id").alias("city_id"))
    return (
        count_ids(user_cities, "city_id", accounts=ALL_ROWS)
        .join(cities, col("city_id") == col("code"), "left")
        .select(
            "city_id",
            "title",
            "accounts",
            (col("accounts") / total_accounts).alias("share"),
        )
    )


def types_by_location(classified: DataFrame, countries: DataFrame) -> DataFrame:
    """Count accounts by type per city, per country and overall; ``level`` is the rollup level.

    An account that moved appears in several cities but must count once in a total, so totals
    are computed from unions of id sets rather than by summing counts.
    """
    user_locations = classified.select(
        col("country.id").alias("country_id"),
        col("city.id").alias("city_id"),
        "user_type",
        word_index(col("id")).alias("word"),
        bit_mask(col("id")).alias("bits"),
    )
    base_keys = ["user_type", "word"]
    city_keys = ["country_id", "city_id", *base_keys]
    level = (
        when(grouping("country_id") == 1, "all")
        .when(grouping("city_id") == 1, "country")
        .otherwise("city")
    )
    return (
        user_locations.groupingSets(
            [city_keys, ["country_id", *base_keys], base_keys], *city_keys
        )
        .agg(level.alias("level"), bit_or("bits").alias("bits"))
        .groupBy("level", "country_id", "city_id", "user_type")
        .agg(set_size().alias("accounts"))
        .join(countries, col("country_id") == col("code"), "left")
        .select(
            "level",
            "country_id",
            "city_id",
            type_name(col("user_type")).alias("type"),
            col("title").alias("country_title"),
            "accounts",
        )
    )
