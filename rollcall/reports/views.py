"""Temporary views for ad hoc SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.functions.accounts import (
    LARGE_CITIES,
    PLATFORM_NAMES,
    TYPE_NAMES,
    name_map,
)


def register_views(users: DataFrame, classified: DataFrame) -> None:
    """Register the stored table as ``users`` and the classified table as ``users_extended``."""
    users.createOrReplaceTempView("users")
    classified.createOrReplaceTempView("users_extended")


def large_cities(spark: SparkSession) -> DataFrame:
    """Return ``code`` and ``title`` for ten large cities, as a fallback for the full city table."""
    return spark.tvf.explode(name_map(LARGE_CITIES)).toDF("code", "title")


def register_name_views(cities: DataFrame) -> None:
    """Register ``types(user_type, type)``, ``platforms(platform, platform_name)`` and ``cities``."""
    spark = cities.sparkSession
    types = spark.tvf.explode(name_map(TYPE_NAMES)).toDF("user_type", "type")
    types.createOrReplaceTempView("types")
    platforms = spark.tvf.explode(name_map(PLATFORM_NAMES)).toDF(
        "platform", "platform_name"
    )
    platforms.createOrReplaceTempView("platforms")
    cities.createOrReplaceTempView("cities")
