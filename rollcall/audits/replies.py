"""Audits of the data in valid responses that ingestion does not store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count_distinct,
    create_map,
    explode,
    flatten,
    from_json,
    inline,
    json_object_keys,
    lit,
    map_keys,
    struct,
    transform,
    when,
)

from rollcall.functions.bodies import RESPONSE_BODY_SCHEMA, USER_SCHEMA
from rollcall.ingest.replies import get_valid_responses
from rollcall.schemas import TEXT

_USER_OBJECTS_SCHEMA = "response struct<users: array<map<string, string>>>"


def _most_frequent(col_name: str, count: Column) -> Column:
    """Aggregate to the non-null string with the highest count, breaking ties in code point order."""
    return F.min(when(col(col_name).isNotNull(), struct(-count, col_name)))[col_name]


def summarize_errors(responses: DataFrame) -> DataFrame:
    """Summarize the partial failures reported in valid responses by method and error code."""
    errors = (
        get_valid_responses(responses)
        .select("response_id", "run_id", inline("reply.execute_errors"))
        .withColumns({name: col(name).cast(TEXT) for name in ("method", "error_msg")})
    )
    group_keys = ["method", "error_code"]
    dimensions = ["error_msg", "response_id", "run_id"]
    entry_count = col("entries")
    # Grouping sets compute all three breakdowns while parsing the response bodies only once.
    return (
        errors.groupingSets(
            [[*group_keys, dim] for dim in dimensions], *group_keys, *dimensions
        )
        .agg(F.count(lit(1)).alias("entries"))
        .groupBy(*group_keys)
        .agg(
            F.sum(when(col("error_msg").isNotNull(), entry_count)).alias("error_count"),
            F.count("response_id").alias("response_count"),
            F.count("run_id").alias("run_count"),
            _most_frequent("error_msg", entry_count).alias("top_message"),
        )
    )


def summarize_city_titles(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each city's most frequent title in responses and whether its code is in ``cities``."""
    mentions = (
        get_valid_responses(responses)
        .select(inline("reply.response.users.city"))
        .select(col("id").alias("city_id"), col("title").cast(TEXT).alias("title"))
        .where(col("city_id").isNotNull() & (col("title") != ""))
    )
    return (
        mentions.groupBy("city_id", "title")
        .count()
        .groupBy("city_id")
        .agg(
            _most_frequent("title", col("count")).alias("title"),
            F.count(lit(1)).alias("spellings"),
            F.sum("count").alias("mentions"),
        )
        .join(cities.select("code"), col("city_id") == col("code"), "left")
        .withColumn("known", col("code").isNotNull())
        .drop("code")
    )


def find_unknown_fields(responses: DataFrame) -> DataFrame:
    """Detect schema drift by counting the body and user fields that the decoder ignores."""
    unknown_body_keys = array_except(
        json_object_keys("body"), lit(RESPONSE_BODY_SCHEMA.names)
    )
    users = from_json("body", _USER_OBJECTS_SCHEMA)["response"]["users"]
    unknown_user_keys = transform(
        users, lambda user: array_except(map_keys(user), lit(USER_SCHEMA.names))
    )
    keys_by_level = create_map(
        lit("body"), unknown_body_keys, lit("user"), flatten(unknown_user_keys)
    )
    return (
        get_valid_responses(responses)
        .select("response_id", explode(keys_by_level).alias("level", "fields"))
        .select("response_id", "level", explode("fields").alias("field"))
        .groupBy("level", "field")
        .agg(
            F.count(lit(1)).alias("occurrences"),
            count_distinct("response_id").alias("response_count"),
        )
    )
