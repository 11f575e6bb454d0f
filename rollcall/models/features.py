"""Categorical features derived from profile fields, and the train/holdout split."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    coalesce,
    col,
    concat_ws,
    floor,
    lit,
    log2,
    lower,
    right,
    trim,
    when,
)

from rollcall.functions.accounts import null_if_placeholder
from rollcall.functions.integers import floor_div
from rollcall.functions.photos import burst_count, first_time
from rollcall.functions.times import YEAR_S

Features = Mapping[str, Column]


def is_held_out() -> Column:
    """Flag every fifth id as part of the holdout set used for model evaluation."""
    return (col("id") % 5 == 0).alias("held_out")


def name_features() -> Features:
    """Return the lowercased names and their suffixes, which generalize to unseen names."""
    features = {}
    for column in ("first_name", "last_name"):
        name = lower(trim(null_if_placeholder(col(column))))
        features[column] = name
        features[f"{column}_end"] = right(name, lit(2))
    return features


def location_features() -> Features:
    return {"city": col("city.id"), "country": col("country.id")}


def privacy_features() -> Features:
    return {"closed": col("is_closed"), "readable": col("can_access_closed")}


def photo_features(timestamps: Column) -> Features:
    """Bucket the photo count, burst ratio and first and last upload from sorted timestamps."""
    count = array_size(timestamps)
    count_bucket = floor(log2(count))
    return {
        "photos": coalesce(count_bucket, when(col("photos").isNotNull(), -1)),
        "burst": concat_ws(
            "/", count_bucket, floor(5 * burst_count(timestamps) / count)
        ),
        "first_photo": floor_div(first_time(timestamps), YEAR_S),
        "last_photo": floor_div(array_max(timestamps).cast("long"), YEAR_S // 2),
    }


def as_values(features: Features) -> Column:
    """Build the ``values`` column: feature values as strings, with names omitted to save space."""
    return array(*(value.cast("string") for value in features.values())).alias("values")


def as_tokens(features: Features) -> Column:
    """Build the ``tokens`` column from ``values``: ``name=value``, or just the name if null."""
    values = col("values")
    tokens = (
        concat_ws("=", lit(name), values[index]) for index, name in enumerate(features)
    )
    return array(*tokens).alias("tokens")
