"""Metrics for an account's profile photo uploads.

Photo arrays may be unsorted and contain nulls. ``sorted_times`` normalizes an array once.
Functions that take ``timestamps`` expect its result, which should be computed in an earlier
projection so that Spark does not repeat the sort for every use.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    get,
    lit,
    size,
    sort_array,
)

from rollcall.functions.integers import div
from rollcall.functions.times import HOUR_S


@dataclass(frozen=True)
class BurstRule:
    """Upload burst thresholds: more than ``photos_over`` photos, with more than
    ``percent_over`` percent of them uploaded within ``window_s`` seconds of the first.
    """

    photos_over: int = 3
    window_s: int = HOUR_S
    percent_over: int = 70


BOT_RULE = BurstRule()


def has_photo(photos: Column) -> Column:
    """Check whether a raw photo array contains at least one non-null upload timestamp."""
    return array_min(photos).isNotNull()


def sorted_times(photos: Column) -> Column:
    """Return the non-null upload timestamps in ascending order, or null if there are none."""
    sorted_photos = sort_array(photos)
    start_position = array_position(sorted_photos, array_min(photos)).cast("int")
    return F.slice(sorted_photos, start_position, size(photos))


def first_time(timestamps: Column) -> Column:
    """Return the earliest upload timestamp."""
    return get(timestamps, 0).cast("long")


def time_span(timestamps: Column) -> Column:
    """Return the number of seconds between the earliest and latest uploads."""
    return get(timestamps, size(timestamps) - 1) - first_time(timestamps)


def burst_count(timestamps: Column, window_s: int = BOT_RULE.window_s) -> Column:
    """Count the uploads within ``window_s`` seconds of the first, including the first."""
    return size(
        F.filter(timestamps, lambda ts: ts <= first_time(timestamps) + window_s)
    )


def is_burst(timestamps: Column, rule: BurstRule = BOT_RULE) -> Column:
    """Check whether the uploads match the burst rule. Never returns null.

    More than p percent of n sorted timestamps fall in the window if and only if the one at
    index ``n * p div 100`` does. This takes a single lookup in generated code and avoids
    floating-point error.
    """
    count = size(timestamps)
    percentile_ts = get(
        timestamps, div(count.cast("long") * rule.percent_over, 100).cast("int")
    )
    has_burst = (count > rule.photos_over) & (
        percentile_ts <= first_time(timestamps) + rule.window_s
    )
    return coalesce(has_burst, lit(False))
