"""The twelve standard reports."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_or,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    posexplode,
    when,
)

from rollcall.functions.accounts import (
    DELETED_NAME,
    LARGE_CITIES,
    PLATFORM_NAMES,
    TYPE_COLUMNS,
    TYPE_NAMES,
    platform_name,
    type_name,
)
from rollcall.functions.bitmaps import bit_mask, word_index
from rollcall.functions.photos import has_photo
from rollcall.functions.times import DAY_S, year_ignoring_leap_days
from rollcall.operators.id_sets import ALL_ROWS, count_ids, set_size

# Default cutoff for recent visits: 45 days before 2021-05-23.
RECENT_CUTOFF = 1621728000 - 45 * DAY_S

TOP_N = 10


def _type_column() -> Column:
    return type_name(col("user_type")).alias("type")


def _filter_live(users: DataFrame) -> DataFrame:
    return users.where(col("deactivated").isNull())


def _filter_visited_since(users: DataFrame, cutoff: int) -> DataFrame:
    return users.where(col("last_seen.time") >= cutoff)


def accounts_by_type(classified: DataFrame) -> DataFrame:
    """Count accounts by type."""
    return count_ids(classified, "user_type", amount=ALL_ROWS).select(
        _type_column(), "amount"
    )


def types_by_city(
    classified: DataFrame, cities: DataFrame, city_codes: Collection[int] = LARGE_CITIES
) -> DataFrame:
    """Count accounts by type in the selected cities, merging cities that share a title."""
    # Safe to broadcast: codes are unique, so there is at most one row per selected code.
    selected_cities = broadcast(
        cities.where(col("code").isin(*city_codes)).select("code", "title")
    )
    city_id = col("city.id")
    city_users = classified.where(city_id.isin(*city_codes)).join(
        selected_cities, city_id == col("code")
    )
    counts = count_ids(city_users, "title", "user_type", amount=ALL_ROWS)
    return counts.select("title", _type_column(), "amount")


def types_by_city_matrix(classified: DataFrame, cities: DataFrame) -> DataFrame:
    """Pivot ``types_by_city`` to one column per type."""
    long_form = types_by_city(classified, cities)
    pivoted = (
        long_form.groupBy("title")
        .pivot("type", list(TYPE_NAMES.values()))
        .sum("amount")
    )
    return pivoted.toDF("title", *TYPE_COLUMNS.values()).fillna(0)


def accounts_by_platform(classified: DataFrame) -> DataFrame:
    """Count accounts by last-visit platform in descending order, excluding unknown codes."""
    with_known_platform = classified.where(col("platform").isin(*PLATFORM_NAMES))
    return (
        count_ids(with_known_platform, "platform", amount=ALL_ROWS)
        .select(platform_name(col("platform")).alias("platform_name"), "amount")
        .orderBy(desc("amount"))
    )


def top_cities(
    users: DataFrame, cities: DataFrame, top_n: int = TOP_N, rank_unnamed: bool = True
) -> DataFrame:
    """Return the top cities by account count, keeping only those in the ``cities`` lookup table.

    With ``rank_unnamed``, null and unmatched city codes are ranked before being dropped,
    so the result may have fewer than ``top_n`` rows.
    """
    user_cities = users.select("id", col("city.id").alias("code"))
    counts = count_ids(user_cities, "code", number_of_users=ALL_ROWS)
    if not rank_unnamed:
        counts = counts.join(cities, "code", "left_semi")
    top_counts = counts.orderBy(desc("number_of_users"), asc_nulls_last("code")).limit(
        top_n
    )
    with_titles = top_counts.join(cities, "code").orderBy(
        desc("number_of_users"), "code"
    )
    return with_titles.select("title", "number_of_users")


def open_and_closed(users: DataFrame) -> DataFrame:
    """Count live public and private profiles. Here an empty ``deactivated`` also counts as live."""
    deactivated = col("deactivated")
    live_users = users.where(deactivated.isNull() | (deactivated == ""))
    return count_ids(live_users, "is_closed", amount=ALL_ROWS)


def count_accounts_by_name(
    users: DataFrame, first_name: str, last_name: str
) -> DataFrame:
    """Count accounts with exactly this name. Names are compared as literals, never parsed as SQL."""
    matches = users.where(
        (col("first_name") == first_name) & (col("last_name") == last_name)
    )
    return count_ids(matches, amount=ALL_ROWS)


def _top_names(users: DataFrame, column: str, top_n: int) -> DataFrame:
    named_users = _filter_live(users).where(col(column).isNotNull())
    return (
        count_ids(named_users, column, amount=ALL_ROWS)
        .orderBy(desc("amount"), column)
        .limit(top_n)
    )


def top_last_names(users: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the most common last names of live accounts, breaking ties in code point order."""
    return _top_names(users, "last_name", top_n)


def top_first_names(users: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the most common first names of live accounts, excluding the service's placeholder."""
    return _top_names(
        users.where(col("first_name") != DELETED_NAME), "first_name", top_n
    )


def photos_by_year(users: DataFrame) -> DataFrame:
    """Count photo entries per 365-day year, without deduplicating across rows."""
    return (
        users.select(explode("photos").alias("time"))
        .where(col("time").isNotNull())
        .groupBy(year_ignoring_leap_days(col("time")).alias("year"))
        .agg(count(lit(1)).alias("photos_amount"))
        .orderBy("year")
    )


def count_accounts_without_photos(users: DataFrame) -> DataFrame:
    """Count live accounts with no profile photo."""
    return count_ids(
        _filter_live(users).where(~has_photo(col("photos"))), amount=ALL_ROWS
    )


def recent_visitors(users: DataFrame, cutoff: int = RECENT_CUTOFF) -> DataFrame:
    """Count accounts last seen at or after the cutoff."""
    return count_ids(_filter_visited_since(users, cutoff), amount=ALL_ROWS)


def recent_visitors_by_type(
    users: DataFrame, classified: DataFrame, cutoff: int = RECENT_CUTOFF
) -> DataFrame:
    """Count recent visitors by type; an account counts under every type in its classified rows.

    Both tables contain duplicate ids, so a join on id would fan out. Instead, the ids of each
    table are packed into bitmaps, which are intersected word by word.
    """
    word = word_index(col("id")).alias("word")
    mask = bit_mask(col("id"))
    recent_bits = _filter_visited_since(users, cutoff).select(
        word, mask.alias("recent")
    )
    classified_bits = classified.select(word, "user_type", mask.alias("typed"))
    type_bitmaps = (
        bit_or(when(col("user_type") == code, col("typed"))) for code in TYPE_NAMES
    )
    intersections = array(*(bits.bitwiseAND(bit_or("recent")) for bits in type_bitmaps))
    return (
        recent_bits.unionByName(classified_bits, allowMissingColumns=True)
        .groupBy("word")
        .agg(intersections.alias("shared"))
        .select(posexplode("shared").alias("user_type", "bits"))
        .where(col("bits") != 0)
        .groupBy(_type_column())
        .agg(set_size().alias("amount"))
    )


def _to_long_format(name: str, report: DataFrame) -> DataFrame:
    *keys, amount = map(col, report.columns)
    label, detail = (key.cast("string") for key in [*keys, lit(None), lit(None)][:2])
    long_form = report.select(lit(name), label, detail, amount)
    return long_form.toDF("report", "label", "detail", "amount")


def all_reports(
    users: DataFrame,
    classified: DataFrame,
    cities: DataFrame,
    first_name: str,
    last_name: str,
    cutoff: int = RECENT_CUTOFF,
) -> DataFrame:
    """Union all twelve reports into rows of ``report``, ``label``, ``detail`` and ``amount``.

    The reports run concurrently in a single query, and each reads only the columns it needs.
    """
    reports = {
        "report_types": accounts_by_type(classified),
        "report_types_by_city": types_by_city(classified, cities),
        "report_platforms": accounts_by_platform(classified),
        "report_top_cities": top_cities(users, cities),
        "report_open_closed": open_and_closed(users),
        "report_namesakes": count_accounts_by_name(users, first_name, last_name),
        "report_top_last_names": top_last_names(users),
        "report_top_first_names": top_first_names(users),
        "report_photos_by_year": photos_by_year(users),
        "report_no_photos": count_accounts_without_photos(users),
        "report_recent_visits": recent_visitors(users, cutoff),
        "report_recent_by_type": recent_visitors_by_type(users, classified, cutoff),
    }
    return reduce(
        DataFrame.unionByName, (_to_long_format(*entry) for entry in reports.items())
    )
