"""Account types, platform and city codes, and the service's profile placeholder values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at, when

from rollcall.functions.times import DAY_S

# Account type codes as stored in the classified table, and their names in reports.
ACTIVE, NON_ACTIVE, BOT, DELETED, BANNED = range(5)
TYPE_NAMES = {
    ACTIVE: "active",
    NON_ACTIVE: "non-active",
    BOT: "bot",
    DELETED: "deleted",
    BANNED: "banned",
}
TYPE_COLUMNS = {code: name.replace("-", "_") for code, name in TYPE_NAMES.items()}

# The service's platform codes for the last visit; 1 is the mobile site, 7 is the full site.
PLATFORM_NAMES = {
    1: "мобильная версия",
    2: "iPhone",
    3: "iPad",
    4: "Android",
    5: "Windows Phone",
    6: "Windows 10",
    7: "полная версия сайта",
}

# The service's codes for ten large cities.
LARGE_CITIES = {
    1: "Moscow",
    2: "Saint Petersburg",
    49: "Ekaterinburg",
    60: "Kazan",
    72: "Krasnodar",
    99: "Novosibirsk",
    123: "Samara",
    183: "Almaty",
    282: "Minsk",
    314: "Kyiv",
}

# Placeholder values the service returns instead of a name.
DELETED_NAME = "DELETED"
NAME_PLACEHOLDERS = ("", DELETED_NAME)

IDLE_DAYS = 180


def name_map(names: Mapping[int, str]) -> Column:
    """Build a literal map column from codes to names."""
    return create_map(*(lit(item) for entry in names.items() for item in entry))


def type_name(user_type: Column) -> Column:
    """Look up the name of an account type code."""
    return try_element_at(name_map(TYPE_NAMES), user_type)


def platform_name(platform: Column) -> Column:
    """Look up the name of a platform code, returning null for unknown codes."""
    return try_element_at(name_map(PLATFORM_NAMES), platform)


def null_if_placeholder(name: Column) -> Column:
    """Replace placeholder names with null."""
    return when(~name.isin(*NAME_PLACEHOLDERS), name)


def is_banned(deactivated: Column) -> Column:
    """Check for any deactivation status other than exactly 'deleted'; null if not deactivated."""
    return deactivated != "deleted"


def is_idle(last_seen_time: Column, now: int, idle_days: int = IDLE_DAYS) -> Column:
    """Check whether the last visit was more than ``idle_days`` ago; null if it is unknown."""
    return last_seen_time < now - idle_days * DAY_S


def account_type(deactivated: Column, has_burst: Column, idle: Column) -> Column:
    """Return the account type code. Precedence is deactivation, photo burst, then inactivity."""
    return (
        when(is_banned(deactivated), BANNED)
        .when(deactivated.isNotNull(), DELETED)
        .when(has_burst, BOT)
        .when(idle, NON_ACTIVE)
        .otherwise(ACTIVE)
    )
