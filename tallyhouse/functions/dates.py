"""Date expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    get,
    greatest,
    last_day,
    least,
    lit,
    month,
    substring_index,
    trunc,
    unix_seconds,
    weekday,
    when,
    year,
)

SECONDS_PER_DAY = 86_400
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_key(day: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return substring_index(month_start(day).cast("string"), "-", 2)


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def weekday_name(day: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return get(lit(list(WEEKDAY_NAMES)), weekday(day))


def age(day: Column, today: date) -> tuple[Column, Column, Column]:
    """Return the years, months and days from ``day`` to ``today``, all negated for a future date.

    A negative day-of-month difference borrows the length of the earlier date's month.
    """
    earlier = least(day, lit(today))
    later = greatest(day, lit(today))
    day_diff = dayofmonth(later) - dayofmonth(earlier)
    borrow = (day_diff < 0).cast("int")
    days = day_diff + borrow * dayofmonth(last_day(earlier))
    months = (year(later) - year(earlier)) * 12 + month(later) - month(earlier) - borrow
    sign = when(day > lit(today), -1).otherwise(1)
    return sign * floor(months / 12).cast("int"), sign * (months % 12), sign * days
