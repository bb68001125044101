"""Calendar periods and timestamp arithmetic that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    date_add,
    date_format,
    datediff,
    expr,
    floor,
    get,
    hour,
    lit,
    make_date,
    make_timestamp_ntz,
    month,
    quarter,
    transform,
    trunc,
    year,
)

# A 52-week offset preserves the weekday and falls within two days of the same calendar date.
WEEKS_PER_YEAR = 52


def quarter_label(date_col: Column | str) -> Column:
    """Return the date's quarter as a label from Q1 to Q4."""
    return concat(lit("Q"), quarter(date_col).cast("string"))


def month_name(month_of_year: Column | str) -> Column:
    """Return the full English name for a month number from 1 to 12."""
    return date_format(make_date(lit(2000), month_of_year, lit(15)), "MMMM")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col) - 1


def month_from_index(index: Column | str) -> Column:
    """Convert a `month_index` to the first day of that month."""
    return add_months(expr("DATE '0000-01-01'"), index)


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def week_year(monday: Column | str) -> Column:
    """Return the ISO week-numbering year, which is the year of the week's Thursday."""
    return year(date_add(monday, 3))


def days_since_previous(dates: Column | str) -> Column:
    """Return the days since the previous date for each element of a sorted array, or null for the first."""
    return transform(dates, lambda day, index: datediff(day, get(dates, index - 1)))


def wall_clock_seconds(timestamp: str) -> Column:
    """Return the exact seconds from 1970-01-01 to a wall-clock timestamp, ignoring clock changes such as DST."""
    return (col(timestamp) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(20,6)"
    )


def wall_clock_bucket(timestamp: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a wall-clock timestamp."""
    return floor(wall_clock_seconds(timestamp) / bucket_seconds).cast("long")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a wall-clock timestamp to the hour. `date_trunc` would shift timestamps that fall in a DST gap."""
    return make_timestamp_ntz(
        year(timestamp),
        month(timestamp),
        F.day(timestamp),
        hour(timestamp),
        lit(0),
        lit(0),
    )
