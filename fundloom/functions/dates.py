"""Calendar arithmetic on timezone-naive timestamps."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    explode,
    lit,
    make_dt_interval,
    make_ym_interval,
    month,
    sequence,
    to_date,
    trunc,
    when,
    year,
)

from fundloom.schemas import TIMESTAMP_TYPE

TimestampLike = datetime | date | str

DAYS_PER_YEAR = 365.25


def timestamp_literal(value: TimestampLike) -> Column:
    """Build a timezone-naive timestamp literal. Dates become midnight; values with an offset are converted to UTC."""
    parsed = datetime.fromisoformat(str(value))
    if parsed.tzinfo:
        parsed = parsed.astimezone(UTC).replace(tzinfo=None)
    return lit(parsed.isoformat()).cast(TIMESTAMP_TYPE)


def day_of(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return to_date(timestamp)


def week_start(timestamp: Column | str) -> Column:
    """Return the first day of the week (Monday)."""
    return trunc(day_of(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day_of(timestamp), "month")


def month_index(timestamp: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return year(timestamp) * 12 + month(timestamp)


def plus_months(timestamp: Column, months: Column | int) -> Column:
    """Add calendar months, preserving the time of day and clamping to the end of shorter months."""
    return timestamp + make_ym_interval(lit(0), lit(months))


def plus_days(timestamp: Column, days: Column | int) -> Column:
    """Add whole days, preserving the time of day."""
    return timestamp + make_dt_interval(lit(days))


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per day from `start_date` to `end_date` inclusive, or no rows if either is null."""
    return explode(sequence(start_date, end_date))


def utc_to_local_time(utc_time: Column, zone: str) -> Column:
    """Convert a UTC timestamp to local time in `zone`. Results outside years 1 to 9999 become null."""
    local_time = (
        utc_time if zone == "UTC" else convert_timezone(lit("UTC"), lit(zone), utc_time)
    )
    return when(
        local_time.between(
            timestamp_literal(datetime.min), timestamp_literal(datetime.max)
        ),
        local_time,
    )
