"""UTC date and timestamp helpers, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    floor,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400
MICROSECONDS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_year(timestamp: Column | str) -> Column:
    return year(utc_date(timestamp))


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp for 00:00 UTC on the given date."""
    return timestamp_seconds(unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def hours_between(start: Column | str, end: Column | str) -> Column:
    return (unix_seconds(end) - unix_seconds(start)) / 3600


def age_in_years(birth_date: Column | str, as_of_ts: Column | str) -> Column:
    return datediff(utc_date(as_of_ts), birth_date) / 365.25
