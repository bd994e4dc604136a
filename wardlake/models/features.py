"""Features shared across models. Features are never null, and out-of-range values are treated as missing."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, log1p, when

from wardlake.functions.dates import age_in_years, hours_between

MAX_AGE = 115
DEFAULT_AGE = 50
MAX_DURATION_HOURS = 366 * 24


def age_in_decades() -> Column:
    """Return the patient's age in decades at encounter start, imputing `DEFAULT_AGE` if missing or out of range."""
    age = age_in_years("birth_date", "start_datetime")
    return when(age.between(0, MAX_AGE), age).otherwise(DEFAULT_AGE) / 10


def has_valid_duration() -> Column:
    """Return false if the encounter is still open, ends before it starts, or has a placeholder end date."""
    return coalesce(_duration_hours().between(0, MAX_DURATION_HOURS), lit(False))


def log_duration_hours() -> Column:
    """Return ln(1 + encounter duration in hours), or 0 if `has_valid_duration` is false."""
    return when(has_valid_duration(), log1p(_duration_hours())).otherwise(0.0)


def _duration_hours() -> Column:
    return hours_between("start_datetime", "end_datetime")
