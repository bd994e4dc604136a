"""Monetary aggregates, rounded to cents. Null amounts are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit


def round_to_cents(amount: Column | str) -> Column:
    return F.round(amount, 2)


def total(amount: Column | str) -> Column:
    """Return the sum rounded to cents, or null if there are no non-null amounts."""
    return round_to_cents(F.sum(amount))


def sum_or_zero(amount: Column | str) -> Column:
    return coalesce(total(amount), lit(0.0))


def average(amount: Column | str) -> Column:
    return round_to_cents(avg(amount))
