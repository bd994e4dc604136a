"""Integrity checks for the silver tables. Each returns `check`, `table_name` and a `violations` count."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from wardlake.operators.summaries import (
    union_with_label,
    placeholder_rows,
    row_counts,
    union_all,
)
from wardlake.plans.cleansing import CLEANSING_RULES, VERSIONED_FEEDS
from wardlake.plans.records import Records
from wardlake.sources.feeds import CHILD_FEEDS, Feed


class IntegrityError(RuntimeError):
    """Raised when stored tables violate a constraint that downstream layers rely on."""


def integrity_checks(silver: Records) -> DataFrame:
    return repeated_id_check(silver).unionByName(orphan_check(silver))


def repeated_id_check(silver: Records) -> DataFrame:
    """Count duplicate ids per table. A duplicate patient would fan out that patient's fact rows in joins."""

    def find_duplicate_ids(feed: Feed) -> DataFrame:
        key = CLEANSING_RULES[feed].identifier
        return silver.clean(feed, key).groupBy(key).count().filter(col("count") > 1)

    counts = row_counts(
        {feed.name: find_duplicate_ids(feed) for feed in VERSIONED_FEEDS}, "violations"
    )
    return union_with_label({"repeated_ids": counts}, "check")


def orphan_check(silver: Records) -> DataFrame:
    """Count child rows with no matching silver patient."""
    patient_row_counts = count_per_patient(
        lambda feed: silver.clean(feed, "patient_id")
    )
    counts = count_orphans(patient_row_counts, silver.patient_ids)
    return union_with_label(
        {"orphans": counts.select("table_name", col("orphans").alias("violations"))},
        "check",
    )


def collect_violations(checks: DataFrame) -> list[str]:
    """Run the checks and return a message for each failure."""
    failures = checks.filter(col("violations") > 0).collect()
    return sorted(
        f"{row.violations} {row.check} in {row.table_name}" for row in failures
    )


def enforce_checks(checks: DataFrame) -> None:
    if violations := collect_violations(checks):
        raise IntegrityError("; ".join(violations))


def count_per_patient(read_patient_ids: Callable[[Feed], DataFrame]) -> DataFrame:
    """Count `rows` by child feed and `patient_id`.

    Pre-aggregating reduces a hot patient key to one row per feed and lets all feeds share a single join.
    """
    child_rows = union_with_label(
        {feed.name: read_patient_ids(feed) for feed in CHILD_FEEDS}
    )
    return child_rows.groupBy("table_name", "patient_id").agg(count("*").alias("rows"))


def count_orphans(patient_row_counts: DataFrame, patient_ids: DataFrame) -> DataFrame:
    """Count total `records`, `orphans` and `null_patients` (a subset of the orphans) per child feed."""
    joined_df = patient_row_counts.join(
        patient_ids.withColumn("known", lit(True)), "patient_id", "left"
    )
    placeholders = placeholder_rows(
        joined_df.sparkSession, [feed.name for feed in CHILD_FEEDS]
    )
    with_empty_tables = union_all([joined_df, placeholders.withColumn("rows", lit(0))])
    return with_empty_tables.groupBy("table_name").agg(
        F.sum("rows").alias("records"),
        F.sum(when(isnull("known"), col("rows")).otherwise(0)).alias("orphans"),
        F.sum(when(isnull("patient_id"), col("rows")).otherwise(0)).alias(
            "null_patients"
        ),
    )
