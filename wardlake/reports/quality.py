"""Data quality reports on the source data, with checks that cleansing resolved the issues."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    when,
)

from wardlake.functions import money
from wardlake.functions.dates import utc_date
from wardlake.functions.hashing import FINGERPRINT_COLUMNS, fingerprint
from wardlake.operators.joins import lookup
from wardlake.operators.summaries import union_with_label
from wardlake.plans.checks import (
    count_orphans,
    count_per_patient,
    collect_violations,
    orphan_check,
    repeated_id_check,
)
from wardlake.plans.cleansing import VERSIONED_FEEDS, filter_complete_rows
from wardlake.plans.records import RecordsLike, open_records, open_silver
from wardlake.plans.silver import get_or_build_silver
from wardlake.plans.star import FACTS
from wardlake.sources.feeds import CHILD_FEEDS, ENCOUNTERS, FEEDS, PATIENTS, Feed

logger = logging.getLogger(__name__)


def duplicate_ids(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Return duplicate patient, encounter and care plan ids in bronze, with row and distinct version counts.

    A single version means the rows are exact duplicates. Null ids are grouped as one id. Persisted
    silver tables are also checked, and any duplicate id there is logged as a warning.
    """
    records = open_silver(spark, source)
    _log_violations(
        repeated_id_check(
            get_or_build_silver(
                records, [feed for feed in VERSIONED_FEEDS if feed != PATIENTS]
            )
        )
    )

    def fingerprint_rows(feed: Feed) -> DataFrame:
        return (
            records.raw(feed)
            .withColumns(fingerprint(feed.columns))
            .selectExpr("id AS record_id", *FINGERPRINT_COLUMNS)
        )

    fingerprints = union_with_label(
        {feed.name: fingerprint_rows(feed) for feed in VERSIONED_FEEDS}
    )
    return (
        fingerprints.groupBy("table_name", "record_id", *FINGERPRINT_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy("table_name", "record_id")
        .agg(F.sum("copies").alias("record_count"), count("*").alias("versions"))
        .filter(col("record_count") > 1)
    )


def orphan_counts(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Count bronze rows per child feed: in total, without a valid patient, and without any patient.

    Persisted silver tables are also checked, and any orphan there is logged as a warning.
    """
    records = open_silver(spark, source)
    _log_violations(orphan_check(get_or_build_silver(records, CHILD_FEEDS)))
    counts = count_per_patient(
        lambda feed: records.raw(feed).selectExpr("patient AS patient_id")
    )
    return count_orphans(counts, records.patient_ids)


def early_rows(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Count total, early-arriving and orphaned bronze rows per child feed and batch.

    `before_patient` and `without_patient` rows both look like orphans at load time. The former resolve
    once the patient arrives, which indicates out-of-sync upstream feeds; the latter are still unresolved.
    """
    records = open_silver(spark, source)
    columns = ("patient", "_batch_id AS batch_id")
    child_rows = union_with_label(
        {feed.name: records.raw(feed).selectExpr(*columns) for feed in CHILD_FEEDS}
    )
    patients = filter_complete_rows(PATIENTS, records.raw(PATIENTS))
    first_batches = patients.groupBy(col("id").alias("patient")).agg(
        F.min("_batch_id").alias("arrival")
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        child_rows.groupBy(*child_rows.columns)
        .count()
        .join(first_batches, "patient", "left")
        .groupBy("table_name", "batch_id")
        .agg(
            F.sum("count").alias("records"),
            count_where(col("batch_id") < col("arrival")).alias("before_patient"),
            count_where(isnull("arrival")).alias("without_patient"),
        )
    )


def column_completeness(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Count total, non-null, null and blank values for every column, in one pass per feed.

    A blank string is empty or contains only spaces, and also counts as non-null.
    """
    records = open_silver(spark, source)

    def build_counts_expr(name: str, data_type: str) -> str:
        blank_count = f"count_if(trim({name}) = '')" if data_type == "string" else "0L"
        return f"struct('{name}' AS column_name, count({name}) AS valid_records, {blank_count} AS blank_records)"

    def profile_feed(feed: Feed) -> DataFrame:
        column_exprs = ", ".join(
            build_counts_expr(name, data_type)
            for name, data_type in feed.columns.items()
        )
        return records.raw(feed).selectExpr(
            "count(*) AS total_records", f"array({column_exprs}) AS columns"
        )

    stats = union_with_label({feed.name: profile_feed(feed) for feed in FEEDS}).select(
        "*", inline("columns")
    )
    null_records = (col("total_records") - col("valid_records")).alias("null_records")
    return stats.select(
        "table_name",
        "column_name",
        "total_records",
        "valid_records",
        null_records,
        "blank_records",
    )


def encounter_links(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Count the rows of each child fact table by the status of their encounter foreign key.

    The status is 'no_encounter' if the id is null, 'unknown_encounter' if it matches no encounter,
    'other_patient' if the encounter belongs to a different patient, and 'linked' otherwise.
    """
    records = open_records(spark, source)
    child_rows = union_with_label(
        {
            feed.name: records.unchecked(feed, "patient_id", "encounter_id")
            for feed in FACTS
            if feed != ENCOUNTERS
        }
    )
    link_counts = child_rows.groupBy(*child_rows.columns).agg(
        count("*").alias("records")
    )
    encounter_patients = records.clean(ENCOUNTERS, "encounter_id", "patient_id").toDF(
        "encounter_id", "owner"
    )
    status = (
        when(isnull("encounter_id"), "no_encounter")
        .when(isnull("owner"), "unknown_encounter")
        .when(col("owner") != col("patient_id"), "other_patient")
        .otherwise("linked")
    )
    patient_counts = (
        lookup(
            link_counts, encounter_patients, "encounter_id", "left", sample=child_rows
        )
        .groupBy("table_name", status.alias("status"), "patient_id")
        .agg(F.sum("records").alias("records"))
    )
    known_patient_counts = records.of_known_patients(patient_counts)
    return known_patient_counts.groupBy("table_name", "status").agg(
        F.sum("records").alias("records")
    )


def date_coverage(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Aggregate encounter counts and cost by where the start date falls relative to the date dimension.

    The status is 'covered', 'before', 'after' or 'no_start'. Monthly and yearly reports include only
    covered encounters, so this reconciles them with the overall totals.
    """
    records = open_records(spark, source)
    calendar = records.calendar()
    start_date = utc_date("start_datetime")
    status = (
        when(start_date.isNull(), "no_start")
        .when(start_date < calendar.first_day, "before")
        .when(start_date > calendar.last_day, "after")
        .otherwise("covered")
    )
    return (
        records.clean(ENCOUNTERS, "start_datetime", "total_claim_cost")
        .groupBy(status.alias("status"))
        .agg(
            count("*").alias("encounters"),
            money.total("total_claim_cost").alias("total_cost"),
        )
    )


def implausible_encounters(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Return one row per encounter and violation: stop before start, start before birth or start after death."""
    records = open_records(spark, source)
    encounters = records.unchecked(
        ENCOUNTERS, "encounter_id", "patient_id", "start_datetime", "end_datetime"
    )
    start_date = utc_date("start_datetime")
    violations = array(
        when(col("end_datetime") < col("start_datetime"), "stop_before_start"),
        when(start_date < col("birth_date"), "before_birth"),
        when(start_date > col("death_date"), "after_death"),
    )
    return (
        records.with_attributes(encounters, ENCOUNTERS, "birth_date", "death_date")
        .select("encounter_id", explode(violations).alias("problem"), "patient_id")
        .filter(isnotnull("problem"))
    )


def relationship_preview(
    spark: SparkSession, source: RecordsLike, rows: int = 20
) -> DataFrame:
    """Return the silver encounters with the lowest ids and their patient names, to spot-check the join."""
    silver = open_silver(spark, source)
    preview_columns = (
        "encounter_id",
        "encounter_class",
        "start_datetime",
        "encounter_description",
    )
    encounters = (
        silver.clean(ENCOUNTERS, "patient_id", *preview_columns)
        .orderBy("encounter_id")
        .limit(rows)
    )
    patient_names = silver.clean(PATIENTS, "patient_id", "first_name", "last_name")
    return (
        patient_names.join(encounters, "patient_id").orderBy("encounter_id").limit(rows)
    )


def _log_violations(checks: DataFrame) -> None:
    for violation in collect_violations(checks):
        logger.warning("Silver has %s", violation)
