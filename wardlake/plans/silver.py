"""Silver layer: cleansed tables, rebuilt from bronze.

`build_silver` builds the whole layer in a lakehouse. The functions that take `(spark, source, target)`
run one part of it, using a folder of raw batches as the bronze layer, and return what they wrote.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, current_timestamp

from wardlake.operators.summaries import union_with_label
from wardlake.plans.checks import integrity_checks, enforce_checks
from wardlake.plans.cleansing import (
    PROCESSED_AT,
    CLEANSING_RULES,
    SILVER,
    cleanse,
    drop_orphans,
    drop_resent_and_orphaned_rows,
)
from wardlake.plans.records import RecordsLike, Records, StoredRecords, open_silver
from wardlake.session import map_concurrently, run_concurrently
from wardlake.sources.feeds import (
    ALLERGIES,
    CAREPLANS,
    CHILD_FEEDS,
    CONDITIONS,
    ENCOUNTERS,
    FEEDS,
    IMMUNIZATIONS,
    MEDICATIONS,
    OBSERVATIONS,
    PATIENTS,
    PROCEDURES,
    Feed,
)
from wardlake.storage.lakehouse import Lakehouse, Target
from wardlake.storage.tables import Table

QUALITY_SUMMARY = Table(
    "silver",
    "silver_quality_summary",
    {
        "table_name": "string",
        "total_records": "bigint",
        "valid_records": "bigint",
        "null_records": "bigint",
    },
)


def build_silver(
    lake: Lakehouse, bronze: Records | None = None, *, drop_resent: bool = False
) -> DataFrame:
    """Rebuild and validate the nine silver tables, then write and return the quality summary.

    Reads the lakehouse's own bronze layer unless `bronze` is given. With `drop_resent`, feeds without
    an id are deduplicated across batches by `drop_resent_and_orphaned_rows`. Duplicate ids or orphans
    in the stored tables raise an `IntegrityError`, so that gold is never built on them.
    """
    write_silver_tables(
        lake, bronze or StoredRecords.silver(lake), CHILD_FEEDS, drop_resent=drop_resent
    )
    silver = StoredRecords.silver(lake)
    _, summary = run_concurrently(
        lake.spark,
        lambda: enforce_checks(integrity_checks(silver)),
        lambda: lake.overwrite(QUALITY_SUMMARY, quality_summary(silver)),
    )
    return summary


def write_silver_tables(
    lake: Lakehouse,
    bronze: Records,
    child_feeds: Sequence[Feed],
    *,
    drop_resent: bool = False
) -> None:
    """Overwrite the patients table, then the child tables, which are validated against it."""
    lake.create_namespaces("silver")
    patient_ids = _write_patients(lake, bronze.raw(PATIENTS)).select("patient_id")

    def write_feed(feed: Feed) -> None:
        _write_child_table(lake, feed, bronze.raw(feed), patient_ids, drop_resent)

    map_concurrently(lake.spark, write_feed, child_feeds)


def get_or_build_silver(records: Records, child_feeds: Sequence[Feed]) -> Records:
    """Return the stored silver records, first building them in a scratch lakehouse if given raw batches."""
    if isinstance(records, StoredRecords):
        return records
    lake = Lakehouse.scratch(records.spark)
    write_silver_tables(lake, records, child_feeds)
    return StoredRecords.silver(lake)


def quality_summary(silver: Records) -> DataFrame:
    """Count, per table, the rows with and without a value in the identifying id or code column."""

    def compute_completeness(feed: Feed) -> DataFrame:
        identifier = CLEANSING_RULES[feed].identifier
        total, valid = count("*"), count(identifier)
        return silver.clean(feed, identifier).agg(
            total.alias("total_records"),
            valid.alias("valid_records"),
            (total - valid).alias("null_records"),
        )

    return union_with_label({feed.name: compute_completeness(feed) for feed in FEEDS})


def build_silver_layer(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Build and validate all nine tables, and return the quality summary."""
    return build_silver(Lakehouse.at(spark, target), open_silver(spark, source))


def check_silver_integrity(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Build all nine tables and return the violation count of every integrity check."""
    lake = Lakehouse.at(spark, target)
    write_silver_tables(lake, open_silver(spark, source), CHILD_FEEDS)
    return integrity_checks(StoredRecords.silver(lake))


def silver_patients(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Write one standardized row per non-blank id. Audit timestamps and source file are stored but not returned."""
    patients = _write_patients(
        Lakehouse.at(spark, target), open_silver(spark, source).raw(PATIENTS)
    )
    return patients.drop(PROCESSED_AT, "_source_file", "_ingest_timestamp")


def silver_encounters(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Write the latest version of each encounter, if its patient is known, with a standardized class."""
    return _build_child_table(spark, source, target, ENCOUNTERS)


def silver_conditions(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Write the coded diagnoses of known patients, with trimmed descriptions."""
    return _build_child_table(spark, source, target, CONDITIONS)


def silver_medications(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Write the coded prescriptions of known patients, with trimmed descriptions."""
    return _build_child_table(spark, source, target, MEDICATIONS)


def silver_observations(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Write the observations of known patients, coded or not, with trimmed category, description and units."""
    return _build_child_table(spark, source, target, OBSERVATIONS)


def silver_procedures(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Write the coded procedures of known patients."""
    return _build_child_table(spark, source, target, PROCEDURES)


def silver_allergies(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Write the coded allergies of known patients, with trimmed descriptions."""
    return _build_child_table(spark, source, target, ALLERGIES)


def silver_immunizations(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Write the coded immunizations of known patients."""
    return _build_child_table(spark, source, target, IMMUNIZATIONS)


def silver_careplans(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Write the latest version of each care plan, if its patient is known."""
    return _build_child_table(spark, source, target, CAREPLANS)


def deduplicated_observations(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Write silver observations deduplicated across batches, each with the id of the batch it first arrived in."""
    records = open_silver(spark, source)
    lake = Lakehouse.at(spark, target)
    bronze = records.raw(OBSERVATIONS)
    table = SILVER[OBSERVATIONS].extended({"_batch_id": "string"})
    deduplicated = drop_resent_and_orphaned_rows(
        OBSERVATIONS, bronze, records.patient_ids
    )
    return lake.overwrite(
        table, cleanse(OBSERVATIONS, deduplicated, list(table.columns))
    )


def _build_child_table(
    spark: SparkSession, source: RecordsLike, target: Target, feed: Feed
) -> DataFrame:
    records = open_silver(spark, source)
    return _write_child_table(
        Lakehouse.at(spark, target), feed, records.raw(feed), records.patient_ids
    )


def _write_patients(lake: Lakehouse, bronze: DataFrame) -> DataFrame:
    return lake.overwrite(
        SILVER[PATIENTS],
        cleanse(PATIENTS, bronze).withColumn(PROCESSED_AT, current_timestamp()),
    )


def _write_child_table(
    lake: Lakehouse,
    feed: Feed,
    bronze: DataFrame,
    patient_ids: DataFrame,
    drop_resent: bool = False,
) -> DataFrame:
    if drop_resent and not CLEANSING_RULES[feed].versioned:
        return lake.overwrite(
            SILVER[feed],
            cleanse(feed, drop_resent_and_orphaned_rows(feed, bronze, patient_ids)),
        )
    return lake.overwrite(
        SILVER[feed], drop_orphans(cleanse(feed, bronze), bronze, patient_ids)
    )
