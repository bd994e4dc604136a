"""Purge patients whose retention period has expired, along with all their records.

Rows deleted in place would remain in previous builds, change logs and quarantine tables, so a purge
writes a new lakehouse that never contained them. The source is left unchanged: its owner should
decommission it once readers have migrated to the new lakehouse.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardlake.operators.sparse_joins import sparse_lookup
from wardlake.operators.summaries import union_with_label, row_counts
from wardlake.plans.bronze import BRONZE, with_audit_columns
from wardlake.plans.checks import enforce_checks
from wardlake.plans.cleansing import SILVER, cleanse
from wardlake.plans.gold import build_gold
from wardlake.plans.marts import build_marts
from wardlake.plans.records import RecordsLike, Records, StoredRecords, open_silver
from wardlake.plans.silver import build_silver
from wardlake.plans.star import GOLD, Calendar
from wardlake.session import map_concurrently
from wardlake.sources.feeds import FEEDS, PATIENTS, Feed
from wardlake.storage.lakehouse import Lakehouse, Target
from wardlake.storage.scratch import materialize

# Records are retained for patients who are alive or who died on or after this date.
RETENTION_CUTOFF = date(2016, 1, 1)


def purge_expired_patients(
    spark: SparkSession,
    source: RecordsLike,
    target: Target = None,
    died_before: date = RETENTION_CUTOFF,
    calendar: Calendar | None = Calendar(),
    drop_resent: bool = False,
) -> DataFrame:
    """Copy the source's bronze rows, excluding expired patients, and build all downstream layers.

    Returns, per feed, the number of bronze rows `erased` and the remaining `bronze_records` and `silver_records`.
    Raises `IntegrityError` if the target contains a row of an expired patient. Rerun if interrupted.
    """
    records = open_silver(spark, source)
    lake = Lakehouse.at(spark, target)
    if isinstance(records, StoredRecords) and records.lie_in(lake):
        raise ValueError(
            f"A purge writes a new lakehouse; give it another target than {lake.root}"
        )
    expired_ids = materialize(
        find_expired_patients(records.raw(PATIENTS), died_before), "expired"
    )

    lake.create_namespaces()
    map_concurrently(
        spark,
        lambda feed: _write_retained_rows(lake, records, feed, expired_ids),
        FEEDS,
    )
    build_silver(lake, drop_resent=drop_resent)
    build_gold(lake, calendar)
    build_marts(lake)
    enforce_checks(purge_completeness_check(lake, expired_ids))

    erased_counts = _count_patient_rows(
        expired_ids,
        {
            feed.name: records.raw(feed).select(_patient_id_column(feed))
            for feed in FEEDS
        },
        "erased",
    )
    bronze_counts = row_counts(
        {feed.name: lake.read(BRONZE[feed]) for feed in FEEDS}, "bronze_records"
    )
    silver_counts = row_counts(
        {feed.name: lake.read(SILVER[feed]) for feed in FEEDS}, "silver_records"
    )
    counts = (
        bronze_counts.join(silver_counts, "table_name")
        .join(erased_counts, "table_name", "left")
        .fillna(0)
    )
    return counts.select("table_name", "erased", "bronze_records", "silver_records")


def find_expired_patients(bronze_patients: DataFrame, died_before: date) -> DataFrame:
    """Return patient ids whose latest version has a death date before the cutoff. A later version can clear it."""
    patients = cleanse(PATIENTS, bronze_patients, ["patient_id", "death_date"])
    return patients.filter(col("death_date") < died_before).select("patient_id")


def purge_completeness_check(lake: Lakehouse, patient_ids: DataFrame) -> DataFrame:
    """Report the bronze, silver and gold tables that still contain these patients. Marts have no patient ids."""
    ids_by_table = {
        table.name: lake.read(table).select(_patient_id_column(feed))
        for feed, table in BRONZE.items()
    }
    ids_by_table |= {
        table.name: lake.read(table).select("patient_id")
        for table in (*SILVER.values(), *GOLD.values())
    }
    return union_with_label(
        {"expired_rows": _count_patient_rows(patient_ids, ids_by_table, "violations")},
        "check",
    )


def _patient_id_column(feed: Feed) -> str:
    """Return the name of the bronze column that holds the patient id."""
    return "id" if feed == PATIENTS else "patient"


def _write_retained_rows(
    lake: Lakehouse, records: Records, feed: Feed, expired_ids: DataFrame
) -> None:
    retained = sparse_lookup(
        records.raw(feed),
        expired_ids.toDF(_patient_id_column(feed)),
        [_patient_id_column(feed)],
        "left_anti",
    )
    has_audit_columns = isinstance(records, StoredRecords)
    lake.replace_partitions(
        BRONZE[feed],
        retained if has_audit_columns else with_audit_columns(feed, retained),
    )


def _count_patient_rows(
    patient_ids: DataFrame, ids_by_table: Mapping[str, DataFrame], name: str
) -> DataFrame:
    """Count these patients' rows per table, omitting tables with none. Aggregates before the join to avoid skew."""
    all_ids = union_with_label(
        {table: df.toDF("patient_id") for table, df in ids_by_table.items()}
    )
    per_patient = (
        all_ids.groupBy("table_name", "patient_id")
        .count()
        .join(patient_ids, "patient_id", "left_semi")
    )
    return per_patient.groupBy("table_name").agg(F.sum("count").alias(name))
