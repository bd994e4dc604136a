"""Change detection and SCD Type 2 history for patient records across batches.

Each batch is first deduplicated to one row per patient, so a patient's window partition never
holds more rows than there are batches.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from wardlake.operators.versions import get_latest_records
from wardlake.plans.cleansing import (
    CLEANSING_RULES,
    filter_complete_rows,
    standardize,
    version_order,
)
from wardlake.plans.records import RecordsLike, open_records
from wardlake.sources.feeds import PATIENTS
from wardlake.storage.lakehouse import Lakehouse, Target
from wardlake.storage.tables import Table

TRACKED_COLUMNS = ("marital_status", "city", "state", "county", "zip_code")

DIM_PATIENT_HISTORY = Table(
    "gold",
    "dim_patient_history",
    {
        "patient_id": "string",
        "version": "int",
        **dict.fromkeys(TRACKED_COLUMNS, "string"),
        "valid_from_batch": "string",
        "valid_to_batch": "string",
        "is_current": "boolean",
    },
    key=("patient_id", "version"),
)


def detect_changes(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Classify each patient's record per batch as 'new', 'changed' or 'unchanged', and count changed columns.

    Compares raw values because record hashes miss a value that moves to an adjacent empty column.
    """
    value_columns = [name for name in PATIENTS.columns if name != "id"]
    patients_df = _get_latest_patients_per_batch(
        spark, source, value_columns
    ).selectExpr(
        "id AS patient_id",
        "_batch_id AS batch_id",
        f"struct({', '.join(value_columns)}) AS record",
    )
    patient_window = Window.partitionBy("patient_id").orderBy("batch_id")
    lagged_df = patients_df.withColumns(
        {
            "previous": lag("record").over(patient_window),
            "previous_batch_id": lag("batch_id").over(patient_window),
        }
    )
    diff_count = expr(
        " + ".join(
            f"int(NOT record.{name} <=> previous.{name})" for name in value_columns
        )
    )
    changes_df = lagged_df.withColumn(
        "changed_columns", when(isnotnull("previous_batch_id"), diff_count)
    )
    change_count = col("changed_columns")
    change_type = (
        when(change_count > 0, "changed")
        .when(change_count == 0, "unchanged")
        .otherwise("new")
    )
    return changes_df.select(
        "patient_id",
        "batch_id",
        "previous_batch_id",
        change_type.alias("change_type"),
        change_count,
    )


def build_patient_history(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Write an SCD Type 2 dimension with a new version whenever a patient's residence or marital status changes."""
    patients_df = _get_latest_patients_per_batch(
        spark,
        source,
        [CLEANSING_RULES[PATIENTS].columns[name] for name in TRACKED_COLUMNS],
    )
    snapshots_df = standardize(
        PATIENTS, patients_df, ["patient_id", *TRACKED_COLUMNS, "_batch_id"]
    )
    patient_window = Window.partitionBy("patient_id").orderBy("_batch_id")
    tracked_values = struct(*TRACKED_COLUMNS)
    changes_df = snapshots_df.withColumn(
        "same", tracked_values.eqNullSafe(lag(tracked_values).over(patient_window))
    ).filter("NOT same")
    valid_to = lead("_batch_id").over(patient_window)
    versions_df = changes_df.withColumns(
        {
            "version": row_number().over(patient_window),
            "valid_from_batch": col("_batch_id"),
            "valid_to_batch": valid_to,
            "is_current": valid_to.isNull(),
        }
    )
    return Lakehouse.at(spark, target).overwrite(DIM_PATIENT_HISTORY, versions_df)


def _get_latest_patients_per_batch(
    spark: SparkSession, source: RecordsLike, columns: list[str]
) -> DataFrame:
    bronze_df = filter_complete_rows(
        PATIENTS, open_records(spark, source).raw(PATIENTS)
    )
    return get_latest_records(
        bronze_df, ["id", "_batch_id"], version_order(PATIENTS), columns
    )
