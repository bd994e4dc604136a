"""Merge incoming bronze rows into silver and the patient dimension.

Each merge returns the entries for the next step of a `ChangeLog`. Only the incoming rows and the
stored versions of their ids are shuffled in full. An orphan row, whose patient is unknown, is held in
the log and added to the table in the step in which the patient arrives. `patient_ids` contains all
known patients, and `newcomers` is the subset first seen in the current step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, lit, max_by, when

from wardlake.operators.joins import lookup, with_match_flag
from wardlake.operators.keys import with_dense_keys
from wardlake.operators.sparse_joins import (
    flag_missing_keys,
    sparse_semi_join,
    sparse_lookup,
)
from wardlake.operators.summaries import union_all
from wardlake.plans.cleansing import (
    LINEAGE_COLUMNS,
    PROCESSED_AT,
    CLEANSING_RULES,
    SILVER,
    cleanse,
    filter_complete_rows,
    standardize,
    version_order,
)
from wardlake.plans.star import DIM_PATIENT, FACTS
from wardlake.sources.feeds import PATIENTS, Feed
from wardlake.storage.change_log import (
    ADDED,
    CHANGE,
    HELD,
    STEP,
    ChangeLog,
    build_change_rows,
)
from wardlake.storage.lakehouse import WriterKind, Lakehouse

# The operation a step applied to an id. Set on one of the id's entries, or on none if no value changed.
EFFECT = "_effect"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"

STABLE_DIM_PATIENT = DIM_PATIENT.extended(
    {"first_batch_id": "string", "last_batch_id": "string"}
)


def get_silver_log(
    lake: Lakehouse, feed: Feed, writer_kind: WriterKind = WriterKind.INCREMENTS
) -> ChangeLog:
    """Return the silver change log, with the metadata columns needed to compare stored and incoming versions."""
    metadata_columns = (
        ["_batch_id", *_raw_copy_columns(feed).values(), EFFECT]
        if CLEANSING_RULES[feed].versioned
        else ["_batch_id"]
    )
    return ChangeLog(
        lake, SILVER[feed], writer_kind, dict.fromkeys(metadata_columns, "string")
    )


def get_gold_log(lake: Lakehouse, feed: Feed) -> ChangeLog:
    return ChangeLog(
        lake,
        STABLE_DIM_PATIENT if feed == PATIENTS else FACTS[feed],
        WriterKind.INCREMENTS,
    )


def merge_patients(log: ChangeLog, bronze: DataFrame) -> DataFrame:
    """Upsert patients. `bronze` must contain complete deliveries."""
    incoming = cleanse(PATIENTS, bronze).withColumn(PROCESSED_AT, current_timestamp())
    version_pairs = _join_old_and_new_versions(
        log, incoming, touched=incoming, order=["_batch_id"]
    )
    return _build_change_entries(PATIENTS, version_pairs, lit(ADDED))


def get_new_patient_ids(log: ChangeLog, step: int) -> DataFrame:
    """Return each `patient_id` first inserted in `step`."""
    return (
        log.entries(ADDED, steps=[step])
        .filter(col(EFFECT) == INSERTED)
        .select("patient_id")
    )


def get_known_patient_ids(log: ChangeLog, step: int) -> DataFrame:
    """Return each distinct `patient_id` known as of the end of `step`."""
    return log.one_per_key(col(EFFECT) == INSERTED, before=step + 1).select(
        "patient_id"
    )


def merge_versions(
    feed: Feed,
    log: ChangeLog,
    bronze: DataFrame,
    patient_ids: DataFrame,
    newcomers: DataFrame,
) -> DataFrame:
    """Upsert the latest version of each id, regardless of arrival order or batching.

    If the latest version references an unknown patient, the id is removed from the table.
    """
    raw_copies = _raw_copy_columns(feed)
    complete_rows = filter_complete_rows(feed, bronze).withColumns(
        {copy_name: col(raw_name) for raw_name, copy_name in raw_copies.items()}
    )
    incoming = standardize(
        feed,
        complete_rows,
        [*CLEANSING_RULES[feed].columns, "_batch_id", *raw_copies.values()],
    )
    stored_names = {
        raw_name: name for name, raw_name in CLEANSING_RULES[feed].columns.items()
    } | raw_copies
    order = [stored_names.get(name, name) for name in version_order(feed)]

    touched = union_all([incoming, _get_held_records(newcomers, log)])
    version_pairs = _join_old_and_new_versions(
        log, incoming, touched, order
    ).withColumn("patient_id", col("new.patient_id"))
    flagged = with_match_flag(
        version_pairs, patient_ids, "patient_id", "known", sample=touched, repeated=True
    )
    return _build_change_entries(
        feed, flagged, when(col("known"), ADDED).otherwise(HELD)
    )


def merge_rows(
    feed: Feed,
    log: ChangeLog,
    bronze: DataFrame,
    patient_ids: DataFrame,
    newcomers: DataFrame,
) -> DataFrame:
    """Append the rows of an unversioned feed."""
    cleansed = cleanse(feed, bronze, [*CLEANSING_RULES[feed].columns, "_batch_id"])
    incoming = flag_missing_keys(
        cleansed,
        patient_ids,
        "patient_id",
        "_unknown",
        occurring=cleansed,
        repeated=True,
    )
    released = _get_held_records(newcomers, log).withColumn("_unknown", lit(False))
    return union_all([incoming, released]).withColumn(
        CHANGE, when(col("_unknown"), HELD).otherwise(ADDED)
    )


def merge_dimension(log: ChangeLog, changes: DataFrame) -> DataFrame:
    """Assign surrogate keys to the `changes` from the silver patients table.

    New patients get the next available keys in id order; existing patients keep theirs.
    """
    existing_keys = get_patient_keys(log, log.steps - 1)
    new_ids = changes.filter(col(EFFECT) == INSERTED).selectExpr(
        "patient_id", "_batch_id AS first_batch_id"
    )
    new_keys = with_dense_keys(
        new_ids, ["patient_id"], "patient_key", first=existing_keys.count() + 1
    )
    with_last_batch = changes.withColumnRenamed("_batch_id", "last_batch_id")
    return lookup(
        with_last_batch,
        existing_keys.unionByName(new_keys),
        "patient_id",
        repeated=True,
    )


def get_patient_keys(log: ChangeLog, step: int) -> DataFrame:
    """Return one surrogate key row per patient as of `step`. Keys are immutable, so any entry can be used."""
    entries = log.one_per_key(expr("first_batch_id = last_batch_id"), before=step + 1)
    return entries.select("patient_id", "patient_key", "first_batch_id")


def _raw_copy_columns(feed: Feed) -> dict[str, str]:
    """Map standardized source columns to their raw copies, as versions within a delivery are compared by raw value."""
    rules = CLEANSING_RULES[feed]
    return (
        {}
        if feed == PATIENTS
        else {rules.columns[name]: f"_raw_{name}" for name in rules.text}
    )


def _get_held_records(newcomers: DataFrame, log: ChangeLog) -> DataFrame:
    return sparse_lookup(
        log.live(HELD), newcomers, ["patient_id"], "left_semi", repeated=True
    )


def _join_old_and_new_versions(
    log: ChangeLog, incoming: DataFrame, touched: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return the last log entry (`old`, `old_change`), if any, and latest version (`new`) of each id in `touched`."""
    (key,) = log.table.key
    stored = sparse_semi_join(
        log.live(ADDED, HELD), touched.select(key).distinct(), key, repeated=True
    )
    version = f"struct({', '.join(dict.fromkeys([*order, *incoming.columns]))})"
    return (
        incoming.unionByName(stored, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            max_by(expr(version), STEP).alias("old"),
            max_by(CHANGE, STEP).alias("old_change"),
            F.max(expr(version)).alias("new"),
        )
    )


def _build_change_entries(
    feed: Feed, version_pairs: DataFrame, change_type: Column
) -> DataFrame:
    """Build log entries for the pairs that changed. `change_type` marks the new version as added or held."""
    value_columns = [
        name for name in CLEANSING_RULES[feed].columns if name not in LINEAGE_COLUMNS
    ]
    same_values = expr(
        " AND ".join(f"old.{name} <=> new.{name}" for name in value_columns)
    )
    was_in_table = col("old_change").eqNullSafe(ADDED)
    is_in_table = change_type == ADDED
    old = when(was_in_table, col("old").withField(EFFECT, when(~is_in_table, DELETED)))
    new = col("new").withField(
        EFFECT,
        when(is_in_table & ~was_in_table, INSERTED).when(
            is_in_table & ~same_values, UPDATED
        ),
    )
    changed = version_pairs.filter(~expr("old <=> new") | (was_in_table != is_in_table))
    return build_change_rows(changed, old, new, change_type)
