"""Bronze-to-silver cleansing rules for each feed.

The steps run in order: drop incomplete rows; deduplicate to the latest version of each id; rename
columns and standardize text; drop rows with an unknown patient. Deduplication runs before the
referential integrity check so that a correction with an unknown patient never restores an old version.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, trim, when

from wardlake.functions.hashing import FINGERPRINT_COLUMNS, fingerprint
from wardlake.functions.text import is_not_blank, lower_trimmed, upper_trimmed
from wardlake.operators.sparse_joins import flag_missing_keys, sparse_lookup
from wardlake.operators.versions import get_latest_records, flag_latest_records
from wardlake.plans.bronze import BRONZE
from wardlake.sources.feeds import (
    ALLERGIES,
    CAREPLANS,
    CONDITIONS,
    ENCOUNTERS,
    IMMUNIZATIONS,
    MEDICATIONS,
    OBSERVATIONS,
    PATIENTS,
    PROCEDURES,
    Feed,
)
from wardlake.storage.scratch import materialize
from wardlake.storage.tables import Table


@dataclass(frozen=True)
class CleansingRules:
    """Cleansing configuration for one feed.

    columns:    mapping of silver column to bronze source column; unmapped columns are dropped
    identifier: the silver column holding the row's entity id or clinical code
    versioned:  whether rows sharing an `id` are versions of one record, deduplicated to the latest
    not_null:   bronze columns that must not be null
    not_blank:  bronze columns that must not be null, empty or only spaces
    text:       text standardization function for each silver column that needs one
    """

    columns: Mapping[str, str]
    identifier: str
    versioned: bool = False
    not_null: tuple[str, ...] = ()
    not_blank: tuple[str, ...] = ()
    text: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)


LINEAGE_COLUMNS = ("_batch_id", "_source_file", "_ingest_timestamp")

CLEANSING_RULES = {
    # Identity document numbers, birthplace and street address are not propagated beyond bronze.
    PATIENTS: CleansingRules(
        columns={
            "patient_id": "id",
            "birth_date": "birthdate",
            "death_date": "deathdate",
            "first_name": "first_name",
            "middle_name": "middle_name",
            "last_name": "last_name",
            "marital_status": "marital",
            "race": "race",
            "ethnicity": "ethnicity",
            "gender": "gender",
            "city": "city",
            "state": "state",
            "county": "county",
            "zip_code": "zip",
            "latitude": "lat",
            "longitude": "lon",
            "healthcare_expenses": "healthcare_expenses",
            "healthcare_coverage": "healthcare_coverage",
            "income": "income",
            **{name: name for name in LINEAGE_COLUMNS},
        },
        identifier="patient_id",
        versioned=True,
        not_blank=("id",),
        text={"gender": upper_trimmed, "race": trim, "state": upper_trimmed},
    ),
    ENCOUNTERS: CleansingRules(
        columns={
            "patient_id": "patient",
            "encounter_id": "id",
            "start_datetime": "start_ts",
            "end_datetime": "stop_ts",
            "organization_id": "organization",
            "provider_id": "provider",
            "payer_id": "payer",
            "encounter_class": "encounterclass",
            "encounter_code": "code",
            "encounter_description": "description",
            "base_encounter_cost": "base_encounter_cost",
            "total_claim_cost": "total_claim_cost",
            "payer_coverage": "payer_coverage",
            "reason_code": "reasoncode",
            "reason_description": "reasondescription",
        },
        identifier="encounter_id",
        versioned=True,
        not_null=("id", "patient"),
        text={"encounter_class": lower_trimmed},
    ),
    CONDITIONS: CleansingRules(
        columns={
            "patient_id": "patient",
            "condition_start_date": "start_dt",
            "condition_end_date": "stop_dt",
            "encounter_id": "encounter",
            "condition_code": "code",
            "condition_description": "description",
        },
        identifier="condition_code",
        not_null=("patient", "code"),
        text={"condition_description": trim},
    ),
    MEDICATIONS: CleansingRules(
        columns={
            "patient_id": "patient",
            "medication_start_datetime": "start_ts",
            "medication_end_datetime": "stop_ts",
            "payer_id": "payer",
            "encounter_id": "encounter",
            "medication_code": "code",
            "medication_description": "description",
            "base_cost": "base_cost",
            "payer_coverage": "payer_coverage",
            "dispenses": "dispenses",
            "total_cost": "totalcost",
            "reason_code": "reasoncode",
            "reason_description": "reasondescription",
        },
        identifier="medication_code",
        not_null=("patient", "code"),
        text={"medication_description": trim},
    ),
    OBSERVATIONS: CleansingRules(
        columns={
            "patient_id": "patient",
            "observation_datetime": "date_ts",
            "encounter_id": "encounter",
            "category": "category",
            "observation_code": "code",
            "observation_description": "description",
            "observation_value": "value_text",
            "units": "units",
            "value_type": "type_name",
        },
        identifier="observation_code",
        not_null=("patient",),
        text={"category": trim, "observation_description": trim, "units": trim},
    ),
    PROCEDURES: CleansingRules(
        columns={
            "patient_id": "patient",
            "procedure_start_datetime": "start_ts",
            "procedure_end_datetime": "stop_ts",
            "encounter_id": "encounter",
            "procedure_code": "code",
            "procedure_description": "description",
            "base_cost": "base_cost",
            "reason_code": "reasoncode",
            "reason_description": "reasondescription",
        },
        identifier="procedure_code",
        not_null=("patient", "code"),
    ),
    ALLERGIES: CleansingRules(
        columns={
            "patient_id": "patient",
            "allergy_start_date": "start_dt",
            "allergy_end_date": "stop_dt",
            "encounter_id": "encounter",
            "allergy_code": "code",
            "allergy_description": "description",
        },
        identifier="allergy_code",
        not_null=("patient", "code"),
        text={"allergy_description": trim},
    ),
    IMMUNIZATIONS: CleansingRules(
        columns={
            "patient_id": "patient",
            "immunization_datetime": "date_ts",
            "encounter_id": "encounter",
            "immunization_code": "code",
            "immunization_description": "description",
            "base_cost": "base_cost",
        },
        identifier="immunization_code",
        not_null=("patient", "code"),
    ),
    CAREPLANS: CleansingRules(
        columns={
            "patient_id": "patient",
            "careplan_id": "id",
            "careplan_start_date": "start_dt",
            "careplan_end_date": "stop_dt",
            "encounter_id": "encounter",
            "careplan_code": "code",
            "careplan_description": "description",
            "reason_code": "reasoncode",
            "reason_description": "reasondescription",
        },
        identifier="careplan_id",
        versioned=True,
        not_null=("id", "patient"),
    ),
}

VERSIONED_FEEDS = tuple(
    feed for feed, rules in CLEANSING_RULES.items() if rules.versioned
)

PROCESSED_AT = "silver_processed_timestamp"


def _silver_table(feed: Feed) -> Table:
    rules = CLEANSING_RULES[feed]
    columns = {
        name: BRONZE[feed].columns[bronze_name]
        for name, bronze_name in rules.columns.items()
    }
    if feed == PATIENTS:
        lineage = {name: columns.pop(name) for name in LINEAGE_COLUMNS}
        columns |= {PROCESSED_AT: "timestamp", **lineage}
    return Table(
        "silver",
        f"slv_{feed.name}",
        columns,
        key=(rules.identifier,) if rules.versioned else (),
    )


SILVER = {feed: _silver_table(feed) for feed in CLEANSING_RULES}


def version_order(feed: Feed) -> list[str]:
    """Return the columns that rank versions: latest batch first, with ties broken by the greatest column values."""
    return ["_batch_id", *[name for name in feed.columns if name != "id"]]


def cleanse(feed: Feed, bronze_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Apply all rules except the orphan check and return the requested silver `columns` (default: all)."""
    rules = CLEANSING_RULES[feed]
    columns = columns or list(rules.columns)
    df = filter_complete_rows(feed, bronze_df)
    if rules.versioned:
        order_by = [*version_order(feed), "_ingest_timestamp", "_source_file"]
        df = get_latest_records(
            df, ["id"], order_by, keep=[rules.columns[name] for name in columns]
        )
    return standardize(feed, df, columns)


def filter_complete_rows(feed: Feed, bronze_df: DataFrame) -> DataFrame:
    return bronze_df.filter(reduce(and_, _completeness_conditions(feed).values()))


def standardize(feed: Feed, bronze_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` under their silver names and standardize text. Names with no mapping pass through unchanged."""
    rules = CLEANSING_RULES[feed]
    renamed_df = bronze_df.selectExpr(
        *[f"{rules.columns.get(name, name)} AS {name}" for name in columns]
    )
    return renamed_df.withColumns(
        {name: rule(name) for name, rule in rules.text.items() if name in columns}
    )


def drop_orphans(
    cleansed_df: DataFrame, bronze_df: DataFrame, patient_ids: DataFrame
) -> DataFrame:
    """Drop rows whose patient is not in `patient_ids`.

    `cleansed_df` must be derived from `bronze_df`, and `patient_ids` must be distinct.
    """
    patient_refs_df = bronze_df.selectExpr("patient AS patient_id")
    flagged_df = flag_missing_keys(
        cleansed_df, patient_ids, "patient_id", "_unknown", occurring=patient_refs_df
    )
    return flagged_df.filter(~col("_unknown")).drop("_unknown")


def drop_resent_and_orphaned_rows(
    feed: Feed, bronze_df: DataFrame, patient_ids: DataFrame
) -> DataFrame:
    """Drop orphans and duplicates of rows from earlier batches. Duplicates within a batch are kept.

    Only fingerprints are shuffled to detect both cases, and a single join then removes them.
    """
    hashed_df = bronze_df.withColumns(fingerprint(feed.columns))
    flagged_df = flag_missing_keys(
        hashed_df,
        patient_ids.toDF("patient"),
        "patient",
        "_unknown",
        occurring=bronze_df,
    )
    batch_ranges_df = flagged_df.groupBy(*FINGERPRINT_COLUMNS, "_unknown").agg(
        F.min("_batch_id").alias("_first"), F.max("_batch_id").alias("_last")
    )
    affected_df = materialize(
        batch_ranges_df.filter("_unknown OR _first < _last").drop("_last"), "affected"
    )
    joined_df = sparse_lookup(hashed_df, affected_df, FINGERPRINT_COLUMNS, "left")
    return joined_df.filter(
        "_first IS NULL OR NOT _unknown AND _batch_id = _first"
    ).select(*bronze_df.columns)


def get_rejected_rows(
    feed: Feed, bronze_df: DataFrame, patient_ids: DataFrame
) -> DataFrame:
    """Return the full bronze rows rejected by cleansing, each with the first `reason` that applies."""
    missing_reason = coalesce(
        *[
            when(~is_valid, reason)
            for reason, is_valid in _completeness_conditions(feed).items()
        ]
    )
    df = bronze_df.withColumn("_defect", missing_reason)
    reasons = [col("_defect")]
    if CLEANSING_RULES[feed].versioned:
        df = flag_latest_records(
            df, ["id", "_defect"], version_order(feed), "_is_latest"
        )
        reasons.append(when(~col("_is_latest"), "superseded"))
    if feed != PATIENTS:
        df = flag_missing_keys(
            df, patient_ids.toDF("patient"), "patient", "_unknown", occurring=bronze_df
        )
        reasons.append(when(col("_unknown"), "unknown_patient"))
    return df.select(*bronze_df.columns, coalesce(*reasons).alias("reason")).filter(
        isnotnull("reason")
    )


def _completeness_conditions(feed: Feed) -> dict[str, Column]:
    """Return the predicates a complete row must satisfy, keyed by rejection reason."""
    rules = CLEANSING_RULES[feed]
    return {
        **{f"missing_{name}": is_not_blank(name) for name in rules.not_blank},
        **{f"missing_{name}": isnotnull(name) for name in rules.not_null},
    }
