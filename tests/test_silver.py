"""Tests for the silver cleansing rules, using small inputs and hand-written expected results."""

import pytest

from tests.comparing import to_normalized_rows
from tests.made_up import write_extract
from wardlake.plans.bronze import load_bronze
from wardlake.plans.checks import IntegrityError, integrity_checks, enforce_checks
from wardlake.plans.cleansing import SILVER
from wardlake.plans.quarantine import (
    QUARANTINE,
    reconcile_row_counts,
    quarantine_rejected_rows,
)
from wardlake.plans.records import StoredRecords, open_silver
from wardlake.plans.silver import (
    build_silver,
    silver_encounters,
    check_silver_integrity,
    silver_patients,
)
from wardlake.reports.quality import duplicate_ids, orphan_counts
from wardlake.sources.extracts import ExtractSource
from wardlake.sources.feeds import CONDITIONS, ENCOUNTERS, PATIENTS

ENCOUNTER_VERSIONS = [
    {"id": "corrected", "patient": "p1", "total_claim_cost": 90.0},
    {"id": "corrected", "patient": "p1", "total_claim_cost": 10.0, "batch_id": "b2"},
    {"id": "tied", "patient": "p1", "total_claim_cost": 99.0},
    {
        "id": "tied",
        "patient": "p1",
        "encounterclass": " Home ",
        "total_claim_cost": 1.0,
    },
    {"id": "moved away", "patient": "p1"},
    {"id": "moved away", "patient": "nobody", "batch_id": "b2"},
    {"id": "broken correction", "patient": "p1", "total_claim_cost": 5.0},
    {"id": "broken correction", "batch_id": "b2"},
    {"patient": "p1"},
]


def test_patients_keep_latest_record_and_drop_document_numbers(spark, lake, tmp_path):
    # The SSN is synthetic.
    versions = [
        {"id": "p1", "city": "Old", "last_name": "Known", "batch_id": "b1"},
        {
            "id": "p1",
            "city": "New",
            "gender": " f ",
            "ssn": "000-00-0000",
            "batch_id": "b2",
        },
        {"id": " "},
        {},
    ]
    patients_df = silver_patients(
        spark, write_extract(tmp_path, patients=versions), lake
    )
    assert to_normalized_rows(
        patients_df.select("city", "last_name", "gender", "_batch_id")
    ) == [("New", None, "F", "b2")]

    stored_df = lake.read(SILVER[PATIENTS])
    assert {"ssn", "drivers", "passport", "birthplace", "address"}.isdisjoint(
        stored_df.columns
    )
    assert (
        stored_df.dropna(
            subset=["silver_processed_timestamp", "_source_file", "_ingest_timestamp"]
        ).count()
        == 1
    )


def test_encounters_are_deduplicated_before_orphan_check(spark, tmp_path):
    source_dir = write_extract(
        tmp_path, patients=[{"id": "p1"}] * 3, encounters=ENCOUNTER_VERSIONS
    )
    assert to_normalized_rows(
        silver_encounters(spark, source_dir).select(
            "encounter_id", "encounter_class", "total_claim_cost"
        )
    ) == [
        ("broken correction", None, 5.0),
        ("corrected", None, 10.0),
        ("tied", "home", 1.0),
    ]


def test_quarantine_stores_full_rejected_rows(spark, lake, tmp_path):
    source_dir = write_extract(
        tmp_path, patients=[{"id": "p1"}], encounters=ENCOUNTER_VERSIONS
    )
    quarantine_rejected_rows(spark, source_dir, lake)
    rejected_df = lake.read(QUARANTINE[ENCOUNTERS])
    assert to_normalized_rows(
        rejected_df.select("id", "reason", "total_claim_cost")
    ) == [
        (None, "missing_id", None),
        ("broken correction", "missing_patient", None),
        ("corrected", "superseded", 90.0),
        ("moved away", "superseded", None),
        ("moved away", "unknown_patient", None),
        ("tied", "superseded", 99.0),
    ]
    with pytest.raises(IntegrityError, match="3 unaccounted_rows in encounters"):
        enforce_checks(
            reconcile_row_counts(
                open_silver(spark, source_dir),
                {ENCOUNTERS: rejected_df.filter("reason = 'superseded'")},
            )
        )


@pytest.mark.parametrize(("drop_resent", "kept"), [(False, 6), (True, 3)])
def test_drop_resent_deduplicates_across_batches(
    spark, lake, tmp_path, drop_resent, kept
):
    flu = {"patient": "p1", "code": "flu"}
    conditions = [
        flu,
        flu,
        *[{**flu, "batch_id": "b2"}] * 3,
        {**flu, "description": "", "batch_id": "b2"},
    ]
    source_dir = write_extract(tmp_path, patients=[{"id": "p1"}], conditions=conditions)
    build_silver(lake, open_silver(spark, source_dir), drop_resent=drop_resent)
    assert lake.read(SILVER[CONDITIONS]).count() == kept


def test_silver_build_passes_all_integrity_checks(spark, odd_rows):
    assert [
        violations
        for *_, violations in check_silver_integrity(spark, odd_rows).collect()
    ] == [0] * 11


def test_integrity_violations_in_stored_tables_are_detected_and_logged(
    spark, lake, tmp_path, caplog
):
    source_dir = write_extract(
        tmp_path, patients=[{"id": "p1"}, {"id": "p2"}], encounters=ENCOUNTER_VERSIONS
    )
    load_bronze(lake, ExtractSource(spark, source_dir))
    build_silver(lake)
    p2_df = lake.read(SILVER[PATIENTS]).filter("patient_id = 'p2'")
    lake.overwrite(
        SILVER[PATIENTS], spark.createDataFrame(p2_df.collect() * 2, p2_df.schema)
    )

    with pytest.raises(
        IntegrityError, match="^1 repeated_ids in patients; 3 orphans in encounters$"
    ):
        enforce_checks(integrity_checks(StoredRecords.silver(lake)))
    duplicate_ids(spark, lake)
    orphan_counts(spark, lake)
    assert caplog.messages == [
        "Silver has 1 repeated_ids in patients",
        "Silver has 3 orphans in encounters",
    ]
