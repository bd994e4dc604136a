"""Tests for purging expired patients. All patient data is synthetic."""

from datetime import date

import pytest

from tests.comparing import to_normalized_rows
from tests.made_up import write_extract
from wardlake.plans import retention
from wardlake.plans.bronze import BRONZE, load_bronze
from wardlake.plans.checks import collect_violations
from wardlake.plans.retention import purge_completeness_check, purge_expired_patients
from wardlake.plans.star import FACTS
from wardlake.sources.extracts import ExtractSource
from wardlake.sources.feeds import ENCOUNTERS
from wardlake.storage.lakehouse import Lakehouse

PATIENTS = [
    {"id": "expired"},
    {"id": "expired", "deathdate": date(2015, 12, 31), "batch_id": "b2"},
    {"id": "corrected", "deathdate": date(2001, 1, 1)},
    {"id": "corrected", "batch_id": "b2"},
    {"id": "on the day", "deathdate": date(2016, 1, 1)},
    {"id": " ", "deathdate": date(2001, 1, 1)},
]

VISITS = [
    {"id": "reassigned", "patient": "corrected"},
    {"id": "reassigned", "patient": "expired", "batch_id": "b2"},
    {"id": "padded", "patient": " expired"},
    {"id": "of nobody"},
]


def test_interrupted_purge_completes_on_retry_and_preserves_other_rows(
    spark, lake, tmp_path
):
    load_bronze(
        lake,
        ExtractSource(
            spark,
            write_extract(tmp_path / "extract", patients=PATIENTS, encounters=VISITS),
        ),
    )
    visits_df = lake.read(BRONZE[ENCOUNTERS])
    target_lake = Lakehouse.scratch(spark)

    def fail_build(*_, **__):
        raise RuntimeError("planned stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="planned stop"
    ):
        patch.setattr(retention, "build_silver", fail_build)
        purge_expired_patients(spark, lake, target_lake)
    counts = {
        name: tuple(metrics)
        for name, *metrics in purge_expired_patients(spark, lake, target_lake).collect()
    }

    assert (counts["patients"], counts["encounters"], counts["allergies"]) == (
        (2, 4, 2),
        (1, 3, 1),
        (0, 0, 0),
    )
    assert to_normalized_rows(
        target_lake.read(BRONZE[ENCOUNTERS])
    ) == to_normalized_rows(visits_df.filter("NOT patient <=> 'expired'"))
    assert target_lake.read(FACTS[ENCOUNTERS]).first().patient_id == "corrected"
    assert lake.read(BRONZE[ENCOUNTERS]).count() == len(VISITS)

    unpurged_ids_df = spark.sql("SELECT 'on the day' AS patient_id")
    tables = ("brz_patients", "dim_patient", "slv_patients")
    assert collect_violations(
        purge_completeness_check(target_lake, unpurged_ids_df)
    ) == [f"1 expired_rows in {table}" for table in tables]


def test_purge_rejects_same_source_and_target(spark, lake):
    with pytest.raises(ValueError, match="another target"):
        purge_expired_patients(spark, lake, lake.root)


def test_retained_rows_compress_below_hex_hash_size(spark, lake, tmp_path):
    observations = [
        {"patient": "corrected", "value_text": str(i)} for i in range(10_000)
    ]
    purge_expired_patients(
        spark,
        write_extract(
            tmp_path / "extract", patients=PATIENTS, observations=observations
        ),
        lake,
    )
    stored_bytes = sum(
        file.stat().st_size
        for file in (tmp_path / "lake/bronze/brz_observations").rglob("*.parquet")
    )
    assert 32 * len(observations) < stored_bytes < 48 * len(observations)
