"""End-to-end tests from source batches to marts, including reports on the stored tables."""

import re
from datetime import date

import pytest

from tests.comparing import (
    assert_matches_reference_sql,
    assert_tables_equal,
    to_normalized_rows,
)
from tests.made_up import BATCH_IDS, at, write_extract
from tests.specified import ORDERED_QUERIES, REPORTS
from wardlake.catalog import register_tables
from wardlake.plans.bronze import load_bronze
from wardlake.plans.cleansing import PROCESSED_AT, SILVER
from wardlake.plans.full_run import TABLES, run_full, table_counts
from wardlake.plans.gold import build_gold, dim_patient, reconcile_facts
from wardlake.plans.marts import MARTS, MONTHLY_ENCOUNTERS, build_marts
from wardlake.plans.silver import QUALITY_SUMMARY, build_silver
from wardlake.plans.star import DIM_DATE, GOLD, Calendar
from wardlake.reports.observations import patients_per_observation
from wardlake.reports.quality import date_coverage, relationship_preview
from wardlake.reports.stays import daily_census
from wardlake.sources.extracts import ExtractSource
from wardlake.storage.lakehouse import Lakehouse
from wardlake.storage.tables import YEAR_COLUMN

NONDETERMINISTIC_COLUMNS = (
    PROCESSED_AT,
    "_source_file",
    "_ingest_timestamp",
    "_ingest_date",
)


@pytest.fixture(scope="module")
def built(spark, odd_rows) -> Lakehouse:
    lake = Lakehouse.scratch(spark)
    run_full(spark, odd_rows, lake)
    return lake


@pytest.mark.parametrize(
    "table",
    [*SILVER.values(), QUALITY_SUMMARY, *GOLD.values(), *MARTS],
    ids=lambda table: table.name,
)
def test_stored_table_matches_reference_sql(spark, built, odd_rows, table):
    assert_matches_reference_sql(
        spark.table(built.catalog_name(table)).drop(
            *NONDETERMINISTIC_COLUMNS, YEAR_COLUMN
        ),
        table.name,
        odd_rows,
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_stored_tables_matches_reference_sql(spark, built, odd_rows, name):
    assert_matches_reference_sql(
        REPORTS[name](spark, built.root),
        name,
        odd_rows,
        ordered=name in ORDERED_QUERIES,
    )


def test_row_counts_cover_every_table(built):
    counts = {
        (layer, name): record_count
        for layer, name, record_count in table_counts(built).collect()
    }
    assert counts == {
        (table.layer, table.name): built.read(table).count() for table in TABLES
    }
    assert len(counts) == 31
    assert counts["gold", "dim_date"] == 7670


def test_existing_tables_can_be_registered_under_another_namespace(spark, built):
    reopened_lake = Lakehouse(spark, built.root, namespace_prefix="reopened_")
    register_tables(reopened_lake)
    assert spark.sql("SELECT * FROM reopened_analytics.healthcare_kpis").count() == 7
    assert spark.sql(
        "SELECT DISTINCT _batch_id FROM reopened_bronze.brz_patients"
    ).count() == len(BATCH_IDS)


def test_rebuilding_layers_individually_matches_full_run(spark, built, lake, odd_rows):
    run_full(spark, odd_rows, lake, BATCH_IDS[2])
    load_bronze(lake, ExtractSource(spark, odd_rows))
    for build in (build_silver, build_gold, build_marts):
        build(Lakehouse(spark, lake.root, namespace_prefix=lake.namespace_prefix))
    for table in TABLES:
        assert_tables_equal(
            lake.read(table).drop(*NONDETERMINISTIC_COLUMNS),
            built.read(table).drop(*NONDETERMINISTIC_COLUMNS),
        )


@pytest.mark.parametrize("build", [build_silver, build_gold, build_marts])
def test_layer_build_requires_upstream_layer(lake, build):
    with pytest.raises(FileNotFoundError, match="has not been built"):
        build(lake)


def test_reports_use_the_lakehouse_calendar(spark, lake, tmp_path):
    inpatient_stay = {
        "patient": "p1",
        "encounterclass": "inpatient",
        "total_claim_cost": 10.0,
    }
    encounters = [
        {
            **inpatient_stay,
            "id": "early",
            "start_ts": at("1999-12-01"),
            "stop_ts": at("2000-01-01 08:00"),
        },
        {
            **inpatient_stay,
            "id": "within",
            "start_ts": at("1999-12-31 23:30"),
            "stop_ts": at("2000-03-01"),
        },
    ]
    folder = write_extract(tmp_path, patients=[{"id": "p1"}], encounters=encounters)
    run_full(
        spark, folder, lake, calendar=Calendar(date(1999, 12, 30), date(2000, 1, 2))
    )

    assert to_normalized_rows(lake.read(DIM_DATE))[-1] == (
        date(2000, 1, 2),
        20000102,
        2000,
        1,
        1,
        "January",
        52,
        2,
        1,
        "Sunday",
    )
    assert to_normalized_rows(lake.read(MONTHLY_ENCOUNTERS.table)) == [
        (1999, 12, "December", 1, 10.0, 10.0)
    ]
    assert to_normalized_rows(date_coverage(spark, lake)) == [
        ("before", 1, 10.0),
        ("covered", 1, 10.0),
    ]
    assert [counts for _, *counts in to_normalized_rows(daily_census(spark, lake))] == [
        [0, 0, 1],
        [1, 0, 2],
        [0, 1, 2],
        [0, 0, 1],
    ]


def test_reconciliation_detects_stale_surrogate_keys_after_dimension_rebuild(
    spark, lake, tmp_path
):
    conditions = [
        {"patient": patient_id, "code": "flu"} for patient_id in ("a", "c", "c")
    ]
    folder = write_extract(
        tmp_path, patients=[{"id": "a"}, {"id": "c"}], conditions=conditions
    )
    run_full(spark, folder, lake)
    dim_patient(spark, write_extract(tmp_path, patients=[{"id": "b"}]), lake)
    assert to_normalized_rows(reconcile_facts(lake))[:2] == [
        ("fact_condition", 3, 3, 2),
        ("fact_encounter", 0, 0, 0),
    ]


def test_monthly_totals_include_all_dated_encounters_when_calendar_spans_all_years(
    spark, lake, tmp_path
):
    start_times = [at("1970-01-01"), at("2020-05-05"), at("2044-12-31 23:59"), None]
    encounters = [
        {"id": str(i), "patient": "p1", "start_ts": start_ts}
        for i, start_ts in enumerate(start_times)
    ]
    folder = write_extract(
        tmp_path / "source", patients=[{"id": "p1"}], encounters=encounters
    )
    run_full(spark, folder, lake, calendar=None)
    assert to_normalized_rows(
        lake.read(MONTHLY_ENCOUNTERS.table).selectExpr("sum(total_encounters)")
    ) == [(3,)]


def test_gold_partitions_outside_calendar_years_are_pruned(
    spark, built, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    patients_per_observation(spark, built).explain()
    assert re.search(
        rf"PartitionFilters: .*{YEAR_COLUMN}#\d+ >= 2010.*{YEAR_COLUMN}#\d+ <= 2030",
        capsys.readouterr().out,
    )


def test_relationship_preview_is_sorted_by_encounter_id(spark, built):
    encounter_ids = [
        row.encounter_id
        for row in relationship_preview(spark, built).drop("start_datetime").collect()
    ]
    assert encounter_ids == sorted(encounter_ids)
