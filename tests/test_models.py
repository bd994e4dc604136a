"""Tests for model accuracy on held-out encounters, data leakage, and handling of minimal or edge-case data."""

import math
import random
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_tables_equal, to_normalized_rows, run_duckdb_query
from tests.made_up import at, write_extract
from wardlake.models.claim_cost import expected_costs
from wardlake.models.readmission import readmission_risks
from wardlake.models.segments import USAGE_COLUMNS, usage_segments
from wardlake.specifications import load_specification, with_dependencies

RECENT_TIMESTAMP = at("2024-01-01")

ENCOUNTER_CLASSES = "inpatient ambulatory wellness outpatient urgentcare emergency virtual home snf hospice".split()


def as_pandas(df, index: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(index).sort_index()


def copy_with_modified_encounters(source_dir: str, target_dir: Path, transform) -> str:
    patients = pq.read_table(f"{source_dir}/raw_patients.parquet").to_pylist()
    encounters = pq.read_table(f"{source_dir}/raw_encounters.parquet").to_pylist()
    return write_extract(
        target_dir, patients=patients, encounters=transform(encounters)
    )


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    """Write a synthetic extract with known signals, plus some outliers and nulls.

    Cost depends on encounter class and duration, and only elderly patients are readmitted.
    """
    rng = random.Random(1)
    patients, encounters = [], []
    for i in range(1_200):
        is_elderly = i % 2 == 0
        first_start = at("2019-01-01") + timedelta(days=2 * i)
        patients.append(
            {"id": f"p{i}", "birthdate": date(1940 if is_elderly else 1995, 1, 1)}
        )
        for visit, encounter_class in enumerate(
            [rng.choice(ENCOUNTER_CLASSES[1:]), *["inpatient"] * (1 + is_elderly)]
        ):
            start = first_start + timedelta(days=10 * visit)
            hours = rng.randrange(1, 100)
            cost = (
                50.0
                * 2 ** ENCOUNTER_CLASSES.index(encounter_class)
                * math.sqrt(1 + hours)
            )
            timestamps = {"start_ts": start, "stop_ts": start + timedelta(hours=hours)}
            keys = {"id": f"{i}/{visit}", "patient": f"p{i}"}
            encounters.append(
                {
                    **keys,
                    **timestamps,
                    "encounterclass": encounter_class,
                    "total_claim_cost": cost,
                }
            )
    for row in rng.sample(encounters, 12):
        row |= rng.choice(
            [
                {"stop_ts": None},
                {"stop_ts": at("2099-12-31")},
                {"total_claim_cost": 2e7},
            ]
        )
    patients[0]["birthdate"], patients[-1]["birthdate"] = None, date(1, 1, 1)
    return write_extract(
        tmp_path_factory.mktemp("planted"), patients=patients, encounters=encounters
    )


def test_cost_model_recovers_synthetic_prices_for_every_class(spark, planted):
    scored = as_pandas(expected_costs(spark, planted), "encounter_id")
    assert (scored.predicted_cost / scored.total_claim_cost).between(
        0.8, 1.25
    ).mean() >= 0.95


def test_cost_model_handles_high_cardinality_classes_and_codes(spark, tmp_path):
    rng = random.Random(2)
    class_factors, code_factors = (
        [math.exp(rng.gauss(3, 0.8)) for _ in range(count)] for count in (90, 1_200)
    )
    encounters = []
    for i in range(20_000):
        encounter_class = rng.randrange(len(class_factors))
        code = rng.randrange(len(code_factors))
        keys = {
            "id": str(i),
            "patient": "p1",
            "encounterclass": str(encounter_class),
            "code": str(code),
        }
        start = RECENT_TIMESTAMP + timedelta(days=1 if i % 10 == 0 else -1)
        encounters.append(
            {
                **keys,
                "start_ts": start,
                "total_claim_cost": class_factors[encounter_class] * code_factors[code],
            }
        )

    claims = pd.DataFrame(encounters)
    medians = (
        claims[claims.start_ts < RECENT_TIMESTAMP]
        .groupby("encounterclass")
        .total_claim_cost.median()
    )
    baseline_error = (
        (claims.encounterclass.map(medians) - claims.total_claim_cost).abs().median()
    )
    scored = expected_costs(
        spark, write_extract(tmp_path, patients=[{"id": "p1"}], encounters=encounters)
    ).toPandas()
    assert (
        scored.predicted_cost - scored.total_claim_cost
    ).abs().median() <= 0.3 * baseline_error


def test_readmission_model_recovers_synthetic_age_effect(spark, planted):
    first_stays = as_pandas(
        readmission_risks(spark, planted).where("encounter_id LIKE '%/1'"),
        "encounter_id",
    )
    risks = first_stays.groupby("readmitted").risk
    assert risks.quantile(0.05)[True] > risks.quantile(0.95)[False]


def test_cost_model_outperforms_class_median_baseline(spark, sample):
    claims = (
        run_duckdb_query(load_specification("slv_encounters"), sample)
        .to_pandas()
        .query("total_claim_cost > 0")
    )
    claims = claims.fillna({"encounter_class": "none"}).set_index("encounter_id")
    train = claims[claims.start_datetime < RECENT_TIMESTAMP]
    holdout = claims[claims.start_datetime >= RECENT_TIMESTAMP]
    medians = holdout.encounter_class.map(
        train.groupby("encounter_class").total_claim_cost.median()
    )
    baseline_error = (
        (medians.fillna(train.total_claim_cost.median()) - holdout.total_claim_cost)
        .abs()
        .median()
    )

    scored = as_pandas(expected_costs(spark, sample), "encounter_id")
    assert scored.total_claim_cost.equals(holdout.total_claim_cost.sort_index())
    assert (
        scored.predicted_cost - scored.total_claim_cost
    ).abs().median() <= 0.6 * baseline_error


def test_holdout_amounts_do_not_leak_into_cost_predictions(
    spark, small_sample, tmp_path
):
    def inflate_holdout_amounts(encounters):
        amount_columns = ("base_encounter_cost", "total_claim_cost", "payer_coverage")
        return [
            (
                row | {name: 7 * row[name] for name in amount_columns if row[name]}
                if row["start_ts"] and row["start_ts"] >= RECENT_TIMESTAMP
                else row
            )
            for row in encounters
        ]

    before = as_pandas(expected_costs(spark, small_sample), "encounter_id")
    after = as_pandas(
        expected_costs(
            spark,
            copy_with_modified_encounters(
                small_sample, tmp_path, inflate_holdout_amounts
            ),
        ),
        "encounter_id",
    )
    assert np.allclose(after.total_claim_cost, 7 * before.total_claim_cost)
    assert np.allclose(after.predicted_cost, before.predicted_cost, rtol=1e-9)


def test_cost_predictions_are_finite_and_positive_for_edge_cases(
    spark, odd_rows, as_if_large
):
    predictions = as_pandas(
        expected_costs(spark, odd_rows), "encounter_id"
    ).predicted_cost
    assert len(predictions) > 10
    assert predictions.between(0, math.inf, inclusive="neither").all()


@pytest.mark.parametrize(
    ("seen", "expected"),
    [([], None), ([math.nan, math.inf], None), ([50.0, 50.0, -1.0], 50.0)],
)
def test_cost_model_handles_minimal_training_data(spark, tmp_path, seen, expected):
    encounters = [
        {
            "id": "recent",
            "patient": "p1",
            "start_ts": RECENT_TIMESTAMP,
            "total_claim_cost": 9.0,
        }
    ]
    for i, cost in enumerate(seen):
        encounters.append(
            {
                "id": f"e{i}",
                "patient": "p1",
                "start_ts": at("2020-01-01"),
                "total_claim_cost": cost,
            }
        )
    scored_df = expected_costs(
        spark, write_extract(tmp_path, patients=[{"id": "p1"}], encounters=encounters)
    )
    assert to_normalized_rows(scored_df) == [("recent", 9.0, pytest.approx(expected))]


def test_readmission_model_ranks_readmitted_stays_higher(spark, large_sample):
    scored = as_pandas(readmission_risks(spark, large_sample), "encounter_id")
    positive_scores = scored.risk[scored.readmitted].to_numpy()
    negative_scores = scored.risk[~scored.readmitted].to_numpy()
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.7
    assert scored.risk.mean() == pytest.approx(scored.readmitted.mean(), abs=0.05)


def test_post_discharge_events_do_not_leak_into_risk_scores(spark, sample, tmp_path):
    admission_time = at("2025-01-01")

    def add_admission_per_patient(encounters):
        stay = {
            "encounterclass": "inpatient",
            "start_ts": admission_time,
            "stop_ts": admission_time,
        }
        patient_ids = {row["patient"] for row in encounters}
        return encounters + [
            {**stay, "id": f"new {patient_id}", "patient": patient_id}
            for patient_id in patient_ids
        ]

    stays = run_duckdb_query(load_specification("inpatient_stays"), sample).to_pandas()
    discharged_ids = stays.encounter_id[
        stays.discharged.between(RECENT_TIMESTAMP, admission_time)
    ]
    before = as_pandas(readmission_risks(spark, sample), "encounter_id").loc[
        discharged_ids
    ]
    modified_dir = copy_with_modified_encounters(
        sample, tmp_path, add_admission_per_patient
    )
    after = as_pandas(readmission_risks(spark, modified_dir), "encounter_id").loc[
        discharged_ids
    ]
    assert after.readmitted.sum() > before.readmitted.sum()
    assert np.allclose(after.risk, before.risk, rtol=1e-9)


def test_readmission_model_labels_and_scores_all_recent_edge_case_stays(
    spark, odd_rows, as_if_large
):
    scored_df = readmission_risks(spark, odd_rows).where("risk BETWEEN 0 AND 1")
    outcomes_query = "SELECT encounter_id, readmitted FROM readmissions WHERE discharged >= '2024-01-01'"
    assert_tables_equal(
        scored_df.drop("risk"),
        run_duckdb_query(with_dependencies(outcomes_query), odd_rows),
    )


@pytest.mark.parametrize("days", [[], ["2020-01-01"], ["2020-01-01", "2020-01-10"]])
def test_readmission_model_handles_minimal_training_data(spark, tmp_path, days):
    stays = [
        {
            "id": day,
            "patient": "p1",
            "encounterclass": "inpatient",
            "start_ts": at(day),
            "stop_ts": at(day),
        }
        for day in [*days, "2024-06-01"]
    ]
    extract_dir = write_extract(tmp_path, patients=[{"id": "p1"}], encounters=stays)
    [(_, readmitted, risk)] = to_normalized_rows(readmission_risks(spark, extract_dir))
    assert not readmitted
    assert 0 < risk < 1


def test_segments_are_compact_and_ordered_by_utilization(spark, sample):
    segments_df = usage_segments(spark, sample)
    expected_counts = run_duckdb_query(
        load_specification("patient_summary"), sample
    ).select(["patient_id", *USAGE_COLUMNS])
    assert_tables_equal(segments_df.drop("segment"), expected_counts)

    patients = as_pandas(segments_df, "patient_id")
    features = np.log1p(patients[list(USAGE_COLUMNS)].to_numpy())
    centroids = np.array(
        [features[patients.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == patients.segment).mean() >= 0.95
    assert ((features - centroids[patients.segment]) ** 2).sum() <= 0.25 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    assert (np.diff(centroids.sum(axis=1)) > 0).all()


def test_all_edge_case_patients_are_assigned_a_segment(spark, odd_rows, as_if_large):
    segments_df = usage_segments(spark, odd_rows)
    expected_counts = run_duckdb_query(
        load_specification("patient_summary"), odd_rows
    ).select(["patient_id", *USAGE_COLUMNS])
    assert_tables_equal(segments_df.drop("segment"), expected_counts)
    assert to_normalized_rows(segments_df.select("segment").distinct()) == [
        (segment,) for segment in range(5)
    ]


def test_few_distinct_usage_profiles_yield_fewer_segments(spark, tmp_path):
    conditions = [
        {"patient": "c", "code": "flu"},
        {"patient": "b"},
        {"patient": "nobody", "code": "flu"},
    ]
    extract_dir = write_extract(
        tmp_path,
        patients=[{"id": patient_id} for patient_id in "aabc "],
        conditions=conditions,
    )
    assert to_normalized_rows(
        usage_segments(spark, extract_dir).select("patient_id", "segment")
    ) == [("a", 0), ("b", 0), ("c", 1)]


@pytest.mark.parametrize("model", [expected_costs, readmission_risks, usage_segments])
def test_models_return_no_rows_for_empty_input(spark, no_rows, model):
    assert model(spark, no_rows).isEmpty()
