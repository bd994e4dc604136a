"""Tests comparing approximate reports against exact counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest

from tests.comparing import to_normalized_rows, run_duckdb_query
from tests.made_up import at, write_extract
from wardlake.reports.costs import PERCENTILES, cost_percentiles
from wardlake.reports.observations import patients_per_observation
from wardlake.specifications import with_dependencies

EXACT_PATIENT_COUNTS_SQL = """
SELECT observation_code, year, count(*), count(DISTINCT patient_id)
FROM (SELECT *, year(observation_datetime) AS year FROM slv_observations)
WHERE year BETWEEN 2010 AND 2030
GROUP BY observation_code, ROLLUP (year)
"""

SORTED_COSTS_SQL = """
SELECT encounter_class, list(total_claim_cost ORDER BY total_claim_cost)
FROM slv_encounters
WHERE total_claim_cost IS NOT NULL
GROUP BY ALL
"""


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write an extract with groups large enough to force the sketches to approximate."""
    patient_ids = [f"p{i}" for i in range(60_000)]
    observations = [
        {"patient": key, "code": "c1", "date_ts": at(f"{2020 + len(key) % 2}-05-01")}
        for key in patient_ids
    ]
    return write_extract(
        tmp_path_factory.mktemp("crowded"),
        patients=[{"id": key} for key in patient_ids],
        observations=observations + observations[:20_000],
        encounters=[
            {"id": key, "patient": key, "total_claim_cost": 1e9 / rank}
            for rank, key in enumerate(patient_ids, 1)
        ],
    )


@pytest.fixture(params=["sample", "odd_rows", "crowded", "no_rows"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_patient_counts_are_within_five_percent(spark, folder):
    estimated = to_normalized_rows(patients_per_observation(spark, folder))
    exact = to_normalized_rows(
        run_duckdb_query(with_dependencies(EXACT_PATIENT_COUNTS_SQL), folder)
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimated_count), (*_, exact_count) in zip(estimated, exact):
        assert estimated_count == pytest.approx(exact_count, rel=0.05)


def test_approx_percentiles_are_actual_costs_within_rank_tolerance(spark, folder):
    costs_by_class = dict(
        to_normalized_rows(
            run_duckdb_query(with_dependencies(SORTED_COSTS_SQL), folder)
        )
    )
    estimated = to_normalized_rows(cost_percentiles(spark, folder))
    assert [row[:2] for row in estimated] == [
        (encounter_class, len(costs))
        for encounter_class, costs in costs_by_class.items()
    ]
    for encounter_class, count, *estimates in estimated:
        costs, tolerance = costs_by_class[encounter_class], 0.001 * count + 1
        for quantile, cost in zip(PERCENTILES.values(), estimates):
            assert cost in costs
            assert (
                bisect_left(costs, cost) + 1 - tolerance
                <= quantile * count
                <= bisect_right(costs, cost) + tolerance
            )
