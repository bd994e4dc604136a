"""Tests that no task holds all patients, even if Spark estimates the table is small. All records are synthetic."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tests.comparing import to_normalized_rows
from tests.made_up import write_extract
from wardlake.operators import joins, sparse_joins
from wardlake.plans import gold
from wardlake.storage.lakehouse import Lakehouse
from wardlake.storage.scratch import materialize

NUM_KEYS = 20_000


@pytest.fixture
def plan_of(capsys) -> Callable[[DataFrame], str]:
    def capture_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def listings(monkeypatch) -> list[DataFrame]:
    """Capture each DataFrame of missing keys before it is materialized."""
    captured_dfs = []

    def materialize_spy(df, label):
        captured_dfs.append(df)
        return materialize(df, label)

    monkeypatch.setattr(sparse_joins, "materialize", materialize_spy)
    return captured_dfs


@pytest.mark.parametrize(
    ("per_task", "join"),
    [(NUM_KEYS, "BroadcastHashJoin"), (NUM_KEYS - 1, "ShuffledHashJoin")],
)
def test_narrow_table_is_broadcast_only_within_per_task_row_limit(
    spark, monkeypatch, plan_of, per_task, join
):
    monkeypatch.setattr(joins, "HASHED_ROWS_PER_TASK", per_task)
    lookup_df = spark.range(NUM_KEYS).selectExpr("id", "id + 1 AS number")
    assert joins.fits_broadcast(lookup_df)
    result_df = joins.lookup(spark.range(-2, 2), lookup_df, "id", narrow=True)
    assert re.findall(r"\w+Join", plan_of(result_df)) == [join]
    assert to_normalized_rows(result_df) == [(0, 1), (1, 2)]


def test_large_key_set_is_partitioned_and_joined_to_distinct_foreign_keys(
    spark, monkeypatch, plan_of, listings
):
    monkeypatch.setattr(joins, "HASHED_ROWS_PER_TASK", NUM_KEYS // 10)
    known_keys_df = spark.range(NUM_KEYS)
    assert joins.fits_broadcast(known_keys_df)
    df = spark.createDataFrame(
        enumerate([7, 7, -1, -1, NUM_KEYS, None]), "line int, id long"
    )
    flagged_df = sparse_joins.flag_missing_keys(df, known_keys_df, "id", "missing", df)
    assert [row.missing for row in flagged_df.orderBy("line").collect()] == [
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    (plan,) = map(plan_of, listings)
    assert re.findall(r"\w+Join|HashAggregate", plan) == [
        "ShuffledHashJoin",
        "HashAggregate",
        "HashAggregate",
    ]
    assert listings[0].rdd.getNumPartitions() == 10


def test_star_schema_build_does_not_broadcast_large_patient_table(
    spark, lake, tmp_path, monkeypatch, plan_of
):
    patient_ids = ["p0", "p0", "p29", "P0", "unknown", None]
    clinical_records = [
        {"patient": patient_id, "code": "flu"} for patient_id in patient_ids
    ]
    extract_dir = write_extract(
        tmp_path / "records",
        patients=[{"id": f"p{i % 30}"} for i in range(40)],
        encounters=[
            {"id": f"e{i}", "patient": patient_id}
            for i, patient_id in enumerate(patient_ids)
        ],
        **dict.fromkeys(
            [
                "conditions",
                "medications",
                "observations",
                "procedures",
                "immunizations",
            ],
            clinical_records,
        ),
    )
    original_overwrite = Lakehouse.overwrite
    written_dfs = {}

    def overwrite_spy(lakehouse, table, df):
        written_dfs[table.name] = df
        return original_overwrite(lakehouse, table, df)

    monkeypatch.setattr(Lakehouse, "overwrite", overwrite_spy)
    monkeypatch.setattr(joins, "HASHED_ROWS_PER_TASK", 10)
    monkeypatch.setattr(joins, "REPEATED_BROADCAST_BYTES", 0)

    reconciliation_df = gold.check_gold_integrity(spark, extract_dir, lake)
    assert to_normalized_rows(reconciliation_df) == sorted(
        (fact.name, 3, 3, 0) for fact in gold.FACTS.values()
    )
    for feed, fact in gold.FACTS.items():
        assert [
            path
            for path in written_dfs[f"slv_{feed.name}"].inputFiles()
            if "slv_patients" in path
        ] == []
        assert re.findall(r"\w+Join", plan_of(written_dfs[fact.name])) == [
            "ShuffledHashJoin"
        ]
