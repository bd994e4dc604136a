"""Tests that facts are streamed through the surrogate key join with a large dimension. All records are synthetic."""

import re
from collections.abc import Callable

import pytest

from tests.comparing import to_normalized_rows
from tests.made_up import write_extract
from wardlake.plans import gold
from wardlake.storage.lakehouse import Lakehouse

REFERENCED_IDS = [*["hot"] * 6, "rare", "unknown", None]


@pytest.fixture(scope="module")
def records(tmp_path_factory) -> str:
    clinical_rows = [
        {"patient": patient_id, "code": "flu"} for patient_id in REFERENCED_IDS
    ]
    return write_extract(
        tmp_path_factory.mktemp("records"),
        patients=[{"id": "hot"}, {"id": "hot"}, {"id": "rare"}],
        encounters=[
            {"id": f"e{i}", "patient": patient_id}
            for i, patient_id in enumerate(REFERENCED_IDS)
        ],
        **dict.fromkeys(
            [
                "conditions",
                "medications",
                "observations",
                "procedures",
                "immunizations",
            ],
            clinical_rows,
        ),
    )


@pytest.fixture
def streamed_facts(monkeypatch, capsys) -> Callable[[], set[str]]:
    """Return a callable naming the facts written so far via a shuffled hash join built on patients, with no sort."""
    original_overwrite = Lakehouse.overwrite
    written_dfs = {}

    def overwrite_spy(lake, table, df):
        written_dfs[table.name] = df
        return original_overwrite(lake, table, df)

    def is_streamed(df) -> bool:
        df.explain()
        plan = capsys.readouterr().out
        return "Sort [" not in plan and bool(
            re.search("ShuffledHashJoin.*BuildRight", plan)
        )

    monkeypatch.setattr(Lakehouse, "overwrite", overwrite_spy)
    return lambda: {
        name
        for name, df in written_dfs.items()
        if name.startswith("fact_") and is_streamed(df)
    }


def test_observation_key_lookup_avoids_sort(
    spark, lake, records, as_if_large, streamed_facts
):
    key_counts_df = (
        gold.fact_observation(spark, records, lake)
        .groupBy("patient_id", "patient_key")
        .count()
    )
    assert to_normalized_rows(key_counts_df) == [("hot", 1, 6), ("rare", 2, 1)]
    assert streamed_facts() == {"fact_observation"}


def test_hash_joined_facts_pass_reconciliation(
    spark, lake, records, as_if_large, streamed_facts
):
    fact_names = {table.name for table in gold.FACTS.values()}
    assert to_normalized_rows(gold.check_gold_integrity(spark, records, lake)) == [
        (name, 7, 7, 0) for name in sorted(fact_names)
    ]
    assert streamed_facts() == fact_names


def test_full_star_schema_build_does_not_sort_facts(
    spark, lake, records, as_if_large, streamed_facts
):
    fact_names = {table.name for table in gold.FACTS.values()}
    counts = dict(to_normalized_rows(gold.build_gold_layer(spark, records, lake)))
    assert counts == {
        "dim_patient": 2,
        "dim_date": 7670,
        **dict.fromkeys(fact_names, 7),
    }
    assert streamed_facts() == fact_names
