"""Tests that fact tables are reconciled without any task holding all patients. All records are synthetic."""

import re

import pytest

from tests.comparing import to_normalized_rows
from wardlake.operators.summaries import union_all
from wardlake.plans.cleansing import SILVER
from wardlake.plans.gold import reconcile_facts
from wardlake.plans.star import DIM_PATIENT, FACTS
from wardlake.sources.feeds import (
    CONDITIONS,
    ENCOUNTERS,
    MEDICATIONS,
    OBSERVATIONS,
    PROCEDURES,
)
from wardlake.storage.lakehouse import Lakehouse
from wardlake.storage.tables import Table, no_rows

INCOMPLETE_KEYS = [(None, 4), ("keyless", None), (None, None)]
PATIENT_KEYS = [
    ("hot", 1),
    ("rare", 2),
    ("twice", 3),
    ("twice", 3),
    ("idle", 5),
    *INCOMPLETE_KEYS,
]
FACT_KEYS = {
    CONDITIONS: [("hot", 1), ("hot", 2), ("hot", 2), ("unknown", 1)],
    ENCOUNTERS: [("hot", 1), ("rare", 2)],
    MEDICATIONS: [("rare", 2), *INCOMPLETE_KEYS],
    OBSERVATIONS: [*[("hot", 1)] * 50, ("hot", 2)],
    PROCEDURES: [("twice", 3), ("twice", 3), ("rare", 2)],
}


@pytest.fixture(scope="module")
def damaged_star(spark) -> Lakehouse:
    """Return a lakehouse whose tables have deliberately stale, missing or duplicate keys."""
    lake = Lakehouse.scratch(spark)

    def write_table(table: Table, keys: list[tuple]) -> None:
        df = spark.createDataFrame(keys, "patient_id string, patient_key int")
        lake.overwrite(table, union_all([no_rows(spark, table.columns), df]))

    write_table(DIM_PATIENT, PATIENT_KEYS)
    for feed, fact in FACTS.items():
        for table in (SILVER[feed], fact):
            write_table(table, FACT_KEYS.get(feed, []))
    return lake


def test_all_facts_are_matched_to_patient_dimension_in_one_shuffle(
    damaged_star, at_any_size, capsys
):
    reconcile_facts(damaged_star).explain()
    plan = capsys.readouterr().out
    assert re.findall(r"Broadcast|Sort", plan) == []
    shuffle_keys = [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    ]
    assert shuffle_keys == [["table_name"], ["patient_id", "patient_key"]]


def test_stale_missing_and_duplicate_keys_are_reported_per_fact_table(
    damaged_star, at_any_size
):
    assert to_normalized_rows(reconcile_facts(damaged_star)) == [
        ("fact_condition", 4, 4, 3),
        ("fact_encounter", 2, 2, 0),
        ("fact_immunization", 0, 0, 0),
        ("fact_medication", 4, 4, 3),
        ("fact_observation", 51, 51, 1),
        ("fact_procedure", 5, 3, 0),
    ]
