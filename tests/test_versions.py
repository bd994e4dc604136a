"""Tests that deduplication sorts a bounded number of rows per task as tables grow. All records are synthetic."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparing import to_normalized_rows
from tests.made_up import write_extract
from wardlake.operators import versions
from wardlake.plans import gold
from wardlake.plans.cleansing import SILVER
from wardlake.sources.feeds import ENCOUNTERS

ROWS_PER_TASK = 100
NUM_IDS = 900


@pytest.fixture(autouse=True)
def small_tasks(as_if_large, monkeypatch) -> None:
    monkeypatch.setattr(versions, "SORTED_ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def sorted_before_shuffle(capsys) -> Callable[[DataFrame], list[str]]:
    """Return a helper that extracts the physical plan fragment between each pre-shuffle sort and its source."""

    def find_pre_shuffle_sorts(df: DataFrame) -> list[str]:
        df.explain()
        return re.findall(
            r"(?s)Sort \[((?:(?!Exchange).)*?)Range", capsys.readouterr().out
        )

    return find_pre_shuffle_sorts


def max_partition_size(df: DataFrame, partition_expr: str) -> int:
    return (
        df.selectExpr(f"{partition_expr} AS part")
        .groupBy("part")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


@pytest.mark.parametrize("keys", [600, 2_400])
def test_rows_sorted_per_task_stay_bounded_as_table_grows(
    spark, sorted_before_shuffle, keys
):
    df = spark.range(0, 2 * keys, numPartitions=1).selectExpr(
        f"id % {keys} AS key", "id AS version"
    )
    latest_df = versions.get_latest_records(df, ["key"], ["version"])
    assert sorted_before_shuffle(latest_df) == []
    assert 2 * max_partition_size(latest_df, "spark_partition_id()") < 2 * ROWS_PER_TASK
    assert dict(latest_df.collect()) == {key: keys + key for key in range(keys)}


def test_only_hot_keys_are_reduced_before_the_shuffle(spark, sorted_before_shuffle):
    key_expr = "CASE WHEN id < 200 THEN id WHEN id < 600 THEN -1 END"
    df = spark.range(0, 1_000, numPartitions=4).selectExpr(
        f"{key_expr} AS key", "id AS version"
    )
    latest_df = versions.get_latest_records(df, ["key"], ["version"])
    assert [
        bool(re.search("Filter xxhash64", fragment))
        for fragment in sorted_before_shuffle(latest_df)
    ] == [True]
    latest_rows = [tuple(row) for row in latest_df.orderBy("version").collect()]
    assert latest_rows == [*[(i, i) for i in range(200)], (-1, 599), (None, 999)]


def test_gold_build_deduplicates_encounters_in_bounded_partitions(
    spark, lake, tmp_path
):
    encounters = [
        {"id": f"e{i}", "patient": "p1", "code": "first"} for i in range(NUM_IDS)
    ]
    corrections = [
        {**encounter, "code": "corrected", "batch_id": "b2"}
        for encounter in encounters[:50]
    ]
    source_dir = write_extract(
        tmp_path / "records",
        patients=[{"id": "p1"}],
        encounters=[*corrections, *encounters],
    )

    assert (
        dict(to_normalized_rows(gold.build_gold_layer(spark, source_dir, lake)))[
            "fact_encounter"
        ]
        == NUM_IDS
    )
    code_counts_df = lake.read(gold.FACTS[ENCOUNTERS]).groupBy("encounter_code").count()
    assert to_normalized_rows(code_counts_df) == [
        ("corrected", 50),
        ("first", NUM_IDS - 50),
    ]
    assert (
        max_partition_size(lake.read(SILVER[ENCOUNTERS]), "input_file_name()")
        < 2 * ROWS_PER_TASK
    )


def test_encounters_with_hot_key_reconcile_and_partitions_stay_bounded(
    spark, lake, tmp_path
):
    encounters = [{"id": f"e{i}", "patient": "p1"} for i in range(NUM_IDS)]
    orphans = [
        {**encounter, "patient": "unknown", "batch_id": "b2"}
        for encounter in encounters[:50]
    ]
    blank_id_rows = [{"id": "", "patient": "p1", "code": f"{i:03}"} for i in range(500)]
    source_dir = write_extract(
        tmp_path / "records",
        patients=[{"id": "p1"}],
        encounters=[*orphans, *blank_id_rows, *encounters],
    )

    expected_count = NUM_IDS - len(orphans) + 1
    reconciliation_df = gold.check_gold_integrity(spark, source_dir, lake)
    assert to_normalized_rows(
        reconciliation_df.filter("records + silver_records > 0")
    ) == [("fact_encounter", expected_count, expected_count, 0)]
    silver_df = lake.read(SILVER[ENCOUNTERS])
    assert to_normalized_rows(
        silver_df.filter("encounter_id = ''").select("encounter_code")
    ) == [("499",)]
    assert max_partition_size(silver_df, "input_file_name()") < 2 * ROWS_PER_TASK
