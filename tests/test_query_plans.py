"""Tests for the query plan properties required to scale to large tables."""

import re

import pytest

from tests.specified import REPORTS
from wardlake.operators.cooccurrence import (
    ITEMS_PER_BLOCK,
    build_block_pairs,
    count_cooccurrences,
)
from wardlake.operators.timelines import SUM, with_event_aggregates
from wardlake.plans.silver import deduplicated_observations
from wardlake.reports import kpis, observations
from wardlake.storage.lakehouse import Lakehouse


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_avoid_superlinear_and_single_task_operators(
    spark, odd_rows, as_if_large, plan_of, name
):
    plan = plan_of(REPORTS[name](spark, odd_rows))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|Python|InArrow", plan
    )
    for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "Aggregate(keys=[], functions=[partial_" in child_node
    for join in re.findall("BroadcastHashJoin.*", plan):
        assert re.search(r"\[_word#", join), "only Bloom filters have a fixed size"


def test_top_n_report_prunes_columns_and_avoids_global_sort(
    spark, small_sample, plan_of
):
    plan = plan_of(kpis.top_medications(spark, small_sample))
    assert "ReadSchema: struct<patient:string,code:string,description:string>" in plan
    assert "ReadSchema: struct<id:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_deduplication_uses_partial_aggregation_and_prunes_columns(
    spark, small_sample, plan_of
):
    plan = plan_of(kpis.top_patients_by_encounters(spark, small_sample))
    assert "partial_max(struct(" in plan
    assert (
        "struct<id:string,start_ts:timestamp,stop_ts:timestamp,patient:string,batch_id:string>"
        in plan
    )


def test_date_range_filter_is_pushed_down_to_scan(
    spark, small_sample, at_any_size, plan_of
):
    plan = plan_of(observations.patients_per_observation(spark, small_sample))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date_ts.*LessThan\(date_ts", plan
    )
    assert "ReadSchema: struct<date_ts:timestamp,patient:string,code:string>" in plan


def test_idempotent_write_scans_observations_twice(
    spark, odd_rows, as_if_large, plan_of, monkeypatch
):
    monkeypatch.setattr(Lakehouse, "overwrite", lambda lake, table, df: df)
    assert (
        len(
            re.findall(
                "FileScan.*raw_observations",
                plan_of(deduplicated_observations(spark, odd_rows)),
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    "report", [observations.value_statistics, observations.patients_per_observation]
)
def test_only_candidate_orphans_are_shuffled_by_patient(
    spark, odd_rows, as_if_large, plan_of, report
):
    shuffles = re.findall(
        r"(?s)Exchange hashpartitioning\(patient_id.*?FileScan[^\n]*",
        plan_of(report(spark, odd_rows)),
    )
    assert all(
        "_bits" in subplan for subplan in shuffles if "raw_observations" in subplan
    )


def test_large_basket_pairs_are_distributed_across_partitions(spark):
    df = spark.range(5 * ITEMS_PER_BLOCK).selectExpr("'wide' AS basket", "id AS item")
    assert (
        build_block_pairs(df, "basket", "item")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 4
    )
    assert (
        count_cooccurrences(df, "basket", "item").count()
        == 5 * ITEMS_PER_BLOCK * (5 * ITEMS_PER_BLOCK + 1) // 2
    )


def test_event_aggregation_shuffles_once_without_hot_keys(spark, as_if_large, plan_of):
    df = spark.range(100).selectExpr("id % 50 AS key", "timestamp_seconds(id) AS at")
    events_df = df.selectExpr("*", "1 AS total")
    result_df = with_event_aggregates(
        df,
        events_df,
        ["key"],
        row_time="at",
        event_time="at",
        values={"total": SUM},
        is_hot=None,
    )
    assert plan_of(result_df).count("Exchange") == 1
