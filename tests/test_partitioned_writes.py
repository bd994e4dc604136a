"""Tests that partitioned writes stream rows to their files without buffering them first. All records are synthetic."""

import time
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.comparing import to_normalized_rows
from tests.made_up import at, write_extract
from wardlake.plans import gold
from wardlake.plans.bronze import load_feed, records_per_delivery
from wardlake.sources.csv_files import CsvFiles
from wardlake.sources.extracts import ExtractSource
from wardlake.sources.feeds import OBSERVATIONS

NUM_RECORDS = 30_000


@pytest.fixture(scope="module")
def observed(tmp_path_factory) -> str:
    observations = [
        {"patient": "p1", "date_ts": at(f"202{i}-05-01"), "batch_id": f"b{i}"}
        for i in (1, 2)
    ]
    extract_dir = tmp_path_factory.mktemp("observed")
    return write_extract(
        extract_dir,
        patients=[{"id": "p1"}],
        observations=observations * (NUM_RECORDS // 2),
    )


def require_streaming_write(df: DataFrame, output_dir: Path) -> DataFrame:
    """Coalesce to one task that fails unless two part files appear in `output_dir` before its input is exhausted."""

    def yield_and_await_part_files(batches):
        yield from batches
        deadline = time.monotonic() + 20
        while len(list(output_dir.rglob("part-*"))) < 2:
            if time.monotonic() > deadline:
                raise TimeoutError("The task holds its rows back")
            time.sleep(0.05)

    return df.coalesce(1).mapInArrow(yield_and_await_part_files, df.schema)


def test_bronze_load_streams_rows_and_restores_session_config(
    spark, lake, tmp_path, observed
):
    source_df = require_streaming_write(
        ExtractSource(spark, observed).read(OBSERVATIONS), tmp_path
    )
    bronze_df = load_feed(lake, OBSERVATIONS, source_df)
    assert to_normalized_rows(records_per_delivery(bronze_df)) == [
        ("b1", NUM_RECORDS // 2, 1),
        ("b2", NUM_RECORDS // 2, 1),
    ]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.fixture
def watched_fact(monkeypatch, tmp_path) -> None:
    original_with_patient_key = gold.with_patient_key
    output_dir = tmp_path / "lake/gold/fact_observation"

    def with_streaming_check(df: DataFrame, *args, **kwargs) -> DataFrame:
        fact_df = original_with_patient_key(df, *args, **kwargs)
        return (
            require_streaming_write(fact_df, output_dir)
            if "observation_code" in df.columns
            else fact_df
        )

    monkeypatch.setattr(gold, "with_patient_key", with_streaming_check)


def test_fact_table_is_partitioned_by_year_without_buffering(
    spark, lake, observed, watched_fact
):
    assert gold.fact_observation(spark, observed, lake).count() == NUM_RECORDS
    assert (
        lake.read(gold.FACTS[OBSERVATIONS], range(2021, 2022)).count()
        == NUM_RECORDS // 2
    )


def test_facts_written_without_buffering_reconcile(spark, lake, observed, watched_fact):
    assert ("fact_observation", NUM_RECORDS, NUM_RECORDS, 0) in to_normalized_rows(
        gold.check_gold_integrity(spark, observed, lake)
    )


def test_gold_layer_build_does_not_buffer_fact_rows(
    spark, lake, observed, watched_fact
):
    assert ("fact_observation", NUM_RECORDS) in to_normalized_rows(
        gold.build_gold_layer(spark, observed, lake)
    )


def test_multi_batch_csv_export_does_not_buffer_rows(spark, tmp_path, observed):
    csv_source = CsvFiles(spark, str(tmp_path))
    csv_source.write(
        OBSERVATIONS,
        require_streaming_write(
            ExtractSource(spark, observed).read(OBSERVATIONS), tmp_path
        ),
    )
    assert to_normalized_rows(records_per_delivery(csv_source.read(OBSERVATIONS))) == [
        ("b1", NUM_RECORDS // 2, 1),
        ("b2", NUM_RECORDS // 2, 1),
    ]
