"""Streaming tests. `odd_rows` is shuffled across three files, so one file per trigger yields out-of-order versions."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import (
    assert_matches_reference_sql,
    assert_tables_equal,
    to_normalized_rows,
)
from tests.made_up import BATCH_IDS, at, write_extract
from tests.stopping import run_with_interruptions
from wardlake.incremental.merging import get_silver_log
from wardlake.operators.skew import find_hot_keys
from wardlake.plans.bronze import BRONZE, with_audit_columns
from wardlake.sources.csv_files import CsvFiles
from wardlake.sources.extracts import ExtractSource
from wardlake.sources.feeds import ENCOUNTERS, OBSERVATIONS
from wardlake.storage.change_log import ADDED
from wardlake.storage.lakehouse import WriterKind
from wardlake.streaming.encounters import keep_monthly_cost, keep_silver_encounters
from wardlake.streaming.ingest import ingest_feed
from wardlake.streaming.monitoring import keep_daily_observation_counts


@pytest.fixture(autouse=True)
def frequent_snapshots(monkeypatch):
    monkeypatch.setattr("wardlake.storage.change_log.FOLD_STEPS", 2)


@pytest.fixture
def file_by_file(spark, odd_rows) -> ExtractSource:
    return ExtractSource(spark, odd_rows, bytes_per_trigger=1)


def test_files_are_ingested_exactly_once_across_restarts_and_failure(
    spark, lake, odd_rows, tmp_path
):
    extract_source = ExtractSource(spark, odd_rows)
    csv_source = CsvFiles(
        spark, str(tmp_path / "files"), line_breaks=True, bytes_per_trigger=60_000
    )
    csv_source.write(OBSERVATIONS, extract_source.read(OBSERVATIONS, BATCH_IDS[-1]))
    ingest_feed(spark, csv_source, lake)

    for batch_id in BATCH_IDS[:-1]:
        csv_source.write(OBSERVATIONS, extract_source.read(OBSERVATIONS, batch_id))
    bad_header_file = tmp_path / "files/observations/batch_id=007/late.csv"
    bad_header_file.write_text(",".join(reversed(OBSERVATIONS.header)))
    with pytest.raises(Exception, match="late.csv"):
        ingest_feed(spark, csv_source, lake)
    bad_header_file.write_text(",".join(OBSERVATIONS.header))
    ingest_feed(spark, csv_source, lake)
    bronze_df = ingest_feed(spark, csv_source, lake)

    columns = [*OBSERVATIONS.columns, "_batch_id", "_record_hash"]
    expected_df = with_audit_columns(
        OBSERVATIONS, extract_source.read(OBSERVATIONS).replace("", None)
    ).select(*columns)
    assert_tables_equal(bronze_df.select(*columns), expected_df)
    assert_tables_equal(
        spark.table(lake.catalog_name(BRONZE[OBSERVATIONS])).select(*columns),
        expected_df,
    )


def test_encounters_and_monthly_cost_recover_from_interruptions(
    spark, lake, odd_rows, file_by_file, at_any_size
):
    failure_points = [
        ("slv_encounters", 1),
        ("monthly_cost_by_type", 1),
        ("monthly_cost_by_type", 2),
    ]
    mart_df = run_with_interruptions(
        lambda: keep_monthly_cost(spark, file_by_file, lake), *failure_points
    )
    assert_matches_reference_sql(mart_df, "monthly_cost_by_type", odd_rows)
    assert_matches_reference_sql(
        keep_silver_encounters(spark, file_by_file, lake), "slv_encounters", odd_rows
    )


def test_mart_added_later_is_backfilled(spark, lake, odd_rows, file_by_file):
    assert_matches_reference_sql(
        keep_silver_encounters(spark, file_by_file, lake), "slv_encounters", odd_rows
    )
    assert_matches_reference_sql(
        keep_monthly_cost(spark, file_by_file, lake), "monthly_cost_by_type", odd_rows
    )


def test_daily_counts_recover_from_interruptions(
    spark, lake, odd_rows, file_by_file, at_any_size
):
    failure_points = [("daily_observation_counts", 0), ("daily_observation_counts", 2)]
    counts_df = run_with_interruptions(
        lambda: keep_daily_observation_counts(spark, file_by_file, lake),
        *failure_points,
    )
    assert_matches_reference_sql(counts_df, "daily_observation_counts", odd_rows)


def test_hot_patient_key_is_detected_in_later_micro_batch(
    spark, lake, tmp_path, as_if_large, monkeypatch
):
    for patient, num_rows in [("p1", 1), ("unknown", 20)]:
        observations = [{"date_ts": at("2020-01-01"), "patient": patient}] * num_rows
        source_dir = write_extract(
            tmp_path / "source", patients=[{"id": "p1"}], observations=observations
        )
    skew_detected = []

    def spy_find_hot_keys(df, keys):
        is_hot = find_hot_keys(df, keys)
        if keys == ["patient"]:
            skew_detected.append(is_hot is not None)
        return is_hot

    monkeypatch.setattr("wardlake.operators.joins.find_hot_keys", spy_find_hot_keys)
    counts_df = keep_daily_observation_counts(
        spark, ExtractSource(spark, source_dir, bytes_per_trigger=1), lake
    )
    assert to_normalized_rows(counts_df.select("records", "orphans")) == [(21, 20)]
    assert sorted(skew_detected) == [False, True]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (keep_silver_encounters, "slv_encounters"),
        (keep_daily_observation_counts, "daily_observation_counts"),
    ],
)
def test_replay_of_written_but_uncheckpointed_micro_batch_is_idempotent(
    spark, lake, odd_rows, file_by_file, monkeypatch, job, name
):
    def fail_after_second_step(log):
        if log.steps == 2:
            raise RuntimeError("planned stop")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="planned stop"):
        patch.setattr(
            "wardlake.storage.change_log.ChangeLog.publish", fail_after_second_step
        )
        job(spark, file_by_file, lake)
    assert_matches_reference_sql(job(spark, file_by_file, lake), name, odd_rows)


def test_orphan_encounter_is_loaded_when_its_patient_arrives(spark, lake, tmp_path):
    source_dir = write_extract(tmp_path, encounters=[{"id": "early", "patient": "p1"}])
    assert keep_silver_encounters(spark, source_dir, lake).isEmpty()
    patients_dir = write_extract(tmp_path / "elsewhere", patients=[{"id": "p1"}])
    assert to_normalized_rows(
        keep_silver_encounters(spark, source_dir, lake, patients=patients_dir).select(
            "encounter_id"
        )
    ) == [("early",)]


def test_running_stream_picks_up_new_files(spark, lake, tmp_path):
    source_dir = write_extract(
        tmp_path / "source",
        patients=[{"id": "p1"}],
        encounters=[{"id": "e1", "patient": "p1"}],
    )
    write_extract(tmp_path / "later", encounters=[{"id": "e2", "patient": "p1"}])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            keep_silver_encounters, spark, source_dir, lake, every="200 milliseconds"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                new_file = tmp_path / "source/raw_encounters.parquet/landed.parquet"
                new_file.hardlink_to(
                    tmp_path / "later/raw_encounters.parquet/part-0.parquet"
                )
                query.processAllAvailable()
                # The previous call may have used a directory listing that started before the file arrived.
                query.processAllAvailable()
            finally:
                query.stop()
    assert to_normalized_rows(future.result().select("encounter_id")) == [
        ("e1",),
        ("e2",),
    ]


def test_stream_cannot_resume_without_checkpoint(spark, lake, odd_rows):
    log = get_silver_log(lake, ENCOUNTERS, WriterKind.STREAMS)
    log.apply(0, lambda: log.entries(ADDED))
    with pytest.raises(FileNotFoundError, match="no stream can continue it"):
        keep_silver_encounters(spark, odd_rows, lake)


@pytest.mark.parametrize(
    ("job", "count"),
    [
        (ingest_feed, "count(*)"),
        (keep_silver_encounters, "count(*)"),
        (keep_monthly_cost, "sum(total_encounters)"),
        (keep_daily_observation_counts, "sum(records)"),
    ],
)
def test_late_file_with_old_mtime_is_processed_exactly_once(
    spark, lake, tmp_path, job, count
):
    def write_batch(encounter_id: str) -> str:
        encounter = {"id": encounter_id, "start_ts": at("2020-01-01")}
        observation = {"date_ts": at("2020-01-01")}
        rows_by_feed = {
            "encounters": [{**encounter, "patient": "p1"}],
            "observations": [{**observation, "patient": "p1"}],
        }
        return write_extract(
            tmp_path / "source", patients=[{"id": "p1"}], **rows_by_feed
        )

    job(spark, write_batch("first"), lake)
    source_dir = write_batch("late")
    last_year = time.time() - 365 * 86_400
    for path in (tmp_path / "source").glob("*/part-1.parquet"):
        os.utime(path, (last_year, last_year))
    for _ in range(2):
        assert to_normalized_rows(job(spark, source_dir, lake).selectExpr(count)) == [
            (2,)
        ]
