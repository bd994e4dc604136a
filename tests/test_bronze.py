from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, isnull, raise_error, when

from tests.comparing import assert_tables_equal, to_normalized_rows, run_duckdb_query
from tests.made_up import BATCH_IDS
from wardlake.plans.bronze import (
    AUDIT_COLUMNS,
    BRONZE,
    audit_preview,
    load_feed,
    records_per_delivery,
)
from wardlake.plans.landing import load_patient_files
from wardlake.sources.extracts import ExtractSource
from wardlake.sources.feeds import OBSERVATIONS, PATIENTS
from wardlake.specifications import with_dependencies


def test_every_row_is_stored_with_audit_columns(spark, lake, odd_rows, as_if_large):
    source_df = ExtractSource(spark, odd_rows).read(PATIENTS)
    started_at = datetime.now(UTC)
    bronze_df = load_feed(lake, PATIENTS, source_df)

    assert bronze_df.columns == [*PATIENTS.columns, *AUDIT_COLUMNS]
    assert_tables_equal(bronze_df.select(*source_df.columns), source_df)
    [(ingested_at, ingest_date)] = to_normalized_rows(
        bronze_df.select("_ingest_timestamp", "_ingest_date").distinct()
    )
    assert started_at <= ingested_at <= datetime.now(UTC)
    assert ingest_date == ingested_at.date()

    preview_df = audit_preview(bronze_df)
    assert preview_df.dropna(subset=list(AUDIT_COLUMNS)).count() == 10
    assert preview_df.exceptAll(bronze_df.select(*preview_df.columns)).isEmpty()


def test_reloading_a_batch_overwrites_only_its_partition(spark, lake, odd_rows):
    source = ExtractSource(spark, odd_rows)
    first_df, second_df, *_, last_df = [
        source.read(OBSERVATIONS, batch_id) for batch_id in BATCH_IDS
    ]
    original_files = set(
        load_feed(lake, OBSERVATIONS, source.read(OBSERVATIONS)).inputFiles()
    )

    failing_df = last_df.withColumn(
        "code",
        when(col("code") == "c4", raise_error("disk full")).otherwise(col("code")),
    )
    with pytest.raises(Exception, match="disk full"):
        load_feed(lake, OBSERVATIONS, failing_df)
    assert_tables_equal(
        lake.read(BRONZE[OBSERVATIONS]).select(*last_df.columns),
        source.read(OBSERVATIONS),
    )

    for batch_df in (last_df.filter("code = 'c1'"), last_df, first_df):
        bronze_df = load_feed(lake, OBSERVATIONS, batch_df)
    assert_tables_equal(bronze_df.select(*last_df.columns), source.read(OBSERVATIONS))
    assert (
        set(lake.read_partition(BRONZE[OBSERVATIONS], BATCH_IDS[1]).inputFiles())
        < original_files
    )
    assert (
        spark.table(lake.catalog_name(BRONZE[OBSERVATIONS])).count()
        == bronze_df.count()
    )
    patient_count = second_df.select("patient").dropna().distinct().count()
    assert to_normalized_rows(records_per_delivery(bronze_df))[1] == (
        BATCH_IDS[1],
        second_df.count(),
        patient_count,
    )


def test_late_arriving_files_can_be_appended_to_their_batch(spark, lake, odd_rows):
    batch_df = ExtractSource(spark, odd_rows).read(OBSERVATIONS, BATCH_IDS[0])
    load_feed(lake, OBSERVATIONS, batch_df)
    assert (
        load_feed(lake, OBSERVATIONS, batch_df, add_to_delivery=True).count()
        == 2 * batch_df.count()
    )


@pytest.mark.parametrize("tables", ["sample", "odd_rows", "no_rows"])
def test_load_report_counts_stored_records_per_file(spark, request, tables):
    folder = request.getfixturevalue(tables)
    report_df = load_patient_files(spark, folder)
    counts_sql = "SELECT 'batch_001' AS _batch_id, file_name, count(*) AS records FROM landed_patients GROUP BY ALL"
    assert_tables_equal(
        report_df.drop("_ingest_date"),
        run_duckdb_query(with_dependencies(counts_sql), folder),
    )
    assert report_df.filter(isnull("_ingest_date")).isEmpty()
