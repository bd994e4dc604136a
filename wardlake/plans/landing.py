"""Validate and load raw CSV files that may be malformed. `folder` stores them as a table of lines."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    min_by,
    substr,
    translate,
    when,
)

from wardlake.functions.text import is_not_blank
from wardlake.operators.summaries import union_all
from wardlake.plans.bronze import load_feed, records_per_file
from wardlake.sources.feeds import ENCOUNTERS, PATIENTS
from wardlake.sources.landed_lines import (
    LINE_COLUMNS,
    lines_path,
    malformed_lines,
    parse_lines,
    read_lines,
)
from wardlake.storage.lakehouse import Lakehouse, Target
from wardlake.storage.tables import Table

LANDED_FEEDS = (PATIENTS, ENCOUNTERS)

MALFORMED_LINES = Table(
    "bronze", "malformed_lines", {**LINE_COLUMNS, "reason": "string"}
)


def read_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every data line of the patient files with the feed schema. Unparseable values become null."""
    return parse_lines(PATIENTS, read_lines(spark, folder))


def read_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every data line of the encounter files with the feed schema. Unparseable values become null."""
    return parse_lines(ENCOUNTERS, read_lines(spark, folder))


def check_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each file's header lists the expected fields in order, and count its data lines.

    Fields are mapped by position, so a file with swapped columns would load without any error.
    The comparison is case-insensitive for ASCII letters.
    """
    lines_df = read_lines(spark, folder).filter(
        col("feed").isin([feed.name for feed in LANDED_FEEDS])
    )
    non_blank_line_no = when(is_not_blank("line_text"), col("line_no"))
    files_df = lines_df.groupBy("feed", "file_name").agg(
        min_by("line_text", non_blank_line_no).alias("header"),
        count(non_blank_line_no).alias("lines"),
    )
    expected_header = coalesce(
        *[
            when(col("feed") == feed.name, ",".join(feed.header).upper())
            for feed in LANDED_FEEDS
        ]
    )
    return files_df.select(
        "feed",
        "file_name",
        translate("header", ascii_lowercase, ascii_uppercase)
        .eqNullSafe(expected_header)
        .alias("header_ok"),
        greatest(col("lines") - 1, lit(0)).alias("data_lines"),
    )


def quarantine_malformed_lines(
    spark: SparkSession, folder: str, target: Target = None
) -> DataFrame:
    """Quarantine lines that have the wrong number of fields or an unparseable value."""
    lines_df = read_lines(spark, folder)
    malformed_df = union_all(malformed_lines(feed, lines_df) for feed in LANDED_FEEDS)
    return (
        Lakehouse.at(spark, target)
        .overwrite(MALFORMED_LINES, malformed_df)
        .drop("feed")
    )


def load_patient_files(
    spark: SparkSession, folder: str, target: Target = None, batch_id: str | None = None
) -> DataFrame:
    """Load the patient files into bronze as one batch and return the loaded row count per file.

    The load overwrites any batch with the same `batch_id`, so the id is optional only for a trial
    run without a target.
    """
    if target is not None and batch_id is None:
        raise ValueError("A load into a lakehouse needs a batch id")
    batch_id = batch_id or "batch_001"
    source_prefix = f"{lines_path(folder)}#{PATIENTS.name}/"
    batch_df = read_patients(spark, folder).withColumns(
        {
            "_batch_id": lit(batch_id),
            "_source_file": concat(lit(source_prefix), "file_name"),
        }
    )
    loaded_df = load_feed(Lakehouse.at(spark, target), PATIENTS, batch_df).filter(
        col("_batch_id") == batch_id
    )
    file_name = substr("_source_file", lit(len(source_prefix) + 1))
    return records_per_file(loaded_df).select(
        "_batch_id", "_ingest_date", file_name.alias("file_name"), "records"
    )
