"""CSV files that have landed as a table of lines, `landing_lines.parquet`, and are not yet parsed.

Every line knows its feed, its file and its position, so the lines of one file can be parsed by
any number of tasks, and a defect can be reported with its line number. Blank lines are skipped,
and a file's first remaining line is its header. Fields bind by position, whatever it says.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    from_csv,
    inline,
    isnotnull,
    isnull,
    regexp_replace,
    size,
    split,
    when,
)

from wardlake.functions.parsing import parse
from wardlake.functions.text import is_not_blank
from wardlake.operators.sparse_joins import sparse_lookup
from wardlake.sources.csv_files import CSV_OPTIONS
from wardlake.sources.feeds import Feed
from wardlake.storage.tables import schema_ddl

LINE_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    "feed": "string",
    "line_text": "string",
}


def lines_path(folder: str) -> str:
    return f"{folder}/landing_lines.parquet"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schema_ddl(LINE_COLUMNS)).parquet(lines_path(folder))


def parse_lines(feed: Feed, lines: DataFrame) -> DataFrame:
    """Parse each data line into a row with `file_name` and the feed's columns.

    Empty, missing and unparsable fields become null, and extra fields are dropped.
    """
    typed_columns = [
        parse(col(name), data_type).alias(name)
        for name, data_type in feed.columns.items()
    ]
    return _with_fields(feed, _filter_data_lines(feed, lines)).select(
        "file_name", *typed_columns
    )


def malformed_lines(feed: Feed, lines: DataFrame) -> DataFrame:
    """Return data lines that violate the feed's schema, with a `reason` of 'field_count' or else 'bad_value'."""
    parse_errors = [
        isnotnull(name) & isnull(parse(col(name), data_type))
        for name, data_type in feed.columns.items()
        if data_type != "string"
    ]
    count_mismatch = _field_count("line_text") != len(feed.columns)
    reason = when(count_mismatch, "field_count").when(
        array_contains(array(*parse_errors), True), "bad_value"
    )
    checked_lines = _with_fields(feed, _filter_data_lines(feed, lines)).select(
        *LINE_COLUMNS, reason.alias("reason")
    )
    return checked_lines.filter(isnotnull("reason"))


def _filter_data_lines(feed: Feed, lines: DataFrame) -> DataFrame:
    non_blank_lines = lines.filter(
        (col("feed") == feed.name) & is_not_blank("line_text")
    )
    headers = non_blank_lines.groupBy("file_name").agg(
        F.min("line_no").alias("line_no")
    )
    return sparse_lookup(
        non_blank_lines, headers, ["file_name", "line_no"], "left_anti"
    )


def _with_fields(feed: Feed, lines: DataFrame) -> DataFrame:
    """Add the feed's columns as strings. `inline` prevents Spark from reparsing the line for each column."""
    fields = from_csv(
        "line_text", schema_ddl(dict.fromkeys(feed.columns, "string")), CSV_OPTIONS
    )
    return lines.select("*", inline(array(fields)))


def _field_count(line_column: str) -> Column:
    return size(split(regexp_replace(line_column, '"[^"]*"', ""), ","))
