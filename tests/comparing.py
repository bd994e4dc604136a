"""Helpers for comparing Spark results against DuckDB."""

import math
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlake.sources.feeds import FEEDS
from wardlake.specifications import load_specification

# An average that falls on half a cent may be rounded either way.
AVERAGE_COLUMNS = ("average_cost", "avg_encounter_cost")


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    """Run a query against the raw tables in `data_dir`. Each table is a Parquet file or directory."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in [*[f"raw_{feed.name}" for feed in FEEDS], "landing_lines"]:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def to_normalized_rows(
    table: DataFrame | pa.Table, *, ordered: bool = False
) -> list[tuple]:
    """Return rows as tuples with UTC timestamps, sorted unless `ordered` is set to preserve their order."""
    columns = (table.toArrow() if isinstance(table, DataFrame) else table).columns
    rows = list(zip(*[column.to_pylist() for column in columns]))
    return rows if ordered else sorted(rows, key=_sort_key)


def assert_matches_reference_sql(
    actual: DataFrame, name: str, data_dir: str, *, ordered: bool = False
) -> None:
    assert_tables_equal(
        actual, run_duckdb_query(load_specification(name), data_dir), ordered=ordered
    )


def assert_tables_equal(
    actual: DataFrame, expected: DataFrame | pa.Table, *, ordered: bool = False
) -> None:
    """Assert that both tables have the same column names, types and rows."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _column_types(actual_table) == _column_types(expected_table)
    assert actual_table.num_rows == expected_table.num_rows
    for row, expected_row in zip(
        to_normalized_rows(actual_table, ordered=ordered),
        to_normalized_rows(expected_table, ordered=ordered),
    ):
        assert all(
            map(_values_match, actual_table.column_names, row, expected_row)
        ), f"{row} is not {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).replace("Etc/", "")) for field in table.schema]


def _sort_key(row: Sequence) -> list[tuple]:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]


def _values_match(column: str, value: object, wanted: object) -> bool:
    if not (isinstance(value, float) and isinstance(wanted, float)):
        return value == wanted
    if math.isnan(wanted):
        return math.isnan(value)
    return math.isclose(
        value,
        wanted,
        rel_tol=1e-12,
        abs_tol=0.0101 if column in AVERAGE_COLUMNS else 1e-9,
    )
