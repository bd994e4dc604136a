"""Tests for the CLI commands, using plain CSV files of synthetic records."""

from uuid import uuid4

import pytest

from tests.comparing import to_normalized_rows
from wardlake import cli
from wardlake.sources.feeds import FEEDS

RECORDS = {
    "patients": ["p1,1980-03-07", "p2,pending", ",1990-01-01"],
    "encounters": [
        "e1,2020-01-31T23:30:00Z,,p1,,,, Home ,,,,12.5",
        "e2,2009-01-01T00:00:00Z,,p2,,,,home,,,,7.5",
    ],
    "conditions": ["2020-01-31,,p1,e1,c1, Flu ", "2020-01-31,,nobody,e1,c1,Flu"],
}


@pytest.fixture
def files(tmp_path) -> str:
    (tmp_path / "files").mkdir()
    for feed in FEEDS:
        lines = [",".join(feed.header), *RECORDS.get(feed.name, [])]
        (tmp_path / f"files/{feed.name}.csv").write_text("\n".join(lines))
    return str(tmp_path / "files")


@pytest.fixture
def command(spark, lake, tmp_path):
    def run_command(*args: str) -> list[tuple]:
        output_path = str(tmp_path / uuid4().hex)
        cli.main(
            [
                *args,
                "--namespace-prefix",
                lake.namespace_prefix,
                "--output",
                output_path,
            ]
        )
        return to_normalized_rows(spark.read.parquet(output_path))

    return run_command


def test_full_run_and_query_commands(command, files, lake):
    counts = command("run", files, lake.root, "--batch-id", "first")
    assert {
        ("bronze", "brz_patients", 3),
        ("gold", "dim_patient", 2),
        ("gold", "fact_condition", 1),
    } < set(counts)
    assert command("tables", lake.root) == counts
    assert command("report", "cost-by-type", lake.root) == [("home", 2, 20.0, 10.0)]
    statement = f"SELECT * FROM {lake.namespace_prefix}analytics.top_conditions"
    assert command("sql", lake.root, statement) == [("c1", "Flu", 1)]
    assert [
        (batch_id, record_count)
        for batch_id, *_, record_count in command("loads", "patients", lake.root)
    ] == [("first", 3)]
    assert [row[-1] for row in command("quarantine", lake.root)] == [
        "unknown_patient",
        "missing_id",
    ]
    assert [row[:2] for row in command("history", lake.root)] == [("p1", 1), ("p2", 1)]
    assert ("fact_encounter", 2, 2, 0) in command("reconcile", lake.root)


def test_layer_commands_with_duplicate_batches(command, files, lake):
    orc_args = ("--file-format", "orc")
    command("bronze", files, lake.root, "--batch-id", "first", *orc_args)
    assert ("conditions", 4) in command(
        "bronze", files, lake.root, "--batch-id", "second", *orc_args
    )
    assert ("conditions", 1, 1, 0) in command(
        "silver", lake.root, "--drop-resent", *orc_args
    )
    date_range_args = ("--first-day", "2009-01-01", "--last-day", "2009-12-31")
    assert ("dim_date", 365) in command("gold", lake.root, *date_range_args, *orc_args)
    assert ("Total Healthcare Cost", 20.0) in command("marts", lake.root, *orc_args)
    assert command("report", "yearly-encounters", lake.root, *orc_args) == [(2009, 1)]


def test_increment_command(command, files, lake):
    assert ("first", "Total Encounters", 2.0) in command(
        "increment", files, lake.root, "--batch-id", "first"
    )


def test_streaming_and_screening_commands(command, odd_rows, lake):
    assert command("ingest", "allergies", odd_rows, lake.root)
    assert command("stream", "observation-counts", odd_rows, lake.root)
    assert command("screen", odd_rows, lake.root)


def test_prints_result_when_no_output_path_is_given(spark, small_sample, capsys):
    cli.main(["report", "headline-totals", small_sample])
    assert "total_healthcare_cost" in capsys.readouterr().out
