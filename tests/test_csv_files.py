"""Tests for reading and writing CSV batches. All files are synthetic, and some are intentionally malformed."""

from datetime import date

import pytest
from pyspark.sql.functions import col, count_distinct

from tests.comparing import assert_tables_equal, to_normalized_rows
from tests.made_up import BATCH_IDS, at
from wardlake.sources.csv_files import CsvFiles
from wardlake.sources.deliveries import open_source
from wardlake.sources.extracts import ExtractSource
from wardlake.sources.feeds import (
    ALLERGIES,
    CONDITIONS,
    ENCOUNTERS,
    FEEDS,
    IMMUNIZATIONS,
    PATIENTS,
)

HEADER = "START,STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION"


def read_allergies_csv(spark, folder, *lines: str, line_end: str = "\n", **options):
    (folder / "allergies.csv").write_bytes((line_end.join(lines) + line_end).encode())
    return (
        CsvFiles(spark, str(folder), **options)
        .read(ALLERGIES, "b1")
        .select(*ALLERGIES.columns)
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_edge_case_rows_round_trip_with_empty_strings_as_null(
    spark, configure, odd_rows, tmp_path, feed
):
    configure({"spark.sql.session.timeZone": "America/Denver"})
    df = ExtractSource(spark, odd_rows).read(feed).drop("_source_file")
    source = CsvFiles(spark, str(tmp_path), line_breaks=True)
    source.write(feed, df, rows_per_file=40)

    assert source.deliveries(feed) == BATCH_IDS
    assert_tables_equal(source.read(feed).drop("_source_file"), df.replace("", None))
    assert source.read(feed, "007").count() == df.filter("_batch_id = '007'").count()
    assert_tables_equal(
        source.read(feed, "never sent"), source.read(feed).filter("false")
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_field_becomes_null_without_dropping_row(spark, tmp_path, line_end):
    quoted_line = '1980-02-30,2020-01-02, p1 ,,c1,"a, ""b"""'
    lines = [
        HEADER.lower(),
        quoted_line,
        "",
        "pending,,p2",
        ",,p3,e,c,d,surplus",
        ",,,,,",
    ]
    assert to_normalized_rows(
        read_allergies_csv(spark, tmp_path, *lines, line_end=line_end), ordered=True
    ) == [
        (None, date(2020, 1, 2), " p1 ", None, "c1", 'a, "b"'),
        (None, None, "p2", None, None, None),
        (None, None, "p3", "e", "c", "d"),
        (None,) * 6,
    ]


def test_timestamps_honor_offsets_and_default_to_utc(spark, configure, tmp_path):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    timestamps = [
        "2020-02-29T23:30:00Z",
        "2020-03-01T01:30:00+02:00",
        "2020-02-29T23:30:00",
    ]
    (tmp_path / "immunizations.csv").write_text(
        "\n".join([",".join(IMMUNIZATIONS.header), *timestamps])
    )
    immunizations_df = CsvFiles(spark, str(tmp_path)).read(IMMUNIZATIONS, "b1")
    source_file_matches = col("_source_file").endswith("/immunizations.csv")
    assert (
        to_normalized_rows(
            immunizations_df.select("date_ts", "_batch_id", source_file_matches)
        )
        == [(at("2020-02-29 23:30"), "b1", True)] * 3
    )


def test_swapped_columns_fail_the_load_unless_headers_are_ignored(spark, tmp_path):
    lines = ["START,STOP,ENCOUNTER,PATIENT,CODE,DESCRIPTION", ",,e1,p1,c1,"]
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_allergies_csv(spark, tmp_path, *lines).collect()
    assert (
        read_allergies_csv(spark, tmp_path, *lines, check_header=False).first().patient
        == "e1"
    )


@pytest.mark.parametrize(
    ("description", "shared"), [("one line", True), ("two\nlines", False)]
)
def test_large_file_is_split_into_partitions_unless_multiline(
    spark, configure, tmp_path, description, shared
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    lines = [f',,p{i},,c1,"{description}"' for i in range(500)]
    df = read_allergies_csv(spark, tmp_path, HEADER, *lines, line_breaks=not shared)
    assert to_normalized_rows(
        df.groupBy("description").agg(count_distinct("patient"))
    ) == [(description, 500)]
    assert (df.rdd.getNumPartitions() > 1) == shared


VALID_LINES = [f",,p{i},,c,d" for i in range(100)]

# Maps each case to (file lines, whether the file is still readable in multiline mode).
MALFORMED_FILES = {
    "CRLF after the header only": ([f"{HEADER}\r", *VALID_LINES], False),
    "CRLF after the rows only": (
        [HEADER, *[f"{line}\r" for line in VALID_LINES]],
        True,
    ),
    "lines of spaces": ([HEADER, "  ", *VALID_LINES, " "], True),
    "a quote left open": ([HEADER, ',,cut,"', *VALID_LINES], False),
    "a quote left open in the last field": (
        [HEADER, ',,cut,,c,"d', *VALID_LINES],
        False,
    ),
    "a quote that the next one closes": (
        [HEADER, ',,cut,,c,"d', *VALID_LINES, ',,cut,,c,"a,b"'],
        False,
    ),
}


@pytest.mark.parametrize("damage", MALFORMED_FILES)
def test_malformed_file_keeps_valid_rows_at_any_split_size_or_fails(
    spark, configure, tmp_path, damage
):
    lines, is_unambiguous = MALFORMED_FILES[damage]

    def read_valid_rows(**options) -> list[tuple]:
        rows = to_normalized_rows(
            read_allergies_csv(spark, tmp_path, *lines, **options).select(
                "patient", "description"
            )
        )
        return [row for row in rows if row[0] != "cut"]

    expected = sorted((f"p{i}", "d") for i in range(100))
    for max_partition_bytes in ("1000000", "300"):
        configure({"spark.sql.files.maxPartitionBytes": max_partition_bytes})
        assert read_valid_rows() == expected
    if is_unambiguous:
        assert read_valid_rows(line_breaks=True) == expected
    else:
        with pytest.raises(Exception, match="allergies.csv"):
            read_valid_rows(line_breaks=True)


def test_loads_parse_numbers_strictly(spark, tmp_path):
    lines = [
        ",".join(IMMUNIZATIONS.header),
        *[f",,,,,{cost}" for cost in ("12d", "7f", "1.25E7")],
    ]
    (tmp_path / "immunizations.csv").write_text("\n".join(lines))
    immunizations_df = CsvFiles(spark, str(tmp_path)).read(IMMUNIZATIONS, "b1")
    assert to_normalized_rows(immunizations_df.select("base_cost")) == [
        (None,),
        (None,),
        (1.25e7,),
    ]


def test_writing_multiline_values_requires_line_breaks_option(
    spark, odd_rows, tmp_path
):
    with pytest.raises(Exception, match="declare line_breaks"):
        CsvFiles(spark, str(tmp_path)).write(
            ALLERGIES, ExtractSource(spark, odd_rows).read(ALLERGIES)
        )


def test_missing_feed_or_batch_id_raises(spark, tmp_path):
    source = CsvFiles(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        source.read(ALLERGIES, "b1")
    (tmp_path / "allergies.csv").write_text(HEADER)
    with pytest.raises(ValueError, match="needs a batch id"):
        source.read(ALLERGIES)
    with pytest.raises(ValueError, match="needs a batch id"):
        source.deliveries(ALLERGIES)


def test_reads_folder_of_files_as_one_batch(spark, tmp_path):
    (tmp_path / "allergies").mkdir()
    for patient_id in ("p1", "p2"):
        (tmp_path / f"allergies/{patient_id}.csv").write_text(
            f"{HEADER}\n,,{patient_id},,c1,"
        )
    df = CsvFiles(spark, str(tmp_path)).read(ALLERGIES, "b1")
    assert to_normalized_rows(df.select("patient", "_batch_id")) == [
        ("p1", "b1"),
        ("p2", "b1"),
    ]


def test_open_source_detects_format_from_folder_contents(spark, odd_rows, tmp_path):
    assert isinstance(open_source(spark, odd_rows), ExtractSource)
    assert isinstance(open_source(spark, str(tmp_path)), CsvFiles)


def test_compressed_batches_are_smaller_and_round_trip(spark, odd_rows, tmp_path):
    df = ExtractSource(spark, odd_rows).read(ENCOUNTERS).drop("_source_file")
    sizes = {}
    for compression in ("none", "gzip"):
        source = CsvFiles(spark, str(tmp_path / compression), line_breaks=True)
        source.write(ENCOUNTERS, df, compression=compression)
        assert_tables_equal(
            source.read(ENCOUNTERS).drop("_source_file"), df.replace("", None)
        )
        sizes[compression] = sum(source.sizes([ENCOUNTERS]).values())
    assert sizes["gzip"] < sizes["none"] / 2
