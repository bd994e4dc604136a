import hashlib
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.comparing import to_normalized_rows
from tests.made_up import at
from wardlake.functions.dates import utc_date, utc_midnight
from wardlake.functions.hashing import FINGERPRINT_COLUMNS, fingerprint, record_hash
from wardlake.functions.parsing import DECIMAL_PATTERN, parse
from wardlake.functions.text import normalize_for_matching, is_not_blank, upper_trimmed


def evaluate_expression(spark, expression, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [
        result for (result,) in to_normalized_rows(df.select(expression), ordered=True)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_blank_check_and_trim_apply_only_to_spaces(spark):
    assert evaluate_expression(
        spark, is_not_blank("value"), [None, "", "  ", "\t", " x"]
    ) == [False, False, False, True, True]
    assert evaluate_expression(spark, upper_trimmed("value"), [" é ", "\tf", "f "]) == [
        "É",
        "\tF",
        "F ",
    ]


def test_normalization_ignores_case_accents_and_punctuation(spark):
    variants = ["D'Émile-Ёж 2", "d émile еж2", "DEMILEЕЖ2"]
    assert evaluate_expression(
        spark, normalize_for_matching("value"), [*variants, "東京"]
    ) == [*["demileеж2"] * 3, "東京"]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/St_Johns"])
def test_utc_date_functions_ignore_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    timestamps = [
        at("2020-01-31 23:30"),
        at("2020-02-01"),
        at("1969-12-31 23:59:59.999999"),
    ]
    dates = [date(2020, 1, 31), date(2020, 2, 1), date(1969, 12, 31)]
    assert (
        evaluate_expression(spark, utc_date("value"), timestamps, "timestamp") == dates
    )
    assert evaluate_expression(spark, utc_midnight("value"), dates, "date") == [
        at(str(day)) for day in dates
    ]


def test_record_hash_concatenates_non_null_values(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    columns = {
        "name": "string",
        "gap": "string",
        "day": "date",
        "seen": "timestamp",
        "amount": "int",
    }
    row = ("é ", None, date(1582, 10, 10), at("2024-10-27 00:30:00.120"), -5)
    df = spark.createDataFrame(
        [row, (None,) * 5], ", ".join(map(" ".join, columns.items()))
    )
    assert to_normalized_rows(df.select(record_hash(columns)), ordered=True) == [
        (sha256("é ||1582-10-10||2024-10-27 00:30:00.12||-5"),),
        (sha256(""),),
    ]


def test_record_hash_uses_shortest_representation_of_doubles(spark):
    expected_strings = {
        12.0: "12.0",
        0.001: "0.001",
        0.0002: "2.0E-4",
        9999999.5: "9999999.5",
        1.25e7: "1.25E7",
    }
    expected_strings |= {
        2e23: "2.0E23",
        -2.82879384806159e17: "-2.82879384806159E17",
        float("inf"): "Infinity",
    }
    expected_strings |= {
        2.0**-24: "5.960464477539063E-8",
        2.0**-44: "5.684341886080802E-14",
        1e-10: "1.0E-10",
        0.0: "0.0",
    }
    hashes = evaluate_expression(
        spark, record_hash({"value": "double"}), expected_strings, "double"
    )
    assert hashes == [sha256(text) for text in expected_strings.values()]


def test_fingerprint_distinguishes_rows_with_colliding_record_hashes(spark):
    records = [("x", None), (None, "x"), ("x||y", None), ("x", "y"), ("x", "y")]
    df = spark.createDataFrame(records, "a string, b string")
    assert (
        df.select(record_hash({"a": "string", "b": "string"})).distinct().count() == 2
    )
    assert (
        df.withColumns(fingerprint(["a", "b"]))
        .select(*FINGERPRINT_COLUMNS)
        .distinct()
        .count()
        == 4
    )


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            "date",
            {"2020-02-29": date(2020, 2, 29)},
            ["1980-02-30", "2020", "2020-02-29 or so", ""],
        ),
        (
            "timestamp",
            {"2020-03-01T01:30:00+02:00": at("2020-02-29 23:30")},
            ["2020-03-01T25:00:00Z", "now"],
        ),
        (
            "double",
            {"-12.50": -12.5, "+3": 3.0, "1.25E7": 1.25e7},
            ["$120.50", "1,200.50", "12d", "nan", "7\n"],
        ),
        ("int", {"-2147483648": -(2**31)}, ["3.7", "2147483648", "٣"]),
    ],
)
def test_parse_is_strict_and_returns_null_for_invalid_input(
    spark, data_type, accepted, refused
):
    parsed = evaluate_expression(
        spark, parse(col("value"), data_type), [*accepted, *refused]
    )
    assert parsed == [*accepted.values(), *[None] * len(refused)]


def test_spark_formatted_doubles_round_trip_unless_decimal_pattern_is_required(spark):
    values = ["NaN", "-Infinity", "2.0E-4"]
    assert (
        evaluate_expression(spark, parse(col("value"), "double").cast("string"), values)
        == values
    )
    assert (
        evaluate_expression(
            spark, parse(col("value"), "double", DECIMAL_PATTERN), values
        )
        == [None] * 3
    )
