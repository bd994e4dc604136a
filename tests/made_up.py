"""Synthetic test data. All people, document numbers and records are fictitious."""

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardlake.sources.feeds import ENCOUNTERS, FEEDS, PATIENTS
from wardlake.sources.landed_lines import LINE_COLUMNS

ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
}

Rows = Sequence[Mapping[str, object]]


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_extract(folder: Path, lines: Rows = (), **tables: Rows) -> str:
    """Append one Parquet file to each feed's table. Omitted columns are null, and `batch_id` defaults to 'b1'."""
    for feed in FEEDS:
        rows = [{"batch_id": "b1", **row} for row in tables.get(feed.name, ())]
        _append_parquet_file(
            folder / f"raw_{feed.name}.parquet",
            {**feed.columns, "batch_id": "string"},
            rows,
        )
    _append_parquet_file(folder / "landing_lines.parquet", LINE_COLUMNS, lines)
    return str(folder)


def _append_parquet_file(
    table_path: Path, columns: Mapping[str, str], rows: Rows
) -> None:
    assert all(row.keys() <= columns.keys() for row in rows)
    table_path.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_path / f"part-{len(list(table_path.iterdir()))}.parquet",
    )


BATCH_IDS = ["007", "2024-01-05 10:00", "batch/2=a%20b", "batch_010"]

_TEXTS = [
    *[
        "flu",
        " flu ",
        "FLU",
        "flu\t",
        "\u00a0flu",
        "",
        "  ",
        "a,b",
        'say "no"',
        '"',
        "back\\slash\\",
        "a||b",
        "#1",
    ],
    *[
        "two\nlines",
        "two\r\nlines",
        "old\rline",
        "\n",
        "émile",
        "東京",
        "\uffee",
        "😀",
        "NULL",
        "long " * 400,
    ],
]

_TIMESTAMPS = [
    at(text)
    for text in (
        *(
            "1969-12-31 23:59:59.999999",
            "2009-12-31 23:59:59",
            "2010-01-01",
            "2020-02-29 23:30",
            "2020-12-31 12:00",
        ),
        *(
            "2023-11-20 08:00:00.120",
            "2024-01-01",
            "2024-03-31 01:30",
            "2030-12-31 23:59:59",
            "2031-01-01",
        ),
    )
]
_TIME_OFFSETS = [timedelta(hours=hours) for hours in (0, 0, 0, 5, 720, 9600)] + [
    timedelta(microseconds=1)
]

_PATIENT_IDS = [f"p{i}" for i in range(24)] + [
    "P1",
    " p1",
    "p1 ",
    "\t",
    "é",
    "\uffee",
    "😀",
    "",
    "  ",
]
_ENCOUNTER_IDS = [f"e{i}" for i in range(150)] + ["", " ", "E1"]

_VALUES_BY_TYPE = {
    "string": _TEXTS,
    "date": [
        date(1, 1, 1),
        date(1582, 10, 10),
        date(9999, 12, 31),
        *[timestamp.date() for timestamp in _TIMESTAMPS],
    ],
    "timestamp": [
        timestamp + offset for timestamp in _TIMESTAMPS for offset in _TIME_OFFSETS
    ],
    "double": [
        0.0,
        12.0,
        -12.0,
        99.99,
        0.1,
        1234.56,
        -0.75,
        0.0002,
        12_500_000.0,
        9_999_999.5,
        10_000_000.0,
    ],
    "int": [0, -5, 48_000, 2**31 - 1, -(2**31)],
}

_VALUES_BY_COLUMN = {
    "patient": [*_PATIENT_IDS, "nobody", "stranger", *["p0"] * 18],
    "encounter": [*_ENCOUNTER_IDS[:12], "nowhere", "", *["e0"] * 7],
    "code": ["c1", "c1", "c1", "c2", "c3", "c4", " c1", " ", "", "ç", "\uffee", "😀"],
    "encounterclass": [
        "inpatient",
        " Inpatient ",
        "INPATIENT",
        "inpatient\t",
        "emergency",
        "Wellness",
        "ÉTÉ",
        "",
    ],
    "gender": ["F", " f ", "M", "m\t", "é", ""],
    "state": ["ma", " MA", "île"],
    "marital": ["M"] * 6 + ["S"],
    "city": ["Aton"] * 6 + ["Beeton"],
    "county": ["North"],
    "zip": ["01000"],
    "payer": ["one", "two"],
    "category": ["vital", " vital", "lab", ""],
    "units": ["kg", " kg", "KG", "kg "],
    "value_text": [
        "1",
        " 2.5 ",
        "-3",
        "+4.25",
        "5.",
        ".5",
        "1e3",
        "<0.5",
        "12,5",
        "NaN",
        "7\n",
        "\t8",
        "٣",
        "yes",
        "",
    ],
    **dict.fromkeys(
        ["ssn", "drivers", "passport"],
        [*[f"n{i}" for i in range(700)], *["", " "] * 60],
    ),
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate small feed tables that exercise every rule.

    Low cardinality makes ties, duplicates and boundary timestamps common. The keys are skewed:
    one patient and one encounter each account for about a third of the rows.
    """
    rng = random.Random(seed)
    tables = {}
    for feed in FEEDS:
        ids = (
            [*_PATIENT_IDS, "p0", "p0"]
            if feed == PATIENTS
            else [*_ENCOUNTER_IDS, *["e0"] * 70]
        )
        choices = {
            name: _VALUES_BY_COLUMN.get(name, _VALUES_BY_TYPE[data_type])
            for name, data_type in feed.columns.items()
        }
        choices |= {"id": ids} if "id" in choices else {}
        rows = [{**dict.fromkeys(choices), "batch_id": BATCH_IDS[0]}]
        for _ in range(70 if feed == PATIENTS else 300):
            row = {
                name: None if rng.random() < 0.08 else rng.choice(values)
                for name, values in choices.items()
            }
            changed_column = rng.choice(list(choices))
            for version in [
                row,
                row,
                {**row, changed_column: rng.choice(choices[changed_column])},
            ][: rng.choice([1, 1, 2, 3])]:
                rows.append({**version, "batch_id": rng.choice(BATCH_IDS)})
        rng.shuffle(rows)
        tables[feed.name] = rows
    return tables


# A mix of valid and intentionally malformed field values.
_CSV_FIELDS_BY_TYPE = {
    "string": ["x", " padded ", '"a, b"', '""', "", "é", "NULL", "#1"],
    "date": ["2020-02-29"] * 12
    + ["", "1980-02-30", "pending", '"1999-12-31"', "31/12/1999"],
    "timestamp": ["2020-02-29T23:30:00Z"] * 9
    + ["2020-03-01T00:30:00+02:00", "", "2021-02-29T00:00:00Z", "soon"],
    "double": ["12.50", "-3", "+7.0"] * 9 + ["", "$120.50", '"1,200.50"', "12d"],
    "int": ["48000", "-5"] * 4 + ["", "3.7", "2147483648"],
}


def generate_edge_case_lines(seed: int = 0) -> list[dict]:
    """Generate landing file contents with blank, short, long and unparsable lines, and invalid or missing headers."""
    rng = random.Random(seed)
    lines_by_file = {("notes", "notes.csv"): ["a,b", "1,2"]}
    for feed in (PATIENTS, ENCOUNTERS):
        header = ",".join(feed.header)
        swapped_header = ",".join([feed.header[1], feed.header[0], *feed.header[2:]])
        header_variants = [
            [header],
            ["", "  ", header.lower()],
            [swapped_header],
            [f"{header},X"],
            [f" {header}"],
        ]
        for i, header_lines in enumerate(header_variants):
            lines = ["", " ", "\t", header, "," * (len(feed.columns) - 1)]
            for _ in range(25):
                fields = [
                    rng.choice(_CSV_FIELDS_BY_TYPE[data_type])
                    for data_type in feed.columns.values()
                ]
                lines.append(
                    ",".join(
                        [*fields, "surplus"][
                            : len(fields) + rng.choice([0, 0, 0, 0, 1, -1, -9])
                        ]
                    )
                )
            rng.shuffle(lines)
            lines_by_file[feed.name, f"{feed.name} #{i}%/é.csv"] = header_lines + lines
        lines_by_file[feed.name, f"_{feed.name}_header_only.csv"] = [header]
        lines_by_file[feed.name, f"{feed.name}_blank.csv"] = ["", "   "]
    return [
        {"feed": feed, "file_name": file_name, "line_no": 3 * i, "line_text": text}
        for (feed, file_name), lines in lines_by_file.items()
        for i, text in reversed(list(enumerate(lines, start=1)))
    ]


def write_edge_case_extract(folder: Path, seed: int = 0, num_files: int = 3) -> str:
    """Write the edge-case tables and landing lines, splitting each round-robin across `num_files` files."""
    tables = generate_edge_case_tables(seed)
    lines = generate_edge_case_lines(seed)
    for part in range(num_files):
        write_extract(
            folder,
            lines[part::num_files],
            **{name: rows[part::num_files] for name, rows in tables.items()},
        )
    return str(folder)
