"""The nine feeds and their declared schemas. All fields are nullable."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

# By default the streaming file source ignores files more than a week older than the newest one it has seen.
MAX_FILE_AGE = "365000d"


@dataclass(frozen=True)
class Feed:
    """A source record type. `columns` maps column names to data types, in CSV field order."""

    name: str
    columns: Mapping[str, str] = field(compare=False, repr=False)

    @property
    def header(self) -> list[str]:
        """The CSV header: column names with their suffixes removed, in upper case except for `Id`."""
        base_names = [re.sub(r"_(name|ts|dt|text)$", "", name) for name in self.columns]
        return ["Id" if name == "id" else name.upper() for name in base_names]


class FeedSource(Protocol):
    """A source of raw rows with a feed's columns plus `_batch_id` and `_source_file`.

    Each batch is identified by its batch id, and later batches have greater ids.
    """

    spark: SparkSession

    def read(self, feed: Feed, batch_id: str | None = None) -> DataFrame:
        """Read one batch, or all batches if `batch_id` is omitted."""

    def stream(self, feed: Feed) -> DataFrame:
        """Stream rows from all batches as their files arrive."""

    def deliveries(self, *feeds: Feed) -> list[str]:
        """Return the distinct batch ids across the given feeds, in ascending order."""

    def sizes(
        self, feeds: Sequence[Feed], batch_id: str | None = None
    ) -> dict[tuple[str, str], int]:
        """Return a size per (feed name, batch id) that increases whenever more data lands for that batch."""


PATIENTS = Feed(
    "patients",
    {
        "id": "string",
        "birthdate": "date",
        "deathdate": "date",
        "ssn": "string",
        "drivers": "string",
        "passport": "string",
        "prefix": "string",
        "first_name": "string",
        "middle_name": "string",
        "last_name": "string",
        "suffix": "string",
        "maiden": "string",
        "marital": "string",
        "race": "string",
        "ethnicity": "string",
        "gender": "string",
        "birthplace": "string",
        "address": "string",
        "city": "string",
        "state": "string",
        "county": "string",
        "zip": "string",
        "lat": "double",
        "lon": "double",
        "healthcare_expenses": "double",
        "healthcare_coverage": "double",
        "income": "int",
    },
)

ENCOUNTERS = Feed(
    "encounters",
    {
        "id": "string",
        "start_ts": "timestamp",
        "stop_ts": "timestamp",
        "patient": "string",
        "organization": "string",
        "provider": "string",
        "payer": "string",
        "encounterclass": "string",
        "code": "string",
        "description": "string",
        "base_encounter_cost": "double",
        "total_claim_cost": "double",
        "payer_coverage": "double",
        "reasoncode": "string",
        "reasondescription": "string",
    },
)

CONDITIONS = Feed(
    "conditions",
    {
        "start_dt": "date",
        "stop_dt": "date",
        "patient": "string",
        "encounter": "string",
        "code": "string",
        "description": "string",
    },
)

MEDICATIONS = Feed(
    "medications",
    {
        "start_ts": "timestamp",
        "stop_ts": "timestamp",
        "patient": "string",
        "payer": "string",
        "encounter": "string",
        "code": "string",
        "description": "string",
        "base_cost": "double",
        "payer_coverage": "double",
        "dispenses": "double",
        "totalcost": "double",
        "reasoncode": "string",
        "reasondescription": "string",
    },
)

OBSERVATIONS = Feed(
    "observations",
    {
        "date_ts": "timestamp",
        "patient": "string",
        "encounter": "string",
        "category": "string",
        "code": "string",
        "description": "string",
        "value_text": "string",
        "units": "string",
        "type_name": "string",
    },
)

PROCEDURES = Feed(
    "procedures",
    {
        "start_ts": "timestamp",
        "stop_ts": "timestamp",
        "patient": "string",
        "encounter": "string",
        "code": "string",
        "description": "string",
        "base_cost": "double",
        "reasoncode": "string",
        "reasondescription": "string",
    },
)

ALLERGIES = Feed(
    "allergies",
    {
        "start_dt": "date",
        "stop_dt": "date",
        "patient": "string",
        "encounter": "string",
        "code": "string",
        "description": "string",
    },
)

IMMUNIZATIONS = Feed(
    "immunizations",
    {
        "date_ts": "timestamp",
        "patient": "string",
        "encounter": "string",
        "code": "string",
        "description": "string",
        "base_cost": "double",
    },
)

CAREPLANS = Feed(
    "careplans",
    {
        "id": "string",
        "start_dt": "date",
        "stop_dt": "date",
        "patient": "string",
        "encounter": "string",
        "code": "string",
        "description": "string",
        "reasoncode": "string",
        "reasondescription": "string",
    },
)

CHILD_FEEDS = (
    ENCOUNTERS,
    CONDITIONS,
    MEDICATIONS,
    OBSERVATIONS,
    PROCEDURES,
    ALLERGIES,
    IMMUNIZATIONS,
    CAREPLANS,
)
FEEDS = (PATIENTS, *CHILD_FEEDS)
