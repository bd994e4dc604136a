"""The star schema: a patient dimension, a date dimension and six fact tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    lit,
    month,
    quarter,
    weekofyear,
    year,
)

from wardlake.functions.dates import utc_date, utc_midnight
from wardlake.operators.joins import lookup
from wardlake.operators.keys import with_dense_keys
from wardlake.plans.cleansing import SILVER
from wardlake.sources.feeds import (
    CONDITIONS,
    ENCOUNTERS,
    IMMUNIZATIONS,
    MEDICATIONS,
    OBSERVATIONS,
    PATIENTS,
    PROCEDURES,
    Feed,
)
from wardlake.storage.tables import Table

# The two largest fact tables are partitioned by the year of these timestamp columns.
_YEAR_PARTITION_SOURCES = {
    ENCOUNTERS: "start_datetime",
    OBSERVATIONS: "observation_datetime",
}


def _gold_table(name: str, feed: Feed, *leading_columns: str) -> Table:
    """Define a gold table with the patient key and non-lineage silver columns, `leading_columns` first."""
    types = {"patient_key": "int", **SILVER[feed].columns}
    attributes = [column for column in types if not column.startswith(("_", "silver_"))]
    columns = {column: types[column] for column in [*leading_columns, *attributes]}
    return Table(
        "gold",
        name,
        columns,
        key=SILVER[feed].key,
        dated_by=_YEAR_PARTITION_SOURCES.get(feed),
    )


DIM_PATIENT = _gold_table(
    "dim_patient",
    PATIENTS,
    "patient_key",
    "patient_id",
    "first_name",
    "middle_name",
    "last_name",
)

DIM_DATE = Table(
    "gold",
    "dim_date",
    {
        "full_date": "date",
        "date_key": "int",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "week_of_year": "int",
        "day": "int",
        "day_of_week": "int",
        "day_name": "string",
    },
)

_KEY_COLUMNS = ("patient_id", "patient_key", "encounter_id")

# Allergies and care plans are not promoted beyond silver.
FACTS = {
    ENCOUNTERS: _gold_table(
        "fact_encounter", ENCOUNTERS, "encounter_id", "patient_key", "patient_id"
    ),
    CONDITIONS: _gold_table("fact_condition", CONDITIONS, *_KEY_COLUMNS),
    MEDICATIONS: _gold_table("fact_medication", MEDICATIONS, *_KEY_COLUMNS, "payer_id"),
    OBSERVATIONS: _gold_table("fact_observation", OBSERVATIONS, *_KEY_COLUMNS),
    PROCEDURES: _gold_table("fact_procedure", PROCEDURES, *_KEY_COLUMNS),
    IMMUNIZATIONS: _gold_table("fact_immunization", IMMUNIZATIONS, *_KEY_COLUMNS),
}

GOLD = {PATIENTS: DIM_PATIENT, **FACTS}

PATIENT_ATTRIBUTES = [name for name in DIM_PATIENT.columns if name != "patient_key"]


@dataclass(frozen=True)
class Calendar:
    """The inclusive range of the date dimension. Monthly and yearly reports exclude rows outside it."""

    first_day: date = date(2010, 1, 1)
    last_day: date = date(2030, 12, 31)

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"The calendar ends on {self.last_day}, before it starts on {self.first_day}"
            )

    def covers(self, timestamp_column: str) -> Column:
        """Return a date range filter. Compares the column directly with constants to allow predicate pushdown."""
        start = utc_midnight(lit(self.first_day))
        end = utc_midnight(date_add(lit(self.last_day), 1))
        return (col(timestamp_column) >= start) & (col(timestamp_column) < end)


def date_dimension(spark: SparkSession, calendar: Calendar = Calendar()) -> DataFrame:
    """Build the date dimension with one row per day. Weeks are ISO weeks, and `day_of_week` 1 is Sunday."""
    days = spark.range(
        0, (calendar.last_day - calendar.first_day).days + 1, numPartitions=1
    )
    day = col("full_date")
    return days.select(
        date_add(lit(calendar.first_day), col("id").cast("int")).alias("full_date")
    ).select(
        day,
        (year(day) * 10_000 + month(day) * 100 + dayofmonth(day)).alias("date_key"),
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        date_format(day, "MMMM").alias("month_name"),
        weekofyear(day).alias("week_of_year"),
        dayofmonth(day).alias("day"),
        dayofweek(day).alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
    )


def join_date_dimension(encounters: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Join encounters to the date dimension on their UTC start date, dropping those outside its range."""
    return encounters.withColumn("full_date", utc_date("start_datetime")).join(
        dim_date, "full_date"
    )


def patient_dimension(patients: DataFrame) -> DataFrame:
    """Assign surrogate keys to silver patients in id order, starting at 1. A new patient can shift existing keys."""
    return with_dense_keys(
        patients.select(*PATIENT_ATTRIBUTES), ["patient_id"], "patient_key"
    )


def with_patient_key(
    rows: DataFrame,
    dim_patient: DataFrame,
    sample: DataFrame | None = None,
    *,
    repeated: bool = False,
) -> DataFrame:
    """Add `patient_key` from the patient dimension, dropping unmatched rows."""
    keys = dim_patient.select("patient_id", "patient_key")
    return lookup(
        rows, keys, "patient_id", sample=sample, repeated=repeated, narrow=True
    )
