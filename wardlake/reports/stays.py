"""Reports on hospital stays: inpatient encounters with a start time and a stop time at or after it."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    make_date,
    sequence,
    unix_micros,
    when,
    year,
)

from wardlake.functions.dates import MICROSECONDS_PER_DAY, utc_date
from wardlake.operators.skew import find_hot_keys
from wardlake.operators.timelines import LEAST, with_event_aggregates
from wardlake.plans.records import RecordsLike, Records, open_records
from wardlake.sources.feeds import ENCOUNTERS
from wardlake.storage.scratch import materialize

READMISSION_DAYS = 30

STAY_COLUMNS = ("encounter_id", "patient_id", "start_datetime", "end_datetime")


def readmissions(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Return each stay with the patient's next admission and a flag for readmission within 30 days of discharge."""
    stays = materialize(_get_inpatient_stays(open_records(spark, source)), "stays")
    flagged_stays = with_readmission(stays, find_hot_keys(stays, ["patient_id"]))
    discharged = col("end_datetime").alias("discharged")
    return flagged_stays.select(
        "encounter_id", "patient_id", discharged, "next_admission", "readmitted"
    )


def daily_census(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Count admissions, discharges and active stays for each day in the date dimension.

    Stays are exploded by year rather than by day. In each year it overlaps, a stay increments a running
    total on its first day and decrements it after its last, so the window can be partitioned by year.
    """
    records = open_records(spark, source)
    calendar = records.calendar()
    admitted = col("admitted")
    discharged = col("discharged")
    intervals = (
        _get_inpatient_stays(records)
        .groupBy(
            utc_date("start_datetime").alias("admitted"),
            utc_date("end_datetime").alias("discharged"),
        )
        .agg(count("*").alias("stays"))
        .filter((admitted <= calendar.last_day) & (discharged >= calendar.first_day))
    )
    start = greatest(admitted, lit(calendar.first_day))
    end = least(discharged, lit(calendar.last_day))
    yearly_intervals = intervals.withColumn(
        "year", explode(sequence(year(start), year(end)))
    )
    event_dates = yearly_intervals.select(
        "stays",
        greatest(start, make_date("year", lit(1), lit(1))).alias("entering"),
        when(year(admitted) == col("year"), admitted).alias("admissions"),
        when(year(discharged) == col("year"), discharged).alias("discharges"),
    )
    event_types = ["entering", "admissions", "discharges"]
    events = event_dates.unpivot("stays", event_types, "event", "full_date")
    daily_counts = events.groupBy("full_date").pivot("event", event_types).sum("stays")

    ytd_window = Window.partitionBy("year").orderBy("full_date")
    census = F.sum(col("entering") - col("discharges")).over(ytd_window) + col(
        "discharges"
    )
    all_dates = (
        records.dim_date()
        .join(daily_counts, "full_date", "left")
        .fillna(0, event_types)
    )
    return all_dates.select(
        "full_date", "admissions", "discharges", census.alias("census")
    )


def is_inpatient_stay() -> Column:
    return (col("encounter_class") == "inpatient") & (
        col("end_datetime") >= col("start_datetime")
    )


def with_readmission(stays: DataFrame, is_hot: Column | None) -> DataFrame:
    """Add `next_admission` and `readmitted` to materialized stays. `is_hot` flags skewed patient keys.

    The next admission is the patient's first one strictly after the discharge, so a transfer that
    overlaps the stay is not a readmission.
    """
    enriched = with_event_aggregates(
        stays,
        stays.withColumn("next_admission", col("start_datetime")),
        ["patient_id"],
        row_time="end_datetime",
        event_time="start_datetime",
        values={"next_admission": LEAST},
        is_hot=is_hot,
        later=True,
    )
    gap = unix_micros("next_admission") - unix_micros("end_datetime")
    return enriched.withColumn(
        "readmitted",
        coalesce(gap <= READMISSION_DAYS * MICROSECONDS_PER_DAY, lit(False)),
    )


def _get_inpatient_stays(records: Records) -> DataFrame:
    encounters = records.unchecked(ENCOUNTERS, *STAY_COLUMNS, "encounter_class")
    return records.of_known_patients(
        encounters.filter(is_inpatient_stay()).select(*STAY_COLUMNS), ENCOUNTERS
    )
