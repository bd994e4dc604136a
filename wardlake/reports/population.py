"""Population health reports on condition prevalence, co-occurrence and immunization coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    year,
)

from wardlake.functions.dates import utc_year
from wardlake.operators.cooccurrence import count_cooccurrences
from wardlake.operators.joins import lookup
from wardlake.plans.records import RecordsLike, open_records
from wardlake.session import run_concurrently
from wardlake.sources.feeds import CONDITIONS, IMMUNIZATIONS, PATIENTS
from wardlake.storage.scratch import materialize


def condition_prevalence(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Return the share of patients ever diagnosed with each condition, by gender and birth decade."""
    records = open_records(spark, source)
    decade = (floor(year("birth_date") / 10) * 10).cast("int")
    # A struct join key is null-safe: cohorts match even when gender or decade is null.
    cohort = struct("gender", decade.alias("birth_decade")).alias("cohort")

    diagnoses = records.unchecked(CONDITIONS, "patient_id", "condition_code").distinct()
    cases = (
        records.with_attributes(diagnoses, CONDITIONS, "gender", "birth_date")
        .groupBy("condition_code", cohort)
        .agg(count("*").alias("patients"))
    )
    cohort_sizes = (
        records.clean(PATIENTS, "gender", "birth_date")
        .groupBy(cohort)
        .agg(count("*").alias("population"))
    )
    prevalence = (col("patients") / col("population")).alias("prevalence")
    return cases.join(cohort_sizes, "cohort").select(
        "condition_code", "cohort.*", "patients", "population", prevalence
    )


def condition_pairs(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Return the patient count and lift for each pair of conditions that co-occur in a patient.

    A lift of 1 means the two conditions co-occur as often as expected if they were independent.
    """
    records = open_records(spark, source)
    diagnoses = records.of_known_patients(
        records.unchecked(CONDITIONS, "patient_id", "condition_code"), CONDITIONS
    )
    counts = count_cooccurrences(diagnoses, "patient_id", "condition_code").toDF(
        "code_a", "code_b", "patients"
    )
    counts, population = run_concurrently(
        spark, lambda: materialize(counts, "pairs"), records.patient_ids.count
    )

    condition_counts = counts.filter(col("code_a") == col("code_b")).select(
        "code_a", "patients"
    )
    pairs = counts.filter(col("code_a") < col("code_b"))
    with_count_a = lookup(pairs, condition_counts.toDF("code_a", "with_a"), "code_a")
    with_both_counts = lookup(
        with_count_a, condition_counts.toDF("code_b", "with_b"), "code_b", sample=pairs
    )
    lift = (
        col("patients")
        * float(population)
        / (col("with_a").cast("double") * col("with_b"))
    )
    return with_both_counts.select("code_a", "code_b", "patients", lift.alias("lift"))


def immunization_coverage(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Return the share of living patients vaccinated, per vaccine and year of the date dimension.

    A patient counts as alive from birth year through death year, inclusive. Doses outside that range,
    and those of patients without a birth date, are excluded, so coverage never exceeds 1.
    """
    records = open_records(spark, source)
    calendar = records.calendar()
    first_year = greatest(year("birth_date"), lit(calendar.first_day.year))
    last_year = least(year("death_date"), lit(calendar.last_day.year))
    is_alive_in_range = isnotnull("birth_date") & (first_year <= last_year)

    per_patient = (
        records.unchecked(IMMUNIZATIONS)
        .filter(calendar.covers("immunization_datetime"))
        .groupBy(
            "patient_id",
            utc_year("immunization_datetime").alias("year"),
            "immunization_code",
        )
        .agg(count("*").alias("doses"))
    )
    vaccination_counts = (
        records.with_attributes(per_patient, IMMUNIZATIONS, "birth_date", "death_date")
        .filter(is_alive_in_range & col("year").between(first_year, last_year))
        .groupBy("year", "immunization_code")
        .agg(F.sum("doses").alias("doses"), count("*").alias("vaccinated"))
    )
    population = (
        records.clean(PATIENTS, "birth_date", "death_date")
        .filter(is_alive_in_range)
        .select(explode(sequence(first_year, last_year)).alias("year"))
        .groupBy("year")
        .agg(count("*").alias("population"))
    )
    return vaccination_counts.join(population, "year").withColumn(
        "coverage", col("vaccinated") / col("population")
    )
