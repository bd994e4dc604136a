"""Headline KPIs. Rankings break ties by name or id, so results are deterministic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, lit

from wardlake.functions import money
from wardlake.operators.summaries import count_by, union_all
from wardlake.plans.records import RecordsLike, open_records
from wardlake.plans.star import join_date_dimension
from wardlake.sources.feeds import (
    CONDITIONS,
    ENCOUNTERS,
    MEDICATIONS,
    PATIENTS,
    PROCEDURES,
)

DEMOGRAPHIC_COLUMNS = ("gender", "race", "ethnicity")


def headline_totals(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Return a single row with the patient and encounter counts and the total and average claim cost."""
    records = open_records(spark, source)
    patients = records.patient_ids.select(lit(True).alias("patient"))
    encounters = records.clean(ENCOUNTERS, "total_claim_cost").withColumn(
        "encounter", lit(True)
    )
    return union_all([patients, encounters]).agg(
        count("patient").alias("total_patients"),
        count("encounter").alias("total_encounters"),
        money.total("total_claim_cost").alias("total_healthcare_cost"),
        money.average("total_claim_cost").alias("avg_encounter_cost"),
    )


def encounters_by_type(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Count encounters per class, most frequent first."""
    encounters = open_records(spark, source).clean(ENCOUNTERS, "encounter_class")
    return count_by(encounters, "encounter_class", name="total_encounters")


def cost_by_type(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Return the encounter count, total cost and average cost per class, highest total cost first."""
    encounters = open_records(spark, source).clean(
        ENCOUNTERS, "encounter_class", "total_claim_cost"
    )
    return (
        encounters.groupBy("encounter_class")
        .agg(
            count("*").alias("encounters"),
            money.total("total_claim_cost").alias("total_cost"),
            money.average("total_claim_cost").alias("average_cost"),
        )
        .orderBy(desc("total_cost"), "encounter_class")
    )


def top_conditions(
    spark: SparkSession, source: RecordsLike, top: int = 10
) -> DataFrame:
    """Return the most frequent conditions. Codes that share a description are counted together."""
    conditions = open_records(spark, source).clean(CONDITIONS, "condition_description")
    return count_by(conditions, "condition_description", name="condition_count").limit(
        top
    )


def top_medications(
    spark: SparkSession, source: RecordsLike, top: int = 10
) -> DataFrame:
    """Return the most frequently prescribed medications, grouped by description."""
    medications = open_records(spark, source).clean(
        MEDICATIONS, "medication_description"
    )
    return count_by(
        medications, "medication_description", name="prescription_count"
    ).limit(top)


def top_procedures(
    spark: SparkSession, source: RecordsLike, top: int = 10
) -> DataFrame:
    """Return the most frequent procedures, grouped by description."""
    procedures = open_records(spark, source).clean(PROCEDURES, "procedure_description")
    return count_by(procedures, "procedure_description", name="procedure_count").limit(
        top
    )


def top_patients_by_expenses(
    spark: SparkSession, source: RecordsLike, top: int = 10
) -> DataFrame:
    """Return the patients with the highest lifetime expenses in their latest record."""
    columns = ("patient_id", "first_name", "last_name", "healthcare_expenses")
    patients = open_records(spark, source).clean(PATIENTS, *columns)
    return patients.orderBy(desc("healthcare_expenses"), "patient_id").limit(top)


def top_patients_by_encounters(
    spark: SparkSession, source: RecordsLike, top: int = 10
) -> DataFrame:
    """Return the patients with the most encounters."""
    encounters = open_records(spark, source).clean(ENCOUNTERS, "patient_id")
    return count_by(encounters, "patient_id", name="encounter_count").limit(top)


def monthly_encounters(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Count encounters per month of the date dimension, in chronological order."""
    return _encounters_per_period(spark, source, "year", "month", "month_name")


def yearly_encounters(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Count encounters per year of the date dimension, in chronological order."""
    return _encounters_per_period(spark, source, "year")


def patient_demographics(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Count patients by gender, by race and by ethnicity in a single pass."""
    patients = open_records(spark, source).clean(PATIENTS, *DEMOGRAPHIC_COLUMNS)
    return (
        patients.unpivot([], DEMOGRAPHIC_COLUMNS, "attribute", "attribute_value")
        .groupBy("attribute", "attribute_value")
        .agg(count("*").alias("patient_count"))
        .orderBy("attribute", desc("patient_count"), "attribute_value")
    )


def _encounters_per_period(
    spark: SparkSession, source: RecordsLike, *period_columns: str
) -> DataFrame:
    records = open_records(spark, source)
    encounters = join_date_dimension(
        records.clean(ENCOUNTERS, "start_datetime"), records.dim_date()
    )
    return (
        encounters.groupBy(*period_columns)
        .agg(count("*").alias("total_encounters"))
        .orderBy(*period_columns)
    )
