"""Reports on encounter costs, cost components and payer coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    grouping_id,
    isnotnull,
    percentile_approx,
    try_divide,
    zeroifnull,
)

from wardlake.functions import money
from wardlake.functions.dates import utc_year
from wardlake.operators.summaries import union_all
from wardlake.plans.records import RecordsLike, open_records
from wardlake.sources.feeds import ENCOUNTERS, IMMUNIZATIONS, MEDICATIONS, PROCEDURES

# Maps each encounter cost component to its line item feed and price column.
ITEM_COSTS = {
    "medication_cost": (MEDICATIONS, "total_cost"),
    "procedure_cost": (PROCEDURES, "base_cost"),
    "immunization_cost": (IMMUNIZATIONS, "base_cost"),
}

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
PERCENTILE_ACCURACY = 10_000


def cost_breakdown(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Return each encounter's claim cost along with its medication, procedure and immunization costs.

    Line items must match on both encounter id and patient id. They are aggregated before the
    join to avoid fan-out across feeds.
    """
    records = open_records(spark, source)
    join_keys = ["encounter_id", "patient_id"]
    items = union_all(
        records.unchecked(feed, *join_keys, price).toDF(*join_keys, name)
        for name, (feed, price) in ITEM_COSTS.items()
    )
    cost_sums = [money.total(name).alias(name) for name in ITEM_COSTS]
    totals = items.groupBy(*join_keys).agg(*cost_sums, count("*").alias("items"))
    encounters = records.clean(ENCOUNTERS, *join_keys, "total_claim_cost")
    zero_filled_columns = {name: zeroifnull(name) for name in [*ITEM_COSTS, "items"]}
    return encounters.join(totals, join_keys, "left").withColumns(zero_filled_columns)


def cost_cube(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Aggregate encounters, distinct patients and cost by year, class and gender, with all subtotals.

    `level` is a bitmask of the rolled-up dimensions (year = 4, class = 2, gender = 1) that distinguishes
    subtotals from actual nulls. Only encounters that start within the date dimension are included.
    """
    records = open_records(spark, source)
    encounters = records.unchecked(
        ENCOUNTERS,
        "patient_id",
        "start_datetime",
        "encounter_class",
        "total_claim_cost",
    )
    per_patient = (
        encounters.filter(records.calendar().covers("start_datetime"))
        .withColumn("year", utc_year("start_datetime"))
        .groupingSets(
            [
                ("patient_id", *dims)
                for dims in [
                    ("year", "encounter_class"),
                    ("year",),
                    ("encounter_class",),
                    (),
                ]
            ],
            "patient_id",
            "year",
            "encounter_class",
        )
        .agg(
            grouping_id().alias("level"),
            count("*").alias("encounters"),
            F.sum("total_claim_cost").alias("cost"),
        )
    )
    # Each patient has one gender, so patient counts roll up across genders without double counting.
    group_keys = ("level", "year", "encounter_class")
    return (
        records.with_attributes(per_patient, ENCOUNTERS, "gender")
        .groupingSets([(*group_keys, "gender"), group_keys], *group_keys, "gender")
        .agg(
            grouping("gender").alias("all_genders"),
            F.sum("encounters").alias("encounters"),
            count("*").alias("patients"),
            money.total("cost").alias("total_cost"),
        )
        .withColumn("level", (col("level") * 2 + col("all_genders")).cast("int"))
        .drop("all_genders")
    )


def payer_coverage(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Return the claimed, covered and uncovered amounts per payer and year of the date dimension.

    Encounters with a null claim cost or coverage are excluded, so that both sums cover the same claims.
    """
    records = open_records(spark, source)
    encounters = records.clean(
        ENCOUNTERS, "payer_id", "start_datetime", "total_claim_cost", "payer_coverage"
    )
    has_amounts = isnotnull("total_claim_cost") & isnotnull("payer_coverage")
    return (
        encounters.filter(records.calendar().covers("start_datetime") & has_amounts)
        .groupBy("payer_id", utc_year("start_datetime").alias("year"))
        .agg(
            count("*").alias("encounters"),
            money.total("total_claim_cost").alias("claimed"),
            money.total("payer_coverage").alias("covered"),
        )
        .withColumn("uncovered", money.round_to_cents(col("claimed") - col("covered")))
        .withColumn("coverage_rate", try_divide("covered", "claimed"))
    )


def cost_percentiles(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Return the median and upper percentiles of claim cost per class, since outliers distort the average.

    Each percentile is an observed cost with a relative rank error of at most 1 / `PERCENTILE_ACCURACY`.
    They are approximated from per-task sketches, which avoids sorting a class in a single partition.
    """
    encounters = open_records(spark, source).clean(
        ENCOUNTERS, "encounter_class", "total_claim_cost"
    )
    costs = percentile_approx(
        "total_claim_cost", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        encounters.filter(isnotnull("total_claim_cost"))
        .groupBy("encounter_class")
        .agg(
            count("*").alias("encounters"),
            *[costs[index].alias(name) for index, name in enumerate(PERCENTILES)],
        )
    )
