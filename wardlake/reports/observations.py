"""Summary reports on observations, the largest table. Each prunes columns before any shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    stddev_samp,
    struct,
    trim,
)

from wardlake.functions.dates import utc_year
from wardlake.functions.parsing import DECIMAL_PATTERN, parse
from wardlake.operators.joins import lookup
from wardlake.plans.cleansing import standardize
from wardlake.plans.records import RecordsLike, open_records
from wardlake.sources.feeds import OBSERVATIONS

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%.
SKETCH_BITS = 14


def value_statistics(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Return the count, range, mean and standard deviation of numeric values per code and unit.

    A value is numeric if it is a plain decimal after trimming, regardless of its declared type.
    '<0.5', '12,5' and 'NaN' are not numeric.
    """
    records = open_records(spark, source)
    numeric_value = parse(trim("observation_value"), "double", DECIMAL_PATTERN).alias(
        "number"
    )
    observations = records.unchecked(OBSERVATIONS).select(
        "patient_id", "observation_code", "units", numeric_value
    )
    return (
        records.of_known_patients(observations, OBSERVATIONS)
        .groupBy("observation_code", "units")
        .agg(
            count("*").alias("records"),
            count("number").alias("numeric_records"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            avg("number").alias("mean_value"),
            stddev_samp("number").alias("stddev_value"),
        )
    )


def latest_results(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Return the latest result per patient and code, with the number of timestamped results.

    Timestamp ties are broken by the latest batch, then by the greatest raw value and unit.
    Reads bronze, because only that layer has those columns.
    """
    records = open_records(spark, source)
    results = records.raw(OBSERVATIONS).filter(
        isnotnull("patient") & isnotnull("code") & isnotnull("date_ts")
    )
    latest = results.groupBy("patient", "code").agg(
        F.max(struct("date_ts", "_batch_id", "value_text", "units")).alias("result"),
        count("*").alias("records"),
    )
    matched = lookup(
        latest,
        records.patient_ids.toDF("patient"),
        "patient",
        "left_semi",
        sample=results,
    )
    output_columns = [
        "patient_id",
        "observation_code",
        "observation_datetime",
        "observation_value",
        "units",
        "records",
    ]
    return standardize(OBSERVATIONS, matched.select("*", "result.*"), output_columns)


def patients_per_observation(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Return row counts and approximate distinct patient counts per code and year of the date dimension.

    A null year marks the total across all years. Its estimate merges the yearly HyperLogLog
    sketches, so the observations are scanned only once.
    """
    records = open_records(spark, source)
    in_range = records.dated(OBSERVATIONS, "observation_datetime")
    observations = in_range.select(
        "patient_id", "observation_code", utc_year("observation_datetime").alias("year")
    )
    return (
        records.of_known_patients(observations, OBSERVATIONS)
        .groupBy("observation_code", "year")
        .agg(
            count("*").alias("records"),
            hll_sketch_agg("patient_id", SKETCH_BITS).alias("patients"),
        )
        .groupingSets(
            [("observation_code", "year"), ("observation_code",)],
            "observation_code",
            "year",
        )
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
        )
    )
