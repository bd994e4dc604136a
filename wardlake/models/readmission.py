"""Predict the risk that a discharged patient is readmitted within 30 days."""

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    log1p,
    zeroifnull,
)

from wardlake.functions.dates import utc_date
from wardlake.models.features import (
    age_in_decades,
    has_valid_duration,
    log_duration_hours,
)
from wardlake.operators.skew import find_hot_keys
from wardlake.operators.timelines import SUM, with_event_aggregates
from wardlake.plans.records import RecordsLike, Records, open_records
from wardlake.reports.stays import (
    READMISSION_DAYS,
    STAY_COLUMNS,
    is_inpatient_stay,
    with_readmission,
)
from wardlake.sources.feeds import ENCOUNTERS
from wardlake.storage.scratch import materialize

HISTORY_FEATURES = ("visits", "admissions", "emergencies")
FEATURES = ("age", "has_length", "log_hours", *HISTORY_FEATURES)


def readmission_risks(
    spark: SparkSession, source: RecordsLike, score_from: date = date(2024, 1, 1)
) -> DataFrame:
    """Return the predicted `risk` and `readmitted` label for each stay ending on or after `score_from`.

    A logistic regression is trained on stays that ended more than 30 days before that date, so their
    outcomes were known by then. Features use only data available at discharge: patient age, length
    of stay, and counts of the patient's encounters started before discharge.
    """
    examples = materialize(
        _build_labeled_examples(open_records(spark, source)), "examples"
    )
    training_df = examples.filter(
        col("day") < score_from - timedelta(days=READMISSION_DAYS)
    )
    scoring_df = examples.filter(col("day") >= score_from)

    stay_count, readmission_count = training_df.agg(
        count("*"), count_if("readmitted")
    ).first()
    if 0 < readmission_count < stay_count:
        predictions = (
            _build_regression_pipeline()
            .fit(training_df.withColumn("label", col("readmitted").cast("double")))
            .transform(scoring_df)
        )
    else:
        # A classifier needs both classes in the training data, so fall back to the smoothed base rate.
        predictions = scoring_df.withColumn(
            "risk", lit((readmission_count + 1) / (stay_count + 2))
        )
    return predictions.select("encounter_id", "readmitted", "risk")


def _build_labeled_examples(records: Records) -> DataFrame:
    started_encounters = records.unchecked(
        ENCOUNTERS, *STAY_COLUMNS, "encounter_class"
    ).filter(isnotnull("start_datetime"))
    encounters = materialize(started_encounters, "encounters")
    events = encounters.select(
        "patient_id",
        "start_datetime",
        lit(1).alias("visits"),
        (col("encounter_class") == "inpatient").cast("int").alias("admissions"),
        (col("encounter_class") == "emergency").cast("int").alias("emergencies"),
    )
    stays = encounters.filter(is_inpatient_stay())
    is_hot = find_hot_keys(encounters, ["patient_id"])
    histories = with_event_aggregates(
        stays,
        events,
        ["patient_id"],
        row_time="end_datetime",
        event_time="start_datetime",
        values=dict.fromkeys(HISTORY_FEATURES, SUM),
        is_hot=is_hot,
    )
    outcomes = with_readmission(stays, is_hot).select("encounter_id", "readmitted")
    return records.with_attributes(
        histories.join(outcomes, "encounter_id"), ENCOUNTERS, "birth_date"
    ).select(
        "encounter_id",
        "readmitted",
        utc_date("end_datetime").alias("day"),
        age_in_decades().alias("age"),
        has_valid_duration().alias("has_length"),
        log_duration_hours().alias("log_hours"),
        *[log1p(zeroifnull(name)).alias(name) for name in HISTORY_FEATURES],
    )


def _build_regression_pipeline() -> Pipeline:
    """Build a logistic regression pipeline. Its IRLS solver needs only a few passes for so few features."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            GeneralizedLinearRegression(
                family="binomial", regParam=0.01, tol=1e-3, predictionCol="risk"
            ),
        ]
    )
