"""Predict the expected claim cost of each encounter to help detect anomalous claims.

Log cost is modelled as a sum of terms. Each term is a coefficient table with one row per class, code
or other group, fitted to the residuals of the preceding terms and joined to the encounters.
This lets the model scale to code lists of any cardinality.
"""

import math
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    exp,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    median,
    struct,
    var_pop,
)

from wardlake.functions.dates import utc_date
from wardlake.models.features import (
    age_in_decades,
    has_valid_duration,
    log_duration_hours,
)
from wardlake.operators.joins import lookup
from wardlake.plans.records import RecordsLike, Records, open_records
from wardlake.sources.feeds import ENCOUNTERS
from wardlake.storage.scratch import materialize

# Training labels are clipped to this distance from the class median to limit the influence of outliers.
MAX_LOG_DEVIATION = math.log(20)

# Bound on the absolute log cost that keeps the predicted cost a finite, positive double.
_MAX_LOG_COST = 700.0


class Term(NamedTuple):
    """A per-group intercept and optional feature slope. `prior_rows` shrinks small groups' intercepts towards 0."""

    group: tuple[str, ...]
    feature: str | None = None
    prior_rows: int = 0


# Hourly cost varies by class (e.g. hospice vs. surgery), so each class has its own duration slope.
# That slope is fitted twice because the first fit is confounded by per-code costs.
# Every example has a date, so the first term is a global baseline for all encounters.
TERMS = (
    Term(("is_dated",), "log_hours"),
    Term(("encounter_class",)),
    Term(("encounter_class", "has_length"), "log_hours", prior_rows=1),
    Term(("encounter_code",), prior_rows=3),
    Term(("encounter_class", "encounter_code"), prior_rows=3),
    Term(("encounter_class", "has_length"), "log_hours", prior_rows=3),
    Term(("gender",), "age", prior_rows=30),
)


def expected_costs(
    spark: SparkSession, source: RecordsLike, score_from: date = date(2024, 1, 1)
) -> DataFrame:
    """Train on encounters that start before `score_from` and return `predicted_cost` for the rest.

    Only encounters with a start time and a positive claim cost are included. Features are encounter
    class, code and duration, plus patient age and gender. Predictions are null if the training set is empty.
    """
    examples_df = materialize(_build_examples(open_records(spark, source)), "examples")
    is_training = (col("day") < score_from) & (col("log_cost") < math.inf)
    should_score = col("day") >= score_from
    output_columns = ("encounter_id", "total_claim_cost")

    train_df = examples_df.filter(is_training)
    scored_df = examples_df.filter(should_score).withColumn("fitted", lit(0.0))
    if train_df.isEmpty():
        return scored_df.select(
            *output_columns, lit(None).cast("double").alias("predicted_cost")
        )

    train_df = _with_label(train_df).withColumn("fitted", lit(0.0))
    for term in TERMS:
        coef_df = _fit_term(term, train_df)
        train_df = _apply_term(term, coef_df, train_df, examples_df)
        scored_df = _apply_term(term, coef_df, scored_df, examples_df)
    log_cost = least(greatest("fitted", lit(-_MAX_LOG_COST)), lit(_MAX_LOG_COST))
    return scored_df.select(*output_columns, exp(log_cost).alias("predicted_cost"))


def _build_examples(records: Records) -> DataFrame:
    encounter_columns = (
        "encounter_id",
        "encounter_class",
        "encounter_code",
        "total_claim_cost",
    )
    encounters_df = records.unchecked(
        ENCOUNTERS, "patient_id", "start_datetime", "end_datetime", *encounter_columns
    )
    claims_df = encounters_df.filter(
        isnotnull("start_datetime") & (col("total_claim_cost") > 0)
    )
    return records.with_attributes(
        claims_df, ENCOUNTERS, "birth_date", "gender"
    ).select(
        *encounter_columns,
        "gender",
        utc_date("start_datetime").alias("day"),
        isnotnull("start_datetime").alias("is_dated"),
        age_in_decades().alias("age"),
        has_valid_duration().alias("has_length"),
        log_duration_hours().alias("log_hours"),
        log("total_claim_cost").alias("log_cost"),
    )


def _with_label(train_df: DataFrame) -> DataFrame:
    """Add the training `label`: `log_cost` clipped to within `MAX_LOG_DEVIATION` of its class median."""
    keyed_df = _with_group_key(Term(("encounter_class",)), train_df)
    medians_df = materialize(
        keyed_df.groupBy("group").agg(median(F.round("log_cost", 2)).alias("median")),
        "medians",
    )
    lower = col("median") - MAX_LOG_DEVIATION
    upper = col("median") + MAX_LOG_DEVIATION
    return lookup(keyed_df, medians_df, "group").withColumn(
        "label", least(greatest("log_cost", lower), upper)
    )


def _with_group_key(term: Term, df: DataFrame) -> DataFrame:
    """Add the term's `group` join key and `feature`. The key is a struct so that joins are null-safe on its fields."""
    feature = col(term.feature) if term.feature else lit(0.0)
    return df.withColumns({"group": struct(*term.group), "feature": feature})


def _fit_term(term: Term, train_df: DataFrame) -> DataFrame:
    """Fit a ridge regression to the residuals of each group."""
    residual = col("label") - col("fitted")
    row_count = count("*")
    intercept = (F.sum(residual) / (row_count + term.prior_rows)).alias("level")
    slope = (
        row_count
        * covar_pop("feature", residual)
        / (row_count * var_pop("feature") + 1)
    ).alias("slope")
    groups = _with_group_key(term, train_df).groupBy("group")
    return materialize(
        groups.agg(intercept, slope, avg("feature").alias("centre")), "term"
    )


def _apply_term(
    term: Term, coef_df: DataFrame, df: DataFrame, sample_df: DataFrame
) -> DataFrame:
    """Add the term's contribution to `fitted`. Groups not seen in training contribute 0."""
    joined_df = lookup(
        _with_group_key(term, df),
        coef_df,
        "group",
        "left",
        sample=_with_group_key(term, sample_df),
    )
    prediction = expr("fitted + coalesce(level + slope * (feature - centre), 0)")
    return joined_df.withColumn("fitted", prediction).drop("level", "slope", "centre")
