"""Patient-level activity reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wardlake.functions import money
from wardlake.operators.skew import find_hot_keys
from wardlake.operators.summaries import union_all
from wardlake.operators.timelines import merge_periods
from wardlake.plans.records import RecordsLike, Records, open_records
from wardlake.sources.feeds import CHILD_FEEDS, ENCOUNTERS, MEDICATIONS, PATIENTS, Feed


def patient_summary(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Return each patient's encounter count, cost and date range, and their row count in every other child table."""
    other_feeds = [feed for feed in CHILD_FEEDS if feed != ENCOUNTERS]
    return (
        _union_with_feed_flags(
            open_records(spark, source),
            CHILD_FEEDS,
            "start_datetime",
            "total_claim_cost",
        )
        .groupBy("patient_id")
        .agg(
            count(PATIENTS.name).alias("known"),
            count(ENCOUNTERS.name).alias("encounters"),
            money.sum_or_zero("total_claim_cost").alias("total_cost"),
            F.min("start_datetime").alias("first_encounter"),
            F.max("start_datetime").alias("last_encounter"),
            *[count(feed.name).alias(feed.name) for feed in other_feeds],
        )
        .filter(col("known") > 0)
        .drop("known")
    )


def rows_per_patient(records: Records, feeds: Sequence[Feed]) -> DataFrame:
    """Return every `patient_id` with its row count in each feed, in a column named after the feed."""
    counts = [count(feed.name).alias(feed.name) for feed in (PATIENTS, *feeds)]
    per_patient = (
        _union_with_feed_flags(records, feeds).groupBy("patient_id").agg(*counts)
    )
    return per_patient.filter(col(PATIENTS.name) > 0).drop(PATIENTS.name)


def medication_episodes(spark: SparkSession, source: RecordsLike) -> DataFrame:
    """Merge overlapping or adjacent prescriptions into episodes per patient and medication.

    An episode is open-ended if any of its prescriptions is. Prescriptions with a null start, or
    that end before they start, are excluded.
    """
    records = open_records(spark, source)
    start = col("medication_start_datetime")
    stop = col("medication_end_datetime")
    keys = ["patient_id", "medication_code"]
    periods = (
        records.unchecked(MEDICATIONS)
        .filter(start.isNotNull() & (stop.isNull() | (stop >= start)))
        .select(
            *keys, start.alias("episode_start"), stop.alias("episode_end"), "total_cost"
        )
        .withColumn("prescriptions", lit(1))
    )
    is_hot_key = find_hot_keys(periods, keys)
    episodes = merge_periods(
        periods,
        keys,
        "episode_start",
        "episode_end",
        ["prescriptions", "total_cost"],
        is_hot_key,
    )
    return records.of_known_patients(episodes, MEDICATIONS).withColumn(
        "total_cost", money.round_to_cents("total_cost")
    )


def _union_with_feed_flags(
    records: Records, feeds: Sequence[Feed], *encounter_columns: str
) -> DataFrame:
    """Union the patients with the given feeds, flagging each feed's rows in a column named after it.

    Grouping the result by patient needs only one shuffle of partial counts and no join.
    """

    def read_with_flag(feed: Feed) -> DataFrame:
        columns = encounter_columns if feed == ENCOUNTERS else ()
        return records.unchecked(feed, "patient_id", *columns).withColumn(
            feed.name, lit(True)
        )

    return union_all(read_with_flag(feed) for feed in (PATIENTS, *feeds))
