"""Streaming data quality monitoring for the observations feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    struct,
    trim,
    zeroifnull,
)

from wardlake.functions.dates import utc_date
from wardlake.incremental.restating import with_stored_row
from wardlake.operators.joins import with_match_flag
from wardlake.plans.records import RecordsLike, open_silver
from wardlake.sources.deliveries import Source, open_source
from wardlake.sources.feeds import OBSERVATIONS
from wardlake.storage.change_log import ChangeLog, build_change_rows
from wardlake.storage.lakehouse import WriterKind, Lakehouse, Target
from wardlake.storage.scratch import materialize
from wardlake.storage.tables import Table
from wardlake.streaming.micro_batches import process_micro_batches

DAILY_OBSERVATION_COUNTS = Table(
    "analytics",
    "daily_observation_counts",
    {
        "observation_date": "date",
        "category": "string",
        "records": "bigint",
        "orphans": "bigint",
        "null_codes": "bigint",
    },
    key=("observation_date", "category"),
)


def keep_daily_observation_counts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    every: str | None = None,
    patients: RecordsLike | None = None,
) -> DataFrame:
    """Maintain counts of total, orphaned (unknown patient) and null-code observations per day and category.

    Observations without a date are excluded. Each micro-batch adds its counts to the stored totals,
    so late data is never dropped. Skewed patient keys are detected per micro-batch. `patients`
    specifies the patient source and defaults to `source`; rows are checked against a snapshot
    of patient IDs taken at job startup.
    """
    source = open_source(spark, source)
    change_log = ChangeLog(
        Lakehouse.at(spark, target), DAILY_OBSERVATION_COUNTS, WriterKind.STREAMS
    )
    patient_ids = materialize(
        open_silver(spark, patients or source).patient_ids, "patients"
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        change_log.apply(
            batch_id,
            lambda: _merge_with_stored_counts(
                _daily_counts(batch_df, patient_ids), change_log
            ),
        )

    stream_df = source.stream(OBSERVATIONS).filter(isnotnull("date_ts"))
    process_micro_batches(
        stream_df.select("date_ts", "category", "patient", "code"),
        change_log,
        update_counts,
        every,
    )
    return change_log.rows()


def _daily_counts(observations: DataFrame, patient_ids: DataFrame) -> DataFrame:
    return (
        with_match_flag(observations, patient_ids, "patient", "known")
        .groupBy(
            utc_date("date_ts").alias("observation_date"),
            trim("category").alias("category"),
        )
        .agg(
            count("*").alias("records"),
            count_if(~col("known")).alias("orphans"),
            count_if(isnull("code")).alias("null_codes"),
        )
    )


def _merge_with_stored_counts(
    batch_counts: DataFrame, change_log: ChangeLog
) -> DataFrame:
    key_cols = change_log.table.key
    total_cols = [
        (col(name) + zeroifnull(f"old.{name}")).alias(name)
        for name in batch_counts.columns
        if name not in key_cols
    ]
    return build_change_rows(
        with_stored_row(batch_counts, change_log),
        col("old"),
        struct(*key_cols, *total_cols),
    )
