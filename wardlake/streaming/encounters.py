"""Maintain silver encounters and their monthly cost from a stream of new, duplicate and corrected rows.

Corrections can arrive arbitrarily late, so version state can never be evicted. The stream is
therefore stateless, and each micro-batch is merged into the stored table.

`patients` specifies the patient source and defaults to `source`. Encounters with an unknown patient
are put on hold. Patients are reloaded at job startup and for every micro-batch, and held
encounters are released once their patient record arrives.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlake.incremental.merging import merge_versions, get_silver_log
from wardlake.incremental.restating import get_mart_log, restate_rollup
from wardlake.operators.joins import lookup
from wardlake.plans.marts import Rollup
from wardlake.plans.records import RecordsLike, open_records, open_silver
from wardlake.sources.deliveries import Source, open_source
from wardlake.sources.feeds import ENCOUNTERS, PATIENTS
from wardlake.storage.change_log import HELD, ChangeLog
from wardlake.storage.lakehouse import WriterKind, Lakehouse, Target
from wardlake.storage.scratch import materialize
from wardlake.storage.tables import no_rows
from wardlake.streaming.micro_batches import process_micro_batches

MONTHLY_COST_BY_TYPE = Rollup(
    "monthly_cost_by_type",
    ENCOUNTERS,
    groups=("year", "month", "encounter_class"),
    count="total_encounters",
    amount="total_claim_cost",
    total="total_cost",
)


def keep_silver_encounters(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    every: str | None = None,
    patients: RecordsLike | None = None,
) -> DataFrame:
    """Upsert incoming rows into the silver encounters table, ignoring versions older than the stored one."""
    silver_log = get_silver_log(
        Lakehouse.at(spark, target), ENCOUNTERS, WriterKind.STREAMS
    )
    _merge_stream(silver_log, source, patients, every, after_batch=lambda: None)
    return silver_log.rows()


def keep_monthly_cost(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    every: str | None = None,
    patients: RecordsLike | None = None,
) -> DataFrame:
    """Upsert silver encounters and incrementally update the count and cost per month and encounter class."""
    lake = Lakehouse.at(spark, target)
    records = open_records(spark, source)
    silver_log = get_silver_log(lake, ENCOUNTERS, WriterKind.STREAMS)
    mart_log = get_mart_log(lake, MONTHLY_COST_BY_TYPE.table, WriterKind.STREAMS)

    def compute_mart_changes() -> DataFrame:
        return restate_rollup(
            MONTHLY_COST_BY_TYPE, mart_log, silver_log.changes(mart_log.steps), records
        )

    def sync_mart() -> None:
        for step in range(mart_log.steps, silver_log.steps):
            mart_log.apply(step, compute_mart_changes)

    sync_mart()
    _merge_stream(silver_log, source, patients, every, after_batch=sync_mart)
    return mart_log.rows()


def _merge_stream(
    silver_log: ChangeLog,
    source: Source,
    patients: RecordsLike | None,
    every: str | None,
    after_batch: Callable[[], None],
) -> None:
    spark = silver_log.lake.spark
    stream_df = open_source(spark, source).stream(ENCOUNTERS)

    def read_patient_ids() -> DataFrame:
        return open_silver(spark, patients or source).clean(PATIENTS, "patient_id")

    def merge_batch(batch_df: DataFrame) -> None:
        def compute_changes() -> DataFrame:
            patient_ids = materialize(read_patient_ids(), "patients")
            # Any patient may be new since the last step. Treating them all as new is safe for a versioned feed.
            return merge_versions(
                ENCOUNTERS, silver_log, batch_df, patient_ids, newcomers=patient_ids
            )

        # The merge is idempotent, so a replayed micro-batch can be applied as the next step.
        silver_log.apply(silver_log.steps, compute_changes)
        after_batch()

    if silver_log.steps:
        silver_log.publish()
        if not lookup(
            silver_log.standing(HELD), read_patient_ids(), "patient_id", "left_semi"
        ).isEmpty():
            merge_batch(no_rows(spark, dict(stream_df.dtypes)))
    process_micro_batches(
        stream_df, silver_log, lambda batch_df, _: merge_batch(batch_df), every
    )
