"""Apply deliveries to the lakehouse tables one at a time.

A lakehouse numbers its deliveries in first-seen order, and that sequence number is the step in every
table's `ChangeLog`. Each table tracks its completed steps, so after an interruption it resumes from
its first unprocessed delivery.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from wardlake.incremental import merging
from wardlake.incremental.restating import (
    KPI_HISTORY,
    get_mart_log,
    restate_kpis,
    restate_rollup,
)
from wardlake.operators.joins import lookup
from wardlake.plans.bronze import load_feed
from wardlake.plans.cleansing import CLEANSING_RULES
from wardlake.plans.marts import HEALTHCARE_KPIS, KPI_FEEDS, ROLLUPS, Rollup
from wardlake.plans.records import Records
from wardlake.plans.star import GOLD, with_patient_key
from wardlake.session import run_concurrently
from wardlake.sources.feeds import FEEDS, PATIENTS, Feed, FeedSource
from wardlake.storage.change_log import STEP, ChangeLog
from wardlake.storage.folders import Folder
from wardlake.storage.lakehouse import Lakehouse


class Delivery(NamedTuple):
    step: int
    batch_id: str


# Updates that can run concurrently for one delivery.
Stage = Sequence[Callable[[Delivery], None]]


class IncrementalPipeline:
    """Manages the change logs of a lakehouse and applies deliveries to them.

    `delivery_sizes` covers the deliveries currently available in the source. Their rows and the date
    dimension are read from `records`.
    """

    def __init__(
        self,
        lake: Lakehouse,
        records: Records,
        delivery_sizes: Mapping[tuple[str, str], int],
    ):
        self._lake = lake
        self._records = records
        self._offered = sorted({batch_id for _, batch_id in delivery_sizes})
        self.deliveries = _assign_delivery_steps(lake, self._offered)
        self.silver = {feed: merging.get_silver_log(lake, feed) for feed in FEEDS}
        self.gold = {feed: merging.get_gold_log(lake, feed) for feed in GOLD}
        self.marts = {mart: get_mart_log(lake, mart.table) for mart in ROLLUPS}
        self.kpis = get_mart_log(lake, KPI_HISTORY)
        self._refuse_late_rows(delivery_sizes)

    def run(self, *stages: Stage) -> None:
        """Run every delivery through the stages, preserving both delivery and stage order.

        Each update reads its inputs as of its own delivery, so a backlog can be pipelined: a stage
        starts the next delivery while downstream stages are still processing earlier ones.
        """
        for cycle in range(len(self.deliveries) + len(stages) - 1):
            ready_updates = [
                partial(update, self.deliveries[cycle - lag])
                for lag, stage in enumerate(stages)
                if 0 <= cycle - lag < len(self.deliveries)
                for update in stage
            ]
            run_concurrently(self._lake.spark, *ready_updates)

    def load_bronze(self, source: FeedSource, feed: Feed, delivery: Delivery) -> None:
        """Load the delivery into bronze. Once it is applied to silver, its source files are no longer needed."""
        if delivery.step >= self.silver[feed].steps:
            load_feed(self._lake, feed, source.read(feed, self._on_offer(delivery)))

    def update_silver(self, feed: Feed, delivery: Delivery) -> None:
        """Merge the delivery into the feed's silver table. Patients must be updated before any child feed."""
        log = self.silver[feed]

        def compute_changes() -> DataFrame:
            bronze = self._records.raw(feed, self._on_offer(delivery))
            if feed == PATIENTS:
                return merging.merge_patients(log, bronze)
            known_ids = merging.get_known_patient_ids(
                self.silver[PATIENTS], delivery.step
            )
            new_ids = merging.get_new_patient_ids(self.silver[PATIENTS], delivery.step)
            merge = (
                merging.merge_versions
                if CLEANSING_RULES[feed].versioned
                else merging.merge_rows
            )
            return merge(feed, log, bronze, known_ids, new_ids)

        def filter_orphans(held_rows: DataFrame) -> DataFrame:
            known_ids = merging.get_known_patient_ids(
                self.silver[PATIENTS], delivery.step - 1
            )
            return lookup(
                held_rows, known_ids, "patient_id", "left_anti", repeated=True
            )

        log.apply(delivery.step, compute_changes, filter_orphans)

    def update_dimension(self, delivery: Delivery) -> None:
        """Update the patient dimension. The silver patients table must be updated first."""
        log = self.gold[PATIENTS]
        log.apply(
            delivery.step,
            lambda: merging.merge_dimension(
                log, self.silver[PATIENTS].changes(delivery.step)
            ),
        )

    def update_fact(self, feed: Feed, delivery: Delivery) -> None:
        """Update the feed's fact table. Its silver table and the patient dimension must be updated first."""

        def compute_changes() -> DataFrame:
            patient_keys = merging.get_patient_keys(self.gold[PATIENTS], delivery.step)
            return with_patient_key(
                self.silver[feed].changes(delivery.step), patient_keys, repeated=True
            )

        self.gold[feed].apply(delivery.step, compute_changes)

    def update_mart(
        self, mart: Rollup, fact_log: ChangeLog, delivery: Delivery
    ) -> None:
        log = self.marts[mart]
        log.apply(
            delivery.step,
            lambda: restate_rollup(
                mart, log, fact_log.changes(delivery.step), self._records
            ),
        )

    def update_kpis(self, delivery: Delivery) -> None:
        """Append to the KPI history and overwrite the KPI mart. The gold tables must be updated first."""

        def compute_kpis() -> DataFrame:
            changes = {
                feed: self.gold[feed].changes(delivery.step) for feed in KPI_FEEDS
            }
            return restate_kpis(self.kpis, changes, delivery.batch_id)

        self.kpis.apply(delivery.step, compute_kpis)
        if delivery.step == self.kpis.steps - 1:
            self._lake.overwrite(HEALTHCARE_KPIS, self.kpis.changes(delivery.step))

    def by_delivery(self, df: DataFrame, *columns: str) -> DataFrame:
        """Select the `batch_id` for each row's `_step`, followed by `columns`."""
        batch_ids = lit([delivery.batch_id for delivery in self.deliveries]).cast(
            "array<string>"
        )
        return df.select(get(batch_ids, col(STEP)).alias("batch_id"), *columns)

    def _refuse_late_rows(self, delivery_sizes: Mapping[tuple[str, str], int]) -> None:
        """Record the size of each pending delivery, and raise if an already processed delivery has grown."""
        spark = self._lake.spark
        step_by_batch = {batch_id: step for step, batch_id in self.deliveries}
        completed_steps = {feed.name: log.steps for feed, log in self.silver.items()}
        for (feed_name, batch_id), size in delivery_sizes.items():
            marker_dir = f"{self._lake.root}/_delivery_sizes/{step_by_batch[batch_id]}/{feed_name}"
            if step_by_batch[batch_id] >= completed_steps[feed_name]:
                Folder(spark, f"{marker_dir}/{size}").create()
            elif size > max(map(int, Folder(spark, marker_dir).names()), default=0):
                raise ValueError(
                    f"More {feed_name} of {batch_id} landed after it was taken; give them a new batch id"
                )

    def _on_offer(self, delivery: Delivery) -> str:
        """Return the batch id, or raise if the source no longer has it, since it would be recorded as empty."""
        if delivery.batch_id not in self._offered:
            raise ValueError(
                f"The delivery {delivery.batch_id} was not finished; run it again before later ones"
            )
        return delivery.batch_id


def _assign_delivery_steps(lake: Lakehouse, batch_ids: Sequence[str]) -> list[Delivery]:
    """Assign the next steps to new batch ids in ascending order, and return all deliveries of the lakehouse."""
    folder = f"{lake.root}/_deliveries"
    name_parts = [name.partition("-") for name in Folder(lake.spark, folder).names()]
    deliveries = sorted(
        Delivery(int(step), unquote(batch_id)) for step, _, batch_id in name_parts
    )
    for batch_id in sorted(
        set(batch_ids) - {delivery.batch_id for delivery in deliveries}
    ):
        Folder(
            lake.spark, f"{folder}/{len(deliveries)}-{quote(batch_id, safe='')}"
        ).create()
        deliveries.append(Delivery(len(deliveries), batch_id))
    return deliveries
