"""A merge-on-read table backed by an append-only change log, so updates never rewrite it.

Each step (a batch or a micro-batch) writes one partition of `<table>_changes`, containing rows
that were `added`, `removed` or `held` (deferred to a later step). An update is recorded as a
removal plus an addition. The catalog exposes the current rows as the view `<table>`.

A step takes effect only once it is committed. Until then readers ignore its partition, and a
retry overwrites any partial output from an interrupted attempt.

Every `FOLD_STEPS` steps, the active entries are compacted into a snapshot. Readers and later steps
scan the snapshot plus subsequent steps, so their cost does not grow with the history. Snapshots
alternate between two directories. Step partitions are retained as an audit trail.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
)

from wardlake.storage.folders import Folder
from wardlake.storage.lakehouse import WriterKind, Lakehouse
from wardlake.storage.scratch import scratch_scope
from wardlake.storage.tables import Table

STEP, CHANGE = "_step", "_change"
ADDED, REMOVED, HELD = "added", "removed", "held"

FOLD_STEPS = 16

_TURN = "_turn"


class ChangeLog:
    """The change log for `table`, with steps numbered from 0. Rows can be removed only if the table has a key.

    `metadata` defines extra columns for the writer's internal use, which are hidden from readers.
    """

    def __init__(
        self,
        lake: Lakehouse,
        table: Table,
        writer: WriterKind,
        metadata: Mapping[str, str] | None = None,
    ):
        self.lake = lake
        self.table = table
        self.columns = {**table.columns, **(metadata or {})}
        self._keeper = writer
        schema = {**self.columns, STEP: "int", CHANGE: "string"}
        self._stored = Table(
            table.layer, f"{table.name}_changes", schema, partition_by=(STEP, CHANGE)
        )
        self._finished = Folder(lake.spark, f"{lake.path(self._stored)}/_finished")
        self._snapshots = Table(
            table.layer,
            f"{table.name}_snapshots",
            {**schema, _TURN: "int"},
            (),
            (_TURN, CHANGE),
        )
        # Without a key, added rows are never superseded, so compacting them has no benefit.
        self._folded_kinds = {ADDED, REMOVED, HELD} if table.key else {HELD}

    @cached_property
    def steps(self) -> int:
        """The number of committed steps."""
        return self._finished.counted()

    def apply(
        self,
        step: int,
        compute_changes: Callable[[], DataFrame],
        filter_pending: Callable[[DataFrame], DataFrame] = lambda entries: entries,
    ) -> None:
        """Write and commit a step's changes, unless the step is already committed.

        A table without a key cannot track which held rows were released, so `filter_pending` selects
        the ones to retain during compaction.
        """
        if step > self.steps:
            raise ValueError(
                f"{self.table.name} needs step {self.steps} before step {step}"
            )
        self.lake.claim(self.table, self._keeper)
        if step == self.steps:
            with scratch_scope(self.lake.spark):
                if step and step % FOLD_STEPS == 0:
                    self._fold(filter_pending)
                self.lake.write_partition(self._stored, step, compute_changes())
            self._finished.count_up()
            self.steps += 1
        if step == self.steps - 1:
            self.publish()

    def entries(
        self, *change_types: str, steps: Iterable[int] | None = None
    ) -> DataFrame:
        """Read log entries for the given change types and steps. Defaults to all committed steps."""
        step_ids = ",".join(map(str, range(self.steps) if steps is None else steps))
        pattern = f"{self.lake.path(self._stored)}/{STEP}={{{step_ids}}}/{CHANGE}={{{','.join(change_types)}}}"
        return self.lake.read_folders(
            self._stored, Folder(self.lake.spark, pattern).matches() if step_ids else []
        )

    def live(self, *change_types: str, before: int | None = None) -> DataFrame:
        """Read `entries` for all steps, or those `before` a given step, excluding any dropped by compaction."""
        before = self.steps if before is None else before
        compacted = self._folded(change_types, before)
        recent = self.entries(*change_types, steps=range(compacted, before))
        if not compacted:
            return recent
        pattern = (
            f"{self._snapshot_path(compacted)}/{CHANGE}={{{','.join(change_types)}}}"
        )
        snapshot = self.lake.read_folders(
            self._snapshots, Folder(self.lake.spark, pattern).matches()
        )
        return recent.unionByName(snapshot.drop(_TURN))

    def standing(self, *change_types: str) -> DataFrame:
        """Return entries of the given change types that no later entry for the same key supersedes."""
        all_entries = self.live(ADDED, REMOVED, HELD).alias(REMOVED)
        return (
            self.live(*change_types)
            .alias(ADDED)
            .join(all_entries, expr(self._removed_later()), "left_anti")
        )

    def one_per_key(self, is_first: Column, before: int) -> DataFrame:
        """Return one entry per key added `before` a step, without a join. Assumes keys are never deleted."""
        return self.live(ADDED, before=before).filter(
            is_first | (col(STEP) < self._folded([ADDED], before))
        )

    def changes(self, step: int) -> DataFrame:
        """Return the rows added or removed in the given step."""
        return self.entries(ADDED, REMOVED, steps=[step])

    def rows(self) -> DataFrame:
        """Return the table's current rows."""
        return self.rows_with_notes().selectExpr(*self.table.columns)

    def rows_with_notes(self) -> DataFrame:
        df = self.live(ADDED).alias(ADDED)
        if self.table.key:
            df = df.join(
                self.live(REMOVED).alias(REMOVED),
                expr(self._removed_later()),
                "left_anti",
            )
        return df.drop(STEP, CHANGE)

    def states(self) -> DataFrame:
        """Return the table's state after each step. A row appears once for every `_step` in which it was current."""
        added = self.entries(ADDED)
        joined = added.alias(ADDED).join(
            self.entries(REMOVED).alias(REMOVED), expr(self._removed_later()), "left"
        )
        validity_ranges = joined.groupBy(
            *[f"{ADDED}.{name}" for name in added.columns]
        ).agg(coalesce(F.min(f"{REMOVED}.{STEP}"), lit(self.steps)).alias("_until"))
        return validity_ranges.withColumn(
            STEP, explode(sequence(STEP, col("_until") - 1))
        ).drop("_until")

    def publish(self) -> None:
        """Create or replace the catalog view over the committed steps."""
        self.lake.register_partition(self._stored, self.steps - 1)
        compacted = self._folded([ADDED], self.steps)
        select = f"SELECT {', '.join(self._stored.columns)} FROM"
        sql = f"{select} {self.lake.catalog_name(self._stored)} WHERE {STEP} >= {compacted} AND {STEP} < {self.steps}"
        if compacted:
            self.lake.register(self._snapshots)
            sql += f" UNION ALL {select} {self.lake.catalog_name(self._snapshots)} WHERE {_TURN} = {_turn(compacted)}"
        committed = f"SELECT * FROM ({sql})"
        relation = f"({committed} WHERE {CHANGE} = '{ADDED}') AS {ADDED}"
        if self.table.key:
            relation += f" ANTI JOIN ({committed} WHERE {CHANGE} = '{REMOVED}') AS {REMOVED} ON {self._removed_later()}"
        view = self.lake.catalog_name(self.table)
        self.lake.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(self.table.columns)} FROM {relation}"
        )

    def _fold(self, filter_pending: Callable[[DataFrame], DataFrame]) -> None:
        if key := self.table.key:
            entries = (
                self.standing(ADDED, HELD)
                .repartitionByRange(*key)
                .sortWithinPartitions(CHANGE, *key)
            )
        else:
            entries = filter_pending(self.live(HELD))
        self.lake.write_partition(self._snapshots, _turn(self.steps), entries)

    def _folded(self, change_types: Iterable[str], before: int) -> int:
        """Return the number of steps covered by the snapshot usable for these change types, or 0 if there is none.

        A snapshot is valid from the commit of the following step until its directory is due for reuse.
        """
        version = min(before, self.steps - 1) // FOLD_STEPS
        if version < max(
            self.steps // FOLD_STEPS - 1, 1
        ) or not self._folded_kinds.issuperset(change_types):
            return 0
        compacted = version * FOLD_STEPS
        return (
            compacted
            if Folder(
                self.lake.spark, f"{self._snapshot_path(compacted)}/_SUCCESS"
            ).exists()
            else 0
        )

    def _snapshot_path(self, compacted_steps: int) -> str:
        return f"{self.lake.path(self._snapshots)}/{_TURN}={_turn(compacted_steps)}"

    def _removed_later(self) -> str:
        key_conditions = [
            f"{ADDED}.{name} <=> {REMOVED}.{name}" for name in self.table.key
        ]
        return " AND ".join([*key_conditions, f"{ADDED}.{STEP} < {REMOVED}.{STEP}"])


def _turn(compacted_steps: int) -> int:
    return compacted_steps // FOLD_STEPS % 2


def build_change_rows(
    df: DataFrame, old: Column, new: Column, change_type: Column | str = ADDED
) -> DataFrame:
    """Build the change rows that replace the struct `old` with the struct `new`. Either may be null."""
    entries = array(
        struct(old.alias("row"), lit(REMOVED).alias(CHANGE)),
        struct(new.alias("row"), lit(change_type).alias(CHANGE)),
    )
    return df.select(inline(entries)).filter(isnotnull("row")).select("row.*", CHANGE)


def read_current_rows(
    lake: Lakehouse, table: Table, years: range | None = None
) -> DataFrame:
    """Read a table's current rows, whether stored in full or as a change log. Rows outside `years` may be pruned."""
    log = ChangeLog(lake, table, WriterKind.INCREMENTS)
    return log.rows() if log.steps else lake.read(table, years)


def is_built(lake: Lakehouse, table: Table) -> bool:
    return lake.exists(table) or ChangeLog(lake, table, WriterKind.INCREMENTS).steps > 0
