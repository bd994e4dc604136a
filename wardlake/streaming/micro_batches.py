"""Helpers for running a streaming query that maintains a single lakehouse table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wardlake.storage.change_log import ChangeLog
from wardlake.storage.folders import Folder
from wardlake.storage.lakehouse import Lakehouse
from wardlake.storage.tables import Table


def process_micro_batches(
    stream_df: DataFrame,
    change_log: ChangeLog,
    on_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> None:
    """Call `on_batch` with each micro-batch and its batch ID, which serves as the change log step.

    On restart, Spark replays the last micro-batch with the same ID. The change log skips steps
    that are already committed, so every row is applied exactly once.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(on_batch)
    run_stream(
        writer, change_log.lake, change_log.table, every, has_rows=change_log.steps > 0
    )


def run_stream(
    writer: DataStreamWriter,
    lake: Lakehouse,
    table: Table,
    every: str | None,
    has_rows: bool,
) -> None:
    """Process all available files and stop, or keep running if `every` specifies a trigger interval.

    Each table has its own checkpoint in the lakehouse. Without it, batch IDs would restart
    from 0 and new micro-batches would be skipped as already committed.
    """
    checkpoint_path = f"{lake.root}/_checkpoints/{table.name}"
    if has_rows and not Folder(lake.spark, checkpoint_path).exists():
        raise FileNotFoundError(
            f"{table.name} has rows, but no stream can continue it without {checkpoint_path}"
        )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=checkpoint_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()
