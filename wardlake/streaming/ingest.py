"""Streaming ingestion of feed files into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.plans.bronze import BRONZE, with_audit_columns
from wardlake.sources.deliveries import Source, open_source
from wardlake.sources.feeds import OBSERVATIONS, Feed
from wardlake.storage.lakehouse import Lakehouse, Target
from wardlake.streaming.micro_batches import run_stream


def ingest_feed(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    every: str | None = None,
    feed: Feed = OBSERVATIONS,
) -> DataFrame:
    """Append each new file to the feed's bronze table exactly once, adding audit columns.

    Spark's file sink logs the files of each committed micro-batch, and readers see only those files.
    """
    lake = Lakehouse.at(spark, target)
    table = BRONZE[feed]
    stream_df = with_audit_columns(feed, open_source(spark, source).stream(feed))
    run_stream(
        lake.stream_writer(table, stream_df),
        lake,
        table,
        every,
        has_rows=lake.exists(table),
    )
    lake.register(table)
    return lake.read(table)
