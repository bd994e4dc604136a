"""Bronze layer: raw source rows with audit columns, partitioned by delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, current_timestamp

from wardlake.functions.dates import utc_date
from wardlake.functions.hashing import record_hash
from wardlake.operators.summaries import row_counts
from wardlake.session import map_concurrently
from wardlake.sources.feeds import FEEDS, Feed, FeedSource
from wardlake.storage.lakehouse import Lakehouse
from wardlake.storage.tables import Table

AUDIT_COLUMNS = {
    "_ingest_timestamp": "timestamp",
    "_ingest_date": "date",
    "_source_file": "string",
    "_batch_id": "string",
    "_record_hash": "string",
}

BRONZE = {
    feed: Table(
        "bronze",
        f"brz_{feed.name}",
        {**feed.columns, **AUDIT_COLUMNS},
        partition_by=("_batch_id",),
    )
    for feed in FEEDS
}


def with_audit_columns(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Add the ingestion timestamp, date and record hash to rows that already have a batch id and source file."""
    now = current_timestamp()
    audit_exprs = {
        "_ingest_timestamp": now,
        "_ingest_date": utc_date(now),
        "_record_hash": record_hash(feed.columns),
    }
    return raw_df.withColumns(audit_exprs)


def load_feed(
    lake: Lakehouse, feed: Feed, raw_df: DataFrame, *, add_to_delivery: bool = False
) -> DataFrame:
    """Write deliveries to the feed's bronze table and return the full table.

    Fully or partially loaded deliveries are overwritten, so the load is safe to retry. Partitions
    with no rows in `raw_df` are left unchanged. Set `add_to_delivery` to append late-arriving files
    to an existing delivery instead of overwriting it.
    """
    table = BRONZE[feed]
    write = lake.append if add_to_delivery else lake.replace_partitions
    write(table, with_audit_columns(feed, raw_df))
    return lake.read(table)


def load_bronze(
    lake: Lakehouse,
    source: FeedSource,
    batch_id: str | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Load one delivery per feed, or all deliveries if `batch_id` is None, and return the table row counts."""
    lake.create_namespaces("bronze")
    tables = map_concurrently(
        lake.spark,
        lambda feed: load_feed(lake, feed, source.read(feed, batch_id)),
        feeds,
    )
    return row_counts(
        {feed.name: rows for feed, rows in zip(feeds, tables)}, "record_count"
    )


def records_per_file(bronze_df: DataFrame) -> DataFrame:
    """Count rows by batch, ingestion date and source file."""
    return bronze_df.groupBy("_batch_id", "_ingest_date", "_source_file").agg(
        count("*").alias("records")
    )


def records_per_delivery(bronze_df: DataFrame) -> DataFrame:
    """Count rows and distinct patients per delivery of a child feed, for reconciliation with the source."""
    return bronze_df.groupBy("_batch_id").agg(
        count("*").alias("records"), count_distinct("patient").alias("patients")
    )


def audit_preview(patients: DataFrame, limit: int = 10) -> DataFrame:
    """Return a few bronze patient rows with their audit columns, for spot-checking a load."""
    return patients.select("id", "first_name", "last_name", *AUDIT_COLUMNS).limit(limit)
