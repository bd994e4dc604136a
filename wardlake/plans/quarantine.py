"""Quarantine the rows rejected by cleansing, so that every bronze row is accounted for."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardlake.operators.summaries import union_with_label, union_all
from wardlake.plans.bronze import AUDIT_COLUMNS
from wardlake.plans.checks import enforce_checks
from wardlake.plans.cleansing import LINEAGE_COLUMNS, CLEANSING_RULES, get_rejected_rows
from wardlake.plans.records import RecordsLike, Records, open_silver
from wardlake.session import map_concurrently
from wardlake.sources.feeds import FEEDS, Feed
from wardlake.storage.lakehouse import Lakehouse, Target
from wardlake.storage.scratch import materialize
from wardlake.storage.tables import Table

_REJECTION_COLUMNS = {
    **{name: AUDIT_COLUMNS[name] for name in LINEAGE_COLUMNS},
    "reason": "string",
}

# Rejected rows keep all source columns, including identity document numbers, so they stay in bronze.
QUARANTINE = {
    feed: Table(
        "bronze", f"rejected_{feed.name}", {**feed.columns, **_REJECTION_COLUMNS}
    )
    for feed in FEEDS
}


def quarantine_rejected_rows(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Write each feed's rejected rows with their rejection reason, and return a summary row for each.

    Fails unless the valid and rejected row counts add up to the bronze row count for every feed.
    """
    records = open_silver(spark, source)
    lake = Lakehouse.at(spark, target)
    patient_ids = materialize(records.patient_ids, "patients")

    def quarantine_feed(feed: Feed) -> DataFrame:
        return lake.overwrite(
            QUARANTINE[feed], get_rejected_rows(feed, records.raw(feed), patient_ids)
        )

    lake.create_namespaces("bronze")
    rejected_by_feed = dict(zip(FEEDS, map_concurrently(spark, quarantine_feed, FEEDS)))
    enforce_checks(reconcile_row_counts(records, rejected_by_feed))
    return union_with_label(
        {
            feed.name: _select_rejection_summary(feed, df)
            for feed, df in rejected_by_feed.items()
        }
    )


def reconcile_row_counts(
    records: Records, rejected_by_feed: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Return each feed's absolute difference between the bronze row count and valid plus rejected rows."""

    def build_signed_rows(feed: Feed) -> DataFrame:
        valid_df = records.clean(feed, CLEANSING_RULES[feed].identifier)
        signed_inputs = [
            (records.raw(feed), 1),
            (valid_df, -1),
            (rejected_by_feed[feed], -1),
        ]
        return union_all(
            df.select(lit(sign).alias("sign")) for df, sign in signed_inputs
        )

    grouped_by_feed = union_with_label(
        {feed.name: build_signed_rows(feed) for feed in rejected_by_feed}
    ).groupBy("table_name")
    return union_with_label(
        {
            "unaccounted_rows": grouped_by_feed.agg(
                F.abs(F.sum("sign")).alias("violations")
            )
        },
        "check",
    )


def _select_rejection_summary(feed: Feed, rejected_df: DataFrame) -> DataFrame:
    def get_column_or_null(name: str) -> Column:
        return col(name) if name in feed.columns else lit(None).cast("string")

    return rejected_df.select(
        get_column_or_null("id").alias("record_id"),
        get_column_or_null("patient").alias("patient"),
        get_column_or_null("code").alias("code"),
        col("_batch_id").alias("batch_id"),
        "reason",
    )
