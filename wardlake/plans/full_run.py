"""Entry point for the end-to-end pipeline: source batches to bronze, silver, gold and the marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wardlake.operators.summaries import union_all
from wardlake.plans.bronze import BRONZE, load_bronze
from wardlake.plans.cleansing import SILVER
from wardlake.plans.gold import GOLD_TABLES, build_gold
from wardlake.plans.marts import MARTS, build_marts
from wardlake.plans.silver import QUALITY_SUMMARY, build_silver
from wardlake.plans.star import Calendar
from wardlake.sources.deliveries import Source, open_source
from wardlake.storage.change_log import read_current_rows, is_built
from wardlake.storage.lakehouse import Lakehouse, Target

TABLES = (*BRONZE.values(), *SILVER.values(), QUALITY_SUMMARY, *GOLD_TABLES, *MARTS)


def run_full(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    batch_id: str | None = None,
    calendar: Calendar | None = Calendar(),
    drop_resent: bool = False,
) -> DataFrame:
    """Load one batch, or all batches in `source`, rebuild the downstream layers and return `table_counts`.

    Each layer reads only the persisted layer before it. To recover from an interrupted run, rerun
    this function or run the remaining layers individually; both produce the same tables. If
    `calendar` is None, it spans the years of all encounters, so the monthly metrics omit none.
    """
    lake = Lakehouse.at(spark, target)
    lake.create_namespaces()
    load_bronze(lake, open_source(spark, source), batch_id)
    build_silver(lake, drop_resent=drop_resent)
    build_gold(lake, calendar)
    build_marts(lake)
    return table_counts(lake)


def table_counts(lake: Lakehouse) -> DataFrame:
    """Return the `layer`, `table_name` and row count (`records`) of every built table."""
    built_tables = [table for table in TABLES if is_built(lake, table)]
    if not built_tables:
        raise FileNotFoundError(f"{lake.root} holds no tables")
    return union_all(
        read_current_rows(lake, table).agg(
            lit(table.layer).alias("layer"),
            lit(table.name).alias("table_name"),
            count("*").alias("records"),
        )
        for table in built_tables
    )
