"""Analytics layer: four small data marts for dashboards, rebuilt from gold.

`build_marts` builds the whole layer in a lakehouse. The functions that take `(spark, source, target)`
write one mart from a lakehouse or a folder of source batches and return it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from wardlake.functions import money
from wardlake.operators.summaries import row_counts
from wardlake.plans.gold import write_gold_tables
from wardlake.plans.records import (
    RecordsLike,
    Records,
    StoredRecords,
    open_records,
    open_silver,
)
from wardlake.plans.star import DIM_DATE, FACTS, join_date_dimension
from wardlake.session import map_concurrently
from wardlake.sources.feeds import (
    CONDITIONS,
    ENCOUNTERS,
    IMMUNIZATIONS,
    MEDICATIONS,
    PATIENTS,
    PROCEDURES,
    Feed,
)
from wardlake.storage.lakehouse import Lakehouse, Target
from wardlake.storage.tables import Table


@dataclass(frozen=True)
class Rollup:
    """A mart that counts fact rows per group and optionally sums and averages an `amount` column.

    `count`, `total` and `average` are the output column names. Encounters can also be grouped by
    date dimension columns. Full rebuilds, incremental loads and streaming jobs share this definition.
    """

    name: str
    feed: Feed
    groups: tuple[str, ...]
    count: str
    amount: str | None = None
    total: str | None = None
    average: str | None = None

    @property
    def table(self) -> Table:
        types = {**DIM_DATE.columns, **FACTS[self.feed].columns}
        measures = {self.count: "bigint"} | {
            name: "double" for name in (self.total, self.average) if name
        }
        return Table(
            "analytics",
            self.name,
            {name: types[name] for name in self.groups} | measures,
            key=self.groups,
        )

    def grouped(
        self, fact_df: DataFrame, records: Records, *extra_keys: str
    ) -> GroupedData:
        date_columns = [name for name in self.groups if name in DIM_DATE.columns]
        if date_columns:
            fact_df = join_date_dimension(
                fact_df, records.dim_date().select("full_date", *date_columns)
            )
        return fact_df.groupBy(*self.groups, *extra_keys)

    def build(self, gold: Records) -> DataFrame:
        input_columns = [
            "start_datetime" if name in DIM_DATE.columns else name
            for name in (*self.groups, self.amount)
        ]
        measures = [F.count("*").alias(self.count)]
        if self.total:
            measures.append(money.total(self.amount).alias(self.total))
        if self.average:
            measures.append(money.average(self.amount).alias(self.average))
        return self.grouped(
            gold.clean(self.feed, *filter(None, dict.fromkeys(input_columns))), gold
        ).agg(*measures)


MONTHLY_ENCOUNTERS = Rollup(
    "monthly_encounters",
    ENCOUNTERS,
    groups=("year", "month", "month_name"),
    count="total_encounters",
    amount="total_claim_cost",
    total="total_cost",
    average="average_cost",
)

TOP_CONDITIONS = Rollup(
    "top_conditions",
    CONDITIONS,
    groups=("condition_code", "condition_description"),
    count="condition_count",
)

TOP_MEDICATIONS = Rollup(
    "top_medications",
    MEDICATIONS,
    groups=("medication_code", "medication_description"),
    count="medication_count",
    amount="total_cost",
    total="total_medication_cost",
)

ROLLUPS = (MONTHLY_ENCOUNTERS, TOP_CONDITIONS, TOP_MEDICATIONS)

HEALTHCARE_KPIS = Table(
    "analytics", "healthcare_kpis", {"kpi_name": "string", "kpi_value": "double"}
)

# KPI names. Every KPI except the cost is the row count of a feed.
COUNT_KPIS = {
    "Total Patients": PATIENTS,
    "Total Encounters": ENCOUNTERS,
    "Total Conditions": CONDITIONS,
    "Total Medications": MEDICATIONS,
    "Total Procedures": PROCEDURES,
    "Total Immunizations": IMMUNIZATIONS,
}
COST_KPI = "Total Healthcare Cost"

KPI_FEEDS = tuple(COUNT_KPIS.values())


def healthcare_kpis(gold: Records) -> DataFrame:
    """Compute the KPIs. Always returns seven rows; every value is 0 when the input is empty."""
    counts_df = row_counts(
        {name: gold.clean(feed, "patient_id") for name, feed in COUNT_KPIS.items()}
    )
    cost_df = gold.clean(ENCOUNTERS, "total_claim_cost").agg(
        lit(COST_KPI), money.sum_or_zero("total_claim_cost")
    )
    return counts_df.union(cost_df).toDF(*HEALTHCARE_KPIS.columns)


MARTS = {
    HEALTHCARE_KPIS: healthcare_kpis,
    **{rollup.table: rollup.build for rollup in ROLLUPS},
}


def build_marts(lake: Lakehouse) -> DataFrame:
    """Create or replace all four marts from the persisted gold tables and return the KPIs."""
    lake.create_namespaces("analytics")
    gold = StoredRecords.gold(lake)
    map_concurrently(
        lake.spark, lambda mart: lake.overwrite(mart, MARTS[mart](gold)), MARTS
    )
    return lake.read(HEALTHCARE_KPIS)


def build_analytics_layer(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Build the required gold tables, then the marts, and return the KPIs."""
    lake = Lakehouse.at(spark, target)
    write_gold_tables(
        lake,
        open_silver(spark, source),
        [feed for feed in KPI_FEEDS if feed != PATIENTS],
    )
    return build_marts(lake)


def monthly_encounters_mart(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Build the mart of encounter count, total cost and average cost per month, in chronological order."""
    return _build_mart(spark, source, target, MONTHLY_ENCOUNTERS).orderBy(
        "year", "month"
    )


def top_conditions_mart(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Build the mart of record counts per condition code and description, most frequent first."""
    return _build_mart(spark, source, target, TOP_CONDITIONS).orderBy(
        desc("condition_count"), *TOP_CONDITIONS.groups
    )


def top_medications_mart(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Build the mart of prescription count and cost per medication code and description, most frequent first."""
    return _build_mart(spark, source, target, TOP_MEDICATIONS).orderBy(
        desc("medication_count"), *TOP_MEDICATIONS.groups
    )


def _build_mart(
    spark: SparkSession, source: RecordsLike, target: Target, mart: Rollup
) -> DataFrame:
    return Lakehouse.at(spark, target).overwrite(
        mart.table, mart.build(open_records(spark, source))
    )
