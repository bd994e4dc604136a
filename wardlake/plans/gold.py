"""Gold layer: the star schema, rebuilt from silver.

A rebuild reassigns patient surrogate keys, so facts are always written after the dimension, using
its persisted keys. For stable keys, see `wardlake.incremental`.

`build_gold` builds the whole layer in a lakehouse. The functions that take `(spark, source, target)`
run one part of it on a folder of source batches and return what they wrote.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when, zeroifnull

from wardlake.functions.dates import utc_date
from wardlake.operators.summaries import row_counts, union_all
from wardlake.plans.records import RecordsLike, Records, StoredRecords, open_silver
from wardlake.plans.silver import write_silver_tables
from wardlake.plans.star import (
    DIM_DATE,
    DIM_PATIENT,
    FACTS,
    PATIENT_ATTRIBUTES,
    Calendar,
    date_dimension,
    patient_dimension,
    with_patient_key,
)
from wardlake.session import map_concurrently, run_concurrently
from wardlake.sources.feeds import (
    CONDITIONS,
    ENCOUNTERS,
    IMMUNIZATIONS,
    MEDICATIONS,
    OBSERVATIONS,
    PATIENTS,
    PROCEDURES,
    Feed,
)
from wardlake.storage.lakehouse import Lakehouse, Target

GOLD_TABLES = (DIM_PATIENT, DIM_DATE, *FACTS.values())


def build_gold(lake: Lakehouse, calendar: Calendar | None = Calendar()) -> DataFrame:
    """Rebuild both dimensions and all facts from the persisted silver tables and return their row counts.

    If `calendar` is None, the date dimension spans the years of all encounters.
    """
    silver = StoredRecords.silver(lake)
    write_gold_tables(lake, silver, FACTS, calendar or derive_calendar(silver))
    return row_counts({table.name: lake.read(table) for table in GOLD_TABLES})


def write_gold_tables(
    lake: Lakehouse,
    silver: Records,
    feeds: Iterable[Feed],
    calendar: Calendar = Calendar(),
) -> None:
    lake.create_namespaces("gold")
    dim_patient_df, _ = run_concurrently(
        lake.spark,
        lambda: _write_dim_patient(lake, silver),
        lambda: lake.overwrite(DIM_DATE, date_dimension(lake.spark, calendar)),
    )
    map_concurrently(
        lake.spark, lambda feed: _write_fact(lake, silver, feed, dim_patient_df), feeds
    )


def derive_calendar(records: Records) -> Calendar:
    """Return a calendar of whole years that covers every dated encounter."""
    encounter_date = utc_date("start_datetime")
    min_date, max_date = (
        records.clean(ENCOUNTERS, "start_datetime")
        .agg(F.min(encounter_date), F.max(encounter_date))
        .first()
    )
    return (
        Calendar(min_date.replace(month=1, day=1), max_date.replace(month=12, day=31))
        if min_date
        else Calendar()
    )


def reconcile_facts(lake: Lakehouse) -> DataFrame:
    """Return each fact table's actual (`records`), expected (`silver_records`) and `wrong_keys` row counts.

    A surrogate key is wrong if it differs from the patient's key in the dimension. This happens when
    a rebuild is interrupted between the dimension and the facts, and row counts alone do not reveal
    it. A duplicate dimension row fans out that patient's `records`, as it would in any report.

    The facts and the dimension are aggregated together in one shuffle. Each task holds one row of
    counts per patient in its partition and can spill to disk; no task needs the whole dimension.
    """
    silver = StoredRecords.silver(lake)
    gold = StoredRecords.gold(lake)
    key_columns = ["patient_id", "patient_key"]
    fact_names = [table.name for table in FACTS.values()]
    fact_dfs = [
        gold.clean(feed, *key_columns).withColumn(table.name, lit(True))
        for feed, table in FACTS.items()
    ]
    dim_patient_df = (
        gold.clean(PATIENTS, *key_columns).dropna().withColumn("matches", lit(True))
    )
    count_exprs = [count(name).alias(name) for name in ("matches", *fact_names)]
    patient_counts_df = (
        union_all([*fact_dfs, dim_patient_df]).groupBy(*key_columns).agg(*count_exprs)
    )
    count_dfs = [
        patient_counts_df.unpivot("matches", fact_names, "table_name", "rows").select(
            "table_name",
            (col("rows") * greatest("matches", lit(1))).alias("records"),
            when(col("matches") == 0, col("rows")).alias("wrong_keys"),
        ),
        row_counts(
            {
                table.name: silver.clean(feed, "patient_id")
                for feed, table in FACTS.items()
            },
            "silver_records",
        ),
    ]
    sum_exprs = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("records", "silver_records", "wrong_keys")
    ]
    return union_all(count_dfs).groupBy("table_name").agg(*sum_exprs)


def build_gold_layer(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Build the required silver tables, then gold, and return the row count of each gold table."""
    lake = Lakehouse.at(spark, target)
    write_silver_tables(lake, open_silver(spark, source), list(FACTS))
    return build_gold(lake)


def check_gold_integrity(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Run `build_gold_layer`, then reconcile the facts against silver and the patient dimension."""
    lake = Lakehouse.at(spark, target)
    build_gold_layer(spark, source, lake)
    return reconcile_facts(lake)


def dim_patient(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Build the patient dimension: one row per patient, with surrogate keys 1 to N in patient id order."""
    return _write_dim_patient(Lakehouse.at(spark, target), open_silver(spark, source))


def dim_date_for_encounters(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Build a date dimension that spans the years of all encounters instead of a fixed range."""
    calendar = derive_calendar(open_silver(spark, source))
    return Lakehouse.at(spark, target).overwrite(
        DIM_DATE, date_dimension(spark, calendar)
    )


def fact_encounter(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Build the encounter fact table from silver, adding the patient surrogate key."""
    return _build_fact(spark, source, target, ENCOUNTERS)


def fact_condition(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Build the condition fact table from silver, adding the patient surrogate key."""
    return _build_fact(spark, source, target, CONDITIONS)


def fact_medication(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Build the medication fact table from silver, adding the patient surrogate key."""
    return _build_fact(spark, source, target, MEDICATIONS)


def fact_observation(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Build the observation fact table from silver, adding the patient surrogate key."""
    return _build_fact(spark, source, target, OBSERVATIONS)


def fact_procedure(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Build the procedure fact table from silver, adding the patient surrogate key."""
    return _build_fact(spark, source, target, PROCEDURES)


def fact_immunization(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Build the immunization fact table from silver, adding the patient surrogate key."""
    return _build_fact(spark, source, target, IMMUNIZATIONS)


def _build_fact(
    spark: SparkSession, source: RecordsLike, target: Target, feed: Feed
) -> DataFrame:
    silver = open_silver(spark, source)
    lake = Lakehouse.at(spark, target)
    return _write_fact(lake, silver, feed, _write_dim_patient(lake, silver))


def _write_dim_patient(lake: Lakehouse, silver: Records) -> DataFrame:
    return lake.overwrite(
        DIM_PATIENT, patient_dimension(silver.clean(PATIENTS, *PATIENT_ATTRIBUTES))
    )


def _write_fact(
    lake: Lakehouse, silver: Records, feed: Feed, dim_patient_df: DataFrame
) -> DataFrame:
    fact_df = with_patient_key(
        silver.unchecked(feed), dim_patient_df, sample=silver.patient_mentions(feed)
    )
    return lake.overwrite(FACTS[feed], fact_df)
