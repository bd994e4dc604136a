"""Maintain marts incrementally from fact changes, without rescanning the fact tables.

Each mart row stores running sums alongside its metrics. Added facts increment them and removed facts
decrement them. Amounts are summed as decimals, so retractions leave no rounding error. Amounts that do
not fit the decimal type are summed separately, in units of their own scale: a power of ten, an infinity or NaN.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from wardlake.functions.money import round_to_cents
from wardlake.operators.summaries import union_with_label, placeholder_rows, union_all
from wardlake.plans.marts import COST_KPI, COUNT_KPIS, HEALTHCARE_KPIS, Rollup
from wardlake.plans.records import Records
from wardlake.sources.feeds import ENCOUNTERS, Feed
from wardlake.storage.change_log import ADDED, CHANGE, ChangeLog, build_change_rows
from wardlake.storage.lakehouse import WriterKind, Lakehouse
from wardlake.storage.tables import Table

_SCALAR_SUMS = {"_rows": "bigint", "_amounts": "bigint", "_exact_sum": "decimal(38,10)"}

RUNNING_SUMS = {
    **_SCALAR_SUMS,
    "_outsized": "array<struct<scale: string, units: decimal(38,0)>>",
}

KPI_HISTORY = Table(
    "analytics",
    "healthcare_kpis_history",
    {"batch_id": "string", **HEALTHCARE_KPIS.columns},
)


def get_mart_log(
    lake: Lakehouse, table: Table, writer_kind: WriterKind = WriterKind.INCREMENTS
) -> ChangeLog:
    return ChangeLog(lake, table, writer_kind, RUNNING_SUMS)


def restate_rollup(
    mart: Rollup, log: ChangeLog, changes: DataFrame, records: Records
) -> DataFrame:
    """Update the groups affected by the fact table's `changes`, deleting any group left with no rows."""
    deltas = changes.selectExpr("*", *_signed_deltas(mart.amount))
    per_scale = _aggregate_by_scale(mart.grouped(deltas, records, "_scale"))
    joined = with_stored_row(
        per_scale.groupBy(*mart.groups).agg(*_running_sum_aggregates()), log
    )
    scalar_sums = {
        name: expr(f"coalesce({name}, 0) + coalesce(old.{name}, 0)")
        for name in _SCALAR_SUMS
    }
    overflow = _merge_scale_parts(
        concat("_outsized", coalesce("old._outsized", array()))
    )
    sums = joined.withColumns({**scalar_sums, "_outsized": overflow})
    metrics = {
        mart.count: col("_rows"),
        mart.total: round_to_cents(_running_total()),
        mart.average: round_to_cents(try_divide(_running_total(), "_amounts")),
    }
    updated = sums.withColumns(
        {name: metric for name, metric in metrics.items() if name}
    )
    new = struct(
        *[
            col(name).cast(data_type).alias(name)
            for name, data_type in log.columns.items()
        ]
    )
    return build_change_rows(
        updated.filter(~new.eqNullSafe(col("old"))),
        col("old"),
        when(col("_rows") > 0, new),
    )


def restate_kpis(
    log: ChangeLog, changes: dict[Feed, DataFrame], batch_id: str
) -> DataFrame:
    """Compute the seven KPIs for a delivery from their previous values and the gold table changes."""
    deltas = {
        name: changes[feed].selectExpr(*_signed_deltas(None))
        for name, feed in COUNT_KPIS.items()
    }
    deltas[COST_KPI] = changes[ENCOUNTERS].selectExpr(
        *_signed_deltas("total_claim_cost")
    )
    previous = (
        log.changes(log.steps - 1)
        if log.steps
        else placeholder_rows(log.lake.spark, deltas, "kpi_name")
    )
    per_scale = _aggregate_by_scale(
        union_with_label(deltas, "kpi_name").groupBy("kpi_name", "_scale")
    )
    sums = (
        union_all([previous, per_scale])
        .groupBy("kpi_name")
        .agg(*_running_sum_aggregates())
    )
    value = when(
        col("kpi_name") == COST_KPI, round_to_cents(_running_total())
    ).otherwise(col("_rows"))
    return sums.withColumns(
        {"batch_id": lit(batch_id), "kpi_value": zeroifnull(value), CHANGE: lit(ADDED)}
    )


def with_stored_row(df: DataFrame, log: ChangeLog) -> DataFrame:
    """Add the stored row for each key as `old`, or null if there is none. `df` must be unique on the table's key."""
    stored = log.rows_with_notes().select(struct(*log.columns).alias("old"))
    return df.join(
        stored,
        expr(" AND ".join(f"{name} <=> old.{name}" for name in log.table.key)),
        "left",
    )


def _signed_deltas(amount: str | None) -> list[str]:
    """Return SQL expressions for a changed fact's signed contribution to each running sum."""
    amount = amount or "double(NULL)"
    decimal_amount = f"try_cast({amount} AS decimal(28,10))"
    is_finite = f"abs({amount}) < double('inf')"
    scale = f"if({is_finite}, concat('1e', floor(log10(abs({amount}))) - 17), string({amount}))"
    deltas = {
        "_rows": "1",
        "_amounts": f"int({amount} IS NOT NULL)",
        "_exact_sum": decimal_amount,
        "_units": f"if({decimal_amount} IS NULL AND {is_finite}, bigint({amount} / double({scale})), 1)",
    }
    signed = [
        f"if({CHANGE} = '{ADDED}', {delta}, -{delta}) AS {name}"
        for name, delta in deltas.items()
    ]
    return [*signed, f"if({decimal_amount} IS NULL, {scale}, NULL) AS _scale"]


def _aggregate_by_scale(grouped_deltas: GroupedData) -> DataFrame:
    """Aggregate deltas into running sums. The grouping must include `_scale`, which has at most about 300 values."""
    part = struct(
        col("_scale").alias("scale"),
        F.sum(col("_units").cast("decimal(28,0)")).alias("units"),
    )
    overflow = when(isnotnull("_scale"), array(part)).alias("_outsized")
    return grouped_deltas.agg(
        *[F.sum(name).alias(name) for name in _SCALAR_SUMS], overflow
    )


def _running_sum_aggregates() -> list[Column]:
    overflow = _merge_scale_parts(flatten(collect_list("_outsized"))).alias("_outsized")
    return [*[F.sum(name).alias(name) for name in _SCALAR_SUMS], overflow]


def _merge_scale_parts(parts: Column) -> Column:
    """Sum the units for each scale, dropping scales that net to zero."""

    def sum_for_scale(scale: Column) -> Column:
        units = F.filter(parts, lambda part: part["scale"] == scale)["units"]
        total = aggregate(units, lit(0).cast("decimal(38,0)"), lambda acc, x: acc + x)
        return struct(scale.alias("scale"), total.alias("units"))

    totals = transform(sort_array(array_distinct(parts["scale"])), sum_for_scale)
    return F.filter(totals, lambda part: part["units"] != 0)


def _running_total() -> Column:
    """Return the decimal sum plus the overflow sums, or null if the group has no non-null amounts."""
    exact_sum = zeroifnull("_exact_sum").cast("double")
    total = aggregate(
        "_outsized",
        exact_sum,
        lambda acc, part: acc + part["scale"].cast("double") * part["units"],
    )
    return when(col("_amounts") > 0, total)
