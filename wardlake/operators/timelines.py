"""Skew-aware running aggregates over each key's timeline.

A window function sorts all rows of a key in one task. To avoid this, hot keys are pre-aggregated per
timestamp and split into time buckets. Each bucket is processed independently, then merged with the
running aggregate of the preceding buckets, which is computed recursively. `is_hot` is the predicate
returned by `find_hot_keys` for any of the key columns.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    shiftright,
    timestamp_micros,
    unix_micros,
    when,
)

from wardlake.operators.joins import lookup
from wardlake.operators.summaries import union_all

MAX_TIME = 2**63 - 1

# A bucket spans 2^22 microseconds (about four seconds), and 2^20 buckets form a coarser one. That leaves
# 22 timestamp bits, so no window partition of a hot key exceeds 2^22 rows, however dense its timestamps are.
SPAN_BITS = (22, 20)


class RunningAggregate(NamedTuple):
    """An aggregate function and a null-safe function that merges two partial results."""

    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


LEAST = RunningAggregate(F.min, least)
GREATEST = RunningAggregate(F.max, greatest)
SUM = RunningAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))


def with_event_aggregates(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    row_time: str,
    event_time: str,
    values: Mapping[str, RunningAggregate],
    is_hot: Column | None,
    later: bool = False,
) -> DataFrame:
    """Add the `values` aggregates to each row, computed over same-key events strictly before `row_time`.

    If `later` is set, use events strictly after it instead. Keys and timestamps must not be null.
    `values` maps event columns to aggregates, which are null for rows with no matching events. Both
    inputs are read more than once and should be materialized. Non-hot keys are shuffled only once.
    """
    join_keys = [*keys, row_time]
    aligned_events = events.select(*keys, col(event_time).alias(row_time), *values)
    sort_key = -unix_micros(row_time) if later else unix_micros(row_time)

    timeline = union_all([rows.withColumn("_is_row", lit(True)), aligned_events])
    window = (
        Window.partitionBy(*keys)
        .orderBy(sort_key)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    window_exprs = {
        name: agg.aggregate(name).over(window) for name, agg in values.items()
    }
    non_hot_df = (
        (timeline if is_hot is None else timeline.filter(~is_hot))
        .withColumns(window_exprs)
        .filter(col("_is_row"))
    )
    non_hot_result = non_hot_df.select(
        *dict.fromkeys([*join_keys, *rows.columns, *values])
    )
    if is_hot is None:
        return non_hot_result

    timestamp_aggs = (
        timeline.filter(is_hot).groupBy(*join_keys).agg(*_aggregate_expressions(values))
    )
    running_aggs = _aggregate_preceding_rows(
        timestamp_aggs, keys, sort_key, values, is_hot
    )
    return non_hot_result.unionByName(
        lookup(rows.filter(is_hot), running_aggs, join_keys, "left")
    )


def merge_periods(
    rows: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    sum_cols: Sequence[str],
    is_hot: Column | None,
) -> DataFrame:
    """Transitively merge each key's overlapping or adjacent periods, summing their `sum_cols`.

    Keys and start times must not be null, and no period may end before it starts. A null end means open-ended.
    """
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    start_micros = unix_micros(start_col)
    periods = rows.groupBy(*keys, start_col).agg(
        F.max(coalesce(unix_micros(end_col), lit(MAX_TIME))).alias("_end"), *sum_exprs
    )

    with_end = periods.withColumn("_reach", col("_end"))
    with_prev_max_end = _aggregate_preceding_rows(
        with_end, keys, start_micros, {"_reach": GREATEST}, is_hot
    )
    new_period_start = when(
        isnull("_reach") | (col("_reach") < start_micros), col(start_col)
    )
    with_prev_start = _aggregate_preceding_rows(
        with_prev_max_end.withColumn("_opened", new_period_start),
        keys,
        start_micros,
        {"_opened": GREATEST},
        is_hot,
    )

    max_end = F.max("_end")
    return with_prev_start.groupBy(
        *keys, coalesce(new_period_start, "_opened").alias(start_col)
    ).agg(
        timestamp_micros(when(max_end < MAX_TIME, max_end)).alias(end_col), *sum_exprs
    )


def _aggregate_expressions(values: Mapping[str, RunningAggregate]) -> list[Column]:
    return [agg.aggregate(name).alias(name) for name, agg in values.items()]


def _aggregate_preceding_rows(
    rows: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    values: Mapping[str, RunningAggregate],
    is_hot: Column | None,
    span_bits: Sequence[int] = SPAN_BITS,
) -> DataFrame:
    """Replace each `values` column with its aggregate over the key's preceding rows.

    Rows are ordered by `sort_key`, which must be unique within each key.
    """

    def build_window_exprs(partition_cols: Sequence[str]) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_key)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {name: agg.aggregate(name).over(window) for name, agg in values.items()}

    if is_hot is None or not span_bits:
        return rows.withColumns(build_window_exprs(keys))

    bits, *remaining_bits = span_bits
    bucket_col = f"_span{len(remaining_bits)}"
    bucket_keys = [*keys, bucket_col]
    bucketed_df = rows.withColumn(
        bucket_col, when(is_hot, shiftright(sort_key, bits)).otherwise(0)
    )
    bucket_aggs = (
        bucketed_df.filter(is_hot)
        .groupBy(*bucket_keys)
        .agg(*_aggregate_expressions(values))
    )
    preceding_aggs = _aggregate_preceding_rows(
        bucket_aggs, keys, col(bucket_col), values, is_hot, remaining_bits
    )
    carryover_df = preceding_aggs.withColumnsRenamed(
        {name: f"_carried_{name}" for name in values}
    )
    merge_exprs = {
        name: agg.merge(col(name), col(f"_carried_{name}"))
        for name, agg in values.items()
    }
    windowed_df = bucketed_df.withColumns(build_window_exprs(bucket_keys))
    return (
        windowed_df.join(carryover_df, bucket_keys, "left")
        .withColumns(merge_exprs)
        .select(*rows.columns)
    )
