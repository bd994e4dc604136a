"""Deduplicate records by selecting the latest version of each key.

Versions are compared by the `order` columns from left to right, with nulls lowest; the maximum is
the latest. If `order` includes every column, the result is independent of input order.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, expr, row_number

from wardlake.operators.joins import fits_broadcast
from wardlake.operators.skew import find_hot_keys, salt, salt_count

# To compare whole rows, Spark sorts each task's entire partition uncompressed. This many encounters take about 100 MB.
SORTED_ROWS_PER_TASK = 200_000


def get_latest_records(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the keys and `keep` columns (by default all of `order`) of the latest record for each key.

    A large table is counted and repartitioned by key, with enough partitions to bound the number of
    rows each task sorts. Small tables and hot keys are partially aggregated before the shuffle
    instead, so a hot key shuffles only one row per task.

    `order` columns after the last `keep` column cannot affect the result and are neither read nor shuffled.
    """
    keep = [
        name
        for name in dict.fromkeys(order if keep is None else keep)
        if name not in keys
    ]
    if not keep:
        return rows.select(*keys).distinct()
    sort_cols = order[: max(order.index(name) for name in keep) + 1]
    versions = rows.select(*dict.fromkeys([*keys, *sort_cols]))

    def deduplicate(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy(*keys).agg(
            expr(f"max(struct({', '.join(sort_cols)})) AS _winner")
        )
        return latest_df.selectExpr(*keys, *[f"_winner.{name}" for name in keep])

    if versions.isStreaming or fits_broadcast(versions):
        return deduplicate(versions)

    num_partitions = max(
        ceil(versions.count() / SORTED_ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    is_hot = find_hot_keys(versions, keys)
    if is_hot is None:
        return deduplicate(versions.repartition(num_partitions, *keys))
    return deduplicate(
        versions.filter(~is_hot).repartition(num_partitions, *keys)
    ).unionByName(deduplicate(versions.filter(is_hot)))


def flag_latest_records(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` marking exactly one latest record per key, even among exact duplicates.

    Hot keys are ranked in two stages: first within salted groups, then across the top row of each group.
    """

    def flag_latest(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            *[desc_nulls_last(name) for name in order]
        )
        return df.withColumn(flag_col, row_number().over(window) == 1)

    is_hot = find_hot_keys(rows, keys)
    if is_hot is None:
        return flag_latest(rows, *keys)

    salted_df = rows.filter(is_hot).withColumn("_salt", salt(is_hot, salt_count(rows)))
    flagged_hot_df = flag_latest(salted_df, *keys, "_salt").drop("_salt")
    candidates = rows.filter(~is_hot).unionByName(
        flagged_hot_df.filter(col(flag_col)).drop(flag_col)
    )
    return flag_latest(candidates, *keys).unionByName(
        flagged_hot_df.filter(~col(flag_col))
    )
