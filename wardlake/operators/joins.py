"""Skew-aware many-to-one joins against lookup tables."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, isnotnull, lit, sequence, when

from wardlake.operators.skew import find_hot_keys, salt, salt_count

# Spark can underestimate the size of a wide table's id columns by 10x, and each broadcast collects the table again.
REPEATED_BROADCAST_BYTES = 128 * 2**10

# A hash table cannot spill to disk. With this many narrow rows it takes about 100 MB.
HASHED_ROWS_PER_TASK = 500_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    sample: DataFrame | None = None,
    repeated: bool = False,
    narrow: bool = False,
) -> DataFrame:
    """Join possibly skewed `rows` to an unskewed lookup `table` (inner, left, left_semi or left_anti).

    A small table is broadcast to avoid shuffling `rows`. Otherwise both sides are shuffled and hot
    keys are salted: their rows are spread across all partitions and the matching lookup row is
    replicated for each salt value.

    Hot keys are detected by sampling `rows`. If `rows` is streaming or expensive to compute, pass a
    cheaper DataFrame with a similar key distribution as `sample`. This affects only performance.

    Set `repeated` for joins that run many times, such as per delivery and feed, to broadcast only tiny tables.

    After a shuffle, each task buffers and sorts its partition of `rows`. If the table is `narrow`
    (a few short columns), a shuffle hash join streams `rows` instead. A narrow table is counted
    first and broadcast only if it passes `fits_one_task`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    can_broadcast = fits_one_task if narrow else fits_broadcast
    if can_broadcast(table, repeated):
        return rows.join(broadcast(table), keys, how)
    if repeated and not narrow:
        table = table.hint("merge")
    join = hash_join if narrow else _plain_join

    is_hot = find_hot_keys(rows if sample is None else sample, keys)
    if is_hot is None:
        return join(rows, table, keys, how)

    num_salts = salt_count(rows)
    salted_df = rows.withColumn("_salt", salt(is_hot, num_salts))
    replicated_df = table.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def with_match_flag(
    rows: DataFrame,
    keys: DataFrame,
    on: str,
    flag_col: str,
    *,
    sample: DataFrame | None = None,
    repeated: bool = False,
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row's `on` value is in `keys`, which must be distinct."""
    flagged_df = lookup(
        rows,
        keys.toDF(on).withColumn(flag_col, lit(True)),
        on,
        "left",
        sample=sample,
        repeated=repeated,
    )
    return flagged_df.withColumn(flag_col, isnotnull(flag_col))


def fits_broadcast(table: DataFrame, repeated: bool = False) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`. Runs no job.

    For a `repeated` join it must also be within `REPEATED_BROADCAST_BYTES`.
    """
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if repeated:
        threshold = min(threshold, REPEATED_BROADCAST_BYTES)
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def fits_one_task(table: DataFrame, repeated: bool = False) -> bool:
    """Return whether a narrow table passes `fits_broadcast` and has at most `HASHED_ROWS_PER_TASK` rows.

    Spark estimates a projection as a fraction of the compressed file size, so millions of ids can
    appear small. The rows are therefore counted unless the estimate is tiny.
    """
    if fits_broadcast(table, repeated=True):
        return True
    return fits_broadcast(table, repeated) and table.count() <= HASHED_ROWS_PER_TASK


def hash_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run a shuffle hash join with `table` as the build side, scaling the partition count to its size."""
    num_partitions = ceil(table.count() / HASHED_ROWS_PER_TASK)
    if num_partitions > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        rows = rows.repartition(num_partitions, *keys)
        table = table.repartition(num_partitions, *keys)
    return rows.join(table.hint("shuffle_hash"), keys, how)


def _plain_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    return rows.join(table, keys, how)
