"""Detect and salt hot keys to mitigate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, spark_partition_id, when

SAMPLE_FRACTION = 0.01
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 1_000


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the most frequent keys, or None if no key is hot.

    The predicate only controls partitioning and never affects results. At most `MAX_HOT_KEYS` key
    hashes are collected; any key beyond that limit holds less than 0.1% of the rows and is shuffled
    as usual. Null is treated as a key.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    sample_counts = (
        rows.selectExpr(f"{key_hash} AS key_hash")
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy("key_hash")
        .count()
    )
    hot_counts = sample_counts.filter(col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION)
    hot_hashes = [
        f"{row.key_hash}L"
        for row in hot_counts.orderBy(desc("count")).take(MAX_HOT_KEYS)
    ]
    return expr(f"{key_hash} IN ({', '.join(hot_hashes)})") if hot_hashes else None


def salt_count(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt(is_hot: Column, num_salts: int) -> Column:
    """Return a salt derived from the input partition id for hot keys, and 0 for all other keys.

    Unlike a random salt it is deterministic across task retries, and unlike a row hash it can also
    separate exact duplicates.
    """
    return when(is_hot, spark_partition_id() % num_salts).otherwise(0)
