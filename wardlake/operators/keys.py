"""Generate dense surrogate keys without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from wardlake.storage.scratch import materialize

MAX_SURROGATE_KEY = 2**31 - 1

# monotonically_increasing_id stores the position within a partition in its lower 33 bits.
_POSITION_MASK = 2**33 - 1


def with_dense_keys(
    rows: DataFrame, order_by: Sequence[str], key_col: str, first: int = 1
) -> DataFrame:
    """Assign consecutive keys starting at `first`, in ascending order of `order_by`, which must be unique.

    Rows are range-partitioned and sorted. Each key is the row's position in its partition plus that
    partition's offset. Spark chooses range boundaries by sampling, so the partitions are materialized
    before they are counted. Only one count per partition is collected to the driver.
    """
    partitioned_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        partitioned_df.withColumns(
            {
                "_range": spark_partition_id(),
                "_position": monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
            }
        ),
        "ranges",
    )
    partition_sizes = dict(indexed_df.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0) + 1)
            ),
            initial=first,
        )
    )
    if offsets[-1] - 1 > MAX_SURROGATE_KEY:
        raise OverflowError(
            f"{key_col} would reach {offsets[-1] - 1}, more than a 32-bit key can hold"
        )
    surrogate_key = lit(offsets)[col("_range")] + col("_position")
    return indexed_df.withColumn(key_col, surrogate_key.cast("int")).drop(
        "_range", "_position"
    )
