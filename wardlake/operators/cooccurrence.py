"""Count item co-occurrences across baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
)

ITEMS_PER_BLOCK = 128


def count_cooccurrences(rows: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Return each pair `item_a` <= `item_b` with the number of `baskets` containing both.

    An item paired with itself gives the number of baskets containing that item. Pairs are partially
    aggregated as they are generated, so each task shuffles only its distinct pairs.
    """
    exploded_df = build_block_pairs(rows, basket_col, item_col).select(
        explode("ones").alias("item_a"), "others"
    )
    pairs = exploded_df.select("item_a", explode("others").alias("item_b")).filter(
        "item_a <= item_b"
    )
    return pairs.groupBy("item_a", "item_b").agg(count("*").alias("baskets"))


def build_block_pairs(rows: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Split each basket's sorted distinct items into blocks and return all pairs of those blocks.

    Pairs are returned as `ones` and `others`, repartitioned evenly across tasks.
    """
    item_sets = (
        rows.filter(isnotnull(item_col))
        .groupBy(basket_col)
        .agg(sort_array(collect_set(item_col)).alias("items"))
    )
    offsets = item_sets.select(
        "items",
        explode(sequence(lit(1), size("items"), lit(ITEMS_PER_BLOCK))).alias("first"),
    )
    offset_pairs = offsets.withColumn(
        "second", explode(sequence("first", size("items"), lit(ITEMS_PER_BLOCK)))
    )
    block_pairs = offset_pairs.select(
        *[
            F.slice("items", col(offset_col), ITEMS_PER_BLOCK)
            for offset_col in ("first", "second")
        ]
    )
    return block_pairs.toDF("ones", "others").repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
