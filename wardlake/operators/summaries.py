"""Union and count helpers for reports."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, explode, lit


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_with_label(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union tables, prepending a `label_col` column with each table's name."""
    return union_all(
        rows.select(lit(name).alias(label_col), "*") for name, rows in tables.items()
    )


def placeholder_rows(
    spark: SparkSession, names: Iterable[str], label_col: str = "table_name"
) -> DataFrame:
    """Return one placeholder row per name.

    Union these with the output of `union_with_label` so that empty tables still appear in grouped results.
    """
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(names))).alias(label_col)
    )


def row_counts(tables: Mapping[str, DataFrame], name: str = "records") -> DataFrame:
    """Return the row count of each table, including empty tables."""
    return union_with_label(
        {
            table_name: rows.agg(count("*").alias(name))
            for table_name, rows in tables.items()
        }
    )


def count_by(rows: DataFrame, *keys: str, name: str) -> DataFrame:
    """Count rows per group, sorted by count descending, then by keys ascending with nulls first."""
    return rows.groupBy(*keys).agg(count("*").alias(name)).orderBy(desc(name), *keys)
