"""The tables in a corpus folder, each stored as `<name>.parquet`.

documents      doc_id, text, lang, source, n_chars
labels         doc_id, quality, toxic: 0 or 1, for a subset of the documents
pages          page_id, url, html
conversations  conv_id, turn, role, text
"""

from pyspark.sql import DataFrame, SparkSession

from wardlake.storage.folders import Folder

_ROW_GROUP_BYTES = 64 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, repartitioning across all cores if it is a single file too small for the scan to split."""
    path = f"{folder}/{name}.parquet"
    df = spark.read.parquet(path)
    if (
        len(df.inputFiles()) == 1
        and Folder(spark, path).total_bytes() <= _ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
