"""Format detection for source directories."""

from pyspark.sql import SparkSession

from wardlake.sources.csv_files import CsvFiles
from wardlake.sources.extracts import ExtractSource
from wardlake.sources.feeds import FeedSource
from wardlake.storage.folders import Folder

# Job input: a directory of CSV files or Parquet extracts, or a preconfigured source.
Source = FeedSource | str


def open_source(spark: SparkSession, source: Source) -> FeedSource:
    if not isinstance(source, str):
        return source
    is_extract = Folder(spark, f"{source}/raw_*.parquet").matches()
    return ExtractSource(spark, source) if is_extract else CsvFiles(spark, source)
