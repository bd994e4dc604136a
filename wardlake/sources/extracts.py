"""Feeds delivered as typed Parquet extracts: a directory of tables named `raw_<feed>.parquet`.

Each table has the feed's columns plus the `batch_id` each row arrived in. An extract can be
loaded into bronze, or used in place of bronze when a downstream stage runs standalone.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name

from wardlake.operators.summaries import union_with_label, union_all
from wardlake.sources.feeds import MAX_FILE_AGE, Feed
from wardlake.storage.tables import schema_ddl


@dataclass(frozen=True)
class ExtractSource:
    """Reads Parquet extracts. `bytes_per_trigger` caps the micro-batch size and defaults to all new data."""

    spark: SparkSession
    folder: str
    bytes_per_trigger: int = sys.maxsize

    def read(self, feed: Feed, batch_id: str | None = None) -> DataFrame:
        df = self._scan(feed)
        return _with_lineage_columns(
            df if batch_id is None else df.filter(col("batch_id") == batch_id)
        )

    def stream(self, feed: Feed) -> DataFrame:
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=self.bytes_per_trigger, maxFileAge=MAX_FILE_AGE
        )
        # The streaming file source accepts a glob pattern, but not the path of a single file.
        return _with_lineage_columns(
            reader.schema(_schema(feed)).parquet(
                f"{self.folder}/raw_{feed.name}.{{parquet}}"
            )
        )

    def deliveries(self, *feeds: Feed) -> list[str]:
        batch_ids = union_all(
            self._scan(feed).select("batch_id") for feed in feeds
        ).distinct()
        return sorted(batch_id for (batch_id,) in batch_ids.collect())

    def sizes(
        self, feeds: Sequence[Feed], batch_id: str | None = None
    ) -> dict[tuple[str, str], int]:
        df = union_with_label(
            {feed.name: self.read(feed, batch_id).select("_batch_id") for feed in feeds}
        )
        return {
            (name, batch): count
            for name, batch, count in df.groupBy(*df.columns).count().collect()
        }

    def _scan(self, feed: Feed) -> DataFrame:
        return self.spark.read.schema(_schema(feed)).parquet(
            f"{self.folder}/raw_{feed.name}.parquet"
        )


def _schema(feed: Feed) -> str:
    return schema_ddl({**feed.columns, "batch_id": "string"})


def _with_lineage_columns(df: DataFrame) -> DataFrame:
    # Unlike the `_metadata` column, `input_file_name` is fully pruned from scans that do not use it.
    return df.withColumnRenamed("batch_id", "_batch_id").withColumn(
        "_source_file", input_file_name()
    )
