"""Feeds delivered as CSV files with a header line.

Each feed in a source directory uses one of two layouts:

    <feed>/batch_id=<id>/*.csv    any number of batches, each with any number of files
    <feed>.csv or <feed>/*.csv    a single batch, whose id is supplied by the caller
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    nullif,
    raise_error,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from wardlake.functions.parsing import parse
from wardlake.sources.feeds import MAX_FILE_AGE, Feed
from wardlake.storage.folders import Folder
from wardlake.storage.partitioned import without_sorting
from wardlake.storage.tables import no_rows, schema_ddl

# Quotes inside a quoted field are doubled, as in RFC 4180. Timestamps without a time zone are read as UTC.
CSV_OPTIONS = {"escape": '"', "timeZone": "UTC"}

# By default Spark trims strings and truncates timestamps to milliseconds on write.
_LOSSLESS_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Corrupt record column, populated for records with too few or too many fields.
_FIELD_COUNT_MISMATCH = "_miscounted"


@dataclass(frozen=True)
class CsvFiles:
    """Reads CSV fields by position into the feed's schema. Empty or unparsable fields become null.

    check_header:      fail the load if a file's header does not match the schema, instead of
                       populating the wrong columns
    line_breaks:       whether quoted values may contain line breaks.
                       If false, every non-blank line is one row regardless of how it ends, large files
                       are split across tasks, and a malformed line does not affect other rows. A value
                       consisting of only a quote character is treated as truncated.
                       If true, each file is read by one task, and corruption that could merge rows
                       fails the load: a record with too few or too many fields, or an unclosed
                       quote. A record's trailing carriage return is stripped.
    bytes_per_trigger: maximum bytes per streaming micro-batch; defaults to all new data
    """

    spark: SparkSession
    folder: str
    check_header: bool = True
    line_breaks: bool = False
    bytes_per_trigger: int = sys.maxsize

    def read(self, feed: Feed, batch_id: str | None = None) -> DataFrame:
        if not batch_id:
            return self._scan(self.spark.read, feed, self._deliveries_path(feed))
        path = self._path(feed)
        if not self._is_single_delivery(feed):
            path = Folder(self.spark, path).partitions("batch_id").get(batch_id)
        if path is None:
            return no_rows(
                self.spark,
                {**feed.columns, "_batch_id": "string", "_source_file": "string"},
            )
        return self._scan(self.spark.read, feed, path, batch_id)

    def stream(self, feed: Feed) -> DataFrame:
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=self.bytes_per_trigger, maxFileAge=MAX_FILE_AGE
        )
        return self._scan(reader, feed, self._deliveries_path(feed))

    def deliveries(self, *feeds: Feed) -> list[str]:
        folders = [Folder(self.spark, self._deliveries_path(feed)) for feed in feeds]
        return sorted(
            {
                batch_id
                for folder in folders
                for batch_id in folder.partitions("batch_id")
            }
        )

    def sizes(
        self, feeds: Sequence[Feed], batch_id: str | None = None
    ) -> dict[tuple[str, str], int]:
        def get_batch_paths(feed: Feed) -> dict[str, str]:
            if batch_id and self._is_single_delivery(feed):
                return {batch_id: self._path(feed)}
            return Folder(self.spark, self._deliveries_path(feed)).partitions(
                "batch_id"
            )

        return {
            (feed.name, batch): Folder(self.spark, path).total_bytes()
            for feed in feeds
            for batch, path in get_batch_paths(feed).items()
            if batch_id in (None, batch)
        }

    def write(
        self,
        feed: Feed,
        df: DataFrame,
        rows_per_file: int = 1_000_000,
        compression: str = "none",
    ) -> None:
        """Append rows as new CSV files, partitioned by their `_batch_id`, in a format that round-trips losslessly.

        Use this to export batches from bronze or to resubmit repaired rows from quarantine.
        Files written with `compression`, such as gzip, are read transparently but are not splittable.
        """
        if not self.line_breaks:
            is_single_line = ~concat_ws("", *feed.columns).rlike(r"[\r\n]")
            df = df.filter(
                isnull(
                    assert_true(
                        is_single_line,
                        "A value holds a line break; declare line_breaks",
                    )
                )
            )
        renamed = df.select(*feed.columns, "_batch_id").toDF(*feed.header, "batch_id")
        writer = (
            renamed.write.mode("append")
            .partitionBy("batch_id")
            .options(**CSV_OPTIONS, **_LOSSLESS_OPTIONS)
        )
        writer = writer.options(
            maxRecordsPerFile=rows_per_file, compression=compression
        )
        with without_sorting(df.sparkSession):
            writer.csv(f"{self.folder}/{feed.name}", header=True)

    def _path(self, feed: Feed) -> str:
        for path in (f"{self.folder}/{feed.name}", f"{self.folder}/{feed.name}.csv"):
            if Folder(self.spark, path).exists():
                return path
        raise FileNotFoundError(
            f"{self.folder} holds neither {feed.name}/ nor {feed.name}.csv"
        )

    def _deliveries_path(self, feed: Feed) -> str:
        if self._is_single_delivery(feed):
            raise ValueError(
                f"{self._path(feed)} is a single delivery, so it needs a batch id"
            )
        return self._path(feed)

    def _is_single_delivery(self, feed: Feed) -> bool:
        names = [
            name
            for name in Folder(self.spark, self._path(feed)).names()
            if not name.startswith(("_", "."))
        ]
        return bool(names) and not any(name.startswith("batch_id=") for name in names)

    def _scan(
        self,
        reader: DataFrameReader | DataStreamReader,
        feed: Feed,
        path: str,
        batch_id: str | None = None,
    ) -> DataFrame:
        """Read and parse the files at `path`. If `batch_id` is omitted, it comes from the partition directory."""
        names = [
            *feed.header,
            *([_FIELD_COUNT_MISMATCH] if self.line_breaks else []),
            *([] if batch_id else ["batch_id"]),
        ]
        reader = reader.schema(schema_ddl(dict.fromkeys(names, "string")))
        reader = reader.options(
            **CSV_OPTIONS, header=True, enforceSchema=not self.check_header
        )
        if self.line_breaks:
            options = {
                "unescapedQuoteHandling": "RAISE_ERROR",
                "columnNameOfCorruptRecord": _FIELD_COUNT_MISMATCH,
            }
            df = _validate_record_boundaries(
                feed, reader.csv(path, multiLine=True, **options)
            )
        else:
            # A line truncated right after an opening quote yields that quote as the value.
            df = reader.csv(path).withColumns(
                {field: nullif(field, lit('"')) for field in feed.header}
            )

        column_mapping = zip(feed.header, feed.columns.items(), strict=True)
        return df.select(
            *[
                parse(col(field), data_type).alias(name)
                for field, (name, data_type) in column_mapping
            ],
            (lit(batch_id) if batch_id else col("batch_id")).alias("_batch_id"),
            col("_metadata.file_path").alias("_source_file"),
        )


def _validate_record_boundaries(feed: Feed, df: DataFrame) -> DataFrame:
    """Skip blank lines and fail on malformed records that may contain several merged rows.

    An unclosed quote in the last field does not change the field count. It is detected by checking
    whether the value's last line has as many commas as a complete record.
    """
    last_field = feed.header[-1]
    is_corrupt = isnotnull(_FIELD_COUNT_MISMATCH)
    is_blank = (
        is_corrupt
        & concat_ws("", *feed.header).rlike(r"\A\s*\z")
        & ~col(_FIELD_COUNT_MISMATCH).contains(",")
    )
    record_pattern = rf"\n[^,\n]*(,[^,\n]*){{{len(feed.header) - 1}}}\s*\z"
    is_unclosed = col(last_field).contains("\n") & col(last_field).rlike(record_pattern)
    error_message = concat(
        lit("A damaged record, or mixed line ends, in "), "_metadata.file_path"
    )
    is_valid = (
        when(is_blank, False)
        .when(is_corrupt | is_unclosed, raise_error(error_message))
        .otherwise(True)
    )
    stripped_value = nullif(left(last_field, length(last_field) - 1), lit(""))
    value = when(col(last_field).endswith("\r"), stripped_value).otherwise(
        col(last_field)
    )
    return df.filter(is_valid).withColumn(last_field, value)
