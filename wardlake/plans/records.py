"""A common data access interface for jobs and reports, with or without materialized layers.

Reports are written once against `Records`. Given a lakehouse, it reads the stored tables; given a
folder of raw batches, it applies the same cleansing rules to only the required feeds and columns.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from wardlake.operators.joins import lookup
from wardlake.plans.bronze import BRONZE
from wardlake.plans.cleansing import CLEANSING_RULES, SILVER, cleanse, drop_orphans
from wardlake.plans.star import DIM_DATE, GOLD, Calendar, date_dimension
from wardlake.sources.deliveries import Source, open_source
from wardlake.sources.feeds import PATIENTS, Feed, FeedSource
from wardlake.storage.change_log import read_current_rows
from wardlake.storage.lakehouse import Lakehouse
from wardlake.storage.tables import Table


class Records(ABC):
    spark: SparkSession

    @abstractmethod
    def raw(self, feed: Feed, batch_id: str | None = None) -> DataFrame:
        """Return the bronze rows of one batch, or of all batches, with their lineage columns."""

    def clean(self, feed: Feed, *columns: str) -> DataFrame:
        """Return the given silver columns of the feed's cleansed rows."""
        if feed == PATIENTS:
            return self.unchecked(feed, *columns)
        df = self.unchecked(feed, *dict.fromkeys(["patient_id", *columns]))
        return self.of_known_patients(df, feed).selectExpr(*columns)

    @abstractmethod
    def unchecked(self, feed: Feed, *columns: str) -> DataFrame:
        """Like `clean`, but may include orphaned rows of unknown patients. Returns all columns by default.

        Aggregate or project these rows before passing them to `of_known_patients` or
        `with_attributes`. This greatly reduces the size of the join with the patients table.
        """

    @abstractmethod
    def of_known_patients(
        self, df: DataFrame, skewed_feed: Feed | None = None
    ) -> DataFrame:
        """Filter `df`, which must derive from `unchecked`, to rows with a known `patient_id`.

        Pass the feed whose hot keys may still skew `df` as `skewed_feed`; omit it if each patient has few rows.
        """

    @abstractmethod
    def patient_mentions(self, feed: Feed) -> DataFrame:
        """Return a cheap approximation of the `patient_id` values in `clean`, for hot key detection."""

    @abstractmethod
    def calendar(self) -> Calendar:
        """Return the range of the date dimension."""

    @abstractmethod
    def dim_date(self) -> DataFrame:
        """Return the date dimension."""

    def dated(self, feed: Feed, timestamp_column: str) -> DataFrame:
        """Return the `unchecked` rows whose `timestamp_column` is within the calendar range."""
        return self.unchecked(feed).filter(self.calendar().covers(timestamp_column))

    @cached_property
    def patient_ids(self) -> DataFrame:
        return self.clean(PATIENTS, "patient_id")

    def with_attributes(
        self, df: DataFrame, skewed_feed: Feed, *attributes: str
    ) -> DataFrame:
        """Like `of_known_patients`, but also add the given patient columns to each row."""
        patients = self.clean(PATIENTS, "patient_id", *attributes)
        return lookup(
            df, patients, "patient_id", sample=self.patient_mentions(skewed_feed)
        )


class DerivedRecords(Records):
    """Records that use raw batches as the bronze layer and cleanse only what each query needs, on the fly."""

    def __init__(self, source: FeedSource, calendar: Calendar = Calendar()):
        self.spark = source.spark
        self._source = source
        self._calendar = calendar

    def raw(self, feed: Feed, batch_id: str | None = None) -> DataFrame:
        return self._source.read(feed, batch_id).withColumn(
            "_ingest_timestamp", current_timestamp()
        )

    def unchecked(self, feed: Feed, *columns: str) -> DataFrame:
        return cleanse(feed, self.raw(feed), columns)

    def of_known_patients(
        self, df: DataFrame, skewed_feed: Feed | None = None
    ) -> DataFrame:
        if skewed_feed is None:
            return df.join(self.patient_ids, "patient_id")
        if not CLEANSING_RULES[skewed_feed].versioned:
            return drop_orphans(df, self.raw(skewed_feed), self.patient_ids)
        # `drop_orphans` scans its input twice, which costs more than it saves for feeds that are deduplicated first.
        return lookup(
            df,
            self.patient_ids,
            "patient_id",
            "left_semi",
            sample=self.patient_mentions(skewed_feed),
        )

    def patient_mentions(self, feed: Feed) -> DataFrame:
        return self._source.read(feed).selectExpr("patient AS patient_id")

    def calendar(self) -> Calendar:
        return self._calendar

    def dim_date(self) -> DataFrame:
        return date_dimension(self.spark, self._calendar)


class StoredRecords(Records):
    """Records backed by lakehouse tables. `tables` maps each feed to the table of its cleansed rows."""

    def __init__(self, lake: Lakehouse, tables: Mapping[Feed, Table]):
        self.spark = lake.spark
        self._lake = lake
        self._tables = tables

    @classmethod
    def silver(cls, lake: Lakehouse) -> "StoredRecords":
        return cls(lake, SILVER)

    @classmethod
    def gold(cls, lake: Lakehouse) -> "StoredRecords":
        """Read from gold, falling back to silver for feeds without a gold table."""
        return cls(lake, {**SILVER, **GOLD})

    def lie_in(self, lake: Lakehouse) -> bool:
        return self._lake.root == lake.root

    def raw(self, feed: Feed, batch_id: str | None = None) -> DataFrame:
        table = BRONZE[feed]
        return (
            self._lake.read(table)
            if batch_id is None
            else self._lake.read_partition(table, batch_id)
        )

    def unchecked(self, feed: Feed, *columns: str) -> DataFrame:
        df = read_current_rows(self._lake, self._tables[feed])
        return df.selectExpr(*columns) if columns else df

    def dated(self, feed: Feed, timestamp_column: str) -> DataFrame:
        table = self._tables[feed]
        calendar = self.calendar()
        years = (
            range(calendar.first_day.year, calendar.last_day.year + 1)
            if table.dated_by == timestamp_column
            else None
        )
        return read_current_rows(self._lake, table, years).filter(
            calendar.covers(timestamp_column)
        )

    def of_known_patients(
        self, df: DataFrame, skewed_feed: Feed | None = None
    ) -> DataFrame:
        return df

    def patient_mentions(self, feed: Feed) -> DataFrame:
        return self.unchecked(feed, "patient_id")

    def calendar(self) -> Calendar:
        return Calendar(
            *self.dim_date().agg(F.min("full_date"), F.max("full_date")).first()
        )

    def dim_date(self) -> DataFrame:
        return self._lake.read(DIM_DATE)


# Report input: a built lakehouse or its root folder, or raw batches that have not been ingested.
RecordsLike = Records | Lakehouse | Source


def open_records(spark: SparkSession, source: RecordsLike) -> Records:
    """Open the gold tables of a lakehouse, or raw batches that are cleansed on the fly."""
    resolved = _open(spark, source)
    return StoredRecords.gold(resolved) if isinstance(resolved, Lakehouse) else resolved


def open_silver(spark: SparkSession, source: RecordsLike) -> Records:
    """Open the silver tables of a lakehouse, or raw batches that are cleansed on the fly."""
    resolved = _open(spark, source)
    return (
        StoredRecords.silver(resolved) if isinstance(resolved, Lakehouse) else resolved
    )


def _open(spark: SparkSession, source: RecordsLike) -> Records | Lakehouse:
    if isinstance(source, Records | Lakehouse):
        return source
    if isinstance(source, str) and (lake := Lakehouse(spark, source)).has_layers():
        return lake
    return DerivedRecords(open_source(spark, source))
