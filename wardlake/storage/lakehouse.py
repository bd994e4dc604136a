"""Lakehouse table storage, with one directory per layer and one subdirectory per table.

Jobs read and write by path, so any job can start in a new session with an empty catalog.
Every table written is also registered in the catalog as `<layer>.<table>` for SQL access.

Full rebuilds alternate between two directories (blue/green). A rebuild writes to the inactive
directory, and readers switch to it only after the write completes.
"""

from collections.abc import Sequence
from dataclasses import replace
from enum import StrEnum
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from wardlake.functions.dates import utc_year
from wardlake.storage.folders import Folder
from wardlake.storage.partitioned import SMALL_BUFFER_OPTIONS, without_sorting
from wardlake.storage.scratch import scratch_path
from wardlake.storage.tables import LAYERS, YEAR_COLUMN, Table, no_rows, schema_ddl

FILE_FORMATS = ("parquet", "orc")

# Make an overwrite replace the whole directory and write a _SUCCESS marker, regardless of session config.
_STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class WriterKind(StrEnum):
    """The kind of job that owns a table. Each kind uses a different layout, so they cannot share a table."""

    LOADS = "loads"
    REBUILDS = "rebuilds"
    INCREMENTS = "increments"
    STREAMS = "streams"


class Lakehouse:
    """Storage for the four layers under `root`. `namespace_prefix` lets several lakehouses share a catalog."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        namespace_prefix: str = "",
        file_format: str = "parquet",
    ):
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"Tables are stored as {' or '.join(FILE_FORMATS)}, not as {file_format}"
            )
        self.spark = spark
        self.root = Folder(spark, root).uri()
        self.namespace_prefix = namespace_prefix
        self.file_format = file_format
        self._namespaces: set[str] = set()
        self._claims: set[tuple[str, str]] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty, temporary lakehouse in the shared scratch directory."""
        return cls(
            spark,
            scratch_path(spark, "lakehouse"),
            namespace_prefix=f"run_{uuid4().hex[:12]}_",
        )

    @classmethod
    def at(cls, spark: SparkSession, target: "Target") -> "Lakehouse":
        if target is None:
            return cls.scratch(spark)
        return target if isinstance(target, Lakehouse) else cls(spark, target)

    def has_layers(self) -> bool:
        return any(
            Folder(self.spark, f"{self.root}/{layer}").exists() for layer in LAYERS
        )

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def catalog_name(self, table: Table) -> str:
        return f"`{self.namespace_prefix}{table.layer}`.`{table.name}`"

    def location(self, table: Table) -> str:
        """Return the directory that holds the table's current data."""
        build_count = self._builds(table).counted()
        return self._turn(table, build_count - 1) if build_count else self.path(table)

    def exists(self, table: Table) -> bool:
        """Return whether the table exists. A table whose first build is incomplete counts as missing."""
        location = self.location(table)
        return Folder(
            self.spark, location if table.partition_by else f"{location}/_SUCCESS"
        ).exists()

    def read(self, table: Table, years: range | None = None) -> DataFrame:
        """Read the table. If it is partitioned by year, `years` optionally limits the partitions read."""
        if not self.exists(table):
            raise FileNotFoundError(
                f"{self.path(table)} has not been built, or its first build did not finish"
            )
        location = self.location(table)
        df = self._scan(table.as_stored(), location, [location])
        if not table.dated_by:
            return df
        return (
            df
            if years is None
            else df.filter(col(YEAR_COLUMN).between(years.start, years.stop - 1))
        ).drop(YEAR_COLUMN)

    def read_partition(self, table: Table, value: str) -> DataFrame:
        """Read the rows, if any, whose first partition column equals `value`."""
        partition_paths = Folder(self.spark, self.path(table)).partitions(
            table.partition_by[0]
        )
        return self.read_folders(
            table, [partition_paths[value]] if value in partition_paths else []
        )

    def read_folders(self, table: Table, paths: Sequence[str]) -> DataFrame:
        """Read the given partition directories without listing the rest of the table."""
        return (
            self._scan(table, self.path(table), paths)
            if paths
            else no_rows(self.spark, table.columns)
        )

    def overwrite(self, table: Table, rows: DataFrame) -> DataFrame:
        """Create or replace the table and read it back. A failed write leaves the existing data intact."""
        self.claim(table, WriterKind.REBUILDS)
        if table.dated_by:
            rows = rows.withColumn(YEAR_COLUMN, utc_year(table.dated_by))
        build_counter = self._builds(table)
        self._save(
            table.as_stored(),
            rows,
            self._turn(table, build_counter.counted()),
            "overwrite",
            **_STATIC_OVERWRITE_OPTIONS,
        )
        build_counter.count_up()
        self.register(table)
        return self.read(table)

    def append(self, table: Table, rows: DataFrame) -> None:
        self.claim(table, WriterKind.LOADS)
        self._save(table, rows, self.path(table), "append")
        self.register(table)

    def replace_partitions(self, table: Table, rows: DataFrame) -> None:
        """Add or replace only the partitions present in `rows` (dynamic partition overwrite)."""
        self.claim(table, WriterKind.LOADS)
        self._save(
            table, rows, self.path(table), "overwrite", partitionOverwriteMode="dynamic"
        )
        self.register(table)

    def write_partition(self, table: Table, value: int, rows: DataFrame) -> None:
        """Overwrite the top-level partition for `value` with `rows`, even if `rows` is empty."""
        partition_col, *subpartition_cols = table.partition_by
        columns = {
            name: data_type
            for name, data_type in table.columns.items()
            if name != partition_col
        }
        partition_table = replace(
            table, columns=columns, partition_by=tuple(subpartition_cols)
        )
        self._save(
            partition_table,
            rows,
            f"{self.path(table)}/{partition_col}={value}",
            "overwrite",
            **_STATIC_OVERWRITE_OPTIONS,
        )

    def stream_writer(self, table: Table, rows: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream to the table."""
        self.claim(table, WriterKind.STREAMS)
        writer = _conform_to_schema(table, rows).writeStream.format(self.file_format)
        return writer.partitionBy(*table.partition_by).option("path", self.path(table))

    def claim(self, table: Table, writer_kind: WriterKind) -> None:
        """Record `writer_kind` as the table's owner, or raise if another kind already owns it.

        A non-empty directory with no recorded owner is also rejected, so a mistyped root
        cannot overwrite unrelated data.
        """
        if (table.name, writer_kind) in self._claims:
            return
        ownership_path = f"{self.root}/_keepers/{table.name}"
        owners = Folder(self.spark, ownership_path).names()
        if not owners:
            if Folder(self.spark, self.path(table)).names():
                raise FileExistsError(
                    f"{self.path(table)} holds files that no job of this lakehouse wrote"
                )
            Folder(self.spark, f"{ownership_path}/{writer_kind}").create()
        elif owners != [writer_kind]:
            raise ValueError(
                f"{table.name} in {self.root} is kept by {owners[0]}, so {writer_kind} may not write it"
            )
        self._claims.add((table.name, writer_kind))

    def create_namespaces(self, *layers: str) -> None:
        """Create any missing namespaces for the given layers (all layers by default)."""
        for layer in layers or LAYERS:
            if layer in self._namespaces:
                continue
            namespace = f"`{self.namespace_prefix}{layer}`"
            location = f"{self.root}/{layer}"
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {_quote_sql_literal(location)}"
            )
            actual_location = unquote(
                dict(self.spark.sql(f"DESCRIBE SCHEMA {namespace}").collect())[
                    "Location"
                ]
            )
            if Folder(self.spark, actual_location).uri() != location:
                raise ValueError(
                    f"The namespace {namespace} belongs to {actual_location}; choose another namespace prefix"
                )
            self._namespaces.add(layer)

    def register(self, table: Table) -> None:
        """Register the table in the catalog, or sync its existing entry with storage."""
        self.create_namespaces(table.layer)
        table, name, path = (
            table.as_stored(),
            self.catalog_name(table),
            self.location(table),
        )
        if path != self.path(table):
            # The entry may point to the inactive directory. Dropping an external table does not delete its files.
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        # A streaming file sink's metadata log already tracks the partitions.
        partitioned = (
            table.partition_by
            and not Folder(self.spark, f"{path}/_spark_metadata").exists()
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})" if partitioned else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl(table.columns)}) "
            f"USING {self.file_format} {partition_clause} LOCATION {_quote_sql_literal(path)}"
        )
        self.spark.sql(
            f"MSCK REPAIR TABLE {name}" if partitioned else f"REFRESH TABLE {name}"
        )

    def register_partition(self, table: Table, value: int) -> None:
        """Register the output of `write_partition` without listing other partitions. Requires two partition columns."""
        name, (partition_col, subpartition_col) = (
            self.catalog_name(table),
            table.partition_by,
        )
        self.create_namespaces(table.layer)
        if not self.spark.catalog.tableExists(name):
            self.register(table)
        elif subpartitions := Folder(
            self.spark, f"{self.path(table)}/{partition_col}={value}"
        ).partitions(subpartition_col):
            partition_specs = " ".join(
                f"PARTITION ({partition_col} = {value}, {subpartition_col} = {_quote_sql_literal(part)})"
                for part in subpartitions
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")

    def _builds(self, table: Table) -> Folder:
        return Folder(self.spark, f"{self.path(table)}/_builds")

    def _turn(self, table: Table, build_number: int) -> str:
        return f"{self.path(table)}/{'odd' if build_number % 2 else 'even'}"

    def _scan(self, table: Table, base_path: str, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.format(self.file_format).schema(
            schema_ddl(table.columns)
        )
        df = reader.option("basePath", base_path).load(list(paths))
        return df.selectExpr(*table.columns) if table.partition_by else df

    def _save(
        self, table: Table, rows: DataFrame, path: str, mode: str, **options: str
    ) -> None:
        writer = (
            _conform_to_schema(table, rows)
            .write.format(self.file_format)
            .mode(mode)
            .options(**options)
        )
        # IDs and record hashes are random hex strings. Snappy cannot compress them, but Zstandard halves their size.
        writer = writer.option("compression", "zstd")
        if table.partition_by:
            with without_sorting(rows.sparkSession):
                writer.partitionBy(*table.partition_by).save(
                    path, **SMALL_BUFFER_OPTIONS
                )
        else:
            writer.save(path)


# A job's output target: a lakehouse, its root path, or None for a new lakehouse in the scratch directory.
Target = Lakehouse | str | None


def _conform_to_schema(table: Table, rows: DataFrame) -> DataFrame:
    """Select only the table's columns, in schema order, and cast them to their declared types."""
    return rows.selectExpr(
        *[
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in table.columns.items()
        ]
    )


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
