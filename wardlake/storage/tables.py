"""Table definitions and schema helpers."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("bronze", "silver", "gold", "analytics")

YEAR_COLUMN = "event_year"


@dataclass(frozen=True)
class Table:
    """A table definition. `columns` maps names to types, including partition columns. `key` is an optional unique key.

    If `dated_by` is set, rebuilds partition by that column's UTC year, exposed in SQL as `YEAR_COLUMN`.
    """

    layer: str
    name: str
    columns: Mapping[str, str] = field(compare=False, repr=False)
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    dated_by: str | None = None

    def as_stored(self) -> "Table":
        """Return the physical definition, with `YEAR_COLUMN` as a regular partition column if `dated_by` is set."""
        return (
            replace(
                self.extended({YEAR_COLUMN: "int"}),
                partition_by=(YEAR_COLUMN,),
                dated_by=None,
            )
            if self.dated_by
            else self
        )

    def extended(self, columns: Mapping[str, str]) -> "Table":
        """Return a copy of this definition with additional columns."""
        return replace(self, columns={**self.columns, **columns})


def schema_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def no_rows(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins against it are pruned from the plan."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
