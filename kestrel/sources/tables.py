"""Readers for the raw input tables.

Each table lives at ``<data_dir>/<name>.parquet``. Reads check the file's
schema against the declared one (names and types) and select only declared
columns, so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A snapshot's columns or types differ from the declared schema."""


def check_schema(df: DataFrame, declared: StructType, name: str = "table") -> DataFrame:
    """Reject ``df`` unless every declared column is present with its declared type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    extra = sorted(set(actual) - {f.name for f in declared.fields})
    if extra:
        problems.append(f"undeclared columns {extra}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table and validate it against its declared schema."""
    declared = TABLES[name]
    df = spark.read.parquet(table_path(data_dir, name))
    return check_schema(df, declared, name)


def read_snapshot(spark: SparkSession, data_dir: str, name: str, dt: str | None = None,
                  columns: list[str] | None = None) -> DataFrame:
    """One dated snapshot of a raw table, only the columns asked for.

    ``dt`` (``yyyyMMdd``) keeps the rows of that snapshot date; the filter
    and the column list reach the Parquet scan (and prune partitions when the
    table is stored partitioned by ``dt``).
    """
    df = read_table(spark, data_dir, name)
    if dt is not None:
        df = df.where(F.trim(F.col("dt")) == dt)
    return df.select(*columns) if columns else df


class Tables:
    """Lazy, memoised access to the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def run_date(self) -> _dt.date:
        """The run date: the registry snapshot's ``dt`` (yyyyMMdd).

        Collects one aggregated value, so the date can be used as a literal
        that Catalyst folds and pushes into scans.
        """
        value = self.firm_registry.agg(F.max("dt")).first()[0]
        if value is None:
            raise ValueError("firm_registry has no dt to date the run")
        return _dt.datetime.strptime(value.strip(), "%Y%m%d").date()
