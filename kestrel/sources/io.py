"""Writers and readers for stage tables and exports.

Stages are Parquet partitioned by a version column and written with dynamic
partition overwrite, so rerunning a version replaces exactly that version.
Exports are the text formats downstream systems load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def write_version(df: DataFrame, path: str, version: str,
                  version_col: str = "version") -> None:
    """Write ``df`` as one version partition of the stage at ``path``.

    Only that partition is replaced; other versions stay as they are.
    The ``rebalance`` hint sizes output files without a full repartition.
    """
    out = df.withColumn(version_col, F.lit(version)).hint("rebalance")
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(version_col)
        .parquet(path))


def write_versions(df: DataFrame, path: str, version_col: str) -> None:
    """Write every version present in ``df``, replacing only those partitions."""
    (df.hint("rebalance", version_col).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(version_col)
       .parquet(path))


def read_version(spark: SparkSession, path: str, version: str,
                 version_col: str = "version", schema: StructType | None = None) -> DataFrame:
    """Read one version of a stage; the filter prunes the other partitions.

    ``schema`` (the stage's columns, without the version) lets an empty stage
    be read back, since an empty write leaves no file to take a schema from.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType(list(schema.fields)).add(version_col, "string"))
    return reader.parquet(path).where(F.col(version_col) == version)


def read_history(spark: SparkSession, path: str, versions: Sequence[str],
                 version_col: str = "version") -> DataFrame:
    """Read several versions of a stage in one partition-pruned scan."""
    return spark.read.parquet(path).where(F.col(version_col).isin(list(versions)))


def write_table(df: DataFrame, path: str) -> None:
    """Replace a whole unversioned stage table."""
    df.write.mode("overwrite").parquet(path)


def write_jsonl(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Nested records as JSON lines, optionally compressed (e.g. ``gzip``)."""
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)


def read_jsonl(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines against a declared schema (no inference pass)."""
    return spark.read.schema(schema).json(path)


def as_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Nested values become JSON text, timestamps ``yyyy-MM-dd HH:mm:ss``."""
    out = []
    for name in columns:
        dtype = df.schema[name].dataType
        c = F.col(name)
        if isinstance(dtype, (ArrayType, MapType, StructType)):
            c = F.to_json(c)
        elif dtype.typeName() == "timestamp":
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        out.append(c.cast("string").alias(name))
    return df.select(*out)


def export_report(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Headerless tab-separated text in a fixed column order.

    Nested values are written as JSON and never quoted; NULL and empty
    values are written as empty fields.
    """
    (as_text(df, columns).write.mode("overwrite")
        .option("sep", "\t").option("header", False)
        .option("quote", "").option("escape", "")
        .option("emptyValue", "").option("nullValue", "")
        .csv(path))


def read_report(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read back a headerless TSV export as text columns."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.schema(schema).option("sep", "\t").option("header", False)
            .option("quote", "").csv(path))


def replace_jdbc_table(df: DataFrame, url: str, table: str,
                       properties: dict[str, str] | None = None) -> None:
    """Replace a relational serving table's rows in one write.

    ``truncate`` keeps the table definition and grants while replacing
    every row; the JDBC writer commits per partition.
    """
    (df.write.mode("overwrite").option("truncate", "true")
       .jdbc(url, table, properties=properties or {}))


def json_value(c) -> "F.Column":
    """Any value as JSON text (strings quoted, NULL as ``null``)."""
    return F.regexp_extract(F.to_json(F.array(c)), r"^\[(.*)\]$", 1)


def keyed_rows(df: DataFrame, key: str, plain: Sequence[str] = ()) -> DataFrame:
    """One text line per row: the key, then every column in name order.

    Values are JSON-encoded, except the columns in ``plain`` (e.g. id and
    name), which are written as text. Fields are tab-separated.
    """
    fields = [F.col(key).cast("string")]
    for name in sorted(c for c in df.columns if c != key):
        c = F.col(name)
        fields.append(c.cast("string") if name in plain else json_value(c))
    line = F.concat_ws("\t", *[F.coalesce(f, F.lit("")) for f in fields])
    return df.select(line.alias("value"))


def export_keyed_rows(df: DataFrame, path: str, key: str, plain: Sequence[str] = (),
                      compression: str = "gzip") -> None:
    keyed_rows(df, key, plain).write.mode("overwrite").option(
        "compression", compression).text(path)


def sorted_cells(df: DataFrame, key: str, family: str) -> DataFrame:
    """Unpivot to ``(row_key, column, value)`` cells, columns as ``family:name``.

    Cells are range-partitioned by the row key's first character and sorted
    within each partition, the order bulk loaders of sorted key-value stores
    expect. Values are JSON text.
    """
    value_cols = sorted(c for c in df.columns if c != key)
    cells = df.select(
        F.col(key).cast("string").alias("row_key"),
        F.explode(F.array(*[
            F.struct(F.lit(f"{family}:{c}").alias("column"),
                     json_value(F.col(c)).alias("value"))
            for c in value_cols])).alias("cell"))
    cells = cells.select(
        "row_key", F.col("cell.column").alias("column"), F.col("cell.value").alias("value"),
        F.substring("row_key", 1, 1).alias("split"))
    return (cells.repartitionByRange("split", "row_key")
            .sortWithinPartitions("row_key", "column"))


def export_sorted_cells(df: DataFrame, path: str, key: str, family: str) -> None:
    (sorted_cells(df, key, family).sortWithinPartitions("split", "row_key", "column").write.mode("overwrite")
        .partitionBy("split").option("sep", "\t").option("quote", "").csv(path))


def read_region_map(spark: SparkSession, path: str) -> DataFrame:
    """A tab-separated county-code dimension with a header row:
    ``code, province, city, county``, all text."""
    schema = "code string, province string, city string, county string"
    return (spark.read.schema(schema).option("sep", "\t").option("header", True)
            .csv(path).select(*[F.trim(c).alias(c) for c in ["code", "province", "city", "county"]]))


def read_coefficients(spark: SparkSession, path: str, term_col: str = "term") -> DataFrame:
    """A wide tab-separated weight table as long ``(model, term, weight)`` rows.

    Columns other than ``term_col`` are models; the term named
    ``intercept`` holds each model's intercept. Rows are matched by their
    term, never by position.
    """
    wide = spark.read.option("sep", "\t").option("header", True).csv(path)
    models = [c for c in wide.columns if c != term_col]
    return (wide.unpivot(term_col, models, "model", "weight")
            .select("model", F.trim(term_col).alias("term"), F.col("weight").cast("double")))


def coefficient_members(weights: DataFrame, inputs: dict[str, list[str]],
                        ensembles: dict[str, int] | None = None) -> dict[str, list[tuple[list[float], float]]]:
    """Turn ``(model, term, weight)`` rows into fitted members per scoring model.

    ``inputs`` maps a scoring model to its input names; a weight table model
    named ``{model}`` is a single member, and ``{model}_{i}`` (i = 1..n) are
    the members of an ensemble of ``ensembles[model]``. The table is a few
    hundred numbers, read once.
    """
    table: dict[str, dict[str, float]] = {}
    for r in weights.collect():
        table.setdefault(r.model, {})[r.term] = r.weight
    out = {}
    for model, names in inputs.items():
        n = (ensembles or {}).get(model)
        keys = [f"{model}_{i}" for i in range(1, n + 1)] if n else [model]
        if not all(k in table for k in keys):
            continue
        out[model] = [([table[k].get(t, 0.0) for t in names], table[k].get("intercept", 0.0))
                      for k in keys]
    return out
