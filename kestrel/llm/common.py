"""Reading inputs and writing intermediate tables, shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share for intermediate tables.

    A cluster names it in `spark.checkpoint.dir`. Where nothing is named, as in
    a local trial, a new temporary folder is used for the whole application.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="kestrel-"))
    return context.getCheckpointDir()


def write_stage(df: DataFrame, name: str) -> DataFrame:
    """Write a stage to the shared folder and read it back.

    Its consumers then share one computation, and a lost executor costs none of it.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Join condition: equal in all columns, null equal to null."""
    condition = F.lit(True)
    for name in columns:
        condition = condition & left[name].eqNullSafe(right[name])
    return condition
