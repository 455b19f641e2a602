"""Spark session settings and the folders of written stages.

The jobs are plain DataFrame plans; the settings here are the ones that
matter for them at any scale: adaptive execution (partition coalescing,
skew-join splitting), UTC session time and Arrow transfer for the few
Pandas UDFs.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Version partitions are yyyyMMdd text; keep them text when read back.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "kestrel",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_settings(spark)
    return spark


def apply_runtime_settings(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session."""
    for key, value in SESSION_SETTINGS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    return spark.conf.get("spark.checkpoint.dir", None) or None


def write_stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a stage with several consumers to the shared folder and read it back.

    Consumers share one computation and read only the columns and rows that
    they ask for. A lost executor costs none of the stage.

    Stages grow with the input, and packed files look much smaller than their
    rows are. The hint keeps joins from sending them through the driver.
    ``compression`` names a codec other than the session's, e.g. ``zstd``, which
    packs columns of hexadecimal ids into about half the space.
    """
    path = scratch_path(df.sparkSession, "stage")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path).hint("merge")


def durable_root(spark: SparkSession) -> str:
    """The folder that driver and executors share, named by `spark.checkpoint.dir`.

    In local mode it may be unset; one temporary folder then serves the whole
    application. On a cluster that folder would be out of the executors' reach.
    """
    root = checkpoint_root(spark)
    if not root:
        context = spark.sparkContext
        if context.getCheckpointDir() is None:
            if not context.master.startswith("local"):
                raise ValueError("spark.checkpoint.dir must name a folder that driver and executors share")
            context.setCheckpointDir(tempfile.mkdtemp(prefix="kestrel-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for a written stage."""
    return f"{durable_root(spark)}/{name}-{uuid.uuid4().hex}"


def stage_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """The fixed folder of a table that one data folder's runs publish by version.

    It lies in the folder named by `kestrel.stages.dir`, or under the shared
    checkpoint folder where that is unset.
    """
    root = spark.conf.get("kestrel.stages.dir", None) or f"{durable_root(spark)}/stages"
    return f"{root.rstrip('/')}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}/{name}"
