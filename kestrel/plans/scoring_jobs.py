"""Scoring jobs: model inputs, sector scores, trees, tags and the risk snapshot.

Each job takes a Spark session and the folder holding the raw tables and
returns its DataFrame.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import distress as dist
from kestrel.plans.context import shared_run
from kestrel.session import durable_root, scratch_path
from kestrel.sources.tables import table_path
from kestrel.streaming import evidence_stream as es

log = logging.getLogger(__name__)


def sector_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-input rows of every monitored company, stacked over the four models."""
    return shared_run(spark, data_dir).sector_tables


def sector_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated 0-100 score and five sub-scores per company (per platform for lending)."""
    return shared_run(spark, data_dir).sector_scores


def tree_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree distress probability of general-model companies, scored 100·P^0.2."""
    return shared_run(spark, data_dir).tree_scores


def common_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered rule tags per risk dimension for each scored company."""
    return shared_run(spark, data_dir).common_tag_table


def sector_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule tags of the sector's own dimension."""
    return shared_run(spark, data_dir).sector_tag_table


def platform_score_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company score as the mean of its platforms', with per-platform detail."""
    return shared_run(spark, data_dir).platform_rollup


def risk_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly risk snapshot of the monitored companies."""
    return shared_run(spark, data_dir).risk_snapshot


def fit_distress_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distress probability of every company of the newest rating version.

    The fitted model is saved with its input list and held-out AUC in a new
    folder under the shared checkpoint folder; the log names it and the AUC.
    """
    run = shared_run(spark, data_dir)
    model = run.distress_model
    path = scratch_path(spark, "distress-model")
    model.save(spark, path)
    log.info("distress model saved to %s: %s", path, model.metadata())
    return dist.score_newest(model, run.rated)


def _feed_version(spark: SparkSession, source: str) -> str:
    """Length and modification time of a feed that is a single file; empty for a folder, which gains files."""
    files = spark.read.format("binaryFile").load(source).select("path", "length", F.unix_millis("modificationTime").alias("changed")).head(2)
    single = len(files) == 1 and files[0]["path"].endswith("/" + source.rpartition("/")[2])
    return f"-{files[0]['length']}-{files[0]['changed']}" if single else ""


def evidence_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly evidence counts maintained by streaming the evidence feed.

    Sinks and checkpoints of a feed have a fixed place under the shared
    checkpoint folder. A later call goes on where the last one stopped and
    reads only files that have come since. A feed that is a single file is
    counted afresh when the file has been replaced.
    """
    source = table_path(data_dir, "firm_events")
    feed = hashlib.sha256(source.encode()).hexdigest()[:16]
    root = f"{durable_root(spark)}/evidence-counts-{feed}{_feed_version(spark, source)}"
    # A glob names the one file, since a file stream reads folders or patterns.
    paths = es.StreamPaths(source=source.replace(".parquet", ".parque[t]"), counted=f"{root}/counted",
                           counts=f"{root}/counts", late=f"{root}/late", checkpoint=f"{root}/checkpoints")
    es.run_evidence_stream(spark, paths)
    return es.read_counts(spark, paths)
