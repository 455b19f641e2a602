"""Jobs that assemble the static feature record and compare it over time.

Each job takes a Spark session and the folder holding the raw tables and
returns its DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import record as rec
from kestrel.plans.context import Run, shared_run


def static_feature_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature groups 1-25 of each monitored ego as one wide record."""
    return shared_run(spark, data_dir).static_record


def feature_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative change of nine record values against the record six months earlier."""
    return shared_run(spark, data_dir).feature_growth


def _summary(run: Run) -> DataFrame:
    return rec.network_summary(run.full_cohort_nodes, run.trade_names)


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older network summary of each monitored ego."""
    return _summary(shared_run(spark, data_dir))


def network_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth score of the network summary against six months earlier."""
    run = shared_run(spark, data_dir)
    return rec.network_drift(_summary(run.baseline()), _summary(run))


def banded_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older scorecard: static features in 10/30/60/100 risk bands."""
    run = shared_run(spark, data_dir)
    an = run.full_cohort_nodes
    age = F.datediff(F.lit(run.as_of), F.col("esdate"))
    ages = (an.where(~F.col("is_person") & F.col("hop").between(0, 3))
            .groupBy("ego").agg(F.coalesce(F.avg(age), F.lit(0.0)).alias("mean_age")))
    return rec.banded_scorecard(run.static_record, rec.v1_exposures(run.hop_evidence), ages)
