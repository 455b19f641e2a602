"""Jobs on the whole ownership network: propagated risk, paths to blacklisted companies, circles, changed links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import network as net
from kestrel.plans.context import shared_run


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of every person and company in the network, from the published risk around them."""
    return shared_run(spark, data_dir).network_risk


def blacklist_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each monitored company is connected to the nearest blacklisted one."""
    run = shared_run(spark, data_dir)
    return net.blacklist_paths(run.network, run.cohort, run.blacklisted)


def ownership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links that appeared or vanished around each monitored company in six months."""
    run = shared_run(spark, data_dir)
    return net.ownership_changes(run.t.firm_links, run.t.firm_links_prior, run.cohort)


def circular_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies that own themselves through a circle of investments."""
    return net.circular_ownership(shared_run(spark, data_dir).t.firm_links)
