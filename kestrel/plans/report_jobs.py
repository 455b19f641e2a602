"""Report jobs over the published ratings and the sector feeds.

Each job takes a Spark session and the folder holding the raw tables and
returns its DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import ratings as rt
from kestrel.operators import regions as rg
from kestrel.operators import sectors as sc
from kestrel.plans.context import shared_run


def _rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_run(spark, data_dir).rated


# Rating history --------------------------------------------------------------

def company_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest rating per company with tier movement, risk increase and score series."""
    return rt.company_report(_rated(spark, data_dir))


def company_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-column extract of the newest ratings with a display area."""
    return rt.company_digest(_rated(spark, data_dir))


def high_risk_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-tier companies of the newest version, since when, new or rising."""
    return rt.high_risk_watchlist(_rated(spark, data_dir))


def sector_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median score per sector and version."""
    return rt.sector_score_trend(_rated(spark, data_dir))


def evidence_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published evidence counters of the newest version with their direction of change."""
    return rt.evidence_changes(_rated(spark, data_dir))


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score per company and version, gaps filled with the latest score."""
    return rt.score_history(_rated(spark, data_dir))


def ratings_baseline_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating with the company's rating six versions earlier (or the first)."""
    return rt.ratings_baseline_pairs(_rated(spark, data_dir))


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiers of the newest version from exact 5% and 50% score cut-offs."""
    return rt.risk_tiers(_rated(spark, data_dir))


def approx_risk_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th-percentile score per version."""
    return rt.approx_risk_cutoffs(_rated(spark, data_dir))


# Regions ---------------------------------------------------------------------

def region_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.region_tier_counts(_rated(spark, data_dir))


def region_sector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.region_sector_counts(_rated(spark, data_dir))


def region_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.region_churn(_rated(spark, data_dir))


def region_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.region_dashboard(_rated(spark, data_dir))


def region_lending_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    return rg.region_lending_trend(run.rated, run.t.platform_directory)


def region_exchange_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    return rg.region_exchange_top5(run.rated, run.t.exchange_venues)


def region_fund_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    return rg.region_fund_mix(run.rated, run.t.fund_managers)


def region_fund_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    return rg.region_fund_trend(run.rated, run.t.fund_managers)


def region_high_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.region_high_risk_trend(_rated(spark, data_dir))


def region_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    return rg.region_charts(run.rated, run.t.platform_directory,
                            run.t.exchange_venues, run.t.fund_managers)


# Sector feeds ----------------------------------------------------------------

def platform_metric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.platform_metric_features(shared_run(spark, data_dir).t.platform_metrics)


def platform_safeguards(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.platform_safeguards(shared_run(spark, data_dir).t.platform_directory)


def platform_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    return sc.platform_reconcile(run.t.platform_directory, run.t.platform_metrics)


def platform_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    return sc.platform_blacklist(run.t.platform_directory, run.registry,
                                 run.t.region_codes)


def fund_manager_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.fund_manager_features(shared_run(spark, data_dir).t.fund_managers)


def fund_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.fund_product_counts(shared_run(spark, data_dir).t.fund_managers)


def fund_integrity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.fund_integrity_flags(shared_run(spark, data_dir).t.fund_managers)


def standardize_fund_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.standardize_fund_features(shared_run(spark, data_dir).t.fund_managers)


def exchange_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.exchange_features(shared_run(spark, data_dir).t.exchange_venues)
