"""Jobs of the monthly run up to the static network features.

Each job takes a Spark session and the folder holding the raw tables and
returns the job's DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import evidence as ev
from kestrel.operators import features as feat
from kestrel.operators import graph as g
from kestrel.operators import registry as reg
from kestrel.operators.graph import COMPANY_ATTRIBUTE_COLUMNS
from kestrel.plans.context import shared_run


# Cohort, registry and evidence ---------------------------------------------

def monthly_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitored companies of the run, one sector each."""
    return shared_run(spark, data_dir).cohort


def registry_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned current registry row per company."""
    return shared_run(spark, data_dir).registry


def scope_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-scope class k_1, k_2 or k_0 of every registered company."""
    return reg.classify_scope(shared_run(spark, data_dir).registry)


def trade_name_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinctive trade name of every registered company."""
    return shared_run(spark, data_dir).trade_names


def blacklist_address_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry companies registered at a blacklisted company's address."""
    return shared_run(spark, data_dir).address_match


def blacklist_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry companies whose trade name shares a bigram with a blacklisted name."""
    run = shared_run(spark, data_dir)
    return reg.blacklist_name_match(run.trade_names, run.t.firm_lists)


def province_blacklist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blacklisted and monitored companies per province and their ratio."""
    run = shared_run(spark, data_dir)
    return reg.province_blacklist_counts(run.registry, run.t.firm_lists, run.cohort)


def province_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province blacklist ratio of each monitored company."""
    run = shared_run(spark, data_dir)
    counts = reg.province_blacklist_counts(run.registry, run.t.firm_lists, run.cohort)
    return reg.province_risk(run.registry, run.cohort, counts)


def events_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct evidence rows with the reason, if any, they cannot be counted."""
    run = shared_run(spark, data_dir)
    return ev.events_quarantine(run.t.firm_events, run.as_of)


def evidence_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-company evidence counts up to the run date."""
    return shared_run(spark, data_dir).counters


def change_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry changes per company and item up to the run date."""
    return shared_run(spark, data_dir).change_histogram


def capital_change_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated registered-capital deltas."""
    return shared_run(spark, data_dir).capital_series


def hiring_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advertised headcount per company by education and by industry."""
    return shared_run(spark, data_dir).hiring


# Graph ---------------------------------------------------------------------

def ego_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapsed edges of every non-hub monitored ego graph."""
    return shared_run(spark, data_dir).cohort_graph.edges


def ego_graph_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitored egos set aside as hubs, with their raw row counts."""
    return shared_run(spark, data_dir).cohort_graph.hubs


def ego_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of every non-hub monitored ego graph with hop and out-degree."""
    return shared_run(spark, data_dir).cohort_graph.nodes


def company_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One attribute row per company reached by a monitored ego graph."""
    return shared_run(spark, data_dir).cohort_attributes.select(*COMPANY_ATTRIBUTE_COLUMNS)


def expand_egos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-hop neighbourhoods of the cohort by frontier expansion over plain edges."""
    run = shared_run(spark, data_dir)
    return g.expand_egos(run.t.firm_links, run.cohort)


def approx_neighbourhood_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct nodes and raw rows of every ego's neighbourhood."""
    return g.approx_neighbourhood_size(shared_run(spark, data_dir).t.firm_links)


# Static network features ---------------------------------------------------

def hop_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.hop_evidence(shared_run(spark, data_dir).cohort_nodes)


def exposure_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.exposure_scores(feat.hop_evidence(shared_run(spark, data_dir).cohort_nodes))


def shareholder_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    return feat.shareholder_mix(run.cohort_nodes, run.cohort_graph.edges)


def capital_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    return feat.capital_risk(run.cohort_nodes, run.capital_series)


def backer_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    return feat.backer_discount(run.cohort_graph.nodes, feat.backer_classes(run.t.firm_lists))


def own_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    return feat.own_activity_counts(run.cohort_graph.nodes, run.counters)


def web_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    return feat.web_presence(run.cohort_graph.nodes, run.t.firm_websites)


def registry_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    return feat.registry_churn(run.cohort_graph.nodes, run.change_histogram)


def hiring_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    return feat.hiring_mix(run.cohort_graph.nodes, run.hiring)


def company_age(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    return feat.company_age(run.cohort_nodes, run.as_of)


def control_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.control_concentration(shared_run(spark, data_dir).cohort_graph.nodes)


def expansion_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.expansion_path(shared_run(spark, data_dir).cohort_nodes)


def investment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    return feat.investment_balance(run.cohort_graph.nodes, run.cohort_graph.edges)


def structure_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.structure_depth(shared_run(spark, data_dir).cohort_graph.nodes)


def risky_scope_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.risky_scope_exposure(shared_run(spark, data_dir).cohort_nodes)


def address_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.address_concentration(shared_run(spark, data_dir).cohort_nodes)


def affiliated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    return feat.affiliated_names(run.cohort_nodes, run.trade_names)


def blacklist_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.blacklist_exposure(shared_run(spark, data_dir).cohort_nodes)


def incorporation_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    return feat.incorporation_burst(run.cohort_nodes, run.cohort_graph.edges)


def branch_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    run = shared_run(spark, data_dir)
    return feat.branch_burst(run.cohort_nodes, run.cohort_graph.edges,
                             feat.branch_names(run.t.firm_events))
