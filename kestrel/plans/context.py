"""One run over a data folder: raw tables, run date and the shared stages.

Stages are built lazily and memoised, so a job that needs only the cohort
never plans the graph, and jobs that share a stage within one run plan it
once. The stages with several consumers (ego edges and nodes) are written to
the shared checkpoint folder and read back.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import cohort as cohort_ops
from kestrel.operators import evidence as ev
from kestrel.operators import features as feat
from kestrel.operators import distress as dist
from kestrel.operators import graph as g
from kestrel.operators import history as hist
from kestrel.operators import network as net
from kestrel.operators import profiles as prof
from kestrel.operators import record as rec
from kestrel.operators import scoring as sc
from kestrel.operators import sectors as sect
from kestrel.operators import snapshot as snap
from kestrel.operators import tags as tg
from kestrel.operators import ratings as rt
from kestrel.operators import registry as reg
from kestrel.session import stage_path, write_stage
from kestrel.sources import io
from kestrel.sources.tables import Tables


_SHARED: dict[tuple[str, str], "Run"] = {}

# Session setting naming a file of weights that replace the published ones (optional).
COEFFICIENTS_KEY = "kestrel.scoring.coefficients"


def shared_run(spark: SparkSession, data_dir: str) -> "Run":
    """The run over ``data_dir`` shared by every job of this Spark application.

    A monthly run reads one snapshot; jobs of the same run reuse its
    materialised stages (cohort, ego graphs, attributed nodes, feature record)
    instead of rebuilding them per job.
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    run = _SHARED.get(key)
    if run is None or run.spark is not spark:
        run = Run(spark, data_dir)
        _SHARED[key] = run
    return run


class Run:
    """Stages of one monthly run over the tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: _dt.date | None = None,
                 hub_cap: int = g.DEFAULT_HUB_CAP, point_in_time: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.t = Tables(spark, data_dir)
        self._as_of = as_of
        self.hub_cap = hub_cap
        self.point_in_time = point_in_time
        self._baselines: dict[int, "Run"] = {}

    @cached_property
    def as_of(self) -> _dt.date:
        return self._as_of or self.t.run_date()

    # Cohort and registry -------------------------------------------------
    @cached_property
    def lists(self) -> DataFrame:
        """The company lists; for a past month only the rows listed by its end."""
        lists = self.t.firm_lists
        return lists.where(F.col("listed_on") <= F.lit(self.as_of)) if self.point_in_time else lists

    @cached_property
    def cohort(self) -> DataFrame:
        return write_stage(cohort_ops.monthly_cohort(self.lists))

    @cached_property
    def registry(self) -> DataFrame:
        return write_stage(reg.registry_current(self.t.firm_registry, self.as_of, self.point_in_time))

    @cached_property
    def blacklisted(self) -> DataFrame:
        return write_stage(reg.blacklisted_ids(self.registry, self.lists))

    @cached_property
    def address_match(self) -> DataFrame:
        return reg.blacklist_address_match(self.registry, self.lists)

    @cached_property
    def place_terms(self) -> list[str]:
        """Region names, a fixed-size dimension, as literal strip terms."""
        rows = (self.t.region_codes
                .select(F.explode(F.array("province", "city", "county")).alias("p"))
                .where(F.length("p") >= 2).distinct().collect())
        return [r.p for r in rows]

    @cached_property
    def trade_names(self) -> DataFrame:
        return reg.extract_trade_names(self.registry, place_terms=self.place_terms)

    # Evidence ------------------------------------------------------------
    @cached_property
    def counters(self) -> DataFrame:
        return write_stage(ev.evidence_counters(self.t.firm_events, self.as_of))

    @cached_property
    def change_histogram(self) -> DataFrame:
        return ev.change_histogram(self.t.registry_changes, self.as_of)

    @cached_property
    def capital_series(self) -> DataFrame:
        return ev.capital_change_series(self.t.registry_changes, self.as_of)

    @cached_property
    def hiring(self) -> DataFrame:
        return ev.hiring_histograms(self.t.firm_events, self.as_of)

    # Graph -----------------------------------------------------------------
    @cached_property
    def full_cohort_graph(self) -> g.EgoGraph:
        """Ego graphs of every monitored company, hubs included."""
        rows = g.link_rows(self.t.firm_links, self.cohort)
        return g.build_ego_graph(rows, self.cohort, cap=self.hub_cap, keep_hubs=True)

    @cached_property
    def cohort_graph(self) -> g.EgoGraph:
        """The cohort's graphs with hub egos set aside, as the published graph tables have them."""
        return self.full_cohort_graph.without_hubs()

    @cached_property
    def full_registry_graph(self) -> g.EgoGraph:
        """Ego graphs of all registered companies, with and without link rows."""
        return g.build_ego_graph(g.link_rows(self.t.firm_links), self.registry, cap=self.hub_cap,
                                 keep_hubs=True, write_edges=False)

    @cached_property
    def registry_wide_graph(self) -> g.EgoGraph:
        """Graphs of the companies with link rows, hub egos set aside."""
        graph = self.full_registry_graph.without_hubs()
        return replace(graph, nodes=graph.nodes.join(graph.sizes, "ego", "left_semi"))

    def attributes(self, nodes: DataFrame) -> DataFrame:
        """Company attributes for the companies among ``nodes``."""
        companies = (nodes.where(~F.col("is_person"))
                     .select(F.col("node").alias("company_id")).distinct())
        return g.company_attributes(companies, self.registry, self.counters, self.cohort,
                                    self.lists, self.t.firm_websites, self.blacklisted)

    @cached_property
    def cohort_attributes(self) -> DataFrame:
        return self.attributes(self.cohort_graph.nodes)

    def rich_attributes(self, nodes: DataFrame) -> DataFrame:
        """Attributes plus every counter, scope class, province and list matches."""
        base = self.attributes(nodes)
        scope = reg.classify_scope(self.registry)
        extra = (self.registry.select("company_id", "company_province")
                 .join(scope.hint("merge"), "company_id", "left")
                 .join(self.address_match.hint("merge"), "company_id", "left"))
        return (base.join(extra.hint("merge"), "company_id", "left")
                .join(feat.backer_classes(self.lists), "company_id", "left")
                .withColumn("address_match", F.coalesce("address_match", F.lit(False))))

    @cached_property
    def full_cohort_nodes(self) -> DataFrame:
        """Attributed nodes of every monitored company's graph, hubs included."""
        nodes = self.full_cohort_graph.nodes
        return write_stage(g.attributed_nodes(nodes, self.rich_attributes(nodes)))

    @cached_property
    def cohort_nodes(self) -> DataFrame:
        """Attributed nodes of the cohort ego graphs, hub egos set aside."""
        return self.full_cohort_nodes.join(self.full_cohort_graph.hubs.select("ego"), "ego", "left_anti")

    # Ratings and registry-wide profiles ----------------------------------
    @cached_property
    def rated(self) -> DataFrame:
        """Published ratings, one row per company and version; every report reads it."""
        return write_stage(rt.latest_ratings(self.t.risk_ratings))

    def by_version(self, df: DataFrame, name: str) -> DataFrame:
        """A table over the published versions, also written with a partition for each.

        The rows returned come from a stage of this run, so they stay readable
        when a later run replaces the partitions.
        """
        stage = write_stage(df)
        io.write_versions(stage, stage_path(self.spark, self.data_dir, name), "data_version")
        return stage

    def for_run_version(self, df: DataFrame, name: str) -> DataFrame:
        """A table of this run, also written as the partition of its version, which a rerun replaces."""
        stage = write_stage(df)
        io.write_version(stage, stage_path(self.spark, self.data_dir, name), self.as_of.strftime("%Y%m%d"))
        return stage

    @cached_property
    def training_set(self) -> DataFrame:
        """Observed distress outcomes with the evidence known on their rating dates."""
        return self.by_version(hist.distress_training_set(
            self.rated, self.t.firm_events, self.t.registry_changes, self.registry), "distress_training_set")

    @cached_property
    def past_cohorts(self) -> DataFrame:
        return self.by_version(hist.past_cohorts(self.rated, self.t.firm_lists, self.t.firm_registry), "past_cohorts")

    @cached_property
    def high_tier(self) -> DataFrame:
        return rt.high_tier_ids(self.rated)

    @cached_property
    def company_facts(self) -> DataFrame:
        return write_stage(prof.company_facts(self.registry, self.counters, self.change_histogram,
                                              self.blacklisted, self.high_tier, self.cohort))

    @cached_property
    def full_profile_nodes(self) -> DataFrame:
        """Nodes of every registered company's graph with company facts, the ego's address and similar names."""
        graph = self.full_registry_graph
        return write_stage(prof.profile_nodes(graph.nodes, self.company_facts, graph.sizes, self.trade_names), "zstd")

    @cached_property
    def registered_profile_nodes(self) -> DataFrame:
        """The profile nodes of registered companies only."""
        return self.full_profile_nodes.where("ego_registered")

    @cached_property
    def registry_profile_nodes(self) -> DataFrame:
        """The profile nodes of companies with link rows, hub egos set aside."""
        return self.full_profile_nodes.where(F.col("ego_rows") < self.hub_cap)

    @cached_property
    def cohort_risky_counts(self) -> DataFrame:
        return prof.risky_counts(self.cohort_graph.nodes, self.high_tier, self.blacklisted)

    @cached_property
    def registry_edges(self) -> DataFrame:
        """Attributed edges of every registered company's neighbourhood."""
        return self.for_run_version(prof.registry_graph_edges(
            self.full_registry_graph, self.registry, self.company_facts), "registry_graph_edges")

    # Whole network ---------------------------------------------------------
    @cached_property
    def network(self) -> net.Network:
        """The ownership network across all neighbourhoods."""
        return net.whole_network(self.t.firm_links)

    @cached_property
    def network_risk(self) -> DataFrame:
        """Published risk spread over the whole network."""
        newest, _ = rt.newest_versions(self.rated)
        own = self.rated.where(F.col("data_version") == newest).select("company_id", F.col("risk_index").alias("own_risk"))
        return self.for_run_version(net.risk_propagation(self.network, own), "network_risk")

    # Static feature record -------------------------------------------------
    def baseline(self, months: int = 6) -> "Run":
        """The same tables read as of the month end ``months`` earlier.

        Evidence, registry changes and hiring are cut at the earlier date. Graphs
        and branch counts come from the neighbourhoods and branch list archived
        then, so companies without archived rows have no earlier record. A
        company keeps its newest registry row where no older one exists.
        """
        cached = self._baselines.get(months)
        if cached is not None:
            return cached
        year, month = divmod(self.as_of.year * 12 + self.as_of.month - 1 - months, 12)
        first_next = _dt.date(year + (month + 1) // 12, (month + 1) % 12 + 1, 1)
        base = Run(self.spark, self.data_dir, as_of=first_next - _dt.timedelta(days=1),
                   hub_cap=self.hub_cap, point_in_time=True)
        base.t = self.t
        watched = self.cohort.select("company_id").unionByName(base.cohort.select("company_id")).distinct()
        archived = g.link_rows(self.t.firm_links_prior, watched)
        base.full_cohort_graph = g.build_ego_graph(archived, None, cap=self.hub_cap, keep_hubs=True)
        older = base.registry
        base.registry = write_stage(older.unionByName(self.registry.join(older, "company_id", "left_anti")))
        base.counters = write_stage(ev.with_branch_list(base.counters, self.t.firm_branches_prior))
        self._baselines[months] = base
        return base

    @cached_property
    def hop_evidence(self) -> DataFrame:
        return feat.hop_evidence(self.full_cohort_nodes)

    @cached_property
    def static_record(self) -> DataFrame:
        """Feature groups 1-25 of every monitored ego as one wide row."""
        nodes, edges = self.full_cohort_graph.nodes, self.full_cohort_graph.edges
        an = self.full_cohort_nodes
        groups = {
            1: feat.shareholder_mix(an, edges),
            2: feat.capital_risk(an, self.capital_series),
            5: feat.web_presence(nodes, self.t.firm_websites),
            6: feat.registry_churn(nodes, self.change_histogram),
            7: feat.hiring_mix(nodes, self.hiring),
            17: feat.investment_balance(nodes, edges),
            21: feat.address_concentration(an),
            22: feat.affiliated_names(an, self.trade_names),
            24: feat.incorporation_burst(an, edges),
            25: feat.branch_burst(an, edges, feat.branch_names(self.t.firm_events)),
        }
        one_pass = feat.node_feature_groups(an, self.as_of)
        return write_stage(rec.assemble_record(feat.ego_list(nodes), groups, [one_pass]))

    @cached_property
    def feature_growth(self) -> DataFrame:
        """Change of the nine growth values against the record six months earlier."""
        return write_stage(rec.feature_growth(self.baseline().static_record, self.static_record))

    # Scoring and the snapshot ----------------------------------------------
    @cached_property
    def fund_inputs(self) -> DataFrame:
        """Private-fund manager features per company (smallest record id)."""
        m = self.t.fund_managers
        f = (sect.fund_manager_features(m)
             .join(sect.fund_product_counts(m).drop("company_id"), "record_id", "left")
             .join(sect.fund_integrity_flags(m).drop("company_id"), "record_id", "left"))
        cols = [c for c in f.columns if c not in ("record_id", "company_id")]
        return sc._first_per_company(f, cols)

    @cached_property
    def sector_tables(self) -> DataFrame:
        t = self.t
        exchange = sc._first_per_company(sect.exchange_features(t.exchange_venues),
                                         ["ex_1", "ex_2", "ex_3", "ex_4"])
        platforms = sc.platform_inputs(sect.platform_metric_features(t.platform_metrics),
                                       t.platform_metrics,
                                       sect.platform_safeguards(t.platform_directory),
                                       t.platform_directory)
        funds = self.fund_inputs.drop("integrity_text", "special_text")
        return write_stage(sc.sector_feature_tables(self.cohort, self.static_record, self.feature_growth,
                                                    self.hop_columns, exchange, platforms, funds))

    @cached_property
    def hop_columns(self) -> DataFrame:
        """Evidence per hop of every monitored ego, one column a value."""
        return write_stage(tg.hop_evidence_wide(self.hop_evidence))

    @cached_property
    def tree_scores(self) -> DataFrame:
        """Scores of trees that learnt from the record six months ago and what has followed since."""
        past = self.baseline()
        outcomes = self.training_set.where(F.col("data_version") == past.as_of.strftime("%Y%m%d"))
        return write_stage(sc.tree_risk_score(self.sector_tables, sc.tree_training_rows(past.static_record, outcomes)))

    @cached_property
    def sector_scores(self) -> DataFrame:
        """Sector scores by the published weights, or by those in the file that the
        session setting ``kestrel.scoring.coefficients`` names."""
        models = sc.read_weights(self.t.risk_model_weights)
        path = self.spark.conf.get(COEFFICIENTS_KEY, None)
        if path:
            models = sc.with_members(models, io.coefficient_members(
                io.read_coefficients(self.spark, path),
                {name: list(model.dimensions) for name, model in models.items()}, sc.ENSEMBLE_MEMBERS))
        return write_stage(sc.blend_scores(sc.score_models(self.sector_tables, models), self.tree_scores))

    @cached_property
    def sector_tag_table(self) -> DataFrame:
        texts = self.fund_inputs.select("company_id", "integrity_text", "special_text")
        return tg.sector_tags(self.sector_tables, texts)

    @cached_property
    def common_tag_table(self) -> DataFrame:
        return tg.common_tags(self.static_record, self.hop_columns, self.feature_growth, self.cohort,
                              tg.read_tag_rules(self.t.risk_tag_rules))

    @cached_property
    def platform_rollup(self) -> DataFrame:
        return tg.platform_score_rollup(self.sector_scores, self.sector_tag_table)

    @cached_property
    def risk_snapshot(self) -> DataFrame:
        regions = snap.attach_region(self.cohort, self.registry, self.t.region_codes,
                                     self.blacklisted)
        summary = snap.evidence_summary(self.cohort, self.counters, self.change_histogram,
                                        prof.risky_counts(self.full_cohort_graph.nodes, self.high_tier, self.blacklisted))
        return tg.risk_snapshot(self.platform_rollup, self.cohort, regions, summary,
                                self.common_tag_table, self.registry,
                                self.as_of.strftime("%Y%m%d"))

    @cached_property
    def distress_model(self) -> "dist.DistressModel":
        return dist.fit_distress_model(self.rated)
