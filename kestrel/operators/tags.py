"""Rule tags, platform roll-up, tiers and the published risk snapshot.

Tags are ordered lists built with ``array_compact(array(when(rule, tag), ...))``:
one pass over a row, no explode or regroup. Rules are written as data (a
tag name and its condition) so the list order is the rule order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import round_half_up
from kestrel.functions.vocab import TIER_FOCUS, TIER_HIGH, TIER_MONITOR
from kestrel.operators.scoring import DIMENSIONS, MODEL_SECTORS, input_column

TAG_DIMENSIONS = ["strength", "behaviour", "credit", "static_network", "dynamic_network"]


def _v(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("double")


def tag_list(rules: list[tuple[str, Column]]) -> Column:
    """Tags whose rule holds, in rule order (a NULL rule never fires)."""
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(tag))
                                     for tag, cond in rules]))


def hop_evidence_wide(hop_ev: DataFrame) -> DataFrame:
    """Per ego, the hop-evidence values the tag rules read, as columns
    ``{counter}_{hop}`` (totals) and ``{counter}_{hop}_c`` (companies)."""
    aggs = []
    for h in range(4):
        for c in ["hearings", "judgments", "court_notices", "lending_cases", "penalties",
                  "enforcements", "defaults", "abnormal", "revoked"]:
            at = (F.col("hop") == h) & (F.col("counter") == c)
            aggs.append(F.sum(F.when(at, F.col("total")).otherwise(0)).alias(f"{c}_{h}"))
            aggs.append(F.sum(F.when(at, F.col("companies")).otherwise(0)).alias(f"{c}_{h}_c"))
    return hop_ev.groupBy("ego").agg(*aggs)


@dataclass(frozen=True)
class TagRule:
    """A tag that applies where the sum of some inputs, less others, lies within bounds, or outside them."""

    tag: str
    terms: list[str]
    minus: list[str]
    low: float | None
    high: float | None
    outside: bool

    def holds(self) -> Column:
        value = sum((_v(input_column(term)) for term in self.terms), F.lit(0.0)) - sum(
            (_v(input_column(term)) for term in self.minus), F.lit(0.0))
        within = F.lit(True)
        if self.low is not None:
            within = within & (value >= self.low)
        if self.high is not None:
            within = within & (value <= self.high)
        return ~within if self.outside else within


def read_tag_rules(table: DataFrame) -> dict[str, dict[str, list[TagRule]]]:
    """Rules by scoring model and dimension, in the order of display. The table has a fixed few dozen rows."""
    rules: dict[str, dict[str, list[TagRule]]] = {}
    for row in sorted(table.collect(), key=lambda row: (row["position"], row["rule_key"])):
        rules.setdefault(row["model"], {}).setdefault(row["dimension"], []).append(
            TagRule(row["tag"], row["terms"], row["minus"], row["low"], row["high"], row["outside"]))
    return rules


def common_tags(record: DataFrame, hop_wide: DataFrame, growth: DataFrame, cohort: DataFrame,
                rules: dict[str, dict[str, list[TagRule]]]) -> DataFrame:
    """Ordered tags per risk dimension for every monitored company with a record.

    The rules are those of the model that scores the company's sector. Unknown
    inputs count as 0. Models without credit rules give no credit tags.
    """
    j = (cohort.select(F.col("company_id").alias("ego"), "sector")
         .join(record, "ego").join(hop_wide, "ego", "left").join(growth, "ego", "left"))
    tags = {dimension: F.array().cast("array<string>") for dimension in TAG_DIMENSIONS}
    for model, sectors in MODEL_SECTORS.items():
        for dimension in TAG_DIMENSIONS:
            listed = tag_list([(rule.tag, rule.holds()) for rule in rules.get(model, {}).get(dimension, [])])
            tags[dimension] = F.when(F.col("sector").isin(sectors), listed).otherwise(tags[dimension])
    return j.select(F.col("ego").alias("company_id"), *[c.alias(dimension) for dimension, c in tags.items()])


def sector_tags(table: DataFrame, fund_texts: DataFrame) -> DataFrame:
    """Tags of the sector's own dimension, per model-input row.

    ``fund_texts`` holds ``company_id, integrity_text, special_text`` of the
    private-fund managers; the two text tags quote them.
    """
    j = table.join(fund_texts, "company_id", "left")
    m = F.col("model")
    ex = [("no_government_approval", _v("ex_1") == 0),
          ("equity_or_other_venue", _v("ex_3").isin(2, 3)),
          ("no_rule_documents", _v("ex_4") == 0)]
    p2p = [("high_interest_rate", _v("p2p_16") >= 0.1),
           ("slow_sell_out", _v("p2p_7") >= 30),
           ("few_lenders", (_v("p2p_8") > 0) & (_v("p2p_8") <= 50)),
           ("few_borrowers", (_v("p2p_17") > 0) & (_v("p2p_17") <= 200)),
           ("claims_not_transferable", _v("p2p_18") == 0),
           ("no_bank_custody", _v("p2p_19") == 0),
           ("no_reserve_custody", _v("p2p_20") == 0)]
    integrity = F.trim(F.col("integrity_text"))
    special = F.trim(F.col("special_text"))
    pe = [("no_qualification", _v("pe_5") == 1),
          ("not_a_member", _v("pe_9") == 0),
          ("other_fund_type", _v("pe_1") == 70),
          ("small_staff", _v("pe_6") < 3),
          ("no_paid_in_capital", _v("pe_3") == 0),
          ("no_law_firm", _v("pe_4") == 0),
          ("no_career_qualification", _v("pe_8") == 0),
          ("no_legal_opinion", _v("pe_14") == 0),
          ("no_new_funds", _v("pe_10") == 0),
          ("no_funds", _v("pe_10") + _v("pe_11") == 0)]
    pe_list = F.concat(tag_list(pe), F.array_compact(F.array(
        F.when(F.length(integrity) > 0, F.concat(F.lit("integrity: "), integrity)),
        F.when(F.length(special) > 0, F.concat(F.lit("notice: "), special)))))
    # Absence from the sector's feed says nothing about a company.
    tags = (F.when(~F.col("in_feed"), F.array().cast("array<string>")).when(m == "EX", tag_list(ex)).when(m == "P2P", tag_list(p2p))
            .when(m == "PE", pe_list).otherwise(F.array().cast("array<string>")))
    return j.select("model", "company_id", "platform_name", tags.alias("sector"))


def platform_score_rollup(scores: DataFrame, tags: DataFrame) -> DataFrame:
    """Per company: mean of its platforms' scores (1 decimal) and, per platform,
    its state, score, sub-scores and sector tags.

    Non-platform models pass through with the platform key ``--``. The
    per-company map holds one entry per platform of that company.
    """
    t = tags.select("company_id", "platform_name", F.col("sector").alias("sector_tags"))
    j = scores.join(t, ["company_id", "platform_name"], "left")
    detail = F.struct("platform_state", "risk_score", *[f"{d}_score" for d in DIMENSIONS],
                      F.coalesce("sector_tags", F.array().cast("array<string>")).alias("sector_tags"))
    return (j.groupBy("model", "company_id")
            .agg(F.first("company_name", ignorenulls=True).alias("company_name"),
                 F.first("sector", ignorenulls=True).alias("sector"),
                 round_half_up(F.avg("risk_score"), 1).alias("risk_score"),
                 *[round_half_up(F.avg(f"{d}_score"), 1).alias(f"{d}_score") for d in DIMENSIONS],
                 F.map_from_entries(F.array_sort(F.collect_list(F.struct("platform_name", detail))))
                 .alias("platforms")))


def assign_tiers(scores: DataFrame, high: float = 0.05, mid: float = 0.5) -> DataFrame:
    """Tier of every company from exact cut-offs over all sectors together:
    high above the k-th largest score at ``high``, focus above the one at
    ``mid``, k = max(floor(n·f) + 1, 1) capped at n; ties go to the lower tier.

    The count and the cut-offs are scalar subqueries over a score histogram,
    so the rows are never joined to them.
    """
    from kestrel.operators.ratings import kth_largest
    n = scores.select(F.count(F.lit(1))).scalar()

    def rank(f: float) -> Column:
        return F.least(F.greatest(F.floor(n * f) + 1, F.lit(1)), n)

    cut = kth_largest(scores, "risk_score", {"high": rank(high), "mid": rank(mid)})
    s = F.col("risk_score")
    tier = (F.when(s > cut["high"], TIER_HIGH).when(s > cut["mid"], TIER_FOCUS)
            .otherwise(TIER_MONITOR))
    return scores.select("company_id", "risk_score", tier.alias("tier"))


def risk_snapshot(rollup: DataFrame, cohort: DataFrame, regions: DataFrame,
                  summary: DataFrame, common: DataFrame, registry: DataFrame,
                  version: str) -> DataFrame:
    """The published snapshot: one row per scored monitored company.

    Score, tier, region and blacklist flag, score composition per platform
    (``--`` outside online lending), tags per dimension, the evidence
    summary, and the version. The registry's name wins over the cohort's.
    """
    tiers = assign_tiers(rollup.select("company_id", "risk_score"))
    composition = F.transform_values(
        "platforms", lambda _, v: F.struct(
            *[v[f"{d}_score"].alias(d) for d in DIMENSIONS], v["risk_score"].alias("total_score")))
    names = registry.select("company_id", F.col("company_name").alias("registry_name"))
    j = (rollup.join(tiers.select("company_id", "tier"), "company_id")
         .join(cohort.select("company_id", F.col("sector").alias("cohort_sector"),
                             F.col("company_name").alias("cohort_name")), "company_id", "left")
         .join(names, "company_id", "left")
         .join(regions, "company_id", "left")
         .join(summary, "company_id", "left")
         .join(common, "company_id", "left"))
    empty = F.array().cast("array<string>")
    tag_struct = F.struct(*[F.coalesce(F.col(d), empty).alias(d) for d in TAG_DIMENSIONS],
                          F.flatten(F.transform(F.map_values("platforms"), lambda v: v["sector_tags"]))
                          .alias("sector"))
    evidence = F.struct(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                          ["changes", "lawsuits", "penalties", "enforcements", "abnormal",
                           "branches", "high_neighbours"]])
    return j.select(
        "company_id", F.coalesce("registry_name", "cohort_name").alias("company_name"),
        F.col("cohort_sector").alias("sector"), "model", "risk_score", "tier",
        "province", "city", "county", F.coalesce("is_black", F.lit(False)).alias("is_black"),
        composition.alias("composition"), tag_struct.alias("tags"), evidence.alias("evidence"),
        F.lit(version).alias("data_version"))
