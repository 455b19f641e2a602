"""Registry cleaning, scope classes, trade names and black-list matching."""

from __future__ import annotations

import datetime as _dt
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import bigrams, clean_id, clean_text, contains_any, round_half_up
from kestrel.functions.vocab import (
    EARLIEST_VALID_DATE, REVOKED_STATUS, SCOPE_KEYWORDS_1, SCOPE_KEYWORDS_2,
)

REGISTRY_COLUMNS = [
    "company_id", "company_name", "regcap_amount", "realcap_amount", "esdate",
    "operate_scope", "address", "revoked", "listed", "company_province",
    "company_county", "updated_at",
]


def registry_current(registry: DataFrame, as_of: _dt.date,
                     point_in_time: bool = False) -> DataFrame:
    """One current row per company with revoked and listed flags.

    The latest ``updated_at`` wins; ``max_by`` keeps it an aggregate with a
    map-side partial step rather than a window over one id's rows. With
    ``point_in_time`` only rows updated by the end of ``as_of`` are used, which
    rebuilds an earlier state of the registry from its stale copies.
    """
    cols = [c for c in registry.columns if c not in ("company_id", "dt")]
    if point_in_time:
        # The end of the run date as a UTC instant, whatever the session time zone.
        end = _dt.datetime.combine(as_of + _dt.timedelta(days=1), _dt.time(0), tzinfo=_dt.timezone.utc)
        registry = registry.where(F.col("updated_at") < F.lit(end))
    latest = (registry
              .select(clean_id("company_id").alias("company_id"), *cols)
              .where(F.col("company_id").isNotNull())
              .groupBy("company_id")
              .agg(F.max_by(F.struct(*cols), "updated_at").alias("r"))
              .select("company_id", "r.*"))
    status = F.col("enterprise_status")
    ipo = F.lower(F.trim("ipo_company"))
    esdate = F.col("esdate")
    return latest.select(
        "company_id", "company_name", "regcap_amount", "realcap_amount",
        F.when((esdate >= F.lit(EARLIEST_VALID_DATE).cast("date")) & (esdate <= F.lit(as_of)),
               esdate).alias("esdate"),
        "operate_scope",
        clean_text("address").alias("address"),
        (status.isNull() | contains_any(status, REVOKED_STATUS)).alias("revoked"),
        (F.col("ipo_company").isNotNull() & ~ipo.isin("", "null")).alias("listed"),
        "company_province", "company_county", "updated_at")


def classify_scope(registry: DataFrame) -> DataFrame:
    """``k_1`` if the business scope names a list-1 keyword, else ``k_2`` for list 2, else ``k_0``."""
    scope = F.col("operate_scope")
    cls = (F.when(contains_any(scope, SCOPE_KEYWORDS_1), F.lit("k_1"))
           .when(contains_any(scope, SCOPE_KEYWORDS_2), F.lit("k_2"))
           .otherwise(F.lit("k_0")))
    return registry.select("company_id", cls.alias("scope_class"))


def list_ids(lists: DataFrame, list_name: str) -> DataFrame:
    """Distinct trimmed ids of one list."""
    return (lists.where(F.col("list_name") == list_name)
            .select(clean_id("company_id").alias("company_id"))
            .where(F.col("company_id").isNotNull()).distinct())


def blacklisted_ids(registry: DataFrame, lists: DataFrame) -> DataFrame:
    """Registry companies on the black list by id, or by trimmed name.

    Two equi-joins and a union instead of one join on ``id = x OR name = y``,
    which Spark could only run as a nested loop.
    """
    black = lists.where(F.col("list_name") == "blacklist")
    by_id = (black.select(clean_id("company_id").alias("company_id"))
             .where(F.col("company_id").isNotNull()))
    names = black.select(F.trim("company_name").alias("name")).distinct()
    by_name = (registry.select("company_id", F.trim("company_name").alias("name"))
               .join(names, "name", "left_semi").select("company_id"))
    return by_id.unionByName(by_name).distinct()


def blacklist_address_match(registry: DataFrame, lists: DataFrame) -> DataFrame:
    """``company_id, address_match``: the address equals a blacklisted company's.

    NULL addresses never match; a blacklisted company matches itself.
    """
    black_addr = (registry.join(blacklisted_ids(registry, lists), "company_id", "left_semi")
                  .where(F.col("address").isNotNull())
                  .select(F.col("address").alias("black_address")).distinct()
                  .withColumn("hit", F.lit(True)))
    return (registry.select("company_id", "address")
            .join(black_addr, F.col("address") == F.col("black_address"), "left")
            .select("company_id", F.coalesce("hit", F.lit(False)).alias("address_match")))


def province_blacklist_counts(registry: DataFrame, lists: DataFrame,
                              cohort: DataFrame) -> DataFrame:
    """Per province: blacklisted and monitored companies and their ratio."""
    black = blacklisted_ids(registry, lists).withColumn("is_black", F.lit(True))
    monitored = cohort.select("company_id").distinct().withColumn("is_monitored", F.lit(True))
    flagged = (registry.select("company_id", "company_province")
               .where(F.col("company_province").isNotNull()
                      & (F.col("company_province") != "NULL"))
               .join(black, "company_id", "left")
               .join(monitored, "company_id", "left"))
    out = (flagged.groupBy(F.col("company_province").alias("province"))
           .agg(F.count_if(F.col("is_black")).alias("blacklisted"),
                F.count_if(F.col("is_monitored")).alias("monitored"))
           .where((F.col("blacklisted") > 0) | (F.col("monitored") > 0)))
    return out.withColumn(
        "ratio", round_half_up(F.col("blacklisted") / (F.col("monitored") + 0.0001), 4))


def province_risk(registry: DataFrame, cohort: DataFrame, counts: DataFrame) -> DataFrame:
    """Blacklist-to-cohort ratio of each monitored company's province."""
    return (cohort.select("company_id")
            .join(registry.select("company_id", F.col("company_province").alias("province")),
                  "company_id", "left")
            .join(counts.select("province", "ratio"), "province", "left")
            .select("company_id", "province",
                    F.coalesce("ratio", F.lit(0.0)).alias("ratio")))


# Legal-form endings stripped from company names, longest first.
LEGAL_FORMS = [
    "合伙企业（有限合伙）", "合伙企业(有限合伙)", "集团股份有限公司", "集团有限责任公司",
    "集团有限公司", "股份有限公司", "有限责任公司", "有限公司", "合伙企业", "（有限合伙）",
    "集团", "公司",
]

# Industry words known from the start, so that a small registry has some too.
INDUSTRY_TERMS = [
    "金融信息服务", "供应链管理", "融资租赁", "融资担保", "小额贷款", "电子商务", "餐饮管理",
    "网络科技", "信息技术", "信息科技", "生物科技", "环保科技", "文化传媒", "商务咨询",
    "投资管理", "资产管理", "基金管理", "建筑工程", "企业管理", "物流", "新能源", "贸易",
    "实业", "科技", "咨询", "投资", "担保", "控股", "传媒", "租赁", "保理", "商贸",
]

# Administrative suffixes of a place name (autonomous region, province, city, county, district).
_PLACE_SUFFIX = "(?:自治区|省|市|县|区)"
_PLACE_PREFIX = r"^[\p{IsHan}]{2,3}?" + _PLACE_SUFFIX

# When a run of characters at an end of company names counts as a generic term.
TERM_LENGTH = 8          # longest term
TERM_SHARE = 0.002       # share of the distinct names that have it at that end
TERM_NAMES = 5           # and at least this many of them
TERM_COHESION = 0.08     # share with which each further character follows the ones before it


@dataclass(frozen=True)
class GenericTerms:
    """Runs that open names (places) and runs that close them (industries)."""

    openings: tuple[str, ...] = ()
    endings: tuple[str, ...] = ()


def _alternation(words: Sequence[str]) -> str:
    return "|".join(re.escape(w) for w in sorted(set(words), key=lambda w: (-len(w), w)))


def without_legal_form(name) -> "F.Column":
    """The trimmed name without its legal-form ending, which is a closed list."""
    return F.regexp_replace(F.trim(name), f"(?:{_alternation(LEGAL_FORMS)})$", "")


def _generic_runs(counts: dict[str, int]) -> list[str]:
    """Runs that hold together inside and are followed by anything, from counts by run.

    ``counts`` has every run that half of the least number of names share, and the
    empty run with the number of all names. One character more than such a run is
    where the distinctive part begins, however common it is, and no longer term.
    """
    least = max(TERM_NAMES, TERM_SHARE * counts.get("", 0))
    strongest: dict[str, int] = defaultdict(int)
    for run, n in counts.items():
        if run:
            strongest[run[:-1]] = max(strongest[run[:-1]], n)
    terms = {
        run for run, n in counts.items()
        if 2 <= len(run) <= TERM_LENGTH and n >= least and strongest[run] <= n / 2
        and all(counts[run[:i + 1]] >= TERM_COHESION * counts[run[:i]] for i in range(1, len(run)))}
    return sorted(run for run in terms if run[:-1] not in terms)


def _first_runs(side: str, text) -> "F.Column":
    """``side, run`` for each run that starts the text, the empty one included."""
    lengths = F.sequence(F.lit(0), F.least(F.length(text), F.lit(TERM_LENGTH + 1)))
    return F.transform(lengths, lambda i: F.struct(F.lit(side).alias("side"),
                                                   F.substring(text, F.lit(1), i).alias("run")))


def learn_generic_terms(companies: DataFrame) -> GenericTerms:
    """Place and industry terms, learned from how freely names go on beside them.

    Inside a term the next character is nearly settled by the ones before it;
    where the term stops and the distinctive part begins, many characters can
    follow. Names are read from the left for places and from the right for
    industries. Repeated names count once.

    Counting is one aggregation with a partial step before the shuffle. A run
    matters only with half the least share of the names. At most ``2 / share`` runs
    of one length can each have that, so the rows read below are bounded, whatever
    the registry's size. An empty registry has no terms.
    """
    base = (companies.select(without_legal_form(F.col("company_name")).alias("base"))
            .where(F.length("base") > 0).distinct())
    runs = [_first_runs("openings", F.col("base")), _first_runs("endings", F.reverse("base"))]
    least = max(TERM_NAMES, TERM_SHARE * base.count())
    rows = (base.select(F.explode(F.concat(*runs)).alias("r")).groupBy("r.side", "r.run").count()
            .where((F.col("count") >= least / 2) | (F.col("run") == "")).collect())
    counts: dict[str, dict[str, int]] = {"openings": {}, "endings": {}}
    for r in rows:
        counts[r["side"]][r["run"]] = r["count"]
    return GenericTerms(tuple(_generic_runs(counts["openings"])),
                        tuple(run[::-1] for run in _generic_runs(counts["endings"])))


def trade_name(name, place_terms: Sequence[str] = (),
               terms: GenericTerms = GenericTerms()) -> "F.Column":
    """The distinctive part of a company name.

    Strips a legal-form ending, a leading place (a known region name, a learned
    opening, or two to three characters ending in an administrative suffix) and
    trailing industry words, known or learned. Falls back to the name without
    its legal form when nothing distinctive is left.
    """
    base = without_legal_form(name)
    places = _alternation([*place_terms, *terms.openings])
    stripped = F.regexp_replace(base, f"^(?:{places}){_PLACE_SUFFIX}?", "") if places else base
    stripped = F.regexp_replace(stripped, _PLACE_PREFIX, "")
    stripped = F.regexp_replace(stripped, f"(?:{_alternation([*INDUSTRY_TERMS, *terms.endings])})+$", "")
    return F.when(F.length(stripped) >= 2, stripped).otherwise(base)


def extract_trade_names(companies: DataFrame, place_terms: Sequence[str] = (),
                        terms: GenericTerms | None = None) -> DataFrame:
    """``company_id, company_name, trade_name`` for each company.

    ``place_terms`` are region names (e.g. from the region-code table), a
    bounded dimension passed as literals. Generic terms are learned from the
    companies themselves unless given.
    """
    terms = learn_generic_terms(companies) if terms is None else terms
    return companies.select("company_id", "company_name",
                            trade_name(F.col("company_name"), place_terms, terms).alias("trade_name"))


def blacklist_name_match(trade_names: DataFrame, lists: DataFrame) -> DataFrame:
    """``company_id, name_match``: a two-character run of the trade name occurs
    in some blacklisted full name.

    Both sides are exploded to their bigrams and matched with an equi-join,
    which is exactly the substring test for runs of two characters and needs
    no cross join.
    """
    black_bigrams = (lists.where(F.col("list_name") == "blacklist")
                     .select(F.explode(bigrams(F.trim("company_name"))).alias("bigram"))
                     .distinct())
    company_bigrams = trade_names.select(
        "company_id", F.explode(bigrams(F.col("trade_name"))).alias("bigram"))
    hits = (company_bigrams.join(black_bigrams, "bigram", "left_semi")
            .select("company_id").distinct().withColumn("name_match", F.lit(True)))
    return (trade_names.select("company_id").join(hits, "company_id", "left")
            .select("company_id", F.coalesce("name_match", F.lit(False)).alias("name_match")))
