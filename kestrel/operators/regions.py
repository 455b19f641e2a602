"""Regional roll-ups of the ratings and the sector feeds.

County-level reports group the newest ratings by region. Chart reports work
at three levels (province; province and city; province, city and county)
over the six newest versions: one ``GROUPING SETS`` aggregation produces all
levels in one pass, and region x month spines are built by exploding the
(small) month list on each region row, not by a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import clean_id, first_number, month_of_version, round_half_up
from kestrel.functions.vocab import (
    ALL_SECTORS_SCOPE, GENERAL_MODEL_SECTORS, SECTORS_BY_PRIORITY, TIER_FOCUS, TIER_HIGH,
    TIER_MONITOR, UNKNOWN_REGION,
)
from kestrel.operators.ratings import newest_versions, version_list

REGION = ["province", "city", "county"]
WINDOW_VERSIONS = 6

# English column stems for the monitored sectors, in priority order.
SECTOR_SLUGS = dict(zip(SECTORS_BY_PRIORITY, [
    "emerging_finance", "exchange", "private_fund", "online_lending", "guarantee", "micro_loan"]))


def with_regions(rated: DataFrame) -> DataFrame:
    """Ratings with unknown province, city or county read as the placeholder."""
    return rated.select(*[c for c in rated.columns if c not in REGION],
                        *[F.coalesce(F.col(c), F.lit(UNKNOWN_REGION)).alias(c) for c in REGION])


def _newest(rated: DataFrame) -> tuple[DataFrame, DataFrame]:
    new_v, old_v = newest_versions(rated)
    r = with_regions(rated)
    return r.where(F.col("data_version") == new_v), r.where(F.col("data_version") == old_v)


def region_tier_counts(rated: DataFrame) -> DataFrame:
    """Per county at the newest version: companies per tier and in total."""
    new, _ = _newest(rated)
    t = F.col("tier")
    return new.groupBy(*REGION).agg(
        F.count_if(t == TIER_HIGH).alias("high"), F.count_if(t == TIER_FOCUS).alias("focus"),
        F.count_if(t == TIER_MONITOR).alias("monitor"), F.count(F.lit(1)).alias("total"))


def region_sector_counts(rated: DataFrame) -> DataFrame:
    """Per county and monitored sector: companies, focus and monitor counts, zero-filled."""
    new, _ = _newest(rated)
    t = F.col("tier")
    agg = new.groupBy(*REGION, "sector").agg(
        F.count(F.lit(1)).alias("companies"), F.count_if(t == TIER_FOCUS).alias("focus"),
        F.count_if(t == TIER_MONITOR).alias("monitor"))
    spine = new.select(*REGION).distinct().select(
        *REGION, F.explode(F.array(*[F.lit(s) for s in SECTORS_BY_PRIORITY])).alias("sector"))
    return spine.join(agg, [*REGION, "sector"], "left").select(
        *REGION, "sector", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                             for c in ["companies", "focus", "monitor"]])


def region_churn(rated: DataFrame) -> DataFrame:
    """Entries and exits of the cohort and the high tier per county, overall and per sector."""
    new, old = _newest(rated)

    def members(df: DataFrame, tag: str) -> DataFrame:
        return df.select("company_id", *REGION, F.explode(F.array(
            F.lit(ALL_SECTORS_SCOPE), F.col("sector"))).alias("scope"),
            F.lit(tag).alias("v"), (F.col("tier") == TIER_HIGH).alias("high"))

    both = members(new, "new").unionByName(members(old, "old"))
    per = both.groupBy(*REGION, "scope", "company_id").agg(
        F.bool_or(F.col("v") == "new").alias("in_new"),
        F.bool_or(F.col("v") == "old").alias("in_old"),
        F.bool_or((F.col("v") == "new") & F.col("high")).alias("high_new"),
        F.bool_or((F.col("v") == "old") & F.col("high")).alias("high_old"))
    agg = per.groupBy(*REGION, "scope").agg(
        F.count_if(F.col("in_new") & ~F.col("in_old")).alias("entries"),
        F.count_if(F.col("in_old") & ~F.col("in_new")).alias("exits"),
        F.count_if(F.col("high_new") & ~F.col("high_old")).alias("high_entries"),
        F.count_if(F.col("high_old") & ~F.col("high_new")).alias("high_exits"),
        F.count_if(F.col("in_new")).alias("members_new"))
    keep = ((F.col("entries") + F.col("exits") + F.col("high_entries") + F.col("high_exits") > 0)
            | (F.col("members_new") > 0))
    return agg.where(keep).select(*REGION, "scope", "entries", "exits", "high_entries",
                                  "high_exits")


def region_dashboard(rated: DataFrame) -> DataFrame:
    """Per county of the newest version: the 50 dashboard measures, zero-filled.

    Tier counts (4), per-sector companies, focus and monitor (18), and
    entries/exits of the cohort and the high tier overall (4) and per sector
    (24), as one wide row.
    """
    tiers = region_tier_counts(rated)
    sectors = region_sector_counts(rated)
    churn = region_churn(rated)
    sector_cols = []
    for s, slug in SECTOR_SLUGS.items():
        for m in ["companies", "focus", "monitor"]:
            sector_cols.append(F.max(F.when(F.col("sector") == s, F.col(m))).alias(f"{slug}_{m}"))
    wide_sectors = sectors.groupBy(*REGION).agg(*sector_cols)
    churn_cols = []
    for scope, slug in [(ALL_SECTORS_SCOPE, "all")] + list(SECTOR_SLUGS.items()):
        for m in ["entries", "exits", "high_entries", "high_exits"]:
            churn_cols.append(F.max(F.when(F.col("scope") == scope, F.col(m))).alias(f"{slug}_{m}"))
    wide_churn = churn.groupBy(*REGION).agg(*churn_cols)
    out = tiers.join(wide_sectors, REGION, "left").join(wide_churn, REGION, "left")
    measures = [c for c in out.columns if c not in REGION]
    return out.select(*REGION, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in measures])


# Three-level chart reports ---------------------------------------------------

def window_ratings(rated: DataFrame, versions: int = WINDOW_VERSIONS) -> tuple[DataFrame, Column]:
    """Ratings of the newest ``versions`` versions with their month, and the month list."""
    vl = version_list(rated)
    recent = F.slice(vl, F.greatest(F.size(vl) - versions + 1, F.lit(1)), versions)
    months = F.transform(recent, lambda v: month_of_version(v))
    r = with_regions(rated).where(F.array_contains(recent, F.col("data_version")))
    return r.withColumn("month", month_of_version("data_version")), months


LEVEL_SETS = [["province"], ["province", "city"], ["province", "city", "county"]]


def _levels(df: DataFrame, keys: list[str], aggs: list[Column], national: bool = False) -> DataFrame:
    """Aggregate at the three region levels (and nationally) in one grouping-sets pass."""
    sets = [keys + lv for lv in LEVEL_SETS] + ([keys] if national else [])
    out = df.groupingSets(sets, *keys, *REGION).agg(*aggs)
    level = sum((F.col(c).isNotNull().cast("int") for c in REGION), F.lit(0))
    return out.withColumn("region_type", level.cast("int"))


def join_on_regions(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` where NULL equals NULL.

    Upper region levels carry NULL city and county, so a plain equi-join
    would never match them; the null-safe equality still plans as a hash or
    sort-merge join on the keys.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def regions_seen(win: DataFrame) -> DataFrame:
    """Every region (at each level) of any rating in the window."""
    return _levels(win.select(*REGION), [], [F.count(F.lit(1)).alias("_n")]).drop("_n")


def region_month_spine(win: DataFrame, months: Column, national: bool = False) -> DataFrame:
    spine = regions_seen(win)
    if national:
        # A global aggregate yields exactly one row to carry the national series.
        one = win.agg(F.count(F.lit(1)).alias("_n"))
        spine = spine.unionByName(one.select(
            F.lit(0).alias("region_type"), *[F.lit(None).cast("string").alias(c) for c in REGION]))
    return spine.select("region_type", *REGION, F.explode(months).alias("month"))


def _feed_regions(feed: DataFrame, win: DataFrame) -> DataFrame:
    """Feed rows with the region of the company's rating in the same month."""
    reg = win.select("company_id", "month", *REGION).dropDuplicates(["company_id", "month"])
    return feed.join(reg, ["company_id", "month"])


def lending_values(directory: DataFrame) -> DataFrame:
    """``company_id, month, ret, term`` parsed from the platform directory."""
    ret = F.coalesce(round_half_up(first_number("avg_return") / 100, 2), F.lit(0.0))
    term_text = F.try_element_at(F.from_json("dynamic_analysis", "map<string,string>"),
                                 F.lit("预期投资期限"))
    term = F.coalesce(first_number(term_text), F.lit(0.0))
    return directory.select(clean_id("company_id").alias("company_id"), "month",
                            ret.alias("ret"), term.alias("term")).where(
        F.col("company_id").isNotNull())


def region_lending_trend(rated: DataFrame, directory: DataFrame) -> DataFrame:
    """Monthly mean non-zero platform return and loan term per region, plus nationally."""
    win, months = window_ratings(rated)
    vals = _feed_regions(lending_values(directory), win).select(
        "company_id", "month", "ret", "term", *REGION).distinct()
    agg = _levels(vals, ["month"], [
        F.avg(F.nullif(F.col("ret"), F.lit(0.0))).alias("mean_return"),
        F.avg(F.nullif(F.col("term"), F.lit(0.0))).alias("mean_term")], national=True)
    spine = region_month_spine(win, months, national=True)
    keys = ["region_type", *REGION, "month"]
    return join_on_regions(spine, agg, keys).select(
        *keys, F.coalesce("mean_return", F.lit(0.0)).alias("mean_return"),
        F.coalesce("mean_term", F.lit(0.0)).alias("mean_term"))


def _latest_month_rows(feed: DataFrame, win: DataFrame, months: Column) -> DataFrame:
    """One feed row per company (smallest record id) in the newest month, with its region."""
    latest = F.element_at(months, -1)
    rows = (feed.withColumn("company_id", clean_id("company_id"))
            .where(F.col("month") == latest)
            .groupBy("company_id", "month")
            .agg(F.min_by(F.struct(*[c for c in feed.columns if c not in ("company_id", "month")]),
                          "record_id").alias("r"))
            .select("company_id", "month", "r.*"))
    return _feed_regions(rows, win)


def _top_items(items: DataFrame, group: list[str], k: int = 5) -> DataFrame:
    counted = _levels(items, group + ["item"], [F.count(F.lit(1)).alias("n")])
    w = Window.partitionBy("region_type", *REGION, *group).orderBy(F.col("n").desc(), "item")
    return (counted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))


def region_exchange_top5(rated: DataFrame, venues: DataFrame) -> DataFrame:
    """Five most common exchange types and traded products per region, newest month."""
    win, months = window_ratings(rated)
    rows = _latest_month_rows(venues, win, months)
    types = rows.select("company_id", *REGION, F.lit("type").alias("kind"),
                        F.trim("exchange_type").alias("item"))
    products = rows.select("company_id", *REGION, F.lit("product").alias("kind"),
                           F.explode(F.split(F.coalesce("trading_variety", F.lit("")), ",")).alias("p")
                           ).select("company_id", *REGION, "kind", F.trim("p").alias("item")
                                    ).where(F.col("item") != "")
    items = types.unionByName(products).where(F.col("item").isNotNull()).distinct()
    top = _top_items(items, ["kind"])
    return top.select("region_type", *REGION, "kind", F.col("rank").cast("int"), "item",
                      F.col("n").cast("long"))


def staff_band(employees: Column) -> Column:
    return (F.when(employees < 10, "<10").when(employees <= 50, "10-50")
            .when(employees > 50, ">50"))


def region_fund_mix(rated: DataFrame, managers: DataFrame) -> DataFrame:
    """Fund managers per region by company nature, fund type and staff band, newest month."""
    win, months = window_ratings(rated)
    rows = _latest_month_rows(managers, win, months)
    dims = rows.select("company_id", *REGION, F.explode(F.array(
        F.struct(F.lit("nature").alias("dimension"), F.trim("company_nature").alias("value")),
        F.struct(F.lit("fund_type").alias("dimension"), F.trim("managed_fund_type").alias("value")),
        F.struct(F.lit("staff").alias("dimension"), staff_band(F.col("employees")).alias("value")),
    )).alias("d")).select("company_id", *REGION, "d.*").where(F.col("value").isNotNull())
    agg = _levels(dims, ["dimension", "value"], [F.count(F.lit(1)).alias("n")])
    return agg.select("region_type", *REGION, "dimension", "value", F.col("n").cast("long"))


def fund_name_list(text: Column) -> Column:
    """Distinct trimmed names of a JSON list; NULL or invalid text gives an empty list."""
    parsed = F.from_json(text, "array<string>")
    names = F.filter(F.transform(F.coalesce(parsed, F.array().cast("array<string>")),
                                 lambda x: F.trim(x)), lambda x: x.isNotNull())
    return F.array_distinct(names)


def region_fund_trend(rated: DataFrame, managers: DataFrame) -> DataFrame:
    """Monthly total of distinct fund products per region, zero-filled."""
    win, months = window_ratings(rated)
    rows = (managers.withColumn("company_id", clean_id("company_id"))
            .where(F.array_contains(months, F.col("month")))
            .groupBy("company_id", "month")
            .agg(F.min_by(F.struct("interim_before_fund", "interim_after_fund"), "record_id").alias("r")))
    products = rows.select("company_id", "month", F.size(F.array_union(
        fund_name_list(F.col("r.interim_before_fund")),
        fund_name_list(F.col("r.interim_after_fund")))).alias("products"))
    vals = _feed_regions(products, win)
    agg = _levels(vals, ["month"], [F.sum("products").alias("products")])
    spine = region_month_spine(win, months)
    keys = ["region_type", *REGION, "month"]
    return join_on_regions(spine, agg, keys).select(
        *keys, F.coalesce("products", F.lit(0)).cast("long").alias("products"))


def region_high_risk_trend(rated: DataFrame) -> DataFrame:
    """Monthly high-tier companies of each general-model sector per region, zero-filled."""
    win, months = window_ratings(rated)
    high = win.where((F.col("tier") == TIER_HIGH) & F.col("sector").isin(GENERAL_MODEL_SECTORS))
    agg = _levels(high, ["month", "sector"], [F.count(F.lit(1)).alias("high")])
    spine = region_month_spine(win, months).select(
        "*", F.explode(F.array(*[F.lit(s) for s in GENERAL_MODEL_SECTORS])).alias("sector"))
    keys = ["region_type", *REGION, "month", "sector"]
    return join_on_regions(spine, agg, keys).select(
        *keys, F.coalesce("high", F.lit(0)).cast("long").alias("high"))


def region_charts(rated: DataFrame, directory: DataFrame, venues: DataFrame,
                  managers: DataFrame) -> DataFrame:
    """Per region at three levels, the chart series as nested values, JSON-encoded.

    Eleven columns: monthly mean return and term (region and national),
    top exchange types and products, monthly fund products, fund managers
    by nature, fund type and staff band, and monthly high-tier counts by
    sector.
    """
    keys = ["region_type", *REGION]
    lend = region_lending_trend(rated, directory)
    national = (lend.where(F.col("region_type") == 0)
                .groupBy().agg(
                    F.map_from_entries(F.array_sort(F.collect_list(F.struct("month", "mean_return")))).alias("nr"),
                    F.map_from_entries(F.array_sort(F.collect_list(F.struct("month", "mean_term")))).alias("nt")))
    nat_return = national.select(F.to_json("nr")).scalar()
    nat_term = national.select(F.to_json("nt")).scalar()
    lend_r = lend.where(F.col("region_type") > 0).groupBy(*keys).agg(
        F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct("month", "mean_return"))))).alias("lending_return"),
        F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct("month", "mean_term"))))).alias("lending_term"))
    ex = region_exchange_top5(rated, venues).groupBy(*keys).agg(
        F.to_json(F.array_sort(F.collect_list(F.when(F.col("kind") == "type", F.struct("rank", "item", "n")))))
        .alias("exchange_types"),
        F.to_json(F.array_sort(F.collect_list(F.when(F.col("kind") == "product", F.struct("rank", "item", "n")))))
        .alias("exchange_products"))
    fund = region_fund_trend(rated, managers).groupBy(*keys).agg(
        F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct("month", "products"))))).alias("fund_products"))
    mix = region_fund_mix(rated, managers)
    mix_cols = []
    for dim in ["nature", "fund_type", "staff"]:
        mix_cols.append(F.to_json(F.map_from_entries(F.array_sort(F.collect_list(
            F.when(F.col("dimension") == dim, F.struct("value", "n")))))).alias(f"fund_{dim}"))
    mixw = mix.groupBy(*keys).agg(*mix_cols)
    high = region_high_risk_trend(rated).groupBy(*keys, "sector").agg(
        F.array_sort(F.collect_list(F.struct("month", "high"))).alias("months")).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("sector", "months"))).alias("sectors")).select(
        *keys, F.to_json(F.map_from_entries(F.transform(
            "sectors", lambda s: F.struct(s["sector"], F.map_from_entries(s["months"]))))).alias("high_risk"))
    win, _ = window_ratings(rated)
    spine = regions_seen(win)
    out = spine
    for part in (lend_r, ex, fund, mixw, high):
        out = join_on_regions(out, part, keys)
    return out.select(*keys, "lending_return", "lending_term",
                      nat_return.alias("national_return"), nat_term.alias("national_term"),
                      "exchange_types", "exchange_products", "fund_products",
                      "fund_nature", "fund_fund_type", "fund_staff", "high_risk")
