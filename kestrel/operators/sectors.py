"""Sector feed features: lending platforms, private-fund managers, trading venues.

Feed values arrive as text with units, commas or placeholders; numbers are
read with :func:`text_number` (first numeric run, commas dropped, rounded).
Every job is a projection over one feed, so it is a single scan with no
shuffle beyond the copy removal on the record id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import (
    clean_id, clean_text, contains_any, first_number, flag_int, round_half_up, text_number,
)
from kestrel.functions.vocab import BLACK_PLATFORM_STATES


def latest_month(feed: DataFrame) -> DataFrame:
    """Rows of the feed's largest month, one per record id."""
    newest = feed.select(F.max("month")).scalar()
    return feed.where(F.col("month") == newest).dropDuplicates(["record_id"])


def _non_empty(c: str) -> Column:
    return flag_int(clean_text(c).isNotNull())


# Lending platforms ----------------------------------------------------------

PLATFORM_TEXT_FEATURES = {
    "p2p_4": "borrowing_dispersion", "p2p_5": "per_lending_amount", "p2p_6": "regcap",
    "p2p_7": "avg_soldout_time", "p2p_8": "total_num_of_lender", "p2p_9": "total_turnover",
    "p2p_10": "total_deal_volume", "p2p_11": "per_lending_num", "p2p_12": "avg_lend_time",
    "p2p_13": "per_borrowing_num", "p2p_14": "per_borrowing_amount", "p2p_15": "loan_balance",
    "p2p_17": "total_num_of_borrower",
}


def platform_metric_features(metrics: DataFrame) -> DataFrame:
    """Seventeen numeric platform features from the metrics feed."""
    m = metrics.dropDuplicates(["record_id"])
    deal = F.try_element_at(F.from_json("monthly_deal_data", "array<map<string,string>>"), F.lit(1))
    rate_text = F.try_element_at(deal, F.lit("nominal_interest_rate"))
    rate = text_number(rate_text)
    rate = F.when(F.coalesce(rate_text.contains("%"), F.lit(False)), rate / 100).otherwise(rate)
    state = F.col("platform_state")
    p3 = (F.when(F.coalesce(state.contains("异常"), F.lit(False)), 0)
          .when(F.coalesce(state.contains("正常"), F.lit(False)), 2).otherwise(1))
    cols = {
        "p2p_1": text_number(F.try_element_at(deal, F.lit("turnover"))),
        "p2p_2": text_number(F.try_element_at(deal, F.lit("num_of_lender"))),
        "p2p_3": p3.cast("int"),
    }
    cols.update({k: text_number(v) for k, v in PLATFORM_TEXT_FEATURES.items()})
    cols["p2p_16"] = rate
    order = ["p2p_1", "p2p_2", "p2p_3", "p2p_4", "p2p_5", "p2p_6", "p2p_7", "p2p_8", "p2p_9",
             "p2p_10", "p2p_11", "p2p_12", "p2p_13", "p2p_14", "p2p_15", "p2p_16", "p2p_17"]
    return m.select("record_id", F.trim("company_name").alias("company_name"),
                    F.trim("platform_name").alias("platform_name"),
                    *[cols[k].alias(k) for k in order])


def platform_safeguards(directory: DataFrame) -> DataFrame:
    """Claim transfer, bank custody and reserve custody of each platform (newest month)."""
    d = latest_month(directory)

    def zero_if(c: str, word: str) -> Column:
        return F.when(F.coalesce(F.col(c).contains(word), F.lit(False)), 0).otherwise(1).cast("int")

    return d.select("record_id", clean_id("company_id").alias("company_id"), "platform_name",
                    zero_if("claim_transfer", "不可转让").alias("p2p_18"),
                    zero_if("bank_custody", "无存管").alias("p2p_19"),
                    zero_if("risk_reserve", "无存管").alias("p2p_20"))


def platform_reconcile(directory: DataFrame, metrics: DataFrame) -> DataFrame:
    """Merge the directory (newest month) and metrics feeds per company and platform."""
    def side(df: DataFrame, tag: str) -> DataFrame:
        keyed = df.select(F.trim("platform_name").alias("pn"), F.trim("company_name").alias("cn"),
                          "record_id", clean_id("company_id").alias("cid"),
                          clean_text("platform_state").alias("state"))
        return (keyed.groupBy("pn", "cn")
                .agg(F.min_by(F.struct("record_id", "cid", "state"), "record_id").alias(tag)))

    j = side(latest_month(directory), "d").join(side(metrics, "m"), ["pn", "cn"], "full")
    rows = j.select(F.coalesce("d.cid", "m.cid").alias("company_id"), F.col("pn").alias("platform_name"),
                    "d", "m")
    return (rows.where(F.col("company_id").isNotNull())
            .groupBy("company_id", "platform_name")
            .agg(F.min_by("d", "d.record_id").alias("d"), F.min_by("m", "m.record_id").alias("m"))
            .select("company_id", "platform_name",
                    F.coalesce("d.state", "m.state").alias("platform_state"),
                    F.col("d").isNotNull().alias("has_directory"),
                    F.col("m").isNotNull().alias("has_metrics")))


def platform_blacklist(directory: DataFrame, registry: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per lending-platform company, worst platform first, with its region."""
    d = latest_month(directory).select(
        clean_id("company_id").alias("company_id"), F.trim("platform_name").alias("platform_name"),
        F.trim("platform_state").alias("platform_state")).where(F.col("company_id").isNotNull())
    black = F.coalesce(F.col("platform_state").isin(BLACK_PLATFORM_STATES), F.lit(False))
    per = d.groupBy("company_id").agg(
        F.min(F.struct((~black).alias("clean"), "platform_name", "platform_state")).alias("rep"),
        F.count_distinct(F.when(black, F.col("platform_name"))).alias("black_platforms"))
    reg = registry.select("company_id", F.col("company_county").alias("code"))
    return (per.join(reg, "company_id", "left").join(regions, "code", "left")
            .select("company_id", F.col("rep.platform_name").alias("platform_name"),
                    F.col("rep.platform_state").alias("platform_state"),
                    (~F.col("rep.clean")).alias("is_black"),
                    F.col("black_platforms").cast("long"), "province", "city", "county"))


# Private-fund managers --------------------------------------------------------

FUND_NUMERIC = ["pe_2", "pe_3", "pe_6"]


def fund_manager_features(managers: DataFrame) -> DataFrame:
    """Manager features of the fund model (newest month)."""
    m = latest_month(managers)
    fund_type = F.col("managed_fund_type")
    pe1 = (F.when(contains_any(fund_type, ["证券"]), 20)
           .when(contains_any(fund_type, ["股权"]), 50).otherwise(70))
    way = F.trim("entitled_way")
    vip = F.trim("vip_type")
    pe3 = F.coalesce(round_half_up(first_number("regcap_paidpro") / 100, 3), F.lit(0.0))
    return m.select(
        "record_id", clean_id("company_id").alias("company_id"),
        pe1.cast("int").alias("pe_1"),
        F.coalesce("pic_millon", F.lit(0.0)).alias("pe_2"), pe3.alias("pe_3"),
        _non_empty("law_firm").alias("pe_4"),
        flag_int(F.trim("no_qualification") == "是").alias("pe_5"),
        F.coalesce("employees", F.lit(0)).cast("long").alias("pe_6"),
        F.when(way == "通过考试", 1).when(way == "资格认定", 2).otherwise(0).cast("int").alias("pe_7"),
        flag_int(F.trim("ifcareer_qualification") == "是").alias("pe_8"),
        F.when(vip == "普通会员", 2).when(vip == "观察会员", 1).otherwise(0).cast("int").alias("pe_9"),
        _non_empty("legal_opinion").alias("pe_14"))


def distinct_fund_names(text: Column) -> Column:
    """Distinct trimmed names of a JSON list; NULL, invalid or empty gives an empty list."""
    parsed = F.coalesce(F.from_json(text, "array<string>"), F.array().cast("array<string>"))
    return F.array_distinct(F.filter(F.transform(parsed, lambda x: F.trim(x)),
                                     lambda x: x.isNotNull()))


def fund_product_counts(managers: DataFrame) -> DataFrame:
    """Distinct funds filed after (``pe_10``) and before (``pe_11``) the rule change."""
    m = latest_month(managers)
    return m.select("record_id", clean_id("company_id").alias("company_id"),
                    F.size(distinct_fund_names(F.col("interim_after_fund"))).cast("long").alias("pe_10"),
                    F.size(distinct_fund_names(F.col("interim_before_fund"))).cast("long").alias("pe_11"))


def _strip_breaks(c: str) -> Column:
    return F.regexp_replace(F.col(c), r"[\t\r\n]|rn", "")


def fund_integrity_flags(managers: DataFrame) -> DataFrame:
    """Integrity warnings as flags, and the cleaned integrity and notice texts."""
    m = latest_month(managers)
    text = _strip_breaks("integrity_info")
    return m.select("record_id", clean_id("company_id").alias("company_id"),
                    flag_int(F.coalesce(text.contains("异常机构"), F.lit(False))).alias("pe_12"),
                    flag_int(F.coalesce(text.contains("其他诚信信息"), F.lit(False))).alias("pe_13"),
                    text.alias("integrity_text"), _strip_breaks("special_message").alias("special_text"))


def standardize(df: DataFrame, cols: list[str], key: str, prefix: str = "z_") -> DataFrame:
    """Z-scores with the sample standard deviation over all rows.

    Means and deviations are global aggregates used as scalar subqueries; a
    column with zero deviation (or a single row) standardises to 0.
    """
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                   *[F.stddev_samp(c).alias(f"s_{c}") for c in cols])
    out = [F.col(key)]
    for c in cols:
        mean = stats.select(f"m_{c}").scalar()
        sd = stats.select(f"s_{c}").scalar()
        z = F.when(F.coalesce(sd, F.lit(0.0)) == 0, F.lit(0.0)).otherwise((F.col(c) - mean) / sd)
        out.append(z.alias(f"{prefix}{c}"))
    return df.select(*out)


def standardize_fund_features(managers: DataFrame) -> DataFrame:
    return standardize(fund_manager_features(managers), FUND_NUMERIC, "record_id")


# Trading venues --------------------------------------------------------------

def exchange_features(venues: DataFrame) -> DataFrame:
    """Approval, capital, type and rule-document features of each venue (newest month)."""
    v = latest_month(venues)
    t = F.col("exchange_type")
    ex3 = (F.when(contains_any(t, ["现货"]), 1).when(contains_any(t, ["权益"]), 2).otherwise(3))
    return v.select("record_id", clean_id("company_id").alias("company_id"),
                    _non_empty("gov_doc").alias("ex_1"), text_number("regcap").alias("ex_2"),
                    ex3.cast("int").alias("ex_3"), _non_empty("material_files").alias("ex_4"))
