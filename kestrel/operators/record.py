"""The static feature record of each ego, its change over time, the older
network summary and drift, and the banded scorecard.

The record is one wide row per ego: every field of feature groups 1-25 as a
column named ``f{group}_{field}``. It is a union of the per-ego group outputs
and one aggregate on the ego, written once for the scoring jobs to read. Joins
would run every group in the same tasks, whose sorts and hash tables need more
memory together than a task has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import bigrams, decay, round_half_up, safe_ratio

# The 24 static model inputs: one summary value per feature group.
STATIC_INPUTS = [
    "f1_r", "f2_c", "f3_z", "f4_k", "f5_l", "f6_z", "f7_z", "f8_y", "f9_n", "f10_z", "f11_z",
    "f12_z", "f13_z", "f14_z", "f15_r", "f16_r", "f17_r", "f18_z", "f19_z", "f20_g", "f21_y",
    "f22_z", "f23_y", "f24_z",
]

# The 9 growth inputs and the record value each compares: persons at hops
# 1-3, investees, branches, similar names, legal-representative,
# shareholder and capital changes, low-education hiring, top-3 control.
GROWTH_SOURCES = {
    "a_1": ["f16_y_1", "f16_y_2", "f16_y_3"],
    "a_4": ["f17_x"],
    "a_5": ["f18_d"],
    "a_6": ["f22_d"],
    "b_1": ["f6_c_1"],
    "b_2": ["f6_c_2"],
    "b_3": ["f6_c_3"],
    "c_1": ["f7_e_1"],
    "d_2": ["f1_r_4"],
}
GROWTH_INPUTS = [f"g_{k}" for k in GROWTH_SOURCES]


def assemble_record(egos: DataFrame, groups: dict[int, DataFrame],
                    prefixed: list[DataFrame] = ()) -> DataFrame:
    """Put per-ego feature groups together into one record; fields become ``f{n}_{field}``.

    ``egos`` (column ``ego``) lists every ego that gets a record; a group
    without a row for an ego leaves its fields NULL, which the model inputs
    read as 0. ``prefixed`` are frames whose columns already carry their
    group prefix (several groups computed in one pass).
    """
    parts = {f"group_{n}": g.select("ego", *[F.col(c).alias(f"f{n}_{c}") for c in g.columns if c != "ego"]) for n, g in groups.items()}
    parts |= {f"frame_{i}": frame for i, frame in enumerate(prefixed)}
    fields = {name: [c for c in part.columns if c != "ego"] for name, part in parts.items()}
    rows = egos.select("ego", F.lit(True).alias("listed"))
    for name, part in parts.items():
        rows = rows.unionByName(part.select("ego", F.struct(*fields[name]).alias(name)), allowMissingColumns=True)
    merged = rows.groupBy("ego").agg(F.bool_or("listed").alias("listed"), *[F.first(name, ignorenulls=True).alias(name) for name in parts])
    out = merged.where("listed").select("ego", *[F.col(name)[c].alias(c) for name in parts for c in fields[name]])
    ordered = sorted((c for c in out.columns if c != "ego"),
                     key=lambda c: (int(c.split("_")[0][1:]), c))
    return out.select("ego", *ordered)


def record_values(record: DataFrame) -> DataFrame:
    """``ego`` and the nine values that feature growth compares."""
    def total(cols: list[str]) -> Column:
        return sum((F.coalesce(F.col(c), F.lit(0)).cast("double") for c in cols), F.lit(0.0))

    return record.select("ego", *[total(cols).alias(k) for k, cols in GROWTH_SOURCES.items()])


def relative_change(new: Column, old: Column) -> Column:
    """(new - old) / old; when old is 0: 1 if the value changed, else 0."""
    return F.when(old == 0, F.when(new != old, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        (new - old) / old)


def feature_growth(old: DataFrame, new: DataFrame) -> DataFrame:
    """``ego, g_a_1 .. g_d_2``: relative change of the nine values between two
    records, for egos present in both."""
    o = record_values(old).select("ego", *[F.col(k).alias(f"old_{k}") for k in GROWTH_SOURCES])
    n = record_values(new)
    j = n.join(o, "ego")
    return j.select("ego", *[round_half_up(relative_change(F.col(k), F.col(f"old_{k}")), 4)
                             .alias(f"g_{k}") for k in GROWTH_SOURCES])


# Older network summary and drift ------------------------------------------------

def network_summary(an: DataFrame, trade_names: DataFrame, top_provinces: int = 4) -> DataFrame:
    """Per ego: persons, companies, summed top-3 person out-degree, name-similar
    share, and companies in the most common provinces.

    ``an`` is the attributed node table (with ``company_province``). The
    name-similar share counts nodes of any kind, ego included, whose name
    contains a two-character run of the ego's trade name, divided by the
    number of companies.
    """
    person = F.col("is_person")
    counts = an.groupBy("ego").agg(F.count_if(person).cast("long").alias("persons"),
                                   F.count_if(~person).cast("long").alias("companies"))
    w = Window.partitionBy("ego").orderBy(F.col("out_degree").desc(), F.col("node"))
    top_ctrl = (an.where(person).select("ego", "node", "out_degree")
                .withColumn("rk", F.row_number().over(w)).where(F.col("rk") <= 3)
                .groupBy("ego").agg(F.sum("out_degree").cast("long").alias("top_person_control")))
    ego_bg = trade_names.select(F.col("company_id").alias("ego"),
                                F.explode(bigrams(F.col("trade_name"))).alias("bigram"))
    names = F.coalesce(F.col("name"), F.when(F.col("node") == F.col("ego"), F.col("company_name")))
    node_bg = an.select("ego", "node", F.explode(bigrams(F.trim(names))).alias("bigram"))
    similar = (node_bg.join(ego_bg, ["ego", "bigram"], "left_semi").select("ego", "node").distinct()
               .groupBy("ego").agg(F.count(F.lit(1)).alias("similar_names")))
    prov = (an.where(~person & F.col("company_province").isNotNull())
            .groupBy("ego", "company_province").agg(F.count(F.lit(1)).alias("n")))
    pw = Window.partitionBy("ego").orderBy(F.col("n").desc(), F.col("company_province"))
    top_prov = (prov.withColumn("rk", F.row_number().over(pw)).where(F.col("rk") <= top_provinces)
                .groupBy("ego").agg(F.sum("n").cast("long").alias("top_province_companies")))
    out = (counts.join(top_ctrl, "ego", "left").join(similar, "ego", "left")
           .join(top_prov, "ego", "left"))
    return out.select(
        "ego", "persons", "companies",
        F.coalesce("top_person_control", F.lit(0)).cast("long").alias("top_person_control"),
        F.coalesce("similar_names", F.lit(0)).cast("long").alias("similar_names"),
        round_half_up(safe_ratio(F.coalesce("similar_names", F.lit(0)), F.col("companies")), 4)
        .alias("similar_share"),
        F.coalesce("top_province_companies", F.lit(0)).cast("long").alias("top_province_companies"))


def network_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Growth score between two network summaries, for egos in both.

    ``5·(person growth + company growth) + 15·control ratio + 4·name-share
    ratio + 15·province ratio``, each term 0 when its old value is 0,
    rounded to 2 decimals.
    """
    o = old.select("ego", *[F.col(c).alias(f"old_{c}") for c in old.columns if c != "ego"])
    j = new.join(o, "ego")

    def term(c: str, weight: float, growth: bool) -> Column:
        n, p = F.col(c).cast("double"), F.col(f"old_{c}").cast("double")
        v = (n - p) / p if growth else n / p
        return F.when(p == 0, F.lit(0.0)).otherwise(weight * v)

    score = (term("persons", 5.0, True) + term("companies", 5.0, True)
             + term("top_person_control", 15.0, False) + term("similar_share", 4.0, False)
             + term("top_province_companies", 15.0, False))
    return j.select("ego", round_half_up(score, 2).alias("drift"))


# Banded scorecard ---------------------------------------------------------------

def ladder(value: Column, rules: list[tuple[Column, int]], default: int) -> Column:
    """The band of the first rule whose condition holds, else ``default``."""
    out = F.lit(default)
    for cond, band in reversed(rules):
        out = F.when(cond, F.lit(band)).otherwise(out)
    return out


def v1_exposures(hop_ev: DataFrame) -> DataFrame:
    """Hop-decayed totals (company counts left out, fraud judgments left out)."""
    def at(counter: str, hop: int) -> Column:
        return F.sum(F.when((F.col("counter") == counter) & (F.col("hop") == hop), F.col("total"))
                     .otherwise(0))

    kinds = {
        "litigation": lambda h: at("hearings", h) + at("judgments", h) + at("court_notices", h)
        + at("lending_cases", h),
        "penalty": lambda h: at("penalties", h),
        "enforcement": lambda h: at("enforcements", h) + 2 * at("defaults", h),
        "abnormal": lambda h: at("abnormal", h) + 2 * at("revoked", h),
        "regulator": lambda h: at("regulator_penalties", h),
    }
    return hop_ev.groupBy("ego").agg(*[decay([f(h) for h in range(4)]).alias(f"v1_{k}")
                                       for k, f in kinds.items()])


def banded_scorecard(record: DataFrame, exposures: DataFrame, ages: DataFrame) -> DataFrame:
    """Older scorecard: raw features mapped to 10/30/60/100 risk bands.

    ``exposures`` comes from :func:`v1_exposures`; ``ages`` holds ``ego`` and
    ``mean_age`` over the ego and its companies at hops 1-3.
    """
    j = record.join(exposures, "ego", "left").join(ages, "ego", "left")

    def v(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("double")

    def count_band(x: Column) -> Column:      # more activity, lower risk
        return ladder(x, [(x >= 10, 10), (x >= 5, 30), (x >= 1, 60)], 100)

    e = v("f7_e")
    edu = F.when(e == 0, F.lit(0.0)).otherwise(
        (100 * v("f7_e_1") + 60 * v("f7_e_2") + 30 * v("f7_e_3")) / e)
    age = (v("f8_t_1") + v("mean_age")) / 2
    ctrl = ((2 * (v("f15_x_1") + v("f15_y_1")) + v("f15_x_2") + v("f15_y_2"))
            / (2 * v("f15_z") + 0.001))
    bursts = v("f24_x_1") + v("f24_x_2") / 2 + v("f24_x_3") / 3
    branches = F.least(v("f18_d"), F.lit(100.0))
    path_infinite = (v("f16_x_1") == 0) & (v("f16_y_1") > 0)
    path_undefined = (v("f16_x_1") == 0) & (v("f16_y_1") == 0)
    path = v("f16_r")

    def small_count(x: Column) -> Column:
        return ladder(x, [(x == 0, 10), (x == 1, 30), (x <= 3, 60)], 100)

    def exposure(x: Column) -> Column:
        return ladder(x, [(x == 0, 10), (x <= 10, 30), (x <= 30, 60)], 100)

    bands = {
        "band_1": v("f1_r"),
        "band_2": v("f2_c"),
        "band_4": count_band(v("f4_k")),
        "band_5": 100 * (1 - v("f5_c_i") / 2) * (1 - v("f5_p_i") / 2),
        "band_6": ladder(v("f6_z"), [(v("f6_z") == 0, 10), (v("f6_z") <= 4, 30),
                                     (v("f6_z") <= 9, 60)], 100),
        "band_7": ladder(edu, [(edu == 0, 10), (edu < 60, 30), (edu < 80, 60)], 100),
        "band_8": ladder(age, [(age >= 3650, 10), (age >= 1825, 30), (age >= 365, 60)], 100),
        "band_9": count_band(v("f9_n")),
        "band_10": exposure(v("v1_litigation")),
        "band_11": exposure(v("v1_penalty")),
        "band_12": exposure(v("v1_enforcement")),
        "band_13": exposure(v("v1_abnormal")),
        "band_14": exposure(v("v1_regulator")),
        "band_15": ladder(ctrl, [(ctrl <= 0.5, 10), (ctrl <= 1, 30), (ctrl <= 3, 60)], 100),
        "band_16": ladder(path, [(path_undefined, 10), (path_infinite, 100), (path <= 1, 10),
                                 (path <= 3, 30), (path <= 5, 60)], 100),
        "band_17": ladder(v("f17_r"), [(v("f17_r") < 0, 10), (v("f17_r") == 0, 30),
                                       (v("f17_r") <= 3, 60)], 100),
        "band_18": small_count(branches),
        "band_19": ladder(v("f19_z"), [(v("f19_z") <= 0.1, 10), (v("f19_z") <= 0.3, 30),
                                       (v("f19_z") <= 0.5, 60)], 100),
        "band_20": ladder(v("f20_g"), [(v("f20_g") == 0, 10), (v("f20_g") < 5, 30),
                                       (v("f20_g") < 10, 60)], 100),
        "band_21": ladder(v("f21_n"), [(v("f21_n") == 0, 10), (v("f21_n") == 1, 30),
                                       (v("f21_n") == 2, 60)], 100),
        "band_22": small_count(v("f22_d")),
        "band_23": ladder(v("f23_y"), [(v("f23_y") == 0, 10), (v("f23_y") < 0.5, 30),
                                       (v("f23_y") < 1, 60)], 100),
        "band_24": ladder(bursts, [(bursts == 0, 10), (bursts <= 0.7, 30), (bursts <= 1, 60)], 100),
    }
    return j.select("ego", *[c.cast("double").alias(n) for n, c in bands.items()])
