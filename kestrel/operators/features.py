"""Static network features of each ego graph.

Inputs are the attributed node table (one row per ego and node, company
attributes attached, NULL for persons), the collapsed edge table and the
ego's own evidence. Every feature is one row per ego with missing counts
as 0. Most are conditional aggregates over the ego's nodes, which Spark
computes with a map-side partial step; the windowed ones (capital swing,
incorporation bursts) partition by ego and investor, whose size the hub cap
bounds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import (
    bigrams, contains_any, decay, flag_int, round_half_up, safe_ratio,
)
from kestrel.functions.vocab import (
    BACKER_CLASS_WEIGHTS, BACKER_HOP_WEIGHTS, CHANGE_CLASSES, EDU_BACHELOR,
    EDU_POSTGRADUATE, IND_FINANCE, IND_IT, IND_LEASING,
)

HOP_COUNTERS = [
    "hearings", "judgments", "court_notices", "lending_cases", "fraud_judgments",
    "penalties", "enforcements", "defaults", "abnormal", "regulator_penalties", "revoked",
]

BURST_WINDOW_DAYS = 180


def _company() -> Column:
    """Non-person nodes (companies)."""
    return ~F.col("is_person")


def ego_list(nodes: DataFrame) -> DataFrame:
    """The egos of a node table (every ego has its own hop-0 row)."""
    return nodes.where(F.col("node") == F.col("ego")).select("ego")


def _count(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def _zero_fill(egos: DataFrame, feats: DataFrame, defaults: dict[str, object]) -> DataFrame:
    out = egos.join(feats, "ego", "left")
    return out.select("ego", *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in defaults.items()])


def hop_evidence(an: DataFrame) -> DataFrame:
    """Per ego, hop 0-3 and counter: total over the hop's companies and how many have any."""
    comp = an.where(_company()).select(
        "ego", "hop", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in HOP_COUNTERS[:-1]],
        flag_int(F.coalesce("revoked", F.lit(False))).cast("long").alias("revoked"))
    long = comp.select("ego", "hop", F.explode(F.array(*[
        F.struct(F.lit(c).alias("counter"), F.col(c).alias("v")) for c in HOP_COUNTERS
    ])).alias("x"))
    agg = (long.groupBy("ego", "hop", F.col("x.counter").alias("counter"))
           .agg(F.sum("x.v").alias("total"), F.count_if(F.col("x.v") != 0).alias("companies")))
    spine = ego_list(an).select("ego", F.explode(F.array(*[
        F.struct(F.lit(h).alias("hop"), F.lit(c).alias("counter"))
        for h in range(4) for c in HOP_COUNTERS])).alias("k")).select("ego", "k.*")
    return (spine.join(agg, ["ego", "hop", "counter"], "left")
            .select("ego", F.col("hop").cast("int"), "counter",
                    F.coalesce("total", F.lit(0)).cast("long").alias("total"),
                    F.coalesce("companies", F.lit(0)).cast("long").alias("companies")))


def exposure_scores(hop_ev: DataFrame) -> DataFrame:
    """Hop-decayed litigation, penalty, enforcement, abnormal and regulator exposure."""
    def at(counter: str, hop: int, field: str = "total") -> Column:
        return F.sum(F.when((F.col("counter") == counter) & (F.col("hop") == hop), F.col(field))
                     .otherwise(0))

    lit_kinds = ["hearings", "judgments", "court_notices", "lending_cases", "fraud_judgments"]
    per_hop = []
    for h in range(4):
        per_hop.append({
            "litigation": sum((at(k, h) + at(k, h, "companies") for k in lit_kinds), F.lit(0)),
            "penalty": at("penalties", h) + at("penalties", h, "companies"),
            "enforcement": at("enforcements", h) + 2 * at("defaults", h),
            "abnormal": at("abnormal", h) + 2 * at("revoked", h),
            "regulator": at("regulator_penalties", h),
        })
    names = ["litigation", "penalty", "enforcement", "abnormal", "regulator"]
    return hop_ev.groupBy("ego").agg(
        *[decay([per_hop[h][n] for h in range(4)]).alias(n) for n in names])


def _top3_out_degree(an: DataFrame) -> DataFrame:
    w = Window.partitionBy("ego").orderBy(F.col("out_degree").desc(), F.col("node"))
    top = (an.where(F.col("out_degree") > 0).select("ego", "node", "out_degree")
           .withColumn("rk", F.row_number().over(w)).where(F.col("rk") <= 3))
    return top.groupBy("ego").agg(F.max("out_degree").alias("r_3"),
                                  F.sum("out_degree").alias("r_4"))


def shareholder_mix(an: DataFrame, edges: DataFrame) -> DataFrame:
    """Direct investors by kind and a shareholder risk value ``r``."""
    inv = (edges.where(F.col("is_invest") & (F.col("dst") == F.col("ego")))
           .select("ego", F.col("src").alias("node")).distinct()
           .join(an.select("ego", "node", "is_person", "is_state_owned", "listed"),
                 ["ego", "node"], "left"))
    person = F.coalesce("is_person", F.lit(False))
    counts = inv.groupBy("ego").agg(
        _count(~person & F.col("is_state_owned")).alias("x"),
        _count(~person & ~F.coalesce("is_state_owned", F.lit(False))).alias("y"),
        _count(person).alias("z"),
        F.count(F.lit(1)).alias("w"),
        _count(~person & F.col("listed")).alias("n"))
    own = an.where(F.col("node") == F.col("ego")).select(
        "ego", flag_int(F.coalesce("listed", F.lit(False))).alias("r_i"))
    out = (own.join(counts, "ego", "left").join(_top3_out_degree(an), "ego", "left"))
    filled = out.select("ego", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                 for c in ["x", "y", "z", "w", "n"]],
                        "r_i", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["r_3", "r_4"]])
    raw = (100.0 * (0.2 * F.col("x") + 0.5 * F.col("y") + F.col("z")) * (2 - F.col("r_i"))
           / (2 * F.col("w") + 0.001))
    r = round_half_up(raw, 2)
    return filled.withColumn("r", F.when(r == 0, F.lit(100.0)).otherwise(r))


def capital_swing(series: DataFrame) -> DataFrame:
    """``company_id, x_1``: largest |last - first| delta within a 180-day window.

    Windows start at each change date and must hold two or more changes; a
    company with exactly one change gets that change's delta. The frame is a
    range over the change day, partitioned by company and a 180-day bucket
    with each change copied into the previous bucket, so a company with a
    long history is split over many tasks while every window still sees all
    of its rows.
    """
    day = F.datediff(F.col("change_date"), F.lit("1970-01-01").cast("date"))
    base = series.where(F.col("change_date").isNotNull()).select(
        "company_id", "change_id", "delta", day.alias("day"))
    bucket = F.floor(F.col("day") / BURST_WINDOW_DAYS)
    home = base.withColumn("bucket", bucket).withColumn("starts", F.lit(True))
    spill = base.withColumn("bucket", bucket - 1).withColumn("starts", F.lit(False))
    w = (Window.partitionBy("company_id", "bucket").orderBy("day")
         .rangeBetween(0, BURST_WINDOW_DAYS - 1))
    key = F.struct("day", "change_id")
    framed = home.unionByName(spill).select(
        "company_id", "starts", "delta",
        F.count(F.lit(1)).over(w).alias("n"),
        F.min_by("delta", key).over(w).alias("first"),
        F.max_by("delta", key).over(w).alias("last"))
    # Rows with the same start day share one frame, whose first is the row
    # itself only for the earliest change of that day; min_by covers all.
    windows = framed.where(F.col("starts") & (F.col("n") >= 2)).groupBy("company_id").agg(
        F.max(F.abs(F.col("last") - F.col("first"))).alias("swing"))
    totals = series.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("changes"), F.first("delta").alias("only"))
    return (totals.join(windows, "company_id", "left")
            .select("company_id",
                    F.when(F.col("changes") == 1, F.col("only"))
                    .otherwise(F.coalesce("swing", F.lit(0.0))).alias("x_1")))


def capital_risk(an: DataFrame, series: DataFrame) -> DataFrame:
    """Capital-size class ``c`` and the largest capital swing ``x_1``."""
    own = an.where(F.col("node") == F.col("ego")).select(
        "ego", (F.coalesce("regcap_amount", F.lit(0.0)) / 10000).alias("x"),
        (F.coalesce("realcap_amount", F.lit(0.0)) / 10000).alias("y"))
    x, y = F.col("x"), F.col("y")
    c = (F.when(x < 500, 100.0).when(x < 1000, 60.0).when(x < 5000, 30.0).otherwise(10.0))
    c = F.when(y / (x + 0.001) >= 0.5, c / 2).otherwise(c)
    swing = capital_swing(series.join(own.select(F.col("ego").alias("company_id")),
                                      "company_id", "left_semi"))
    return (own.withColumn("c", c)
            .join(swing.withColumnRenamed("company_id", "ego"), "ego", "left")
            .select("ego", "x", "y", "c", F.coalesce("x_1", F.lit(0.0)).alias("x_1")))


def backer_classes(lists: DataFrame) -> DataFrame:
    """``company_id, backer_class``: smallest class of each listed backer."""
    from kestrel.functions.columns import clean_id
    return (lists.where(F.col("list_name") == "backer")
            .select(clean_id("company_id").alias("company_id"),
                    F.trim("tag").try_cast("int").alias("cls"))
            .where(F.col("company_id").isNotNull() & F.col("cls").between(0, 3))
            .groupBy("company_id").agg(F.min("cls").alias("backer_class")))


def backer_discount(nodes: DataFrame, backers: DataFrame) -> DataFrame:
    """Risk discount from strong backers anywhere in the ego graph."""
    hit = nodes.join(backers.withColumnRenamed("company_id", "node"), "node")
    cw = F.element_at(F.array(*[F.lit(v) for v in BACKER_CLASS_WEIGHTS]), F.col("backer_class") + 1)
    hw = F.element_at(F.array(*[F.lit(v) for v in BACKER_HOP_WEIGHTS]), F.col("hop") + 1)
    agg = hit.groupBy("ego").agg(
        *[_count(F.col("backer_class") == k).alias(f"x_{k}") for k in range(4)],
        F.sum(cw * hw).alias("s"))
    out = _zero_fill(ego_list(nodes), agg, {"x_0": 0, "x_1": 0, "x_2": 0, "x_3": 0, "s": 0.0})
    return out.select("ego", *[F.col(f"x_{k}").cast("long") for k in range(4)],
                      (30.0 + F.greatest(F.lit(-30.0), F.col("s"))).alias("z"))


def own_activity_counts(nodes: DataFrame, counters: DataFrame) -> DataFrame:
    """The ego's patents and trademarks, recent tenders and awards, branches."""
    c = ego_list(nodes).join(counters.withColumnRenamed("company_id", "ego"), "ego", "left")
    v = {k: F.coalesce(F.col(k), F.lit(0)).cast("long")
         for k in ["patents", "trademarks", "tenders", "awards", "branches"]}
    return c.select("ego", v["patents"].alias("k_1"), v["trademarks"].alias("k_2"),
                    (v["patents"] + v["trademarks"]).alias("k"),
                    v["tenders"].alias("n_1"), v["awards"].alias("n_2"),
                    (v["tenders"] + v["awards"]).alias("n"), v["branches"].alias("d"))


def web_presence(nodes: DataFrame, websites: DataFrame) -> DataFrame:
    """Licensed site ``c_i``, a site that answered 200 ``p_i``, and ``l = c_i * p_i``."""
    from kestrel.functions.columns import clean_id
    sites = websites.select(
        clean_id("company_id").alias("ego"),
        (F.trim("record_license") != "").alias("licensed"),
        (F.col("http_status") == 200).alias("ok"))
    agg = sites.groupBy("ego").agg(
        F.max(flag_int(F.coalesce("licensed", F.lit(False)))).alias("c_i"),
        F.max(flag_int(F.coalesce("ok", F.lit(False)))).alias("p_i"))
    out = _zero_fill(ego_list(nodes), agg, {"c_i": 0, "p_i": 0})
    return out.select("ego", F.col("c_i").cast("int"), F.col("p_i").cast("int"),
                      (F.col("c_i") * F.col("p_i")).cast("int").alias("l"))


def change_class(item: Column) -> Column:
    """Number of the first change class that a change item matches; 6 for none and for NULL."""
    cls = F.lit(6)
    for k in range(len(CHANGE_CLASSES), 0, -1):
        cls = F.when(F.coalesce(item.contains(CHANGE_CLASSES[k - 1]), F.lit(False)), F.lit(k)).otherwise(cls)
    return cls


def registry_churn(nodes: DataFrame, histogram: DataFrame) -> DataFrame:
    """Registry changes by class (first match wins) and a weighted churn ``z``."""
    h = histogram.withColumnRenamed("company_id", "ego").withColumn("cls", change_class(F.col("change_item")))
    agg = h.groupBy("ego").agg(*[F.sum(F.when(F.col("cls") == k, F.col("n")).otherwise(0))
                                 .alias(f"c_{k}") for k in range(1, 7)])
    out = _zero_fill(ego_list(nodes), agg, {f"c_{k}": 0 for k in range(1, 7)})
    out = out.select("ego", *[F.col(f"c_{k}").cast("long") for k in range(1, 7)])
    z = 2 * F.col("c_1") + F.col("c_2") + F.col("c_3") + F.col("c_4") + 2 * F.col("c_5")
    return out.withColumn("z", z.cast("long"))


def hiring_mix(nodes: DataFrame, hiring: DataFrame) -> DataFrame:
    """Advertised headcount by education and industry; ``z`` the low-education share times 15."""
    h = hiring.withColumnRenamed("company_id", "ego")
    v = F.col("value")
    edu = F.col("dimension") == "education"
    ind = F.col("dimension") == "industry"
    bachelor = contains_any(v, EDU_BACHELOR)
    post = ~bachelor & contains_any(v, EDU_POSTGRADUATE)

    def total(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("headcount")).otherwise(0))

    agg = h.groupBy("ego").agg(
        total(edu & ~bachelor & ~post).alias("e_1"), total(edu & bachelor).alias("e_2"),
        total(edu & post).alias("e_3"),
        total(ind & contains_any(v, IND_FINANCE)).alias("e_4"),
        total(ind & contains_any(v, IND_LEASING)).alias("e_5"),
        total(ind & contains_any(v, IND_IT)).alias("e_6"))
    cols = ["e_1", "e_2", "e_3", "e_4", "e_5", "e_6"]
    out = _zero_fill(ego_list(nodes), agg, {c: 0 for c in cols})
    out = out.select("ego", *[F.col(c).cast("long") for c in cols])
    e = F.col("e_1") + F.col("e_2") + F.col("e_3")
    return out.select("ego", "e_1", "e_2", "e_3", e.alias("e"), "e_4", "e_5", "e_6",
                      safe_ratio(15 * F.col("e_1"), e).alias("z"))


# Node aggregates -------------------------------------------------------------
#
# Features that are plain conditional aggregates of the ego's nodes are
# written as a spec: the aggregates (name -> column) and the output fields
# computed from them (a function of a column getter). One feature runs its
# spec alone; the feature record runs all specs in a single grouped pass.

AggSpec = tuple[dict[str, Column], Callable[[Callable[[str], Column]], dict[str, Column]]]


def run_spec(an: DataFrame, spec: AggSpec) -> DataFrame:
    aggs, out = spec
    g = an.groupBy("ego").agg(*[v.alias(k) for k, v in aggs.items()])
    return g.select("ego", *[v.alias(k) for k, v in out(F.col).items()])


def company_age_spec(as_of) -> AggSpec:
    age = F.datediff(F.lit(as_of), F.col("esdate"))
    is_ego = F.col("node") == F.col("ego")
    aggs = {"t_1": F.max(F.when(is_ego, age)),
            "t_2": F.avg(F.when(_company() & F.col("hop").between(1, 3), age)),
            "t_3": F.avg(F.when(_company() & (F.col("hop") == 1), age))}

    def out(c):
        t1 = F.coalesce(c("t_1"), F.lit(0)).cast("long")
        return {"t_1": t1, "y": t1,
                "t_2": F.coalesce(round_half_up(c("t_2"), 2), F.lit(0.0)),
                "t_3": F.coalesce(round_half_up(c("t_3"), 2), F.lit(0.0))}
    return aggs, out


def company_age(an: DataFrame, as_of) -> DataFrame:
    """Ego age ``t_1`` in days and mean ages of neighbour companies (hops 1-3, hop 1)."""
    return run_spec(an, company_age_spec(as_of))


def control_concentration_spec() -> AggSpec:
    person = F.col("is_person")
    aggs = {"x_1": F.max(F.when(person, F.col("out_degree"))),
            "y_1": F.avg(F.when(person, F.col("out_degree"))),
            "x_2": F.max(F.when(_company(), F.col("out_degree"))),
            "y_2": F.avg(F.when(_company(), F.col("out_degree"))),
            "z": _count(_company())}

    def out(c):
        x1 = F.coalesce(c("x_1"), F.lit(0)).cast("long")
        y1 = F.coalesce(round_half_up(c("y_1"), 2), F.lit(0.0))
        x2 = F.coalesce(c("x_2"), F.lit(0)).cast("long")
        y2 = F.coalesce(round_half_up(c("y_2"), 2), F.lit(0.0))
        r = (2 * (x1 + x2) + y1 + y2) / (2 * c("z") + 0.001)
        return {"x_1": x1, "y_1": y1, "x_2": x2, "y_2": y2, "z": c("z"), "r": round_half_up(r, 2)}
    return aggs, out


def control_concentration(an: DataFrame) -> DataFrame:
    """Largest and mean out-degree of persons and of companies, and ratio ``r``."""
    return run_spec(an, control_concentration_spec())


def expansion_path_spec() -> AggSpec:
    hop = F.col("hop")
    aggs = {}
    for d in (1, 2, 3):
        at = hop == d
        aggs[f"x_{d}"] = _count(at & _company())
        aggs[f"y_{d}"] = _count(at & F.col("is_person"))
        aggs[f"v_{d}"] = _count(at & _company() & F.col("is_state_owned"))
        aggs[f"w_{d}"] = _count(at & _company() & F.col("listed"))

    def out(c):
        terms = []
        for d in (1, 2, 3):
            xs = sum((c(f"x_{k}") for k in range(1, d + 1)), F.lit(0))
            ys = sum((c(f"y_{k}") for k in range(1, d + 1)), F.lit(0))
            terms.append(safe_ratio(ys, xs) / d)
        r = F.when(c("x_1") == 0, F.lit(0.0)).otherwise(
            round_half_up(terms[0] + terms[1] + terms[2], 2))
        fields = {f"{p}_{d}": c(f"{p}_{d}") for p in "xyvw" for d in (1, 2, 3)}
        fields["r"] = r
        return fields
    return aggs, out


def expansion_path(an: DataFrame) -> DataFrame:
    """Per hop 1-3: companies, persons, state-owned and listed companies; ratio ``r``."""
    return run_spec(an, expansion_path_spec())


def investment_balance(an: DataFrame, edges: DataFrame) -> DataFrame:
    """Companies the ego invests in ``x``, companies investing in it ``y``, ``r = x - y``."""
    inv = edges.where(F.col("is_invest"))
    comp = an.where(_company()).select("ego", "node")
    out_ = (inv.where(F.col("src") == F.col("ego")).select("ego", F.col("dst").alias("node"))
            .join(comp, ["ego", "node"], "left_semi").distinct()
            .groupBy("ego").agg(F.count(F.lit(1)).alias("x")))
    in_ = (inv.where(F.col("dst") == F.col("ego")).select("ego", F.col("src").alias("node"))
           .join(comp, ["ego", "node"], "left_semi").distinct()
           .groupBy("ego").agg(F.count(F.lit(1)).alias("y")))
    out = _zero_fill(ego_list(an), out_.join(in_, "ego", "full"), {"x": 0, "y": 0})
    return out.select("ego", F.col("x").cast("long"), F.col("y").cast("long"),
                      (F.col("x") - F.col("y")).cast("long").alias("r"))


def structure_depth_spec() -> AggSpec:
    aggs = {f"x_{d}": _count(F.col("hop") == d) for d in (1, 2, 3)}

    def out(c):
        x1, x2, x3 = c("x_1"), c("x_2"), c("x_3")
        y2 = safe_ratio(x2, x1 + x2)
        y3 = safe_ratio(x3, x1 + x2 + x3)
        return {"x_1": x1, "x_2": x2, "x_3": x3, "y_2": y2, "y_3": y3, "z": y2 / 2 + y3 / 3}
    return aggs, out


def structure_depth(an: DataFrame) -> DataFrame:
    """Nodes per hop and the depth ratio ``z = y_2/2 + y_3/3``."""
    return run_spec(an, structure_depth_spec())


def risky_scope_exposure_spec() -> AggSpec:
    aggs = {}
    for d in (1, 2, 3):
        at = (F.col("hop") == d) & _company()
        aggs[f"x_{d}"] = _count(at & (F.col("scope_class") == "k_2"))
        aggs[f"y_{d}"] = _count(at & (F.col("scope_class") == "k_1"))
        aggs[f"z_{d}"] = _count(at & F.col("in_cohort"))

    def out(c):
        g = sum(((c(f"x_{d}") + c(f"y_{d}")) / d for d in (1, 2, 3)), F.lit(0.0))
        fields = {f"{p}_{d}": c(f"{p}_{d}") for p in "xyz" for d in (1, 2, 3)}
        fields["g"] = round_half_up(g, 2)
        return fields
    return aggs, out


def risky_scope_exposure(an: DataFrame) -> DataFrame:
    """Per hop 1-3: companies of scope class k_2 and k_1, and cohort members; weighted ``g``."""
    return run_spec(an, risky_scope_exposure_spec())


def address_concentration(an: DataFrame, min_length: int = 21) -> DataFrame:
    """Largest group of companies at one long address, minus one."""
    groups = (an.where(_company() & (F.length("address") >= min_length))
              .groupBy("ego", "address").agg(F.count(F.lit(1)).alias("k"))
              .groupBy("ego").agg((F.max("k") - 1).alias("n")))
    out = _zero_fill(ego_list(an), groups, {"n": 0})
    return out.select("ego", F.col("n").cast("long"), F.col("n").cast("long").alias("y"))


def affiliated_names(an: DataFrame, trade_names: DataFrame) -> DataFrame:
    """Other ego-graph companies whose name contains a bigram of the ego's trade name."""
    ego_bigrams = trade_names.select(F.col("company_id").alias("ego"),
                                     bigrams(F.col("trade_name")).alias("grams"))
    name = F.coalesce(F.col("company_name"), F.col("name"))
    cands = an.where(_company() & (F.col("node") != F.col("ego"))).select("ego", name.alias("nm"))
    hits = (cands.join(ego_bigrams, "ego")
            .where(F.exists("grams", lambda g: F.instr(F.col("nm"), g) > 0))
            .groupBy("ego").agg(F.count(F.lit(1)).alias("d")))
    out = _zero_fill(ego_list(an), hits, {"d": 0})
    return out.select("ego", F.col("d").cast("long"), F.col("d").cast("long").alias("z"))


def blacklist_exposure_spec() -> AggSpec:
    aggs = {}
    for d in (1, 2, 3):
        at = (F.col("hop") == d) & _company()
        aggs[f"b_{d}"] = _count(at & F.col("is_blacklisted"))
        aggs[f"d_{d}"] = _count(at & F.col("address_match"))

    def out(c):
        fields = {f"{p}_{d}": c(f"{p}_{d}") for p in "bd" for d in (1, 2, 3)}
        fields["y"] = (c("b_1") + c("b_2") / 2 + c("b_3") / 3).cast("double")
        return fields
    return aggs, out


def blacklist_exposure(an: DataFrame) -> DataFrame:
    """Blacklisted and same-address-as-blacklisted companies per hop; weighted ``y``."""
    return run_spec(an, blacklist_exposure_spec())


def _hop_value(counter: str) -> Column:
    """A company node's value of one hop-evidence counter (0 for persons)."""
    if counter == "revoked":
        v = flag_int(F.coalesce(F.col("revoked"), F.lit(False)))
    else:
        v = F.coalesce(F.col(counter), F.lit(0))
    return F.when(_company(), v).otherwise(F.lit(0)).cast("long")


def exposure_specs() -> dict[int, AggSpec]:
    """Groups 10-14 (hop-decayed exposures) straight from the attributed nodes.

    Per hop, a total sums the counter over the hop's companies and a company
    count counts the companies whose counter is non-zero; each group decays
    its per-hop sum, as :func:`exposure_scores` does from :func:`hop_evidence`.
    """
    def total(counter: str, h: int) -> Column:
        return F.sum(F.when(F.col("hop") == h, _hop_value(counter)).otherwise(F.lit(0)))

    def companies(counter: str, h: int) -> Column:
        return F.count_if((F.col("hop") == h) & (_hop_value(counter) != 0))

    lit_kinds = ["hearings", "judgments", "court_notices", "lending_cases", "fraud_judgments"]
    per_hop = {
        10: lambda h: sum((total(k, h) + companies(k, h) for k in lit_kinds), F.lit(0)),
        11: lambda h: total("penalties", h) + companies("penalties", h),
        12: lambda h: total("enforcements", h) + 2 * total("defaults", h),
        13: lambda h: total("abnormal", h) + 2 * total("revoked", h),
        14: lambda h: total("regulator_penalties", h),
    }
    specs = {}
    for n, f in per_hop.items():
        aggs = {f"h_{h}": f(h) for h in range(4)}
        specs[n] = (aggs, lambda c: {"z": decay([c(f"h_{h}") for h in range(4)])})
    return specs


def own_activity_specs() -> dict[int, AggSpec]:
    """Groups 4, 9 and 18 (the ego's own filings, bids and branches) from its hop-0 row."""
    def own(counter: str) -> Column:
        return F.max(F.when(F.col("node") == F.col("ego"),
                            F.coalesce(F.col(counter), F.lit(0)))).cast("long")

    def filled(c, name):
        return F.coalesce(c(name), F.lit(0)).cast("long")

    ip = ({"k_1": own("patents"), "k_2": own("trademarks")},
          lambda c: {"k_1": filled(c, "k_1"), "k_2": filled(c, "k_2"),
                     "k": filled(c, "k_1") + filled(c, "k_2")})
    bids = ({"n_1": own("tenders"), "n_2": own("awards")},
            lambda c: {"n_1": filled(c, "n_1"), "n_2": filled(c, "n_2"),
                       "n": filled(c, "n_1") + filled(c, "n_2")})
    branches = ({"d": own("branches")},
                lambda c: {"d": filled(c, "d"), "z": filled(c, "d")})
    return {4: ip, 9: bids, 18: branches}


def backer_spec() -> AggSpec:
    """Group 3 from the nodes' backer class (NULL when the node is no backer)."""
    cls = F.col("backer_class")
    cw = F.element_at(F.array(*[F.lit(v) for v in BACKER_CLASS_WEIGHTS]), cls + 1)
    hw = F.element_at(F.array(*[F.lit(v) for v in BACKER_HOP_WEIGHTS]), F.col("hop") + 1)
    aggs = {f"x_{k}": _count(cls == k) for k in range(4)}
    aggs["s"] = F.sum(F.when(cls.isNotNull(), cw * hw))

    def out(c):
        fields = {f"x_{k}": c(f"x_{k}") for k in range(4)}
        fields["z"] = 30.0 + F.greatest(F.lit(-30.0), F.coalesce(c("s"), F.lit(0.0)))
        return fields
    return aggs, out


def node_feature_groups(an: DataFrame, as_of) -> DataFrame:
    """Feature groups 3, 4, 8, 9, 10-16 and 18-20, 23 of every ego in one grouped pass.

    Columns are ``f{group}_{field}``; each value equals the group's own job.
    ``an`` must carry the ego's counters, backer class, scope class and list
    flags (the attributed node table).
    """
    specs = {3: backer_spec(), 8: company_age_spec(as_of), 15: control_concentration_spec(),
             16: expansion_path_spec(), 19: structure_depth_spec(),
             20: risky_scope_exposure_spec(), 23: blacklist_exposure_spec(),
             **exposure_specs(), **own_activity_specs()}
    aggs = [v.alias(f"_f{n}_{k}") for n, (a, _) in specs.items() for k, v in a.items()]
    g = an.groupBy("ego").agg(*aggs)
    outs = []
    for n, (_, out) in specs.items():
        fields = out(lambda name, n=n: F.col(f"_f{n}_{name}"))
        outs += [v.alias(f"f{n}_{k}") for k, v in fields.items()]
    return g.select("ego", *outs)


def _burst_counts(an: DataFrame, edges: DataFrame, branch_names: DataFrame | None) -> DataFrame:
    comp = an.where(_company()).select("ego", "node", "hop", "esdate",
                                    F.coalesce("company_name", "name").alias("nm"))
    s = comp.select("ego", F.col("node").alias("src"), F.col("hop").alias("s_hop"))
    t = comp.select("ego", F.col("node").alias("dst"), F.col("hop").alias("t_hop"),
                    "esdate", F.trim("nm").alias("t_name"))
    pairs = (edges.where(F.col("is_invest")).select("ego", "src", "dst")
             .join(s, ["ego", "src"]).join(t, ["ego", "dst"])
             .where((F.col("s_hop") == F.col("t_hop")) & F.col("esdate").isNotNull()))
    if branch_names is not None:
        pairs = pairs.join(branch_names.withColumnRenamed("branch_name", "t_name"),
                           "t_name", "left_semi")
    day = F.datediff(F.col("esdate"), F.lit("1970-01-01").cast("date"))
    # One row per founding day first, so that the window of an investor with any number
    # of investees has no more rows than there are days.
    days = (pairs.select("ego", "src", F.col("s_hop").alias("hop"), day.alias("day"))
            .groupBy("ego", "src", "hop", "day").agg(F.count(F.lit(1)).alias("n")))
    w = (Window.partitionBy("ego", "src").orderBy("day")
         .rangeBetween(0, BURST_WINDOW_DAYS - 1))
    counted = days.withColumn("k", F.sum("n").over(w))
    best = counted.groupBy("ego").agg(*[
        F.max(F.when((F.col("hop") == d) & (F.col("k") >= 2), F.col("k"))).alias(f"x_{d}")
        for d in range(4)])
    out = _zero_fill(ego_list(an), best, {f"x_{d}": 0 for d in range(4)})
    return out.select("ego", *[F.col(f"x_{d}").cast("long") for d in range(4)])


def incorporation_burst(an: DataFrame, edges: DataFrame) -> DataFrame:
    """Most investees of one investor founded within 180 days, per hop; ``z = 15 decay / w``."""
    x = _burst_counts(an, edges, None)
    w = an.groupBy("ego").agg(_count(_company()).alias("w"))
    out = x.join(w, "ego")
    dec = decay([F.col(f"x_{d}") for d in range(4)])
    return out.select("ego", "x_0", "x_1", "x_2", "x_3", "w",
                      (15 * dec / F.col("w")).alias("z"))


def branch_burst(an: DataFrame, edges: DataFrame, branch_names: DataFrame) -> DataFrame:
    """The incorporation burst counted only over investees that are registered branches."""
    return _burst_counts(an, edges, branch_names)


def branch_names(events: DataFrame) -> DataFrame:
    """Distinct trimmed branch names from the evidence feed's branch rows."""
    return (events.where(F.col("kind") == "branch")
            .select(F.trim("branch_name").alias("branch_name"))
            .where(F.col("branch_name").isNotNull()).distinct())
