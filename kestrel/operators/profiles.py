"""Neighbourhood profiles of every company with link rows.

These run on the registry-wide ego graphs (every ego in the link table, hub
egos set aside). Distances are cumulative: "within k" is hop 1..k, and the
ego itself is excluded unless a measure says otherwise.

Design:

* Everything a profile needs to know about a company (its risk marks,
  province, address, litigant status) is one row in a fact table, built as
  a union of keyed rows and one aggregate, not a chain of joins.
* The node table is joined to the facts once, on the node id. A company that
  sits in many neighbourhoods is a skewed join key; adaptive execution
  splits it.
* Each profile is then one grouped pass keyed by ego. Because the node table
  holds each (ego, node) once, conditional counts are distinct counts without
  a distinct aggregate. The ego's own hop-0 row is always present, so every
  ego gets its row even when nothing in its graph is marked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import bigrams
from kestrel.operators.graph import EgoGraph, with_ends
from kestrel.session import write_stage

HOPS = (1, 2, 3)

# Risk marks of a company node, in report order.
MARKS = [
    "hearings", "judgments", "court_notices", "lending_cases", "penalties", "enforcements",
    "defaults", "abnormal", "changes", "blacklisted", "high_tier", "in_cohort", "revoked",
]
_COUNTER_MARKS = MARKS[:8]

# Counters reported per neighbour node in the detail groups.
DETAIL_COUNTERS = ["hearings", "judgments", "court_notices", "penalties", "enforcements",
                   "defaults", "abnormal"]

# Most nodes in one row of the detail view; larger groups span several rows.
DETAIL_NODES_PER_ROW = 10_000

# Neighbour groups of the detail view; "all" covers hop 1 only.
DETAIL_GROUPS = ["all", "blacklisted", "high_tier", "in_cohort", "similar_name",
                 "same_address", "revoked"]

# The ego's own evidence counters reported in its profile.
OWN_COUNTERS = ["hearings", "judgments", "court_notices", "lending_cases", "penalties",
                "enforcements", "defaults", "abnormal"]


def company_facts(registry: DataFrame, counters: DataFrame, changes: DataFrame,
                  blacklisted: DataFrame, high_tier: DataFrame, cohort: DataFrame) -> DataFrame:
    """One row per company id: the 13 marks, province, address, litigant and registered flag.

    ``changes`` is the change histogram (any row marks the company);
    ``blacklisted``, ``high_tier`` and ``cohort`` are id lists. Built as a
    union of keyed rows and one aggregate on the id.
    """
    def keyed(df: DataFrame, **cols: Column) -> DataFrame:
        return df.select("company_id", *[c.alias(n) for n, c in cols.items()])

    parts = [
        keyed(counters, **{m: F.col(m) > 0 for m in _COUNTER_MARKS},
              litigant=(F.col("hearings") + F.col("judgments") + F.col("court_notices")) > 0),
        keyed(changes, changes=F.lit(True)),
        keyed(blacklisted, blacklisted=F.lit(True)),
        keyed(high_tier, high_tier=F.lit(True)),
        keyed(cohort, in_cohort=F.lit(True)),
        keyed(registry, revoked=F.col("revoked"), province=F.col("company_province"),
              address=F.col("address"), registered=F.lit(True)),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p, allowMissingColumns=True)
    return rows.groupBy("company_id").agg(
        *[F.coalesce(F.bool_or(m), F.lit(False)).alias(m) for m in MARKS],
        F.coalesce(F.bool_or("litigant"), F.lit(False)).alias("litigant"),
        F.coalesce(F.bool_or("registered"), F.lit(False)).alias("registered"),
        F.max("province").alias("province"),
        F.max("address").alias("address"))


def profile_nodes(nodes: DataFrame, facts: DataFrame, sizes: DataFrame | None = None,
                  trade_names: DataFrame | None = None) -> DataFrame:
    """Nodes of the ego graphs with the facts of company nodes and what is known of the ego.

    Persons carry no facts (all marks false). ``ego_address`` is the trimmed
    registry address of the ego, NULL when missing or empty. With ``sizes``
    (``ego, rows``), ``ego_rows`` is the ego's number of link rows, NULL when it
    has none. Profiles choose their egos by these columns, without another join.
    With ``trade_names``, the nodes have ``similar_name`` as in :func:`with_similar_names`.
    """
    f = facts.drop("registered").withColumnRenamed("company_id", "node")
    with_facts = nodes.join(f, "node", "left")
    person = F.col("is_person")
    marks = [F.when(person, F.lit(False)).otherwise(F.coalesce(F.col(m), F.lit(False))).alias(m)
             for m in MARKS + ["litigant"]]
    out = with_facts.select(
        "ego", "node", "hop", "is_person", "name", "out_degree", *marks,
        F.when(person, F.lit(None)).otherwise(F.col("province")).alias("province"),
        F.when(person, F.lit(None)).otherwise(F.col("address")).alias("address"))
    own = facts.select(F.col("company_id").alias("ego"), F.col("address").alias("ego_address"),
                       F.col("registered").alias("ego_registered"))
    if sizes is not None:
        own = own.join(sizes.select("ego", F.col("rows").alias("ego_rows")), "ego", "full")
    if trade_names is None:
        return out.join(own, "ego", "left")
    return _mark_similar_names(out.join(own.join(_name_runs(trade_names), "ego", "full"), "ego", "left"))


def _within(k: int) -> Column:
    return F.col("hop").between(1, k)


def _count(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def _long_by_k(wide: DataFrame, value: str, extra: list[str] = ()) -> DataFrame:
    """Unpivot ``{value}_{k}`` columns to rows ``(ego, *extra, k, value)``."""
    return wide.select("ego", *extra, F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col(f"{value}_{k}").alias(value)) for k in HOPS
    ])).alias("x")).select("ego", *extra, "x.k", f"x.{value}")


def neighbour_flag_counts(pn: DataFrame) -> DataFrame:
    """``ego, k, mark, companies``: company nodes within k having each mark."""
    company = ~F.col("is_person")
    aggs = [_count(company & _within(k) & F.col(m)).alias(f"{m}__{k}") for m in MARKS for k in HOPS]
    wide = pn.groupBy("ego").agg(*aggs)
    return wide.select("ego", F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.lit(m).alias("mark"), F.col(f"{m}__{k}").alias("companies"))
        for k in HOPS for m in MARKS])).alias("x")).select(
        "ego", F.col("x.k").cast("int").alias("k"), "x.mark", "x.companies")


def litigant_neighbours(pn: DataFrame) -> DataFrame:
    """``ego, k, litigants``: nodes within k with any hearing, notice or judgment."""
    wide = pn.groupBy("ego").agg(*[_count(_within(k) & F.col("litigant")).alias(f"litigants_{k}")
                                   for k in HOPS])
    return _long_by_k(wide, "litigants").select("ego", F.col("k").cast("int"), "litigants")


def _same_address(k: int) -> Column:
    return (_within(k) & ~F.col("is_person") & F.col("name").isNotNull()
            & F.col("ego_address").isNotNull() & (F.col("address") == F.col("ego_address")))


def same_address_neighbours(pn: DataFrame) -> DataFrame:
    """``ego, k, same_address``: named company nodes within k at the ego's address."""
    wide = pn.groupBy("ego").agg(*[_count(_same_address(k)).alias(f"same_address_{k}")
                                   for k in HOPS])
    return _long_by_k(wide, "same_address").select("ego", F.col("k").cast("int"), "same_address")


def _name_runs(trade_names: DataFrame) -> DataFrame:
    """``ego, runs``: the two-character runs of each ego's trade name."""
    return (trade_names.select(F.col("company_id").alias("ego"), bigrams(F.col("trade_name")).alias("runs"))
            .groupBy("ego").agg(F.flatten(F.collect_set("runs")).alias("runs")))


def _mark_similar_names(nodes: DataFrame) -> DataFrame:
    similar = _within(3) & F.exists("runs", lambda run: F.instr(F.trim("name"), run) > 0)
    return nodes.withColumn("similar_name", F.coalesce(similar, F.lit(False))).drop("runs")


def with_similar_names(pn: DataFrame, trade_names: DataFrame) -> DataFrame:
    """The nodes with ``similar_name``: within 3 hops (persons included), and named with a
    two-character run of the ego's trade name.

    Each ego's few runs go to its nodes, so the runs of the nodes' names are never shuffled.
    Nodes that have the mark already stay as they are.
    """
    if "similar_name" in pn.columns:
        return pn
    return _mark_similar_names(pn.join(_name_runs(trade_names), "ego", "left"))


def similar_name_neighbours(pn: DataFrame, trade_names: DataFrame) -> DataFrame:
    """``ego, k, similar_names``: nodes within k, persons included, whose name
    contains a bigram of the ego's trade name."""
    flagged = with_similar_names(pn, trade_names)
    wide = flagged.groupBy("ego").agg(*[_count(_within(k) & F.col("similar_name"))
                                        .alias(f"similar_names_{k}") for k in HOPS])
    return _long_by_k(wide, "similar_names").select("ego", F.col("k").cast("int"), "similar_names")


def top_provinces(pn: DataFrame, top: int = 3) -> DataFrame:
    """``ego, rank, province, companies``: the most common provinces among the
    ego and its company nodes within 3 hops; ties by province name."""
    comp = pn.where(~F.col("is_person") & F.col("hop").between(0, 3)
                    & F.col("province").isNotNull())
    counted = comp.groupBy("ego", "province").agg(F.count(F.lit(1)).alias("companies"))
    w = Window.partitionBy("ego").orderBy(F.col("companies").desc(), F.col("province"))
    return (counted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("ego", F.col("rank").cast("int"), "province", "companies"))


def risky_counts(nodes: DataFrame, high_tier: DataFrame, blacklisted: DataFrame) -> DataFrame:
    """``ego, high_nodes, black_nodes``: distinct high-tier and blacklisted nodes
    of each ego graph, the ego itself included."""
    flags = (high_tier.select("company_id", F.lit(True).alias("high"))
             .unionByName(blacklisted.select("company_id", F.lit(True).alias("black")),
                          allowMissingColumns=True)
             .groupBy(F.col("company_id").alias("node"))
             .agg(F.bool_or("high").alias("high"), F.bool_or("black").alias("black")))
    j = nodes.select("ego", "node").join(flags, "node", "left")
    return j.groupBy("ego").agg(_count(F.col("high")).alias("high_nodes"),
                                _count(F.col("black")).alias("black_nodes"))


def neighbour_measures(pn: DataFrame, trade_names: DataFrame, counters: DataFrame,
                       risky: DataFrame) -> DataFrame:
    """``ego, group, node, measures`` for each neighbour and each group it is in.

    Groups: all (hop 1 only), blacklisted, high_tier, in_cohort,
    similar_name, same_address and revoked (within 3 hops). Measures: seven
    evidence counters, out-degree, and the node's own high-tier and
    blacklisted neighbour counts.
    """
    flagged = with_similar_names(pn, trade_names)
    member = {
        "all": F.col("hop") == 1,
        "blacklisted": _within(3) & F.col("blacklisted"),
        "high_tier": _within(3) & F.col("high_tier"),
        "in_cohort": _within(3) & F.col("in_cohort"),
        "similar_name": _within(3) & F.col("similar_name"),
        "same_address": _same_address(3),
        "revoked": _within(3) & F.col("revoked"),
    }
    groups = F.filter(F.array(*[F.when(cond, F.lit(g)) for g, cond in member.items()]),
                      lambda x: x.isNotNull())
    rows = flagged.select("ego", "node", "out_degree", F.explode(groups).alias("group"))
    c = counters.select(F.col("company_id").alias("node"), *DETAIL_COUNTERS)
    r = risky.select(F.col("ego").alias("node"), "high_nodes", "black_nodes")
    measured = rows.join(c, "node", "left").join(r, "node", "left")
    measures = F.struct(*[F.coalesce(F.col(x), F.lit(0)).cast("long").alias(x)
                          for x in DETAIL_COUNTERS + ["out_degree", "high_nodes", "black_nodes"]])
    return measured.select("ego", "group", "node", measures.alias("measures"))


def nest_in_parts(measured: DataFrame, per_row: int = DETAIL_NODES_PER_ROW) -> DataFrame:
    """``ego, group, part, nodes, details``: maps from node to measures of at most ``per_row`` nodes.

    A group within the bound is one row, part 0. A larger one is dealt by a hash
    of the node into a power of two of buckets, about half full, so no task holds
    a hub's whole group, and a node keeps its bucket until the group doubles. A
    bucket that is over the bound by chance is cut in node order. ``nodes``
    counts the entries of the row; the parts of a group share no node.
    """
    large = (measured.groupBy("ego", "group").agg(F.count(F.lit(1)).alias("size"))
             .where(F.col("size") > per_row)
             .select("ego", "group",
                     F.pow(F.lit(2), F.ceil(F.log2(2 * F.col("size") / per_row))).cast("long").alias("buckets")))
    dealt = (measured.join(large, ["ego", "group"], "left")
             .withColumn("buckets", F.coalesce("buckets", F.lit(1)))
             .withColumn("bucket", F.pmod(F.xxhash64("node"), F.col("buckets"))))
    place = F.row_number().over(Window.partitionBy("ego", "group", "bucket").orderBy("node"))
    cut = dealt.withColumn("cut", F.floor((place - 1) / per_row))
    return (cut.groupBy("ego", "group", "bucket", "cut")
            .agg(F.first("buckets").alias("buckets"), F.count(F.lit(1)).alias("nodes"),
                 F.map_from_entries(F.array_sort(F.collect_list(F.struct("node", "measures"))))
                 .alias("details"))
            .select("ego", "group", (F.col("bucket") + F.col("cut") * F.col("buckets")).alias("part"),
                    "nodes", "details"))


def neighbour_details(pn: DataFrame, trade_names: DataFrame, counters: DataFrame,
                      risky: DataFrame, per_row: int = DETAIL_NODES_PER_ROW) -> DataFrame:
    """Per ego and group, maps from neighbour node to its ten measures, in parts of bounded size."""
    # Read twice: to size the groups and to fill their rows.
    return nest_in_parts(write_stage(neighbour_measures(pn, trade_names, counters, risky)), per_row)


def own_profile(pn: DataFrame, counters: DataFrame, change_histogram: DataFrame) -> DataFrame:
    """The ego's own values: eight counters, lawsuit total, out-degree, change
    total and five change classes (first match wins)."""
    from kestrel.functions.vocab import CHANGE_CLASSES
    slugs = ["legal_rep", "shareholder", "capital", "executive", "scope"]
    # Changes matching none of the five classes count only in the total.
    item = F.col("change_item")
    cls = F.lit("other")
    for word, slug in reversed(list(zip(CHANGE_CLASSES, slugs))):
        cls = F.when(item.contains(word), F.lit(slug)).otherwise(cls)
    ch = change_histogram.groupBy(F.col("company_id").alias("ego")).agg(
        F.sum("n").cast("long").alias("own_changes"),
        *[F.coalesce(F.sum(F.when(cls == s, F.col("n"))), F.lit(0)).cast("long")
          .alias(f"own_changes_{s}") for s in slugs])
    own = counters.select(F.col("company_id").alias("ego"),
                          *[F.col(c).alias(f"own_{c}") for c in OWN_COUNTERS])
    egos = pn.where(F.col("hop") == 0).select("ego", F.col("out_degree").alias("own_out_degree"))
    out = egos.join(own, "ego", "left").join(ch, "ego", "left")
    cols = [f"own_{c}" for c in OWN_COUNTERS]
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    lawsuits = sum((F.coalesce(F.col(f"own_{c}"), F.lit(0)) for c in
                    ["hearings", "judgments", "court_notices"]), F.lit(0)).cast("long")
    change_cols = ["own_changes"] + [f"own_changes_{s}" for s in slugs]
    return out.select("ego", *filled, lawsuits.alias("own_lawsuits"), "own_out_degree",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in change_cols])


def company_profiles(pn: DataFrame, trade_names: DataFrame, counters: DataFrame,
                     change_histogram: DataFrame) -> DataFrame:
    """One flat 72-field profile per ego (plus the ego id).

    39 mark counts (13 marks within 1, 2, 3 hops), 16 own values, litigant,
    similar-name and same-address counts within 1, 2, 3 hops (9), and the
    three top provinces with their company counts (6), and the number of
    company and person nodes within 3 hops (2). Computed in one grouped pass
    over the flagged nodes plus small per-ego joins.
    """
    flagged = with_similar_names(pn, trade_names)
    company = ~F.col("is_person")
    aggs = [_count(company & _within(k) & F.col(m)).alias(f"{m}_within_{k}")
            for m in MARKS for k in HOPS]
    aggs += [_count(_within(k) & F.col("litigant")).alias(f"litigants_within_{k}") for k in HOPS]
    aggs += [_count(_within(k) & F.col("similar_name")).alias(f"similar_names_within_{k}")
             for k in HOPS]
    aggs += [_count(_same_address(k)).alias(f"same_address_within_{k}") for k in HOPS]
    aggs += [_count(company & _within(3)).alias("companies_within_3"),
             _count(F.col("is_person") & _within(3)).alias("persons_within_3")]
    wide = flagged.groupBy("ego").agg(*aggs)
    tops = top_provinces(pn)
    prov = tops.groupBy("ego").agg(
        *[F.max(F.when(F.col("rank") == r, F.col("province"))).alias(f"province_{r}") for r in (1, 2, 3)],
        *[F.max(F.when(F.col("rank") == r, F.col("companies"))).alias(f"province_{r}_companies")
          for r in (1, 2, 3)])
    own = own_profile(pn, counters, change_histogram)
    return wide.join(own, "ego", "left").join(prov, "ego", "left")


def registry_graph_edges(graph: EgoGraph, registry: DataFrame, facts: DataFrame) -> DataFrame:
    """Edges of each registered company's neighbourhood with the facts of both ends.

    A company without links keeps one row with nothing but its id. Persons have
    false flags and no province. The facts are joined to the nodes, of which
    there are fewer than ends of edges.
    """
    flags = ["blacklisted", "high_tier", "in_cohort", "revoked"]
    person = F.col("is_person")
    ends = graph.ends.join(facts.select(F.col("company_id").alias("node"), *flags, "province"), "node", "left").select(
        "ego", "node", "hop", "is_person", *[(F.coalesce(c, F.lit(False)) & ~person).alias(c) for c in flags],
        F.when(~person, F.col("province")).alias("province"))
    registered = registry.select(F.col("company_id").alias("ego"))
    linked = with_ends(graph.pairs.join(registered, "ego", "left_semi"), ends)
    columns = ["ego", "src", "dst", "src_hop", "dst_hop", "src_is_person", "dst_is_person", "is_invest",
               *[f"{end}_{c}" for end in ("src", "dst") for c in [*flags, "province"]]]
    return linked.unionByName(registered.join(graph.sizes, "ego", "left_anti"), allowMissingColumns=True).select(*columns)


def registry_graph(nodes: DataFrame, facts: DataFrame) -> DataFrame:
    """Attributed nodes of every registered company's graph: hop, person flag,
    out-degree and the blacklisted, high-tier, in-cohort and revoked flags.

    This is the node side that the profile jobs read; the edges have their own table.
    """
    f = facts.select(F.col("company_id").alias("node"), "blacklisted", "high_tier",
                     "in_cohort", "revoked", "province", "address")
    j = nodes.join(f, "node", "left")
    person = F.col("is_person")
    return j.select("ego", "node", "hop", "is_person", "name", "out_degree",
                    *[F.when(person, F.lit(False)).otherwise(F.coalesce(F.col(c), F.lit(False)))
                      .alias(c) for c in ["blacklisted", "high_tier", "in_cohort", "revoked"]],
                    "province", "address")
