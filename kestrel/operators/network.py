"""Jobs on the whole ownership network, across the neighbourhoods that the link rows come in.

Nodes get 64-bit numbers in the text order of their ids, so links take 16
bytes and comparing numbers compares ids. Iterative jobs write each round to
the shared folder, so a lost executor repeats at most one round. Sums and
minima over a node's neighbours are combined before the shuffle, which spreads
the links of a hub over all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import clean_id
from kestrel.session import write_stage

#: Share of the risk that a node takes from its neighbours' mean.
NEIGHBOUR_SHARE = 0.5
#: Largest error of a settled value, as a share of it. Half of what users are promised.
TOLERANCE = 0.005


@dataclass
class Network:
    """Numbered nodes (id, node, is_person) and the distinct pairs of neighbours (a, b), each in both directions."""

    nodes: DataFrame
    neighbours: DataFrame


def number_nodes(nodes: DataFrame) -> DataFrame:
    """Adds `id`, numbers in the text order of `node`."""
    return write_stage(nodes.orderBy("node").withColumn("id", F.monotonically_increasing_id()))


def whole_network(links: DataFrame) -> Network:
    """The undirected network of all link rows, whatever their ego, hop and relation."""
    ends = links.select(F.trim("source_id").alias("a"), F.trim("destination_id").alias("b"),
                        (F.col("source_isperson") == 1).alias("a_person"), (F.col("destination_isperson") == 1).alias("b_person"))
    both = F.array(F.struct(F.col("a").alias("node"), F.col("a_person").alias("person")),
                   F.struct(F.col("b").alias("node"), F.col("b_person").alias("person")))
    nodes = number_nodes(ends.select(F.explode(both).alias("end")).groupBy("end.node")
                         .agg(F.bool_or("end.person").alias("is_person")))
    pairs = ends.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    numbered = _numbered(pairs, nodes)
    return Network(nodes, write_stage(numbered.unionByName(numbered.select(F.col("b").alias("a"), F.col("a").alias("b")))))


def _numbered(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of node ids as pairs of numbers."""
    for end in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(end), F.col("id").alias(f"{end}_number")), end)
    return pairs.select(F.col("a_number").alias("a"), F.col("b_number").alias("b"))


def risk_propagation(network: Network, own_risk: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Spread published risk (company_id, own_risk) over the network until it settles.

    A node's risk is half its own and half the mean of its neighbours' risk;
    unrated nodes have none of their own. Nodes without neighbours keep theirs.

    The solution is a sum of terms: risk that has come over 0, 1, 2, ... links.
    Once no node's term exceeds q times the one two links earlier, that holds
    for all later terms too, since each round is linear and has no negative
    weights. With q below 1, what is still to come is at most q / (1 - q) times
    a node's last two terms. The rounds end when that is within `tolerance` of
    every node's sum.
    """
    degrees = network.neighbours.groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    nodes = write_stage(network.nodes.join(own_risk.withColumnRenamed("company_id", "node"), "node", "left").join(degrees, "id", "left"))
    own = (1 - NEIGHBOUR_SHARE) * F.coalesce("own_risk", F.lit(0.0))
    state = nodes.where("degree > 0").select("id", "degree", own.alias("total"), F.lit(0.0).alias("before"), own.alias("last"))
    while True:
        heard = (network.neighbours.join(state.where("last > 0").select(F.col("id").alias("a"), F.col("last").alias("heard")), "a")
                 .select(F.col("b").alias("id"), "heard"))
        rounds = (state.unionByName(heard, allowMissingColumns=True).groupBy("id")
                  .agg(*[F.max(name).alias(name) for name in ("degree", "total", "before", "last")],
                       F.coalesce(F.sum("heard"), F.lit(0.0)).alias("heard"))
                  .withColumn("new", NEIGHBOUR_SHARE * F.col("heard") / F.col("degree")))
        growth = F.when(F.col("new") == 0, 0.0).when(F.col("before") == 0, float("inf")).otherwise(F.try_divide("new", "before"))
        state = write_stage(rounds.select("id", "degree", (F.col("total") + F.col("new")).alias("total"),
                                          F.col("last").alias("before"), F.col("new").alias("last"), growth.alias("growth")))
        recent = F.try_divide(F.col("before") + F.col("last"), F.col("total"))
        growth, recent = state.agg(F.coalesce(F.max("growth"), F.lit(0.0)), F.coalesce(F.max(recent), F.lit(0.0))).first()
        state = state.drop("growth")
        if growth < 1 and growth / (1 - growth) * recent <= tolerance:
            break
    return nodes.join(state.select("id", "total"), "id", "left").select(
        "node", "is_person", "own_risk", F.coalesce("total", "own_risk", F.lit(0.0)).alias("network_risk"))


def blacklist_paths(network: Network, cohort: DataFrame, blacklisted: DataFrame) -> DataFrame:
    """The shortest chain of links from each monitored company to a blacklisted one.

    One search starts from all blacklisted companies at once. Each node keeps
    the smallest neighbour that is one link nearer, so following these from a
    company gives the first of its shortest chains. Chains are only built for
    monitored companies.
    """
    black = blacklisted.select(F.col("company_id").alias("node")).distinct()
    level = write_stage(network.nodes.join(black, "node", "left_semi")
                        .select("id", F.lit(0).alias("hops"), F.lit(None).cast("long").alias("nearer")))
    levels = [level]
    while not levels[-1].isEmpty():
        step = (network.neighbours.join(levels[-1].select(F.col("id").alias("a")), "a")
                .groupBy(F.col("b").alias("id")).agg(F.min("a").alias("nearer")))
        # Neighbours of one level lie in the level before, the same or the next one.
        for earlier in levels[-2:]:
            step = step.join(earlier.select("id"), "id", "left_anti")
        levels.append(write_stage(step.select("id", F.lit(len(levels)).alias("hops"), "nearer")))
    reached = levels[0]
    for level in levels[1:-1]:
        reached = reached.unionByName(level)

    ids = network.nodes.select("id", "node")
    companies = cohort.select("company_id").join(ids.withColumnRenamed("node", "company_id"), "company_id", "left")
    chains = write_stage(companies.join(reached, "id", "left").select(
        "company_id", "hops", "nearer", F.array("company_id").alias("path")))
    done = [chains.where("nearer IS NULL")]
    for left in range(len(levels) - 2, 0, -1):
        here = (chains.where("nearer IS NOT NULL").select("company_id", "hops", F.col("nearer").alias("id"), "path")
                .join(ids, "id").join(reached.select("id", "nearer"), "id"))
        chains = write_stage(here.select("company_id", "hops", "nearer", F.concat("path", F.array("node")).alias("path")))
        done.append(chains.where("nearer IS NULL"))
    found = done[0]
    for chains in done[1:]:
        found = found.unionByName(chains)
    # A blacklisted company without links isn't in the network.
    itself = black.select(F.col("node").alias("company_id"), F.lit(True).alias("black"))
    hops = F.when(F.col("black"), 0).otherwise(F.col("hops"))
    return found.join(itself, "company_id", "left").select("company_id", hops.alias("hops"), F.when(hops.isNotNull(), F.col("path")).alias("path"))


def ownership_changes(links: DataFrame, earlier: DataFrame, cohort: DataFrame) -> DataFrame:
    """Links that appeared in or vanished from monitored companies' neighbourhoods between two archives.

    Only companies with rows in both are compared. `new_ends` counts the ends of
    a link that the other archive doesn't have in that neighbourhood.
    """
    egos = cohort.select(F.col("company_id").alias("ego"))
    sides = [rows.select(clean_id("ego_id").alias("ego"), F.trim("source_id").alias("source"), F.trim("destination_id").alias("destination"),
                         "relation_type", F.lit(side).alias("side")).join(egos, "ego", "left_semi")
             for side, rows in enumerate((links, earlier))]
    rows = sides[0].unionByName(sides[1])

    def one_side(keys: list[str], frame: DataFrame) -> DataFrame:
        return frame.groupBy(*keys).agg(F.min("side").alias("side"), F.max("side").alias("last")).where("side = last").drop("last")

    apart = one_side(["ego", "source", "destination", "relation_type"], rows)
    both = rows.groupBy("ego").agg(F.count_distinct("side").alias("sides")).where("sides = 2").select("ego")
    ends = one_side(["ego", "node"], rows.select("ego", "side", F.explode(F.array("source", "destination")).alias("node")))
    out = apart.join(both, "ego", "left_semi")
    for end in ("source", "destination"):
        known = ends.select("ego", F.col("node").alias(end), F.lit(1).alias(f"{end}_is_new"))
        out = out.join(known, ["ego", end], "left")
    newcomers = F.coalesce("source_is_new", F.lit(0)) + F.when(F.col("source") != F.col("destination"), F.coalesce("destination_is_new", F.lit(0))).otherwise(0)
    return out.select("ego", "source", "destination", "relation_type",
                      F.when(F.col("side") == 0, "added").otherwise("removed").alias("change"), newcomers.cast("int").alias("new_ends"))


def _spread(values: DataFrame, links: DataFrame, within: DataFrame | None = None) -> DataFrame:
    """Smallest value (id, value) that reaches each node along links (a, b), its own included.

    With `within` (id, group), values only pass to nodes whose group they equal.
    """
    values = write_stage(values)
    news = values
    while True:
        told = links.join(news.select(F.col("id").alias("a"), "value"), "a").select(F.col("b").alias("id"), "value")
        if within is not None:
            told = told.join(within, "id").where("value = group").select("id", "value")
        told = told.groupBy("id").agg(F.min("value").alias("told"))
        merged = write_stage(values.join(told, "id", "full").select(
            "id", F.least("value", "told").alias("value"), (F.col("value").isNull() | (F.col("told") < F.col("value"))).alias("is_new")))
        values, news = merged.select("id", "value"), merged.where("is_new")
        if news.isEmpty():
            return values


def circular_ownership(links: DataFrame) -> DataFrame:
    """Companies that own themselves through a circle of investments, grouped by circle.

    Companies that invest in none of the rest, or that none invests in, are set
    aside first. Then the smallest id that reaches a company marks it, and the
    marked companies from which that id's own company can be reached back form
    its group. These leave, and the rest is searched again until no links remain.
    """
    invest = links.where((F.col("relation_type") == "INVEST"))
    rows = links.select(F.trim("source_id").alias("a"), F.trim("destination_id").alias("b"), "source_isperson", "destination_isperson")
    persons = (rows.where("source_isperson = 1").select(F.col("a").alias("node"))
               .unionByName(rows.where("destination_isperson = 1").select(F.col("b").alias("node"))).distinct())
    pairs = invest.select(F.trim("source_id").alias("a"), F.trim("destination_id").alias("b")).where("a <> b").distinct()
    for end in ("a", "b"):
        pairs = pairs.join(persons.withColumnRenamed("node", end), end, "left_anti")
    pairs = write_stage(pairs)
    nodes = number_nodes(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    every = write_stage(_numbered(pairs, nodes))

    groups, left, before = [], every, -1
    while True:
        count = left.count()
        if not count:
            break
        if count != before:
            # Drop links whose end leads nowhere or whose start nothing leads to.
            before = count
            left = write_stage(left.join(left.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
                               .join(left.select(F.col("b").alias("a")).distinct(), "a", "left_semi").select("a", "b"))
            continue
        before = -1
        ids = left.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        marks = _spread(ids.withColumn("value", F.col("id")), left).withColumnRenamed("value", "group")
        backwards = left.select(F.col("b").alias("a"), F.col("a").alias("b"))
        members = _spread(marks.where("id = group").withColumnRenamed("group", "value"), backwards, marks)
        groups.append(members)
        left = write_stage(left.join(members.select(F.col("id").alias("a")), "a", "left_anti")
                           .join(members.select(F.col("id").alias("b")), "b", "left_anti").select("a", "b"))

    found = every.select(F.col("a").alias("id"), F.col("a").alias("value")).where("false")
    for members in groups:
        found = found.unionByName(members)
    sizes = found.groupBy("value").agg(F.count(F.lit(1)).alias("companies")).where("companies > 1")
    mutual = (every.join(every.select(F.col("b").alias("a"), F.col("a").alias("b")), ["a", "b"])
              .groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("mutual")))
    names = nodes.select("id", "node")
    return (found.join(sizes, "value").join(mutual, "id", "left").join(names, "id")
            .join(names.select(F.col("id").alias("value"), F.col("node").alias("group_id")), "value")
            .select(F.col("node").alias("company_id"), "group_id", "companies", F.coalesce("mutual", F.lit(0)).alias("mutual")))
