"""Ego graphs: each company's three-hop ownership neighbourhood as edge and node tables.

The neighbourhood rows arrive precomputed, one row per edge inside one ego's
neighbourhood (``firm_links``). This module collapses them to one edge per
``(ego, src, dst)``, sets aside hub egos whose neighbourhood is too large to
profile, lists every node with its hop and out-degree, and attaches company
attributes once per distinct company.

Scale notes:

* Collapsing and node listing aggregate on ``(ego, src, dst)`` and
  ``(ego, node)``, keys that spread a large ego over many partitions.
* The hub set has at most ``rows / cap`` entries. Hub filtering is an
  ego-keyed anti-join; adaptive execution broadcasts the hub set when its
  measured size is small and otherwise splits the skewed ego partitions.
* After hubs are removed, every remaining ego graph has fewer than ``cap``
  rows, which bounds any per-ego window downstream.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import clean_id
from kestrel.session import write_stage

DEFAULT_HUB_CAP = 20000
MAX_HOP = 3


def link_rows(links: DataFrame, egos: DataFrame | None = None, max_hop: int = MAX_HOP) -> DataFrame:
    """Neighbourhood rows with trimmed ids, both ends within ``max_hop``.

    ``egos`` (a ``company_id`` column) restricts the rows to those egos;
    ``None`` keeps every ego.
    """
    rows = (links
            .where((F.col("source_degree") <= max_hop) & (F.col("destination_degree") <= max_hop))
            .select(clean_id("ego_id").alias("ego"),
                    F.trim("source_id").alias("src"), F.trim("destination_id").alias("dst"),
                    F.col("source_degree").alias("src_degree"),
                    F.col("destination_degree").alias("dst_degree"),
                    (F.col("source_isperson") == 1).alias("src_person"),
                    (F.col("destination_isperson") == 1).alias("dst_person"),
                    "source_name", "destination_name",
                    (F.col("relation_type") == "INVEST").alias("invest"))
            .where(F.col("ego").isNotNull()))
    if egos is not None:
        rows = rows.join(egos.select(F.col("company_id").alias("ego")).distinct(), "ego", "left_semi")
    return rows


@dataclass
class EgoGraph:
    """Collapsed edges, node list and set-aside hubs of a set of egos."""

    edges: DataFrame   # ego, src, dst, src_hop, dst_hop, src_is_person, dst_is_person, is_invest
    nodes: DataFrame   # ego, node, hop, is_person, name, out_degree
    hubs: DataFrame    # ego, rows
    sizes: DataFrame   # ego, rows; every ego with rows
    pairs: DataFrame   # ego, src, dst, is_invest
    ends: DataFrame    # ego, node, hop, is_person, as the rows have them

    def without_hubs(self) -> "EgoGraph":
        """The same graph with the hubs' edges and nodes set aside."""
        hubs = self.hubs.select("ego")
        return replace(self, **{name: getattr(self, name).join(hubs, "ego", "left_anti")
                                for name in ("edges", "nodes", "sizes", "pairs", "ends")})


def _node_rows(links: DataFrame) -> DataFrame:
    return links.select("ego", F.explode(F.array(
        F.struct(F.col("src").alias("node"), F.col("src_degree").alias("degree"),
                 F.col("src_person").alias("person"), F.col("source_name").alias("name"), F.lit(1).alias("links")),
        F.struct(F.col("dst").alias("node"), F.col("dst_degree").alias("degree"),
                 F.col("dst_person").alias("person"), F.col("destination_name").alias("name"), F.lit(0).alias("links")),
    )).alias("n")).select("ego", "n.*")


def with_ends(pairs: DataFrame, ends: DataFrame) -> DataFrame:
    """Links with what ``ends`` (``ego, node, ...``) tells of both ends, as ``src_*`` and ``dst_*``."""
    out = pairs
    for end in ("src", "dst"):
        own = ends.select("ego", F.col("node").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in ends.columns if c not in ("ego", "node")])
        out = out.join(own, ["ego", end])
    return out


def build_ego_graph(rows: DataFrame, egos: DataFrame | None = None,
                    cap: int = DEFAULT_HUB_CAP, materialize: bool = True,
                    keep_hubs: bool = False, write_edges: bool = True) -> EgoGraph:
    """Collapse neighbourhood rows into ego graphs.

    Egos with ``cap`` or more rows (repeats included) are listed as hubs. Their
    edges and nodes are left out unless ``keep_hubs`` is set.

    ``rows`` come from :func:`link_rows`. ``egos`` (``company_id``) are the
    egos that must appear in the node table even without rows.

    Rows of one link are merged first, with what they tell of its ends, so each
    link gives two rows to the node table. A node's hop, name and out-degree come
    from one aggregate over them, without joins. Only edges need joins; clear ``write_edges`` where few jobs read
    them, and they are put together when asked for.
    """
    sizes = rows.groupBy("ego").agg(F.count(F.lit(1)).alias("rows"))
    if materialize:
        sizes = write_stage(sizes)
    hubs = sizes.where(F.col("rows") >= cap)
    kept = rows if keep_hubs else rows.join(hubs.select("ego"), "ego", "left_anti")

    links = kept.groupBy("ego", "src", "dst").agg(
        F.bool_or("invest").alias("is_invest"),
        *[F.min(c).alias(c) for c in ("src_degree", "dst_degree", "source_name", "destination_name")],
        *[F.bool_or(c).alias(c) for c in ("src_person", "dst_person")])
    pairs = links.select("ego", "src", "dst", "is_invest")
    seeds = sizes.select("ego")
    if egos is not None:
        seeds = seeds.unionByName(egos.select(F.col("company_id").alias("ego")))
    if not keep_hubs:
        seeds = seeds.join(hubs.select("ego"), "ego", "left_anti")
    listed = (_node_rows(links)
              .unionByName(seeds.select("ego", F.col("ego").alias("node")), allowMissingColumns=True))
    node_info = listed.groupBy("ego", "node").agg(
        F.min("degree").alias("degree"), F.bool_or("person").alias("person"), F.min("name").alias("name"),
        F.coalesce(F.sum("links"), F.lit(0)).cast("long").alias("out_degree"))
    if materialize:
        node_info = write_stage(node_info, "zstd")

    ends = node_info.select("ego", "node", F.col("degree").alias("hop"), F.col("person").alias("is_person"))
    edges = with_ends(pairs, ends).select("ego", "src", "dst", "src_hop", "dst_hop", "src_is_person", "dst_is_person", "is_invest")
    if materialize and write_edges:
        edges = write_stage(edges)
    is_ego = F.col("node") == F.col("ego")
    nodes = node_info.select(
        "ego", "node",
        F.when(is_ego, F.lit(0)).otherwise(F.col("degree")).cast("int").alias("hop"),
        F.when(is_ego, F.lit(False)).otherwise(F.coalesce("person", F.lit(False))).alias("is_person"),
        "name", "out_degree")
    return EgoGraph(edges=edges, nodes=nodes, hubs=hubs, sizes=sizes, pairs=pairs, ends=ends)


def company_attributes(companies: DataFrame, registry: DataFrame, counters: DataFrame,
                       cohort: DataFrame, lists: DataFrame, websites: DataFrame,
                       blacklisted: DataFrame) -> DataFrame:
    """One wide attribute row per company id in ``companies`` (``company_id``).

    Every input is unique by company id before it is joined, so the joins
    are one-to-one and share the same hash partitioning on the id. None is
    broadcast, since all of them grow with the registry.
    """
    from kestrel.operators.evidence import COUNTER_COLUMNS
    from kestrel.operators.registry import list_ids

    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.select("company_id").distinct().withColumn(name, F.lit(True)).hint("merge")

    licensed = (websites.where(F.col("record_license").isNotNull())
                .select(clean_id("company_id").alias("company_id")))
    reg = registry.select("company_id", "company_name", "esdate", "address", "regcap_amount",
                          "realcap_amount", "revoked", "listed")
    out = (companies.select("company_id").distinct()
           .join(reg, "company_id", "left")
           .join(counters, "company_id", "left")
           .join(flag(cohort, "in_cohort"), "company_id", "left")
           .join(flag(list_ids(lists, "state_owned"), "is_state_owned"), "company_id", "left")
           .join(flag(blacklisted, "is_blacklisted"), "company_id", "left")
           .join(flag(licensed, "has_license"), "company_id", "left"))
    flags = ["revoked", "listed", "in_cohort", "is_state_owned", "is_blacklisted", "has_license"]
    return out.select(
        "company_id", "company_name", "esdate", "address", "regcap_amount", "realcap_amount",
        *[F.coalesce(f, F.lit(False)).alias(f) for f in flags],
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTER_COLUMNS])


COMPANY_ATTRIBUTE_COLUMNS = [
    "company_id", "company_name", "esdate", "address", "regcap_amount", "realcap_amount",
    "revoked", "listed", "in_cohort", "is_state_owned", "is_blacklisted", "has_license",
    "hearings", "judgments", "enforcements", "defaults", "penalties", "branches",
]


def attributed_nodes(nodes: DataFrame, attrs: DataFrame) -> DataFrame:
    """Ego nodes with their company's attributes (NULL for persons).

    One join on the node id; a company that appears in many ego graphs is a
    skewed key, which adaptive execution splits.
    """
    a = attrs.withColumnRenamed("company_id", "node").hint("merge")
    return nodes.join(a, "node", "left")


#: Seeds that share a row while their neighbourhoods grow, 64 to a word.
SEED_WORDS = 8

#: Seeds numbered by one task; each task leaves at most one block partly filled.
SEEDS_PER_TASK = 16384


def numbered_seeds(seeds: DataFrame) -> DataFrame:
    """``ego, number``: distinct seeds, numbered without gaps but for one after each task."""
    egos = write_stage(seeds.select(F.col("company_id").alias("ego")).distinct())
    return write_stage(egos.repartition(1 + egos.count() // SEEDS_PER_TASK)
                       .withColumn("number", F.monotonically_increasing_id()))


def expand_egos(links: DataFrame, seeds: DataFrame, max_hop: int = MAX_HOP) -> DataFrame:
    """Three-hop neighbourhoods by frontier expansion over the undirected edge set.

    Seeds travel along the links in blocks of 512, one bit each. A round sends
    each node's bits to its neighbours and merges them by bitwise or, before and
    after the shuffle, so it handles one row per node and block instead of one
    per node and seed. What a neighbour of a node at distance h hasn't had in the
    last two rounds is new to it: it lies at distance h - 1, h or h + 1. Bits
    become rows at the end, where each block finds its seeds, so that the rows
    themselves are never shuffled. Blocks are filled up, since their number
    multiplies the rows of every round.
    """
    words = [f"w{i}" for i in range(SEED_WORDS)]
    pairs = (links.select(F.trim("source_id").alias("a"), F.trim("destination_id").alias("b"))
             .where(F.col("a") != F.col("b")))
    adj = write_stage(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    numbered = numbered_seeds(seeds)
    size = 64 * SEED_WORDS
    block, bit = F.floor(F.col("number") / size), F.col("number") % size

    def new_bits(step: DataFrame, earlier: list[DataFrame]) -> DataFrame:
        for level in earlier:
            known = level.select("node", "block", *[F.col(w).alias(f"known_{w}") for w in words])
            step = step.join(known, ["node", "block"], "left").select(
                "node", "block", *[F.col(w).bitwiseAND(F.bitwise_not(F.coalesce(f"known_{w}", F.lit(0).cast("long")))).alias(w) for w in words])
        return step.where(F.greatest(*[(F.col(w) != 0).cast("int") for w in words]) == 1)

    own = [F.when(F.floor(bit / 64) == i, F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int")))
           .otherwise(F.lit(0).cast("long")).alias(w) for i, w in enumerate(words)]
    levels = [write_stage(numbered.select(F.col("ego").alias("node"), block.alias("block"), *own))]
    for hop in range(1, max_hop + 1):
        step = (levels[-1].join(adj, levels[-1]["node"] == adj["a"]).groupBy(F.col("b").alias("node"), "block")
                .agg(*[F.bit_or(w).alias(w) for w in words]))
        step = new_bits(step, levels[-2:])
        # The last level feeds only the output, so it is not written separately.
        levels.append(write_stage(step) if hop < max_hop else step)

    reached = levels[0].withColumn("hop", F.lit(0))
    for hop, level in enumerate(levels[1:], start=1):
        reached = reached.unionByName(level.withColumn("hop", F.lit(hop)))
    # Numbers in a block have no gaps, so a seed's place in the sorted list is its bit.
    members = numbered.groupBy(block.alias("block")).agg(F.sort_array(F.collect_list(F.struct("number", "ego")))["ego"].alias("egos"))
    word = F.explode(F.array(*[F.struct(F.lit(64 * i).alias("first"), F.col(w).alias("bits")) for i, w in enumerate(words)]))
    places = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit("word.bits", i) == 1)
    found = reached.join(members, "block").select("node", "hop", "egos", word.alias("word")).where("word.bits <> 0")
    return (found.select("node", "hop", "egos", "word.first", F.explode(places).alias("place"))
            .select(F.col("egos")[F.col("first") + F.col("place")].alias("ego"), "node", "hop"))


def approx_neighbourhood_size(links: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct nodes and exact raw rows per ego, hubs included.

    Each row contributes its two ends, so ``rows`` is half the exploded
    count; the sketch merges partially on the map side, so a hub ego does
    not concentrate on one reducer.
    """
    ends = links.select(clean_id("ego_id").alias("ego"), F.explode(F.array(
        F.trim("source_id"), F.trim("destination_id"))).alias("node")).where(
        F.col("ego").isNotNull())
    return (ends.groupBy("ego")
            .agg(F.approx_count_distinct("node", relative_error).alias("nodes"),
                 (F.count(F.lit(1)) / 2).cast("long").alias("rows")))
