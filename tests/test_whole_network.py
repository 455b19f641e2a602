"""Whole-network jobs against direct solutions in plain Python, on given tables and on random graphs."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from kestrel.operators import network as net
from kestrel.plans import whole_network_jobs as jobs
from kestrel.plans.context import shared_run
from kestrel.sources.schemas import FIRM_LINKS


def link_rows(edges, persons=(), relation="INVEST", ego="e"):
    return [(ego, "", a, a, 0, int(a in persons), b, b, 1, int(b in persons), relation, "20260630") for a, b in edges]


def neighbours_of(rows):
    found = defaultdict(set)
    for row in rows:
        a, b = row["source_id"].strip(" "), row["destination_id"].strip(" ")
        found[a], found[b]
        if a != b:
            found[a].add(b)
            found[b].add(a)
    return found


def settled(neighbours, own):
    """The solution of the linear equations, by rounds until nothing changes."""
    ids = sorted(neighbours)
    place = {node: i for i, node in enumerate(ids)}
    a = np.array([place[n] for n in ids for _ in neighbours[n]], int)
    b = np.array([place[m] for n in ids for m in neighbours[n]], int)
    degree, s = np.maximum(1, np.bincount(a, minlength=len(ids))), np.array([own.get(n) or 0.0 for n in ids])
    x = s.copy()
    for _ in range(2000):
        x = 0.5 * s + 0.5 * np.bincount(a, x[b], len(ids)) / degree
    return {n: s[i] if not neighbours[n] else x[i] for n, i in place.items()}


def nearest_black(neighbours, black):
    """Length of the shortest chain to a blacklisted node, for every node that has one."""
    hops, level = {n: 0 for n in black}, [n for n in black if n in neighbours]
    while level:
        step = {m for n in level for m in neighbours[n] if m not in hops}
        hops.update({m: hops[level[0]] + 1 for m in step})
        level = list(step)
    return hops


def circles(edges):
    """Company -> companies that it reaches and that reach it."""
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)

    def reach(start):
        seen, front = set(), [start]
        while front:
            for b in out[front.pop()]:
                if b not in seen:
                    seen.add(b)
                    front.append(b)
        return seen

    reached = {n: reach(n) for n in list(out)}
    return {n: {m for m in found if n in reached.get(m, ())} for n, found in reached.items() if n in found}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_tables(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    run = shared_run(spark, data)
    rows = run.t.firm_links.select("source_id", "destination_id", "source_isperson", "destination_isperson", "relation_type").distinct().collect()
    neighbours = neighbours_of(rows)
    newest = run.rated.where("data_version = '20260630'").collect()
    wanted = settled(neighbours, {row["company_id"]: row["risk_index"] for row in newest})
    got = {row["node"]: row["network_risk"] for row in jobs.risk_propagation(spark, data).collect()}
    assert set(got) == set(wanted)
    assert all(abs(got[n] - x) <= 0.01 * x for n, x in wanted.items())

    black = {row["company_id"] for row in run.blacklisted.collect()}
    hops, cohort = nearest_black(neighbours, black), {row["company_id"] for row in run.cohort.collect()}
    paths = {row["company_id"]: row for row in jobs.blacklist_paths(spark, data).collect()}
    assert set(paths) == cohort
    for company, row in paths.items():
        assert row["hops"] == hops.get(company)
        chain = [company]
        while chain[-1] not in black and row["hops"] is not None:
            chain.append(min(m for m in neighbours[chain[-1]] if hops.get(m) == hops[chain[-1]] - 1))
        assert row["path"] == (None if row["hops"] is None else chain)

    persons = {row[f"{end}_id"].strip(" ") for row in rows for end in ("source", "destination") if row[f"{end}_isperson"] == 1}
    edges = {(row["source_id"].strip(" "), row["destination_id"].strip(" ")) for row in rows if row["relation_type"] == "INVEST"}
    edges = {(a, b) for a, b in edges if a != b and not {a, b} & persons}
    check_circles(jobs.circular_ownership(spark, data), edges)


def check_circles(found, edges):
    wanted = circles(edges)
    got = {row["company_id"]: tuple(row[1:]) for row in found.collect()}
    assert got == {n: (min(group), len(group), sum((b, n) in edges for a, b in edges if a == n)) for n, group in wanted.items()}


def test_circles_of_random_graphs(spark):
    rng = random.Random(4)
    edges = {(f"c{rng.randrange(60):02}", f"c{rng.randrange(60):02}") for _ in range(75)} | {("p", "c01"), ("c01", "p")}
    rows = link_rows(edges, persons={"p"}) + link_rows([("c02", "c03"), ("c03", "c02")], relation="LEGAL")
    edges = {(a, b) for a, b in edges if a != b and "p" not in (a, b)}
    assert circles(edges)
    check_circles(net.circular_ownership(spark.createDataFrame(rows, FIRM_LINKS)), edges)
    assert net.circular_ownership(spark.createDataFrame(link_rows([("a", "b")]), FIRM_LINKS)).count() == 0


def test_risk_of_a_pair_a_long_chain_and_a_loner(spark):
    chain = [(f"n{i:02}", f"n{i + 1:02}") for i in range(25)]
    rows = link_rows([("a", "b"), ("b", "a"), ("a", "a"), ("z", "z"), ("u", "v"), *chain])
    own = {"a": 90.0, "z": 40.0, "n00": 100.0}
    network = net.whole_network(spark.createDataFrame(rows, FIRM_LINKS))
    got = {row["node"]: row for row in net.risk_propagation(network, spark.createDataFrame(list(own.items()), "company_id string, own_risk double")).collect()}
    assert [round(got[n]["network_risk"]) for n in ("a", "b", "z", "u")] == [60, 30, 40, 0] and got["b"]["own_risk"] is None
    wanted = settled(neighbours_of([{"source_id": row[2], "destination_id": row[6]} for row in rows]), own)
    assert all(abs(got[n]["network_risk"] - x) <= 0.01 * x for n, x in wanted.items()) and wanted["n25"] < 1e-10


def test_changed_links(spark, odd):
    now = spark.createDataFrame(link_rows([("a", "b")], relation="LEGAL") + link_rows([("a", "c")]) + link_rows([("x", "y")], ego="only today"), FIRM_LINKS)
    then = spark.createDataFrame(link_rows([("a", "b"), ("d", "d")]), FIRM_LINKS)
    cohort = spark.createDataFrame([("e",), ("only today",)], "company_id string")
    changes = {tuple(row[1:]) for row in net.ownership_changes(now, then, cohort).collect()}
    assert changes == {("a", "b", "INVEST", "removed", 0), ("a", "b", "LEGAL", "added", 0), ("a", "c", "INVEST", "added", 1), ("d", "d", "INVEST", "removed", 1)}

    run = shared_run(spark, odd)
    links = {}
    cohort = {row["company_id"] for row in run.cohort.collect()}
    for side, table in (("added", run.t.firm_links), ("removed", run.t.firm_links_prior)):
        links[side] = {tuple(row[c].strip(" ") for c in ("ego_id", "source_id", "destination_id", "relation_type")) for row in table.collect()}
        links[side] = {link for link in links[side] if link[0] in cohort}
    ends = {side: {(link[0], end) for link in rows for end in link[1:3]} for side, rows in links.items()}
    egos = {link[0] for link in links["added"]} & {link[0] for link in links["removed"]}
    wanted = Counter((*link, side, len({end for end in link[1:3] if (link[0], end) not in ends[other]}))
                     for side, other in (("added", "removed"), ("removed", "added"))
                     for link in links[side] - links[other] if link[0] in egos)
    assert Counter(tuple(row) for row in jobs.ownership_changes(spark, odd).collect()) == wanted
