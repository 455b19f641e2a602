"""Neighbourhood profiles on a small network worked by hand.

The network is made up for the tests: company e has the neighbours a and b at
hop 1, the person p at hop 1 and the company c at hop 2.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kestrel.operators import profiles as prof

ZERO = {c: 0 for c in prof.DETAIL_COUNTERS}


@pytest.fixture(scope="module")
def network(spark):
    nodes = spark.createDataFrame(
        [("e", "e", 0, False, "宏达贸易有限公司", 3), ("e", "a", 1, False, "新宏达物流有限公司", 2),
         ("e", "b", 1, False, "达宏物流有限公司", 0), ("e", "p", 1, True, "宏达", 1),
         ("e", "c", 2, False, None, 4)],
        "ego string, node string, hop int, is_person boolean, name string, out_degree long")
    registry = spark.createDataFrame(
        [("e", False, "东省", "一路1号"), ("a", True, "东省", "一路1号"), ("b", False, "西省", "二路2号"),
         ("c", False, "西省", "一路1号")],
        "company_id string, revoked boolean, company_province string, address string")
    counters = spark.createDataFrame(
        [("a", 2, 0, 1, 0, 0, 3, 0, 0), ("e", 1, 1, 1, 5, 0, 0, 0, 2)],
        "company_id string, " + ", ".join(f"{c} long" for c in prof.OWN_COUNTERS))
    ids = lambda *v: spark.createDataFrame([(x,) for x in v], "company_id string")
    changes = spark.createDataFrame(
        [("e", "注册资本变更", 2), ("e", "名称变更", 1), ("b", "经营范围变更", 1)],
        "company_id string, change_item string, n long")
    facts = prof.company_facts(registry, counters, changes, ids("b"), ids("a", "p"), ids("e", "c"))
    names = spark.createDataFrame([("e", "宏达")], "company_id string, trade_name string")
    risky = spark.createDataFrame([("a", 7, 1)], "ego string, high_nodes long, black_nodes long")
    return {"pn": prof.profile_nodes(nodes, facts), "names": names, "counters": counters,
            "changes": changes, "risky": risky}


def test_details_of_each_group(network):
    rows = prof.neighbour_details(network["pn"], network["names"], network["counters"], network["risky"])
    got = {r.group: {n: m.asDict() for n, m in r.details.items()} for r in rows.collect()}
    a = {**ZERO, "hearings": 2, "court_notices": 1, "enforcements": 3,
         "out_degree": 2, "high_nodes": 7, "black_nodes": 1}
    none = {**ZERO, "high_nodes": 0, "black_nodes": 0}
    b, p, c = ({**none, "out_degree": d} for d in (0, 1, 4))
    # A person has no marks, even if its id is on a list; c has no name, so no address match.
    assert got == {"all": {"a": a, "b": b, "p": p}, "blacklisted": {"b": b}, "high_tier": {"a": a},
                   "in_cohort": {"c": c}, "similar_name": {"a": a, "p": p}, "same_address": {"a": a},
                   "revoked": {"a": a}}


def test_similar_names_count_persons_and_need_the_run_in_order(network):
    got = {r.k: r.similar_names for r in prof.similar_name_neighbours(network["pn"], network["names"]).collect()}
    assert got == {1: 2, 2: 2, 3: 2}


def test_own_values(network):
    row = prof.own_profile(network["pn"], network["counters"], network["changes"]).first().asDict()
    assert row == {
        "ego": "e", "own_hearings": 1, "own_judgments": 1, "own_court_notices": 1, "own_lending_cases": 5,
        "own_penalties": 0, "own_enforcements": 0, "own_defaults": 0, "own_abnormal": 2, "own_lawsuits": 3,
        "own_out_degree": 3, "own_changes": 3, "own_changes_legal_rep": 0, "own_changes_shareholder": 0,
        "own_changes_capital": 2, "own_changes_executive": 0, "own_changes_scope": 0}


def test_profile_joins_its_parts(network):
    row = prof.company_profiles(network["pn"], network["names"], network["counters"],
                                network["changes"]).first().asDict()
    expected = {"hearings_within_1": 1, "changes_within_1": 1, "blacklisted_within_3": 1,
                "high_tier_within_3": 1, "in_cohort_within_1": 0, "in_cohort_within_2": 1,
                "litigants_within_1": 1, "similar_names_within_3": 2, "same_address_within_3": 1,
                "companies_within_3": 3, "persons_within_3": 1, "own_lawsuits": 3,
                "province_1": "东省", "province_1_companies": 2, "province_2": "西省",
                "province_2_companies": 2, "province_3": None}
    assert {k: row[k] for k in expected} == expected
    assert len(row) == 73


@pytest.mark.parametrize("per_row", [1, 7, 1000])
def test_parts_are_bounded_and_join_to_the_whole_group(spark, per_row):
    sizes = {("hub", "all"): 500, ("hub", "revoked"): 8, ("small", "all"): 7}
    rows = [(ego, group, f"n{i}", (i,)) for (ego, group), n in sizes.items() for i in range(n)]
    measured = spark.createDataFrame(rows, "ego string, group string, node string, measures struct<v: long>")
    parts = prof.nest_in_parts(measured, per_row).collect()
    assert all(r.nodes == len(r.details) <= per_row for r in parts)
    assert len({(r.ego, r.group, r.part) for r in parts}) == len(parts)
    back = sorted((r.ego, r.group, n, (m.v,)) for r in parts for n, m in r.details.items())
    assert back == sorted(rows)


def test_nodes_keep_their_part_while_a_group_grows_a_little(spark):
    def part_of(n: int) -> dict[str, int]:
        rows = spark.range(n).select(F.lit("e").alias("ego"), F.lit("all").alias("group"),
                                     F.col("id").cast("string").alias("node"), F.struct("id").alias("measures"))
        return {node: r.part for r in prof.nest_in_parts(rows, 100).collect() for node in r.details}
    before, after = part_of(1100), part_of(1150)
    assert all(after[node] == part for node, part in before.items())
