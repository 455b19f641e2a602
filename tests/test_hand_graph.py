"""The hand-worked ego graph, end to end through the real jobs.

Ego A. Hop 1: person P, companies B (state-owned), C, D. Hop 2: E
(blacklisted). Hop 3: G. Invest edges P->A, B->A, A->C, A->D, B->C, B->D,
E->G; also P->A again under another relation, and P->E. Enforcements: A 1,
B 2, G 1. Defaults: A 1, E 3. C founded 2000-01-01, D 2000-06-28. Nobody is
listed; only A is monitored. All names and ids are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from kestrel.plans import network_jobs
from kestrel.sources.schemas import TABLES

DT = "20260630"
TS = dt.datetime(2026, 6, 30, 12, 0)


def _edge(src, src_hop, dst, dst_hop, rel, person_src=0):
    return ("A", "甲", src, src, src_hop, person_src, dst, dst, dst_hop, 0, rel, DT)


def _write_graph(spark, d_founded: dt.date) -> str:
    root = tempfile.mkdtemp(prefix="hand-graph-")
    rows = {name: [] for name in TABLES}
    rows["firm_links"] = [
        _edge("P", 1, "A", 0, "INVEST", 1), _edge("P", 1, "A", 0, "LEGAL", 1),
        _edge("B", 1, "A", 0, "INVEST"), _edge("A", 0, "C", 1, "INVEST"),
        _edge("A", 0, "D", 1, "INVEST"), _edge("B", 1, "C", 1, "INVEST"),
        _edge("B", 1, "D", 1, "INVEST"), _edge("E", 2, "G", 3, "INVEST"),
        _edge("P", 1, "E", 2, "EXECUTIVE", 1),
    ]
    founded = {"A": dt.date(2010, 1, 1), "B": dt.date(2005, 1, 1), "C": dt.date(2000, 1, 1),
               "D": d_founded, "E": dt.date(2012, 1, 1), "G": dt.date(2015, 1, 1)}
    rows["firm_registry"] = [
        (cid, f"{cid}公司", None, 1e6, 1e5, d, "咨询", f"地址{cid}", "存续", "省一", "c1", TS, DT)
        for cid, d in founded.items()]
    rows["firm_lists"] = [(1, "watch_tag", "A", "A公司", "新兴金融", dt.date(2026, 1, 1)),
                          (2, "state_owned", "B", "B公司", "央企", dt.date(2026, 1, 1)),
                          (3, "blacklist", "E", "E公司", None, dt.date(2026, 1, 1))]
    events = [("A", "enforcement"), ("B", "enforcement"), ("B", "enforcement"),
              ("G", "enforcement"), ("A", "default"), ("E", "default"), ("E", "default"),
              ("E", "default")]
    rows["firm_events"] = [(i, cid, kind, dt.date(2025, 1, 1), None, None, None, None, None, None, TS)
                           for i, (cid, kind) in enumerate(events)]
    rows["region_codes"] = [("c1", "省一", "市一", "县一")]
    for name, schema in TABLES.items():
        spark.createDataFrame(rows[name], schema).coalesce(1).write.parquet(
            os.path.join(root, f"{name}.parquet"))
    return root


@pytest.fixture(scope="module")
def graph_dir(spark):
    return _write_graph(spark, dt.date(2000, 6, 28))


def _one(df, ego="A"):
    return df.where(df.ego == ego).first()


def test_collapsed_edges_and_out_degrees(spark, graph_dir):
    edges = network_jobs.ego_graph_edges(spark, graph_dir).collect()
    assert len(edges) == 8
    assert any(e.src == "P" and e.dst == "A" and e.is_invest for e in edges)
    deg = {r.node: r.out_degree for r in network_jobs.ego_graph_nodes(spark, graph_dir).collect()}
    assert deg == {"A": 2, "B": 3, "C": 0, "D": 0, "E": 1, "G": 0, "P": 2}


def test_network_features(spark, graph_dir):
    f1 = _one(network_jobs.shareholder_mix(spark, graph_dir))
    assert (f1.x, f1.y, f1.z, f1.r_3, f1.r_4, f1.r) == (1, 0, 1, 3, 7, 59.99)
    assert _one(network_jobs.exposure_scores(spark, graph_dir)).enforcement == 6.25
    f15 = _one(network_jobs.control_concentration(spark, graph_dir))
    assert (f15.x_1, f15.y_1, f15.x_2, f15.y_2, f15.z, f15.r) == (2, 2.0, 3, 1.0, 6, 1.08)
    f16 = _one(network_jobs.expansion_path(spark, graph_dir))
    assert (f16.x_1, f16.x_2, f16.x_3, f16.y_1, f16.y_2, f16.y_3) == (3, 1, 1, 1, 0, 0)
    assert f16.r == 0.53
    f17 = _one(network_jobs.investment_balance(spark, graph_dir))
    assert (f17.x, f17.y, f17.r) == (2, 1, 1)
    f19 = _one(network_jobs.structure_depth(spark, graph_dir))
    assert (f19.x_1, f19.x_2, f19.x_3) == (4, 1, 1) and abs(f19.z - 7 / 45) < 1e-12
    f23 = _one(network_jobs.blacklist_exposure(spark, graph_dir))
    assert (f23.b_1, f23.b_2, f23.b_3, f23.y) == (0, 1, 0, 0.5)
    f24 = _one(network_jobs.incorporation_burst(spark, graph_dir))
    assert (f24.x_1, f24.w, f24.z) == (2, 6, 2.5)


def test_burst_needs_founding_within_180_days(spark):
    later = _write_graph(spark, dt.date(2000, 6, 29))
    f24 = _one(network_jobs.incorporation_burst(spark, later))
    assert (f24.x_1, f24.z) == (0, 0.0)
