"""What keeps large runs within their memory and disk: how stages are joined, written and numbered."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kestrel.operators import graph as g
from kestrel.operators import profiles as prof
from kestrel.operators import record as rec
from kestrel.operators import registry as reg
from kestrel.operators import scoring as sc
from kestrel.plans.context import Run
from kestrel.session import write_stage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def run(spark, sf001):
    return Run(spark, sf001)


def test_written_stages_are_not_broadcast(spark):
    stage = write_stage(spark.range(10).withColumn("value", F.col("id") * 2))
    joined = spark.range(100).join(stage.groupBy("id").agg(F.sum("value").alias("value")), "id")
    assert joined.count() == 10
    assert "BroadcastHashJoin" not in _plan(joined)


def test_profiles_choose_egos_without_a_join(run):
    for nodes in (run.registry_profile_nodes, run.registered_profile_nodes):
        assert "Join" not in _plan(nodes) and "Exchange" not in _plan(nodes)


def test_node_table_is_not_joined_together(spark):
    rows = spark.createDataFrame(
        [("A", "P", "A", 1, 0, True, False, "p", "a", True), ("A", "P", "B", 1, 1, True, False, "p", None, False),
         ("A", "P", "B", 1, 2, True, False, "q", None, True)],
        "ego string, src string, dst string, src_degree int, dst_degree int, src_person boolean, dst_person boolean, "
        "source_name string, destination_name string, invest boolean")
    egos = spark.createDataFrame([("A",), ("Z",)], "company_id string")
    graph = g.build_ego_graph(rows, egos, materialize=False, keep_hubs=True)
    assert "Join" not in _plan(graph.nodes)
    assert sorted(map(tuple, graph.nodes.collect())) == [
        ("A", "A", 0, False, "a", 0), ("A", "B", 1, False, None, 0), ("A", "P", 1, True, "p", 2), ("Z", "Z", 0, False, None, 0)]
    assert sorted(map(tuple, graph.edges.collect())) == [
        ("A", "P", "A", 1, 0, True, False, True), ("A", "P", "B", 1, 1, True, False, True)]


def test_base_stages_are_computed_once(run):
    for stage in (run.cohort, run.registry, run.counters, run.blacklisted, run.company_facts):
        assert "Exchange" not in _plan(stage)


def test_seeds_fill_their_blocks(spark):
    seeds = spark.range(1000).select(F.col("id").cast("string").alias("company_id")).repartition(20)
    numbers = [r.number for r in g.numbered_seeds(seeds.union(seeds)).collect()]
    assert sorted(numbers) == list(range(1000))


def test_expansion_names_the_right_seed(spark):
    """Pairs of companies: each reaches only itself and its partner, over several blocks."""
    n = 1200
    ids = spark.range(n).select(F.col("id").cast("string").alias("company_id"))
    links = spark.range(n).select(F.col("id").cast("string").alias("source_id"), F.concat(F.lit("x"), "id").alias("destination_id"))
    got = {tuple(r) for r in g.expand_egos(links, ids).collect()}
    assert got == {(str(i), str(i), 0) for i in range(n)} | {(str(i), f"x{i}", 1) for i in range(n)}


def test_trees_train_on_few_partitions(spark, monkeypatch):
    from pyspark.ml.classification import GBTClassifier

    seen = []

    def fit(self, rows):
        seen.append((rows.count(), rows.rdd.getNumPartitions()))
        raise InterruptedError

    monkeypatch.setattr(GBTClassifier, "fit", fit)
    inputs = [F.lit(1.0).alias(c) for c in sc.TREE_INPUTS]
    training = spark.range(80).repartition(40).select(*inputs, (F.col("id") % 2).cast("double").alias(sc.LABEL))
    with pytest.raises(InterruptedError):
        sc.tree_risk_score(spark.range(1).select(F.lit("NF").alias("model"), F.lit("a").alias("company_id"), *inputs), training)
    (rows, partitions), = seen
    assert rows == 80 and partitions <= 10


def test_only_runs_that_can_be_terms_are_read(spark, monkeypatch):
    counts = []
    monkeypatch.setattr(reg, "_generic_runs", lambda found: counts.append(found) or [])
    # Names made up for the test: 5,000 numbers behind one opening.
    reg.learn_generic_terms(spark.range(5000).select(F.concat(F.lit("临溪"), F.lpad(F.col("id").cast("string"), 4, "0")).alias("company_name")))
    assert counts[0][""] == 5000 and counts[0]["临溪"] == 5000
    assert min(n for found in counts for n in found.values()) >= reg.TERM_SHARE * 5000 / 2


def test_record_is_put_together_without_joins(spark):
    egos = spark.createDataFrame([("a",), ("b",), ("a",)], "ego string")
    groups = {2: spark.createDataFrame([("a", 1, None), ("z", 9, 9.0)], "ego string, x int, y double"),
              1: spark.createDataFrame([("b", "t")], "ego string, v string")}
    frame = spark.createDataFrame([("a", 5)], "ego string, f3_k long")
    record = rec.assemble_record(egos, groups, [frame])
    assert "Join" not in _plan(record)
    assert record.columns == ["ego", "f1_v", "f2_x", "f2_y", "f3_k"]
    assert sorted(map(tuple, record.collect()), key=str) == [("a", None, 1, None, 5), ("b", "t", None, None, None)]


def test_runs_of_node_names_are_not_shuffled(spark):
    nodes = spark.createDataFrame([("e", "a", 1, " 新宏达 "), ("e", "b", 1, "达宏"), ("e", "c", 1, None), ("e", "e", 0, "宏达"), ("f", "a", 1, "宏达")],
                                  "ego string, node string, hop int, name string")
    names = spark.createDataFrame([("e", "宏达"), ("e", "宏达"), ("f", None)], "company_id string, trade_name string")
    flagged = prof.with_similar_names(nodes, names)
    assert "Generate" not in _plan(flagged)
    assert sorted((r.ego, r.node, r.similar_name) for r in flagged.collect()) == [
        ("e", "a", True), ("e", "b", False), ("e", "c", False), ("e", "e", False), ("f", "a", False)]


def test_profiles_find_similar_names_marked(run):
    marked = prof.with_similar_names(run.registered_profile_nodes, run.trade_names)
    assert "Join" not in _plan(marked) and "Exchange" not in _plan(marked)


def test_nodes_are_marked_as_by_a_later_join(spark):
    nodes = spark.createDataFrame(
        [("e", "e", 0, False, "宏达", 1), ("e", "a", 1, False, " 新宏达 ", 0), ("e", "p", 3, True, "宏达", 0), ("e", "b", 2, False, None, 0),
         ("f", "a", 1, False, "宏达", 0)], "ego string, node string, hop int, is_person boolean, name string, out_degree long")
    facts = spark.createDataFrame([("e",), ("a",)], "company_id string").select(
        "company_id", *[F.lit(False).alias(c) for c in [*prof.MARKS, "litigant", "registered"]], *[F.lit("x").alias(c) for c in ("province", "address")])
    names = spark.createDataFrame([("e", "宏达"), ("e", "宏达"), ("g", "宏达")], "company_id string, trade_name string")
    marked = prof.profile_nodes(nodes, facts, trade_names=names)
    later = prof.with_similar_names(prof.profile_nodes(nodes, facts), names)
    found = [sorted((r.ego, r.node, r.similar_name) for r in df.collect()) for df in (marked, later)]
    assert found[0] == found[1] == [("e", "a", True), ("e", "b", False), ("e", "e", False), ("e", "p", True), ("f", "a", False)]


def test_links_are_not_written_for_the_node_table(run, monkeypatch):
    written = []
    monkeypatch.setattr(g, "write_stage", lambda df, *options: written.append(df.columns) or write_stage(df, *options))
    g.build_ego_graph(g.link_rows(run.t.firm_links), run.registry, keep_hubs=True, write_edges=False)
    assert written == [["ego", "rows"], ["ego", "node", "degree", "person", "name", "out_degree"]]
