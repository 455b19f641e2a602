"""Scores, tags and tree inputs worked out once more in plain Python and numpy."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import scoring as sc
from kestrel.operators import tags as tg
from kestrel.plans import network_jobs
from kestrel.plans.context import shared_run


@pytest.fixture(scope="module")
def run(spark, sf001):
    return shared_run(spark, sf001)


def sigmoid(x):
    return 1 / (1 + np.exp(-x))


def test_inputs_are_the_fields_of_the_jobs_that_they_name(spark, sf001, run):
    terms = {row["term"] for row in run.t.risk_model_weights.select("term").distinct().collect()} - {"intercept"}
    terms |= {term for row in run.t.risk_tag_rules.collect() for term in row["terms"] + row["minus"]}
    table = {row["company_id"]: row for row in run.sector_tables.collect()}
    jobs = defaultdict(list)
    for term in terms:
        if term not in sc.SECTOR_INPUTS and not term.startswith(("growth_", "hop_evidence_")):
            job = max((name for name in dir(network_jobs) if term.startswith(f"{name}_")), key=len)
            jobs[job].append((term.removeprefix(f"{job}_"), sc.input_column(term)))
    assert len(jobs) >= 15
    for job, fields in jobs.items():
        rows = [row for row in getattr(network_jobs, job)(spark, sf001).collect() if row["ego"] in table]
        assert rows
        for field, column in fields:
            assert all((row[field] or 0) == pytest.approx(table[row["ego"]][column]) for row in rows), (job, field)
    for row in network_jobs.hop_evidence(spark, sf001).collect():
        for field in ("total", "companies"):
            term = f"hop_evidence_{row['counter']}_{field}_{row['hop']}"
            if term in terms and row["ego"] in table:
                assert table[row["ego"]][sc.input_column(term)] == row[field]


def test_scores_equal_numpy(run):
    models = sc.read_weights(run.t.risk_model_weights)
    assert {name: (len(model.dimensions), len(model.members)) for name, model in models.items()} == {
        "EX": (35, 1), "P2P": (47, 1), "PE": (44, 1), "NF": (61, 10)}
    got = {(row["model"], row["company_id"], row["platform_name"]): row for row in sc.score_models(run.sector_tables, models).collect()}
    rows = run.sector_tables.collect()
    assert len(got) == len(rows)
    for name, model in models.items():
        own = [row for row in rows if row["model"] == name]
        x = np.array([[row[sc.input_column(term)] for term in model.dimensions] for row in own])
        spread = x.std(axis=0, ddof=1)
        z = np.where(spread > 0, (x - x.mean(axis=0)) / np.where(spread > 0, spread, 1), 0)
        p = np.array([sigmoid(z @ np.array(weights) + intercept) for weights, intercept in model.members])
        mean = np.mean([weights for weights, _ in model.members], axis=0)
        intercept = np.mean([b for _, b in model.members])
        for i, row in enumerate(own):
            found = got[name, row["company_id"], row["platform_name"]]
            assert found["probability"] == pytest.approx(p[:, i].mean(), abs=1e-6)
            if name == "NF":
                assert found["risk_score"] == pytest.approx((100 * p[:, i] ** 0.2).mean(), abs=0.051)
            for dimension in sc.DIMENSIONS:
                places = [k for k, d in enumerate(model.dimensions.values()) if d == dimension]
                if not places:
                    assert found[f"{dimension}_score"] is None
                    continue
                part = z[i, places] @ mean[places]
                if name == "NF":
                    part = sigmoid(part + intercept * len(places) / 61) ** sc.ENSEMBLE_SUBSCORE_EXPONENTS[dimension]
                else:
                    part = sigmoid(part)
                assert found[f"{dimension}_score"] == pytest.approx(100 * part, abs=0.051)


def test_tag_bounds(spark):
    rules = [tg.TagRule("within", ["hiring_mix_z"], [], 1.0, 3.0, False), tg.TagRule("outside", ["hiring_mix_z"], [], 1.0, 3.0, True),
             tg.TagRule("less", ["hiring_mix_z"], ["company_age_t_1"], None, 0.0, False)]
    rows = spark.createDataFrame([(v, 2.0) for v in (0.9, 1.0, 3.0, 3.1, None)], "f7_z double, f8_t_1 double")
    got = rows.select(tg.tag_list([(rule.tag, rule.holds()) for rule in rules]).alias("tags")).collect()
    assert [row["tags"] for row in got] == [["outside", "less"], ["within", "less"], ["within"], ["outside"], ["outside", "less"]]


def test_common_tags_equal_plain_python(run):
    tables = {row["company_id"]: row for row in run.sector_tables.collect()}
    got = {row["company_id"]: row for row in run.common_tag_table.collect()}
    rules = sorted(run.t.risk_tag_rules.collect(), key=lambda row: row["position"])
    assert any(row["static_network"] for row in got.values())
    for company, row in got.items():
        table = tables[company]
        for dimension in tg.TAG_DIMENSIONS:
            wanted = []
            for rule in rules:
                if (rule["model"], rule["dimension"]) == (table["model"], dimension):
                    value = sum(table[sc.input_column(t)] for t in rule["terms"]) - sum(table[sc.input_column(t)] for t in rule["minus"])
                    low, high = (-math.inf if rule["low"] is None else rule["low"]), (math.inf if rule["high"] is None else rule["high"])
                    if (low <= value <= high) != rule["outside"]:
                        wanted.append(rule["tag"])
            assert row[dimension] == wanted


def test_trees_learn_from_past_features_only(spark):
    # Made-up companies: in the past record, many investees meant distress.
    record = spark.createDataFrame([(f"c{i}", float(i % 10)) for i in range(200)], "ego string, f17_x double")
    outcomes = record.select(F.col("ego").alias("company_id"), (F.col("f17_x") >= 7).alias("distress"))
    training = sc.tree_training_rows(record, outcomes)
    assert training.count() == 200 and set(training.columns) == {*sc.TREE_INPUTS, sc.LABEL}
    today = spark.createDataFrame([("NF", "calm", 1.0), ("NF", "busy", 9.0), ("EX", "other", 9.0)], "model string, company_id string, f17_x double")
    today = today.select("*", *[F.lit(0.0).alias(c) for c in sc.TREE_INPUTS if c != "f17_x"])
    scores = {row["company_id"]: row for row in sc.tree_risk_score(today, training).collect()}
    assert set(scores) == {"calm", "busy"} and scores["busy"]["probability"] > 0.8 > 0.2 > scores["calm"]["probability"]
    assert scores["busy"]["tree_score"] == pytest.approx(100 * scores["busy"]["probability"] ** 0.2, abs=0.051)
    alike = training.withColumn(sc.LABEL, F.lit(0.0))
    assert all(row["tree_score"] is None for row in sc.tree_risk_score(today, alike).collect())
