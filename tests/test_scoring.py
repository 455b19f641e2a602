"""Scoring, tiers, the distress model and the profile export: properties and
brute-force checks on small inputs built here, plus runs on the test tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from kestrel.operators import scoring as sc
from kestrel.operators import tags as tg
from kestrel.plans import scoring_jobs
from kestrel.plans.context import shared_run


def test_kth_largest_matches_sorting(spark):
    values = [(g, v) for g in ("a", "b") for v in [0.3, 0.1, 0.3, 0.9, 0.5, 0.5, 0.5, None][: 8 if g == "a" else 3]]
    df = spark.createDataFrame(values, "g string, v double").where(F.col("v").isNotNull())
    cuts = {r.g: r for r in sc.kth_largest_by_group(
        df, "g", "v", {"top": F.lit(0.2), "mid": F.lit(0.5)}).collect()}
    for g in ("a", "b"):
        vs = sorted((v for gg, v in values if gg == g and v is not None), reverse=True)
        for name, f in (("top", 0.2), ("mid", 0.5)):
            k = max(math.floor(len(vs) * f), 1)
            assert getattr(cuts[g], name) == vs[k - 1]


def test_tiers_example(spark):
    scores = spark.createDataFrame([(f"c{i}", float(i)) for i in range(1, 21)],
                                   "company_id string, risk_score double")
    tiers = {r.company_id: r.tier for r in tg.assign_tiers(scores).collect()}
    assert tiers["c20"] == "高危预警"
    assert all(tiers[f"c{i}"] == "重点关注" for i in range(11, 20))
    assert all(tiers[f"c{i}"] == "持续监控" for i in range(1, 11))
    same = spark.createDataFrame([(f"c{i}", 5.0) for i in range(6)], "company_id string, risk_score double")
    assert {r.tier for r in tg.assign_tiers(same).collect()} == {"持续监控"}


def test_calibration_is_monotone(spark):
    ps = [i / 100 for i in range(1, 100)]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    out = df.select("p", sc.calibrate(F.col("p"), F.lit(0.7), F.lit(0.4), F.lit(100.0)).alias("s"))
    s = [r.s for r in out.orderBy("p").collect()]
    assert all(b >= a - 1e-9 for a, b in zip(s, s[1:]))
    assert 0 <= min(s) and max(s) <= 100


def test_tag_order_follows_rules(spark):
    df = spark.createDataFrame([(1, 5, 0)], "a int, b int, c int")
    rules = [("b_big", F.col("b") > 1), ("a_pos", F.col("a") > 0), ("c_pos", F.col("c") > 0),
             ("null_rule", F.lit(None).cast("boolean"))]
    assert df.select(tg.tag_list(rules).alias("t")).first().t == ["b_big", "a_pos"]


def test_distress_model_quality_and_repeatability(spark, sf001):
    first = {r.company_id: r.probability for r in scoring_jobs.fit_distress_model(spark, sf001).collect()}
    model = shared_run(spark, sf001).distress_model
    assert model.holdout_auc is not None and model.holdout_auc >= 0.6
    assert all(0.0 <= p <= 1.0 for p in first.values())
    rated = shared_run(spark, sf001).rated
    newest = rated.select(F.max("data_version")).first()[0]
    assert set(first) == {r.company_id for r in rated.where(F.col("data_version") == newest)
                          .select("company_id").collect()}
    from kestrel.operators import distress as dist
    again = dist.fit_distress_model(rated)
    second = {r.company_id: r.probability for r in dist.score_newest(again, rated).collect()}
    assert all(abs(first[k] - second[k]) < 1e-12 for k in first)


def test_sector_scores_are_bounded_and_keyed(spark, sf001):
    scores = scoring_jobs.sector_risk_scores(spark, sf001)
    rows = scores.collect()
    assert rows
    assert all(0.0 <= r.risk_score <= 100.0 for r in rows)
    keys = [(r.company_id, r.platform_name) for r in rows]
    assert len(keys) == len(set(keys))
    snapshot = scoring_jobs.risk_snapshot(spark, sf001)
    ids = [r.company_id for r in snapshot.select("company_id").collect()]
    assert len(ids) == len(set(ids))
