"""Hand-worked cases: small inputs built here, expected values worked out from
the published formulas. Company ids, names and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kestrel.functions.columns import text_number
from kestrel.operators import cohort as cohort_ops
from kestrel.operators import evidence as ev
from kestrel.operators import features as feat
from kestrel.operators import ratings as rt
from kestrel.operators import record as rec
from kestrel.operators import registry as reg
from kestrel.operators import scoring as sc

AS_OF = dt.date(2026, 6, 30)


def test_highest_priority_sector_wins(spark):
    lists = spark.createDataFrame(
        [(1, "watch_tag", " c1 ", "甲公司", "新兴金融", AS_OF),
         (2, "watch_tag", "c1", "甲公司", "网络借贷", AS_OF),
         (3, "allow", "c2", "乙公司", "私募基金", AS_OF),
         (4, "deny", "c2", "乙公司", "私募基金", AS_OF)],
        "entry_id long, list_name string, company_id string, company_name string, tag string, listed_on date")
    got = {r.company_id: r.sector for r in cohort_ops.monthly_cohort(lists).collect()}
    assert got == {"c1": "网络借贷"}


def test_capital_change_parsing(spark):
    ts = dt.datetime(2026, 1, 1)
    changes = spark.createDataFrame(
        [(1, "c1", "注册资本变更", dt.date(2020, 1, 1), "100万", "350.5万", ts),
         (2, "c1", "注册资本变更", dt.date(2021, 1, 1), "未知", "200万", ts)],
        "change_id long, company_id string, change_items string, change_date date, "
        "content_before_change string, content_after_change string, ingested_at timestamp")
    got = {r.change_id: r.delta for r in ev.capital_change_series(changes, AS_OF).collect()}
    assert got == {1: 250.5, 2: 0.0}


def test_capital_swing_window(spark):
    base = dt.date(2020, 1, 1)
    series = spark.createDataFrame(
        [("c1", i, base + dt.timedelta(days=d), v)
         for i, (d, v) in enumerate([(0, 100.0), (100, 500.0), (179, 50.0), (180, 900.0)])],
        "company_id string, change_id long, change_date date, delta double")
    assert feat.capital_swing(series).first().x_1 == 850.0


def test_blacklist_name_bigrams(spark):
    names = spark.createDataFrame([("c1", "华信"), ("c2", "华")], "company_id string, trade_name string")
    lists = spark.createDataFrame([("blacklist", "华信投资有限公司")], "list_name string, company_name string")
    got = {r.company_id: r.name_match for r in reg.blacklist_name_match(names, lists).collect()}
    assert got == {"c1": True, "c2": False}


def test_relative_change(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 5.0), (4.0, 1.0)], "old double, new double")
    got = [r.g for r in df.select(rec.relative_change(F.col("new"), F.col("old")).alias("g")).collect()]
    assert got == [0.0, 1.0, -0.75]


def test_numbers_in_text(spark):
    df = spark.createDataFrame([("1,234.567万元",), ("暂无",), (None,)], "t string")
    assert [r.v for r in df.select(text_number("t").alias("v")).collect()] == [1234.57, 0.0, 0.0]


def test_standardising(spark):
    df = spark.createDataFrame([("M", 1.0, 5.0), ("M", 2.0, 5.0), ("M", 3.0, 5.0)],
                               "model string, a double, b double")
    rows = sc.standardize_by_model(df, ["a", "b"]).orderBy("a").collect()
    assert [r.z_a for r in rows] == [-1.0, 0.0, 1.0]
    assert [r.z_b for r in rows] == [0.0, 0.0, 0.0]


def test_calibration_points(spark):
    ps = [0.0, 0.1, 0.2, 0.3, 0.31, 0.5, 1.0]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    s = df.select("p", sc.calibrate(F.col("p"), F.lit(0.3), F.lit(0.1), F.lit(100.0)).alias("s"))
    got = {r.p: round(r.s + 1e-9, 1) for r in s.collect()}
    assert [got[p] for p in ps] == [15.0, 30.0, 40.0, 50.0, 63.6, 77.4, 88.1]


def _ratings(spark, rows):
    return spark.createDataFrame(
        [(i, v, cid, cid, "新兴金融", tier, score) for i, (cid, v, tier, score) in enumerate(rows)],
        "rating_id long, data_version string, company_id string, company_name string, sector string, "
        "tier string, risk_index double")


def test_score_history_takes_the_latest_score(spark):
    rated = _ratings(spark, [("a", "1", "持续监控", 10.0), ("a", "3", "持续监控", 30.0),
                             ("b", "2", "持续监控", 5.0), ("b", "4", "持续监控", 6.0)])
    got = {r.data_version: r.score for r in rt.score_history(rated).where(F.col("company_id") == "a").collect()}
    assert [got[v] for v in "1234"] == [10.0, 30.0, 30.0, 30.0]


def test_watchlist_runs_and_rises(spark):
    high, low = "高危预警", "持续监控"
    rated = _ratings(spark, [
        ("a", "1", high, 70.0), ("a", "2", low, 20.0), ("a", "3", high, 80.0), ("a", "4", high, 90.0),
        ("b", "1", high, 60.0), ("b", "2", low, 10.0), ("b", "3", low, 10.0), ("b", "4", high, 61.0),
        ("c", "1", low, 10.0), ("c", "2", low, 10.0), ("c", "3", low, 10.0), ("c", "4", high, 75.0)])
    got = {r.company_id: r for r in rt.high_risk_watchlist(rated).collect()}
    assert got["a"].high_since == "3" and got["a"].is_new == 0
    assert (got["b"].is_new, got["b"].rise) == (1, 1)
    assert (got["c"].is_new, got["c"].rise) == (1, 0)
