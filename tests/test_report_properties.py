"""Laws the reports must keep whatever the data: monotone cumulative counts,
region levels that add up, churn that balances, and a dashboard that agrees
with the tier counts."""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import functions as F

from kestrel.functions.vocab import UNKNOWN_REGION
from kestrel.plans import report_jobs
from kestrel.plans.context import shared_run


def test_region_levels_add_up(spark, sf001):
    rows = report_jobs.region_high_risk_trend(spark, sf001).collect()
    level = defaultdict(int)
    for r in rows:
        level[(r.region_type, r.province, r.city if r.region_type >= 2 else None,
               r.county if r.region_type == 3 else None, r.month, r.sector)] += r.high
    for (rt, p, c, k, m, s), v in list(level.items()):
        if rt == 3:
            continue
        children = sum(val for (rt2, p2, c2, _, m2, s2), val in level.items()
                       if rt2 == rt + 1 and p2 == p and (rt == 1 or c2 == c) and m2 == m and s2 == s)
        assert children == v


def test_churn_balances(spark, odd):
    rated = shared_run(spark, odd).rated
    versions = sorted(r[0] for r in rated.select("data_version").distinct().collect())
    new_v, old_v = versions[-1], versions[-2]

    def members(v):
        out = defaultdict(set)
        for r in rated.where(F.col("data_version") == v).collect():
            region = tuple((x if x is not None else UNKNOWN_REGION) for x in (r.province, r.city, r.county))
            out[(*region, "全部")].add(r.company_id)
            out[(*region, r.sector)].add(r.company_id)
        return out

    new, old = members(new_v), members(old_v)
    for r in report_jobs.region_churn(spark, odd).collect():
        key = (r.province, r.city, r.county, r.scope)
        assert len(new.get(key, set())) == len(old.get(key, set())) + r.entries - r.exits


def test_dashboard_agrees_with_tier_counts(spark, sf001):
    tiers = {(r.province, r.city, r.county): r for r in report_jobs.region_tier_counts(spark, sf001).collect()}
    dash = {(r.province, r.city, r.county): r for r in report_jobs.region_dashboard(spark, sf001).collect()}
    assert tiers.keys() == dash.keys()
    for key, t in tiers.items():
        d = dash[key]
        assert (d.high, d.focus, d.monitor, d.total) == (t.high, t.focus, t.monitor, t.total)
        assert t.high + t.focus + t.monitor == t.total


def test_charts_cover_every_region_seen(spark, sf001):
    charts = report_jobs.region_charts(spark, sf001)
    trend = report_jobs.region_fund_trend(spark, sf001)
    keys = ["region_type", "province", "city", "county"]
    assert charts.count() == trend.select(*keys).distinct().count()
    assert charts.select(*keys).distinct().count() == charts.count()


def test_chart_series_are_in_order(spark, sf001):
    seen = 0
    for row in report_jobs.region_charts(spark, sf001).collect():
        series = json.loads(row.high_risk)
        assert list(series) == sorted(series)
        for name in ("lending_return", "fund_products", "fund_nature", "fund_staff"):
            series[name] = json.loads(row[name] or "{}")
        assert all(list(months) == sorted(months) for months in series.values())
        seen += any(len(months) > 1 for months in series.values())
    assert seen
