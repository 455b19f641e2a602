"""Approximate jobs within their stated error, and the black-list name match
against a brute-force comparison of every pair."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from kestrel.plans import network_jobs, report_jobs
from kestrel.plans.context import shared_run
from tests.compare import duck_connection


def test_neighbourhood_size_within_error(spark, sf001):
    got = {r.ego: (r.nodes, r.rows) for r in network_jobs.approx_neighbourhood_size(spark, sf001).collect()}
    con = duck_connection(sf001)
    exact = con.execute("""
        SELECT NULLIF(trim(ego_id), '') AS ego, count(DISTINCT n) AS nodes, count(*) / 2 AS rows FROM (
          SELECT ego_id, trim(source_id) AS n FROM firm_links UNION ALL
          SELECT ego_id, trim(destination_id) FROM firm_links)
        WHERE NULLIF(trim(ego_id), '') IS NOT NULL GROUP BY 1""").fetchall()
    assert set(got) == {e for e, _, _ in exact}
    for ego, nodes, rows in exact:
        est, est_rows = got[ego]
        assert est_rows == rows
        assert abs(est - nodes) <= 0.05 * nodes + 1e-9


def test_risk_cutoffs_within_rank_error(spark, sf001):
    got = {r.data_version: r for r in report_jobs.approx_risk_cutoffs(spark, sf001).collect()}
    rated = shared_run(spark, sf001).rated
    for version, row in got.items():
        scores = sorted(r.risk_index for r in rated.where(F.col("data_version") == version)
                        .select("risk_index").collect())
        n = len(scores)
        assert row.n == n
        for q, value in ((0.5, row.q50), (0.95, row.q95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(scores) if s == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_blacklist_name_match_equals_brute_force(spark, odd):
    got = {r.company_id: r.name_match for r in network_jobs.blacklist_name_match(spark, odd).collect()}
    names = {r.company_id: r.trade_name for r in network_jobs.trade_name_extraction(spark, odd).collect()}
    lists = spark.read.parquet(f"{odd}/firm_lists.parquet")
    black = [r.n for r in lists.where(F.col("list_name") == "blacklist")
             .select(F.trim("company_name").alias("n")).collect() if r.n]

    def match(trade: str | None) -> bool:
        if not trade:
            return False
        runs = {trade[i:i + 2] for i in range(len(trade) - 1)}
        return any(run in full for run in runs for full in black)

    assert got == {cid: match(t) for cid, t in names.items()}
