"""Jobs over all published versions against reference SQL, and what later rows may not change."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from kestrel.operators import history as hist
from kestrel.plans.context import shared_run
from kestrel.plans.history_sql import REFERENCE_SQL
from tests.compare import rows_of, spark_rows


def test_later_evidence_changes_no_training_row(spark, sf001):
    run = shared_run(spark, sf001)
    cut = dt.datetime(2025, 10, 31, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    early = run.t.firm_events.where((F.col("ingested_at") < F.lit(cut)) & (F.col("event_date") <= F.lit(dt.date(2025, 10, 31))))
    full, less = (hist.distress_training_set(run.rated, events, run.t.registry_changes, run.registry).where("data_version <= '20251031'")
                  for events in (run.t.firm_events, early))
    assert rows_of(spark_rows(full), full.columns) == rows_of(spark_rows(less), full.columns)


def test_auc_counts_pairs_and_ignores_the_scale(spark):
    rng = random.Random(1)
    rows = [("v", "s", round(rng.gauss(50 + 10 * (i % 3 == 0), 12), 0), "x", i % 3 == 0, f"c{i}") for i in range(200)]
    rated = spark.createDataFrame(rows, "data_version string, sector string, risk_index double, tier string, distress_within_6m boolean, company_id string")
    bad, good = ([row[2] for row in rows if row[4] == group] for group in (True, False))
    wanted = sum((a > b) + (a == b) / 2 for a in bad for b in good) / len(bad) / len(good)
    for scores in (rated, rated.withColumn("risk_index", F.exp(F.col("risk_index") / 10))):
        assert [row["auc"] for row in hist.warning_backtest(scores).collect()] == pytest.approx([wanted, wanted])


def test_first_version(spark):
    rows = spark.range(0, 45).select("id", hist.first_version(F.col("id"), [10, 20, 40]).alias("place")).collect()
    assert all(row["place"] == sum(day < row["id"] for day in (10, 20, 40)) for row in rows)
