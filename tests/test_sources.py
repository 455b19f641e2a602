"""Snapshot reads, dimension and weight-table readers, and missing-value handling."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F

from kestrel.functions.columns import normalize_missing
from kestrel.operators import scoring as sc
from kestrel.plans.context import shared_run
from kestrel.sources import io
from kestrel.sources.tables import read_snapshot


def test_snapshot_read_filters_date_and_prunes_columns(spark, sf001):
    all_rows = read_snapshot(spark, sf001, "firm_registry")
    dt = all_rows.select(F.max("dt")).first()[0]
    one = read_snapshot(spark, sf001, "firm_registry", dt=dt, columns=["company_id", "address"])
    assert one.columns == ["company_id", "address"]
    assert one.count() == all_rows.where(F.trim("dt") == dt).count()
    assert read_snapshot(spark, sf001, "firm_registry", dt="19000101").count() == 0
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<company_id:string,address:string,dt:string>" in plan


def test_region_map_round_trip(spark):
    # Made-up county codes and names for the test.
    path = os.path.join(tempfile.mkdtemp(prefix="regions-"), "regions.tsv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("code\tprovince\tcity\tcounty\n100001\t甲省\t乙市\t丙县\n100002\t甲省\t乙市 \t丁区\n")
    rows = {r.code: r for r in io.read_region_map(spark, path).collect()}
    assert rows["100002"].city == "乙市" and rows["100001"].county == "丙县"


def test_weight_table_members_drive_scoring(spark, sf001):
    # A made-up weight table: every input weighted 0.01, intercept -1.
    run = shared_run(spark, sf001)
    published = sc.read_weights(run.t.risk_model_weights)
    inputs = {name: list(model.dimensions) for name, model in published.items()}
    terms = sorted({t for names in inputs.values() for t in names})
    models = ["EX", "P2P", "PE"] + [f"NF_{i}" for i in range(1, sc.ENSEMBLE_MEMBERS["NF"] + 1)]
    path = os.path.join(tempfile.mkdtemp(prefix="weights-"), "weights.tsv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("term\t" + "\t".join(models) + "\n")
        f.write("intercept\t" + "\t".join("-1" for _ in models) + "\n")
        for t in reversed(terms):   # row order must not matter
            f.write(t + "\t" + "\t".join("0.01" for _ in models) + "\n")
    members = io.coefficient_members(io.read_coefficients(spark, path),
                                     inputs, sc.ENSEMBLE_MEMBERS)
    assert set(members) == set(sc.MODEL_SECTORS)
    assert len(members["NF"]) == sc.ENSEMBLE_MEMBERS["NF"]
    assert all(b == -1.0 and all(w == 0.01 for w in ws) for ws, b in members["EX"])
    scores = sc.score_models(run.sector_tables, sc.with_members(published, members)).collect()
    assert scores and all(0.0 <= r.risk_score <= 100.0 for r in scores)
    again = sc.score_models(run.sector_tables, sc.with_members(published, members)).collect()
    assert sorted((r.company_id, r.platform_name, r.risk_score) for r in scores) == \
        sorted((r.company_id, r.platform_name, r.risk_score) for r in again)


def test_missing_values_are_normalised(spark):
    # Made-up rows with placeholder text and NaN.
    df = spark.createDataFrame([("NULL", float("nan"), "x"), (" null ", 2.0, None), ("a", None, "nan")],
                               "name string, amount double, region string")
    out = normalize_missing(df, {"amount": 0.0, "region": "无", "name": "-"}).collect()
    assert [r.name for r in out] == ["-", "-", "a"]
    assert [r.amount for r in out] == [0.0, 2.0, 0.0]
    assert [r.region for r in out] == ["x", "无", "无"]
    assert not any(isinstance(r.amount, float) and math.isnan(r.amount) for r in out)
