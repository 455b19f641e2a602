"""Stage versions and report exports: lossless round trips and version replacement."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from kestrel.sources import io


def test_snapshot_with_other_types_is_rejected(spark, sf001):
    import pytest
    from kestrel.sources.schemas import TABLES
    from kestrel.sources.tables import SchemaMismatch, check_schema
    reg = spark.read.parquet(f"{sf001}/firm_registry.parquet")
    bad = reg.withColumn("regcap_amount", F.col("regcap_amount").cast("string"))
    with pytest.raises(SchemaMismatch):
        check_schema(bad, TABLES["firm_registry"], "firm_registry")
    check_schema(reg, TABLES["firm_registry"], "firm_registry")


def test_nested_records_round_trip_as_json_lines(spark, sf001):
    from kestrel.plans import scoring_jobs
    snapshot = scoring_jobs.risk_snapshot(spark, sf001)
    path = tempfile.mkdtemp(prefix="jsonl-") + "/snapshot"
    io.write_jsonl(snapshot, path, compression="gzip")
    back = io.read_jsonl(spark, path, snapshot.schema)
    # JSON keeps types; every field reads back as nullable.
    assert back.schema.simpleString() == snapshot.schema.simpleString()
    got = {r.company_id: r.asDict(recursive=True) for r in back.collect()}
    want = {r.company_id: r.asDict(recursive=True) for r in snapshot.collect()}
    assert got == want


def test_keyed_rows_put_the_key_first_and_columns_in_name_order(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame([("k1", "名称", 3, [1, 2]), ("k2", None, None, [])],
                               "id string, name string, n int, xs array<int>")
    lines = {r.value.split("\t")[0]: r.value.split("\t") for r in io.keyed_rows(df, "id", plain=["name"]).collect()}
    # Columns after the key in name order: n, name, xs.
    assert lines["k1"] == ["k1", "3", "名称", "[1,2]"]
    assert lines["k2"] == ["k2", "null", "", "[]"]
