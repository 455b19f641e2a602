"""The streamed evidence counts: batch-split law, restart, and reference SQL."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kestrel.plans import scoring_jobs
from kestrel.sources.schemas import TABLES
from kestrel.streaming import evidence_stream as es
from kestrel.streaming.evidence_stream_sql import MONTHLY_EVIDENCE_COUNTS_SQL
from tests.compare import assert_same, rows_of, spark_rows


def _split_feed(spark, data_dir: str, parts: int) -> list[str]:
    """The feed cut into ``parts`` Parquet files in ingestion order."""
    out = tempfile.mkdtemp(prefix="feed-")
    (spark.read.parquet(os.path.join(data_dir, "firm_events.parquet"))
     .repartitionByRange(parts, "ingested_at", "event_id")
     .write.mode("overwrite").parquet(os.path.join(out, "all")))
    files = sorted(f for f in os.listdir(os.path.join(out, "all")) if f.endswith(".parquet"))
    return [os.path.join(out, "all", f) for f in files]


def _paths(source: str) -> es.StreamPaths:
    root = tempfile.mkdtemp(prefix="stream-")
    return es.StreamPaths(source=source, counted=f"{root}/counted", counts=f"{root}/counts",
                          late=f"{root}/late", checkpoint=f"{root}/ck")


def _stage(files: list[str]) -> str:
    src = tempfile.mkdtemp(prefix="src-")
    for f in files:
        shutil.copy(f, src)
    return src


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_counts_do_not_depend_on_batches(spark, which, request):
    data_dir = request.getfixturevalue(which)
    files = _split_feed(spark, data_dir, 4)
    results = []
    for per_batch in (1, None):
        paths = _paths(_stage(files))
        es.run_evidence_stream(spark, paths, files_per_batch=per_batch)
        results.append(rows_of(spark_rows(es.read_counts(spark, paths)),
                               ["company_id", "kind", "month", "n"]))
    assert results[0] == results[1]
    paths = _paths(_stage(files))
    es.run_evidence_stream(spark, paths, files_per_batch=2)
    assert_same(es.read_counts(spark, paths), MONTHLY_EVIDENCE_COUNTS_SQL, data_dir)


def test_restart_does_not_double_count(spark, odd):
    files = _split_feed(spark, odd, 4)
    src = _stage(files[:2])
    paths = _paths(src)
    es.run_evidence_stream(spark, paths, files_per_batch=1)
    # A second run over the same input adds nothing; new files are picked up once.
    es.run_evidence_stream(spark, paths, files_per_batch=1)
    for f in files[2:]:
        shutil.copy(f, src)
    es.run_evidence_stream(spark, paths, files_per_batch=1)
    counted = spark.read.parquet(paths.counted)
    assert counted.count() == counted.select("event_id").distinct().count()
    assert_same(es.read_counts(spark, paths), MONTHLY_EVIDENCE_COUNTS_SQL, odd)
    late = spark.read.parquet(paths.late)
    assert late.where(~F.col("late")).count() == 0


def test_a_repeated_batch_changes_nothing(spark, odd):
    """A batch is run again when the stream stopped after writing and before its commit."""
    paths = _paths("")
    rows = es.evidence_rows(spark.read.parquet(os.path.join(odd, "firm_events.parquet"))).where(~F.col("late"))
    for path, schema in ((paths.counted, es.EVENT_SCHEMA), (paths.counts, es.COUNT_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(path)
    for batch in (rows, rows.where(F.col("kind") == "hearing"), rows):
        es.add_batch(batch, paths)
    counted = spark.read.parquet(paths.counted)
    assert counted.count() == counted.select("event_id").distinct().count()
    assert_same(es.read_counts(spark, paths), MONTHLY_EVIDENCE_COUNTS_SQL, odd)


def test_a_batch_renews_only_the_keys_it_touches(spark):
    day = dt.date(2024, 3, 5)
    feed = tempfile.mkdtemp(prefix="feed-")
    paths = _paths(feed)

    def arrive(*events: tuple[int, str]) -> None:
        rows = [{"event_id": e, "company_id": c, "kind": "tender", "event_date": day,
                 "ingested_at": dt.datetime(2024, 3, 6)} for e, c in events]
        spark.createDataFrame(rows, TABLES["firm_events"]).coalesce(1).write.mode("append").parquet(feed)
        es.run_evidence_stream(spark, paths)

    arrive((1, "a"), (2, "b"), (2, "b"))
    arrive((1, "a"), (3, "a"))
    stored = spark.read.parquet(paths.counts).select("company_id", "n").collect()
    assert sorted(map(tuple, stored)) == [("a", 1), ("a", 2), ("b", 1)]
    got = {r.company_id: r.n for r in es.read_counts(spark, paths).collect()}
    assert got == {"a": 2, "b": 1}


def test_job_resumes_when_new_files_arrive(spark, odd):
    files = _split_feed(spark, odd, 4)
    data_dir = tempfile.mkdtemp(prefix="tables-")
    feed = os.path.join(data_dir, "firm_events.parquet")
    os.mkdir(feed)
    for arrived in (files[:2], files[2:], []):
        for f in arrived:
            shutil.copy(f, feed)
        counts = scoring_jobs.evidence_counts_stream(spark, data_dir)
    assert_same(counts, MONTHLY_EVIDENCE_COUNTS_SQL, odd)
    # Three calls share one folder, and each event is in its table once.
    [root] = {os.path.dirname(os.path.dirname(f)) for f in counts.inputFiles()}
    counted = spark.read.parquet(f"{root.removeprefix('file://')}/counted")
    assert counted.count() == counted.select("event_id").distinct().count()


def test_job_counts_a_replaced_file_afresh(spark, odd):
    whole = os.path.join(odd, "firm_events.parquet")
    data_dir = tempfile.mkdtemp(prefix="tables-")
    for file in (_split_feed(spark, odd, 2)[0], whole):
        shutil.copy(file, os.path.join(data_dir, "firm_events.parquet"))
        counts = scoring_jobs.evidence_counts_stream(spark, data_dir)
    assert_same(counts, MONTHLY_EVIDENCE_COUNTS_SQL, odd)


def test_batch_fixed_point_matches_reference(spark, sf001):
    events = spark.read.parquet(os.path.join(sf001, "firm_events.parquet"))
    assert_same(es.batch_counts(events), MONTHLY_EVIDENCE_COUNTS_SQL, sf001)


def test_late_rule_uses_utc_days(spark, sf001):
    events = spark.read.parquet(os.path.join(sf001, "firm_events.parquet"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        shifted = es.batch_counts(events).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    cols = ["company_id", "kind", "month", "n"]
    got = rows_of(pd.DataFrame([r.asDict() for r in shifted], columns=cols), cols)
    assert got == rows_of(spark_rows(es.batch_counts(events)), cols)
