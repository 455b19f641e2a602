"""The feature record: groups computed in one pass equal the separate feature jobs,
and growth against an identical record is zero."""

from __future__ import annotations

import pytest

from kestrel.operators import record as rec
from kestrel.plans import network_jobs
from kestrel.plans.context import Run, shared_run
from tests.compare import rows_of, spark_rows

GROUP_JOBS = {8: "company_age", 15: "control_concentration", 16: "expansion_path",
              19: "structure_depth", 20: "risky_scope_exposure", 23: "blacklist_exposure",
              1: "shareholder_mix", 17: "investment_balance", 24: "incorporation_burst",
              3: "backer_discount"}

# Record fields that come from one column of a multi-group job.
SPLIT_FIELDS = {
    "exposure_scores": {"litigation": "f10_z", "penalty": "f11_z", "enforcement": "f12_z",
                        "abnormal": "f13_z", "regulator": "f14_z"},
    "own_activity_counts": {"k_1": "f4_k_1", "k_2": "f4_k_2", "k": "f4_k", "n_1": "f9_n_1",
                            "n_2": "f9_n_2", "n": "f9_n", "d": "f18_d"},
}


@pytest.mark.parametrize("group", sorted(GROUP_JOBS))
def test_record_groups_equal_feature_jobs(spark, odd, group):
    job = getattr(network_jobs, GROUP_JOBS[group])(spark, odd)
    record = shared_run(spark, odd).static_record
    fields = [c for c in job.columns if c != "ego"]
    got = record.select("ego", *[record[f"f{group}_{c}"].alias(c) for c in fields])
    cols = ["ego", *fields]
    assert rows_of(spark_rows(got), cols) == rows_of(spark_rows(job), cols)


@pytest.mark.parametrize("job_name", sorted(SPLIT_FIELDS))
def test_record_fields_equal_multi_group_jobs(spark, odd, job_name):
    job = getattr(network_jobs, job_name)(spark, odd)
    record = shared_run(spark, odd).static_record
    fields = SPLIT_FIELDS[job_name]
    got = record.select("ego", *[record[f].alias(c) for c, f in fields.items()])
    cols = ["ego", *fields]
    assert rows_of(spark_rows(got), cols) == rows_of(spark_rows(job.select(*cols)), cols)


def test_growth_against_itself_is_zero(spark, sf001):
    record = shared_run(spark, sf001).static_record
    growth = rec.feature_growth(record, record)
    assert growth.count() == record.count()
    for row in growth.collect():
        assert all(row[c] == 0 for c in rec.GROWTH_INPUTS)


def test_hubs_stay_in_the_record_and_leave_the_published_graph(spark, sf001):
    run = Run(spark, sf001, hub_cap=50)
    hubs = {row["ego"] for row in run.full_cohort_graph.hubs.collect()}
    cohort = {row["company_id"] for row in run.cohort.select("company_id").collect()}
    assert hubs
    assert {row["ego"] for row in run.full_cohort_graph.nodes.select("ego").distinct().collect()} == cohort
    assert {row["ego"] for row in run.cohort_graph.nodes.select("ego").distinct().collect()} == cohort - hubs
    assert {row["ego"] for row in run.static_record.select("ego").collect()} == cohort
