"""Evidence counters from the dated evidence feed and the registry change log.

Copies of an event or change share its id, so every job first reduces the
feed to one row per id. That shuffle is keyed on the id (evenly spread);
per-company counting afterwards is an aggregate with a map-side partial
step, so a company holding a large share of the rows is pre-counted on
each mapper instead of landing whole on one reducer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import (
    clean_id, contains_any, first_number, round_half_up,
)
from kestrel.functions.vocab import (
    CAPITAL_CHANGE_ITEM, EARLIEST_VALID_DATE, EVENT_KINDS, FRAUD_CAUSES,
    LENDING_CAUSE, UNDATED_KINDS,
)

COUNTER_COLUMNS = [
    "patents", "trademarks", "hearings", "judgments", "court_notices", "penalties",
    "enforcements", "defaults", "abnormal", "regulator_penalties", "branches",
    "tenders", "awards", "fraud_judgments", "lending_cases",
]

_KIND_COUNTERS = {
    "patent": "patents", "trademark": "trademarks", "hearing": "hearings",
    "judgment": "judgments", "court_notice": "court_notices", "penalty": "penalties",
    "enforcement": "enforcements", "default": "defaults", "abnormal": "abnormal",
    "regulator_penalty": "regulator_penalties", "branch": "branches",
    "tender": "tenders", "award": "awards",
}

# Counters of kinds whose rows count without a date.
UNDATED_COUNTERS = [_KIND_COUNTERS[kind] for kind in UNDATED_KINDS]


def has_cause() -> Column:
    """Whether a court row names a cause; without one it doesn't count."""
    cause = F.col("action_cause")
    return cause.isNotNull() & ~F.trim(cause).isin("", "NULL")


def counter_conditions() -> dict[str, Column]:
    """For each counter, which of the rows that count belong to it."""
    kind, cause = F.col("kind"), F.col("action_cause")
    conditions = {name: kind == k for k, name in _KIND_COUNTERS.items()}
    conditions["fraud_judgments"] = (kind == "judgment") & contains_any(cause, FRAUD_CAUSES)
    conditions["lending_cases"] = kind.isin("hearing", "judgment") & contains_any(cause, [LENDING_CAUSE])
    return conditions


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id, company id trimmed (empty as NULL)."""
    return (events.dropDuplicates(["event_id"])
            .withColumn("company_id", clean_id("company_id")))


def events_quarantine(events: DataFrame, as_of: _dt.date) -> DataFrame:
    """Every distinct event with ``reason`` NULL when usable, else why not.

    Reasons, first that applies: no_company, bad_kind, no_date,
    placeholder_date, future.
    """
    ev = distinct_events(events)
    d = F.col("event_date")
    reason = (F.when(F.col("company_id").isNull(), "no_company")
              .when(~F.col("kind").isin(EVENT_KINDS), "bad_kind")
              .when(d.isNull() & ~F.col("kind").isin(UNDATED_KINDS), "no_date")
              .when(d < F.lit(EARLIEST_VALID_DATE).cast("date"), "placeholder_date")
              .when(d > F.lit(as_of), "future"))
    return ev.select("event_id", "company_id", "kind", "event_date", reason.alias("reason"))


def counted_events(events: DataFrame, as_of: _dt.date) -> DataFrame:
    """Distinct events that count for their kind up to ``as_of``.

    Copies of an event are identical rows, so the row-level conditions are
    applied before copies are removed: the date bound reaches the Parquet
    scan and only counted rows are shuffled for de-duplication.
    """
    ev = events.withColumn("company_id", clean_id("company_id")).where(
        F.col("company_id").isNotNull())
    d = F.col("event_date")
    kind = F.col("kind")
    dated_ok = d <= F.lit(as_of)
    recent = (d > F.lit(as_of - _dt.timedelta(days=365))) & dated_ok
    counts = (F.when(kind.isin(UNDATED_KINDS), F.lit(True))
              .when(kind.isin("hearing", "judgment"), dated_ok & has_cause())
              .when(kind.isin("tender", "award"), recent)
              .when(kind == "job_ad", F.lit(False))
              .otherwise(F.coalesce(dated_ok, F.lit(False))))
    return (ev.where(kind.isin(list(_KIND_COUNTERS)) & F.coalesce(counts, F.lit(False)))
            .dropDuplicates(["event_id"]))


def evidence_counters(events: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per-company counts of each evidence kind up to ``as_of``."""
    aggs = [F.count_if(condition).alias(name) for name, condition in counter_conditions().items()]
    return (counted_events(events, as_of).groupBy("company_id").agg(*aggs)
            .select("company_id", *COUNTER_COLUMNS))


def with_branch_list(counters: DataFrame, branches: DataFrame) -> DataFrame:
    """Counters whose branch counts come from a dated branch list instead of today's."""
    listed = (branches.dropDuplicates(["branch_id"]).select(clean_id("company_id").alias("company_id"))
              .where(F.col("company_id").isNotNull())
              .groupBy("company_id").agg(F.count(F.lit(1)).alias("listed")))
    joined = counters.join(listed, "company_id", "full").withColumn("branches", F.col("listed"))
    return joined.select("company_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTER_COLUMNS])


def distinct_changes(changes: DataFrame) -> DataFrame:
    return (changes.dropDuplicates(["change_id"])
            .withColumn("company_id", clean_id("company_id"))
            .where(F.col("company_id").isNotNull()))


def change_histogram(changes: DataFrame, as_of: _dt.date) -> DataFrame:
    """``company_id, change_item, n``: registry changes up to ``as_of`` by item."""
    return (distinct_changes(changes.where(F.col("change_date") <= F.lit(as_of)))
            .groupBy("company_id", F.trim("change_items").alias("change_item"))
            .agg(F.count(F.lit(1)).alias("n")))


def capital_change_series(changes: DataFrame, as_of: _dt.date) -> DataFrame:
    """Dated registered-capital deltas: after minus before, 1 decimal, 0 if unparsable."""
    before = first_number("content_before_change", allow_commas=False)
    after = first_number("content_after_change", allow_commas=False)
    delta = F.coalesce(round_half_up(after - before, 1), F.lit(0.0))
    return (distinct_changes(changes.where(F.col("change_items").contains(CAPITAL_CHANGE_ITEM)
                                           & (F.col("change_date") <= F.lit(as_of))))
            .select("change_id", "company_id", "change_date", delta.alias("delta")))


def hiring_histograms(events: DataFrame, as_of: _dt.date) -> DataFrame:
    """``company_id, dimension, value, headcount`` summed over job ads up to ``as_of``."""
    ads = (distinct_events(events.where((F.col("kind") == "job_ad")
                                        & (F.col("event_date") <= F.lit(as_of))))
           .where(F.col("company_id").isNotNull())
           .select("company_id", F.coalesce("headcount", F.lit(0)).alias("headcount"),
                   F.trim("education_required").alias("education"),
                   F.trim("industry").alias("industry")))
    long = ads.select(
        "company_id", "headcount",
        F.explode(F.array(
            F.struct(F.lit("education").alias("dimension"), F.col("education").alias("value")),
            F.struct(F.lit("industry").alias("dimension"), F.col("industry").alias("value")),
        )).alias("dv"))
    return (long.groupBy("company_id", F.col("dv.dimension").alias("dimension"),
                         F.col("dv.value").alias("value"))
            .agg(F.sum("headcount").cast("long").alias("headcount")))
