"""What was known on the date of each published rating version.

Versions are few (one a month), rows are many. So a row is never copied to
each version that it belongs to. It is placed at the first version that knows
it, rows are counted per company and version, and a running total over the
versions of one company gives what each of them knew.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import clean_id, contains_any
from kestrel.functions.vocab import ALL_SECTORS_SCOPE, REVOKED_STATUS, SECTORS_BY_PRIORITY, TIER_HIGH
from kestrel.operators.cohort import cohort_candidates
from kestrel.operators.evidence import COUNTER_COLUMNS, UNDATED_COUNTERS, counter_conditions, has_cause
from kestrel.operators.features import change_class
from kestrel.operators.ratings import versions_of

#: Bids count for this many days.
BID_DAYS = 365
TRAINING_COUNTERS = [name for name in COUNTER_COLUMNS if name not in UNDATED_COUNTERS]
TRAINING_CHANGES = ["changes_representative", "changes_shareholder", "changes_capital", "changes_executive",
                    "changes_scope", "changes_other"]
_MICROS_A_DAY = 86_400_000_000


def version_days(rated: DataFrame) -> dict[str, int]:
    """Each version that is a yyyyMMdd date, in order, with its days since 1970."""
    found = {}
    for version in versions_of(rated):
        try:
            day = _dt.datetime.strptime(version, "%Y%m%d").date()
        except ValueError:
            continue
        if day.strftime("%Y%m%d") == version:
            found[version] = (day - _dt.date(1970, 1, 1)).days
    return found


def first_version(day: Column, days: list[int], low: int = 0) -> Column:
    """Place of the first of the ascending `days` that isn't before `day`; their number if there is none."""
    if not days:
        return F.lit(low)
    middle = len(days) // 2
    return F.when(day <= days[middle], first_version(day, days[:middle], low)).otherwise(
        first_version(day, days[middle + 1:], low + middle + 1))


def utc_day(timestamp: str) -> Column:
    """Days since 1970 of a timestamp's UTC date, whatever the session time zone."""
    return F.floor(F.unix_micros(timestamp) / _MICROS_A_DAY)


def _entries(rows: DataFrame, counts: dict[str, Column], entered: Column, left: Column | None = None) -> DataFrame:
    """Per company and version, how many rows it is the first to know, less those that it is the first to forget."""
    steps = F.array(F.struct(entered.alias("place"), F.lit(1).alias("step")))
    if left is not None:
        steps = F.when(left.isNull(), steps).otherwise(
            F.array(F.struct(entered.alias("place"), F.lit(1).alias("step")),
                    F.struct(F.greatest(entered, left).alias("place"), F.lit(-1).alias("step"))))
    flagged = rows.select("company_id", F.explode(steps).alias("at"), *[c.alias(name) for name, c in counts.items()])
    return flagged.groupBy("company_id", F.col("at.place").alias("place")).agg(
        *[F.sum(F.when(F.col(name), F.col("at.step")).otherwise(0)).alias(name) for name in counts])


def distress_training_set(rated: DataFrame, events: DataFrame, changes: DataFrame, registry: DataFrame) -> DataFrame:
    """Each observed outcome of a rating with the evidence that was known on its date.

    Evidence counts from the first version by whose date it had both happened
    and been ingested. Later evidence changes no row. Versions that aren't
    dates give no rows.
    """
    days = version_days(rated)
    ordered = list(days.values())
    places = F.create_map(*[F.lit(x) for place, version in enumerate(days) for x in (version, place)]) if days else F.create_map().cast("map<string,int>")
    outcomes = (rated.where(F.col("distress_within_6m").isNotNull())
                .select("company_id", "data_version", F.try_element_at(places, F.col("data_version")).alias("place"),
                        "sector", F.col("distress_within_6m").alias("distress"))
                .where(F.col("place").isNotNull()))
    companies = outcomes.select("company_id").distinct()

    kind, conditions = F.col("kind"), counter_conditions()
    dated = events.where(F.col("event_date").isNotNull() & (~kind.isin("hearing", "judgment") | has_cause())).select(
        "event_id", clean_id("company_id").alias("company_id"), F.unix_date("event_date").alias("day"), utc_day("ingested_at").alias("ingested"),
        kind.isin("tender", "award").alias("is_bid"), *[conditions[name].alias(name) for name in TRAINING_COUNTERS])
    counted = dated.where(F.array_contains(F.array(*TRAINING_COUNTERS), True)).join(companies, "company_id", "left_semi")
    evidence = _entries(counted.dropDuplicates(["event_id"]), {name: F.col(name) for name in TRAINING_COUNTERS},
                        first_version(F.greatest("day", "ingested"), ordered),
                        F.when(F.col("is_bid"), first_version(F.col("day") + BID_DAYS, ordered)))

    dated = changes.where(F.col("change_date").isNotNull()).select(
        "change_id", clean_id("company_id").alias("company_id"), change_class(F.col("change_items")).alias("class"),
        F.greatest(F.unix_date("change_date"), utc_day("ingested_at")).alias("day"))
    churn = _entries(dated.join(companies, "company_id", "left_semi").dropDuplicates(["change_id"]),
                     {name: F.col("class") == number for number, name in enumerate(TRAINING_CHANGES, 1)},
                     first_version(F.col("day"), ordered))

    names = TRAINING_COUNTERS + TRAINING_CHANGES
    steps = (outcomes.withColumn("outcome", F.struct("data_version", "sector", "distress")).select("company_id", "place", "outcome")
             .unionByName(evidence, allowMissingColumns=True).unionByName(churn, allowMissingColumns=True)
             .groupBy("company_id", "place").agg(F.max("outcome").alias("outcome"), *[F.sum(name).alias(name) for name in names]))
    so_far = Window.partitionBy("company_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = steps.select("company_id", "place", "outcome", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in names])
    date = F.to_date("data_version", "yyyyMMdd")
    founded = registry.select("company_id", "esdate")
    return (known.where(F.col("outcome").isNotNull()).select("company_id", "outcome.*", *names)
            .join(founded, "company_id", "left")
            .select("company_id", "data_version", "sector", "distress",
                    F.when(F.col("esdate") <= date, F.datediff(date, "esdate")).cast("long").alias("age_days"), *names))


def warning_backtest(rated: DataFrame) -> DataFrame:
    """How well scores and the high tier foresaw distress, per version and sector and over all sectors.

    The AUC is exact. Ratings are first counted by score, and pairs are counted
    from running totals over the distinct scores. Scores have one decimal, so a
    version has at most about a thousand of them, however many companies it rates.
    """
    outcome, warned = F.col("distress_within_6m"), F.col("tier") == TIER_HIGH
    by_score = (rated.where(outcome.isNotNull()).groupBy("data_version", "sector", "risk_index")
                .agg(F.count(F.lit(1)).alias("companies"), F.count_if(outcome).alias("distressed"),
                     F.count_if(warned).alias("warned"), F.count_if(warned & outcome).alias("hits")))
    counts = ["companies", "distressed", "warned", "hits"]
    overall = (by_score.groupBy("data_version", F.lit(ALL_SECTORS_SCOPE).alias("sector"), "risk_index")
               .agg(*[F.sum(c).alias(c) for c in counts]))
    healthy = F.col("companies") - F.col("distressed")
    lower = (Window.partitionBy("data_version", "sector").orderBy("risk_index")
             .rowsBetween(Window.unboundedPreceding, -1))
    # Twice the pairs that are in the right order, so that ties count one half in whole numbers.
    pairs = F.col("distressed") * (2 * F.coalesce(F.sum(healthy).over(lower), F.lit(0)) + healthy)
    totals = (by_score.unionByName(overall).withColumn("pairs", pairs)
              .groupBy("data_version", "sector").agg(*[F.sum(c).alias(c) for c in [*counts, "pairs"]]))
    both = 2.0 * F.col("distressed") * (F.col("companies") - F.col("distressed"))
    return totals.select("data_version", "sector", *counts, F.try_divide("hits", "warned").alias("precision"),
                         F.try_divide("hits", "distressed").alias("recall"), F.try_divide(F.col("pairs"), both).alias("auc"))


def _intervals(rows: DataFrame, key: str, versions: int) -> DataFrame:
    """Adds `until`, the place of the key's next row or the number of versions. A key has at most one row a version."""
    following = F.lead("place").over(Window.partitionBy(key).orderBy("place"))
    return rows.withColumn("until", F.coalesce(following, F.lit(versions)))


def past_cohorts(rated: DataFrame, lists: DataFrame, registry: DataFrame) -> DataFrame:
    """The monitored cohort of every published version, as lists and registry stood on its date.

    A company's sector and name can only change when one of its list rows
    appears, and its registry values when a registry row does. Both become
    intervals of versions, which are joined by company.
    """
    days = version_days(rated)
    ordered, count = list(days.values()), len(days)
    listed = first_version(F.unix_date("listed_on"), ordered).alias("place")

    # The same choice as for one month: the highest sector, then the smallest name. It only improves with more rows.
    choice = F.struct((-F.col("priority")).alias("rank"), F.col("company_name").alias("name"), F.col("sector").alias("sector"))
    so_far = Window.partitionBy("company_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = (cohort_candidates(lists, keep=["listed_on"]).groupBy("company_id", listed).agg(F.min(choice).alias("choice"))
            .where(F.col("place") < count).withColumn("choice", F.min("choice").over(so_far)))
    denied = (lists.where((F.col("list_name") == "deny") & F.trim("tag").isin(SECTORS_BY_PRIORITY))
              .groupBy(clean_id("company_id").alias("company_id")).agg(F.min(listed).alias("denied_from")))
    monitored = (_intervals(best, "company_id", count).join(denied, "company_id", "left")
                 .withColumn("last", F.least("until", "denied_from") - 1).where(F.col("last") >= F.col("place"))
                 .select("company_id", F.col("choice.name").alias("company_name"), F.col("choice.sector").alias("sector"),
                         F.explode(F.sequence("place", "last")).alias("version_place")))

    status = F.col("enterprise_status")
    facts = F.struct(F.trim("company_name").alias("registered_name"), F.col("company_province").alias("province"), "regcap_amount",
                     (status.isNull() | contains_any(status, REVOKED_STATUS)).alias("revoked"))
    states = (registry.groupBy(clean_id("company_id").alias("company_id"), first_version(utc_day("updated_at"), ordered).alias("place"))
              .agg(F.max_by(facts, "updated_at").alias("facts")).where(F.col("company_id").isNotNull() & (F.col("place") < count)))
    states = _intervals(states, "company_id", count).select(F.col("company_id").alias("registered_id"), "place", "until", "facts.*")
    at_version = ((F.col("company_id") == F.col("registered_id")) & (F.col("version_place") >= F.col("place"))
                  & (F.col("version_place") < F.col("until")))

    black = lists.where(F.col("list_name") == "blacklist")
    black_ids = black.groupBy(clean_id("company_id").alias("company_id")).agg(F.min(listed).alias("id_from"))
    black_names = black.groupBy(F.trim("company_name").alias("registered_name")).agg(F.min(listed).alias("name_from"))
    versions = F.array(*[F.lit(version) for version in days]).cast("array<string>")
    joined = (monitored.join(states, at_version, "left").join(black_ids, "company_id", "left")
              .join(black_names, "registered_name", "left"))
    return joined.select(
        F.get(versions, F.col("version_place")).alias("data_version"), "company_id", "company_name", "sector", "province", "regcap_amount",
        F.coalesce("revoked", F.lit(False)).alias("revoked"),
        F.coalesce(F.least("id_from", "name_from") <= F.col("version_place"), F.lit(False)).alias("blacklisted"))
