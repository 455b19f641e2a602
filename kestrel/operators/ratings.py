"""Reports over the published monthly ratings: history, watchlist, trends, tiers.

The version list (one entry per monthly snapshot) is small and grows by one
a month; it is read once per job as a short list of strings and used as an
array literal inside expressions, so per-company series are built with array
functions instead of a join against a version spine, and the version filters
are constants that prune scans. Per-company aggregates hold at most one entry
per version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import round_half_up, sign_int
from kestrel.functions.vocab import TIER_FOCUS, TIER_HIGH, TIER_MONITOR, TIER_RANK

COUNTERS = [
    "change_count", "lawsuit_count", "penalty_count", "enforcement_count",
    "abnormal_count", "branch_count", "high_risk_neighbours",
]


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per company and version: the largest ``rating_id`` wins.

    NULL company ids are dropped; copies of a rating collapse. ``max_by``
    keeps this a partial aggregate, not a window over a company's rows.
    """
    cols = [c for c in ratings.columns if c not in ("company_id", "data_version")]
    return (ratings.where(F.col("company_id").isNotNull())
            .groupBy("company_id", "data_version")
            .agg(F.max_by(F.struct(*cols), "rating_id").alias("r"))
            .select("company_id", "data_version", "r.*"))


# Version lists already read, by ratings table (the table is kept with its list
# so an id is never reused while its entry exists).
_VERSIONS: dict[int, tuple[DataFrame, list[str]]] = {}


def versions_of(rated: DataFrame) -> list[str]:
    """Ascending distinct versions: one short string per monthly snapshot.

    Read once per ratings table; every report over the same table reuses it.
    """
    hit = _VERSIONS.get(id(rated))
    if hit is not None and hit[0] is rated:
        return hit[1]
    rows = rated.select("data_version").distinct().collect()
    versions = sorted(r[0] for r in rows if r[0] is not None)
    _VERSIONS[id(rated)] = (rated, versions)
    return versions


def version_list(rated: DataFrame) -> Column:
    """Ascending array literal of all versions."""
    versions = versions_of(rated)
    if not versions:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(v) for v in versions])


def newest_versions(rated: DataFrame) -> tuple[Column, Column]:
    """(new, old): the largest and next-largest versions, as literals (NULL if absent)."""
    versions = versions_of(rated)
    new = F.lit(versions[-1]) if versions else F.lit(None).cast("string")
    old = F.lit(versions[-2]) if len(versions) >= 2 else F.lit(None).cast("string")
    return new, old


def high_tier_ids(rated: DataFrame) -> DataFrame:
    """``company_id`` of every company in the high tier at the newest version."""
    new_v, _ = newest_versions(rated)
    return (rated.where((F.col("data_version") == new_v) & (F.col("tier") == TIER_HIGH))
            .select("company_id").distinct())


def tier_rank(tier: Column) -> Column:
    expr = F.lit(0)
    for name, rank in TIER_RANK.items():
        expr = F.when(tier == name, F.lit(rank)).otherwise(expr)
    return expr


def _new_old(rated: DataFrame) -> tuple[DataFrame, DataFrame]:
    new_v, old_v = newest_versions(rated)
    new = rated.where(F.col("data_version") == new_v)
    old = rated.where(F.col("data_version") == old_v)
    return new, old


def _series(rated: DataFrame) -> DataFrame:
    """``company_id, scores (map version -> score), latest_score``."""
    return rated.groupBy("company_id").agg(
        F.map_from_entries(F.collect_list(F.struct("data_version", "risk_index"))).alias("scores"),
        F.max_by("risk_index", "data_version").alias("latest_score"))


def score_series(rated: DataFrame) -> DataFrame:
    """``company_id, score_series``: one score per version in ascending order,
    a missing version taking the company's latest score."""
    versions = version_list(rated)
    return _series(rated).select(
        "company_id",
        F.transform(versions, lambda v: F.coalesce(F.try_element_at(F.col("scores"), v),
                                                   F.col("latest_score"))).alias("score_series"))


def score_history(rated: DataFrame) -> DataFrame:
    """``company_id, data_version, score`` for every company and every version."""
    versions = version_list(rated)
    s = _series(rated)
    return s.select("company_id", "scores", "latest_score",
                    F.explode(versions).alias("data_version")).select(
        "company_id", "data_version",
        F.coalesce(F.try_element_at(F.col("scores"), F.col("data_version")),
                   F.col("latest_score")).alias("score"))


def company_report(rated: DataFrame) -> DataFrame:
    """Newest rating per company with tier movement, risk-increase flag and score series."""
    new, old = _new_old(rated)
    o = old.select("company_id", tier_rank(F.col("tier")).alias("old_rank"),
                   *[F.col(c).alias(f"old_{c}") for c in COUNTERS], F.lit(True).alias("had_old"))
    j = new.join(o, "company_id", "left")
    move = sign_int(tier_rank(F.col("tier")) - F.coalesce("old_rank", F.lit(0)))
    rose = F.lit(False)
    for c in COUNTERS:
        rose = rose | F.coalesce(F.col(c) > F.col(f"old_{c}"), F.lit(False))
    increase = F.when(F.col("had_old").isNull() | (move == 1) | rose, 1).otherwise(0)
    return (j.select("company_id", "company_name", "sector", "risk_index", "tier",
                     move.alias("tier_move"), increase.cast("int").alias("risk_increase"))
            .join(score_series(rated), "company_id", "left"))


def company_digest(rated: DataFrame) -> DataFrame:
    """Eight-column extract of the newest ratings with a display area."""
    new, _ = _new_old(rated)
    p, c, k = F.col("province"), F.col("city"), F.col("county")
    same = (p.isNotNull() & c.isNotNull()
            & (F.left(p, F.length(p) - 1) == F.left(c, F.length(c) - 1)))
    area = F.when(same, F.concat_ws("", c, k)).otherwise(F.concat_ws("", p, c))
    return new.select("company_id", "company_name", "sector", "risk_index", "tier",
                      "data_version", "is_black", F.nullif(area, F.lit("")).alias("area"))


def high_risk_watchlist(rated: DataFrame) -> DataFrame:
    """Companies high-tier at the newest version: since when, new, rising."""
    versions = version_list(rated)
    new_v, old_v = newest_versions(rated)
    high = rated.where(F.col("tier") == TIER_HIGH).select(
        "company_id", "data_version",
        (F.array_position(versions, F.col("data_version")) - 1).alias("idx"))
    w = Window.partitionBy("company_id").orderBy("idx")
    runs = high.withColumn("island", F.col("idx") - F.row_number().over(w))
    summary = runs.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("times_high"),
        F.max_by("island", "idx").alias("last_island"),
        F.max("idx").alias("last_idx"))
    since = (runs.join(summary, "company_id")
             .where(F.col("island") == F.col("last_island"))
             .groupBy("company_id").agg(F.min("data_version").alias("high_since")))
    new = rated.where((F.col("data_version") == new_v) & (F.col("tier") == TIER_HIGH))
    old_high = rated.where((F.col("data_version") == old_v) & (F.col("tier") == TIER_HIGH)).select(
        "company_id", F.col("risk_index").alias("old_score"), F.lit(True).alias("was_high"))
    j = new.join(summary, "company_id").join(since, "company_id").join(old_high, "company_id", "left")
    was = F.coalesce("was_high", F.lit(False))
    rise = F.when(F.col("times_high") == 1, F.lit(0)).otherwise(
        sign_int(F.col("risk_index") - F.coalesce("old_score", F.lit(0.0))))
    return j.select("company_id", "company_name", "risk_index", "high_since",
                    F.when(was, 0).otherwise(1).alias("is_new"), rise.cast("int").alias("rise"))


def sector_score_trend(rated: DataFrame) -> DataFrame:
    """Mean and exact median score per sector and version, scores of 100 excluded.

    ``median`` keeps a value -> count map per group; one-decimal scores have
    at most 1,001 distinct values, so the state stays small.
    """
    return (rated.where(F.col("risk_index") != 100)
            .groupBy("sector", "data_version")
            .agg(round_half_up(F.avg("risk_index"), 1).alias("mean_score"),
                 round_half_up(F.median("risk_index"), 1).alias("median_score"),
                 F.count(F.lit(1)).alias("n")))


def evidence_changes(rated: DataFrame) -> DataFrame:
    """Per company of the newest version and counter: value and direction of change."""
    new, old = _new_old(rated)
    o = old.select("company_id", *[F.col(c).alias(f"old_{c}") for c in COUNTERS],
                   F.lit(True).alias("had_old"))
    j = new.join(o, "company_id", "left")
    long = j.select("company_id", "had_old", F.explode(F.array(*[
        F.struct(F.lit(c).alias("counter"), F.col(c).alias("value"),
                 F.col(f"old_{c}").alias("old")) for c in COUNTERS])).alias("x"))
    return long.select(
        "company_id", F.col("x.counter").alias("counter"), F.col("x.value").alias("value"),
        F.when(F.col("had_old").isNull(), F.lit(0))
        .otherwise(sign_int(F.col("x.value") - F.col("x.old"))).cast("int").alias("isupdate"))


def ratings_baseline_pairs(rated: DataFrame, lag: int = 6) -> DataFrame:
    """Each rating paired with the company's rating ``lag`` versions earlier (or the first).

    A version's rows depend only on that version and its baseline, so any
    subset of versions can be recomputed and rewritten on its own.
    """
    versions = version_list(rated)
    cur = rated.select(
        "company_id", "data_version", "risk_index",
        F.element_at(versions, F.greatest(F.array_position(versions, F.col("data_version")) - lag,
                                          F.lit(1)).cast("int")).alias("base_version"))
    base = rated.select("company_id", F.col("data_version").alias("base_version"),
                        F.col("risk_index").alias("base_risk_index"))
    return cur.join(base, ["company_id", "base_version"], "left").select(
        "company_id", "data_version", "risk_index", "base_version", "base_risk_index")


def kth_largest(scores: DataFrame, value_col: str, ranks: dict[str, Column]) -> dict[str, Column]:
    """Exact k-th largest values of ``value_col`` as scalar subqueries.

    ``ranks`` maps a name to a (scalar) rank k >= 1. The values are reduced
    to a histogram first and a running count is taken over it; for
    one-decimal scores the histogram has at most 1,001 rows, so the single
    ordered window runs over the histogram, never over company rows.
    """
    hist = scores.groupBy(F.col(value_col).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    w = Window.orderBy(F.col("v").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("upto", F.sum("c").over(w))
    out = {}
    for name, k in ranks.items():
        out[name] = cum.where(F.col("upto") >= k).select(F.max("v")).scalar()
    return out


def risk_tiers(rated: DataFrame, high: float = 0.05, mid: float = 0.5) -> DataFrame:
    """Tiers across all sectors from exact cut-offs at the ``high`` and ``mid`` ranks."""
    new_v, _ = newest_versions(rated)
    new = rated.where(F.col("data_version") == new_v).select("company_id", "risk_index")
    n = new.select(F.count(F.lit(1))).scalar()

    def rank(f: float) -> Column:
        return F.least(F.greatest(F.floor(n * f) + 1, F.lit(1)), n)

    cut = kth_largest(new, "risk_index", {"high": rank(high), "mid": rank(mid)})
    s = F.col("risk_index")
    tier = (F.when(s > cut["high"], TIER_HIGH).when(s > cut["mid"], TIER_FOCUS)
            .otherwise(TIER_MONITOR))
    return new.select("company_id", "risk_index", tier.alias("tier"))


def approx_risk_cutoffs(rated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile per version, with the exact count."""
    return rated.groupBy("data_version").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("risk_index", 0.5, accuracy).alias("q50"),
        F.percentile_approx("risk_index", 0.95, accuracy).alias("q95"))


