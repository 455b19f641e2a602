"""Monitored cohort: which companies are watched this run, one sector each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import clean_id
from kestrel.functions.vocab import SECTORS_BY_PRIORITY


def _priority(tag, sectors: Sequence[str]):
    expr = F.lit(None).cast("int")
    for rank, sector in enumerate(sectors):
        expr = F.when(tag == sector, F.lit(rank)).otherwise(expr)
    return expr


def cohort_candidates(lists: DataFrame, sectors: Sequence[str] = SECTORS_BY_PRIORITY,
                      candidate_lists: Sequence[str] = ("watch_tag", "allow"),
                      keep: Sequence[str] = ()) -> DataFrame:
    """Tagged and allow-listed companies limited to monitored sectors.

    Returns ``company_id, company_name, sector, priority`` (higher wins) and
    the list columns in ``keep``.
    """
    tag = F.trim("tag")
    return (lists
            .where(F.col("list_name").isin(list(candidate_lists)) & tag.isin(list(sectors)))
            .select(clean_id("company_id").alias("company_id"),
                    F.trim("company_name").alias("company_name"),
                    tag.alias("sector"),
                    _priority(tag, sectors).alias("priority"), *keep)
            .where(F.col("company_id").isNotNull()))


def resolve_sector(candidates: DataFrame) -> DataFrame:
    """One row per id with its highest-priority sector.

    The name comes from a candidate row of that sector, the smallest if
    several, so the result does not depend on row order. An aggregate (not
    a window) keeps the work partial on the map side even for a hot id.
    """
    best = F.min(F.struct((-F.col("priority")).alias("p"), F.col("company_name").alias("n"),
                          F.col("sector").alias("s")))
    return (candidates.groupBy("company_id").agg(best.alias("b"))
            .select("company_id", F.col("b.n").alias("company_name"),
                    F.col("b.s").alias("sector")))


def apply_exclusions(cohort: DataFrame, lists: DataFrame,
                     sectors: Sequence[str] = SECTORS_BY_PRIORITY) -> DataFrame:
    """Drop ids on the exclusion list under any monitored sector."""
    deny = (lists.where((F.col("list_name") == "deny") & F.trim("tag").isin(list(sectors)))
            .select(clean_id("company_id").alias("company_id"))
            .where(F.col("company_id").isNotNull()))
    return cohort.join(deny, "company_id", "left_anti")


def monthly_cohort(lists: DataFrame, sectors: Sequence[str] = SECTORS_BY_PRIORITY) -> DataFrame:
    """The run's cohort: ``company_id, company_name, sector``."""
    return apply_exclusions(resolve_sector(cohort_candidates(lists, sectors)), lists, sectors)
