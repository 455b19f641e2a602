"""Per-company inputs of the published risk snapshot: region, blacklist flag
and the evidence summary.

All outputs are one row per monitored company. The region table is a fixed
dimension of a few hundred county codes, so it is broadcast; everything
else is joined on the company id after being reduced to one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.vocab import UNKNOWN_REGION

# Evidence summary: published counter -> the evidence counters it adds up.
SUMMARY_COUNTERS = {
    "lawsuits": ["hearings", "judgments", "court_notices"],
    "penalties": ["penalties", "regulator_penalties"],
    "enforcements": ["enforcements", "defaults"],
    "abnormal": ["abnormal"],
    "branches": ["branches"],
}


def attach_region(cohort: DataFrame, registry: DataFrame, regions: DataFrame,
                  blacklisted: DataFrame) -> DataFrame:
    """``company_id, province, city, county, is_black`` for each monitored company.

    The county code of the current registry row is looked up in the region
    table; an unknown or missing code gives the placeholder for all three
    levels. ``is_black`` needs a registry row.
    """
    reg = registry.select("company_id", "company_county", F.lit(True).alias("registered"))
    black = blacklisted.select("company_id").distinct().withColumn("black", F.lit(True))
    codes = F.broadcast(regions.select(F.col("code").alias("company_county"),
                                       "province", "city", "county"))
    j = (cohort.select("company_id")
         .join(reg, "company_id", "left")
         .join(codes, "company_county", "left")
         .join(black, "company_id", "left"))
    known = F.col("province").isNotNull()
    return j.select(
        "company_id",
        *[F.when(known, F.col(c)).otherwise(F.lit(UNKNOWN_REGION)).alias(c)
          for c in ["province", "city", "county"]],
        (F.coalesce("registered", F.lit(False)) & F.coalesce("black", F.lit(False)))
        .alias("is_black"))


def evidence_summary(cohort: DataFrame, counters: DataFrame, change_histogram: DataFrame,
                     risky: DataFrame) -> DataFrame:
    """Seven published counters of each monitored company.

    ``risky`` holds the high-tier node count of each non-hub ego graph; a
    hub ego (or a company without a graph) reports 0.
    """
    changes = change_histogram.groupBy("company_id").agg(F.sum("n").alias("changes"))
    sums = [sum((F.coalesce(F.col(c), F.lit(0)) for c in parts), F.lit(0)).cast("long").alias(name)
            for name, parts in SUMMARY_COUNTERS.items()]
    high = risky.select(F.col("ego").alias("company_id"), F.col("high_nodes").alias("high_neighbours"))
    j = (cohort.select("company_id")
         .join(counters, "company_id", "left")
         .join(changes, "company_id", "left")
         .join(high, "company_id", "left"))
    return j.select("company_id", F.coalesce("changes", F.lit(0)).cast("long").alias("changes"),
                    *sums, F.coalesce("high_neighbours", F.lit(0)).cast("long")
                    .alias("high_neighbours"))
