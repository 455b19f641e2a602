"""Connected components of links that may outgrow any one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import write_stage


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets that links (left, right) connect; labels point at each set's first member."""
    while True:
        a, b = labels[left], labels[right]
        if (a == b).all():
            return
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != (deeper := labels[labels])).any():
            labels[:] = deeper


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node, from links (node, other).

    Alternates two steps until nothing changes. Each node first points its
    larger neighbours at its smallest one, then its smaller neighbours too.
    Both keep components intact and never add links, and trees shrink to stars
    in a few rounds. Returns (node, component) for nodes other than the
    smallest of their component.
    """
    links = links.where("node <> other").select(F.greatest("node", "other").alias("node"),
                                                F.least("node", "other").alias("other")).distinct()
    links, before = write_stage(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("other").alias("component"))
        before = state
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = _smallest(both)
        large = (both.join(least, "node").where("other > node")
                 .select(F.col("other").alias("node"), F.least("least", "node").alias("other")).distinct())
        large = write_stage(large, "large-stars")
        least = _smallest(large)
        small = large.join(least, "node")
        links = write_stage(
            small.select("node", F.col("least").alias("other"))
            .unionByName(small.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other")))
            .distinct(), "links")
