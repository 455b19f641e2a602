"""Exact duplicate detection by deterministic block naming.

Two texts are equal when their bytes are. Texts are cut into blocks of fixed
size; equal blocks get one integer name, taken from their place in sorted
order. Adjacent names are paired and the pairs are named the same way, until
one name is left for each text. Names stand for contents, not for hashes, so
two texts share their last name exactly when they are equal.

Only texts that agree in length and a 64-bit hash with some other text enter
the naming: a text without such a partner has no equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.llm.common import read_table, same, write_stage

#: Bytes of text in one block.
BLOCK_BYTES = 16384
#: Sorted runs that block names are numbered in; a name is its place in a run and the run's number.
NAME_RUNS = 1 << 16


def _named(contents: DataFrame, columns: list[str]) -> DataFrame:
    """Give each distinct row of `columns` an integer name from sorted order.

    Distinct contents are dealt over many runs by a hash. Within a run the
    sorted place is the name, so a recomputed task gives the same names.
    """
    run = F.pmod(F.xxhash64(*columns), F.lit(NAME_RUNS))
    place = F.row_number().over(Window.partitionBy("run").orderBy(*columns))
    return (contents.select(*columns).distinct()
            .withColumn("run", run)
            .select(*columns, (place.cast("long") * NAME_RUNS + F.col("run")).alias("name")))


def _identities(candidates: DataFrame, key: list[str]) -> DataFrame:
    """One integer per text (columns `key` and text): equal numbers mean equal texts."""
    data = F.col("text").cast("binary")
    n_blocks = F.greatest(F.lit(1), F.ceil(F.octet_length("text") / BLOCK_BYTES)).cast("int")
    slices = F.transform(F.sequence(F.lit(0), n_blocks - 1),
                         lambda i: F.substring(data, i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))
    blocks = candidates.select(*key, F.posexplode(slices).alias("place", "block"))
    names = _named(blocks, ["block"])
    named = write_stage(blocks.join(names, "block").select(*key, "place", "name"), "block-names")
    longest = named.agg(F.max("place")).first()[0] or 0
    while longest:
        half = F.col("place") % 2
        pairs = (named.groupBy(*key, F.expr("place div 2").cast("int").alias("place"))
                 .agg(F.max(F.when(half == 0, F.col("name"))).alias("left"),
                      F.max(F.when(half == 1, F.col("name"))).alias("right")))
        pairs = pairs.withColumn("right", F.coalesce("right", F.lit(-1)))  # the last block of an odd row
        names = _named(pairs, ["left", "right"])
        named = write_stage(pairs.join(names, ["left", "right"]).select(*key, "place", "name"), "pair-names")
        longest //= 2
    return named.select(*key, F.col("name").alias("identity"))


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) of equal text; the largest doc_id of a group stays.

    Returns one row per input row: doc_id, keep_id, group_size, kept,
    text_sha256. A null text counts as empty, and empty texts equal each other.
    Rows that repeat a doc_id and its text count in group_size and are marked
    alike. A null doc_id stays only if its group has no other id. Other columns
    are ignored; an empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    weak = [F.octet_length("text").alias("n_bytes"), F.xxhash64("text").alias("weak_hash")]
    key = ["doc_id", "n_bytes", "weak_hash"]
    summary = write_stage(texts.select("doc_id", *weak, F.sha2("text", 256).alias("text_sha256")), "text-summary")
    shared = (summary.groupBy("n_bytes", "weak_hash").agg(F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    candidates = write_stage(texts.select("doc_id", "text", *weak).join(shared, ["n_bytes", "weak_hash"], "left_semi")
                             .select(*key, "text"), "equal-candidates")
    identities = _identities(candidates, key).distinct()
    members = summary.join(identities, same(summary, identities, key)).select(summary["doc_id"], "identity")
    groups = members.groupBy("identity").agg(F.max("doc_id").alias("keep_id"),
                                             F.count(F.lit(1)).alias("group_size"))
    found = identities.join(groups, "identity").select(*key, "keep_id", "group_size")
    return (summary.join(found, same(summary, found, key), "left")
            .select(summary["doc_id"],
                    F.coalesce(found["keep_id"], summary["doc_id"]).alias("keep_id"),
                    F.coalesce(found["group_size"], F.lit(1)).cast("long").alias("group_size"),
                    "text_sha256")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which copy stays."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))
