"""Clean a text corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it kept: toxic documents
go, then exact copies, near copies and documents with benchmark passages. The
last stage encodes what is left.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import byte_bpe, decontamination, exact_dedup, simhash, toxicity
from kestrel.llm.common import read_table, write_stage


def _row_key(text_sha256: Column) -> Column:
    """Tells rows apart by doc_id and text, since different texts may share a doc_id."""
    return F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("none")), text_sha256)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("row_key", _row_key(F.sha2(F.coalesce("text", F.lit("")), 256)))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below the threshold."""
    scored = toxicity.toxicity_of(spark, docs, sf_dir)
    return scored.where(F.col("score") < toxicity.THRESHOLD).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, and one row of it."""
    copies = (exact_dedup.find_exact_duplicates(docs).where("group_size > 1")
              .groupBy(_row_key(F.col("text_sha256")).alias("row_key")).agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("n")))
    copies = write_stage(copies.where("not kept or n > 1"), "copies")
    keyed = _keyed(docs)
    repeated = keyed.join(copies.where("kept"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return keyed.join(copies, "row_key", "left_anti").unionByName(repeated).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    keyed = write_stage(docs.withColumn("row_key", F.monotonically_increasing_id()), "numbered-documents")
    found = simhash.find_near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    members = write_stage(keyed.select("row_key", "doc_id").join(found.select(F.col("doc_id").alias("row_key"), "component_id"), "row_key"), "near-copies")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_key"))["row_key"]
    groups = members.groupBy("component_id").agg(first.alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    gone = members.join(groups, "component_id").where("row_key <> first")
    return keyed.join(gone, "row_key", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without benchmark passages."""
    keyed = _keyed(docs)
    found = decontamination.find_passages(keyed.select(F.col("row_key").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return keyed.join(found.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    encoded = byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    return encoded.select("doc_id", "token_ids", F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_stage(stage(spark, docs, sf_dir), name)
    return docs
