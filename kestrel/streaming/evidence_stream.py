"""Monthly evidence counts maintained from the evidence feed read as a stream.

Rules: a row needs a company id (trimmed) and an event date; copies of an
event (same ``event_id``) count once; a row is late when it is ingested more
than 30 days after the last day of its event month, and late rows are not
counted but kept in a side table. The count of a (company, kind, month) is
the number of distinct counted event ids.

Each micro-batch adds its new events to a table split by month and counts
again only the (company, kind, month) keys that it touches. It reads only the
months in the batch. Since late rows are turned away, a month is no longer read
once its 30 days have passed, and the stream itself holds no state, however long
it runs.

Every step can be repeated without harm. Events already in the table are not added
again, and counts are appended, where the largest of a key is the current one,
as a count never falls. So a stream stopped in the middle of a batch goes
on from its checkpoint without counting anything twice, and the result does not
depend on how the feed is cut into batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.sources.schemas import TABLES

LATE_AFTER_DAYS = 30

COUNT_KEY = ["company_id", "kind", "month"]
EVENT_SCHEMA = "event_id long, company_id string, kind string, month string"
COUNT_SCHEMA = "company_id string, kind string, month string, n long"


@dataclass
class StreamPaths:
    source: str        # folder (or file glob) of evidence Parquet files
    counted: str       # counted events, once each, in a folder for each month
    counts: str        # counts of each key as of the batches that touched it
    late: str          # side table of late rows
    checkpoint: str    # checkpoint root; each sink has its own sub-folder


def evidence_rows(events: DataFrame) -> DataFrame:
    """Usable rows with their month and late flag (row-local rules only)."""
    cid = F.nullif(F.trim("company_id"), F.lit(""))
    month_end = F.last_day("event_date")
    # The ingestion day is taken in UTC whatever the session time zone.
    ingested_day = F.to_date(F.to_utc_timestamp(F.col("ingested_at"), F.current_timezone()))
    late = F.datediff(ingested_day, month_end) > LATE_AFTER_DAYS
    return (events.select("event_id", cid.alias("company_id"), "kind", "event_date", "ingested_at")
            .where(F.col("company_id").isNotNull() & F.col("event_date").isNotNull())
            .select("*", F.date_format("event_date", "yyyy-MM").alias("month"), late.alias("late")))


def read_evidence_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TABLES["firm_events"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _distinct_events(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*COUNT_KEY).agg(F.count_distinct("event_id").alias("n"))


def add_batch(rows: DataFrame, paths: StreamPaths) -> None:
    """Add counted rows of one batch to the event table and renew the counts they touch."""
    spark = rows.sparkSession
    events = rows.select("event_id", *COUNT_KEY)
    touched = events.select(*COUNT_KEY).distinct().persist()
    try:
        # Calendar months, so a short list whatever the batch's size.
        months = [r.month for r in touched.select("month").distinct().collect()]
        if not months:
            return

        def stored() -> DataFrame:
            return spark.read.schema(EVENT_SCHEMA).parquet(paths.counted).where(F.col("month").isin(months))

        (events.distinct().join(stored(), ["event_id", *COUNT_KEY], "left_anti")
         .hint("rebalance", "month")
         .write.mode("append").partitionBy("month").parquet(paths.counted))
        (_distinct_events(stored().join(touched, COUNT_KEY, "left_semi"))
         .write.mode("append").parquet(paths.counts))
    finally:
        touched.unpersist()


def start_evidence_stream(spark: SparkSession, paths: StreamPaths, files_per_batch: int | None = None,
                          available_now: bool = True) -> list[StreamingQuery]:
    """Start the two queries: counted rows with their counts, and late rows.

    With ``available_now`` the queries process everything present and stop;
    otherwise they run continuously.
    """
    # Tables without rows, so that the first batch and an empty feed can read them.
    spark.createDataFrame([], EVENT_SCHEMA).write.mode("append").parquet(paths.counted)
    spark.createDataFrame([], COUNT_SCHEMA).write.mode("append").parquet(paths.counts)
    rows = evidence_rows(read_evidence_stream(spark, paths.source, files_per_batch))
    writers = {
        "counted": (rows.where(~F.col("late")).writeStream
                    .foreachBatch(lambda batch, _: add_batch(batch, paths))),
        "late": (rows.where(F.col("late")).writeStream.format("parquet").outputMode("append")
                 .option("path", paths.late)),
    }
    queries = []
    for name, writer in writers.items():
        writer = writer.option("checkpointLocation", f"{paths.checkpoint.rstrip('/')}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="1 minute")
        queries.append(writer.start())
    return queries


def run_evidence_stream(spark: SparkSession, paths: StreamPaths, files_per_batch: int | None = None) -> None:
    """Process everything currently in the source, then stop."""
    for q in start_evidence_stream(spark, paths, files_per_batch, available_now=True):
        q.awaitTermination()


def read_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """``company_id, kind, month, n``: the current counts."""
    return (spark.read.schema(COUNT_SCHEMA).parquet(paths.counts)
            .groupBy(*COUNT_KEY).agg(F.max("n").alias("n")))


def batch_counts(events: DataFrame) -> DataFrame:
    """The same counts computed over a whole table at once (the stream's fixed point)."""
    return _distinct_events(evidence_rows(events).where(~F.col("late")))
