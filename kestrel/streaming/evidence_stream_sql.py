"""Reference SQL (DuckDB dialect) for the streamed monthly evidence counts.

The stream's final result must equal this statement over the whole feed,
however the feed was cut into batches.
"""

MONTHLY_EVIDENCE_COUNTS_SQL = """
WITH ev AS (
  SELECT DISTINCT event_id, NULLIF(trim(company_id), '') AS company_id, kind, event_date, ingested_at
  FROM firm_events
),
counted AS (
  SELECT * FROM ev
  WHERE company_id IS NOT NULL AND event_date IS NOT NULL
    AND date_diff('day', last_day(event_date), CAST(ingested_at AS DATE)) <= 30
)
SELECT company_id, kind, strftime(event_date, '%Y-%m') AS month, count(DISTINCT event_id) AS n
FROM counted GROUP BY ALL
"""
