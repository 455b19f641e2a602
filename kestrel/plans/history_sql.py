"""Reference SQL (DuckDB dialect) for the jobs over all published versions.

Each row is joined with every version that it belongs to, which is simple and
slow. The tests compare the jobs with these statements.
"""

from __future__ import annotations

from kestrel.plans.network_sql import REGISTRY, RUN, SECTOR_LIST
from kestrel.plans.profile_sql import RATED

DATED_VERSIONS = """versions AS (
  SELECT DISTINCT data_version, CAST(try_strptime(data_version, '%Y%m%d') AS DATE) AS d
  FROM rated WHERE try_strptime(data_version, '%Y%m%d') IS NOT NULL
)"""

DISTRESS_TRAINING_SET_SQL = f"""WITH {RUN}, {REGISTRY}, {RATED}, {DATED_VERSIONS},
ev AS (
  SELECT DISTINCT event_id, trim(company_id) AS cid, kind, event_date, action_cause, ingested_at
  FROM firm_events
  WHERE kind NOT IN ('hearing', 'judgment') OR trim(coalesce(action_cause, '')) NOT IN ('', 'NULL')
),
counts AS (
  SELECT v.data_version, cid,
    count_if(kind = 'patent') AS patents, count_if(kind = 'hearing') AS hearings,
    count_if(kind = 'judgment') AS judgments, count_if(kind = 'court_notice') AS court_notices,
    count_if(kind = 'penalty') AS penalties, count_if(kind = 'enforcement') AS enforcements,
    count_if(kind = 'default') AS defaults, count_if(kind = 'abnormal') AS abnormal,
    count_if(kind = 'regulator_penalty') AS regulator_penalties,
    count_if(kind = 'tender' AND event_date > d - 365) AS tenders,
    count_if(kind = 'award' AND event_date > d - 365) AS awards,
    count_if(kind = 'judgment' AND regexp_matches(action_cause, '非法吸收公众存款|集资诈骗')) AS fraud_judgments,
    count_if(kind IN ('hearing', 'judgment') AND contains(action_cause, '民间借贷')) AS lending_cases
  FROM ev JOIN versions v ON event_date <= d AND ingested_at < CAST(d + 1 AS TIMESTAMPTZ)
  GROUP BY 1, 2
),
ch AS (
  SELECT DISTINCT change_id, trim(company_id) AS cid, change_date, ingested_at,
    CASE WHEN contains(change_items, '法定代表人') THEN 1 WHEN contains(change_items, '股东') THEN 2
         WHEN contains(change_items, '注册资本') THEN 3 WHEN contains(change_items, '高管') THEN 4
         WHEN contains(change_items, '经营范围') THEN 5 ELSE 6 END AS cls
  FROM registry_changes
),
churn AS (
  SELECT v.data_version, cid,
    count_if(cls = 1) AS c1, count_if(cls = 2) AS c2, count_if(cls = 3) AS c3,
    count_if(cls = 4) AS c4, count_if(cls = 5) AS c5, count_if(cls = 6) AS c6
  FROM ch JOIN versions v ON change_date <= d AND ingested_at < CAST(d + 1 AS TIMESTAMPTZ)
  GROUP BY 1, 2
)
SELECT r.company_id, r.data_version, r.sector, r.distress_within_6m AS distress,
  CASE WHEN g.esdate <= v.d THEN v.d - g.esdate END AS age_days,
  coalesce(patents, 0) AS patents, coalesce(hearings, 0) AS hearings, coalesce(judgments, 0) AS judgments,
  coalesce(court_notices, 0) AS court_notices, coalesce(penalties, 0) AS penalties,
  coalesce(enforcements, 0) AS enforcements, coalesce(defaults, 0) AS defaults,
  coalesce(abnormal, 0) AS abnormal, coalesce(regulator_penalties, 0) AS regulator_penalties,
  coalesce(tenders, 0) AS tenders, coalesce(awards, 0) AS awards,
  coalesce(fraud_judgments, 0) AS fraud_judgments, coalesce(lending_cases, 0) AS lending_cases,
  coalesce(c1, 0) AS changes_representative, coalesce(c2, 0) AS changes_shareholder,
  coalesce(c3, 0) AS changes_capital, coalesce(c4, 0) AS changes_executive,
  coalesce(c5, 0) AS changes_scope, coalesce(c6, 0) AS changes_other
FROM rated r JOIN versions v USING (data_version)
LEFT JOIN registry_current g ON g.company_id = r.company_id
LEFT JOIN counts c ON c.cid = r.company_id AND c.data_version = r.data_version
LEFT JOIN churn h ON h.cid = r.company_id AND h.data_version = r.data_version
WHERE r.distress_within_6m IS NOT NULL"""

WARNING_BACKTEST_SQL = f"""WITH {RATED},
known AS (
  SELECT data_version, sector, risk_index, tier, distress_within_6m AS distress
  FROM rated WHERE distress_within_6m IS NOT NULL
),
scoped AS (SELECT * FROM known UNION ALL SELECT data_version, '全部', risk_index, tier, distress FROM known),
pairs AS (
  SELECT a.data_version, a.sector,
         avg(CASE WHEN a.risk_index > b.risk_index THEN 1.0 WHEN a.risk_index = b.risk_index THEN 0.5 ELSE 0 END) AS auc
  FROM scoped a JOIN scoped b ON a.data_version = b.data_version AND a.sector = b.sector AND a.distress AND NOT b.distress
  GROUP BY 1, 2
),
totals AS (
  SELECT data_version, sector, count(*) AS companies, count_if(distress) AS distressed,
         count_if(tier = '高危预警') AS warned, count_if(tier = '高危预警' AND distress) AS hits
  FROM scoped GROUP BY 1, 2
)
SELECT t.*, hits / nullif(warned, 0) AS precision, hits / nullif(distressed, 0) AS recall, auc
FROM totals t LEFT JOIN pairs USING (data_version, sector)"""

PAST_COHORTS_SQL = f"""WITH {RATED}, {DATED_VERSIONS},
cand AS (
  SELECT data_version, trim(company_id) AS company_id, trim(company_name) AS company_name, trim(tag) AS sector,
         list_position([{SECTOR_LIST}], trim(tag)) AS prio
  FROM firm_lists JOIN versions ON listed_on <= d
  WHERE list_name IN ('watch_tag', 'allow') AND trim(tag) IN ({SECTOR_LIST}) AND trim(company_id) <> ''
),
cohorts AS (
  SELECT data_version, company_id, company_name, sector FROM cand
  WHERE (data_version, company_id) NOT IN (
    SELECT (data_version, trim(company_id)) FROM firm_lists JOIN versions ON listed_on <= d
    WHERE list_name = 'deny' AND trim(tag) IN ({SECTOR_LIST}) AND company_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY data_version, company_id ORDER BY prio DESC, company_name) = 1
),
states AS (
  SELECT data_version, trim(company_id) AS company_id, trim(company_name) AS name, company_province, regcap_amount,
         enterprise_status IS NULL OR regexp_matches(enterprise_status, '吊销|注销') AS revoked
  FROM firm_registry JOIN versions ON updated_at < CAST(d + 1 AS TIMESTAMPTZ)
  QUALIFY row_number() OVER (PARTITION BY data_version, trim(company_id) ORDER BY updated_at DESC) = 1
),
black AS (
  SELECT data_version, trim(company_id) AS id, trim(company_name) AS name
  FROM firm_lists JOIN versions ON listed_on <= d WHERE list_name = 'blacklist'
)
SELECT c.data_version, c.company_id, c.company_name, c.sector, s.company_province AS province, s.regcap_amount,
       coalesce(s.revoked, false) AS revoked,
       EXISTS (SELECT 1 FROM black b WHERE b.data_version = c.data_version AND b.id = c.company_id)
       OR EXISTS (SELECT 1 FROM black b WHERE b.data_version = c.data_version AND b.name = s.name) AS blacklisted
FROM cohorts c LEFT JOIN states s USING (data_version, company_id)"""

REFERENCE_SQL = {
}
