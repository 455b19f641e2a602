"""Reference SQL (DuckDB dialect) for the profile and snapshot-input jobs.

Written independently of the Spark jobs, over views named after the raw
tables; the tests compare each job with the statement of the same name.
The registry-wide graph below differs from the cohort graph only in having
no cohort filter on the egos.
"""

from __future__ import annotations

from kestrel.plans.network_sql import COHORT, EVIDENCE, GRAPH, REGISTRY, RUN, with_stages

RATED = """rated AS (
  SELECT * FROM (SELECT DISTINCT * FROM risk_ratings WHERE company_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY company_id, data_version ORDER BY rating_id DESC) = 1
),
high AS (
  SELECT DISTINCT company_id FROM rated
  WHERE data_version = (SELECT max(data_version) FROM rated) AND tier = '高危预警'
)"""

WIDE_GRAPH = """wlr AS (
  SELECT NULLIF(trim(ego_id), '') AS ego, trim(source_id) AS src, trim(destination_id) AS dst,
         source_degree AS sd, destination_degree AS dd, source_isperson = 1 AS sp,
         destination_isperson = 1 AS dp, source_name AS sn, destination_name AS dn
  FROM firm_links
  WHERE source_degree <= 3 AND destination_degree <= 3 AND NULLIF(trim(ego_id), '') IS NOT NULL
),
whubs AS (SELECT ego FROM wlr GROUP BY ego HAVING count(*) >= 20000),
wkept AS (SELECT * FROM wlr WHERE ego NOT IN (SELECT ego FROM whubs)),
wninfo AS (
  SELECT ego, node, min(deg) AS deg, bool_or(person) AS person, min(name) AS name FROM (
    SELECT ego, src AS node, sd AS deg, sp AS person, sn AS name FROM wkept
    UNION ALL SELECT ego, dst, dd, dp, dn FROM wkept
  ) GROUP BY ego, node
),
wnodes AS (
  SELECT e.ego, e.node, CASE WHEN e.node = e.ego THEN 0 ELSE n.deg END AS hop,
         CASE WHEN e.node = e.ego THEN false ELSE coalesce(n.person, false) END AS is_person,
         n.name
  FROM (SELECT ego, node FROM wninfo UNION SELECT DISTINCT ego, ego FROM wkept) e
  LEFT JOIN wninfo n USING (ego, node)
),
wegos AS (SELECT DISTINCT ego FROM wkept),
pn AS (
  SELECT n.ego, n.node, n.hop, n.is_person, n.name,
         NOT n.is_person AND coalesce(e.hearings, 0) > 0 AS hearings,
         NOT n.is_person AND coalesce(e.judgments, 0) > 0 AS judgments,
         NOT n.is_person AND coalesce(e.court_notices, 0) > 0 AS court_notices,
         NOT n.is_person AND coalesce(e.lending_cases, 0) > 0 AS lending_cases,
         NOT n.is_person AND coalesce(e.penalties, 0) > 0 AS penalties,
         NOT n.is_person AND coalesce(e.enforcements, 0) > 0 AS enforcements,
         NOT n.is_person AND coalesce(e.defaults, 0) > 0 AS defaults,
         NOT n.is_person AND coalesce(e.abnormal, 0) > 0 AS abnormal,
         NOT n.is_person AND n.node IN (SELECT company_id FROM change_histogram) AS changes,
         NOT n.is_person AND n.node IN (SELECT company_id FROM blacklisted) AS blacklisted,
         NOT n.is_person AND n.node IN (SELECT company_id FROM high) AS high_tier,
         NOT n.is_person AND n.node IN (SELECT company_id FROM cohort) AS in_cohort,
         NOT n.is_person AND coalesce(r.revoked, false) AS revoked,
         NOT n.is_person AND coalesce(e.hearings + e.judgments + e.court_notices, 0) > 0 AS litigant,
         CASE WHEN NOT n.is_person THEN r.company_province END AS province,
         CASE WHEN NOT n.is_person THEN r.address END AS address
  FROM wnodes n
  LEFT JOIN evidence_counters e ON e.company_id = n.node
  LEFT JOIN registry_current r ON r.company_id = n.node
),
ks(k) AS (VALUES (1), (2), (3))"""

_WIDE = (RUN, COHORT, REGISTRY, EVIDENCE, RATED, WIDE_GRAPH)

NEIGHBOUR_FLAG_COUNTS_SQL = with_stages("""marks(mark) AS (VALUES ('hearings'), ('judgments'),
  ('court_notices'), ('lending_cases'), ('penalties'), ('enforcements'), ('defaults'),
  ('abnormal'), ('changes'), ('blacklisted'), ('high_tier'), ('in_cohort'), ('revoked')),
pnl AS (
  UNPIVOT (SELECT ego, node, hop, is_person, hearings, judgments, court_notices, lending_cases,
                  penalties, enforcements, defaults, abnormal, changes, blacklisted, high_tier,
                  in_cohort, revoked FROM pn)
  ON hearings, judgments, court_notices, lending_cases, penalties, enforcements, defaults,
     abnormal, changes, blacklisted, high_tier, in_cohort, revoked
  INTO NAME mark VALUE flag
),
cnt AS (
  SELECT ego, k, mark, count(DISTINCT node) AS c FROM pnl, ks
  WHERE flag AND NOT is_person AND hop BETWEEN 1 AND k GROUP BY ALL
)
SELECT g.ego, CAST(ks.k AS INTEGER) AS k, m.mark, coalesce(c.c, 0) AS companies
FROM wegos g CROSS JOIN ks CROSS JOIN marks m
LEFT JOIN cnt c ON c.ego = g.ego AND c.k = ks.k AND c.mark = m.mark""", *_WIDE)

LITIGANT_NEIGHBOURS_SQL = with_stages("""cnt AS (
  SELECT ego, k, count(DISTINCT node) AS c FROM pn, ks
  WHERE litigant AND hop BETWEEN 1 AND k GROUP BY ALL
)
SELECT g.ego, CAST(ks.k AS INTEGER) AS k, coalesce(c.c, 0) AS litigants
FROM wegos g CROSS JOIN ks LEFT JOIN cnt c ON c.ego = g.ego AND c.k = ks.k""", *_WIDE)

SAME_ADDRESS_NEIGHBOURS_SQL = with_stages("""ego_addr AS (
  SELECT ego, address AS ego_address FROM pn WHERE hop = 0
),
cnt AS (
  SELECT p.ego, k, count(DISTINCT p.node) AS c FROM pn p JOIN ego_addr a USING (ego), ks
  WHERE NOT p.is_person AND p.name IS NOT NULL AND a.ego_address IS NOT NULL
    AND p.address = a.ego_address AND p.hop BETWEEN 1 AND k
  GROUP BY ALL
)
SELECT g.ego, CAST(ks.k AS INTEGER) AS k, coalesce(c.c, 0) AS same_address
FROM wegos g CROSS JOIN ks LEFT JOIN cnt c ON c.ego = g.ego AND c.k = ks.k""", *_WIDE)

TOP_PROVINCES_SQL = with_stages("""cnt AS (
  SELECT ego, province, count(DISTINCT node) AS companies FROM pn
  WHERE NOT is_person AND hop BETWEEN 0 AND 3 AND province IS NOT NULL
  GROUP BY ALL
)
SELECT ego, CAST(rank AS INTEGER) AS rank, province, companies FROM (
  SELECT *, row_number() OVER (PARTITION BY ego ORDER BY companies DESC, province) AS rank FROM cnt
) WHERE rank <= 3""", *_WIDE)

RISKY_NEIGHBOUR_COUNTS_SQL = with_stages("""SELECT ego,
  count(DISTINCT node) FILTER (WHERE node IN (SELECT company_id FROM high)) AS high_nodes,
  count(DISTINCT node) FILTER (WHERE node IN (SELECT company_id FROM blacklisted)) AS black_nodes
FROM nodes GROUP BY ego""", RUN, COHORT, REGISTRY, EVIDENCE, RATED, GRAPH)

EVIDENCE_SUMMARY_SQL = with_stages("""risky AS (
  SELECT ego, count(DISTINCT node) FILTER (WHERE node IN (SELECT company_id FROM high)) AS high_nodes
  FROM nodes GROUP BY ego
),
ch AS (SELECT company_id, sum(n) AS changes FROM change_histogram GROUP BY company_id)
SELECT c.company_id,
       CAST(coalesce(ch.changes, 0) AS BIGINT) AS changes,
       coalesce(e.hearings + e.judgments + e.court_notices, 0) AS lawsuits,
       coalesce(e.penalties + e.regulator_penalties, 0) AS penalties,
       coalesce(e.enforcements + e.defaults, 0) AS enforcements,
       coalesce(e.abnormal, 0) AS abnormal,
       coalesce(e.branches, 0) AS branches,
       coalesce(r.high_nodes, 0) AS high_neighbours
FROM cohort c
LEFT JOIN evidence_counters e USING (company_id)
LEFT JOIN ch USING (company_id)
LEFT JOIN risky r ON r.ego = c.company_id""", RUN, COHORT, REGISTRY, EVIDENCE, RATED, GRAPH)

ATTACH_REGION_SQL = with_stages("""SELECT c.company_id,
       coalesce(g.province, '无') AS province, coalesce(g.city, '无') AS city,
       coalesce(g.county, '无') AS county,
       r.company_id IS NOT NULL AND c.company_id IN (SELECT company_id FROM blacklisted) AS is_black
FROM cohort c
LEFT JOIN registry_current r USING (company_id)
LEFT JOIN region_codes g ON g.code = r.company_county""", RUN, COHORT, REGISTRY)

REFERENCE_SQL = {
}
