"""Reference SQL (DuckDB dialect) for the network jobs.

Each ``*_SQL`` constant states in plain SQL what the job of the same name
returns, over views named after the raw tables. The tests run these in
DuckDB and compare them with the Spark jobs. The fragments below are the
shared stages written once: run date, cohort, cleaned registry, evidence
counters and the ego graph.
"""

from __future__ import annotations

SECTOR_LIST = "'新兴金融', '交易场所', '私募基金', '网络借贷', '融资担保', '小额贷款'"

RUN = """run AS (
  SELECT CAST(strptime(max(trim(dt)), '%Y%m%d') AS DATE) AS as_of FROM firm_registry
)"""

COHORT = f"""cand AS (
  SELECT NULLIF(trim(company_id), '') AS company_id, trim(company_name) AS company_name,
         trim(tag) AS sector,
         CASE trim(tag) WHEN '新兴金融' THEN 0 WHEN '交易场所' THEN 1 WHEN '私募基金' THEN 2
                        WHEN '网络借贷' THEN 3 WHEN '融资担保' THEN 4 WHEN '小额贷款' THEN 5 END AS prio
  FROM firm_lists
  WHERE list_name IN ('watch_tag', 'allow') AND trim(tag) IN ({SECTOR_LIST})
),
denied AS (
  SELECT DISTINCT NULLIF(trim(company_id), '') AS company_id FROM firm_lists
  WHERE list_name = 'deny' AND trim(tag) IN ({SECTOR_LIST}) AND NULLIF(trim(company_id), '') IS NOT NULL
),
cand_best AS (
  SELECT company_id, max(prio) AS prio FROM cand WHERE company_id IS NOT NULL GROUP BY company_id
),
cohort AS (
  SELECT b.company_id, min(c.company_name) AS company_name, min(c.sector) AS sector
  FROM cand_best b JOIN cand c ON c.company_id = b.company_id AND c.prio = b.prio
  WHERE b.company_id NOT IN (SELECT company_id FROM denied)
  GROUP BY b.company_id
)"""

REGISTRY = """reg_ranked AS (
  SELECT r.*, NULLIF(trim(company_id), '') AS cid,
         row_number() OVER (PARTITION BY NULLIF(trim(company_id), '') ORDER BY updated_at DESC) AS rn
  FROM firm_registry r
),
registry_current AS (
  SELECT cid AS company_id, company_name, regcap_amount, realcap_amount,
         CASE WHEN esdate >= DATE '1949-10-01' AND esdate <= (SELECT as_of FROM run)
              THEN esdate END AS esdate,
         operate_scope, NULLIF(trim(address), '') AS address,
         (enterprise_status IS NULL OR strpos(enterprise_status, '吊销') > 0
          OR strpos(enterprise_status, '注销') > 0) AS revoked,
         (ipo_company IS NOT NULL AND lower(trim(ipo_company)) NOT IN ('', 'null')) AS listed,
         company_province, company_county, updated_at
  FROM reg_ranked WHERE rn = 1 AND cid IS NOT NULL
),
blacklisted AS (
  SELECT NULLIF(trim(company_id), '') AS company_id FROM firm_lists
  WHERE list_name = 'blacklist' AND NULLIF(trim(company_id), '') IS NOT NULL
  UNION
  SELECT company_id FROM registry_current
  WHERE trim(company_name) IN (SELECT trim(company_name) FROM firm_lists WHERE list_name = 'blacklist')
),
address_match AS (
  SELECT company_id,
         address IS NOT NULL AND address IN (
           SELECT address FROM registry_current
           WHERE company_id IN (SELECT company_id FROM blacklisted) AND address IS NOT NULL
         ) AS address_match
  FROM registry_current
),
scope_class AS (
  SELECT company_id,
         CASE WHEN regexp_matches(coalesce(operate_scope, ''),
                '民间借贷|民间融资|资产管理|养老|艺术品|生态农业|养生|新能源|生物科技|环保科技|投资管理|基金管理|支付业务|互联网支付|电子支付|货币兑换|移动电话支付|银行卡收单|预付卡受理|金融信息服务|电子商务|投资咨询|基金募集|基金销售|征信|经济贸易咨询|财务咨询|风险投资|资产经营|众筹|财富管理|纳米')
              THEN 'k_1'
              WHEN regexp_matches(coalesce(operate_scope, ''),
                '投资|咨询|贸易|租赁|保理|交易场所|小额贷款|担保|金融信息服务|网络科技|信息科技|信息技术')
              THEN 'k_2'
              ELSE 'k_0' END AS scope_class
  FROM registry_current
)"""

EVIDENCE = """ev AS (
  SELECT DISTINCT * FROM firm_events
),
evc AS (
  SELECT NULLIF(trim(company_id), '') AS company_id, kind, event_date, action_cause,
         CASE
           WHEN kind IN ('trademark', 'branch') THEN true
           WHEN kind IN ('hearing', 'judgment') THEN event_date <= as_of AND action_cause IS NOT NULL
                AND trim(action_cause) NOT IN ('', 'NULL')
           WHEN kind IN ('tender', 'award') THEN event_date > as_of - 365 AND event_date <= as_of
           WHEN kind IN ('patent', 'court_notice', 'penalty', 'enforcement', 'default', 'abnormal',
                         'regulator_penalty') THEN event_date <= as_of
           ELSE false
         END AS counted
  FROM ev, run
),
evidence_counters AS (
  SELECT company_id,
         count_if(kind = 'patent') AS patents, count_if(kind = 'trademark') AS trademarks,
         count_if(kind = 'hearing') AS hearings, count_if(kind = 'judgment') AS judgments,
         count_if(kind = 'court_notice') AS court_notices, count_if(kind = 'penalty') AS penalties,
         count_if(kind = 'enforcement') AS enforcements, count_if(kind = 'default') AS defaults,
         count_if(kind = 'abnormal') AS abnormal,
         count_if(kind = 'regulator_penalty') AS regulator_penalties,
         count_if(kind = 'branch') AS branches, count_if(kind = 'tender') AS tenders,
         count_if(kind = 'award') AS awards,
         count_if(kind = 'judgment' AND (strpos(action_cause, '非法吸收公众存款') > 0
                                         OR strpos(action_cause, '集资诈骗') > 0)) AS fraud_judgments,
         count_if(kind IN ('hearing', 'judgment') AND strpos(action_cause, '民间借贷') > 0) AS lending_cases
  FROM evc WHERE counted AND company_id IS NOT NULL
  GROUP BY company_id
),
changes AS (
  SELECT DISTINCT * FROM registry_changes
),
change_histogram AS (
  SELECT NULLIF(trim(company_id), '') AS company_id, trim(change_items) AS change_item, count(*) AS n
  FROM changes, run
  WHERE change_date <= as_of AND NULLIF(trim(company_id), '') IS NOT NULL
  GROUP BY ALL
),
capital_series AS (
  SELECT change_id, NULLIF(trim(company_id), '') AS company_id, change_date,
         coalesce(sign(d) * floor(abs(d) * 10 + 0.5 + 1e-9) / 10, 0.0) AS delta
  FROM (
    SELECT *, TRY_CAST(regexp_extract(replace(content_after_change, ',', ''), '[0-9.]+') AS DOUBLE)
              - TRY_CAST(regexp_extract(replace(content_before_change, ',', ''), '[0-9.]+') AS DOUBLE) AS d
    FROM changes
  ), run
  WHERE strpos(change_items, '注册资本') > 0 AND change_date <= as_of
    AND NULLIF(trim(company_id), '') IS NOT NULL
),
hiring AS (
  SELECT company_id, dimension, value, sum(headcount) AS headcount FROM (
    SELECT NULLIF(trim(company_id), '') AS company_id, 'education' AS dimension,
           trim(education_required) AS value, coalesce(headcount, 0) AS headcount
    FROM ev, run WHERE kind = 'job_ad' AND event_date <= as_of
    UNION ALL
    SELECT NULLIF(trim(company_id), ''), 'industry', trim(industry), coalesce(headcount, 0)
    FROM ev, run WHERE kind = 'job_ad' AND event_date <= as_of
  ) WHERE company_id IS NOT NULL
  GROUP BY ALL
)"""

GRAPH = """lr AS (
  SELECT NULLIF(trim(ego_id), '') AS ego, trim(source_id) AS src, trim(destination_id) AS dst,
         source_degree AS sd, destination_degree AS dd, source_isperson = 1 AS sp,
         destination_isperson = 1 AS dp, source_name AS sn, destination_name AS dn,
         relation_type = 'INVEST' AS inv
  FROM firm_links WHERE source_degree <= 3 AND destination_degree <= 3
),
lrc AS (SELECT * FROM lr WHERE ego IN (SELECT company_id FROM cohort)),
hubs AS (SELECT ego, count(*) AS rows FROM lrc GROUP BY ego HAVING count(*) >= 20000),
kept AS (SELECT * FROM lrc WHERE ego NOT IN (SELECT ego FROM hubs)),
nrow AS (
  SELECT ego, src AS node, sd AS deg, sp AS person, sn AS name FROM kept
  UNION ALL SELECT ego, dst, dd, dp, dn FROM kept
),
ninfo AS (
  SELECT ego, node, min(deg) AS deg, bool_or(person) AS person, min(name) AS name
  FROM nrow GROUP BY ego, node
),
edges AS (
  SELECT k.ego, k.src, k.dst, s.deg AS src_hop, d.deg AS dst_hop, s.person AS src_is_person,
         d.person AS dst_is_person, bool_or(k.inv) AS is_invest
  FROM kept k JOIN ninfo s ON s.ego = k.ego AND s.node = k.src
              JOIN ninfo d ON d.ego = k.ego AND d.node = k.dst
  GROUP BY ALL
),
outdeg AS (SELECT ego, src AS node, count(*) AS out_degree FROM edges GROUP BY ego, src),
nodes AS (
  SELECT e.ego, e.node, CAST(CASE WHEN e.node = e.ego THEN 0 ELSE n.deg END AS INTEGER) AS hop,
         CASE WHEN e.node = e.ego THEN false ELSE coalesce(n.person, false) END AS is_person,
         n.name, coalesce(o.out_degree, 0) AS out_degree
  FROM (SELECT ego, node FROM ninfo
        UNION SELECT company_id, company_id FROM cohort
        WHERE company_id NOT IN (SELECT ego FROM hubs)) e
  LEFT JOIN ninfo n USING (ego, node) LEFT JOIN outdeg o USING (ego, node)
),
egos AS (SELECT ego FROM nodes WHERE node = ego),
attrs AS (
  SELECT c.company_id, r.company_name, r.esdate, r.address, r.regcap_amount, r.realcap_amount,
         coalesce(r.revoked, false) AS revoked, coalesce(r.listed, false) AS listed,
         c.company_id IN (SELECT company_id FROM cohort) AS in_cohort,
         c.company_id IN (SELECT NULLIF(trim(company_id), '') FROM firm_lists
                          WHERE list_name = 'state_owned' AND NULLIF(trim(company_id), '') IS NOT NULL)
           AS is_state_owned,
         c.company_id IN (SELECT company_id FROM blacklisted) AS is_blacklisted,
         c.company_id IN (SELECT NULLIF(trim(company_id), '') FROM firm_websites
                          WHERE record_license IS NOT NULL AND NULLIF(trim(company_id), '') IS NOT NULL)
           AS has_license,
         coalesce(e.hearings, 0) AS hearings, coalesce(e.judgments, 0) AS judgments,
         coalesce(e.enforcements, 0) AS enforcements, coalesce(e.defaults, 0) AS defaults,
         coalesce(e.penalties, 0) AS penalties, coalesce(e.branches, 0) AS branches,
         coalesce(e.court_notices, 0) AS court_notices, coalesce(e.lending_cases, 0) AS lending_cases,
         coalesce(e.fraud_judgments, 0) AS fraud_judgments, coalesce(e.abnormal, 0) AS abnormal,
         coalesce(e.regulator_penalties, 0) AS regulator_penalties,
         coalesce(a.address_match, false) AS address_match, s.scope_class
  FROM (SELECT DISTINCT node AS company_id FROM nodes WHERE NOT is_person) c
  LEFT JOIN registry_current r USING (company_id)
  LEFT JOIN evidence_counters e USING (company_id)
  LEFT JOIN address_match a USING (company_id)
  LEFT JOIN scope_class s USING (company_id)
),
an AS (
  SELECT n.*, a.* EXCLUDE (company_id) FROM nodes n LEFT JOIN attrs a ON a.company_id = n.node
)"""


def with_stages(body: str, *stages: str) -> str:
    """A full statement: the shared stages as CTEs, then ``body``'s CTEs and SELECT.

    ``body`` is either a bare SELECT or starts with more ``name AS (...)``
    definitions followed by a SELECT.
    """
    return "WITH " + ",\n".join(stages) + (",\n" if not body.lstrip().upper().startswith("SELECT") else "\n") + body


_BASE = (RUN, COHORT, REGISTRY, EVIDENCE)
_NET = (RUN, COHORT, REGISTRY, EVIDENCE, GRAPH)

MONTHLY_COHORT_SQL = with_stages("SELECT * FROM cohort", RUN, COHORT)

REGISTRY_CURRENT_SQL = with_stages("SELECT * FROM registry_current", *_BASE)

SCOPE_CLASSIFICATION_SQL = with_stages("SELECT * FROM scope_class", *_BASE)

BLACKLIST_ADDRESS_MATCH_SQL = with_stages("SELECT * FROM address_match", *_BASE)

PROVINCE_BLACKLIST_COUNTS_SQL = with_stages("""prov AS (
  SELECT company_province AS province,
         count_if(company_id IN (SELECT company_id FROM blacklisted)) AS blacklisted,
         count_if(company_id IN (SELECT company_id FROM cohort)) AS monitored
  FROM registry_current
  WHERE company_province IS NOT NULL AND company_province <> 'NULL'
  GROUP BY company_province
)
SELECT province, blacklisted, monitored,
       floor(blacklisted / (monitored + 0.0001) * 10000 + 0.5 + 1e-9) / 10000 AS ratio
FROM prov WHERE blacklisted > 0 OR monitored > 0""", *_BASE)

PROVINCE_RISK_SQL = with_stages("""prov AS (
  SELECT company_province AS province,
         count_if(company_id IN (SELECT company_id FROM blacklisted)) AS blacklisted,
         count_if(company_id IN (SELECT company_id FROM cohort)) AS monitored
  FROM registry_current
  WHERE company_province IS NOT NULL AND company_province <> 'NULL'
  GROUP BY company_province
)
SELECT c.company_id, r.company_province AS province,
       coalesce(floor(p.blacklisted / (p.monitored + 0.0001) * 10000 + 0.5 + 1e-9) / 10000, 0.0) AS ratio
FROM cohort c LEFT JOIN registry_current r USING (company_id)
LEFT JOIN prov p ON p.province = r.company_province""", *_BASE)

EVENTS_QUARANTINE_SQL = with_stages("""SELECT event_id, NULLIF(trim(company_id), '') AS company_id, kind, event_date,
  CASE WHEN NULLIF(trim(company_id), '') IS NULL THEN 'no_company'
       WHEN kind NOT IN ('patent', 'trademark', 'hearing', 'judgment', 'court_notice', 'penalty',
                         'enforcement', 'default', 'abnormal', 'regulator_penalty', 'branch',
                         'tender', 'award', 'job_ad') THEN 'bad_kind'
       WHEN event_date IS NULL AND kind NOT IN ('trademark', 'branch') THEN 'no_date'
       WHEN event_date < DATE '1949-10-01' THEN 'placeholder_date'
       WHEN event_date > as_of THEN 'future'
  END AS reason
FROM ev, run""", RUN, EVIDENCE)

EVIDENCE_COUNTERS_SQL = with_stages("SELECT * FROM evidence_counters", RUN, EVIDENCE)

CHANGE_HISTOGRAM_SQL = with_stages("SELECT * FROM change_histogram", RUN, EVIDENCE)

CAPITAL_CHANGE_SERIES_SQL = with_stages("SELECT * FROM capital_series", RUN, EVIDENCE)

HIRING_HISTOGRAMS_SQL = with_stages("SELECT * FROM hiring", RUN, EVIDENCE)

EGO_GRAPH_EDGES_SQL = with_stages("SELECT * FROM edges", *_NET)

EGO_GRAPH_NODES_SQL = with_stages("SELECT * FROM nodes", *_NET)

COMPANY_ATTRIBUTES_SQL = with_stages("""SELECT company_id, company_name, esdate, address, regcap_amount,
  realcap_amount, revoked, listed, in_cohort, is_state_owned, is_blacklisted, has_license,
  hearings, judgments, enforcements, defaults, penalties, branches
FROM attrs""", *_NET)

HOP_EVIDENCE_SQL = with_stages("""counters(counter) AS (
  VALUES ('hearings'), ('judgments'), ('court_notices'), ('lending_cases'), ('fraud_judgments'),
         ('penalties'), ('enforcements'), ('defaults'), ('abnormal'), ('regulator_penalties'), ('revoked')
),
vals AS (
  SELECT ego, hop, counter,
         CASE counter WHEN 'hearings' THEN hearings WHEN 'judgments' THEN judgments
           WHEN 'court_notices' THEN court_notices WHEN 'lending_cases' THEN lending_cases
           WHEN 'fraud_judgments' THEN fraud_judgments WHEN 'penalties' THEN penalties
           WHEN 'enforcements' THEN enforcements WHEN 'defaults' THEN defaults
           WHEN 'abnormal' THEN abnormal WHEN 'regulator_penalties' THEN regulator_penalties
           WHEN 'revoked' THEN CAST(revoked AS INTEGER) END AS v
  FROM an, counters WHERE NOT is_person
),
agg AS (SELECT ego, hop, counter, sum(v) AS total, count_if(v <> 0) AS companies FROM vals GROUP BY ALL)
SELECT e.ego, h.hop, c.counter, coalesce(a.total, 0) AS total, coalesce(a.companies, 0) AS companies
FROM egos e CROSS JOIN (VALUES (0), (1), (2), (3)) h(hop) CROSS JOIN counters c
LEFT JOIN agg a ON a.ego = e.ego AND a.hop = h.hop AND a.counter = c.counter""", *_NET)

_HOP_SUMS = """hs AS (
  SELECT e.ego, h.hop,
    coalesce(sum(a.hearings + a.judgments + a.court_notices + a.lending_cases + a.fraud_judgments), 0)
    + coalesce(count_if(a.hearings > 0), 0) + coalesce(count_if(a.judgments > 0), 0)
    + coalesce(count_if(a.court_notices > 0), 0) + coalesce(count_if(a.lending_cases > 0), 0)
    + coalesce(count_if(a.fraud_judgments > 0), 0) AS lit,
    coalesce(sum(a.penalties), 0) + coalesce(count_if(a.penalties > 0), 0) AS pen,
    coalesce(sum(a.enforcements + 2 * a.defaults), 0) AS enf,
    coalesce(sum(a.abnormal + 2 * CAST(a.revoked AS INTEGER)), 0) AS abn,
    coalesce(sum(a.regulator_penalties), 0) AS reg
  FROM egos e CROSS JOIN (VALUES (0), (1), (2), (3)) h(hop)
  LEFT JOIN an a ON a.ego = e.ego AND a.hop = h.hop AND NOT a.is_person
  GROUP BY e.ego, h.hop
)"""


def _decay_sql(col: str) -> str:
    expr = (f"sum(CASE hop WHEN 0 THEN 12 WHEN 1 THEN 6 WHEN 2 THEN 4 ELSE 3 END * {col})"
            " / 12.0")
    return f"floor({expr} * 100 + 0.5 + 1e-9) / 100"


EXPOSURE_SCORES_SQL = with_stages(_HOP_SUMS + f"""
SELECT ego, {_decay_sql('lit')} AS litigation, {_decay_sql('pen')} AS penalty,
       {_decay_sql('enf')} AS enforcement, {_decay_sql('abn')} AS abnormal,
       {_decay_sql('reg')} AS regulator
FROM hs GROUP BY ego""", *_NET)

_R2 = "sign({x}) * floor(abs({x}) * 100 + 0.5 + 1e-9) / 100"


def _r2(x: str) -> str:
    return _R2.format(x=x)


SHAREHOLDER_MIX_SQL = with_stages(f"""inv AS (
  SELECT DISTINCT e.ego, e.src AS node FROM edges e WHERE e.is_invest AND e.dst = e.ego
),
invc AS (
  SELECT i.ego,
    count_if(NOT a.is_person AND a.is_state_owned) AS x,
    count_if(NOT a.is_person AND NOT coalesce(a.is_state_owned, false)) AS y,
    count_if(a.is_person) AS z, count(*) AS w,
    count_if(NOT a.is_person AND a.listed) AS n
  FROM inv i JOIN an a ON a.ego = i.ego AND a.node = i.node GROUP BY i.ego
),
ranked AS (
  SELECT ego, out_degree, row_number() OVER (PARTITION BY ego ORDER BY out_degree DESC, node) AS rk
  FROM an
),
top3 AS (SELECT ego, max(out_degree) AS r_3, sum(out_degree) AS r_4 FROM ranked WHERE rk <= 3 GROUP BY ego),
base AS (
  SELECT e.ego, coalesce(c.x, 0) AS x, coalesce(c.y, 0) AS y, coalesce(c.z, 0) AS z,
         coalesce(c.w, 0) AS w, coalesce(c.n, 0) AS n,
         CAST(coalesce(o.listed, false) AS INTEGER) AS r_i,
         coalesce(t.r_3, 0) AS r_3, coalesce(t.r_4, 0) AS r_4
  FROM egos e JOIN an o ON o.ego = e.ego AND o.node = e.ego
  LEFT JOIN invc c ON c.ego = e.ego LEFT JOIN top3 t ON t.ego = e.ego
)
SELECT *, CASE WHEN v = 0 THEN 100.0 ELSE v END AS r FROM (
  SELECT *, {_r2('100.0 * (0.2 * x + 0.5 * y + z) * (2 - r_i) / (2 * w + 0.001)')} AS v FROM base
)""", *_NET).replace("SELECT *, CASE WHEN v = 0 THEN 100.0 ELSE v END AS r FROM (",
                     "SELECT * EXCLUDE (v), CASE WHEN v = 0 THEN 100.0 ELSE v END AS r FROM (")

CAPITAL_RISK_SQL = with_stages("""own AS (
  SELECT ego, coalesce(regcap_amount, 0) / 10000 AS x, coalesce(realcap_amount, 0) / 10000 AS y
  FROM an WHERE node = ego
),
cs AS (SELECT * FROM capital_series WHERE company_id IN (SELECT ego FROM egos)),
win AS (
  SELECT s.company_id, s.change_date AS d,
         arg_min(t.delta, (t.change_date, t.change_id)) AS first_delta,
         arg_max(t.delta, (t.change_date, t.change_id)) AS last_delta, count(*) AS k
  FROM (SELECT DISTINCT company_id, change_date FROM cs) s
  JOIN cs t ON t.company_id = s.company_id AND t.change_date >= s.change_date
           AND t.change_date <= s.change_date + 179
  GROUP BY s.company_id, s.change_date
),
swing AS (
  SELECT c.company_id,
         CASE WHEN c.k = 1 THEN c.only ELSE coalesce(w.m, 0.0) END AS x_1
  FROM (SELECT company_id, count(*) AS k, min(delta) AS only FROM cs GROUP BY company_id) c
  LEFT JOIN (SELECT company_id, max(abs(last_delta - first_delta)) AS m FROM win WHERE k >= 2
             GROUP BY company_id) w USING (company_id)
)
SELECT o.ego, o.x, o.y,
  CASE WHEN o.y / (o.x + 0.001) >= 0.5 THEN c / 2 ELSE c END AS c, coalesce(s.x_1, 0.0) AS x_1
FROM (SELECT *, CASE WHEN x < 500 THEN 100.0 WHEN x < 1000 THEN 60.0 WHEN x < 5000 THEN 30.0
                     ELSE 10.0 END AS c FROM own) o
LEFT JOIN swing s ON s.company_id = o.ego""", *_NET)

BACKER_DISCOUNT_SQL = with_stages("""backers AS (
  SELECT NULLIF(trim(company_id), '') AS company_id, min(TRY_CAST(trim(tag) AS INTEGER)) AS cls
  FROM firm_lists WHERE list_name = 'backer' AND NULLIF(trim(company_id), '') IS NOT NULL
    AND TRY_CAST(trim(tag) AS INTEGER) BETWEEN 0 AND 3
  GROUP BY 1
),
hit AS (
  SELECT n.ego, b.cls,
    (CASE b.cls WHEN 0 THEN -20.0 WHEN 1 THEN -40.0 WHEN 2 THEN -30.0 ELSE -15.0 END)
    * (CASE n.hop WHEN 0 THEN 1.0 WHEN 1 THEN 1.0 WHEN 2 THEN 0.75 ELSE 0.5 END) AS v
  FROM nodes n JOIN backers b ON b.company_id = n.node
)
SELECT e.ego, count(*) FILTER (WHERE h.cls = 0) AS x_0, count(*) FILTER (WHERE h.cls = 1) AS x_1,
       count(*) FILTER (WHERE h.cls = 2) AS x_2, count(*) FILTER (WHERE h.cls = 3) AS x_3, 30 + greatest(-30.0, coalesce(sum(h.v), 0.0)) AS z
FROM egos e LEFT JOIN hit h ON h.ego = e.ego GROUP BY e.ego""", *_NET)

OWN_ACTIVITY_COUNTS_SQL = with_stages("""SELECT e.ego, coalesce(c.patents, 0) AS k_1, coalesce(c.trademarks, 0) AS k_2,
  coalesce(c.patents, 0) + coalesce(c.trademarks, 0) AS k,
  coalesce(c.tenders, 0) AS n_1, coalesce(c.awards, 0) AS n_2,
  coalesce(c.tenders, 0) + coalesce(c.awards, 0) AS n, coalesce(c.branches, 0) AS d
FROM egos e LEFT JOIN evidence_counters c ON c.company_id = e.ego""", *_NET)

WEB_PRESENCE_SQL = with_stages("""site AS (
  SELECT NULLIF(trim(company_id), '') AS ego,
         max(CASE WHEN record_license IS NOT NULL AND trim(record_license) <> '' THEN 1 ELSE 0 END) AS c_i,
         max(CASE WHEN http_status = 200 THEN 1 ELSE 0 END) AS p_i
  FROM firm_websites GROUP BY 1
)
SELECT e.ego, coalesce(s.c_i, 0) AS c_i, coalesce(s.p_i, 0) AS p_i,
       coalesce(s.c_i, 0) * coalesce(s.p_i, 0) AS l
FROM egos e LEFT JOIN site s ON s.ego = e.ego""", *_NET)

REGISTRY_CHURN_SQL = with_stages("""cls AS (
  SELECT company_id AS ego, n,
    CASE WHEN strpos(change_item, '法定代表人') > 0 THEN 1 WHEN strpos(change_item, '股东') > 0 THEN 2
         WHEN strpos(change_item, '注册资本') > 0 THEN 3 WHEN strpos(change_item, '高管') > 0 THEN 4
         WHEN strpos(change_item, '经营范围') > 0 THEN 5 ELSE 6 END AS k
  FROM change_histogram
),
agg AS (
  SELECT e.ego,
    coalesce(sum(n) FILTER (WHERE k = 1), 0) AS c_1, coalesce(sum(n) FILTER (WHERE k = 2), 0) AS c_2,
    coalesce(sum(n) FILTER (WHERE k = 3), 0) AS c_3, coalesce(sum(n) FILTER (WHERE k = 4), 0) AS c_4,
    coalesce(sum(n) FILTER (WHERE k = 5), 0) AS c_5, coalesce(sum(n) FILTER (WHERE k = 6), 0) AS c_6
  FROM egos e LEFT JOIN cls c ON c.ego = e.ego GROUP BY e.ego
)
SELECT *, 2 * c_1 + c_2 + c_3 + c_4 + 2 * c_5 AS z FROM agg""", *_NET)

HIRING_MIX_SQL = with_stages("""agg AS (
  SELECT e.ego,
    coalesce(sum(headcount) FILTER (WHERE dimension = 'education' AND NOT coalesce(strpos(value, '本科') > 0, false)
        AND NOT coalesce(strpos(value, '硕士') > 0 OR strpos(value, '博士') > 0, false)), 0) AS e_1,
    coalesce(sum(headcount) FILTER (WHERE dimension = 'education' AND strpos(value, '本科') > 0), 0) AS e_2,
    coalesce(sum(headcount) FILTER (WHERE dimension = 'education' AND NOT strpos(value, '本科') > 0
        AND (strpos(value, '硕士') > 0 OR strpos(value, '博士') > 0)), 0) AS e_3,
    coalesce(sum(headcount) FILTER (WHERE dimension = 'industry' AND strpos(value, '金融') > 0), 0) AS e_4,
    coalesce(sum(headcount) FILTER (WHERE dimension = 'industry'
        AND (strpos(value, '租赁') > 0 OR strpos(value, '商务') > 0)), 0) AS e_5,
    coalesce(sum(headcount) FILTER (WHERE dimension = 'industry' AND (strpos(value, '信息传输') > 0
        OR strpos(value, '软件') > 0 OR strpos(value, '信息技术') > 0)), 0) AS e_6
  FROM egos e LEFT JOIN hiring h ON h.company_id = e.ego GROUP BY e.ego
)
SELECT ego, e_1, e_2, e_3, e_1 + e_2 + e_3 AS e, e_4, e_5, e_6,
       CASE WHEN e_1 + e_2 + e_3 = 0 THEN 0.0 ELSE 15.0 * e_1 / (e_1 + e_2 + e_3) END AS z
FROM agg""", *_NET)

COMPANY_AGE_SQL = with_stages(f"""ages AS (
  SELECT ego, node, hop, is_person, datediff('day', esdate, (SELECT as_of FROM run)) AS age FROM an
)
SELECT ego, coalesce(max(age) FILTER (WHERE node = ego), 0) AS t_1,
       coalesce(max(age) FILTER (WHERE node = ego), 0) AS y,
       coalesce({_r2('avg(age) FILTER (WHERE NOT is_person AND hop BETWEEN 1 AND 3)')}, 0.0) AS t_2,
       coalesce({_r2('avg(age) FILTER (WHERE NOT is_person AND hop = 1)')}, 0.0) AS t_3
FROM ages GROUP BY ego""", *_NET)

CONTROL_CONCENTRATION_SQL = with_stages(f"""agg AS (
  SELECT ego, coalesce(max(out_degree) FILTER (WHERE is_person), 0) AS x_1,
    coalesce({_r2('avg(out_degree) FILTER (WHERE is_person)')}, 0.0) AS y_1,
    coalesce(max(out_degree) FILTER (WHERE NOT is_person), 0) AS x_2,
    coalesce({_r2('avg(out_degree) FILTER (WHERE NOT is_person)')}, 0.0) AS y_2,
    count_if(NOT is_person) AS z
  FROM nodes GROUP BY ego
)
SELECT *, {_r2('(2 * (x_1 + x_2) + y_1 + y_2) / (2 * z + 0.001)')} AS r FROM agg""", *_NET)

EXPANSION_PATH_SQL = with_stages(f"""agg AS (
  SELECT ego,
    count_if(hop = 1 AND NOT is_person) AS x_1, count_if(hop = 2 AND NOT is_person) AS x_2,
    count_if(hop = 3 AND NOT is_person) AS x_3,
    count_if(hop = 1 AND is_person) AS y_1, count_if(hop = 2 AND is_person) AS y_2,
    count_if(hop = 3 AND is_person) AS y_3,
    count_if(hop = 1 AND NOT is_person AND is_state_owned) AS v_1,
    count_if(hop = 2 AND NOT is_person AND is_state_owned) AS v_2,
    count_if(hop = 3 AND NOT is_person AND is_state_owned) AS v_3,
    count_if(hop = 1 AND NOT is_person AND listed) AS w_1,
    count_if(hop = 2 AND NOT is_person AND listed) AS w_2,
    count_if(hop = 3 AND NOT is_person AND listed) AS w_3
  FROM an GROUP BY ego
)
SELECT *, CASE WHEN x_1 = 0 THEN 0.0 ELSE {_r2(
    "(CASE WHEN x_1 = 0 THEN 0.0 ELSE y_1 / x_1 END)"
    " + (CASE WHEN x_1 + x_2 = 0 THEN 0.0 ELSE (y_1 + y_2) / (x_1 + x_2) END) / 2"
    " + (CASE WHEN x_1 + x_2 + x_3 = 0 THEN 0.0 ELSE (y_1 + y_2 + y_3) / (x_1 + x_2 + x_3) END) / 3")} END AS r
FROM agg""", *_NET)

INVESTMENT_BALANCE_SQL = with_stages("""comp AS (SELECT ego, node FROM nodes WHERE NOT is_person),
xo AS (SELECT e.ego, count(DISTINCT e.dst) AS x FROM edges e JOIN comp c ON c.ego = e.ego AND c.node = e.dst
       WHERE e.is_invest AND e.src = e.ego GROUP BY e.ego),
yi AS (SELECT e.ego, count(DISTINCT e.src) AS y FROM edges e JOIN comp c ON c.ego = e.ego AND c.node = e.src
       WHERE e.is_invest AND e.dst = e.ego GROUP BY e.ego)
SELECT g.ego, coalesce(x, 0) AS x, coalesce(y, 0) AS y, coalesce(x, 0) - coalesce(y, 0) AS r
FROM egos g LEFT JOIN xo USING (ego) LEFT JOIN yi USING (ego)""", *_NET)

STRUCTURE_DEPTH_SQL = with_stages("""agg AS (
  SELECT ego, count_if(hop = 1) AS x_1, count_if(hop = 2) AS x_2, count_if(hop = 3) AS x_3
  FROM nodes GROUP BY ego
),
r AS (
  SELECT *, CASE WHEN x_1 + x_2 = 0 THEN 0.0 ELSE x_2 / (x_1 + x_2) END AS y_2,
            CASE WHEN x_1 + x_2 + x_3 = 0 THEN 0.0 ELSE x_3 / (x_1 + x_2 + x_3) END AS y_3
  FROM agg
)
SELECT *, y_2 / 2 + y_3 / 3 AS z FROM r""", *_NET)

RISKY_SCOPE_EXPOSURE_SQL = with_stages(f"""agg AS (
  SELECT ego,
    count_if(hop = 1 AND NOT is_person AND scope_class = 'k_2') AS x_1,
    count_if(hop = 2 AND NOT is_person AND scope_class = 'k_2') AS x_2,
    count_if(hop = 3 AND NOT is_person AND scope_class = 'k_2') AS x_3,
    count_if(hop = 1 AND NOT is_person AND scope_class = 'k_1') AS y_1,
    count_if(hop = 2 AND NOT is_person AND scope_class = 'k_1') AS y_2,
    count_if(hop = 3 AND NOT is_person AND scope_class = 'k_1') AS y_3,
    count_if(hop = 1 AND NOT is_person AND in_cohort) AS z_1,
    count_if(hop = 2 AND NOT is_person AND in_cohort) AS z_2,
    count_if(hop = 3 AND NOT is_person AND in_cohort) AS z_3
  FROM an GROUP BY ego
)
SELECT *, {_r2('(x_1 + y_1) / 1.0 + (x_2 + y_2) / 2.0 + (x_3 + y_3) / 3.0')} AS g FROM agg""", *_NET)

ADDRESS_CONCENTRATION_SQL = with_stages("""grp AS (
  SELECT ego, address, count(*) AS k FROM an
  WHERE NOT is_person AND length(address) >= 21 GROUP BY ego, address
)
SELECT e.ego, coalesce(max(k) - 1, 0) AS n, coalesce(max(k) - 1, 0) AS y
FROM egos e LEFT JOIN grp g ON g.ego = e.ego GROUP BY e.ego""", *_NET)

BLACKLIST_EXPOSURE_SQL = with_stages("""agg AS (
  SELECT ego,
    count_if(hop = 1 AND NOT is_person AND is_blacklisted) AS b_1,
    count_if(hop = 2 AND NOT is_person AND is_blacklisted) AS b_2,
    count_if(hop = 3 AND NOT is_person AND is_blacklisted) AS b_3,
    count_if(hop = 1 AND NOT is_person AND address_match) AS d_1,
    count_if(hop = 2 AND NOT is_person AND address_match) AS d_2,
    count_if(hop = 3 AND NOT is_person AND address_match) AS d_3
  FROM an GROUP BY ego
)
SELECT *, b_1 + b_2 / 2 + b_3 / 3 AS y FROM agg""", *_NET)

_BURST = """pairs AS (
  SELECT e.ego, e.src, s.hop, t.node AS dst, t.esdate, trim(coalesce(t.company_name, t.name)) AS t_name
  FROM edges e
  JOIN an s ON s.ego = e.ego AND s.node = e.src AND NOT s.is_person
  JOIN an t ON t.ego = e.ego AND t.node = e.dst AND NOT t.is_person
  WHERE e.is_invest AND s.hop = t.hop AND t.esdate IS NOT NULL {branch_filter}
),
win AS (
  SELECT a.ego, a.src, a.hop, count(DISTINCT b.dst) AS k
  FROM pairs a JOIN pairs b ON b.ego = a.ego AND b.src = a.src
    AND b.esdate >= a.esdate AND b.esdate <= a.esdate + 179
  GROUP BY a.ego, a.src, a.hop, a.dst
),
best AS (
  SELECT e.ego,
    coalesce(max(k) FILTER (WHERE hop = 0 AND k >= 2), 0) AS x_0,
    coalesce(max(k) FILTER (WHERE hop = 1 AND k >= 2), 0) AS x_1,
    coalesce(max(k) FILTER (WHERE hop = 2 AND k >= 2), 0) AS x_2,
    coalesce(max(k) FILTER (WHERE hop = 3 AND k >= 2), 0) AS x_3
  FROM egos e LEFT JOIN win w ON w.ego = e.ego GROUP BY e.ego
)"""

INCORPORATION_BURST_SQL = with_stages(_BURST.format(branch_filter="") + """,
wc AS (SELECT ego, count_if(NOT is_person) AS w FROM nodes GROUP BY ego)
SELECT b.*, wc.w,
  15 * (floor((12.0 * x_0 + 6 * x_1 + 4 * x_2 + 3 * x_3) / 12 * 100 + 0.5 + 1e-9) / 100) / wc.w AS z
FROM best b JOIN wc USING (ego)""", *_NET)

BRANCH_BURST_SQL = with_stages(_BURST.format(branch_filter=(
    "AND trim(coalesce(t.company_name, t.name)) IN "
    "(SELECT trim(branch_name) FROM firm_events WHERE kind = 'branch' AND branch_name IS NOT NULL)"))
    + "\nSELECT * FROM best", *_NET)

EXPAND_EGOS_SQL = with_stages("""adj AS (
  SELECT DISTINCT a, b FROM (
    SELECT trim(source_id) AS a, trim(destination_id) AS b FROM firm_links
    UNION ALL SELECT trim(destination_id), trim(source_id) FROM firm_links
  ) WHERE a <> b
),
h0 AS (SELECT company_id AS ego, company_id AS node FROM cohort),
h1 AS (SELECT DISTINCT h.ego, j.b AS node FROM h0 h JOIN adj j ON j.a = h.node
       WHERE (h.ego, j.b) NOT IN (SELECT ego, node FROM h0)),
h2 AS (SELECT DISTINCT h.ego, j.b AS node FROM h1 h JOIN adj j ON j.a = h.node
       WHERE (h.ego, j.b) NOT IN (SELECT ego, node FROM h0 UNION ALL SELECT ego, node FROM h1)),
h3 AS (SELECT DISTINCT h.ego, j.b AS node FROM h2 h JOIN adj j ON j.a = h.node
       WHERE (h.ego, j.b) NOT IN (SELECT ego, node FROM h0 UNION ALL SELECT ego, node FROM h1
                                  UNION ALL SELECT ego, node FROM h2))
SELECT ego, node, 0 AS hop FROM h0 UNION ALL SELECT ego, node, 1 FROM h1
UNION ALL SELECT ego, node, 2 FROM h2 UNION ALL SELECT ego, node, 3 FROM h3""", RUN, COHORT)

REFERENCE_SQL = {
    "monthly_cohort": MONTHLY_COHORT_SQL,
    "registry_current": REGISTRY_CURRENT_SQL,
    "scope_classification": SCOPE_CLASSIFICATION_SQL,
    "blacklist_address_match": BLACKLIST_ADDRESS_MATCH_SQL,
    "province_blacklist_counts": PROVINCE_BLACKLIST_COUNTS_SQL,
    "province_risk": PROVINCE_RISK_SQL,
    "events_quarantine": EVENTS_QUARANTINE_SQL,
    "evidence_counters": EVIDENCE_COUNTERS_SQL,
    "change_histogram": CHANGE_HISTOGRAM_SQL,
    "capital_change_series": CAPITAL_CHANGE_SERIES_SQL,
    "hiring_histograms": HIRING_HISTOGRAMS_SQL,
    "ego_graph_edges": EGO_GRAPH_EDGES_SQL,
    "ego_graph_nodes": EGO_GRAPH_NODES_SQL,
    "company_attributes": COMPANY_ATTRIBUTES_SQL,
    "hop_evidence": HOP_EVIDENCE_SQL,
    "exposure_scores": EXPOSURE_SCORES_SQL,
    "shareholder_mix": SHAREHOLDER_MIX_SQL,
    "capital_risk": CAPITAL_RISK_SQL,
    "backer_discount": BACKER_DISCOUNT_SQL,
    "own_activity_counts": OWN_ACTIVITY_COUNTS_SQL,
    "web_presence": WEB_PRESENCE_SQL,
    "registry_churn": REGISTRY_CHURN_SQL,
    "hiring_mix": HIRING_MIX_SQL,
    "company_age": COMPANY_AGE_SQL,
    "control_concentration": CONTROL_CONCENTRATION_SQL,
    "expansion_path": EXPANSION_PATH_SQL,
    "investment_balance": INVESTMENT_BALANCE_SQL,
    "structure_depth": STRUCTURE_DEPTH_SQL,
    "risky_scope_exposure": RISKY_SCOPE_EXPOSURE_SQL,
    "address_concentration": ADDRESS_CONCENTRATION_SQL,
    "blacklist_exposure": BLACKLIST_EXPOSURE_SQL,
    "incorporation_burst": INCORPORATION_BURST_SQL,
    "branch_burst": BRANCH_BURST_SQL,
    "expand_egos": EXPAND_EGOS_SQL,
}
