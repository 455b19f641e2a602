"""Reference SQL (DuckDB dialect) for the rating reports and sector feed jobs.

Written independently of the Spark jobs, over views named after the raw
tables; the tests compare each job with the statement of the same name.
"""

from __future__ import annotations

from kestrel.plans.network_sql import REGISTRY, RUN, with_stages


def _round(x: str, digits: int) -> str:
    """Half away from zero, with the same tie guard as the jobs."""
    scale = 10 ** digits
    return f"(sign({x}) * floor(abs({x}) * {scale} + 0.5 + 1e-9) / {scale})"


RATINGS = """rated AS (
  SELECT * FROM (SELECT DISTINCT * FROM risk_ratings WHERE company_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY company_id, data_version ORDER BY rating_id DESC) = 1
),
vers AS (
  SELECT data_version, CAST(row_number() OVER (ORDER BY data_version) - 1 AS INTEGER) AS i
  FROM (SELECT DISTINCT data_version FROM rated)
),
nv AS (SELECT max(data_version) AS v FROM rated),
ov AS (SELECT max(data_version) AS v FROM rated WHERE data_version < (SELECT v FROM nv)),
new AS (SELECT * FROM rated WHERE data_version = (SELECT v FROM nv)),
old AS (SELECT * FROM rated WHERE data_version = (SELECT v FROM ov))"""

_RANK = ("CASE {t} WHEN '高危预警' THEN 3 WHEN '重点关注' THEN 2 "
         "WHEN '持续监控' THEN 1 ELSE 0 END")
_COUNTERS = ["change_count", "lawsuit_count", "penalty_count", "enforcement_count",
             "abnormal_count", "branch_count", "high_risk_neighbours"]

COMPANY_REPORT_SQL = with_stages(f"""latest AS (
  SELECT company_id, arg_max(risk_index, data_version) AS latest FROM rated GROUP BY company_id
),
series AS (
  SELECT l.company_id, list(coalesce(r.risk_index, l.latest) ORDER BY v.data_version) AS score_series
  FROM latest l CROSS JOIN vers v
  LEFT JOIN rated r ON r.company_id = l.company_id AND r.data_version = v.data_version
  GROUP BY l.company_id
)
SELECT n.company_id, n.company_name, n.sector, n.risk_index, n.tier,
       CAST(sign({_RANK.format(t='n.tier')} - coalesce({_RANK.format(t='o.tier')}, 0)) AS INTEGER)
         AS tier_move,
       CAST(CASE WHEN o.company_id IS NULL
                   OR {_RANK.format(t='n.tier')} > {_RANK.format(t='o.tier')}
                   OR {' OR '.join(f'n.{c} > o.{c}' for c in _COUNTERS)} THEN 1 ELSE 0 END AS INTEGER)
         AS risk_increase,
       s.score_series
FROM new n LEFT JOIN old o USING (company_id) LEFT JOIN series s USING (company_id)""", RATINGS)

COMPANY_DIGEST_SQL = with_stages("""SELECT company_id, company_name, sector, risk_index, tier, data_version,
       is_black,
       NULLIF(CASE WHEN province IS NOT NULL AND city IS NOT NULL
                    AND left(province, length(province) - 1) = left(city, length(city) - 1)
                   THEN concat_ws('', city, county) ELSE concat_ws('', province, city) END, '') AS area
FROM new""", RATINGS)

HIGH_RISK_WATCHLIST_SQL = with_stages(f"""high AS (
  SELECT r.company_id, r.data_version, v.i FROM rated r JOIN vers v USING (data_version)
  WHERE r.tier = '高危预警'
),
islands AS (
  SELECT *, i - row_number() OVER (PARTITION BY company_id ORDER BY i) AS grp FROM high
),
cur AS (
  SELECT company_id, grp FROM islands WHERE data_version = (SELECT v FROM nv)
),
since AS (
  SELECT s.company_id, min(s.data_version) AS high_since
  FROM islands s JOIN cur c ON c.company_id = s.company_id AND c.grp = s.grp
  GROUP BY s.company_id
),
times AS (SELECT company_id, count(*) AS times FROM high GROUP BY company_id)
SELECT n.company_id, n.company_name, n.risk_index, s.high_since,
       CAST(CASE WHEN o.tier = '高危预警' THEN 0 ELSE 1 END AS INTEGER) AS is_new,
       CAST(CASE WHEN t.times = 1 THEN 0
                 ELSE sign(n.risk_index - CASE WHEN o.tier = '高危预警' THEN o.risk_index ELSE 0 END)
            END AS INTEGER) AS rise
FROM new n JOIN since s USING (company_id) JOIN times t USING (company_id)
LEFT JOIN old o USING (company_id)
WHERE n.tier = '高危预警'""", RATINGS)

SECTOR_SCORE_TREND_SQL = with_stages(f"""SELECT sector, data_version,
       {_round('avg(risk_index)', 1)} AS mean_score,
       {_round('median(risk_index)', 1)} AS median_score,
       count(*) AS n
FROM rated WHERE risk_index <> 100 GROUP BY sector, data_version""", RATINGS)

EVIDENCE_CHANGES_SQL = with_stages(f"""pairs AS (
  {' UNION ALL '.join(
      f"SELECT n.company_id, '{c}' AS counter, n.{c} AS value, o.{c} AS old_value, "
      f"o.company_id IS NOT NULL AS had_old FROM new n LEFT JOIN old o USING (company_id)"
      for c in _COUNTERS)}
)
SELECT company_id, counter, value,
       CAST(CASE WHEN NOT had_old THEN 0 ELSE sign(value - old_value) END AS INTEGER) AS isupdate
FROM pairs""", RATINGS)

SCORE_HISTORY_SQL = with_stages("""latest AS (
  SELECT company_id, arg_max(risk_index, data_version) AS latest FROM rated GROUP BY company_id
)
SELECT l.company_id, v.data_version, coalesce(r.risk_index, l.latest) AS score
FROM latest l CROSS JOIN vers v
LEFT JOIN rated r ON r.company_id = l.company_id AND r.data_version = v.data_version""", RATINGS)

RATINGS_BASELINE_PAIRS_SQL = with_stages("""cur AS (
  SELECT r.company_id, r.data_version, r.risk_index, b.data_version AS base_version
  FROM rated r JOIN vers v USING (data_version) JOIN vers b ON b.i = greatest(v.i - 6, 0)
)
SELECT c.company_id, c.data_version, c.risk_index, c.base_version, r.risk_index AS base_risk_index
FROM cur c LEFT JOIN rated r ON r.company_id = c.company_id AND r.data_version = c.base_version""",
                                         RATINGS)

RISK_TIERS_SQL = with_stages("""ranked AS (
  SELECT risk_index, row_number() OVER (ORDER BY risk_index DESC) AS rn, count(*) OVER () AS n FROM new
),
cuts AS (
  SELECT max(CASE WHEN rn = least(greatest(floor(n * 0.05) + 1, 1), n) THEN risk_index END) AS hi,
         max(CASE WHEN rn = least(greatest(floor(n * 0.5) + 1, 1), n) THEN risk_index END) AS mid
  FROM ranked
)
SELECT company_id, risk_index,
       CASE WHEN risk_index > hi THEN '高危预警' WHEN risk_index > mid THEN '重点关注'
            ELSE '持续监控' END AS tier
FROM new, cuts""", RATINGS)

_REGION_NEW = """rn AS (
  SELECT company_id, coalesce(province, '无') AS province, coalesce(city, '无') AS city,
         coalesce(county, '无') AS county, sector, tier, data_version FROM rated
)"""

REGION_TIER_COUNTS_SQL = with_stages(_REGION_NEW + """
SELECT province, city, county,
       count_if(tier = '高危预警') AS high, count_if(tier = '重点关注') AS focus,
       count_if(tier = '持续监控') AS monitor, count(*) AS total
FROM rn WHERE data_version = (SELECT v FROM nv) GROUP BY ALL""", RATINGS)

REGION_SECTOR_COUNTS_SQL = with_stages(_REGION_NEW + """,
sectors(sector) AS (VALUES ('新兴金融'), ('交易场所'), ('私募基金'), ('网络借贷'), ('融资担保'), ('小额贷款')),
counties AS (SELECT DISTINCT province, city, county FROM rn WHERE data_version = (SELECT v FROM nv)),
agg AS (
  SELECT province, city, county, sector, count(*) AS companies,
         count_if(tier = '重点关注') AS focus, count_if(tier = '持续监控') AS monitor
  FROM rn WHERE data_version = (SELECT v FROM nv) GROUP BY ALL
)
SELECT c.province, c.city, c.county, s.sector, coalesce(a.companies, 0) AS companies,
       coalesce(a.focus, 0) AS focus, coalesce(a.monitor, 0) AS monitor
FROM counties c CROSS JOIN sectors s
LEFT JOIN agg a ON a.province = c.province AND a.city = c.city AND a.county = c.county
               AND a.sector = s.sector""", RATINGS)

REGION_CHURN_SQL = with_stages(_REGION_NEW + """,
members AS (
  SELECT province, city, county, '全部' AS scope, company_id, data_version, tier FROM rn
  UNION ALL
  SELECT province, city, county, sector, company_id, data_version, tier FROM rn
),
flags AS (
  SELECT province, city, county, scope, company_id,
         bool_or(data_version = (SELECT v FROM nv)) AS in_new,
         bool_or(data_version IS NOT DISTINCT FROM (SELECT v FROM ov)) AS in_old,
         bool_or(data_version = (SELECT v FROM nv) AND tier = '高危预警') AS high_new,
         bool_or(data_version IS NOT DISTINCT FROM (SELECT v FROM ov) AND tier = '高危预警') AS high_old
  FROM members GROUP BY ALL
),
agg AS (
  SELECT province, city, county, scope,
         count_if(in_new AND NOT in_old) AS entries, count_if(in_old AND NOT in_new) AS exits,
         count_if(high_new AND NOT high_old) AS high_entries,
         count_if(high_old AND NOT high_new) AS high_exits, count_if(in_new) AS members_new
  FROM flags GROUP BY ALL
)
SELECT province, city, county, scope, entries, exits, high_entries, high_exits FROM agg
WHERE entries + exits + high_entries + high_exits > 0 OR members_new > 0""", RATINGS)


# Sector feeds ------------------------------------------------------------------------

def _latest(table: str) -> str:
    return f"""{table}_latest AS (
  SELECT DISTINCT * FROM {table} WHERE month = (SELECT max(month) FROM {table})
)"""


def _num(x: str, digits: int = 2) -> str:
    """First run of digits, commas and dots, commas removed, rounded; 0 if none."""
    v = f"TRY_CAST(replace(regexp_extract({x}, '[0-9.,]+'), ',', '') AS DOUBLE)"
    return f"coalesce({_round(v, digits)}, 0.0)"


def _non_empty(x: str) -> str:
    return f"CAST(coalesce(length(trim({x})) > 0, false) AS INTEGER)"


EXCHANGE_FEATURES_SQL = "WITH " + _latest("exchange_venues") + f"""
SELECT record_id, NULLIF(trim(company_id), '') AS company_id,
       {_non_empty('gov_doc')} AS ex_1, {_num('regcap')} AS ex_2,
       CAST(CASE WHEN strpos(coalesce(exchange_type, ''), '现货') > 0 THEN 1
                 WHEN strpos(coalesce(exchange_type, ''), '权益') > 0 THEN 2 ELSE 3 END AS INTEGER) AS ex_3,
       {_non_empty('material_files')} AS ex_4
FROM exchange_venues_latest"""

_FUND_FEATURES = f"""SELECT record_id, NULLIF(trim(company_id), '') AS company_id,
       CAST(CASE WHEN strpos(coalesce(managed_fund_type, ''), '证券') > 0 THEN 20
                 WHEN strpos(coalesce(managed_fund_type, ''), '股权') > 0 THEN 50 ELSE 70 END AS INTEGER) AS pe_1,
       coalesce(pic_millon, 0.0) AS pe_2,
       coalesce({_round("TRY_CAST(replace(regexp_extract(regcap_paidpro, '[0-9.,]+'), ',', '') AS DOUBLE) / 100", 3)}, 0.0) AS pe_3,
       {_non_empty('law_firm')} AS pe_4,
       CAST(coalesce(trim(no_qualification) = '是', false) AS INTEGER) AS pe_5,
       coalesce(employees, 0) AS pe_6,
       CAST(CASE trim(entitled_way) WHEN '通过考试' THEN 1 WHEN '资格认定' THEN 2 ELSE 0 END AS INTEGER) AS pe_7,
       CAST(coalesce(trim(ifcareer_qualification) = '是', false) AS INTEGER) AS pe_8,
       CAST(CASE trim(vip_type) WHEN '普通会员' THEN 2 WHEN '观察会员' THEN 1 ELSE 0 END AS INTEGER) AS pe_9,
       {_non_empty('legal_opinion')} AS pe_14
FROM fund_managers_latest"""

FUND_MANAGER_FEATURES_SQL = "WITH " + _latest("fund_managers") + "\n" + _FUND_FEATURES


def _fund_names(x: str) -> str:
    parsed = f"CASE WHEN json_valid({x}) AND json_type({x}) = 'ARRAY' THEN from_json({x}, '[\"VARCHAR\"]') END"
    return (f"coalesce(length(list_distinct(list_filter(list_transform({parsed}, lambda s: trim(s)), "
            f"lambda s: s IS NOT NULL))), 0)")


FUND_PRODUCT_COUNTS_SQL = "WITH " + _latest("fund_managers") + f"""
SELECT record_id, NULLIF(trim(company_id), '') AS company_id,
       CAST({_fund_names('interim_after_fund')} AS BIGINT) AS pe_10,
       CAST({_fund_names('interim_before_fund')} AS BIGINT) AS pe_11
FROM fund_managers_latest"""

FUND_INTEGRITY_FLAGS_SQL = "WITH " + _latest("fund_managers") + r""",
t AS (
  SELECT record_id, NULLIF(trim(company_id), '') AS company_id,
         regexp_replace(integrity_info, '[\t\r\n]|rn', '', 'g') AS integrity_text,
         regexp_replace(special_message, '[\t\r\n]|rn', '', 'g') AS special_text
  FROM fund_managers_latest
)
SELECT record_id, company_id,
       CAST(coalesce(strpos(integrity_text, '异常机构') > 0, false) AS INTEGER) AS pe_12,
       CAST(coalesce(strpos(integrity_text, '其他诚信信息') > 0, false) AS INTEGER) AS pe_13,
       integrity_text, special_text
FROM t"""

STANDARDIZE_FUND_FEATURES_SQL = "WITH " + _latest("fund_managers") + ",\nf AS (" + _FUND_FEATURES + """),
s AS (SELECT avg(pe_2) AS m2, stddev_samp(pe_2) AS s2, avg(pe_3) AS m3, stddev_samp(pe_3) AS s3,
             avg(pe_6) AS m6, stddev_samp(pe_6) AS s6 FROM f)
SELECT record_id,
       CASE WHEN coalesce(s2, 0) = 0 THEN 0.0 ELSE (pe_2 - m2) / s2 END AS z_pe_2,
       CASE WHEN coalesce(s3, 0) = 0 THEN 0.0 ELSE (pe_3 - m3) / s3 END AS z_pe_3,
       CASE WHEN coalesce(s6, 0) = 0 THEN 0.0 ELSE (pe_6 - m6) / s6 END AS z_pe_6
FROM f, s"""

PLATFORM_SAFEGUARDS_SQL = "WITH " + _latest("platform_directory") + """
SELECT record_id, NULLIF(trim(company_id), '') AS company_id, platform_name,
       CAST(CASE WHEN strpos(claim_transfer, '不可转让') > 0 THEN 0 ELSE 1 END AS INTEGER) AS p2p_18,
       CAST(CASE WHEN strpos(bank_custody, '无存管') > 0 THEN 0 ELSE 1 END AS INTEGER) AS p2p_19,
       CAST(CASE WHEN strpos(risk_reserve, '无存管') > 0 THEN 0 ELSE 1 END AS INTEGER) AS p2p_20
FROM platform_directory_latest"""


def _deal(field: str) -> str:
    return (f"CASE WHEN json_valid(monthly_deal_data) THEN "
            f"json_extract_string(monthly_deal_data, '$[0].{field}') END")


_TEXT_FEATURES = {
    "p2p_4": "borrowing_dispersion", "p2p_5": "per_lending_amount", "p2p_6": "regcap",
    "p2p_7": "avg_soldout_time", "p2p_8": "total_num_of_lender", "p2p_9": "total_turnover",
    "p2p_10": "total_deal_volume", "p2p_11": "per_lending_num", "p2p_12": "avg_lend_time",
    "p2p_13": "per_borrowing_num", "p2p_14": "per_borrowing_amount", "p2p_15": "loan_balance",
    "p2p_17": "total_num_of_borrower",
}

PLATFORM_METRIC_FEATURES_SQL = f"""WITH m AS (SELECT DISTINCT * FROM platform_metrics)
SELECT record_id, trim(company_name) AS company_name, trim(platform_name) AS platform_name,
       {_num(_deal('turnover'))} AS p2p_1, {_num(_deal('num_of_lender'))} AS p2p_2,
       CAST(CASE WHEN strpos(platform_state, '异常') > 0 THEN 0
                 WHEN strpos(platform_state, '正常') > 0 THEN 2 ELSE 1 END AS INTEGER) AS p2p_3,
       {', '.join(f"{_num(c)} AS {k}" for k, c in _TEXT_FEATURES.items() if k != 'p2p_17')},
       CASE WHEN strpos({_deal('nominal_interest_rate')}, '%') > 0
            THEN {_num(_deal('nominal_interest_rate'))} / 100
            ELSE {_num(_deal('nominal_interest_rate'))} END AS p2p_16,
       {_num('total_num_of_borrower')} AS p2p_17
FROM m"""

PLATFORM_BLACKLIST_SQL = with_stages(_latest("platform_directory") + """,
d AS (
  SELECT NULLIF(trim(company_id), '') AS company_id, platform_name, platform_state,
         trim(platform_state) IN ('经侦介入', '提现困难', '跑路') AS black
  FROM platform_directory_latest WHERE NULLIF(trim(company_id), '') IS NOT NULL
),
rep AS (
  SELECT * FROM d
  QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY black DESC, platform_name) = 1
),
cnt AS (
  SELECT company_id, bool_or(black) AS is_black,
         count(DISTINCT CASE WHEN black THEN platform_name END) AS black_platforms
  FROM d GROUP BY company_id
)
SELECT r.company_id, r.platform_name, r.platform_state, c.is_black, c.black_platforms,
       g.province, g.city, g.county
FROM rep r JOIN cnt c USING (company_id)
LEFT JOIN registry_current rc USING (company_id)
LEFT JOIN region_codes g ON g.code = rc.company_county""", RUN, REGISTRY)

REFERENCE_SQL = {
    "company_report": COMPANY_REPORT_SQL,
    "company_digest": COMPANY_DIGEST_SQL,
    "high_risk_watchlist": HIGH_RISK_WATCHLIST_SQL,
    "sector_score_trend": SECTOR_SCORE_TREND_SQL,
    "evidence_changes": EVIDENCE_CHANGES_SQL,
    "score_history": SCORE_HISTORY_SQL,
    "ratings_baseline_pairs": RATINGS_BASELINE_PAIRS_SQL,
    "risk_tiers": RISK_TIERS_SQL,
    "region_tier_counts": REGION_TIER_COUNTS_SQL,
    "region_sector_counts": REGION_SECTOR_COUNTS_SQL,
    "region_churn": REGION_CHURN_SQL,
    "exchange_features": EXCHANGE_FEATURES_SQL,
    "fund_manager_features": FUND_MANAGER_FEATURES_SQL,
    "fund_product_counts": FUND_PRODUCT_COUNTS_SQL,
    "fund_integrity_flags": FUND_INTEGRITY_FLAGS_SQL,
    "standardize_fund_features": STANDARDIZE_FUND_FEATURES_SQL,
    "platform_safeguards": PLATFORM_SAFEGUARDS_SQL,
    "platform_metric_features": PLATFORM_METRIC_FEATURES_SQL,
    "platform_blacklist": PLATFORM_BLACKLIST_SQL,
}


# Three-level chart reports -------------------------------------------------------------

WINDOW = """win AS (
  SELECT company_id, coalesce(province, '无') AS province, coalesce(city, '无') AS city,
         coalesce(county, '无') AS county, sector, tier, data_version,
         substr(data_version, 1, 4) || '-' || substr(data_version, 5, 2) AS month
  FROM rated
  WHERE data_version IN (SELECT data_version FROM vers ORDER BY data_version DESC LIMIT 6)
),
months AS (SELECT DISTINCT month FROM win),
latest_month AS (SELECT max(month) AS month FROM win),
win_reg AS (SELECT DISTINCT company_id, month, province, city, county FROM win),
regions AS (
  SELECT DISTINCT 1 AS region_type, province, CAST(NULL AS VARCHAR) AS city,
         CAST(NULL AS VARCHAR) AS county FROM win
  UNION ALL SELECT DISTINCT 2, province, city, NULL FROM win
  UNION ALL SELECT DISTINCT 3, province, city, county FROM win
)"""


def _levels_sql(source: str, keys: str, aggs: str) -> str:
    """The three region levels of one aggregate, stacked."""
    return f"""(
  SELECT 1 AS region_type, province, CAST(NULL AS VARCHAR) AS city, CAST(NULL AS VARCHAR) AS county,
         {keys}, {aggs} FROM {source} GROUP BY ALL
  UNION ALL
  SELECT 2, province, city, NULL, {keys}, {aggs} FROM {source} GROUP BY ALL
  UNION ALL
  SELECT 3, province, city, county, {keys}, {aggs} FROM {source} GROUP BY ALL
)"""


_SAME_REGION = ("a.region_type = r.region_type AND a.province IS NOT DISTINCT FROM r.province "
                "AND a.city IS NOT DISTINCT FROM r.city AND a.county IS NOT DISTINCT FROM r.county")

REGION_HIGH_RISK_TREND_SQL = with_stages(WINDOW + f""",
sectors(sector) AS (VALUES ('新兴金融'), ('融资担保'), ('小额贷款')),
hr AS (SELECT * FROM win WHERE tier = '高危预警' AND sector IN ('新兴金融', '融资担保', '小额贷款')),
agg AS {_levels_sql('hr', 'month, sector', 'count(DISTINCT company_id) AS n')}
SELECT r.region_type, r.province, r.city, r.county, m.month, s.sector, coalesce(a.n, 0) AS high
FROM regions r CROSS JOIN months m CROSS JOIN sectors s
LEFT JOIN agg a ON {_SAME_REGION} AND a.month = m.month AND a.sector = s.sector""", RATINGS)


def _first_num(x: str) -> str:
    return f"TRY_CAST(replace(regexp_extract({x}, '[0-9.,]+'), ',', '') AS DOUBLE)"


REGION_LENDING_TREND_SQL = with_stages(WINDOW + f""",
lv AS (
  SELECT NULLIF(trim(company_id), '') AS company_id, month,
         coalesce({_round(_first_num('avg_return') + ' / 100', 2)}, 0.0) AS ret,
         coalesce({_first_num("CASE WHEN json_valid(dynamic_analysis) THEN json_extract_string(dynamic_analysis, '$.预期投资期限') END")}, 0.0) AS term
  FROM platform_directory
),
vals AS (
  SELECT DISTINCT l.company_id, l.month, l.ret, l.term, w.province, w.city, w.county
  FROM lv l JOIN win_reg w ON w.company_id = l.company_id AND w.month = l.month
),
agg AS (
  SELECT * FROM {_levels_sql('vals', 'month', 'avg(NULLIF(ret, 0)) AS r, avg(NULLIF(term, 0)) AS t')}
  UNION ALL
  SELECT 0, NULL, NULL, NULL, month, avg(NULLIF(ret, 0)), avg(NULLIF(term, 0)) FROM vals GROUP BY month
),
spine AS (
  SELECT * FROM regions
  UNION ALL SELECT 0, NULL, NULL, NULL
)
SELECT r.region_type, r.province, r.city, r.county, m.month,
       coalesce(a.r, 0.0) AS mean_return, coalesce(a.t, 0.0) AS mean_term
FROM spine r CROSS JOIN months m
LEFT JOIN agg a ON {_SAME_REGION} AND a.month = m.month""", RATINGS)

_NAMES = ("coalesce(list_filter(list_transform(CASE WHEN json_valid({x}) AND json_type({x}) = 'ARRAY' "
          "THEN from_json({x}, '[\"VARCHAR\"]') END, lambda s: trim(s)), lambda s: s IS NOT NULL), [])")

REGION_FUND_TREND_SQL = with_stages(WINDOW + f""",
fm AS (
  SELECT * FROM (SELECT DISTINCT *, NULLIF(trim(company_id), '') AS cid FROM fund_managers)
  WHERE cid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cid, month ORDER BY record_id) = 1
),
prod AS (
  SELECT cid AS company_id, month,
         length(list_distinct(list_concat({_NAMES.format(x='interim_before_fund')},
                                          {_NAMES.format(x='interim_after_fund')}))) AS products
  FROM fm
),
vals AS (
  SELECT p.company_id, p.month, p.products, w.province, w.city, w.county
  FROM prod p JOIN win_reg w ON w.company_id = p.company_id AND w.month = p.month
),
agg AS {_levels_sql('vals', 'month', 'sum(products) AS p')}
SELECT r.region_type, r.province, r.city, r.county, m.month,
       CAST(coalesce(a.p, 0) AS BIGINT) AS products
FROM regions r CROSS JOIN months m
LEFT JOIN agg a ON {_SAME_REGION} AND a.month = m.month""", RATINGS)

REGION_EXCHANGE_TOP5_SQL = with_stages(WINDOW + f""",
ev AS (
  SELECT * FROM (SELECT DISTINCT *, NULLIF(trim(company_id), '') AS cid FROM exchange_venues)
  WHERE cid IS NOT NULL AND month = (SELECT month FROM latest_month)
  QUALIFY row_number() OVER (PARTITION BY cid ORDER BY record_id) = 1
),
items AS (
  SELECT DISTINCT * FROM (
    SELECT cid AS company_id, month, 'type' AS kind, trim(exchange_type) AS item FROM ev
    UNION ALL
    SELECT cid, month, 'product', trim(p) FROM ev, unnest(string_split(trading_variety, ',')) AS t(p)
    WHERE trim(p) <> ''
  ) WHERE item IS NOT NULL
),
vals AS (
  SELECT i.company_id, i.kind, i.item, w.province, w.city, w.county
  FROM items i JOIN win_reg w ON w.company_id = i.company_id AND w.month = i.month
),
agg AS {_levels_sql('vals', 'kind, item', 'count(DISTINCT company_id) AS n')}
SELECT region_type, province, city, county, kind, CAST(rank AS INTEGER) AS rank, item, n FROM (
  SELECT *, row_number() OVER (PARTITION BY region_type, province, city, county, kind
                               ORDER BY n DESC, item) AS rank FROM agg
) WHERE rank <= 5""", RATINGS)

REGION_FUND_MIX_SQL = with_stages(WINDOW + f""",
fm AS (
  SELECT * FROM (SELECT DISTINCT *, NULLIF(trim(company_id), '') AS cid FROM fund_managers)
  WHERE cid IS NOT NULL AND month = (SELECT month FROM latest_month)
  QUALIFY row_number() OVER (PARTITION BY cid ORDER BY record_id) = 1
),
dims AS (
  SELECT * FROM (
    SELECT cid AS company_id, month, 'nature' AS dimension, trim(company_nature) AS value FROM fm
    UNION ALL SELECT cid, month, 'fund_type', trim(managed_fund_type) FROM fm
    UNION ALL SELECT cid, month, 'staff',
                     CASE WHEN employees < 10 THEN '<10' WHEN employees <= 50 THEN '10-50'
                          WHEN employees > 50 THEN '>50' END FROM fm
  ) WHERE value IS NOT NULL
),
vals AS (
  SELECT d.company_id, d.dimension, d.value, w.province, w.city, w.county
  FROM dims d JOIN win_reg w ON w.company_id = d.company_id AND w.month = d.month
)
SELECT * FROM {_levels_sql('vals', 'dimension, value', 'count(DISTINCT company_id) AS n')}""",
                                  RATINGS)

REFERENCE_SQL.update({
    "region_high_risk_trend": REGION_HIGH_RISK_TREND_SQL,
    "region_lending_trend": REGION_LENDING_TREND_SQL,
    "region_fund_trend": REGION_FUND_TREND_SQL,
    "region_exchange_top5": REGION_EXCHANGE_TOP5_SQL,
    "region_fund_mix": REGION_FUND_MIX_SQL,
})


PLATFORM_RECONCILE_SQL = """WITH
d AS (
  SELECT * FROM (
    SELECT trim(platform_name) AS pn, trim(company_name) AS cn, record_id,
           NULLIF(trim(company_id), '') AS cid, NULLIF(trim(platform_state), '') AS st
    FROM platform_directory WHERE month = (SELECT max(month) FROM platform_directory))
  QUALIFY row_number() OVER (PARTITION BY pn, cn ORDER BY record_id) = 1
),
m AS (
  SELECT * FROM (
    SELECT trim(platform_name) AS pn, trim(company_name) AS cn, record_id,
           NULLIF(trim(company_id), '') AS cid, NULLIF(trim(platform_state), '') AS st
    FROM platform_metrics)
  QUALIFY row_number() OVER (PARTITION BY pn, cn ORDER BY record_id) = 1
),
j AS (
  SELECT coalesce(d.pn, m.pn) AS platform_name, coalesce(d.cid, m.cid) AS company_id,
         d.record_id AS drid, d.st AS dst, m.record_id AS mrid, m.st AS mst
  FROM d FULL JOIN m ON d.pn = m.pn AND d.cn = m.cn
)
SELECT company_id, platform_name,
       coalesce(arg_min(dst, drid), arg_min(mst, mrid)) AS platform_state,
       count(drid) > 0 AS has_directory, count(mrid) > 0 AS has_metrics
FROM j WHERE company_id IS NOT NULL
GROUP BY company_id, platform_name"""

REFERENCE_SQL["platform_reconcile"] = PLATFORM_RECONCILE_SQL
