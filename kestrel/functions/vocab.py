"""Fixed vocabularies the jobs depend on: sectors, tiers, keywords and kinds.

These values must match the source data exactly (they are Chinese labels
used by the registries and the published ratings), so they are kept here as
plain text in one place.
"""

from __future__ import annotations

# Monitored sectors, lowest priority first: emerging finance, exchange venue,
# private fund, online lending, financing guarantee, micro-loan.
SECTORS_BY_PRIORITY = ["新兴金融", "交易场所", "私募基金", "网络借贷", "融资担保", "小额贷款"]

# Sectors scored by the general model (emerging finance, guarantee, micro-loan).
GENERAL_MODEL_SECTORS = ["新兴金融", "融资担保", "小额贷款"]

# Risk tiers: high alert, focus, monitor; with their rank for tier movement.
TIER_HIGH = "高危预警"
TIER_FOCUS = "重点关注"
TIER_MONITOR = "持续监控"
TIER_RANK = {TIER_HIGH: 3, TIER_FOCUS: 2, TIER_MONITOR: 1}

# Region placeholder for an unknown province, city or county ("none").
UNKNOWN_REGION = "无"

# Scope of "all sectors" in per-sector region counts.
ALL_SECTORS_SCOPE = "全部"

# Business-scope keyword lists: list 1 marks class k_1, list 2 class k_2.
SCOPE_KEYWORDS_1 = [
    "民间借贷", "民间融资", "资产管理", "养老", "艺术品", "生态农业", "养生", "新能源",
    "生物科技", "环保科技", "投资管理", "基金管理", "支付业务", "互联网支付", "电子支付",
    "货币兑换", "移动电话支付", "银行卡收单", "预付卡受理", "金融信息服务", "电子商务",
    "投资咨询", "基金募集", "基金销售", "征信", "经济贸易咨询", "财务咨询", "风险投资",
    "资产经营", "众筹", "财富管理", "纳米",
]
SCOPE_KEYWORDS_2 = [
    "投资", "咨询", "贸易", "租赁", "保理", "交易场所", "小额贷款", "担保", "金融信息服务",
    "网络科技", "信息科技", "信息技术",
]

# Evidence kinds of the evidence feed.
EVENT_KINDS = [
    "patent", "trademark", "hearing", "judgment", "court_notice", "penalty", "enforcement",
    "default", "abnormal", "regulator_penalty", "branch", "tender", "award", "job_ad",
]
# Kinds that count regardless of their date.
UNDATED_KINDS = ["trademark", "branch"]

# Earliest plausible registry or event date; earlier values are placeholders.
EARLIEST_VALID_DATE = "1949-10-01"

# Court causes: illegal deposit-taking, fundraising fraud; private lending.
FRAUD_CAUSES = ["非法吸收公众存款", "集资诈骗"]
LENDING_CAUSE = "民间借贷"

# Registry status words meaning revoked or deregistered.
REVOKED_STATUS = ["吊销", "注销"]

# Registry change classes, first match wins: legal representative,
# shareholder, registered capital, executive, business scope.
CHANGE_CLASSES = ["法定代表人", "股东", "注册资本", "高管", "经营范围"]
CAPITAL_CHANGE_ITEM = "注册资本"

# Hiring: bachelor; postgraduate (master, doctor).
EDU_BACHELOR = ["本科"]
EDU_POSTGRADUATE = ["硕士", "博士"]
# Hiring industries: finance; leasing and business services; IT.
IND_FINANCE = ["金融"]
IND_LEASING = ["租赁", "商务"]
IND_IT = ["信息传输", "软件", "信息技术"]

# Platform states that put a lending platform on the black list:
# police probe, withdrawals blocked, absconded.
BLACK_PLATFORM_STATES = ["经侦介入", "提现困难", "跑路"]

# Backer class weights (classes 0-3) and hop weights (hops 0-3).
BACKER_CLASS_WEIGHTS = [-20.0, -40.0, -30.0, -15.0]
BACKER_HOP_WEIGHTS = [1.0, 1.0, 0.75, 0.5]
