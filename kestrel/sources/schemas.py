"""Declared schemas of the raw inputs.

Every input is read against its declared schema; a snapshot whose columns
or types differ is rejected instead of being coerced silently.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DataType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)

S, D, L, I, F, T, B = (StringType(), DateType(), LongType(), IntegerType(),
                       DoubleType(), TimestampType(), BooleanType())


def _schema(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


FIRM_REGISTRY = _schema(
    ("company_id", S), ("company_name", S), ("ipo_company", S), ("regcap_amount", F),
    ("realcap_amount", F), ("esdate", D), ("operate_scope", S), ("address", S),
    ("enterprise_status", S), ("company_province", S), ("company_county", S),
    ("updated_at", T), ("dt", S))

FIRM_LINKS = _schema(
    ("ego_id", S), ("ego_name", S), ("source_id", S), ("source_name", S),
    ("source_degree", I), ("source_isperson", I), ("destination_id", S),
    ("destination_name", S), ("destination_degree", I), ("destination_isperson", I),
    ("relation_type", S), ("dt", S))

FIRM_BRANCHES = _schema(("branch_id", L), ("company_id", S), ("branch_name", S), ("dt", S))

FIRM_EVENTS = _schema(
    ("event_id", L), ("company_id", S), ("kind", S), ("event_date", D),
    ("action_cause", S), ("litigant_type", S), ("headcount", L),
    ("education_required", S), ("industry", S), ("branch_name", S), ("ingested_at", T))

REGISTRY_CHANGES = _schema(
    ("change_id", L), ("company_id", S), ("change_items", S), ("change_date", D),
    ("content_before_change", S), ("content_after_change", S), ("ingested_at", T))

FIRM_LISTS = _schema(
    ("entry_id", L), ("list_name", S), ("company_id", S), ("company_name", S),
    ("tag", S), ("listed_on", D))

FIRM_WEBSITES = _schema(
    ("site_id", L), ("company_id", S), ("homepage_url", S), ("domain_name", S),
    ("record_license", S), ("http_status", I), ("checked_at", T))

PLATFORM_DIRECTORY = _schema(
    ("record_id", L), ("company_id", S), ("company_name", S), ("platform_name", S),
    ("platform_state", S), ("automatic_bidding", S), ("claim_transfer", S),
    ("bank_custody", S), ("risk_reserve", S), ("avg_return", S),
    ("dynamic_analysis", S), ("month", S))

PLATFORM_METRICS = _schema(
    ("record_id", L), ("company_id", S), ("company_name", S), ("platform_name", S),
    ("platform_state", S), ("regcap", S), ("per_lending_amount", S),
    ("avg_soldout_time", S), ("total_num_of_lender", S), ("total_turnover", S),
    ("total_deal_volume", S), ("per_lending_num", S), ("avg_lend_time", S),
    ("per_borrowing_num", S), ("loan_balance", S), ("per_borrowing_amount", S),
    ("borrowing_dispersion", S), ("total_num_of_borrower", S), ("monthly_deal_data", S))

FUND_MANAGERS = _schema(
    ("record_id", L), ("company_id", S), ("fund_manager_chinese", S),
    ("managed_fund_type", S), ("pic_millon", F), ("regcap_paidpro", S), ("law_firm", S),
    ("no_qualification", S), ("employees", L), ("entitled_way", S),
    ("ifcareer_qualification", S), ("vip_type", S), ("interim_before_fund", S),
    ("interim_after_fund", S), ("integrity_info", S), ("special_message", S),
    ("legal_opinion", S), ("company_nature", S), ("month", S))

EXCHANGE_VENUES = _schema(
    ("record_id", L), ("company_id", S), ("company_name", S), ("gov_doc", S),
    ("exchange_type", S), ("regcap", S), ("material_files", S),
    ("trading_variety", S), ("month", S))

REGION_CODES = _schema(("code", S), ("province", S), ("city", S), ("county", S))

RISK_RATINGS = _schema(
    ("rating_id", L), ("data_version", S), ("company_id", S), ("company_name", S),
    ("sector", S), ("platform_name", S), ("risk_index", F), ("tier", S),
    ("province", S), ("city", S), ("county", S), ("is_black", B),
    ("change_count", L), ("lawsuit_count", L), ("penalty_count", L),
    ("enforcement_count", L), ("abnormal_count", L), ("branch_count", L),
    ("high_risk_neighbours", L), ("distress_within_6m", B))

RISK_MODEL_WEIGHTS = _schema(
    ("weight_key", S), ("model", S), ("member", I), ("term", S), ("dimension", S), ("weight", F))

RISK_TAG_RULES = _schema(
    ("rule_key", S), ("model", S), ("dimension", S), ("position", I), ("tag", S),
    ("terms", ArrayType(S)), ("minus", ArrayType(S)), ("low", F), ("high", F), ("outside", B))

TABLES: dict[str, StructType] = {
    "firm_registry": FIRM_REGISTRY,
    "firm_links": FIRM_LINKS,
    "firm_events": FIRM_EVENTS,
    "registry_changes": REGISTRY_CHANGES,
    "firm_lists": FIRM_LISTS,
    "firm_websites": FIRM_WEBSITES,
    "platform_directory": PLATFORM_DIRECTORY,
    "platform_metrics": PLATFORM_METRICS,
    "fund_managers": FUND_MANAGERS,
    "exchange_venues": EXCHANGE_VENUES,
    "region_codes": REGION_CODES,
    "risk_ratings": RISK_RATINGS,
    "firm_links_prior": FIRM_LINKS,
    "firm_branches_prior": FIRM_BRANCHES,
    "risk_model_weights": RISK_MODEL_WEIGHTS,
    "risk_tag_rules": RISK_TAG_RULES,
}
