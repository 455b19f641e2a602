"""Trade names: terms learned from the names themselves, and odd names."""

from __future__ import annotations

import itertools

from kestrel.operators import registry as reg

SCHEMA = "company_id string, company_name string"

# Names made up for the test: places without an administrative suffix and industries
# that no fixed list has, around distinctive parts of two characters.
PLACES = ["临溪", "白塔", "古渡", "石桥", ""]
INDUSTRIES = ["民宿客栈", "智能装备", "海洋牧场", "制药"]
FORMS = ["有限公司", "股份有限公司"]
CORE_CHARACTERS = "明宏泰瑞嘉润鑫恒卓越丰盛凯达安康乐福禄祥"


def made_up_names() -> dict[str, str]:
    """Distinctive part by full name."""
    cores = ["".join(c) for c in itertools.permutations(CORE_CHARACTERS, 2)]
    around = itertools.cycle(itertools.product(PLACES, INDUSTRIES, FORMS))
    return {place + core + industry + form: core
            for core, (place, industry, form) in zip(cores, around)}


def test_unseen_places_and_industries_are_learned(spark):
    expected = made_up_names()
    companies = spark.createDataFrame(list(enumerate(expected)), "company_id long, company_name string")
    terms = reg.learn_generic_terms(companies)
    assert set(terms.openings) == set(PLACES) - {""}
    assert set(terms.endings) == set(INDUSTRIES)
    got = {r.company_name: r.trade_name for r in reg.extract_trade_names(companies).collect()}
    assert got == expected


def test_repeated_names_teach_nothing(spark):
    rows = [(str(i), "临溪明宏民宿客栈有限公司") for i in range(50)]
    assert reg.learn_generic_terms(spark.createDataFrame(rows, SCHEMA)) == reg.GenericTerms()


def test_odd_names_keep_a_defined_value(spark):
    names = {"a": None, "b": "", "c": "有限公司", "d": "宏达贸易有限公司", "e": "贸易有限公司",
             "f": "东陵市宏达贸易有限公司", "g": " 宏达 "}
    got = {r.company_id: r.trade_name
           for r in reg.extract_trade_names(spark.createDataFrame(list(names.items()), SCHEMA)).collect()}
    assert got == {"a": None, "b": "", "c": "", "d": "宏达", "e": "贸易", "f": "宏达", "g": "宏达"}


def test_empty_registry(spark):
    assert reg.extract_trade_names(spark.createDataFrame([], SCHEMA)).count() == 0
