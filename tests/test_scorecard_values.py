"""Network summary, its drift and the scorecard's bands, worked by hand on made-up rows."""

from __future__ import annotations

import pytest

from kestrel.operators import record as rec

SUMMARY = ("ego string, persons long, companies long, top_person_control long, similar_share double, "
           "top_province_companies long")

# Record columns that the scorecard reads.
INPUTS = ["f1_r", "f2_c", "f4_k", "f5_c_i", "f5_p_i", "f6_z", "f7_e", "f7_e_1", "f7_e_2", "f7_e_3",
          "f8_t_1", "f9_n", "f15_x_1", "f15_y_1", "f15_x_2", "f15_y_2", "f15_z", "f16_x_1", "f16_y_1",
          "f16_r", "f17_r", "f18_d", "f19_z", "f20_g", "f21_n", "f22_d", "f23_y", "f24_x_1", "f24_x_2",
          "f24_x_3"]
EXPOSURES = ["litigation", "penalty", "enforcement", "abnormal", "regulator"]

# Bands of a company whose inputs are all 0, and of one without any row to join.
AT_ZERO = {1: 0, 2: 0, 4: 100, 5: 100, 6: 10, 7: 10, 8: 100, 9: 100, 10: 10, 11: 10, 12: 10, 13: 10,
           14: 10, 15: 10, 16: 10, 17: 30, 18: 10, 19: 10, 20: 10, 21: 10, 22: 10, 23: 10, 24: 10}

# (inputs, band, value): each band at its edges.
EDGES = [
    *[({"f4_k": k}, 4, v) for k, v in [(1, 60), (4, 60), (5, 30), (9, 30), (10, 10)]],
    ({"f5_c_i": 1, "f5_p_i": 1}, 5, 25),
    *[({"f6_z": z}, 6, v) for z, v in [(4, 30), (5, 60), (9, 60), (10, 100)]],
    *[({"f7_e": 10, "f7_e_1": a, "f7_e_2": b}, 7, v) for a, b, v in [(5, 0, 30), (0, 10, 60), (8, 0, 100)]],
    *[({"f8_t_1": own, "mean_age": mean}, 8, v)
      for own, mean, v in [(365, 365, 60), (3650, 0, 30), (3650, 3650, 10), (364, 365, 100)]],
    *[({"litigation": x}, 10, v) for x, v in [(0.5, 30), (10, 30), (10.5, 60), (30, 60), (30.5, 100)]],
    *[({"f15_x_1": x, "f15_z": 1}, 15, v) for x, v in [(0.5, 10), (1, 30), (3, 60), (4, 100)]],
    ({"f16_y_1": 2}, 16, 100),
    *[({"f16_x_1": 1, "f16_r": r}, 16, v) for r, v in [(1, 10), (3, 30), (5, 60), (5.5, 100)]],
    *[({"f17_r": r}, 17, v) for r, v in [(-1, 10), (3, 60), (3.5, 100)]],
    *[({"f18_d": d}, 18, v) for d, v in [(1, 30), (3, 60), (4, 100)]],
    *[({"f19_z": z}, 19, v) for z, v in [(0.1, 10), (0.3, 30), (0.5, 60), (0.6, 100)]],
    *[({"f20_g": g}, 20, v) for g, v in [(4, 30), (5, 60), (10, 100)]],
    *[({"f21_n": n}, 21, v) for n, v in [(1, 30), (2, 60), (3, 100)]],
    *[({"f23_y": y}, 23, v) for y, v in [(0.4, 30), (0.5, 60), (1, 100)]],
    *[({"f24_x_1": a, "f24_x_2": b}, 24, v) for a, b, v in [(0, 1, 30), (0, 2, 60), (2, 0, 100)]],
]


def test_bands_at_their_edges(spark):
    cases = [{}, *[inputs for inputs, _, _ in EDGES]]
    value = lambda case, names: [float(case.get(n, 0)) for n in names]
    doubles = lambda names: "ego string, " + ", ".join(f"{n} double" for n in names)
    record = spark.createDataFrame([(str(i), *value(c, INPUTS)) for i, c in enumerate(cases)]
                                   + [("alone", *[None] * len(INPUTS))], doubles(INPUTS))
    exposures = spark.createDataFrame([(str(i), *value(c, EXPOSURES)) for i, c in enumerate(cases)],
                                      doubles([f"v1_{e}" for e in EXPOSURES]))
    ages = spark.createDataFrame([(str(i), *value(c, ["mean_age"])) for i, c in enumerate(cases)],
                                 doubles(["mean_age"]))
    got = {r.ego: r.asDict() for r in rec.banded_scorecard(record, exposures, ages).collect()}
    zero = {f"band_{n}": float(v) for n, v in AT_ZERO.items()}
    assert got["0"] == {"ego": "0", **zero}
    assert got["alone"] == {"ego": "alone", **zero}
    wrong = [(inputs, band, want, got[str(i)][f"band_{band}"])
             for i, (inputs, band, want) in enumerate(EDGES, 1) if got[str(i)][f"band_{band}"] != want]
    assert wrong == []


def test_network_summary(spark):
    nodes = spark.createDataFrame(
        [("e", "e", False, 9, None, "宏达贸易有限公司", "东省"),
         ("e", "a", False, 1, "新宏达物流", "新宏达物流", "东省"), ("e", "b", False, 1, "达宏", "达宏", "西省"),
         ("e", "c", False, 1, None, None, None),
         *[("e", f"p{i}", True, i, "宏达" if i == 1 else "某人", None, None) for i in (1, 2, 3, 4)],
         ("lone", "lone", False, 0, None, None, None)],
        "ego string, node string, is_person boolean, out_degree long, name string, company_name string, "
        "company_province string")
    names = spark.createDataFrame([("e", "宏达")], "company_id string, trade_name string")
    got = {r.ego: tuple(r)[1:] for r in rec.network_summary(nodes, names).collect()}
    assert got == {"e": (4, 4, 4 + 3 + 2, 3, 0.75, 3), "lone": (0, 1, 0, 0, 0.0, 0)}
    top = rec.network_summary(nodes, names, top_provinces=1).where("ego = 'e'").first()
    assert top.top_province_companies == 2


def test_drift_counts_only_egos_in_both(spark):
    old = spark.createDataFrame([("e", 2, 4, 10, 0.5, 2), ("new", 0, 0, 0, 0.0, 0), ("gone", 1, 1, 1, 1.0, 1)],
                                SUMMARY)
    new = spark.createDataFrame([("e", 3, 4, 5, 0.25, 3), ("new", 5, 5, 5, 1.0, 5)], SUMMARY)
    got = {r.ego: r.drift for r in rec.network_drift(old, new).collect()}
    # 5 * 1/2 + 5 * 0 + 15 * 5/10 + 4 * 0.25/0.5 + 15 * 3/2; a value that was 0 adds nothing.
    assert got == {"e": pytest.approx(2.5 + 0 + 7.5 + 2 + 22.5), "new": 0.0}
