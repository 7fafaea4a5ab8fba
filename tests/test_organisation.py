"""Unit trees and mutual services against values worked out by hand or by linear algebra."""

from decimal import Decimal

import numpy as np
import pytest

from costline.plans.organisation import org_cost_rollup, reciprocal_allocation

RULES = "phase int, source_code string, destination_code string, driver_code string, allocation_pct decimal(7,4)"
MUTUAL = "source_code string, destination_code string, allocation_pct decimal(7,4)"


def test_rollup_of_deep_and_circular_trees(spark):
    chain = [(f"n{i}", f" n{i - 1} " if i else "", "x") for i in range(40)]
    tree = chain + [("a", "b", "x"), ("b", "a", "x"), ("c", "b", "x"), ("d", "c", "x"), ("s", "s", "x"), ("u", "gone", "x"), ("e", None, "x")]
    costs = [("ACTUAL", c, "2020-01", Decimal(v)) for c, v in (("n39", 5), ("n39", 2), ("n0", 1), ("a", 3), ("d", 4), ("other", 9))]
    costs += [("ACTUAL", "u", "2021-02", Decimal(6)), ("REVENUE", "n1", "2022-01", Decimal(8))]
    frame = spark.createDataFrame(costs, "outcome string, centre_code string, period_id string, amount_base decimal(28,4)")
    got = {(r.code, r.year): tuple(r)[2:] for r in org_cost_rollup(frame, spark.createDataFrame(tree, "code string, parent_code string, name string")).collect()}
    assert len(got) == 2 * len(tree)
    for i in range(40):
        assert got[f"n{i}", 2020] == ("OK", i, {0: 1, 39: 7}.get(i, 0), 8 if i == 0 else 7)
    assert got["a", 2020] == ("CYCLE", None, 3, None) and got["s", 2021] == ("CYCLE", None, 0, None)
    assert got["c", 2020] == ("BELOW_CYCLE", None, 0, 4) and got["d", 2020] == ("BELOW_CYCLE", None, 4, 4)
    assert got["u", 2021] == ("UNKNOWN_PARENT", 0, 6, 6) and got["e", 2020] == ("OK", 0, 0, 0)


def test_mutual_services_solve_the_equations(spark):
    centres = ["A", "B", "C", "D"]
    passes = np.array([[0, 40, 10, 0], [30, 0, 0, 60], [0, 0, 0, 5], [10, 0, 20, 0]])
    own = {"2020-01": [100.0, 0, 50, 7], "2020-02": [0, 0, 0, 0.5]}
    mutual = [(a, b, Decimal(int(p))) for a, row in zip(centres, passes) for b, p in zip(centres, row) if p]
    rules = [(1, a, o, "k", Decimal(p)) for a in "ABC" for o, p in (("X", 70), ("Y", 30))] + [(2, "D", "P", "k", Decimal(100))]
    costs = [(c, month, Decimal(v)) for month, row in own.items() for c, v in zip(centres, row) if v]
    frames = (spark.createDataFrame(costs, "ssc_code string, period_id string, ssc_cost decimal(28,4)"),
              spark.createDataFrame(rules, RULES))
    got = {(r.source_ssc, r.destination_occ, r.period_id): (r.full_cost, r.allocated_cost)
           for r in reciprocal_allocation(*frames, spark.createDataFrame(mutual, MUTUAL)).collect()}
    want = {}
    for month, cost in own.items():
        full = np.linalg.solve(np.eye(4) - passes.T / 100, cost)
        for c, f, given in zip(centres, full, passes.sum(1)):
            for o, p in (("UNALLOCATED", 100),) if c == "D" else (("X", 70), ("Y", 30)):
                want[c, o, month] = (f, f * (1 - given / 100) * p / 100)
        assert sum(v for (_, _, m), (_, v) in got.items() if m == month) == pytest.approx(sum(cost))
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)
    with pytest.raises(ValueError, match="passes on all"):
        reciprocal_allocation(*frames, spark.createDataFrame([("A", "B", Decimal(60)), ("A", "C", Decimal(40))], MUTUAL))
