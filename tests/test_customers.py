import math

import pytest

from citypulse.plans import customers as cu

SCHEMA = ("id long, sex string, mstatus string, age double, children int, occupation string, "
          "education string, income double, avbal double, avtrans double, decision string, "
          "predicted_decision string, known_score double")


def _customers(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_fuzzy_hand_cases(spark):
    # Invented customers chosen to hit the documented check values.
    rows = [(1, "F", "married", 0.0, 0, "retired", "secondary", 350.0, 40.0, 0.0, "A", "A", 1.0),
            (2, "M", "single", 45.0, 0, "IT", "postgrad", 9000.0, 15000.0, 3000.0, "B", "B", 1.0),
            (3, "M", "single", 99.0, 0, "x", "y", 20000.0, 90000.0, 9999.0, "None", None, 1.0),
            (4, "M", "single", None, 0, "x", "y", 20000.0, 500.0, 9999.0, "None", None, 1.0)]
    got = {r.id: r for r in cu.fuzzy_scores(_customers(spark, rows)).collect()}
    assert got[1].age_score == pytest.approx(0.5) and got[2].age_score == pytest.approx(0.8)
    assert got[3].age_score == pytest.approx(0.134, abs=1e-3) and got[4].age_score is None
    assert got[1].account_score == pytest.approx(2 / 3) and got[2].account_score == pytest.approx(2.0)
    crisp = {r.id: (r.gender_score, r.occupation_score, r.education_score)
             for r in cu.crisp_scores(_customers(spark, rows)).collect()}
    assert crisp[1] == (0.2, 0.1, -0.3)
    mem = {r.id: r for r in cu.fuzzy_memberships(_customers(spark, rows)).collect()}
    assert mem[1].age_low == 1.0 and mem[3].age_high == pytest.approx(0.98) and mem[4].age_low is None


def test_campaign_profit_rules(spark):
    df = _customers(spark, [(1, "M", "s", 30.0, 0, "x", "y", 1000.0, 100.0, 10.0, d, d, 5.0)
                            for d in ("None",)] + [
        (2, "M", "s", 30.0, 0, "x", "y", 1000.0, 100.0, 10.0, "A", "A", 5.0),
        (3, "M", "s", 30.0, 0, "x", "y", 1000.0, 100.0, 10.0, "B", "B", 5.0)])
    p = {r.id: r.actual_profit for r in cu.profits(df).collect()}
    assert p == {1: 0.0, 2: 3.0, 3: 5.0}
    (tot,) = cu.campaign_profit(df, k=2).collect()
    assert tot.actual_total == 8.0
