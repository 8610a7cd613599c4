"""Alert cases, reasons behind alerts, holder profiles and revised trends on small invented rows."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest

from cardsentry.operators import modelling as M
from cardsentry.operators.reports import trend_revisions
from cardsentry.plans.alerts import explain_alerts, group_alerts, typical_inputs
from tests.test_models import _sample


def test_alerts_of_a_card_form_cases(spark):
    day = dt.date(2018, 1, 1)
    rows = [  # card, days after the first, score, alert, amount, fraud
        (1, 0, 0.9, True, "10.00", 1), (1, 30, 0.8, True, None, 0), (1, 30, 0.1, False, "5.00", 1),
        (1, 60, None, False, "7.00", 1), (1, 61, 0.95, True, "-3.00", 1), (1, 92, 0.2, False, "1.00", 1),
        (2, 0, 0.1, False, "1.00", 1), (1, -1, None, False, "2.00", 1),
    ]
    made = [(1, c, *(day + dt.timedelta(n)).timetuple()[:3], s, a, x, f) for c, n, s, a, x, f in rows]
    df = spark.createDataFrame(made, "user_id long, card int, year int, month int, day int, risk_score double, "
                                     "is_alert boolean, amount string, is_fraud int").selectExpr("* EXCEPT (amount)", "amount::decimal(18,2)")
    got = [tuple(r) for r in group_alerts(df).orderBy("first_date").collect()]
    after = [day + dt.timedelta(n) for n in (0, 30, 61)]
    assert [g[2:6] for g in got] == [(after[0], after[1], 2, 0.9), (after[2], after[2], 1, 0.95)]
    assert [(float(g[6]), *g[7:]) for g in got] == [(10.0, 4, 3, 2), (-3.0, 1, 1, 0)]
    assert group_alerts(df.where("NOT is_alert")).count() == 0


def test_reasons_are_changes_of_the_score(spark):
    sample = _sample(spark).selectExpr("*", "5411 AS mcc", "'-9' AS merchant_name")
    model = M.fit(sample, dataclasses.replace(M.SERVING_MODEL, max_iter=5, max_bins=32))
    alerts = M.fraud_probability(model.transform(sample)).where("risk_score > 0.6")
    typical = typical_inputs(sample)
    normal = sorted(r.hour for r in sample.where("is_fraud = 0").collect())
    assert typical["hour"] == normal[(len(normal) - 1) // 2] and typical["errors"] == "None" and typical["mcc"] == 5411
    rows = explain_alerts(model, alerts, typical).collect()
    scores = {r.txn_id: r.risk_score for r in alerts.collect()}
    assert scores and len(rows) == 9 * len(scores)
    for r in rows:
        assert r.effect <= scores[r.txn_id]
        if r.value == r.typical_value:
            assert r.effect == 0
    one = next(iter(scores))
    ranked = sorted((r for r in rows if r.txn_id == one), key=lambda r: r.reason_rank)
    assert [r.reason_rank for r in ranked] == list(range(1, 10))
    assert ranked == sorted(ranked, key=lambda r: (-r.effect, r.input))
    # The score with the strongest input replaced, worked out by itself.
    top = ranked[0]
    changed = sample.where(f"txn_id = {one}").withColumn(top.input, model_value(sample, top.input, typical))
    assert scores[one] - M.score(model, changed).first().risk_score == pytest.approx(top.effect)


def model_value(sample, name, typical):
    from pyspark.sql import functions as F
    return F.lit(typical[name]).cast(dict(sample.dtypes)[name])


def test_late_rows_revise_a_month(spark):
    known = spark.createDataFrame([(2018, 1, 0, "2018-01")] * 3 + [(2018, 1, 1, "2018-04"), (2018, 2, 1, "2018-02")],
                                  "year int, month int, is_fraud int, known_month string")
    got = sorted(map(tuple, trend_revisions(known).collect()))
    assert got == [("2018-01", "2018-01", 3, 3, 0, 0.0, 75.0), ("2018-01", "2018-04", 1, 4, 1, 25.0, 100.0),
                   ("2018-02", "2018-02", 1, 1, 1, 100.0, 100.0)]
