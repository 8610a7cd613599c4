"""Score evaluation: exact AUC against a brute-force pair count, ROC points, confusion
counts, the classification report's known answer and the threshold sweep."""

from __future__ import annotations

import itertools
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from cardsentry.operators import evaluation as E
from cardsentry.operators import scoring as S
from cardsentry.plans import evaluation as PE


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y != 1]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def _df(spark, rows):
    return spark.createDataFrame(rows, "risk_score double, is_fraud int")


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.5001, 0.7, 0.9, 1.0]),
                          st.sampled_from([0, 1])), min_size=1, max_size=40))
def test_auc_equals_pair_count(spark, rows):
    got = E.roc_auc(_df(spark, rows), n_buckets=4).first()
    want = brute_auc(rows)
    assert (got.auc is None) == (want is None)
    if want is not None:
        assert math.isclose(got.auc, want, rel_tol=1e-12)


def test_auc_many_distinct_scores_by_group(spark):
    rnd = random.Random(7)
    rows = [(rnd.random(), int(rnd.random() < 0.3), rnd.choice([2015, 2016])) for _ in range(600)]
    df = spark.createDataFrame(rows, "risk_score double, is_fraud int, year int")
    for n_buckets in (16, 200):  # a CASE tree of bounds, and a Bucketizer for many bounds
        got = {r.year: r.auc for r in E.roc_auc(df, by=["year"], n_buckets=n_buckets).collect()}
        for y in (2015, 2016):
            assert math.isclose(got[y], brute_auc([(s, l) for s, l, yy in rows if yy == y]), rel_tol=1e-12)


def test_auc_edge_cases(spark):
    assert E.roc_auc(_df(spark, [(0.3, 0), (0.3, 1), (0.3, 1)])).first().auc == 0.5
    assert E.roc_auc(_df(spark, [(0.3, 1), (0.4, 1)])).first().auc is None


def test_binned_auc_within_bound(spark):
    rnd = random.Random(3)
    rows = [(round(rnd.random(), 4), int(rnd.random() < 0.2)) for _ in range(500)]
    exact = brute_auc(rows)
    got = E.roc_auc_binned(_df(spark, rows), 1000).first().auc
    assert abs(got - exact) <= 0.005


def test_roc_curve_points(spark):
    rows = [(0.1, 0), (0.4, 1), (0.4, 0), (0.8, 1)]
    pts = {r.threshold: (r.fpr, r.tpr) for r in E.roc_curve(_df(spark, rows), n_buckets=2).collect()}
    assert pts[None] == (0.0, 0.0) and pts[0.1] == (1.0, 1.0)
    assert pts[0.4] == (0.5, 1.0) and pts[0.8] == (0.0, 0.5)


def test_confusion_always_four_cells(spark):
    cells = {(r.actual, r.predicted): r.n for r in E.confusion_matrix(_df(spark, [(0.5, 0), (0.50004, 1)])).collect()}
    assert cells == {(0, 0): 1, (0, 1): 0, (1, 0): 0, (1, 1): 1}


def test_report_known_answer(spark):
    counts = spark.createDataFrame([(38474, 1526, 150, 2189)], "tn long, fp long, fn long, tp long")
    rep = {r.label: r for r in E.report_from_counts(counts).collect()}
    assert round(rep["1"].precision, 4) == 0.5892 and round(rep["1"].recall, 4) == 0.9359
    assert round(rep["1"].f1, 4) == 0.7232 and round(rep["accuracy"].f1, 4) == 0.9604
    assert rep["accuracy"].precision is None and rep["macro avg"].support == 42339


def test_threshold_sweep_counts(spark):
    rows = [(0.15, 1, 10.0), (0.151, 1, 5.0), (0.9, 0, 1.0), (0.05, 0, 2.0)]
    df = spark.createDataFrame(rows, "risk_score double, is_fraud int, amount double")
    sweep = {round(r.threshold, 2): r for r in E.threshold_sweep(df).collect()}
    assert len(sweep) == 17
    assert sweep[0.15].tp == 1 and sweep[0.15].fn == 1 and float(sweep[0.15].blocked_amount) == 5.0
    assert sweep[0.1].tp == 2 and sweep[0.9].fp == 0
    for r in sweep.values():
        assert r.tp + r.fp + r.fn + r.tn == 4


def test_decisions_round_and_threshold(spark):
    df = spark.createDataFrame([(1, 0.5), (2, 0.50004)], "txn_id long, risk_score double")
    got = {r.txn_id: (r.score_risque, r.decision) for r in S.decide(df).collect()}
    assert got == {1: (0.5, "NORMAL"), 2: (0.5, "FRAUDE")}


def test_calibrated_scores_equal_the_max_min_formula(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 30) / 32, int(rng.random() < 0.4)) for _ in range(300)]
    got = sorted(E.calibrated(spark.createDataFrame(rows, "risk_score double, is_fraud int")).collect())
    counts = [(s, sum(x == s for x, _ in rows), sum(f for x, f in rows if x == s)) for s in sorted({x for x, _ in rows})]
    assert [tuple(r[:3]) for r in got] == counts

    def mean(a, b):
        return sum(f for _, _, f in counts[a:b + 1]) / sum(n for _, n, _ in counts[a:b + 1])

    last = len(counts)
    for i, r in enumerate(got):
        want = max(min(mean(a, b) for b in range(i, last)) for a in range(i + 1))
        assert math.isclose(r.probability, want, abs_tol=1e-12)


def test_calibrated_scores_of_no_rows_and_of_one_class(spark):
    schema = "risk_score double, is_fraud int"
    assert E.calibrated(spark.createDataFrame([], schema)).collect() == []
    one = E.calibrated(spark.createDataFrame([(0.5, 1), (0.5, 1), (None, 0)], schema)).collect()
    assert [tuple(r) for r in one] == [(0.5, 2, 2, 1.0)]


def test_calibrated_scores_cover_every_fraud(spark, small_dir):
    rows = PE.calibrated_scores(spark, small_dir).collect()
    assert rows and math.isclose(sum(r.n * r.probability for r in rows), sum(r.frauds for r in rows), rel_tol=1e-9)
