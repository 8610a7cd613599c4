"""Report operators on literal rows: boundaries of filters, rates, top-k and statistics."""

from __future__ import annotations

import math

from cardsentry.operators import reports as R
from cardsentry.operators import scoring as S


def _rows(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_amount_filter_default_bounds(spark):
    df = _rows(spark, [(i, 2016, "Chip Transaction", a, 0) for i, a in enumerate([1.0, 2.0, 4.0, 10.0])],
               "txn_id long, year int, use_chip string, amount double, is_fraud int")
    lo, hi = df.select(R.amount_bounds(df)).first()[0]
    assert lo == 1.0 and math.isclose(hi, 9.82)
    assert sorted(r.txn_id for r in R.filter_amount(df).collect()) == [0, 1, 2]


def test_empty_selections_keep_everything(spark):
    df = _rows(spark, [(1, 2016, None, 1.0, 0), (2, 2017, "Chip Transaction", 2.0, 1)],
               "txn_id long, year int, use_chip string, amount double, is_fraud int")
    assert R.filter_years(df, []).count() == 2
    assert R.filter_channels(df, []).count() == 2
    assert R.filter_channels(df).count() == 1  # the default drops null channels


def test_alert_cutoff_is_inclusive_on_decimals(spark):
    df = _rows(spark, [(1, 0.6999), (2, 0.7), (3, 0.70001)], "txn_id long, risk_score double")
    assert sorted(r.txn_id for r in S.high_risk(df).collect()) == [2, 3]


def test_two_letter_states_only(spark):
    df = _rows(spark, [("CA", 1), ("Online", 1), ("Italy", 1), (None, 1), ("CA", 0), ("ca", 1)],
               "merchant_state string, is_fraud int")
    got = {r.merchant_state: r.frauds for r in R.frauds_by_state(df).collect()}
    assert got == {"CA": 1, "ca": 1}


def test_empty_kpis_are_zero(spark):
    df = _rows(spark, [], "amount decimal(18,2), is_fraud int")
    row = R.executive_kpis(df).first()
    assert tuple(row) == (0, 0, 0.0, 0.0, 0.0, 0.0)
    imp = R.financial_impact(df).first()
    assert tuple(imp) == (0.0, 0.0, 0.0, 0, 0.0)


def test_financial_impact_example(spark):
    rows = [(1000.0, 1)] + [(1.0, 0)] * 100
    imp = R.financial_impact(_rows(spark, rows, "amount double, is_fraud int")).first()
    assert math.isclose(imp.blocked, 940.0) and math.isclose(imp.missed, 60.0)
    assert imp.false_alerts == 3 and imp.alert_cost_total == 45.0


def test_year_over_year_uses_calendar_year(spark):
    df = _rows(spark, [(2015, 1), (2015, 0), (2017, 1)], "year int, is_fraud int")
    got = {r.year: r for r in R.year_over_year(df, df).collect()}
    assert got[2015].prev_rate_pct is None and got[2017].delta_pp is None


def test_score_bins(spark):
    from cardsentry.functions.scores import score_bin
    df = _rows(spark, [(1.0,), (0.02,), (0.58,), (0.0,)], "s double")
    assert [r[0] for r in df.select(score_bin("s", 50)).collect()] == [49, 1, 29, 0]


def test_constant_column_correlation_is_null(spark):
    df = _rows(spark, [(1.0, 0.0), (1.0, 1.0), (1.0, 0.0)], "a double, b double")
    got = {(r.col_a, r.col_b): r.r for r in R.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("a", "a")] is None and got[("b", "b")] == 1.0


def test_top_mcc_excludes_exact_minimum(spark):
    rows = [(5000, 1)] * 50 + [(5100, 0)] * 50 + [(5100, 1)]
    df = _rows(spark, rows, "mcc int, is_fraud int")
    assert [r.mcc for r in R.top_mcc(df).collect()] == [5100]


def test_top_merchants_break_ties_by_name(spark):
    df = _rows(spark, [("b", 1), ("a", 1), ("c", 1), ("c", 1), ("d", 0)], "merchant_name string, is_fraud int")
    assert [r.merchant_name for r in R.top_merchants(df, k=3).collect()] == ["c", "a", "b"]


def test_percentiles_interpolate(spark):
    df = _rows(spark, [(float(x),) for x in [1, 2, 3, 4]], "amount double")
    row = R.amount_describe(df).first()
    assert row.n == 4 and row.p50 == 2.5 and row.p25 == 1.75 and math.isclose(row.std, 1.2909944487358056)


def test_box_stats_whiskers(spark):
    rows = [(0, float(x)) for x in [1, 2, 3, 4, 100]]
    got = R.amount_box_stats(_rows(spark, rows, "is_fraud int, amount double")).first()
    assert got.upper_whisker == 4.0 and got.n_outliers == 1 and got.lower_whisker == 1.0
    capped = R.amount_box_stats(_rows(spark, rows, "is_fraud int, amount double"), cap=5).first()
    assert capped.n_outliers == 0 and capped.mean == 3.0 and capped.upper_whisker == 5.0


def test_year_ranges_keep_empty_ranges(spark):
    df = _rows(spark, [(2016, 1)], "year int, is_fraud int")
    got = {(r.lo, r.hi): (r.total, r.rate_pct) for r in R.year_range_summary(df, [(2010, 2012), (2015, 2019)]).collect()}
    assert got == {(2010, 2012): (0, None), (2015, 2019): (1, 100.0)}


def test_plans_keep_reports_narrow(spark, small_dir):
    from cardsentry.plans import reports as RP
    plan = RP.top_mcc_by_rate(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("merchant_city" not in line for line in scan)
