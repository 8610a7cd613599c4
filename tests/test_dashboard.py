"""One selection drives every dashboard panel; figures equal the single reports' SQL over it."""

from __future__ import annotations

import os

import pytest

from cardsentry.plans import dashboard, evaluation, reports
from tests.conftest import data_root, duck_rows, same_rows

YEARS, CHANNELS = (2018, 2019), ("Chip Transaction", "Online Transaction")
STUDY = "study AS (SELECT * FROM clean WHERE year BETWEEN 2015 AND 2019)"
SELECTED = f"""bounds AS (SELECT min(amount)::DOUBLE AS lo, quantile_cont(amount::DOUBLE, 0.99) AS hi FROM clean WHERE year IN {YEARS}),
study AS (SELECT clean.* FROM clean, bounds WHERE year IN {YEARS} AND use_chip IN {CHANNELS} AND amount::DOUBLE BETWEEN lo AND hi)"""
PANELS = {
    "class_distribution": (reports, 1), "executive_kpis": (reports, 0), "year_over_year_rate": (reports, 1),
    "financial_impact": (reports, 0), "monthly_fraud_trend": (reports, 1), "fraud_rate_by_channel": (reports, 1),
    "fraud_rate_by_hour": (reports, 1), "amount_box_stats": (reports, 1), "top_error_rates": (reports, 1),
    "yearly_fraud_trend": (reports, 1), "top_mcc_by_rate": (reports, 1), "top_fraud_merchants": (reports, 1),
    "frauds_by_state": (reports, 1), "alert_kpis": (evaluation, 0), "score_histogram": (evaluation, 2),
    "confusion_matrix": (evaluation, 2), "threshold_sweep": (evaluation, 1), "roc_auc": (evaluation, 0),
}


def _selected_sql(panel: str) -> str:
    """The report's own SQL, with the selection in place of the rows it normally covers."""
    sql = getattr(PANELS[panel][0], panel.upper() + "_SQL")
    assert STUDY in sql
    sql = sql.replace(STUDY, SELECTED).replace("FROM clean c JOIN current", "FROM study c JOIN current")
    if panel in ("monthly_fraud_trend", "yearly_fraud_trend"):
        sql = sql.replace("FROM clean GROUP BY", "FROM study GROUP BY")
    if panel == "amount_box_stats":
        sql = sql.replace("amount::DOUBLE AS amount FROM study", "least(amount::DOUBLE, 500) AS amount FROM study")
    return sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_panel_equals_its_report_over_the_selection(spark, folder, tmp_path):
    data_dir = os.path.join(data_root(), folder)
    facts = dashboard.write_facts(spark, data_dir, f"{tmp_path}/facts")
    rows = dashboard.refresh_dashboard(facts, f"{tmp_path}/page", YEARS, CHANNELS).collect()
    assert {r.panel for r in rows} == set(PANELS)
    for panel, (_, keys) in PANELS.items():
        got = sorted((r.item, r.value) for r in rows if r.panel == panel)
        want = []
        for row in duck_rows(data_dir, _selected_sql(panel)):
            item = f"{row[0]:.2f}" if panel == "threshold_sweep" else ",".join(map(str, row[:keys]))
            want += [(item, None if v is None else float(v)) for v in row[keys:]]
        same_rows(got, want)
    value = {(r.panel, r.item, r.measure): r.value for r in rows}
    sizes = [v for (panel, _, measure), v in value.items() if panel == "class_distribution" and measure == "n"]
    assert value["executive_kpis", "", "total"] == sum(sizes) > 0
    riskiest = spark.read.parquet(f"{tmp_path}/page/riskiest")
    assert riskiest.count() == 20 and {r.year for r in riskiest.collect()} <= set(YEARS)


def test_an_empty_selection_has_zeros_and_no_rows_to_list(spark, small_dir, tmp_path):
    facts = dashboard.write_facts(spark, small_dir, f"{tmp_path}/facts")
    rows = dashboard.refresh_dashboard(facts, f"{tmp_path}/page", channels=["no such channel"]).collect()
    value = {(r.panel, r.measure): r.value for r in rows}
    assert value["executive_kpis", "total"] == value["roc_auc", "n_pos"] == 0 and value["roc_auc", "auc"] is None
    assert spark.read.parquet(f"{tmp_path}/page/riskiest").count() == 0
