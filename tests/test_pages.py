"""Page refreshes write every panel, and panel figures agree with the single reports."""

from __future__ import annotations

from cardsentry.plans import pages, reports


def test_pages_hold_their_panels(spark, small_dir):
    want = {
        pages.executive_page: {"class_distribution", "monthly_trend", "kpis", "year_over_year",
                               "financial_impact", "scorecard"},
        pages.fraud_analysis_page: {"amount_box", "yearly_trend", "rate_by_channel", "rate_by_hour", "top_errors"},
        pages.merchant_profile_page: {"top_mcc", "top_merchants", "frauds_by_state"},
        pages.explorer_page: {"alert_kpis", "score_histogram", "top_risk", "plot_sample", "merchant_search"},
    }
    for job, panels in want.items():
        got = {r.panel for r in job(spark, small_dir).select("panel").distinct().collect()}
        assert panels <= got, (job.__name__, panels - got)


def test_exploration_report_matches_reports(spark, small_dir):
    page = pages.exploration_report(spark, small_dir)
    got = {(r.key, r.metric): r.value for r in page.where("panel = 'rate_by_channel'").collect()}
    for r in reports.fraud_rate_by_channel(spark, small_dir).collect():
        assert got[(r.use_chip, "total")] == r.total and got[(r.use_chip, "rate_pct")] == r.rate_pct
    profile = {r.metric: r.value for r in page.where("panel = 'table_profile'").collect()}
    assert profile["n_columns"] == 18.0


def test_filtered_page_agrees_with_the_filtered_reports(spark, small_dir):
    chosen = {"years": (2017,), "channels": ("Chip Transaction",)}
    page = pages.executive_page(spark, small_dir, filters=chosen)
    total = page.where("panel = 'kpis' and metric = 'total'").first().value
    assert total == reports.dashboard_filter(spark, small_dir, **chosen).count() > 0
