"""Dashboard page refreshes and the exploration report.

A page refresh computes every panel of one dashboard page from one filtered view and
writes them together as a long table (``panel, key, metric, value``) that a front end
reads directly.  The view is cleaned once and kept in memory and disk for the duration
of the refresh, so the panels share one de-duplication shuffle instead of repeating it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import cleaning as C
from cardsentry.operators import evaluation as E
from cardsentry.operators import modelling as M
from cardsentry.operators import reports as R
from cardsentry.operators import scoring as S
from cardsentry.functions.scores import score_bin
from cardsentry.session import fresh_work_dir
from cardsentry.sources.tables import read_card_feed, read_score_log

PAGE_SCHEMA = "panel string, key string, metric string, value double"


def long_panel(panel: str, df: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """A small result as ``panel, key, metric, value`` rows (keys joined with ``|``)."""
    key = (F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys])
           if keys else F.lit(""))
    wide = df.select(F.lit(panel).alias("panel"), key.alias("key"),
                     *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot(["panel", "key"], list(metrics), "metric", "value")


def _write_page(spark: SparkSession, name: str, panels: list[DataFrame], keep: list[DataFrame],
                out_dir: str | None) -> DataFrame:
    out_dir = out_dir or fresh_work_dir(spark, name)
    page = panels[0]
    for p in panels[1:]:
        page = page.unionByName(p)
    try:
        page.repartition(1).write.parquet(out_dir)
    finally:
        for df in keep:
            df.unpersist()
    return spark.read.parquet(out_dir)


def _scored_view(spark: SparkSession, data_dir: str, view: DataFrame) -> DataFrame:
    scores = S.latest_scores(read_score_log(spark, data_dir), S.CHAMPION)
    return view.join(scores, "txn_id")


PAGE_COLUMNS = ["txn_id", "year", "month", "hour", "amount", "use_chip", "merchant_name", "merchant_state", "mcc",
                "errors", "is_fraud"]


def dashboard_view(spark: SparkSession, data_dir: str, years=(), lo=None, hi=None, channels=None,
                   clean: DataFrame | None = None):
    """Clean rows of every year (the baseline) and the filtered study view.

    ``filters`` of the page functions are this function's ``years``, ``lo``, ``hi`` and ``channels``.
    With ``clean`` given (for example the ingested clean table, already de-duplicated
    and partitioned by year) it is used as it is; otherwise the raw feed is cleaned once
    and kept for the refresh.
    """
    if clean is None:
        clean = C.clean_transactions(read_card_feed(spark, data_dir), PAGE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    else:
        clean = clean.select(*PAGE_COLUMNS)
    view = R.apply_filters(C.study_rows(clean), years, lo, hi, channels).persist(StorageLevel.MEMORY_AND_DISK)
    return clean, view


def executive_page(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   clean: DataFrame | None = None, filters: dict | None = None) -> DataFrame:
    """Class shares, monthly trend, headline figures, yearly delta, financial impact and
    the champion scorecard over the dashboard's default view."""
    clean, view = dashboard_view(spark, data_dir, clean=clean, **(filters or {}))
    scored = _scored_view(spark, data_dir, view)
    panels = [
        long_panel("class_distribution", R.class_distribution(view), ["is_fraud"], ["n", "pct"]),
        long_panel("monthly_trend", R.monthly_trend(view), ["period"], ["total", "frauds", "rate_pct"]),
        long_panel("kpis", R.executive_kpis(view), [],
                   ["total", "frauds", "rate_pct", "mean_fraud_amount", "mean_normal_amount", "amount_diff"]),
        long_panel("year_over_year", R.year_over_year(view, clean), ["year"], ["rate_pct", "prev_rate_pct", "delta_pp"]),
        long_panel("financial_impact", R.financial_impact(view), [],
                   ["fraud_amount", "blocked", "missed", "false_alerts", "alert_cost_total"]),
        long_panel("scorecard", E.model_scorecard(E.roc_auc(scored), E.classification_report(scored))
                   .withColumn("passed", F.col("passed").cast("int")), ["metric"], ["value", "target", "passed"]),
    ]
    return _write_page(spark, "executive-page", panels, [view, clean], out_dir)


def fraud_analysis_page(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        clean: DataFrame | None = None, filters: dict | None = None) -> DataFrame:
    """Amount box figures (clipped at 500), yearly trend, rates by channel and hour, and
    the top error combinations over the default view."""
    clean, view = dashboard_view(spark, data_dir, clean=clean, **(filters or {}))
    panels = [
        long_panel("amount_box", R.amount_box_stats(view, cap=500), ["is_fraud"],
                   ["n", "q1", "median", "q3", "mean", "lower_whisker", "upper_whisker", "n_outliers"]),
        long_panel("yearly_trend", R.yearly_trend(view), ["year"], ["total", "frauds", "rate_pct"]),
        long_panel("rate_by_channel", R.rate_by_channel(view), ["use_chip"], ["total", "frauds", "rate_pct"]),
        long_panel("rate_by_hour", R.rate_by_hour(view), ["hour"], ["total", "frauds", "rate_pct"]),
        long_panel("top_errors", R.top_errors(view), ["errors"], ["total", "frauds", "rate_pct"]),
    ]
    return _write_page(spark, "fraud-analysis-page", panels, [view, clean], out_dir)


def merchant_profile_page(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          clean: DataFrame | None = None, filters: dict | None = None) -> DataFrame:
    """Riskiest categories, merchants with most frauds and frauds per state."""
    clean, view = dashboard_view(spark, data_dir, clean=clean, **(filters or {}))
    panels = [
        long_panel("top_mcc", R.top_mcc(view), ["mcc"], ["volume", "frauds", "rate_pct"]),
        long_panel("top_merchants", R.top_merchants(view), ["merchant_name"], ["frauds"]),
        long_panel("frauds_by_state", R.frauds_by_state(view), ["merchant_state"], ["frauds"]),
    ]
    return _write_page(spark, "merchant-page", panels, [view, clean], out_dir)


def explorer_page(spark: SparkSession, data_dir: str, pattern: str = "^-9", out_dir: str | None = None,
                  clean: DataFrame | None = None, filters: dict | None = None) -> DataFrame:
    """Alert figures, score histogram, top 20 risky rows, the plot sample and a merchant
    search over scored rows of the default view."""
    clean, view = dashboard_view(spark, data_dir, clean=clean, **(filters or {}))
    scored = _scored_view(spark, data_dir, view).persist(StorageLevel.MEMORY_AND_DISK)
    hist = scored.groupBy("is_fraud", score_bin("risk_score", 50).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    panels = [
        long_panel("alert_kpis", S.alert_kpis(scored), [], ["n_rows", "mean_score", "n_alerts", "alert_amount"]),
        long_panel("score_histogram", hist, ["is_fraud", "bin"], ["n"]),
        long_panel("top_risk", S.top_risk(scored), ["txn_id", "status"], ["risk_score", "amount"]),
        long_panel("plot_sample", S.sample_rows(scored), ["txn_id"], ["risk_score", "amount", "is_fraud"]),
        long_panel("merchant_search", S.search_merchant(scored, pattern), ["txn_id", "merchant_name"],
                   ["risk_score", "amount", "n_matches"]),
    ]
    return _write_page(spark, "explorer-page", panels, [scored, view, clean], out_dir)


def model_performance_page(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           clean: DataFrame | None = None, filters: dict | None = None) -> DataFrame:
    """ROC curve, confusion matrix and threshold sweep of the logged champion scores,
    plus the refitted champion's feature importance and cross-validated AUC."""
    from cardsentry.plans import modelling as PM
    clean, view = dashboard_view(spark, data_dir, clean=clean, **(filters or {}))
    scored = _scored_view(spark, data_dir, view).persist(StorageLevel.MEMORY_AND_DISK)
    model, path = PM.feed_model(spark, data_dir, "champion")
    panels = [
        long_panel("roc_curve", E.roc_curve(scored), ["threshold"], ["fpr", "tpr"]),
        long_panel("confusion_matrix", E.confusion_matrix(scored), ["actual", "predicted"], ["n"]),
        long_panel("threshold_sweep", E.threshold_sweep(scored), ["threshold"],
                   ["tp", "fp", "fn", "tn", "recall", "precision", "fpr", "f1", "blocked_amount"]),
        long_panel("feature_importance", M.feature_importance(spark, model, path), ["feature"], ["splits", "gain"]),
        long_panel("cross_validation", PM.cross_validate_model(spark, data_dir), ["fold"],
                   ["auc", "mean_auc", "std_auc"]),
    ]
    return _write_page(spark, "model-page", panels, [scored, view, clean], out_dir)


def exploration_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The exploration run over the raw feed: feed shape, candidate year ranges, cleaning
    checks (nulls), class balance, amount figures, and rates by channel, error and hour
    (the error ranking in its exploration form: top 10, zero rates and no-error kept)."""
    feed = read_card_feed(spark, data_dir)
    clean = C.clean_transactions(feed).persist(StorageLevel.MEMORY_AND_DISK)
    study = C.study_rows(clean)
    by_error = R.top_errors(study, k=10, positive_only=False, include_none=True)
    panels = [
        long_panel("table_profile", R.table_profile(feed), [], ["n_rows", "n_distinct", "n_columns"]),
        long_panel("year_ranges", R.year_range_summary(clean), ["lo", "hi"], ["total", "frauds", "rate_pct"]),
        long_panel("null_counts", R.null_counts(clean), ["column_name"], ["n_null"]),
        long_panel("class_distribution", R.class_distribution(study), ["is_fraud"], ["n", "pct"]),
        long_panel("amount_describe", R.amount_describe(study), [],
                   ["n", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        long_panel("amount_by_class", R.amount_by_class(study), ["is_fraud"], ["mean_amount", "median_amount"]),
        long_panel("amount_box", R.amount_box_stats(study), ["is_fraud"],
                   ["n", "q1", "median", "q3", "mean", "lower_whisker", "upper_whisker", "n_outliers"]),
        long_panel("rate_by_channel", R.rate_by_channel(study), ["use_chip"], ["total", "frauds", "rate_pct"]),
        long_panel("rate_by_error", by_error, ["errors"], ["total", "frauds", "rate_pct"]),
        long_panel("rate_by_hour", R.rate_by_hour(study), ["hour"], ["total", "frauds", "rate_pct"]),
        long_panel("top_hours", R.top_hours(study), ["hour"], ["total", "frauds", "rate_pct"]),
        long_panel("label_correlation", R.label_correlation(R.exploration_variables(study))
                   .withColumnRenamed("variable", "v"), ["v"], ["r"]),
    ]
    return _write_page(spark, "exploration-report", panels, [clean], out_dir)
