"""The whole dashboard for one choice of years, channels and amounts.

Refreshing every page from the raw feed would de-duplicate and score it again for each change
of a filter.  Instead the feed is turned into a fact table once: clean transactions with their
current score, stored by year.  A refresh reads the chosen years of it, stores the selection and
computes every panel from that selection, so that no two panels can disagree about what it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions.scores import score_bin
from cardsentry.operators import cleaning as C
from cardsentry.operators import evaluation as E
from cardsentry.operators import reports as R
from cardsentry.operators import scoring as S
from cardsentry.plans.pages import PAGE_COLUMNS
from cardsentry.session import fresh_work_dir
from cardsentry.sources.tables import read_card_feed, read_score_log

BOX_CAP = 500


def write_facts(spark: SparkSession, data_dir: str, out_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Store every clean transaction with its current champion score (null if it has none), by year.

    ``clean`` may name an ingested clean table; otherwise the raw feed is cleaned.
    """
    clean = C.clean_transactions(read_card_feed(spark, data_dir), PAGE_COLUMNS) if clean is None else clean.select(*PAGE_COLUMNS)
    scores = S.latest_scores(read_score_log(spark, data_dir)).select("txn_id", "risk_score")
    facts = clean.join(scores, "txn_id", "left")
    # Few files for each year, and several for a year that holds much of the data.
    facts.hint("rebalance", "year").write.partitionBy("year").parquet(out_dir)
    return spark.read.schema(facts.schema).parquet(out_dir)


def _panels(selection: DataFrame, facts: DataFrame) -> list[tuple[str, DataFrame, list[Column | str]]]:
    """Name, result and key columns of each panel."""
    scored = selection.where("risk_score IS NOT NULL")
    histogram = scored.groupBy("is_fraud", score_bin("risk_score", 50).alias("bin")).agg(F.count("*").alias("n"))
    two_decimals = F.format_string("%.2f", "threshold").alias("threshold")
    return [
        ("class_distribution", R.class_distribution(selection), ["is_fraud"]),
        ("executive_kpis", R.executive_kpis(selection), []),
        ("year_over_year_rate", R.year_over_year(selection, facts), ["year"]),
        ("financial_impact", R.financial_impact(selection), []),
        ("monthly_fraud_trend", R.monthly_trend(selection), ["period"]),
        ("fraud_rate_by_channel", R.rate_by_channel(selection), ["use_chip"]),
        ("fraud_rate_by_hour", R.rate_by_hour(selection), ["hour"]),
        ("amount_box_stats", R.amount_box_stats(selection, cap=BOX_CAP), ["is_fraud"]),
        ("top_error_rates", R.top_errors(selection), ["errors"]),
        ("yearly_fraud_trend", R.yearly_trend(selection), ["year"]),
        ("top_mcc_by_rate", R.top_mcc(selection), ["mcc"]),
        ("top_fraud_merchants", R.top_merchants(selection), ["merchant_name"]),
        ("frauds_by_state", R.frauds_by_state(selection), ["merchant_state"]),
        ("alert_kpis", S.alert_kpis(scored), []),
        ("score_histogram", histogram, ["is_fraud", "bin"]),
        ("confusion_matrix", E.confusion_matrix(scored), ["actual", "predicted"]),
        ("threshold_sweep", E.threshold_sweep(scored).withColumn("threshold", two_decimals), ["threshold"]),
        ("roc_auc", E.roc_auc(scored), []),
    ]


def _long(panel: str, result: DataFrame, keys: list[str]) -> DataFrame:
    """A panel's figures as ``panel, item, measure, value``; the item names its row."""
    item = F.concat_ws(",", *[F.col(k).cast("string") for k in keys]).alias("item")
    measures = [c for c in result.columns if c not in keys]
    wide = result.select(F.lit(panel).alias("panel"), item, *[F.col(m).cast("double").alias(m) for m in measures])
    return wide.unpivot(["panel", "item"], measures, "measure", "value")


def refresh_dashboard(facts: DataFrame, out_dir: str, years: Sequence[int] = (), channels: Sequence[str] | None = None,
                      lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Compute all panels for one choice of filters and write them for the dashboard.

    The filters work as in ``apply_filters``: by default all years, every known channel, and
    amounts up to the 99th percentile of the chosen years.  ``out_dir`` must be new; it gets
    ``selection``, ``panels`` (one row for each figure) and ``riskiest``, the 20 highest-scored
    transactions as an alert list.  Returns the panels.
    """
    spark = facts.sparkSession
    chosen = R.apply_filters(C.study_rows(facts), years, lo, hi, channels)
    chosen.write.parquet(f"{out_dir}/selection")
    selection = spark.read.schema(chosen.schema).parquet(f"{out_dir}/selection")
    S.top_risk(selection.where("risk_score IS NOT NULL")).coalesce(1).write.parquet(f"{out_dir}/riskiest")
    first, *others = [_long(*panel) for panel in _panels(selection, facts)]
    for panel in others:
        first = first.unionByName(panel)
    first.coalesce(1).write.parquet(f"{out_dir}/panels")
    return spark.read.parquet(f"{out_dir}/panels")


def filtered_dashboard_refresh(spark: SparkSession, data_dir: str, years: Sequence[int] = (2019,),
                               channels: Sequence[str] | None = ("Chip Transaction", "Online Transaction")) -> DataFrame:
    """Every panel for the chip and online transactions of 2019."""
    out_dir = fresh_work_dir(spark, "dashboard")
    return refresh_dashboard(write_facts(spark, data_dir, f"{out_dir}/facts"), out_dir, years, channels)
