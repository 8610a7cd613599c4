"""Jobs over scored transactions: alert lists, score views and score quality.

Scored rows are clean transactions joined with their current score from the score log
(champion model by default).  Quality figures (AUC, ROC, confusion counts, threshold
sweep) use the study years 2015-2019, where labels exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions.scores import score_above, score_bin
from cardsentry.operators import cleaning as C
from cardsentry.operators import evaluation as E
from cardsentry.operators import scoring as S
from cardsentry.plans.sql_common import with_clean
from cardsentry.sources.tables import read_card_feed, read_score_log


def scored_rows(spark: SparkSession, data_dir: str, model_name: str = S.CHAMPION) -> DataFrame:
    clean = C.clean_transactions(read_card_feed(spark, data_dir), S.SCORED_COLUMNS)
    return S.current_scores(clean, read_score_log(spark, data_dir), model_name)


def evaluation_rows(spark: SparkSession, data_dir: str, model_name: str = S.CHAMPION) -> DataFrame:
    return C.study_rows(scored_rows(spark, data_dir, model_name))


def current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with its current champion score."""
    return scored_rows(spark, data_dir)


CURRENT_SCORES_SQL = with_clean("""
SELECT txn_id, year, month, hour, amount, use_chip, merchant_name, merchant_state, errors, is_fraud,
       risk_score, scored_at FROM scored
""", scored=True)


def score_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring response for every current score."""
    return S.decide(scored_rows(spark, data_dir))


SCORE_DECISIONS_SQL = with_clean("""
SELECT txn_id, round(score_dec, 4)::DOUBLE AS score_risque,
       CASE WHEN score_dec > 0.5 THEN 'FRAUDE' ELSE 'NORMAL' END AS decision, 0.5::DOUBLE AS seuil
FROM scored
""", scored=True)


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Counts of study-period scores in equal bins, per class."""
    rows = evaluation_rows(spark, data_dir)
    return (rows.groupBy("is_fraud", score_bin("risk_score", bins).alias("bin"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n")))


SCORE_HISTOGRAM_SQL = with_clean("""
SELECT is_fraud, least(CAST(floor(score_dec * 50) AS INTEGER), 49) AS bin, count(*)::BIGINT AS n
FROM evaluation GROUP BY ALL
""", scored=True)

_ALERT_SELECT = """
SELECT txn_id, round(score_dec, 4)::DOUBLE AS risk_score, amount,
       CASE WHEN is_fraud = 1 THEN 'FRAUDE' ELSE 'Normal' END AS status,
       use_chip, merchant_name, merchant_state, hour, year, errors
"""


def top_risk_transactions(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k highest-scored transactions as an alert list."""
    return S.top_risk(scored_rows(spark, data_dir), k)


TOP_RISK_TRANSACTIONS_SQL = with_clean(_ALERT_SELECT + """
FROM scored ORDER BY risk_score DESC, txn_id LIMIT 20
""", scored=True)


def merchant_search(spark: SparkSession, data_dir: str, pattern: str = "^-9", k: int = 50) -> DataFrame:
    """The riskiest scored transactions whose merchant matches a pattern."""
    return S.search_merchant(scored_rows(spark, data_dir), pattern, k)


MERCHANT_SEARCH_SQL = with_clean(", m AS (SELECT * FROM scored WHERE regexp_matches(merchant_name, '^-9', 'i'))"
                                 + _ALERT_SELECT + """, (SELECT count(*) FROM m)::BIGINT AS n_matches
FROM m ORDER BY m.risk_score DESC, txn_id LIMIT 50
""", scored=True)


def high_risk_alerts(spark: SparkSession, data_dir: str, cutoff: float = S.ALERT_CUTOFF) -> DataFrame:
    """Every transaction whose current score is at least the alert cutoff."""
    return S.alert_view(S.high_risk(scored_rows(spark, data_dir), cutoff))


HIGH_RISK_ALERTS_SQL = with_clean(_ALERT_SELECT + "FROM scored WHERE score_dec >= 0.7", scored=True)


def alert_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explorer figures over scored rows."""
    return S.alert_kpis(scored_rows(spark, data_dir))


ALERT_KPIS_SQL = with_clean("""
SELECT count(*)::BIGINT AS n_rows, avg(risk_score) AS mean_score,
       count(*) FILTER (WHERE score_dec >= 0.7)::BIGINT AS n_alerts,
       coalesce(sum(amount) FILTER (WHERE score_dec >= 0.7), 0)::DECIMAL(18,2) AS alert_amount
FROM scored
""", scored=True)


def sample_rows_for_plot(spark: SparkSession, data_dir: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """Up to n scored transactions without replacement, for the score/amount scatter."""
    return S.sample_rows(scored_rows(spark, data_dir), n, seed).select("txn_id", "risk_score", "amount", "is_fraud")


def _small_result(df: DataFrame) -> DataFrame:
    """Compute a result of a few rows now and hand it back as a local DataFrame."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def _auc(spark: SparkSession, data_dir: str, by=()) -> DataFrame:
    # The per-score table is computed once and reused by both passes of the exact AUC.
    table = E.score_table(evaluation_rows(spark, data_dir), by).persist()
    try:
        return _small_result(E.auc_from_table(table, by))
    finally:
        table.unpersist()


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the current scores in the study period."""
    return _auc(spark, data_dir)


_AUC_CTE = """
, t AS (SELECT {by} risk_score, count(*) FILTER (WHERE is_fraud = 1) AS pos,
               count(*) FILTER (WHERE is_fraud <> 1) AS neg FROM evaluation GROUP BY ALL),
c AS (SELECT *, sum(neg) OVER (PARTITION BY {part} ORDER BY risk_score
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM t)
SELECT {by} sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
         sum(pos * (coalesce(below, 0) + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
FROM c {group}
"""

ROC_AUC_SQL = with_clean(_AUC_CTE.format(by="", part="1", group=""), scored=True)


def roc_auc_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per study year."""
    return _auc(spark, data_dir, ["year"])


ROC_AUC_BY_YEAR_SQL = with_clean(_AUC_CTE.format(by="year,", part="year", group="GROUP BY year"), scored=True)


def roc_auc_binned(spark: SparkSession, data_dir: str, bins: int = 1000) -> DataFrame:
    """Approximate ROC AUC from 1,000 equal score bins."""
    return E.roc_auc_binned(evaluation_rows(spark, data_dir), bins)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points at every distinct score."""
    return E.roc_curve(evaluation_rows(spark, data_dir))


ROC_CURVE_SQL = with_clean("""
, t AS (SELECT risk_score, count(*) FILTER (WHERE is_fraud = 1) AS pos,
               count(*) FILTER (WHERE is_fraud <> 1) AS neg FROM evaluation GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER (ORDER BY risk_score DESC) AS pos_ge, sum(neg) OVER (ORDER BY risk_score DESC) AS neg_ge,
             sum(pos) OVER () AS tp_all, sum(neg) OVER () AS tn_all FROM t)
SELECT NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT risk_score, CASE WHEN tn_all > 0 THEN neg_ge::DOUBLE / tn_all END,
       CASE WHEN tp_all > 0 THEN pos_ge::DOUBLE / tp_all END FROM c
""", scored=True)


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """The four confusion cells at the decision threshold."""
    return E.confusion_matrix(evaluation_rows(spark, data_dir), threshold)


CONFUSION_MATRIX_SQL = with_clean("""
SELECT a.actual, a.predicted, count(e.txn_id)::BIGINT AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) a(actual, predicted)
LEFT JOIN evaluation e ON e.is_fraud = a.actual AND (CASE WHEN e.score_dec > 0.5 THEN 1 ELSE 0 END) = a.predicted
GROUP BY ALL
""", scored=True)


def classification_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Precision, recall, F1 and support per class at the decision threshold."""
    return E.classification_report(evaluation_rows(spark, data_dir), threshold)


_COUNTS_CTE = """
, k AS (SELECT count(*) FILTER (WHERE is_fraud <> 1 AND NOT score_dec > 0.5) AS tn,
               count(*) FILTER (WHERE is_fraud <> 1 AND score_dec > 0.5) AS fp,
               count(*) FILTER (WHERE is_fraud = 1 AND NOT score_dec > 0.5) AS fn,
               count(*) FILTER (WHERE is_fraud = 1 AND score_dec > 0.5) AS tp FROM evaluation),
m AS (SELECT *, tn + fp + fn + tp AS total,
             coalesce(tn::DOUBLE / nullif(tn + fn, 0), 0) AS p0, coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0) AS r0,
             coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS p1, coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS r1
      FROM k),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1
      FROM m)
"""

CLASSIFICATION_REPORT_SQL = with_clean(_COUNTS_CTE + """
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, (tn + fp)::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, (fn + tp)::BIGINT FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce((tn + tp)::DOUBLE / nullif(total, 0), 0), total::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total::BIGINT FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * (tn + fp) + p1 * (fn + tp)) / nullif(total, 0), 0),
                 coalesce((r0 * (tn + fp) + r1 * (fn + tp)) / nullif(total, 0), 0),
                 coalesce((f0 * (tn + fp) + f1 * (fn + tp)) / nullif(total, 0), 0), total::BIGINT FROM f
""", scored=True)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured confusion counts and rates at thresholds 0.10 to 0.90."""
    return E.threshold_sweep(evaluation_rows(spark, data_dir))


THRESHOLD_SWEEP_SQL = with_clean("""
, g AS (SELECT k, (k::DECIMAL(20,10) / 20) AS t FROM range(2, 19) r(k)),
c AS (SELECT g.k, g.t,
         count(e.txn_id) FILTER (WHERE e.is_fraud = 1 AND e.score_dec > g.t) AS tp,
         count(e.txn_id) FILTER (WHERE e.is_fraud <> 1 AND e.score_dec > g.t) AS fp,
         count(e.txn_id) FILTER (WHERE e.is_fraud = 1 AND NOT e.score_dec > g.t) AS fn,
         count(e.txn_id) FILTER (WHERE e.is_fraud <> 1 AND NOT e.score_dec > g.t) AS tn,
         coalesce(sum(e.amount) FILTER (WHERE e.is_fraud = 1 AND e.score_dec > g.t), 0) AS blocked
      FROM g LEFT JOIN evaluation e ON TRUE GROUP BY g.k, g.t),
r AS (SELECT *, coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall,
             coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision FROM c)
SELECT t::DOUBLE AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn,
       recall, precision, coalesce(fp::DOUBLE / nullif(fp + tn, 0), 0) AS fpr,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
       blocked::DECIMAL(18,2) AS blocked_amount
FROM r ORDER BY threshold
""", scored=True)


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured champion quality against the targets."""
    rows = evaluation_rows(spark, data_dir)
    return E.model_scorecard(E.roc_auc(rows), E.classification_report(rows))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model in the score log on the common set of study transactions they all scored."""
    clean = C.study_rows(C.clean_transactions(read_card_feed(spark, data_dir), ["year", "is_fraud"]))
    log = read_score_log(spark, data_dir)
    latest = S.latest_scores(log, model_name=None)
    # The model list is tiny; its size decides which transactions every model scored.
    n_models = log.select("model_name").distinct().count()
    covered = latest.groupBy("txn_id").agg(F.count_distinct("model_name").alias("_m")).where(F.col("_m") == n_models)
    common = clean.join(covered.select("txn_id"), "txn_id")
    rows = common.join(latest, "txn_id")
    # One row per (model, distinct score) serves both the AUC and the 0.5 cut.
    table = E.score_table(rows, ["model_name"]).persist()
    try:
        auc = E.auc_from_table(table, ["model_name"]).select("model_name", "auc")
        above = score_above("risk_score", 0.5)
        counts = table.groupBy("model_name").agg(
            F.sum(F.when(above, F.col("pos")).otherwise(0)).alias("tp"),
            F.sum(F.when(above, F.col("neg")).otherwise(0)).alias("fp"),
            F.sum(F.when(above, 0).otherwise(F.col("pos"))).alias("fn"),
            F.sum(F.when(above, 0).otherwise(F.col("neg"))).alias("tn"))
        tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
        out = (counts.join(auc, "model_name")
               .select("model_name", (F.col("tn") + fp + fn + tp).cast("bigint").alias("n"), "auc",
                       F.coalesce(F.try_divide(tp.cast("double"), (tp + fn).cast("double")), F.lit(0.0)).alias("fraud_recall"),
                       F.coalesce(F.try_divide(tp.cast("double"), (tp + fp).cast("double")), F.lit(0.0)).alias("fraud_precision")))
        return _small_result(out)
    finally:
        table.unpersist()


COMPARE_MODELS_SQL = with_clean("""
, cur AS (SELECT * EXCLUDE (_r) FROM (
            SELECT *, row_number() OVER (PARTITION BY txn_id, model_name ORDER BY scored_at DESC, score_id DESC) AS _r
            FROM txn_scores) WHERE _r = 1 AND risk_score IS NOT NULL),
common AS (SELECT txn_id FROM cur GROUP BY txn_id
           HAVING count(DISTINCT model_name) = (SELECT count(DISTINCT model_name) FROM txn_scores)),
r AS (SELECT s.txn_id, s.is_fraud, c.model_name, c.risk_score, c.risk_score::DECIMAL(20,10) AS score_dec
      FROM study s JOIN common USING (txn_id) JOIN cur c USING (txn_id)),
t AS (SELECT model_name, risk_score, count(*) FILTER (WHERE is_fraud = 1) AS pos,
             count(*) FILTER (WHERE is_fraud <> 1) AS neg FROM r GROUP BY ALL),
a AS (SELECT model_name, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
             sum(pos * (coalesce(below, 0) + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
      FROM (SELECT *, sum(neg) OVER (PARTITION BY model_name ORDER BY risk_score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM t)
      GROUP BY model_name),
k AS (SELECT model_name, count(*) AS n,
             count(*) FILTER (WHERE is_fraud = 1 AND score_dec > 0.5) AS tp,
             count(*) FILTER (WHERE is_fraud <> 1 AND score_dec > 0.5) AS fp,
             count(*) FILTER (WHERE is_fraud = 1 AND NOT score_dec > 0.5) AS fn FROM r GROUP BY model_name)
SELECT k.model_name, k.n::BIGINT AS n, a.auc, coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS fraud_recall,
       coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS fraud_precision
FROM k JOIN a USING (model_name)
""")

MODEL_SCORECARD_SQL = with_clean(_AUC_CTE.format(by="", part="1", group="").replace(
    "SELECT  sum(pos)::BIGINT AS n_pos", ", auc_row AS (SELECT sum(pos)::BIGINT AS n_pos", 1).rstrip()
    + ")" + _COUNTS_CTE + """
SELECT 'auc' AS metric, auc AS value, 0.90::DOUBLE AS target, coalesce(auc > 0.90, false) AS passed FROM auc_row
UNION ALL SELECT 'fraud_recall', r1, 0.90::DOUBLE, r1 > 0.90 FROM f
UNION ALL SELECT 'fraud_precision', p1, 0.50::DOUBLE, p1 > 0.50 FROM f
""", scored=True)


def monthly_score_drift(spark: SparkSession, data_dir: str, cutoff: float = S.ALERT_CUTOFF) -> DataFrame:
    """Per study month: scored rows, mean champion score, share of alerts (score at least
    the cutoff) and the exact AUC within the month, to watch ranking quality drift."""
    from cardsentry.functions.scores import score_at_least
    rows = evaluation_rows(spark, data_dir).persist()
    try:
        table = E.score_table(rows, ["year", "month"]).persist()
        auc = E.auc_from_table(table, ["year", "month"], n_buckets=1024).select("year", "month", "auc")
        stats = rows.groupBy("year", "month").agg(
            F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("risk_score").alias("mean_score"),
            (F.count_if(score_at_least("risk_score", cutoff)) / F.count(F.lit(1))).alias("alert_share"))
        out = stats.join(auc, ["year", "month"]).select(
            F.format_string("%04d-%02d", "year", "month").alias("period"), "n", "mean_score", "alert_share", "auc")
        result = _small_result(out)
        table.unpersist()
        return result
    finally:
        rows.unpersist()


MONTHLY_SCORE_DRIFT_SQL = with_clean(_AUC_CTE.format(by="year, month,", part="year, month",
                                                     group="GROUP BY year, month").replace(
    "SELECT year, month, sum(pos)::BIGINT AS n_pos", ", a AS (SELECT year, month, sum(pos)::BIGINT AS n_pos", 1)
    .rstrip() + """)
SELECT printf('%04d-%02d', e.year, e.month) AS period, count(*)::BIGINT AS n, avg(e.risk_score) AS mean_score,
       count(*) FILTER (WHERE e.score_dec >= 0.7)::DOUBLE / count(*) AS alert_share, any_value(a.auc) AS auc
FROM evaluation e JOIN a USING (year, month) GROUP BY e.year, e.month
""", scored=True)


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The real fraud probability behind each current score in the study period.

    A model trained on a rebalanced sample overstates the risk; these values correct it.
    """
    return E.calibrated(evaluation_rows(spark, data_dir))
