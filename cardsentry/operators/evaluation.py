"""Evaluation of risk scores against the fraud label.

The exact ROC AUC is the Mann-Whitney statistic: over (fraud, normal) pairs, the share in
which the fraud row scores higher, a tie counting one half.  Rows are first collapsed to
one row per distinct score (a hash aggregate); the count of normal rows below each score
is then a running total over that table, computed bucket by bucket (see
``ranking.running_totals``) rather than in one task.  No pairs are ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.scores import SCORE_DECIMAL, as_decimal, score_above, score_bin
from cardsentry.operators.ranking import materialize, running_totals

SWEEP_STEPS = tuple(range(2, 19))  # thresholds k / 20: 0.10, 0.15, ..., 0.90


def _pos_neg(label: str = "is_fraud", count_col: str | None = None):
    one = F.col(count_col) if count_col else F.lit(1)
    return (F.sum(F.when(F.col(label) == 1, one).otherwise(0)).cast("bigint").alias("pos"),
            F.sum(F.when(F.col(label) == 1, 0).otherwise(one)).cast("bigint").alias("neg"))


def score_table(scored: DataFrame, by: Sequence[str] = (), score: str = "risk_score",
                label: str = "is_fraud", count_col: str | None = None) -> DataFrame:
    """Fraud and normal counts per distinct score (and group); ``count_col`` gives the
    number of rows each input row stands for."""
    return scored.where(F.col(score).isNotNull()).groupBy(*by, score).agg(*_pos_neg(label, count_col))


def roc_auc(scored: DataFrame, by: Sequence[str] = (), score: str = "risk_score",
            label: str = "is_fraud", n_buckets: int = 1024, count_col: str | None = None) -> DataFrame:
    """Exact ROC AUC per group: ``by..., n_pos, n_neg, auc`` (null when a class is empty)."""
    by = list(by)
    table = materialize(score_table(scored, by, score, label, count_col))
    return auc_from_table(table, by, score, n_buckets)


def auc_from_table(table: DataFrame, by: Sequence[str] = (), score: str = "risk_score",
                   n_buckets: int = 1024) -> DataFrame:
    """Exact AUC from a table of ``by..., score, pos, neg`` (one row per distinct score).
    Scores are bucketed by quantiles of the table, so crowded scores still spread."""
    by = list(by)
    cum = running_totals(table, [score], ["neg"], by, n_buckets=n_buckets)
    # Normals strictly below this score, plus half of those tied with it.
    below = F.col("cum_neg") - F.col("neg")
    contrib = F.col("pos").cast("double") * (below.cast("double") + F.col("neg").cast("double") / 2)
    agg = [F.sum("pos").cast("bigint").alias("n_pos"), F.sum("neg").cast("bigint").alias("n_neg"),
           F.sum(contrib).alias("_u")]
    out = cum.groupBy(*by).agg(*agg) if by else cum.agg(*agg)
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return out.select(*by, F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
                      F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"), auc.alias("auc"))


def roc_auc_binned(scored: DataFrame, bins: int = 1000, score: str = "risk_score",
                   label: str = "is_fraud") -> DataFrame:
    """Approximate AUC from equal-width score bins; pairs within a bin count one half.
    The per-bin table has at most ``bins`` rows, so its running total is a small window."""
    from pyspark.sql import Window
    table = (scored.where(F.col(score).isNotNull()).groupBy(score_bin(score, bins).alias("_bin"))
             .agg(*_pos_neg(label)))
    w = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    with_below = table.withColumn("_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    out = with_below.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * (F.col("_below").cast("double") + F.col("neg").cast("double") / 2)).alias("_u"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return out.select("n_pos", "n_neg", auc.alias("auc"))


def roc_curve(scored: DataFrame, score: str = "risk_score", label: str = "is_fraud",
              n_buckets: int = 1024) -> DataFrame:
    """False and true positive rates when flagging scores at or above each distinct score,
    plus a starting point (threshold null, 0, 0)."""
    table = materialize(score_table(scored, (), score, label))
    cum = running_totals(table, [score], ["pos", "neg"], (), n_buckets=n_buckets)
    # Rows at or above t = all rows - rows strictly below t.
    pos_ge = F.col("total_pos") - F.col("cum_pos") + F.col("pos")
    neg_ge = F.col("total_neg") - F.col("cum_neg") + F.col("neg")
    points = cum.select(
        F.col(score).alias("threshold"),
        F.when(F.col("total_neg") > 0, neg_ge.cast("double") / F.col("total_neg").cast("double")).alias("fpr"),
        F.when(F.col("total_pos") > 0, pos_ge.cast("double") / F.col("total_pos").cast("double")).alias("tpr"),
    )
    start = scored.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return start.unionByName(points)


def confusion_counts(scored: DataFrame, threshold: float = 0.5, by: Sequence[str] = (),
                     score: str = "risk_score", label: str = "is_fraud",
                     count_col: str | None = None) -> DataFrame:
    """TN, FP, FN, TP per group as columns ``tn, fp, fn, tp``."""
    pred = score_above(score, threshold)
    actual = F.col(label) == 1
    one = F.col(count_col) if count_col else F.lit(1)

    def cell(cond):
        return F.coalesce(F.sum(F.when(cond, one).otherwise(0)), F.lit(0)).cast("bigint")
    agg = [cell(~actual & ~pred).alias("tn"), cell(~actual & pred).alias("fp"),
           cell(actual & ~pred).alias("fn"), cell(actual & pred).alias("tp")]
    rows = scored.where(F.col(score).isNotNull())
    return rows.groupBy(*by).agg(*agg) if by else rows.agg(*agg)


def confusion_matrix(scored: DataFrame, threshold: float = 0.5, score: str = "risk_score",
                     label: str = "is_fraud") -> DataFrame:
    """Always four rows ``actual, predicted, n``."""
    counts = confusion_counts(scored, threshold, (), score, label)
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("n"))
                      for a, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return counts.select(F.inline(cells))


def _ratio(a: Column, b: Column) -> Column:
    """a / b with 0/0 (or any zero denominator) as 0."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _ratio(F.lit(2.0) * p * r, p + r)


def report_from_counts(counts: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means,
    from a one-row table of ``tn, fp, fn, tp``."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    f0, f1 = _f1(p0, r0), _f1(p1, r1)
    s0, s1 = tn + fp, fn + tp

    def w(a: Column, b: Column) -> Column:
        return _ratio(a * s0.cast("double") + b * s1.cast("double"), total)

    def row(label, p, r, f, support):
        return F.struct(F.lit(label).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", none, none, _ratio(tn + tp, total), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", w(p0, p1), w(r0, r1), w(f0, f1), total),
    )
    return counts.select(F.inline(rows))


def classification_report(scored: DataFrame, threshold: float = 0.5, score: str = "risk_score",
                          label: str = "is_fraud") -> DataFrame:
    return report_from_counts(confusion_counts(scored, threshold, (), score, label))


def threshold_sweep(scored: DataFrame, steps: Sequence[int] = SWEEP_STEPS, denominator: int = 20,
                    score: str = "risk_score", label: str = "is_fraud") -> DataFrame:
    """Measured confusion counts, rates and blocked amount at thresholds k / denominator.

    Each row is reduced to the largest k its score exceeds (exactly, on decimals), the
    rows are aggregated per (label, k), and the small result is fanned out to the
    thresholds; the data is scanned once.
    """
    spark = scored.sparkSession
    top_k = F.ceil(as_decimal(score) * F.lit(denominator)).cast("int") - 1
    table = (scored.where(F.col(score).isNotNull())
             .groupBy(F.col(label).alias("_y"), top_k.alias("_j"))
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amt")))
    ks = F.array(*[F.lit(int(k)) for k in steps])
    fanned = table.select("_y", "_j", "_n", "_amt", F.explode(ks).alias("_k"))
    pred = F.col("_j") >= F.col("_k")
    fraud = F.col("_y") == 1
    sums = fanned.groupBy("_k").agg(
        F.sum(F.when(fraud & pred, F.col("_n")).otherwise(0)).alias("tp"),
        F.sum(F.when(~fraud & pred, F.col("_n")).otherwise(0)).alias("fp"),
        F.sum(F.when(fraud & ~pred, F.col("_n")).otherwise(0)).alias("fn"),
        F.sum(F.when(~fraud & ~pred, F.col("_n")).otherwise(0)).alias("tn"),
        F.sum(F.when(fraud & pred, F.col("_amt"))).alias("blocked_amount"),
    )
    grid = spark.createDataFrame([(int(k),) for k in steps], "_k int")
    # The grid lists every threshold, so each appears even when no row reaches it.
    joined = grid.join(sums, "_k", "left")
    tp, fp, fn, tn = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("tp", "fp", "fn", "tn"))
    recall, precision = _ratio(tp, tp + fn), _ratio(tp, tp + fp)
    return joined.select(
        (F.col("_k").cast(SCORE_DECIMAL) / F.lit(denominator)).cast("double").alias("threshold"),
        tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), tn.alias("tn"),
        recall.alias("recall"), precision.alias("precision"), _ratio(fp, fp + tn).alias("fpr"),
        _f1(precision, recall).alias("f1"),
        F.coalesce(F.col("blocked_amount"), F.lit(0)).cast("decimal(18,2)").alias("blocked_amount"),
    ).orderBy("threshold")


def model_scorecard(auc: DataFrame, report: DataFrame, auc_target: float = 0.90,
                    recall_target: float = 0.90, precision_target: float = 0.50) -> DataFrame:
    """Measured AUC, fraud recall and precision against their targets (strictly above)."""
    fraud = report.where(F.col("label") == "1").select("precision", "recall")
    a = auc.select(F.inline(F.array(F.struct(F.lit("auc").alias("metric"), F.col("auc").alias("value"),
                                             F.lit(auc_target).alias("target")))))
    r = fraud.select(F.inline(F.array(
        F.struct(F.lit("fraud_recall").alias("metric"), F.col("recall").alias("value"),
                 F.lit(recall_target).alias("target")),
        F.struct(F.lit("fraud_precision").alias("metric"), F.col("precision").alias("value"),
                 F.lit(precision_target).alias("target")),
    )))
    rows = a.unionByName(r)
    return rows.select("metric", "value", "target",
                       F.coalesce(F.col("value") > F.col("target"), F.lit(False)).alias("passed"))


def split_summary(split: DataFrame) -> DataFrame:
    """Size, frauds and fraud rate of each split."""
    return (split.groupBy("split").agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                       F.sum("is_fraud").cast("bigint").alias("frauds"))
            .withColumn("rate_pct", F.try_divide(F.lit(100.0) * F.col("frauds"), F.col("n"))))


def calibrated(scored: DataFrame, score: str = "risk_score", label: str = "is_fraud") -> DataFrame:
    """The fraud probability of each distinct score: ``score, n, frauds, probability``.

    Isotonic regression: the values that never fall as the score rises and have the least
    squared error over all rows.  Scores are counted first; the driver receives only the
    steps of the fitted curve.  Without rows the result is empty.
    """
    table = materialize(score_table(scored, (), score, label).select(
        F.col(score).cast("double").alias(score), (F.col("pos") + F.col("neg")).alias("n"), F.col("pos").alias("frauds")))
    if table.isEmpty():
        return table.withColumn("probability", F.lit(None).cast("double"))
    rates = table.withColumns({"_rate": F.col("frauds") / F.col("n"), "_weight": F.col("n").cast("double")})
    curve = IsotonicRegression(featuresCol=score, labelCol="_rate", weightCol="_weight", predictionCol="probability").fit(rates)
    return curve.transform(rates).drop("_rate", "_weight")
