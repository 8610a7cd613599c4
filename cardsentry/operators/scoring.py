"""Joining transactions with their current score, and the views built on scored rows.

The score log may hold several scores per transaction and model; the current one is the
latest ``scored_at``, ties to the largest ``score_id``, and a null current score means
the transaction has none.  Picking it is a grouped ``max`` over a struct (partially
aggregated before the shuffle), and its output is hash-partitioned by ``txn_id`` like the
de-duplicated transactions, so the join that follows needs no further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.scores import round_half_up, score_above, score_at_least
from cardsentry.operators.ranking import seeded_hash

CHAMPION = "gbt_balanced_v3"
ALERT_CUTOFF = 0.7
DECISION_THRESHOLD = 0.5

SCORED_COLUMNS = ["txn_id", "year", "month", "hour", "amount", "use_chip", "merchant_name",
                  "merchant_state", "errors", "is_fraud"]
ALERT_COLUMNS = ["use_chip", "merchant_name", "merchant_state", "hour", "year", "errors"]


def latest_scores(scores: DataFrame, model_name: str | None = CHAMPION) -> DataFrame:
    """Current score row per transaction (and model when ``model_name`` is None):
    ``txn_id, [model_name,] risk_score, scored_at``; transactions whose current score is
    null are absent."""
    keys = ["txn_id"] if model_name is not None else ["txn_id", "model_name"]
    rows = scores.where(F.col("model_name") == model_name) if model_name is not None else scores
    latest = rows.groupBy(*keys).agg(F.max(F.struct("scored_at", "score_id", "risk_score")).alias("_s"))
    return (latest.where(F.col("_s.risk_score").isNotNull())
            .select(*keys, F.col("_s.risk_score").alias("risk_score"), F.col("_s.scored_at").alias("scored_at")))


def current_scores(clean: DataFrame, scores: DataFrame, model_name: str = CHAMPION) -> DataFrame:
    """Scored rows: each clean transaction with its current score from one model."""
    return (clean.select(*SCORED_COLUMNS)
            .join(latest_scores(scores, model_name), "txn_id")
            .select(*SCORED_COLUMNS, "risk_score", "scored_at"))


def decide(scored: DataFrame, threshold: float = DECISION_THRESHOLD, score_col: str = "risk_score",
           keep=("txn_id",)) -> DataFrame:
    """The scoring response: score rounded to 4 places, ``FRAUDE`` when the unrounded
    score is above the threshold, else ``NORMAL``, and the threshold itself."""
    return scored.select(
        *keep,
        round_half_up(score_col, 4).alias("score_risque"),
        F.when(score_above(score_col, threshold), F.lit("FRAUDE")).otherwise(F.lit("NORMAL")).alias("decision"),
        F.lit(float(threshold)).alias("seuil"),
    )


def status(label: str = "is_fraud") -> Column:
    return F.when(F.col(label) == 1, F.lit("FRAUDE")).otherwise(F.lit("Normal"))


def alert_view(scored: DataFrame) -> DataFrame:
    """Alert-list columns: rounded score, amount, status and context where present."""
    context = [c for c in ALERT_COLUMNS if c in scored.columns]
    return scored.select("txn_id", round_half_up("risk_score", 4).alias("risk_score"), "amount",
                         status().alias("status"), *context)


def high_risk(scored: DataFrame, cutoff: float = ALERT_CUTOFF) -> DataFrame:
    """Rows whose score is at least the cutoff (inclusive, compared as decimals)."""
    return scored.where(score_at_least("risk_score", cutoff))


def top_risk(scored: DataFrame, k: int = 20) -> DataFrame:
    """The k highest unrounded scores (ties by txn_id), as an alert list."""
    top = scored.orderBy(F.desc("risk_score"), F.asc("txn_id")).limit(k)
    return alert_view(top).orderBy(F.desc("risk_score"), F.asc("txn_id"))


def search_merchant(scored: DataFrame, pattern: str = "^-9", k: int = 50) -> DataFrame:
    """Scored rows whose merchant matches a regular expression (case ignored), the k
    riskiest, with the number of matches before the cut on every row."""
    matches = scored.where(F.col("merchant_name").rlike("(?i)" + pattern))
    n_matches = matches.agg(F.count("*")).scalar()
    top = matches.orderBy(F.desc("risk_score"), F.asc("txn_id")).limit(k)
    return (alert_view(top).withColumn("n_matches", n_matches)
            .orderBy(F.desc("risk_score"), F.asc("txn_id")))


def alert_kpis(scored: DataFrame, cutoff: float = ALERT_CUTOFF) -> DataFrame:
    """Rows shown, mean score, alerts at the cutoff or above and the amount under alert."""
    alert = score_at_least("risk_score", cutoff)
    return scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.avg("risk_score").alias("mean_score"),
        F.count_if(alert).cast("bigint").alias("n_alerts"),
        F.coalesce(F.sum(F.when(alert, F.col("amount"))), F.lit(0)).cast("decimal(18,2)").alias("alert_amount"),
    )


def sample_rows(scored: DataFrame, n: int = 2000, seed: int = 42) -> DataFrame:
    """min(n, rows) rows without replacement, each equally likely: the n smallest seeded
    hashes of txn_id.  Each partition keeps its own n smallest before they are merged."""
    return (scored.withColumn("_h", seeded_hash(seed, "txn_id"))
            .orderBy("_h", "txn_id").limit(n).drop("_h"))
