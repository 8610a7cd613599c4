"""Jobs for the team that reviews alerts: cases of alerts, and the reasons behind each alert."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.functions import parsing as P
from cardsentry.functions.scores import score_at_least
from cardsentry.operators import cleaning as C
from cardsentry.operators import modelling as M
from cardsentry.operators import scoring as S
from cardsentry.operators.ranking import materialize, running_totals
from cardsentry.plans.history import CARD
from cardsentry.plans.modelling import model_alerts
from cardsentry.plans.sql_common import with_clean
from cardsentry.sources.tables import read_card_feed, read_modelling_table, read_score_log


def alert_cases(spark: SparkSession, data_dir: str, cutoff: float = S.ALERT_CUTOFF, gap_days: int = 30) -> DataFrame:
    """Each card's alerts grouped into cases, with the frauds around them that raised no alert."""
    clean = C.clean_transactions(read_card_feed(spark, data_dir), [*CARD, "year", "month", "day", "amount", "is_fraud"])
    scored = clean.join(S.latest_scores(read_score_log(spark, data_dir)), "txn_id", "left")
    return group_alerts(scored.withColumn("is_alert", F.coalesce(score_at_least("risk_score", cutoff), F.lit(False))), gap_days)


def group_alerts(transactions: DataFrame, gap_days: int = 30) -> DataFrame:
    """One row per case: alerts of a card that follow each other by at most ``gap_days`` days.

    ``transactions`` holds all of a card's transactions with ``is_alert`` and ``risk_score``.  A
    case also counts the transactions up to ``gap_days`` days after its last alert.  Rows are
    summed per card and date first, so a card with very many transactions stays a short list.
    """
    alert = F.col("is_alert")
    days = transactions.groupBy(*CARD, F.make_date("year", "month", "day").alias("date")).agg(
        F.count_if(alert).alias("alerts"),
        F.max(F.when(alert, F.col("risk_score"))).alias("max_score"),
        F.sum(F.when(alert, F.col("amount"))).alias("alert_amount"),
        F.count("*").alias("transactions"),
        F.sum("is_fraud").alias("frauds"),
        F.count_if((F.col("is_fraud") == 1) & ~alert).alias("missed_frauds"))

    by_date = Window.partitionBy(*CARD).orderBy("date")
    alert_date = F.when(F.col("alerts") > 0, F.col("date"))
    before = F.max(alert_date).over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    opens = (F.col("alerts") > 0) & F.coalesce(F.date_diff("date", before) > gap_days, F.lit(True))
    in_case = days.withColumns({
        "last_alert": F.max(alert_date).over(by_date.rowsBetween(Window.unboundedPreceding, 0)),
        "opened": F.when(opens, F.col("date")),
    }).withColumn("first_date", F.max("opened").over(by_date.rowsBetween(Window.unboundedPreceding, 0))).where(
        F.date_diff("date", "last_alert") <= gap_days)
    return in_case.groupBy(*CARD, "first_date").agg(
        F.max("last_alert").alias("last_date"), F.sum("alerts").alias("alerts"), F.max("max_score").alias("max_score"),
        F.coalesce(F.sum("alert_amount"), F.lit(0)).cast("decimal(18,2)").alias("alert_amount"),
        F.sum("transactions").alias("transactions"), F.sum("frauds").alias("frauds"),
        F.sum("missed_frauds").alias("missed_frauds"))


ALERT_CASES_SQL = with_clean("""
, dated AS (SELECT c.txn_id, user_id, card, c.amount, c.is_fraud, make_date(c.year, c.month, c.day) AS date,
                   s.risk_score, coalesce(s.score_dec >= 0.7, false) AS is_alert
            FROM clean c LEFT JOIN scored s USING (txn_id)),
a AS (SELECT * FROM dated WHERE is_alert),
starts AS (SELECT DISTINCT user_id, card, date AS first_date FROM a WHERE NOT EXISTS (
             SELECT 1 FROM a b WHERE b.user_id = a.user_id AND b.card = a.card AND b.date < a.date AND a.date - b.date <= 30)),
cases AS (SELECT s.user_id, s.card, first_date, max(a.date) AS last_date, count(*) AS alerts, max(risk_score) AS max_score,
                 coalesce(sum(amount), 0)::DECIMAL(18,2) AS alert_amount
          FROM starts s JOIN a ON a.user_id = s.user_id AND a.card = s.card AND a.date >= first_date AND NOT EXISTS (
             SELECT 1 FROM starts n WHERE n.user_id = s.user_id AND n.card = s.card AND n.first_date > s.first_date AND n.first_date <= a.date)
          GROUP BY ALL)
SELECT c.*, count(*) AS transactions, sum(d.is_fraud)::BIGINT AS frauds, count(*) FILTER (WHERE d.is_fraud = 1 AND NOT is_alert) AS missed_frauds
FROM cases c JOIN dated d ON d.user_id = c.user_id AND d.card = c.card AND d.date BETWEEN first_date AND last_date + 30
GROUP BY ALL
""", scored=True)


NUMBERS = ("amount", "hour", "year", "month", "day")
CATEGORIES = ("use_chip", "errors", "mcc", "merchant_name")


def typical_inputs(sample: DataFrame) -> dict:
    """The usual value of each model input among the normal rows of a modelling sample.

    Of the amount, the time and the date it is the lower median; of the others the most
    frequent value, ties to the smallest.  Missing values don't count.
    """
    normal = sample.where("is_fraud = 0").withColumn("errors", P.errors_category("errors"))
    counts = materialize(normal.select(*[F.col(c).cast("double").alias(c) for c in NUMBERS])
                         .unpivot([], list(NUMBERS), "input", "value").where("value IS NOT NULL")
                         .groupBy("input", "value").agg(F.count("*").alias("n")))
    halves = running_totals(counts, ["value"], ["n"], ["input"]).where(F.col("cum_n") * 2 >= F.col("total_n"))
    typical = {r["input"]: r["value"] for r in halves.groupBy("input").agg(F.min("value").alias("value")).collect()}
    for c in CATEGORIES:
        top = normal.where(F.col(c).isNotNull()).groupBy(c).count().orderBy(F.desc("count"), c).first()
        typical[c] = top[c] if top else None
    return typical


def _shown(name: str, value: Column) -> Column:
    if name == "amount":
        return value.cast("decimal(18,2)").cast("string")
    return value.cast("bigint").cast("string") if name in (*NUMBERS, "mcc") else value.cast("string")


def explain_alerts(model: PipelineModel, alerts: DataFrame, typical: dict) -> DataFrame:
    """How much each input adds to an alert's score: nine rows per alert, the strongest first.

    ``alerts`` has ``txn_id``, the nine inputs and the unrounded ``risk_score``.  The effect of an
    input is what the score loses when this input alone takes its typical value.
    """
    inputs = [*NUMBERS, *CATEGORIES]
    own = alerts.select("txn_id", F.col("risk_score").alias("alert_score"), *inputs).withColumn("errors", P.errors_category("errors"))
    types = dict(own.dtypes)
    usual = {c: F.lit(typical.get(c)).cast(types[c]) for c in inputs}
    each = F.explode(F.array(*[F.struct(
        F.lit(c).alias("input"), _shown(c, F.col(c)).alias("value"), _shown(c, usual[c]).alias("typical_value")) for c in inputs]))
    changed = own.withColumn("_one", each).select(
        "txn_id", "alert_score", "_one.*",
        *[F.when(F.col("_one.input") == c, usual[c]).otherwise(F.col(c)).alias(c) for c in inputs])
    rescored = M.fraud_probability(model.transform(changed))
    effects = rescored.select("txn_id", "input", "value", "typical_value", (F.col("alert_score") - F.col("risk_score")).alias("effect"))
    rank = F.row_number().over(Window.partitionBy("txn_id").orderBy(F.desc("effect"), "input"))
    return effects.withColumn("reason_rank", rank)


def alert_reasons(spark: SparkSession, data_dir: str, cutoff: float = S.ALERT_CUTOFF) -> DataFrame:
    """Why the saved fraud pipeline raised each alert of the study years, input by input."""
    model, alerts = model_alerts(spark, data_dir, cutoff)
    return explain_alerts(model, alerts, typical_inputs(read_modelling_table(spark, data_dir)))
