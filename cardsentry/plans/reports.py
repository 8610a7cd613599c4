"""Report jobs over the raw card feed: data quality, volumes, fraud rates and rankings.

Each job takes a session and the folder holding the tables, cleans only the columns it
needs, and returns the report as a DataFrame.  The ``*_SQL`` constants state the same
results in DuckDB SQL over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.functions import parsing as P
from cardsentry.operators import cleaning as C
from cardsentry.operators import reports as R
from cardsentry.operators.quantiles import approx_percentiles
from cardsentry.plans.sql_common import with_clean
from cardsentry.sources.tables import read_card_feed


def _clean(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return C.clean_transactions(read_card_feed(spark, data_dir), columns)


def _study(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    cols = list(columns) + (["year"] if "year" not in columns else [])
    return C.study_rows(_clean(spark, data_dir, cols))


RATE_COLS = ["year", "is_fraud"]


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction once, parsed and flagged (all years)."""
    return _clean(spark, data_dir)


CLEAN_TRANSACTIONS_SQL = with_clean("SELECT * FROM clean")


def quarantine_bad_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose amount or time text does not parse, with the reasons."""
    return C.quarantine_bad_transactions(read_card_feed(spark, data_dir))


QUARANTINE_BAD_TRANSACTIONS_SQL = with_clean("""
SELECT txn_id, source_file, loaded_at, raw_time, raw_amount,
       CASE WHEN amount IS NULL AND hour IS NULL THEN ['bad_amount', 'bad_time']
            WHEN amount IS NULL THEN ['bad_amount'] ELSE ['bad_time'] END AS reasons
FROM parsed WHERE amount IS NULL OR hour IS NULL
""")


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export defaults for missing errors, state and zip."""
    return C.fill_defaults(_clean(spark, data_dir, ["errors", "merchant_state", "zip"]))


FILL_DEFAULTS_SQL = with_clean("""
SELECT txn_id, coalesce(errors, 'None') AS errors, coalesce(merchant_state, 'Online') AS merchant_state,
       coalesce(zip, 0) AS zip FROM clean
""")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of the raw feed: rows as delivered, distinct transactions, columns."""
    return R.table_profile(read_card_feed(spark, data_dir))


TABLE_PROFILE_SQL = """
SELECT count(*)::BIGINT AS n_rows, count(DISTINCT txn_id)::BIGINT AS n_distinct, 18 AS n_columns
FROM card_txns
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the clean transactions."""
    return R.null_counts(_clean(spark, data_dir))


NULL_COUNTS_SQL = with_clean("""
UNPIVOT (SELECT
  count(*) FILTER (WHERE txn_id IS NULL) AS txn_id, count(*) FILTER (WHERE user_id IS NULL) AS user_id,
  count(*) FILTER (WHERE card IS NULL) AS card, count(*) FILTER (WHERE year IS NULL) AS year,
  count(*) FILTER (WHERE month IS NULL) AS month, count(*) FILTER (WHERE day IS NULL) AS day,
  count(*) FILTER (WHERE time IS NULL) AS time, count(*) FILTER (WHERE hour IS NULL) AS hour,
  count(*) FILTER (WHERE amount IS NULL) AS amount, count(*) FILTER (WHERE use_chip IS NULL) AS use_chip,
  count(*) FILTER (WHERE merchant_name IS NULL) AS merchant_name,
  count(*) FILTER (WHERE merchant_city IS NULL) AS merchant_city,
  count(*) FILTER (WHERE merchant_state IS NULL) AS merchant_state,
  count(*) FILTER (WHERE zip IS NULL) AS zip, count(*) FILTER (WHERE mcc IS NULL) AS mcc,
  count(*) FILTER (WHERE errors IS NULL) AS errors, count(*) FILTER (WHERE is_fraud IS NULL) AS is_fraud,
  count(*) FILTER (WHERE is_online IS NULL) AS is_online,
  count(*) FILTER (WHERE has_error IS NULL) AS has_error,
  count(*) FILTER (WHERE is_night IS NULL) AS is_night
  FROM clean) ON COLUMNS(*) INTO NAME column_name VALUE n_null
""")


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard filter choices over the study period."""
    return R.filter_options(_study(spark, data_dir, ["year", "use_chip", "amount"]))


FILTER_OPTIONS_SQL = with_clean("""
SELECT DISTINCT 'year' AS dimension, CAST(year AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS number FROM study
UNION ALL
SELECT DISTINCT 'use_chip', use_chip, CAST(NULL AS DOUBLE) FROM study WHERE use_chip IS NOT NULL
UNION ALL
SELECT 'amount_min', NULL, min(amount)::DOUBLE FROM study
UNION ALL
SELECT 'amount_p99', NULL, quantile_cont(amount::DOUBLE, 0.99) FROM study
""")


def year_range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and fraud rate of the candidate year ranges."""
    return R.year_range_summary(_clean(spark, data_dir, RATE_COLS))


YEAR_RANGE_SUMMARY_SQL = with_clean("""
SELECT r.lo, r.hi, count(c.txn_id)::BIGINT AS total, coalesce(sum(c.is_fraud), 0)::BIGINT AS frauds,
       CASE WHEN count(c.txn_id) = 0 THEN NULL ELSE 100.0::DOUBLE * coalesce(sum(c.is_fraud), 0) / count(c.txn_id) END AS rate_pct
FROM (VALUES (2010, 2019), (2012, 2019), (2015, 2019)) r(lo, hi)
LEFT JOIN clean c ON c.year BETWEEN r.lo AND r.hi
GROUP BY r.lo, r.hi
""")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of fraud and normal transactions in the study period."""
    return R.class_distribution(_study(spark, data_dir, RATE_COLS))


CLASS_DISTRIBUTION_SQL = with_clean("""
SELECT is_fraud, count(*)::BIGINT AS n, 100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct
FROM study GROUP BY is_fraud
""")


def amount_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of study-period amounts."""
    return R.amount_describe(_study(spark, data_dir, ["amount"]))


AMOUNT_DESCRIBE_SQL = with_clean("""
SELECT count(amount)::BIGINT AS n, (sum(amount)::DOUBLE / count(amount)) AS mean,
       stddev_samp(amount::DOUBLE) AS std, min(amount)::DOUBLE AS min,
       quantile_cont(amount::DOUBLE, 0.25) AS p25, quantile_cont(amount::DOUBLE, 0.5) AS p50,
       quantile_cont(amount::DOUBLE, 0.75) AS p75, max(amount)::DOUBLE AS max
FROM study WHERE amount IS NOT NULL
""")


def amount_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median amount per class."""
    return R.amount_by_class(_study(spark, data_dir, ["amount", "is_fraud"]))


AMOUNT_BY_CLASS_SQL = with_clean("""
SELECT is_fraud,
       (sign(sum(amount * 100)) * ((abs(sum(amount * 100))::HUGEINT * 2 + count(*)) // (2 * count(*))))::DOUBLE / 100 AS mean_amount,
       round(quantile_cont(amount::DOUBLE, 0.5)::DECIMAL(24,6), 2)::DOUBLE AS median_amount
FROM study WHERE amount IS NOT NULL GROUP BY is_fraud
""")


def amount_box_stats(spark: SparkSession, data_dir: str, cap: float | None = None) -> DataFrame:
    """Box-plot figures of amount per class (``cap`` clips large amounts first)."""
    return R.amount_box_stats(_study(spark, data_dir, ["amount", "is_fraud"]), cap)


AMOUNT_BOX_STATS_SQL = with_clean("""
, v AS (SELECT is_fraud, amount::DOUBLE AS amount FROM study WHERE amount IS NOT NULL),
s AS (SELECT is_fraud, count(*) AS n, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
             quantile_cont(amount, 0.75) AS q3, sum(amount) / count(*) AS mean FROM v GROUP BY is_fraud)
SELECT s.is_fraud, s.n::BIGINT AS n, s.q1, s.median, s.q3, s.mean,
       min(v.amount) FILTER (WHERE v.amount BETWEEN s.q1 - 1.5 * (s.q3 - s.q1) AND s.q3 + 1.5 * (s.q3 - s.q1)) AS lower_whisker,
       max(v.amount) FILTER (WHERE v.amount BETWEEN s.q1 - 1.5 * (s.q3 - s.q1) AND s.q3 + 1.5 * (s.q3 - s.q1)) AS upper_whisker,
       count(*) FILTER (WHERE NOT (v.amount BETWEEN s.q1 - 1.5 * (s.q3 - s.q1) AND s.q3 + 1.5 * (s.q3 - s.q1)))::BIGINT AS n_outliers
FROM s JOIN v USING (is_fraud) GROUP BY s.is_fraud, s.n, s.q1, s.median, s.q3, s.mean
""")


def yearly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, frauds and rate per year over the whole history."""
    return R.yearly_trend(_clean(spark, data_dir, RATE_COLS))


YEARLY_FRAUD_TREND_SQL = with_clean("""
SELECT year, count(*)::BIGINT AS total, sum(is_fraud)::BIGINT AS frauds,
       100.0::DOUBLE * sum(is_fraud) / count(*) AS rate_pct FROM clean GROUP BY year
""")


def monthly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, frauds and rate per calendar month."""
    return R.monthly_trend(_clean(spark, data_dir, ["year", "month", "is_fraud"]))


MONTHLY_FRAUD_TREND_SQL = with_clean("""
SELECT printf('%04d-%02d', year, month) AS period, count(*)::BIGINT AS total, sum(is_fraud)::BIGINT AS frauds,
       100.0::DOUBLE * sum(is_fraud) / count(*) AS rate_pct FROM clean GROUP BY year, month
""")


def fraud_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per channel in the study period."""
    return R.rate_by_channel(_study(spark, data_dir, ["use_chip", "is_fraud"]))


FRAUD_RATE_BY_CHANNEL_SQL = with_clean("""
SELECT use_chip, count(*)::BIGINT AS total, sum(is_fraud)::BIGINT AS frauds,
       100.0::DOUBLE * sum(is_fraud) / count(*) AS rate_pct
FROM study WHERE use_chip IS NOT NULL GROUP BY use_chip ORDER BY rate_pct DESC, use_chip
""")


def fraud_rate_by_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per error combination in the study period."""
    return R.rate_by_error(_study(spark, data_dir, ["errors", "is_fraud"]))


FRAUD_RATE_BY_ERROR_SQL = with_clean("""
SELECT errors, count(*)::BIGINT AS total, sum(is_fraud)::BIGINT AS frauds,
       100.0::DOUBLE * sum(is_fraud) / count(*) AS rate_pct
FROM study WHERE errors IS NOT NULL GROUP BY errors ORDER BY rate_pct DESC, errors
""")


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per hour of day in the study period."""
    return R.rate_by_hour(_study(spark, data_dir, ["hour", "is_fraud"]))


FRAUD_RATE_BY_HOUR_SQL = with_clean("""
SELECT hour, count(*)::BIGINT AS total, sum(is_fraud)::BIGINT AS frauds,
       100.0::DOUBLE * sum(is_fraud) / count(*) AS rate_pct
FROM study WHERE hour IS NOT NULL GROUP BY hour ORDER BY hour
""")


def fraud_rate_by_mcc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, frauds and rate for every merchant category in the study period."""
    return R.rate_by_mcc(_study(spark, data_dir, ["mcc", "is_fraud"]))


FRAUD_RATE_BY_MCC_SQL = with_clean("""
SELECT mcc, count(*)::BIGINT AS volume, sum(is_fraud)::BIGINT AS frauds,
       100.0::DOUBLE * sum(is_fraud) / count(*) AS rate_pct FROM study GROUP BY mcc
""")


def frauds_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frauds per two-letter merchant state."""
    return R.frauds_by_state(_study(spark, data_dir, ["merchant_state", "is_fraud"]))


FRAUDS_BY_STATE_SQL = with_clean("""
SELECT merchant_state, count(*)::BIGINT AS frauds FROM study
WHERE is_fraud = 1 AND length(merchant_state) = 2 GROUP BY merchant_state
""")


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the study period."""
    return R.executive_kpis(_study(spark, data_dir, ["amount", "is_fraud"]))


_KPI_SELECT = """
SELECT count(*)::BIGINT AS total, coalesce(sum(is_fraud), 0)::BIGINT AS frauds,
       coalesce(100.0::DOUBLE * sum(is_fraud) / nullif(count(*), 0), 0) AS rate_pct,
       coalesce(sum(amount) FILTER (WHERE is_fraud = 1)::DOUBLE / nullif(count(amount) FILTER (WHERE is_fraud = 1), 0), 0) AS mean_fraud_amount,
       coalesce(sum(amount) FILTER (WHERE is_fraud <> 1)::DOUBLE / nullif(count(amount) FILTER (WHERE is_fraud <> 1), 0), 0) AS mean_normal_amount,
       coalesce(sum(amount) FILTER (WHERE is_fraud = 1)::DOUBLE / nullif(count(amount) FILTER (WHERE is_fraud = 1), 0), 0)
     - coalesce(sum(amount) FILTER (WHERE is_fraud <> 1)::DOUBLE / nullif(count(amount) FILTER (WHERE is_fraud <> 1), 0), 0) AS amount_diff
"""

EXECUTIVE_KPIS_SQL = with_clean(_KPI_SELECT + "FROM study")


def year_over_year_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each study year's fraud rate against the unfiltered rate of the year before."""
    clean = _clean(spark, data_dir, RATE_COLS)
    return R.year_over_year(C.study_rows(clean), clean)


YEAR_OVER_YEAR_RATE_SQL = with_clean("""
, yr AS (SELECT year, 100.0::DOUBLE * sum(is_fraud) / count(*) AS rate_pct FROM clean GROUP BY year),
fy AS (SELECT year, 100.0::DOUBLE * sum(is_fraud) / count(*) AS rate_pct FROM study GROUP BY year)
SELECT fy.year, fy.rate_pct, yr.rate_pct AS prev_rate_pct, fy.rate_pct - yr.rate_pct AS delta_pp
FROM fy LEFT JOIN yr ON yr.year = fy.year - 1
""").replace("\n, yr AS", ", yr AS")


def financial_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money blocked and missed, false alerts and their cost at assumed rates."""
    return R.financial_impact(_study(spark, data_dir, ["amount", "is_fraud"]))


FINANCIAL_IMPACT_SQL = with_clean("""
SELECT coalesce(sum(amount) FILTER (WHERE is_fraud = 1), 0)::DOUBLE AS fraud_amount,
       coalesce(sum(amount) FILTER (WHERE is_fraud = 1), 0)::DOUBLE * 0.94 AS blocked,
       coalesce(sum(amount) FILTER (WHERE is_fraud = 1), 0)::DOUBLE - coalesce(sum(amount) FILTER (WHERE is_fraud = 1), 0)::DOUBLE * 0.94 AS missed,
       floor(count(*) FILTER (WHERE is_fraud <> 1) * 0.038)::BIGINT AS false_alerts,
       floor(count(*) FILTER (WHERE is_fraud <> 1) * 0.038)::DOUBLE * 15 AS alert_cost_total
FROM study
""")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between the exploration variables and the label."""
    study = _study(spark, data_dir, ["amount", "hour", "is_online", "has_error", "is_fraud"])
    return R.correlation_matrix(R.exploration_variables(study))


_VARS_CTE = """
, v AS (SELECT amount::DOUBLE AS amount, hour::DOUBLE AS hour, is_online::DOUBLE AS is_online,
              has_error::DOUBLE AS has_error,
              CASE WHEN hour IS NULL THEN NULL WHEN hour < 6 THEN 1.0 ELSE 0.0 END AS night,
              is_fraud::DOUBLE AS is_fraud FROM study),
names AS (SELECT unnest(['amount', 'hour', 'is_online', 'has_error', 'night', 'is_fraud']) AS name),
long AS (SELECT row_number() OVER () AS rid, * FROM v),
cells AS (UNPIVOT long ON amount, hour, is_online, has_error, night, is_fraud INTO NAME name VALUE x),
pairs AS (
  SELECT a.name AS col_a, b.name AS col_b,
         covar_samp(a.x, b.x) AS c, stddev_samp(a.x) AS sa, stddev_samp(b.x) AS sb
  FROM cells a JOIN cells b ON a.rid = b.rid
  GROUP BY a.name, b.name),
matrix AS (
  SELECT n1.name AS col_a, n2.name AS col_b,
         CASE WHEN p.sa * p.sb > 0 THEN
              CASE WHEN n1.name = n2.name THEN 1.0 ELSE greatest(-1.0, least(1.0, p.c / (p.sa * p.sb))) END
         END AS r
  FROM names n1 CROSS JOIN names n2 LEFT JOIN pairs p ON p.col_a = n1.name AND p.col_b = n2.name)
"""

CORRELATION_MATRIX_SQL = with_clean(_VARS_CTE + "SELECT col_a, col_b, r FROM matrix").replace("\n, v AS", ", v AS")


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exploration variable's correlation with the fraud label, strongest first."""
    study = _study(spark, data_dir, ["amount", "hour", "is_online", "has_error", "is_fraud"])
    return R.label_correlation(R.exploration_variables(study))


LABEL_CORRELATION_SQL = with_clean(
    _VARS_CTE + "SELECT col_a AS variable, r FROM matrix WHERE col_b = 'is_fraud' "
    "ORDER BY r DESC NULLS LAST, variable").replace("\n, v AS", ", v AS")


def dashboard_filter(spark: SparkSession, data_dir: str, years=(), lo=None, hi=None,
                     channels=None) -> DataFrame:
    """The dashboard's filtered view: years, then amount range, then channels."""
    study = _study(spark, data_dir, ["year", "use_chip", "amount", "is_fraud"])
    return R.apply_filters(study, years, lo, hi, channels).select("txn_id", "year", "use_chip", "amount", "is_fraud")


_FILTERED_CTE = """
, bounds AS (SELECT min(amount)::DOUBLE AS lo, quantile_cont(amount::DOUBLE, 0.99) AS hi FROM study),
filtered AS (SELECT s.* FROM study s, bounds b
             WHERE s.amount::DOUBLE BETWEEN b.lo AND b.hi AND s.use_chip IS NOT NULL)
"""

DASHBOARD_FILTER_SQL = with_clean(
    _FILTERED_CTE + "SELECT txn_id, year, use_chip, amount, is_fraud FROM filtered").replace("\n, bounds", ", bounds")


def filtered_executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the dashboard's default filtered view."""
    return R.executive_kpis(dashboard_filter(spark, data_dir))


FILTERED_EXECUTIVE_KPIS_SQL = with_clean(_FILTERED_CTE + _KPI_SELECT + "FROM filtered").replace("\n, bounds", ", bounds")


def top_fraud_hours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Hours with the highest fraud rate."""
    return R.top_hours(_study(spark, data_dir, ["hour", "is_fraud"]), k)


TOP_FRAUD_HOURS_SQL = with_clean("""
SELECT hour, count(*)::BIGINT AS total, sum(is_fraud)::BIGINT AS frauds,
       100.0::DOUBLE * sum(is_fraud) / count(*) AS rate_pct
FROM study WHERE hour IS NOT NULL GROUP BY hour ORDER BY rate_pct DESC, hour LIMIT 10
""")


def top_error_rates(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Error combinations with the highest positive fraud rate."""
    return R.top_errors(_study(spark, data_dir, ["errors", "is_fraud"]), k)


TOP_ERROR_RATES_SQL = with_clean("""
SELECT errors, count(*)::BIGINT AS total, sum(is_fraud)::BIGINT AS frauds,
       100.0::DOUBLE * sum(is_fraud) / count(*) AS rate_pct
FROM study WHERE errors IS NOT NULL GROUP BY errors HAVING sum(is_fraud) > 0
ORDER BY rate_pct DESC, errors LIMIT 8
""")


def top_mcc_by_rate(spark: SparkSession, data_dir: str, k: int = 10, min_volume: int = 50) -> DataFrame:
    """Merchant categories with the highest fraud rate among those with enough volume."""
    return R.top_mcc(_study(spark, data_dir, ["mcc", "is_fraud"]), k, min_volume)


TOP_MCC_BY_RATE_SQL = with_clean("""
SELECT mcc, count(*)::BIGINT AS volume, sum(is_fraud)::BIGINT AS frauds,
       100.0::DOUBLE * sum(is_fraud) / count(*) AS rate_pct
FROM study GROUP BY mcc HAVING count(*) > 50 ORDER BY rate_pct DESC, mcc LIMIT 10
""")


def top_fraud_merchants(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Merchants with the most frauds."""
    return R.top_merchants(_study(spark, data_dir, ["merchant_name", "is_fraud"]), k)


TOP_FRAUD_MERCHANTS_SQL = with_clean("""
SELECT merchant_name, count(*)::BIGINT AS frauds FROM study WHERE is_fraud = 1
GROUP BY merchant_name ORDER BY frauds DESC, merchant_name LIMIT 10
""")


def amount_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount percentiles with a bounded rank error."""
    return approx_percentiles(_study(spark, data_dir, ["amount"]), "amount", [0.01, 0.25, 0.5, 0.75, 0.99])


def merchant_fraud_rate(spark: SparkSession, data_dir: str, k: int = 10, min_volume: int = 50) -> DataFrame:
    """Merchants with the highest fraud rate among those with more than ``min_volume``
    study-period transactions (volume, frauds, rate), ties by merchant name."""
    study = _study(spark, data_dir, ["merchant_name", "is_fraud"])
    per = R.fraud_rate_by(study, ["merchant_name"], total_name="volume")
    return (per.where(F.col("volume") > min_volume)
            .orderBy(F.desc("rate_pct"), F.asc("merchant_name")).limit(k))


MERCHANT_FRAUD_RATE_SQL = with_clean("""
SELECT merchant_name, count(*)::BIGINT AS volume, sum(is_fraud)::BIGINT AS frauds,
       100.0::DOUBLE * sum(is_fraud) / count(*) AS rate_pct
FROM study GROUP BY merchant_name HAVING count(*) > 50 ORDER BY rate_pct DESC, merchant_name LIMIT 10
""")


def refund_rate_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of refunds (negative amounts) per merchant category, and the fraud rate among them."""
    study = _study(spark, data_dir, ["mcc", "amount", "is_fraud"]).where(F.col("amount").isNotNull())
    refund = F.col("amount") < 0
    per = study.groupBy("mcc").agg(
        F.count("*").alias("total"), F.count_if(refund).alias("refunds"),
        F.count_if(refund & (F.col("is_fraud") == 1)).alias("refund_frauds"))
    return per.select("mcc", "total", "refunds", (100.0 * F.col("refunds") / F.col("total")).alias("refund_pct"),
                      "refund_frauds", F.try_divide(100.0 * F.col("refund_frauds"), F.col("refunds")).alias("refund_fraud_pct"))


REFUND_RATE_BY_MERCHANT_SQL = with_clean("""
SELECT mcc, count(*) AS total, count_if(amount < 0)::BIGINT AS refunds,
       100.0::DOUBLE * count_if(amount < 0) / count(*) AS refund_pct,
       count_if(amount < 0 AND is_fraud = 1)::BIGINT AS refund_frauds,
       100.0::DOUBLE * count_if(amount < 0 AND is_fraud = 1) / nullif(count_if(amount < 0), 0) AS refund_fraud_pct
FROM study WHERE amount IS NOT NULL GROUP BY mcc
""")


def ingest_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined transactions per delivered file and reason, with their share of the file."""
    kept = C.kept_copies(read_card_feed(spark, data_dir), ["time", "amount"])
    parsed = kept.select("source_file", C.quarantine_reasons(P.parse_amount("amount"), P.parse_hour("time")).alias("reasons"))
    per = parsed.groupBy("source_file").agg(
        F.count("*").alias("transactions"),
        *[F.count_if(F.array_contains("reasons", r)).alias(r) for r in ("bad_amount", "bad_time")])
    rows = per.unpivot(["source_file", "transactions"], ["bad_amount", "bad_time"], "reason", "quarantined")
    return rows.where("quarantined > 0").select(
        "source_file", "reason", "quarantined", "transactions",
        (100.0 * F.col("quarantined") / F.col("transactions")).alias("share_pct"))


INGEST_QUARANTINE_SUMMARY_SQL = with_clean("""
, fate AS (SELECT source_file, amount IS NULL AS bad_amount, hour IS NULL AS bad_time FROM parsed),
per AS (SELECT source_file, count(*) AS transactions, count_if(bad_amount) AS a, count_if(bad_time) AS t FROM fate GROUP BY 1)
SELECT source_file, reason, n::BIGINT AS quarantined, transactions, 100.0::DOUBLE * n / transactions AS share_pct
FROM (SELECT source_file, 'bad_amount' AS reason, a AS n, transactions FROM per
      UNION ALL SELECT source_file, 'bad_time', t, transactions FROM per) WHERE n > 0
""").replace("\n, fate", ", fate")


def card_velocity(spark: SparkSession, data_dir: str, min_txns: int = 3) -> DataFrame:
    """Transactions and amount per card and day and over the last seven dates, with the fraud
    rate of days that reach ``min_txns`` transactions and of the others."""
    study = _study(spark, data_dir, ["user_id", "card", "year", "month", "day", "amount", "is_fraud"])
    date = F.make_date("year", "month", "day")
    days = study.groupBy("user_id", "card", date.alias("txn_date")).agg(
        F.count("*").alias("n_txns"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("amount"),
        F.count_if(F.col("is_fraud") == 1).alias("frauds"))
    week = Window.partitionBy("user_id", "card").orderBy(F.unix_date("txn_date")).rangeBetween(-6, 0)
    days = days.select(
        "*", F.sum("n_txns").over(week).alias("n_txns_7d"), F.sum("amount").over(week).cast("decimal(18,2)").alias("amount_7d"),
        F.when(F.col("n_txns") >= min_txns, 1).otherwise(0).alias("high_velocity"))
    rates = days.groupBy("high_velocity").agg((100.0 * F.sum("frauds") / F.sum("n_txns")).alias("group_rate_pct"))
    # Two rows at most.
    return days.join(F.broadcast(rates), "high_velocity").select(
        "user_id", "card", "txn_date", "n_txns", "amount", "frauds", "n_txns_7d", "amount_7d", "high_velocity", "group_rate_pct")


CARD_VELOCITY_SQL = with_clean("""
, days AS (SELECT user_id, card, make_date(year, month, day) AS txn_date, count(*) AS n_txns,
                  coalesce(sum(amount), 0)::DECIMAL(18,2) AS amount, sum(is_fraud)::BIGINT AS frauds FROM study GROUP BY 1, 2, 3),
weeks AS (SELECT *, sum(n_txns) OVER w AS n7, sum(amount) OVER w AS a7, (n_txns >= 3)::INTEGER AS high FROM days
          WINDOW w AS (PARTITION BY user_id, card ORDER BY txn_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))
SELECT user_id, card, txn_date, n_txns, amount, frauds, n7::BIGINT AS n_txns_7d, a7::DECIMAL(18,2) AS amount_7d,
       high AS high_velocity, 100.0::DOUBLE * sum(frauds) OVER h / sum(n_txns) OVER h AS group_rate_pct
FROM weeks WINDOW h AS (PARTITION BY high)
""").replace("\n, days", ", days")


def monthly_trend_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's fraud figures as they stood when later months' files had been loaded."""
    kept = C.kept_copies(read_card_feed(spark, data_dir), ["year", "month", "is_fraud"])
    loaded = F.date_format(F.to_utc_timestamp("loaded_at", F.current_timezone()), "yyyy-MM")
    return R.trend_revisions(kept.select("year", "month", P.parse_label("is_fraud").alias("is_fraud"), loaded.alias("known_month")))


MONTHLY_TREND_REVISIONS_SQL = with_clean("""
, k AS (SELECT printf('%04d-%02d', year, month) AS period, strftime(loaded_at, '%Y-%m') AS known_month, is_fraud FROM parsed),
months AS (SELECT period, known_month, count(*) AS added FROM k GROUP BY ALL)
SELECT m.period, m.known_month, m.added, count(*) FILTER (WHERE k.known_month <= m.known_month) AS total,
       coalesce(sum(is_fraud) FILTER (WHERE k.known_month <= m.known_month), 0)::BIGINT AS frauds,
       100.0::DOUBLE * frauds / total AS rate_pct, 100.0::DOUBLE * total / count(*) AS complete_pct
FROM months m JOIN k USING (period) GROUP BY ALL
""")
