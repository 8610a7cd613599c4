"""Fraud-rate reports over clean transactions.

Every report here is a hash aggregate (partial on the map side, final after one shuffle
on the group key), so a key holding a large share of the rows, such as one merchant, is
pre-aggregated before it moves.  Results are small tables; the sorts and top-k cuts at
the end run on aggregated rows only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.functions import parsing as P
from cardsentry.operators.quantiles import describe_amounts, value_histogram

DEFAULT_RANGES = ((2010, 2019), (2012, 2019), (2015, 2019))


def rate_pct(frauds, total) -> Column:
    """100 x frauds / total, null when total is 0."""
    f = F.col(frauds) if isinstance(frauds, str) else frauds
    t = F.col(total) if isinstance(total, str) else total
    return F.try_divide(F.lit(100.0) * f, t)


def fraud_rate_by(df: DataFrame, keys: Sequence[str], total_name: str = "total") -> DataFrame:
    """Per key group: row count, fraud count and fraud rate in percent."""
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(total_name), F.sum("is_fraud").cast("bigint").alias("frauds"))
            .withColumn("rate_pct", rate_pct("frauds", total_name)))


# ---- shape and quality ---------------------------------------------------------------

def table_profile(feed: DataFrame) -> DataFrame:
    """Rows as delivered, distinct transactions and column count of the raw feed."""
    n_columns = len(feed.columns)
    return feed.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("txn_id").alias("n_distinct"),
    ).select(F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"),
             F.lit(n_columns).cast("int").alias("n_columns"))


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column (NaN counts as null), as ``column_name, n_null`` rows."""
    def is_missing(name: str, dtype) -> Column:
        c = F.col(name)
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()
    counts = df.agg(*[F.count_if(is_missing(f.name, f.dataType)).alias(f.name) for f in df.schema.fields])
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("bigint").alias("n_null"))
                      for f in df.schema.fields])
    return counts.select(F.inline(pairs))


# ---- dashboard filters -----------------------------------------------------------------

def amount_bounds(df: DataFrame, q: float = 0.99) -> Column:
    """Minimum ``lo`` and interpolated q-percentile ``hi`` of non-null amounts, as a scalar
    subquery, so that Spark can reuse the shuffles of ``df`` in the query around it."""
    return value_histogram(df, "amount").agg(F.struct(
        F.min("amount").cast("double").alias("lo"),
        F.percentile(F.col("amount").cast("double"), F.lit(q), F.col("cnt")).alias("hi"))).scalar()


def filter_options(study: DataFrame) -> DataFrame:
    """Filter choices: distinct years and channels, the amount minimum and 99th percentile."""
    years = study.select(F.lit("year").alias("dimension"), F.col("year").cast("string").alias("value"),
                         F.lit(None).cast("double").alias("number")).where(F.col("value").isNotNull()).distinct()
    channels = (study.where(F.col("use_chip").isNotNull())
                .select(F.lit("use_chip").alias("dimension"), F.col("use_chip").alias("value"),
                        F.lit(None).cast("double").alias("number")).distinct())
    hist = value_histogram(study, "amount")
    bounds = hist.agg(F.min("amount").cast("double").alias("lo"),
                      F.percentile(F.col("amount").cast("double"), F.lit(0.99), F.col("cnt")).alias("hi"))
    amounts = bounds.select(F.inline(F.array(
        F.struct(F.lit("amount_min").alias("dimension"), F.lit(None).cast("string").alias("value"),
                 F.col("lo").alias("number")),
        F.struct(F.lit("amount_p99").alias("dimension"), F.lit(None).cast("string").alias("value"),
                 F.col("hi").alias("number")),
    )))
    return years.unionByName(channels).unionByName(amounts)


def filter_years(df: DataFrame, years: Sequence[int] = ()) -> DataFrame:
    """Rows whose year is in ``years``; an empty selection keeps every row."""
    return df.where(F.col("year").isin(*years)) if years else df


def filter_amount(df: DataFrame, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Rows with lo <= amount <= hi; defaults are the minimum and 99th percentile of df."""
    bounds = amount_bounds(df) if lo is None or hi is None else None
    return df.where(F.col("amount").cast("double").between(
        bounds["lo"] if lo is None else F.lit(float(lo)), bounds["hi"] if hi is None else F.lit(float(hi))))


def filter_channels(df: DataFrame, channels: Sequence[str] | None = None) -> DataFrame:
    """Rows whose channel is selected; None (the default) keeps every non-null channel,
    an empty list keeps every row."""
    if channels is None:
        return df.where(F.col("use_chip").isNotNull())
    return df.where(F.col("use_chip").isin(*channels)) if channels else df


def apply_filters(df: DataFrame, years: Sequence[int] = (), lo: float | None = None,
                  hi: float | None = None, channels: Sequence[str] | None = None) -> DataFrame:
    """Years, then amount range (its default percentile sees the year filter only), then
    channels."""
    return filter_channels(filter_amount(filter_years(df, years), lo, hi), channels)


def filter_class(df: DataFrame, label: int) -> DataFrame:
    return df.where(F.col("is_fraud") == label)


# ---- volume and rates ------------------------------------------------------------------

def year_range_summary(clean: DataFrame, ranges: Sequence[tuple[int, int]] = DEFAULT_RANGES) -> DataFrame:
    """Volume, frauds and rate for each candidate year range; ranges may overlap.

    Rows are aggregated per year first; each per-year row is then fanned out to the
    ranges containing it (a handful of parameters), and re-aggregated.
    """
    spark = clean.sparkSession
    per_year = clean.groupBy("year").agg(F.count(F.lit(1)).alias("total"),
                                         F.sum("is_fraud").alias("frauds"))
    ranges_arr = F.array(*[F.struct(F.lit(int(lo)).alias("lo"), F.lit(int(hi)).alias("hi")) for lo, hi in ranges])
    fanned = (per_year.select("year", "total", "frauds", F.explode(ranges_arr).alias("r"))
              .where(F.col("year").between(F.col("r.lo"), F.col("r.hi")))
              .select("r.lo", "r.hi", "total", "frauds"))
    zeros = spark.createDataFrame([(int(lo), int(hi), 0, 0) for lo, hi in ranges],
                                  "lo int, hi int, total bigint, frauds bigint")
    return (fanned.unionByName(zeros).groupBy("lo", "hi")
            .agg(F.sum("total").cast("bigint").alias("total"), F.sum("frauds").cast("bigint").alias("frauds"))
            .withColumn("rate_pct", rate_pct("frauds", "total")))


def class_distribution(study: DataFrame) -> DataFrame:
    """Count and percent share of each class present."""
    counts = study.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("n"))
    # At most two rows (the label is 0/1), so a window over all of them is tiny.
    return counts.select("is_fraud", "n", rate_pct("n", F.sum("n").over(Window.partitionBy())).alias("pct"))


def amount_describe(study: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max of amounts."""
    return describe_amounts(study, "amount")


def amount_by_class(study: DataFrame) -> DataFrame:
    """Mean and median amount per class, rounded to cents, halves away from zero."""
    hist = value_histogram(study, "amount", ["is_fraud"])
    return (hist.groupBy("is_fraud").agg(
        F.try_divide(F.sum(F.col("amount") * F.col("cnt")), F.sum("cnt")).alias("_mean"),
        F.percentile(F.col("amount").cast("double"), F.lit(0.5), F.col("cnt")).alias("_median"))
        .select("is_fraud",
                F.round(F.col("_mean"), 2).cast("double").alias("mean_amount"),
                F.round(F.col("_median").cast("decimal(24,6)"), 2).cast("double").alias("median_amount")))


def amount_box_stats(study: DataFrame, cap: float | None = None) -> DataFrame:
    """Box-plot figures per class: quartiles, mean, whiskers within 1.5 IQR, outliers."""
    amount = F.col("amount").cast("double")
    if cap is not None:
        amount = F.when(amount > F.lit(float(cap)), F.lit(float(cap))).otherwise(amount)
    values = study.select("is_fraud", amount.alias("amount"))
    hist = value_histogram(values, "amount", ["is_fraud"])
    stats = hist.groupBy("is_fraud").agg(
        F.sum("cnt").alias("n"),
        F.percentile("amount", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("cnt")).alias("_q"),
        F.try_divide(F.sum(F.col("amount") * F.col("cnt")), F.sum("cnt")).alias("mean"),
    ).select("is_fraud", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q3"), "mean")
    fences = stats.select("is_fraud", "n", "q1", "median", "q3", "mean",
                          (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    # One row per class (the label is 0/1): a bounded side to broadcast.
    joined = hist.join(F.broadcast(fences), "is_fraud")
    inside = F.col("amount").between(F.col("_lo"), F.col("_hi"))
    return (joined.groupBy("is_fraud", "n", "q1", "median", "q3", "mean").agg(
        F.min(F.when(inside, F.col("amount"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("amount"))).alias("upper_whisker"),
        F.sum(F.when(~inside, F.col("cnt")).otherwise(F.lit(0))).cast("bigint").alias("n_outliers"))
        .select("is_fraud", F.col("n").cast("bigint"), "q1", "median", "q3", "mean",
                "lower_whisker", "upper_whisker", "n_outliers"))


def yearly_trend(clean: DataFrame) -> DataFrame:
    """Volume, frauds and rate per year."""
    return fraud_rate_by(clean, ["year"]).select("year", "total", "frauds", "rate_pct")


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Volume, frauds and rate per calendar month, labelled ``YYYY-MM``."""
    per = fraud_rate_by(clean, ["year", "month"])
    return per.select(F.format_string("%04d-%02d", "year", "month").alias("period"),
                      "total", "frauds", "rate_pct")


def trend_revisions(known: DataFrame) -> DataFrame:
    """The monthly trend after each month in which transactions of a period became known.

    ``known`` has the month a transaction belongs to and ``known_month``, when it was loaded."""
    added = known.groupBy(F.format_string("%04d-%02d", "year", "month").alias("period"), "known_month").agg(
        F.count("*").alias("added"), F.sum("is_fraud").alias("new_frauds"))
    period = Window.partitionBy("period")
    so_far = period.orderBy("known_month").rowsBetween(Window.unboundedPreceding, 0)
    return added.select(
        "period", "known_month", "added", F.sum("added").over(so_far).alias("total"), F.sum("new_frauds").over(so_far).alias("frauds"),
        F.sum("added").over(period).alias("whole"),
    ).select("period", "known_month", "added", "total", "frauds", (100.0 * F.col("frauds") / F.col("total")).alias("rate_pct"),
             (100.0 * F.col("total") / F.col("whole")).alias("complete_pct"))


def rate_by_channel(study: DataFrame) -> DataFrame:
    """Fraud rate per channel, highest first; a null channel forms no row."""
    return (fraud_rate_by(study.where(F.col("use_chip").isNotNull()), ["use_chip"])
            .orderBy(F.desc("rate_pct"), F.asc("use_chip")))


def rate_by_error(study: DataFrame) -> DataFrame:
    """Fraud rate per error combination (one category per exact text), highest first;
    rows without an error are left out."""
    return (fraud_rate_by(study.where(F.col("errors").isNotNull()), ["errors"])
            .orderBy(F.desc("rate_pct"), F.asc("errors")))


def rate_by_hour(study: DataFrame) -> DataFrame:
    """Fraud rate per hour of day, in hour order; unparsed hours are left out."""
    return fraud_rate_by(study.where(F.col("hour").isNotNull()), ["hour"]).orderBy("hour")


def rate_by_mcc(study: DataFrame) -> DataFrame:
    """Volume, frauds and rate for every merchant category."""
    return fraud_rate_by(study, ["mcc"], total_name="volume")


def frauds_by_state(study: DataFrame) -> DataFrame:
    """Fraud count per merchant state whose text is exactly two characters."""
    return (study.where((F.col("is_fraud") == 1) & (F.length("merchant_state") == 2))
            .groupBy("merchant_state").agg(F.count(F.lit(1)).alias("frauds")))


def executive_kpis(df: DataFrame) -> DataFrame:
    """Total, frauds, rate, mean amount per class and their difference; 0 when empty."""
    fraud = F.col("is_fraud") == 1
    amount = F.col("amount")
    row = df.agg(
        F.count(F.lit(1)).alias("total"),
        F.coalesce(F.sum("is_fraud"), F.lit(0)).cast("bigint").alias("frauds"),
        F.sum(F.when(fraud, amount)).alias("_sf"), F.count(F.when(fraud, amount)).alias("_nf"),
        F.sum(F.when(~fraud, amount)).alias("_sn"), F.count(F.when(~fraud, amount)).alias("_nn"),
    )
    mean_f = F.coalesce(F.try_divide(F.col("_sf").cast("double"), F.col("_nf").cast("double")), F.lit(0.0))
    mean_n = F.coalesce(F.try_divide(F.col("_sn").cast("double"), F.col("_nn").cast("double")), F.lit(0.0))
    return row.select(
        F.col("total").cast("bigint"), "frauds",
        F.coalesce(rate_pct("frauds", "total"), F.lit(0.0)).alias("rate_pct"),
        mean_f.alias("mean_fraud_amount"), mean_n.alias("mean_normal_amount"),
        (mean_f - mean_n).alias("amount_diff"),
    )


def year_over_year(filtered: DataFrame, baseline: DataFrame) -> DataFrame:
    """Fraud rate of each filtered year against the baseline rate of the calendar year
    before; no delta when the baseline lacks that year."""
    cur = fraud_rate_by(filtered, ["year"]).select("year", "rate_pct")
    prev = fraud_rate_by(baseline, ["year"]).select((F.col("year") + 1).alias("year"),
                                                    F.col("rate_pct").alias("prev_rate_pct"))
    return (cur.join(prev, "year", "left")
            .select("year", "rate_pct", "prev_rate_pct",
                    (F.col("rate_pct") - F.col("prev_rate_pct")).alias("delta_pp")))


def financial_impact(study: DataFrame, recall: float = 0.94, fpr: float = 0.038,
                     alert_cost: float = 15.0) -> DataFrame:
    """Money blocked and missed at an assumed recall, false alerts at an assumed
    false-positive rate, and their cost."""
    row = study.agg(
        F.coalesce(F.sum(F.when(F.col("is_fraud") == 1, F.col("amount"))), F.lit(0)).alias("_fa"),
        F.count_if(F.col("is_fraud") != 1).alias("_normals"),
    )
    fraud_amount = F.col("_fa").cast("double")
    blocked = fraud_amount * F.lit(float(recall))
    false_alerts = F.floor(F.col("_normals").cast("decimal(20,0)") * F.lit(str(fpr)).cast("decimal(10,6)"))
    return row.select(
        fraud_amount.alias("fraud_amount"), blocked.alias("blocked"),
        (fraud_amount - blocked).alias("missed"),
        false_alerts.cast("bigint").alias("false_alerts"),
        (false_alerts.cast("double") * F.lit(float(alert_cost))).alias("alert_cost_total"),
    )


# ---- correlations ----------------------------------------------------------------------

EXPLORATION_VARIABLES = ("amount", "hour", "is_online", "has_error", "night", "is_fraud")


def exploration_variables(study: DataFrame) -> DataFrame:
    """The numeric variables the exploration correlates, night by the early rule."""
    return study.select(
        F.col("amount").cast("double").alias("amount"),
        F.col("hour").cast("double").alias("hour"),
        F.col("is_online").cast("double").alias("is_online"),
        F.col("has_error").cast("double").alias("has_error"),
        P.flag_night("hour", "early").cast("double").alias("night"),
        F.col("is_fraud").cast("double").alias("is_fraud"),
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str] = EXPLORATION_VARIABLES) -> DataFrame:
    """Pearson r for every ordered pair over rows where both are non-null; null for a
    constant column or fewer than two rows.

    One pass collects sufficient statistics (count, sums, sums of products, min and max)
    per null pattern of the variables: a handful of groups, however many rows.  Each
    pair then adds up the patterns where both of its variables are present, which gives
    exactly the pairwise-complete rows, and r follows from those sums on the driver.
    """
    cols = list(cols)
    k = len(cols)
    pattern = F.concat(*[F.when(F.col(c).isNull(), F.lit("0")).otherwise(F.lit("1")) for c in cols])
    x = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(x[i]).alias(f"s{i}") for i in range(k)]
    aggs += [F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(cols)]
    aggs += [F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(k) for j in range(i, k)]
    # At most 2^k groups (one per null pattern): a bounded table for the driver.
    stats = [r.asDict() for r in df.groupBy(pattern.alias("_pattern")).agg(*aggs).collect()]
    rows = []
    for i in range(k):
        for j in range(i, k):
            part = [g for g in stats if g["_pattern"][i] == "1" and g["_pattern"][j] == "1"]
            n = float(sum(g["n"] for g in part))
            sa, sb = sum(g[f"s{i}"] for g in part), sum(g[f"s{j}"] for g in part)
            saa, sbb = sum(g[f"p{i}_{i}"] for g in part), sum(g[f"p{j}_{j}"] for g in part)
            sab = sum(g[f"p{i}_{j}"] for g in part)
            varies_a = part and max(g[f"hi{i}"] for g in part) > min(g[f"lo{i}"] for g in part)
            varies_b = part and max(g[f"hi{j}"] for g in part) > min(g[f"lo{j}"] for g in part)
            var_a, var_b = n * saa - sa * sa, n * sbb - sb * sb
            r = None
            if n >= 2 and varies_a and varies_b and var_a > 0 and var_b > 0:
                r = 1.0 if i == j else max(-1.0, min(1.0, (n * sab - sa * sb) / math.sqrt(var_a * var_b)))
            rows.append((cols[i], cols[j], r))
            if i != j:
                rows.append((cols[j], cols[i], r))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def label_correlation(df: DataFrame, cols: Sequence[str] = EXPLORATION_VARIABLES,
                      label: str = "is_fraud") -> DataFrame:
    """Each variable's correlation with the label, strongest first, nulls last."""
    return (correlation_matrix(df, cols).where(F.col("col_b") == label)
            .select(F.col("col_a").alias("variable"), "r")
            .orderBy(F.desc_nulls_last("r"), F.asc("variable")))


# ---- top-k -----------------------------------------------------------------------------

def top_hours(study: DataFrame, k: int = 10) -> DataFrame:
    """Hours with the highest fraud rate."""
    return (fraud_rate_by(study.where(F.col("hour").isNotNull()), ["hour"])
            .orderBy(F.desc("rate_pct"), F.asc("hour")).limit(k))


def top_errors(study: DataFrame, k: int = 8, positive_only: bool = True,
               include_none: bool = False) -> DataFrame:
    """Error combinations with the highest fraud rate.  Dashboard defaults: top 8, positive
    rates only, no-error rows left out; the exploration variant keeps them as ``None``."""
    rows = study
    if include_none:
        rows = rows.withColumn("errors", F.coalesce("errors", F.lit(P.NO_ERROR_TEXT)))
    else:
        rows = rows.where(F.col("errors").isNotNull())
    out = fraud_rate_by(rows, ["errors"])
    if positive_only:
        out = out.where(F.col("rate_pct") > 0)
    return out.orderBy(F.desc("rate_pct"), F.asc("errors")).limit(k)


def top_mcc(study: DataFrame, k: int = 10, min_volume: int = 50) -> DataFrame:
    """Merchant categories with the highest fraud rate among those with more than
    ``min_volume`` transactions."""
    return (rate_by_mcc(study).where(F.col("volume") > min_volume)
            .orderBy(F.desc("rate_pct"), F.asc("mcc")).limit(k))


def top_merchants(study: DataFrame, k: int = 10) -> DataFrame:
    """Merchants with the most frauds (a count, not a rate)."""
    return (study.where(F.col("is_fraud") == 1).groupBy("merchant_name")
            .agg(F.count(F.lit(1)).alias("frauds"))
            .orderBy(F.desc("frauds"), F.asc("merchant_name")).limit(k))


