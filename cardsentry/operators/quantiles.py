"""Exact and approximate quantiles that scale.

Exact percentiles go through a value histogram first: ``groupBy(keys, value).count()``
is a distributed hash aggregate, and Spark's exact ``percentile`` then runs with the
counts as frequencies.  The global step therefore holds one entry per distinct value
(for money, at most one per cent in the range), never one per row.  Interpolation is
linear at position q x (n - 1) of the sorted values, counted from 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_histogram(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Rows per distinct non-null value (and key): ``keys..., value, cnt``."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt")))


def exact_percentiles(hist: DataFrame, value: str, probs: Sequence[float], keys: Sequence[str] = (),
                      alias: str = "p") -> DataFrame:
    """Interpolated percentiles from a value histogram: ``keys..., <alias>`` (an array
    in the order of ``probs``)."""
    expr = F.percentile(F.col(value).cast("double"), F.array(*[F.lit(float(p)) for p in probs]), F.col("cnt"))
    if keys:
        return hist.groupBy(*keys).agg(expr.alias(alias))
    return hist.agg(expr.alias(alias))


def describe_amounts(df: DataFrame, value: str = "amount", keys: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max per key group.

    All figures come from one aggregate over the value histogram.  Sums are exact
    decimals; the variance is (sum x^2 - (sum x)^2 / n) / (n - 1) on those exact sums.
    """
    hist = value_histogram(df, value, keys)
    x = F.col(value)
    n = F.sum("cnt")
    sx = F.sum(x * F.col("cnt"))
    sxx = F.sum(x * x * F.col("cnt"))
    agg = [
        n.alias("n"),
        sx.alias("_sx"),
        sxx.alias("_sxx"),
        F.min(x).cast("double").alias("min"),
        F.percentile(x.cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("cnt")).alias("_q"),
        F.max(x).cast("double").alias("max"),
    ]
    out = hist.groupBy(*keys).agg(*agg) if keys else hist.agg(*agg)
    var = F.try_divide(
        F.col("_sxx") - F.try_divide(F.col("_sx") * F.col("_sx"), F.col("n")),
        F.col("n") - 1,
    )
    return out.select(
        *keys,
        F.col("n").cast("bigint").alias("n"),
        F.try_divide(F.col("_sx").cast("double"), F.col("n").cast("double")).alias("mean"),
        F.when(F.col("n") >= 2, F.sqrt(F.greatest(var.cast("double"), F.lit(0.0)))).alias("std"),
        "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        "max",
    )


def approx_percentiles(df: DataFrame, value: str, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles with rank error at most n / accuracy: ``q, amount`` rows.

    Spark's Greenwald-Khanna sketch merges per-partition summaries, so memory is bounded
    by ``accuracy`` whatever the data size.
    """
    agg = df.where(F.col(value).isNotNull()).agg(
        F.percentile_approx(F.col(value).cast("double"), [float(p) for p in probs], accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("v").alias("amount"))
    return agg.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("amount").cast("double"))
