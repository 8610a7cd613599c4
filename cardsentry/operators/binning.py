"""Numeric model inputs as bins, with cut points that depend on the rows alone.

Boosted trees look for splits between candidate values.  Left to themselves they take the
candidates from a sample of rows, which differs with the way the rows are dealt out.  Here the
candidates come from one count over all rows: every input is cut into bins of about equal
weight, and the trees see the number of the bin.  A missing value has a bin of its own, above
all others, so a tree can tell it apart and no row has to be dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer, SQLTransformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEPS = 4096  # steps between a power of two and the next


def value_step(x: Column) -> Column:
    """A whole number that never falls as ``x`` rises and tells values apart to three digits.

    However many distinct values a column has, it has at most some ten thousand steps.
    """
    size = F.abs(x)
    exponent = F.floor(F.log2(size))
    step = (exponent + 1100) * (2 * STEPS) + F.floor(size / F.pow(F.lit(2.0), exponent) * STEPS)
    return F.when(x > 0, step).when(x < 0, -step).otherwise(0).cast("bigint")


def cut_points(rows: DataFrame, columns: Sequence[str], bins: int, mult: str | None = None) -> dict[str, list[float]]:
    """Inner bin borders of each column, at most ``bins - 1``; ``mult`` counts copies of a row.

    Rows are counted by column and step before they are shuffled.  Only the borders reach the driver.
    """
    values = rows.select((F.col(mult) if mult else F.lit(1)).cast("bigint").alias("_n"),
                         *[F.col(c).cast("double").alias(c) for c in columns])
    long = values.unpivot(["_n"], list(columns), "column", "value").where("abs(value) < double('infinity')")
    steps = long.groupBy("column", value_step(F.col("value")).alias("step")).agg(F.sum("_n").alias("n"), F.min("value").alias("low"))
    by_step = Window.partitionBy("column").orderBy("step")
    below = F.coalesce(F.sum("n").over(by_step.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("n").over(Window.partitionBy("column"))
    binned = steps.withColumn("bin", F.floor(below * bins / total))
    borders = binned.groupBy("column", "bin").agg(F.min("low").alias("low")).where("bin > 0").collect()
    return {c: sorted(r["low"] for r in borders if r["column"] == c) for c in columns}


def binning_stages(cuts: dict[str, list[float]]) -> list:
    """Pipeline stages that add ``<column>__bin``; a missing value gets the number after the last bin."""
    infinity = float("inf")
    numbers = ", ".join(f"coalesce(double(`{c}`), double('NaN')) AS `{c}__number`" for c in cuts)
    splits = [[-infinity, *(borders or [0.0]), infinity] for borders in cuts.values()]
    # The buckets come marked as categories; a sum has no such mark, so trees keep their order.
    ordered = ", ".join(f"`{c}__bucket` + 0 AS `{c}__bin`" for c in cuts)
    return [
        SQLTransformer(statement=f"SELECT *, {numbers} FROM __THIS__"),
        Bucketizer(inputCols=[f"{c}__number" for c in cuts], outputCols=[f"{c}__bucket" for c in cuts], splitsArray=splits, handleInvalid="keep"),
        SQLTransformer(statement=f"SELECT *, {ordered} FROM __THIS__"),
    ]
