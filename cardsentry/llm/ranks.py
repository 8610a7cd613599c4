"""Gapless numbers within groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 500_000


def gapless_rank(df: DataFrame, group: list[str], spread: Column, order: list[str], name: str, rows: int) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... within each ``group``, in no promised order.

    ``spread`` is a hash that deals the rows of a group into buckets of about
    ``ROWS_PER_BUCKET``; ``rows`` is the number of rows, from which the bucket count
    follows.  Rows are ranked within their bucket, and each bucket starts where the one
    before it ends.  Ties in ``order`` are numbered in any order.
    """
    buckets = max(1, -(-rows // ROWS_PER_BUCKET))
    df = df.withColumn("_bucket", F.pmod(spread, F.lit(buckets)).cast("int"))
    keys = [*group, "_bucket"]
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(*keys).agg(F.count("*").alias("_n"))
        .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    ranked = df.withColumn("_in_bucket", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)
    return (
        ranked.join(starts, keys)
        .withColumn(name, (F.col("_start") + F.col("_in_bucket")).cast("long"))
        .drop("_bucket", "_start", "_in_bucket")
    )
