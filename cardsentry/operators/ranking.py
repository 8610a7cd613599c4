"""Exact ranks and running totals without a single-partition window.

A window over a whole table (``Window.partitionBy()``), or over a class column where one
class holds almost every row, sends everything to one task.  These helpers split the
ordered rows into buckets instead: per-bucket totals form a small table (groups x buckets
rows, computed once and size-checked), whose prefix sums give each bucket its starting
offset; a window then runs only inside each bucket, in parallel.  The result equals the
global window exactly.

Buckets come either from the top bits of a uniform 64-bit hash (for seeded random
orders) or from approximate quantiles of the ordering column (for scores), so no bucket
holds much more than its share however the values crowd.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Most rows an offsets table may have and still be broadcast to every task.
MAX_BROADCAST_ROWS = 200_000


def seeded_hash(seed: int, *cols) -> Column:
    """A 64-bit hash of the columns under a seed: a reproducible random order."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def hash_bucket(h: Column, bits: int) -> Column:
    """The top ``bits`` bits of a signed 64-bit hash, as a bucket rising with the hash."""
    return F.shiftright(h, 64 - bits)


def _bucket_of(x: Column, splits: Sequence[float]) -> Column:
    """Index of the half-open interval of sorted ``splits`` holding x, as a balanced CASE
    tree (log2 comparisons per row, compiled by whole-stage codegen)."""
    def build(lo: int, hi: int) -> Column:
        # Buckets lo..hi; bucket i covers [splits[i-1], splits[i]).
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(x < F.lit(splits[mid - 1]), build(lo, mid - 1)).otherwise(build(mid, hi))
    return build(0, len(splits))


def quantile_buckets(df: DataFrame, col: str, n_buckets: int, accuracy: int = 10000):
    """Buckets of ``col`` from approximate quantiles, so buckets hold about equal numbers
    of rows however the values crowd.  Only ``n_buckets - 1`` boundary values reach the
    driver.  Returns a CASE expression for a few buckets, else a function adding
    ``_bucket`` with Spark ML's ``Bucketizer`` (a binary search on the JVM)."""
    probs = [i / n_buckets for i in range(1, n_buckets)]
    row = df.agg(F.percentile_approx(F.col(col).cast("double"), probs, accuracy).alias("b")).first()
    bounds = sorted({float(v) for v in (row["b"] or []) if v is not None and v == v})
    if not bounds:
        return F.lit(0)
    if len(bounds) <= 64:
        return _bucket_of(F.col(col).cast("double"), bounds)

    def add(frame: DataFrame) -> DataFrame:
        from pyspark.ml.feature import Bucketizer
        value = frame.withColumn("_bucket_value", F.col(col).cast("double"))
        splits = [float("-inf"), *bounds, float("inf")]
        out = Bucketizer(splits=splits, inputCol="_bucket_value", outputCol="_bucket_d",
                         handleInvalid="keep").transform(value)
        return out.withColumn("_bucket", F.col("_bucket_d").cast("int")).drop("_bucket_value", "_bucket_d")
    return add


def materialize(df: DataFrame) -> DataFrame:
    """Compute a table once: checkpointed into the shared checkpoint folder when the
    session has one (so it survives a lost executor), else kept in memory and disk."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist()


def _offsets(per_bucket: DataFrame, parts: Sequence[str], value_cols: Sequence[str]) -> tuple[DataFrame, bool]:
    """Per-bucket starting offsets and group totals, and whether the table may be
    broadcast.

    The bucket table has one row per (group, bucket).  It is computed once, its row count
    is checked, and the prefix sums are a window over that small table (a single task
    when there are no groups, which the size check bounds).
    """
    small = materialize(per_bucket)
    n_rows = small.count()
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*parts)
    offsets = small.select(
        *parts, "_bucket",
        *[F.coalesce(F.sum(f"_bt_{v}").over(before), F.lit(0)).cast("bigint").alias(f"_off_{v}") for v in value_cols],
        *[F.sum(f"_bt_{v}").over(whole).cast("bigint").alias(f"total_{v}") for v in value_cols],
    )
    return offsets, n_rows <= MAX_BROADCAST_ROWS


def running_totals(df: DataFrame, order_cols: Sequence[str], value_cols: Sequence[str],
                   partition_cols: Sequence[str] = (), bucket=None, n_buckets: int = 1024) -> DataFrame:
    """Add ``cum_<v>`` (sum of v over rows up to and including this one, in order) and
    ``total_<v>`` (sum over the partition group) for each integer value column.

    ``order_cols`` must order the rows of a group totally.  ``bucket`` (a Column, or a
    function adding ``_bucket``) must rise with the order; by default it comes from
    quantiles of the first order column.
    """
    parts = list(partition_cols)
    if bucket is None:
        bucket = quantile_buckets(df, order_cols[0], n_buckets)
    b = bucket(df) if callable(bucket) else df.withColumn("_bucket", bucket)
    per_bucket = b.groupBy(*parts, "_bucket").agg(*[F.sum(v).cast("bigint").alias(f"_bt_{v}") for v in value_cols])
    offsets, small = _offsets(per_bucket, parts, value_cols)
    joined = b.join(F.broadcast(offsets) if small else offsets, [*parts, "_bucket"])
    within = (Window.partitionBy(*parts, "_bucket").orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = joined
    for v in value_cols:
        out = out.withColumn(f"cum_{v}", F.col(f"_off_{v}") + F.sum(v).over(within))
    return out.drop("_bucket", *[f"_off_{v}" for v in value_cols])


def hash_rank(df: DataFrame, id_col: str, seed: int, partition_cols: Sequence[str] = (),
              bits: int = 16) -> DataFrame:
    """Add ``_rank`` (0-based position in a seeded random order within each group) and
    ``_group_size``.  The order is by ``xxhash64(seed, id)`` then ``id``, so it does not
    depend on partitioning.  ``id_col`` should be unique within a group."""
    h = seeded_hash(seed, id_col)
    ranked = running_totals(
        df.withColumn("_h", h).withColumn("_one", F.lit(1)),
        order_cols=["_h", id_col], value_cols=["_one"], partition_cols=partition_cols,
        bucket=hash_bucket(F.col("_h"), bits),
    )
    return (ranked.withColumn("_rank", F.col("cum__one") - 1)
            .withColumn("_group_size", F.col("total__one"))
            .drop("_h", "_one", "cum__one", "total__one"))
