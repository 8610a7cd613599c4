"""Integer vectors, and searches that meet all rows in blocks of bounded size.

A search takes many queries over all candidates.  Both sides are dealt into blocks, and a task
gets one block of each.  However large the tables grow, a task holds no more than a block of
queries, a block of candidates and the best few results of each query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATE_VALUES = 1 << 22  # numbers in a block of candidates
QUERY_VALUES = 1 << 18
LARGEST_SCORE = 2**40  # leaves room for a row number in the same 64-bit number


def integer_vectors(rows: DataFrame, vector: str, scale: float, keep: dict[str, str]) -> DataFrame:
    """Vectors with each component x turned into floor(scale * x), as ``values``.

    ``keep`` maps new names to columns; the first is the row's id.  Rows lacking one of them,
    and vectors that are null or hold a null or non-finite component, are left out.  Rows that
    repeat an id count once, with the smallest values.
    """
    whole = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    values = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("bigint"))
    columns = [F.col(old).alias(new) for new, old in keep.items()]
    found = rows.where(whole).select(*columns, values.alias("values")).dropna()
    key, *others = keep
    first = F.min(F.struct(*others, "values")).alias("first")
    return found.groupBy(key).agg(first).select(key, "first.*")


def in_blocks(queries: DataFrame, candidates: DataFrame, rows: int, most_queries: int, dims: int, search: Callable, schema: str) -> DataFrame:
    """Run ``search(queries, candidates)`` on Arrow tables for every block of both sides.

    ``rows`` and ``most_queries`` are the sizes of the sides, ``dims`` is the longest vector.
    Candidates travel once for each block of queries, and queries for each block of candidates.
    """
    parts = -(-rows * max(dims, 1) // CANDIDATE_VALUES)
    chunks = -(-most_queries * max(dims, 1) // QUERY_VALUES)

    def dealt(side: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), F.lit(max(n, 1))).cast("int")
        return side.withColumn(own, place).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(max(copies, 1) - 1))))

    left = dealt(queries, "chunk", chunks, "part", parts).groupBy("chunk", "part")
    right = dealt(candidates, "part", parts, "chunk", chunks).groupBy("chunk", "part")

    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return search(queries, candidates)

    return left.cogroup(right).applyInArrow(run, schema)


def matrix(table: pa.Table, dims: int) -> np.ndarray:
    """The ``values`` of all rows; shorter vectors end in zeros."""
    lists = table["values"].combine_chunks()
    size = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    result = np.zeros((len(lists), dims))
    row = np.repeat(np.arange(len(lists)), size)
    result[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = lists.flatten().to_numpy()
    if len(result) and dims * np.abs(result).max(initial=0) ** 2 >= LARGEST_SCORE:
        raise ValueError("vector components are too large for exact scores; use a smaller scale")
    return result


def ranked(found: DataFrame, group: list[str], score: str, tie: str, first: int) -> DataFrame:
    """The ``first`` rows of each group by score, highest first, with their ``rank`` from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)


def sizes(vectors: DataFrame, is_query: Column) -> tuple[int, int, int]:
    """Number of rows, number of queries and longest vector."""
    found = vectors.agg(F.count("*"), F.count_if(is_query), F.max(F.size("values"))).first()
    return found[0], found[1], found[2] or 0
