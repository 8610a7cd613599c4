"""Exact search for the highest inner products, pruned a block at a time.

Vector components play the part of terms.  Candidates are put in an order that brings similar
ones together and cut into ranges of documents.  For each range the largest and the smallest
value of every term is kept; summed with a query's weights, they bound every score in the range.
A query visits ranges from the highest bound down, scores each through the range's forward index
and stops when the bounds fall below its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.documents import stored
from cardsentry.llm.vectors import in_blocks, integer_vectors, matrix, ranked, sizes

RANGE = 256  # candidates that share a bound
FOUND = "query_id long, vec_id long, score long"


def similar_order(vectors: np.ndarray) -> np.ndarray:
    """An order in which each vector lies near those that have the same nearest pivot."""
    pivots = vectors[:: max(1, len(vectors) // (1 + len(vectors) // RANGE))]
    products = vectors @ pivots.T
    nearest = products.argmax(axis=1)
    return np.lexsort((products[np.arange(len(vectors)), nearest], nearest))


def best_matches(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, vector number and score of the ``k`` best vectors for each query.

    Of equal scores, vectors with smaller numbers come first.  ``own`` is the number of the vector
    that a query must not find, or -1.
    """
    n = len(vectors)
    # Score and place in one number: a higher score wins, then the smaller place.
    best = np.full((len(queries), k), np.iinfo(np.int64).min)
    order = similar_order(vectors)
    forward, begins = vectors[order], np.arange(0, n, RANGE)
    high, low = np.maximum.reduceat(forward, begins), np.minimum.reduceat(forward, begins)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    going = np.arange(len(queries))
    for turn in range(len(begins)):
        place = visits[going, turn]
        open_ = (bounds[going, place].astype(np.int64) + 1) * n > best[going].min(axis=1)
        going, place = going[open_], place[open_]
        for block in np.unique(place):
            who = going[place == block]
            docs = order[begins[block] : begins[block] + RANGE]
            keys = (queries[who] @ forward[begins[block] : begins[block] + RANGE].T).astype(np.int64) * n + (n - 1 - docs)
            keys[own[who, None] == docs] = np.iinfo(np.int64).min
            better = keys.max(axis=1) > best[who].min(axis=1)
            both = np.concatenate([best[who[better]], keys[better]], axis=1)
            best[who[better]] = np.partition(both, -k, axis=1)[:, -k:]
    query, column = np.nonzero(best > np.iinfo(np.int64).min)
    score, place = np.divmod(best[query, column], n)
    return query, n - 1 - place, score


def nearest_vectors(rows: DataFrame, is_query: Column, k: int = 20, scale: float = 64) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row, its own left out.

    ``rows`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``.  Each
    component x counts as floor(scale * x).  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; equal scores are ranked by id.  Rows without an id and vectors that are null or hold
    a null or non-finite component take no part, a repeated id counts once, and a shorter vector
    counts as if it ended in zeros.  With too few candidates, all of them are returned.
    """
    vectors = stored(integer_vectors(rows, "embedding", scale, {"vec_id": "vec_id"}), "vectors")
    n, n_queries, dims = sizes(vectors, is_query)

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("id")
        ids, wanted = candidates["id"].to_numpy(), queries["id"].to_numpy()
        if len(ids) and len(wanted):
            own = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
            own = np.where(ids[own] == wanted, own, -1)
            query, place, score = best_matches(matrix(queries, dims), own, matrix(candidates, dims), k)
        else:
            query = place = score = np.zeros(0, dtype=np.int64)
        return pa.table({"query_id": wanted[query], "vec_id": ids[place], "score": score})

    named = F.col("vec_id").alias("id")
    found = in_blocks(vectors.where(is_query).select(named, "values"), vectors.select(named, "values"), n, n_queries, dims, search, FOUND)
    return ranked(found, ["query_id"], "score", "vec_id", k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
