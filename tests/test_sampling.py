"""Seeded samplers: exact sizes per class, partition independence, with-replacement draws."""

from __future__ import annotations
from cardsentry.operators.ranking import hash_rank


def _rows(spark, n_normal, n_fraud, parts=3):
    rows = [(i, 0) for i in range(n_normal)] + [(100000 + i, 1) for i in range(n_fraud)]
    return spark.createDataFrame(rows, "txn_id long, is_fraud int").repartition(parts)


def test_hash_rank_is_a_permutation(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "txn_id")
    ranks = sorted(r._rank for r in hash_rank(df, "txn_id", 42, bits=6).collect())
    assert ranks == list(range(5000))
