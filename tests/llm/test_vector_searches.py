"""Searches over vectors and runs of words against brute force, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardsentry.llm import hard_negatives, top_k_search, vectors, word_runs

SCHEMA = "vec_id long, embedding array<float>, label int, id string, values int, rank int, part string"


def _rows(n: int, seed: int = 2) -> list[tuple]:
    """Made-up vectors: random ones, copies, near copies, odd values, missing parts."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        vector = [rng.gauss(0, 0.4) for _ in range(6)]
        if i % 3 == 0 and rows:
            vector = [x + rng.choice([0, 0, 0.01]) for x in rng.choice(rows[:9])[1]]
        rows.append((i, vector, rng.randrange(3)))
    rows += [(n, None, 1), (n + 1, [0.1, None, 0.2, 0.0, 0.0, 0.0], 1), (n + 2, [float("nan")] * 6, 1), (n + 3, [float("inf")] * 6, 2)]
    rows += [(n + 20, [0.0] * 6, 0), (n + 40, [0.5, 0.5], 1), (n + 60, [], 1), (None, [0.1] * 6, 1), (n + 80, [0.3] * 6, None), rows[0]]
    return [(*r, "x", 1, 2, None) for r in rows]


def _whole(rows: list[tuple], scale: int) -> dict[int, tuple[list[int], int | None]]:
    def component(x):  # as the table stores it, in single precision
        import numpy as np
        return math.floor(scale * float(np.float32(x)))
    good = [r for r in rows if r[0] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    return {r[0]: ([component(x) for x in r[1]], r[2]) for r in good}


def _product(a: list[int], b: list[int]) -> int:
    return sum(x * y for x, y in zip(a, b))


@pytest.fixture(params=["one block", "many blocks"])
def blocks(request, monkeypatch):
    """The same results are due whether a task sees all rows or a few."""
    if request.param == "many blocks":
        monkeypatch.setattr(vectors, "CANDIDATE_VALUES", 500)
        monkeypatch.setattr(vectors, "QUERY_VALUES", 60)
        monkeypatch.setattr(top_k_search, "RANGE", 8)


def test_nearest_vectors_equal_brute_force(spark, blocks):
    rows = _rows(300)
    known = _whole(rows, 64)
    want = set()
    for q, (vector, _) in known.items():
        if q % 20 == 0:
            best = sorted((-_product(vector, v), i) for i, (v, _) in known.items() if i != q)[:7]
            want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    df = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in top_k_search.nearest_vectors(df, F.col("vec_id") % 20 == 0, k=7).collect()]
    assert len(got) == len(want) and set(got) == want


def test_hard_negatives_equal_brute_force(spark, blocks):
    rows = _rows(300, seed=3)
    known = {i: x for i, x in _whole(rows, 256).items() if x[1] is not None}
    want = set()
    for a, (vector, label) in known.items():
        if a % 20:
            continue
        scored = sorted((-_product(vector, v), i, other) for i, (v, other) in known.items() if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:5]:
            near = [(-n, i) for n, i, other in scored if other != label and 30 * -s <= 100 * -n <= 90 * -s][:10]
            want |= {(a, p, rank, i, -s, n) for rank, (n, i) in enumerate(near, 1)}
    df = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in hard_negatives.hard_negatives(df, F.col("vec_id") % 20 == 0).collect()]
    assert len(got) == len(want) > 100 and set(got) == want


def test_vector_searches_of_few_rows(spark):
    every = F.lit(True)
    empty = spark.createDataFrame([], SCHEMA)
    assert top_k_search.nearest_vectors(empty, every).count() == hard_negatives.hard_negatives(empty, every).count() == 0
    two = spark.createDataFrame([(1, [1.0], 1), (2, [2.0], 1)], "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, top_k_search.nearest_vectors(two, every, scale=1).collect())) == [(1, 1, 2, 2), (2, 1, 1, 2)]
    assert hard_negatives.hard_negatives(two, every).count() == 0


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Brute force over all periods; a run whose stretch has a smaller period is left out."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            end = i
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            start, length = i - q, end - i + q
            if end > i and length >= max(6, 4 * q) and not any(s <= start and start + length <= s + n for s, n, _ in found):
                found.append((start, length, q))
            i = max(end, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_equal_brute_force(spark):
    rng = random.Random(8)
    texts = [None, "", " \n\t", "a", "a " * 6, "a " * 5, "é ü " * 4 + "é", "x " + "a b a c " * 4 + "a b", "ab\x0bab\tab ab ab ab"]
    thue = "ab"
    for _ in range(11):  # no stretch of a Thue-Morse word repeats more than twice
        thue += thue.translate(str.maketrans("ab", "ba"))
    texts += [" ".join(thue), " ".join(thue[:3000] * 4), "one two three " * 5000]
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(5)):
            root = rng.choices("abcd"[: rng.randint(1, 4)], k=rng.randint(1, 12))
            words += (root * rng.randint(1, 7))[: rng.randint(1, 70)]
        texts.append(rng.choice([" ", "\n"]).join(words))
    df = spark.createDataFrame([(i, t, "r", 5) for i, t in enumerate(texts)], "doc_id long, text string, row string, runs int").repartition(3)
    found = {r["doc_id"]: r for r in word_runs.collapse_runs(df).collect()}
    digests = {r["doc_id"]: r for r in word_runs.run_digests(df).collect()}
    assert len(found) == len(digests) == len(texts)
    seen = defaultdict(int)
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\x0b", " ").replace("\t", " ").replace("\n", " ").split(" ") if w]
        long = len(words) > 2000
        runs = {"one": [(0, 15000, 3)]}.get(words[0], [(0, 12000, 3000)] if len(words) == 12000 else []) if long else _runs(words)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        left = " ".join(w for k, w in enumerate(words) if k not in gone)
        got = found[i]
        assert ([tuple(r) for r in got["runs"]], got["n_words"], got["collapsed"], got["row"]) == (runs, len(words), left, "r")
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        milli = best[1] * 1000 // best[2] if runs else None
        assert tuple(digests[i]) == (i, len(runs), *best, milli, *(hashlib.sha256(x.encode()).hexdigest() for x in (lines, left)))
        seen[len(runs)] += 1
    assert len(seen) > 2
