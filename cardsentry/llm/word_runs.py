"""Periodic runs of words: stretches in which the same words come round again and again.

A run with period q shows as a diagonal: for many words in a row, the same word stands q words
earlier.  Going through a text, each word looks up its earlier occurrence; the distance is the
lag of a diagonal, whose length grows by one if the word before had the same lag.  When the lag
changes, the diagonal has ended, and a run is emitted if it is long enough.

A frequent word has many earlier occurrences, most of which lead nowhere.  So a word is looked
up together with the words that follow it: 2 of them for lag 1, 4 for lags 2 and 3, 8 for lags
4 to 7 and so on.  Within a run only the latest earlier occurrence of so many words can carry
it on, since a stretch longer than the period fits the run at multiples of the period only.
Words whose context occurs once are dropped before contexts double, so ordinary text costs
little more than one look at each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.llm.arrays import Words, runs

LEAST_WORDS = 6
EXPONENT = 4
RUN_BYTES = 1 << 20
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _alike(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort keys; returns the order (ties by place), a number for each distinct key in that
    order, and whether each has an equal before it."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    same = np.zeros(len(keys), dtype=bool)
    same[1:] = keys[1:] == keys[:-1]
    return order, np.cumsum(~same), same


def periodic_runs(words: np.ndarray, first: np.ndarray, least: int = LEAST_WORDS, exponent: int = EXPONENT) -> np.ndarray:
    """All runs in the texts whose word hashes are ``words``; text d begins at ``first[d]``.

    Returns rows of begin (index in ``words``), length and period, in no particular order.
    """
    if exponent < 3:
        raise ValueError("a run must repeat its period at least three times")
    n = len(words)
    at = np.arange(n)
    end = np.repeat(first[1:], np.diff(first))
    # ``number`` tells contexts of ``span`` words apart; 0 is one that occurs once in its text.
    number = np.empty(n, dtype=np.int64)
    order, new, _ = _alike(words)
    number[order] = new
    order, new, _ = _alike(number + np.repeat(np.arange(len(first) - 1), np.diff(first)) * (n + 1))
    number[order] = new
    found = [np.zeros((0, 3), dtype=np.int64)]
    span = 1
    while True:
        at = at[at + 2 * span <= end[at]]
        at = at[(number[at] > 0) & (number[at + span] > 0)]
        if not len(at):
            return np.concatenate(found)
        order, new, same = _alike(number[at] * (n + 1) + number[at + span])
        earlier = np.flatnonzero(same)
        lag = np.zeros(len(at), dtype=np.int64)
        lag[order[earlier]] = at[order[earlier]] - at[order[earlier - 1]]
        lag[(lag < span) | (lag >= 2 * span)] = 0
        # A diagonal lasts as long as neighbouring words have one lag.
        begins = np.ones(len(at), dtype=bool)
        begins[1:] = (lag[1:] != lag[:-1]) | (at[1:] != at[:-1] + 1)
        begin = np.flatnonzero(begins)
        last = np.append(begin[1:], len(at)) - 1
        period = lag[begin]
        length = at[last] + 2 * span - at[begin] + period
        long = (period > 0) & (length >= np.maximum(least, exponent * period))
        found.append(np.stack([at[begin] - period, length, period], axis=1)[long])
        repeated = same.copy()
        repeated[:-1] |= same[1:]
        number = np.zeros(n, dtype=np.int64)
        number[at[order[repeated]]] = new[repeated]
        span *= 2


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS, exponent: int = EXPONENT) -> DataFrame:
    """Find all periodic runs of words and keep one period of each.

    A run is a stretch of at least ``least`` words that holds its smallest period at least
    ``exponent`` times and cannot be extended.  Words are the pieces between ASCII white space,
    unchanged.  Adds ``n_words``, ``runs`` (start, length and period in words, by start and then
    period) and ``collapsed``, the words that lie in no run behind its first period, joined by
    single spaces.  Null, empty and blank texts have no words and collapse to the empty text.
    Each row is judged alone, so repeated rows have equal results; all other columns stay, but
    for those called like the new ones.
    """
    keep = [c for c in docs.columns if c not in ("n_words", "runs", "collapsed")]
    source = docs.select(F.struct(*keep).alias("row"), F.col("text").cast("string").alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in runs(batch["text"], RUN_BYTES):
                words = Words(data, offsets)
                rows = periodic_runs(words.hashes, words.first, least, exponent)
                rows = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
                change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
                np.add.at(change, rows[:, 0] + rows[:, 2], 1)
                np.add.at(change, rows[:, 0] + rows[:, 1], -1)
                kept = np.cumsum(change[:-1]) == 0
                doc = np.searchsorted(words.first, rows[:, 0], side="right") - 1
                begin = np.searchsorted(doc, np.arange(end - first + 1)).astype(np.int32)
                fields = [rows[:, 0] - words.first[doc], rows[:, 1], rows[:, 2]]
                yield pa.record_batch(
                    [
                        batch["row"].slice(first, end - first), pa.array(np.diff(words.first)),
                        pa.ListArray.from_arrays(begin, pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])),
                        _joined(data, words, kept),
                    ],
                    names=["row", "n_words", "runs", "collapsed"],
                )

    schema = T.StructType([source.schema["row"], *T._parse_datatype_string(f"n_words bigint, runs {RUNS}, collapsed string")])
    return source.mapInArrow(find, schema).select("row.*", "n_words", "runs", "collapsed")


def _joined(data: np.ndarray, words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    begins, ends = words.begins[kept], words.ends[kept]
    size = ends - begins + 1  # with the space that follows
    to = np.cumsum(size)
    source = np.arange(to[-1] if len(to) else 0) + np.repeat(begins - (to - size), size)
    text = data.take(np.minimum(source, max(len(data) - 1, 0))) if len(source) else np.zeros(0, np.uint8)
    text[to - 1] = 32
    counted = np.concatenate([[0], np.cumsum(kept)])[words.first]
    edge = np.concatenate([[0], to])[counted]
    # The space after a text's last word belongs to no text.
    text = text.tobytes()
    return pa.array([text[a : max(a, b - 1)].decode() for a, b in zip(edge[:-1].tolist(), edge[1:].tolist())], pa.string())


def most_repeated(found: str = "runs") -> Column:
    """The run that holds its period most often, by exact length over period; the first of equals."""
    run = "struct<start:bigint,length:bigint,period:bigint>"
    return F.aggregate(
        found, F.lit(None).cast(run),
        lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of runs in every document, its most repeated one, and digests of all runs
    and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("top", most_repeated())
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
