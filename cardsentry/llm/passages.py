"""Removal of later copies of word passages, found through difference-cover anchors.

A window is 20 consecutive words of one document.  Hashing every window of a corpus would
shuffle one row for each word.  Instead only pieces of 8 words are hashed, and only those
that begin at word positions in a difference cover modulo 13: for any two positions there
is a shift below 13 that brings both into the cover.  So two equal windows, wherever they
begin, share at least one such aligned anchor, which lies wholly inside them.  Anchors that
occur once rule out everything around them; around the others, all windows of full length
are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.arrays import SpanHash, Words, own_keys, runs, settled, signed
from cardsentry.llm.documents import keyed, original_id

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)  # every difference modulo 13 occurs between two of these
ANCHOR = WINDOW - PERIOD + 1
RUN_BYTES = 1 << 20

# ``place`` is the document's tag and the word position in one number; rows this narrow, with
# what differs between neighbours side by side, keep the shuffle files small.
PIECES = "key long, place long, doc long, copied boolean, later boolean"


def pieces(batches: Iterator[pa.RecordBatch], find) -> Iterator[pa.RecordBatch]:
    """Rows for the hashed pieces that ``find`` gives for each run of documents.

    Copies are settled where they meet first.  Of the pieces of a batch with equal hashes,
    only the first by document and position keeps the hash as its ``key``; the ``later``
    ones get keys of their own, so a frequent piece gathers one row from each batch at most.
    All of them are ``copied``.
    """
    for batch in batches:
        docs, tags = batch["doc"].to_numpy(), batch["tag"].to_numpy()
        found = [(first, *find(data, offsets, first, end, batch)) for first, end, data, offsets in runs(batch["text"], RUN_BYTES)]
        if not found:
            continue
        rows = np.concatenate([first + d for first, d, _, _ in found])
        at = np.concatenate([a for _, _, a, _ in found])
        keys = np.concatenate([k for _, _, _, k in found])
        kept, copied, later = settled(keys, [docs[rows], tags[rows], at])
        rows, at, keys = rows[kept], at[kept], own_keys(keys[kept], later)
        place = tags[rows].astype(np.int64) << 32 | at
        for cut in range(0, len(keys), 100_000):
            part = slice(cut, cut + 100_000)
            yield pa.record_batch(
                [signed(keys[part]), place[part], docs[rows[part]], copied[part], later[part]],
                names=["key", "place", "doc", "copied", "later"],
            )


def _anchors(data, offsets, first, end, batch):
    """Hashes of the 8 words at each cover position of documents with a window at all."""
    words = Words(data, offsets)
    doc = words.documents()
    at = np.arange(len(doc)) - words.first[doc]
    size = np.diff(words.first)[doc]
    chosen = np.flatnonzero(np.isin(at % PERIOD, COVER) & (at + ANCHOR <= size) & (size >= WINDOW))
    # 48 bits are enough for a filter: a chance match only adds windows to compare.  The zeros
    # are the low bits, next to what neighbouring rows share, so that they compress away.
    return doc[chosen], at[chosen], SpanHash(words.hashes)(chosen, chosen + ANCHOR) & np.uint64(2**64 - 2**16)


def _windows(data, offsets, first, end, batch):
    """Hashes of the full windows that contain a repeated anchor (``anchors``) of their document."""
    words = Words(data, offsets)
    size = np.diff(words.first)
    lists = batch["anchors"].slice(first, end - first)
    anchor_doc = np.repeat(np.arange(end - first), lists.value_lengths().to_numpy())
    anchor_at = lists.flatten().to_numpy().astype(np.int64)
    # A window holds the anchor if it begins up to PERIOD - 1 words before it.
    inside = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    position = words.first[anchor_doc] + anchor_at
    np.add.at(inside, np.maximum(position - (PERIOD - 1), words.first[anchor_doc]), 1)
    np.add.at(inside, position + 1, -1)
    doc = words.documents()
    at = np.arange(len(doc)) - words.first[doc]
    chosen = np.flatnonzero((np.cumsum(inside[:-1]) > 0) & (at + WINDOW <= size[doc]))
    return doc[chosen], at[chosen], SpanHash(words.hashes)(chosen, chosen + WINDOW)


def repeated_starts(docs: DataFrame) -> DataFrame:
    """``doc``, ``tag`` and the ``starts`` of windows whose word sequence also starts earlier.

    ``docs`` comes from ``keyed``.  Earlier means a smaller document id, or the same document
    and an earlier start.
    """
    by_key = Window.partitionBy("key")
    tag = F.shiftright("place", 32).cast("int").alias("tag")
    at = F.col("place").bitwiseAND(2**32 - 1).cast("int")
    anchors = docs.mapInArrow(lambda batches: pieces(batches, _anchors), PIECES)
    shared = (
        anchors.withColumn("rows", F.count("*").over(by_key)).where("copied or rows > 1")
        .groupBy("doc", tag).agg(F.collect_set(at).alias("anchors"))
    )
    windows = docs.join(shared, ["doc", "tag"]).mapInArrow(lambda batches: pieces(batches, _windows), PIECES)
    # The first window of a batch may still have an earlier equal in another batch.
    number = F.rank().over(by_key.orderBy("doc", "place"))
    return (
        windows.withColumn("number", number).where("later or number > 1")
        .groupBy("doc", tag).agg(F.collect_set(at).alias("starts"))
    )


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cover the words of the removed windows and join the others with single spaces."""
    for batch in batches:
        kept, n_words, n_removed = [], [], []
        for text, starts in zip(batch["text"], batch["starts"]):
            words = (text.as_py() or "").encode().split()
            if starts.is_valid and len(starts):
                change = np.zeros(len(words) + 1, dtype=np.int64)
                begins = starts.values.to_numpy()
                np.add.at(change, begins, 1)
                np.add.at(change, begins + WINDOW, -1)
                left = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                kept.append(b" ".join([words[i] for i in left]).decode())
                n_removed.append(len(words) - len(left))
            else:
                kept.append(b" ".join(words).decode())
                n_removed.append(0)
            n_words.append(len(words))
        yield pa.record_batch(
            [batch["doc"], pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
            names=["doc", "text", "n_words", "n_removed"],
        )


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word in a 20-word window whose word sequence also starts earlier.

    Words are the pieces between ASCII white space, unchanged.  Windows are judged on the
    texts as given, not on what is left of them.  Returns ``doc_id``, the remaining ``text``
    with single spaces, ``n_words`` and ``n_removed`` for every row.  A null or blank text has
    no words and becomes empty.  Rows that agree in id and text are one document, a missing id
    sorts first, and other columns are not read.  Windows are compared by 64-bit hashes.
    """
    docs = keyed(docs).repartition("doc", "tag")
    done = docs.join(repeated_starts(docs), ["doc", "tag"], "left").select("doc", "text", "starts")
    kept = done.mapInArrow(_kept, "doc long, text string, n_words long, n_removed long")
    return kept.select(original_id(), "text", "n_words", "n_removed")


def documents_without_repeated_passages(spark, sf_dir: str) -> DataFrame:
    """What repeated passages leave of every document, with a digest of the remaining words."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return without_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
