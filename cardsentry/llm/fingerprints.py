"""Similarity digests from improbable features.

Every 64-byte window of a text has an entropy.  How often each entropy occurs in the corpus
gives its rarity, and the rarest window of each neighbourhood is a feature of the text.
Features are hashed into a chain of Bloom filters, 160 to a filter.  Texts that share
passages share features, so the bits of their filters overlap more than chance allows.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.arrays import BYTE_VALUES, SpanHash, runs
from cardsentry.llm.documents import key_columns, original_id

FEATURE = 64  # bytes of a window
NEIGHBOURHOOD = 64  # positions that compete
SHORT_TEXT = 512  # characters; below this length there are too few windows to choose from
LONG_TEXT = 2 * SHORT_TEXT  # characters; texts between the limits have both kinds of feature
SHORT_FEATURE = 12
VOTES = 16  # neighbourhoods a window must win to become a feature
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5
CHANCE = 0.3  # share of the possible overlap above the expected one that still counts as chance
LEVELS = 601  # entropies in steps of 0.01 bits
LEAST_ENTROPY = 100  # windows of repeated characters say nothing about a text
RUN_BYTES = 1 << 18

_COUNT = np.arange(FEATURE + 2)
_TERM = np.round(_COUNT * np.log2(np.maximum(_COUNT, 1)) * 2**20).astype(np.int64)
_STEP = np.diff(_TERM)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy level of the window at each position that has a whole one."""
    n = len(data)
    if n < FEATURE:
        return np.zeros(0, dtype=np.int64)
    # How many of the 63 bytes before and after each byte equal it.
    before, after, equal = np.zeros(n, np.uint8), np.zeros(n, np.uint8), np.empty(n, bool)
    for back in range(1, FEATURE):
        same = np.equal(data[back:], data[:-back], out=equal[back:]).view(np.uint8)
        before[back:] += same
        after[:-back] += same
    # Sliding by one byte changes two counts: that of the byte left behind and of the new one.
    change = _STEP[before[FEATURE:]] - _STEP[after[: n - FEATURE]]
    total = np.cumsum(np.concatenate([[_TERM[np.bincount(data[:FEATURE])].sum()], change]))
    return ((6 - total / (FEATURE * 2**20)) * 100 + 0.5).astype(np.int64)


def _whole(offsets: np.ndarray, n: int) -> np.ndarray:
    """Positions whose window lies within one text."""
    ends = np.repeat(offsets[1:], np.diff(offsets))[: max(0, n - FEATURE + 1)]
    return np.arange(len(ends)) + FEATURE <= ends


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy level, the rarest first, from all windows of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in runs(batch["text"], RUN_BYTES):
                total += np.bincount(entropy_levels(data)[_whole(offsets, len(data))], minlength=LEVELS)
        yield pa.record_batch([pa.array(np.arange(LEVELS)), pa.array(total)], names=["level", "n"])

    rows = docs.select("text").mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(LEVELS, dtype=np.int64)
    for level, n in rows:
        counts[level] = n
    ranks = np.empty(LEVELS, dtype=np.int64)
    ranks[np.lexsort((np.arange(LEVELS), counts))] = np.arange(LEVELS)
    ranks[:LEAST_ENTROPY] = LEVELS
    return ranks


def _distinct_pieces(spans: SpanHash, offsets: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each distinct short piece of the chosen texts, in text order."""
    texts = np.flatnonzero(chosen)
    pieces = np.maximum(np.diff(offsets)[texts] - SHORT_FEATURE + 1, 1)
    doc = np.repeat(texts, pieces)
    at = offsets[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    keys = spans(at, np.minimum(at + SHORT_FEATURE, offsets[doc + 1]))
    order = np.lexsort((keys, doc))
    again = (keys[order[1:]] == keys[order[:-1]]) & (doc[order[1:]] == doc[order[:-1]])
    first = np.ones(len(doc), dtype=bool)
    first[order[1:][again]] = False
    return doc[first], keys[first]


def _chains(doc: np.ndarray, keys: np.ndarray, docs: int) -> list[np.ndarray]:
    """Bloom filters of the features of each text, which come in text order, as rows of 256 bytes."""
    features = np.bincount(doc, minlength=docs)
    chained = -(-features // FILTER_FEATURES)
    begin = np.cumsum(chained) - chained
    number = np.arange(len(doc)) - (np.cumsum(features) - features)[doc]
    bits = np.zeros((chained.sum(), FILTER_BITS), dtype=bool)
    for k in range(HASHES):
        bits[begin[doc] + number // FILTER_FEATURES, (keys >> np.uint64(11 * k)) & np.uint64(FILTER_BITS - 1)] = True
    packed = np.packbits(bits, axis=1)
    return [packed[b : b + c] for b, c in zip(begin, chained)]


def filters(texts: pa.Array, ranks: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The Bloom filters of each text: those of its windows and those of its short pieces.

    In short texts, and in those that say the same throughout, every distinct 12-byte piece is
    a feature (the whole text if it is shorter still).  Texts of middle length have both kinds, so
    that they can be compared with shorter and with longer ones.
    """
    result: list[tuple[np.ndarray, np.ndarray]] = []
    for first, end, data, offsets in runs(texts, RUN_BYTES):
        spans = SpanHash(BYTE_VALUES[data])
        at = np.zeros(0, dtype=np.int64)
        if len(data) >= FEATURE:
            n = len(data) - FEATURE + 1
            rank = np.where(_whole(offsets, len(data)), ranks[entropy_levels(data)], LEVELS + 1)
            best = np.full(n + NEIGHBOURHOOD, np.int64(LEVELS + 1) << 40)
            best[:n] = rank << 40 | np.arange(n)
            width = 1
            while width < NEIGHBOURHOOD:
                best = np.minimum(best[:-width], best[width:])
                width *= 2
            winners = best[:n][rank <= LEVELS] & ((1 << 40) - 1)
            at = np.flatnonzero(np.bincount(winners, minlength=n) >= VOTES)
            at = at[rank[at] < LEVELS]
        doc = np.searchsorted(offsets, at, side="right") - 1
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        size = np.diff(characters[offsets])
        windows = (size >= SHORT_TEXT) & (np.bincount(doc, minlength=end - first) > 0)
        at, doc = at[windows[doc]], doc[windows[doc]]
        pieces = _distinct_pieces(spans, offsets, ~windows | (size < LONG_TEXT))
        result += zip(_chains(doc, spans(at, at + FEATURE), end - first), _chains(*pieces, end - first))
    return result


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Overlap of two chains of filters beyond chance: 1 for equal ones, 0 for unrelated ones.

    Each filter of the shorter chain counts with its best match in the other.
    """
    if len(a) > len(b) or (len(a) == len(b) and a.tobytes() > b.tobytes()):
        a, b = b, a
    a, b = a.view(np.uint64), b.view(np.uint64)
    in_b = np.bitwise_count(b).sum(axis=1, dtype=np.int64)
    total = 0.0
    for one in a:
        in_one = int(np.bitwise_count(one).sum())
        common = np.bitwise_count(b & one).sum(axis=1, dtype=np.int64)
        most, expected = np.minimum(in_b, in_one), in_b * in_one / FILTER_BITS
        chance = expected + CHANCE * (most - expected)
        total += float(np.clip((common - chance) / np.maximum(most - chance, 1e-9), 0, 1).max())
    return total / len(a)


def alike(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Likeness of two texts by the first kind of feature that both have."""
    return next((likeness(x, y) for x, y in zip(a, b) if len(x) and len(y)), 0.0)


def digest(chains: tuple[np.ndarray, np.ndarray]) -> str:
    """The chains of filters of a text as text, joined by a space if there are two."""
    return " ".join(f"{len(chain)}:{base64.b64encode(chain.tobytes()).decode()}" for chain in chains if len(chain))


def with_following(docs: DataFrame, parts: int) -> DataFrame:
    """Order all texts by id over ``parts`` partitions, each with the first row of the next.

    That extra row (``extra``) comes last in its partition; after the last text the first one
    follows.  Columns: ``doc``, ``tag``, ``text``, ``extra``.
    """
    docs = docs.select(*key_columns(), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("place", F.col("doc").cast("double"))
    # Cut points by quantiles: the partitions need only be about equal.
    cuts = sorted(set(docs.approxQuantile("place", [i / parts for i in range(1, parts)], 0.1 / parts))) if parts > 1 else []
    if cuts:
        split = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="place", outputCol="part")
        docs = split.transform(docs)
    else:
        docs = docs.withColumn("part", F.lit(0.0))
    docs = docs.withColumn("part", F.col("part").cast("int")).drop("place")
    # One row for each partition.
    firsts = sorted(docs.groupBy("part").agg(F.min(F.struct("doc", "tag")).alias("first")).collect())
    spark = docs.sparkSession
    before = [(row["first"]["doc"], row["first"]["tag"], firsts[i - 1]["part"]) for i, row in enumerate(firsts)]
    before = spark.createDataFrame(before, "doc long, tag int, before int")
    copies = F.array(
        F.struct(F.col("part"), F.lit(False).alias("extra")),
        F.struct(F.col("before").alias("part"), F.lit(True).alias("extra")),
    )
    return (
        docs.join(F.broadcast(before), ["doc", "tag"], "left")
        .select("doc", "tag", "text", F.explode(F.filter(copies, lambda c: c["part"].isNotNull())).alias("to"))
        .select("doc", "tag", "text", "to.part", "to.extra")
        .repartitionById(len(cuts) + 1, F.col("part")).sortWithinPartitions("extra", "doc", "tag")
        .select("doc", "tag", "text", "extra")
    )


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the beginning of another."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def compared_fingerprints(docs: DataFrame, parts: int) -> DataFrame:
    """Fingerprint every text and an edited version, and compare both and the next text.

    The next text is that of the following id; a null text is empty.  Rows that agree in id and
    text stand next to each other; the extra row of a partition that repeats is read once.
    Other columns are not read.  An empty table gives an empty result.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(entropy_ranks(docs))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int, str]] = []
        for batch in batches:
            for cut in range(0, batch.num_rows, 500):
                part = batch.slice(cut, 500)
                extra = part["extra"].to_pylist()
                rows = waiting + list(zip(part["doc"].to_pylist(), part["text"].to_pylist()))
                if True in extra:  # the first extra row closes the partition
                    rows = rows[: len(waiting) + extra.index(True) + 1]
                if len(rows) > 1:
                    yield _compared(rows, ranks.value)
                waiting = rows[-1:]
                if True in extra:
                    return

    schema = (
        "doc long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return with_following(docs, parts).mapInArrow(compare, schema).withColumn("doc", original_id()).withColumnRenamed("doc", "doc_id")


def _compared(rows: list[tuple[int, str]], ranks: np.ndarray) -> pa.RecordBatch:
    """Results for all rows but the last, which only follows."""
    texts = [text for _, text in rows]
    changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
    own, other = filters(pa.array(texts), ranks), filters(pa.array(changed), ranks)
    return pa.record_batch(
        [
            pa.array([doc for doc, _ in rows[:-1]], pa.int64()),
            pa.array([len(text) for text in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(text.encode()).hexdigest() for text in changed]),
            pa.array([digest(f) for f in own[:-1]]),
            pa.array([digest(f) for f in other]),
            pa.array([alike(a, b) for a, b in zip(own, other)]),
            pa.array([alike(a, b) for a, b in zip(own, own[1:])]),
        ],
        names=["doc", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )


def document_fingerprints(spark, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and how alike they are."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return compared_fingerprints(docs, parts=int(spark.conf.get("spark.sql.shuffle.partitions")))
