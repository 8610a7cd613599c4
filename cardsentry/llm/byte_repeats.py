"""Removal of every byte string that occurs more than once, by prefix doubling.

Prefix doubling ranks all positions of a corpus by their first h bytes, then by the pair of
ranks at p and p + h, which orders them by 2h bytes, and so on; positions whose rank is
unique drop out.  Here a rank is the 64-bit hash of the prefix, so a pair of ranks can be
formed wherever the text is, and only equal ranks have to meet in a shuffle.

Two rounds reach the length of 200.  The first, at 100 bytes, need not rank every position:
among the 100 positions from a start p on, the one whose next 16 bytes hash lowest is the
same in every copy of the 200 bytes at p, so it stands in for all starts that choose it.
Those whose 100 bytes are unique drop out.  The second round ranks pairs of 100-byte ranks.
Where a whole stretch of starts with one stand-in has a copy, the stretch is ranked as one
piece; only stretches whose copies differ somewhere are ranked start by start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.arrays import BYTE_VALUES, SpanHash, mix, own_keys, runs, settled, signed
from cardsentry.llm.documents import keyed, original_id, stored

HALF = 100
LENGTH = 2 * HALF
SEED = 16  # bytes that decide which position stands in for a start
RUN_BYTES = 1 << 19

# Columns that differ between neighbouring rows stand side by side, which compresses better.
STRETCHES = "rank long, stretch long, first int, last int, doc long, tag int, copied boolean"
STARTS = "rank long, at int, doc long, tag int, copied boolean"


def _lowest_ahead(hashes: np.ndarray) -> np.ndarray:
    """For each position, which of the HALF positions from it on has the lowest hash."""
    n = len(hashes)
    low = np.uint64((1 << 32) - 1)  # the low half carries the position
    best = (hashes & ~low) | np.arange(n, dtype=np.uint64)
    width = 1
    while 2 * width <= HALF:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    last = n - HALF + 1
    best = np.minimum(best[:last], best[HALF - width :][:last])
    return (best & low).astype(np.int64)


def _pair(ranks: SpanHash, at: np.ndarray) -> np.ndarray:
    """Rank of LENGTH bytes from the ranks of their two halves."""
    return mix(ranks(at, at + HALF) * np.uint64(3) + ranks(at + HALF, at + LENGTH))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First round: the 100-byte rank of each stand-in, with the stretch of starts it serves."""
    for batch in batches:
        docs, tags = batch["doc"].to_numpy(), batch["tag"].to_numpy()
        found = []
        for row, _, data, offsets in runs(batch["text"], RUN_BYTES):
            if len(data) < LENGTH:
                continue
            ranks = SpanHash(BYTE_VALUES[data])
            seeds = np.arange(len(data) - SEED + 1)
            chosen = _lowest_ahead(ranks(seeds, seeds + SEED))
            doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            starts = np.arange(len(data) - LENGTH + 1)
            starts = starts[starts + LENGTH <= offsets[doc[starts] + 1]]
            if not len(starts):
                continue
            chosen, doc = chosen[starts], doc[starts]
            new = np.ones(len(starts), dtype=bool)
            new[1:] = (chosen[1:] != chosen[:-1]) | (doc[1:] != doc[:-1])
            begin = np.flatnonzero(new)
            end = np.append(begin[1:], len(starts)) - 1
            first, last, at = starts[begin], starts[end], chosen[begin]
            whole = mix(ranks(first, last + LENGTH) + mix((at - first).astype(np.uint64)))
            base = offsets[doc[begin]]
            found.append((row + doc[begin], ranks(at, at + HALF), whole, first - base, last - base))
        if not found:
            continue
        rows, rank, whole, first, last = (np.concatenate(x) for x in zip(*found))
        order, copied, later = settled(whole, [docs[rows], tags[rows], first])
        rows, rank, whole, first, last = (x[order] for x in (rows, rank, whole, first, last))
        rank = own_keys(rank, later)
        yield from _batches(STRETCHES, signed(rank), signed(whole), first, last, docs[rows], tags[rows], copied)


def _starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Second round: the 200-byte rank of each start in the stretches ``tested``."""
    for batch in batches:
        docs, tags = batch["doc"].to_numpy(), batch["tag"].to_numpy()
        found = []
        for row, end, data, offsets in runs(batch["text"], RUN_BYTES):
            lists = batch["tested"].slice(row, end - row)
            doc = np.repeat(np.arange(end - row), lists.value_lengths().to_numpy())
            spans = lists.flatten()
            first, last = (spans.field(i).to_numpy().astype(np.int64) for i in (0, 1))
            size = last - first + 1
            at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
            doc = np.repeat(doc, size)
            found.append((row + doc, _pair(SpanHash(BYTE_VALUES[data]), offsets[doc] + at), at))
        rows, rank, at = (np.concatenate(x) for x in zip(*found))
        order, copied, later = settled(rank, [docs[rows], tags[rows], at])
        rows, rank, at = rows[order], own_keys(rank[order], later), at[order]
        yield from _batches(STARTS, signed(rank), at, docs[rows], tags[rows], copied)


def _batches(schema: str, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    fields = [field.split() for field in schema.split(", ")]
    types = {"long": np.int64, "int": np.int32, "boolean": bool}
    for cut in range(0, len(columns[0]), 100_000):
        yield pa.record_batch(
            [pa.array(c[cut : cut + 100_000].astype(types[kind], copy=False)) for c, (_, kind) in zip(columns, fields)],
            names=[name for name, _ in fields],
        )


def _elsewhere(*keys: str):
    """Whether the rows with these keys lie in more than one place."""
    place, same = F.xxhash64("doc", "tag", "at"), Window.partitionBy(*keys)
    return F.min(place).over(same) != F.max(place).over(same)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Stretches of starts that are ``copied`` as a whole or have to be ``tested`` one by one."""
    ranked = docs.mapInArrow(_stretches, STRETCHES).repartition("rank").withColumn("at", F.col("first"))
    by_rank, by_stretch = Window.partitionBy("rank"), Window.partitionBy("rank", "stretch")
    flagged = (
        ranked.withColumn("copied", F.col("copied") | _elsewhere("rank", "stretch"))
        .withColumn("number", F.row_number().over(by_stretch.orderBy("doc")))
        .withColumn("mixed", F.min("stretch").over(by_rank) != F.max("stretch").over(by_rank))
        # One copy of each stretch is enough for the others to be compared with.
        .withColumn("tested", F.col("mixed") & (~F.col("copied") | (F.col("number") == 1)))
    )
    return flagged.where("copied or tested").select("doc", "tag", "first", "last", "copied", "tested")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the bytes that the repeated strings cover."""
    for batch in batches:
        kept, counts = [], []
        for text, spans, starts in zip(batch["text"], batch["spans"], batch["starts"]):
            data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
            change = np.zeros(len(data) + 1, dtype=np.int32)
            if spans.is_valid:
                np.add.at(change, spans.values.field(0).to_numpy(), 1)
                np.add.at(change, spans.values.field(1).to_numpy() + LENGTH, -1)
            if starts.is_valid:
                np.add.at(change, starts.values.to_numpy(), 1)
                np.add.at(change, starts.values.to_numpy() + LENGTH, -1)
            gone = np.cumsum(change[:-1]) > 0
            edges = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
            kept.append(data[~gone].tobytes())
            counts.append((len(data), int(gone.sum()), edges))
        n_bytes, n_removed, n_spans = zip(*counts) if counts else ((), (), ())
        yield pa.record_batch(
            [batch["doc"], pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in (n_bytes, n_removed, n_spans))],
            names=["doc", "kept", "n_bytes", "n_removed", "n_spans"],
        )


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 200-byte string that also starts anywhere else.

    All copies go, the first one too; copies may overlap and lie in the same text, but never
    cross texts.  Strings are judged on the texts as given.  Returns ``doc_id``, the remaining
    bytes ``kept`` (they may begin or end within a character), ``n_bytes``, ``n_removed`` and
    the number of removed runs ``n_spans`` for every row.  A null text is empty.  Rows that
    agree in id and text are one document, not copies of each other; other columns are not
    read.  Strings are compared by 64-bit hashes.
    """
    docs = keyed(docs)
    stretches = stored(repeated_stretches(docs), "repeated-stretches")
    docs = docs.repartition("doc", "tag")  # once for both joins below
    span = F.struct("first", "last")
    tested = stretches.where("tested").groupBy("doc", "tag").agg(F.collect_set(span).alias("tested"))
    starts = (
        docs.join(tested, ["doc", "tag"]).mapInArrow(_starts, STARTS)
        .withColumn("copied", F.col("copied") | _elsewhere("rank")).where("copied")
        .groupBy("doc", "tag").agg(F.collect_set("at").alias("starts"))
    )
    spans = stretches.where("copied").groupBy("doc", "tag").agg(F.collect_set(span).alias("spans"))
    found = docs.join(spans, ["doc", "tag"], "left").join(starts, ["doc", "tag"], "left")
    kept = found.select("doc", "text", "spans", "starts").mapInArrow(
        _cut, "doc long, kept binary, n_bytes long, n_removed long, n_spans long"
    )
    return kept.select(original_id(), "kept", "n_bytes", "n_removed", "n_spans")


def documents_without_repeated_bytes(spark, sf_dir: str) -> DataFrame:
    """What repeated byte strings leave of every document, with a digest of the remaining bytes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return without_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
