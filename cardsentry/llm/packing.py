"""Packing tokenized documents into training sequences of one length.

Shortest-pack-first over the length histogram: how many pieces there are of each length
is all that decides the packing.  Lengths are placed longest first, each into the open
packs with the most room, as counts of whole packing patterns.  Pieces then find their
place by their rank among the pieces of their length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.documents import stored
from cardsentry.llm.ranks import gapless_rank
from cardsentry.llm.tokens import word_tokenizer

SEQUENCE = 2048
END = 1

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
SLOTS = "length long, first_rank long, end_rank long, first_sequence long, offset long"


def pack_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Packing patterns ``(packs, lengths)`` that place every length of the histogram.

    A length goes to the packs with the most room that it fits in.  What is left opens new packs,
    each with as many pieces as it holds.  The number of patterns depends on the capacity, not on the pieces.
    """
    room: dict[int, list[tuple[int, list[int]]]] = {}  # packs by the room left in them
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            space = max((r for r in room if r >= length and room[r]), default=None)
            if space is None:
                fits = capacity // length
                for packs, pieces in ((left // fits, fits), (1, left % fits)):  # full packs, then the rest
                    if packs and pieces:
                        room.setdefault(capacity - length * pieces, []).append((packs, [length] * pieces))
                break
            packs, lengths = room[space].pop()
            used = min(packs, left)
            if used < packs:
                room[space].append((packs - used, lengths))
            room.setdefault(space - length, []).append((used, [*lengths, length]))
            left -= used
    return [pattern for patterns in room.values() for pattern in patterns]


def pattern_slots(patterns: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int]]:
    """For each length, which ranks go to which sequences and at what offset."""
    slots, ranks, sequence = [], {}, 0
    for packs, lengths in patterns:
        offset = 0
        for length in lengths:
            rank = ranks.get(length, 0)
            slots.append((length, rank, rank + packs, sequence, offset))
            ranks[length] = rank + packs
            offset += length
        sequence += packs
    return slots


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE, remember: bool = False) -> DataFrame:
    """Tokenize whole documents, end each with id 1 and cut it into pieces of ``capacity``.

    A null or blank text is the end id alone.  ``ids`` holds the piece's ids as
    little-endian 32-bit integers.  With ``remember``, a Python worker keeps the words that it
    has encoded for its next task, which saves time and costs memory in the steps that follow.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(definition.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows = []
                for doc, ids in zip(part["doc_id"].to_pylist(), encode(part["text"].to_pylist())):
                    ids = np.append(ids, np.uint32(END)).astype("<u4")
                    for start in range(0, len(ids), capacity):
                        piece = ids[start : start + capacity].tobytes()
                        rows.append((doc, start, len(piece) // 4, zlib.crc32(piece), len(ids), piece))
                columns = list(zip(*rows))
                yield pa.record_batch(
                    [*(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.binary())],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"],
                )
        if not remember:
            encode.forget()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def packed(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Each piece lies in exactly one sequence and the pieces of a sequence lie side by side
    from offset 0.  Rows that repeat each get their own place.  An empty table stays empty.
    """
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = pattern_slots(pack_patterns(histogram, capacity))
    # The slots are bounded by the capacity (at most its square), whatever the number of pieces.
    table = pieces.sparkSession.createDataFrame(slots, SLOTS)
    ranked = gapless_rank(
        pieces, ["length"], F.xxhash64("doc_id", "start"), ["doc_id", "start"], "rank",
        rows=max(histogram.values(), default=0),
    )
    here = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    return (
        ranked.join(F.broadcast(table), "length").where(here)
        .withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("first_rank"))
        .drop("rank", "first_rank", "end_rank", "first_sequence")
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE, ids: bool = True) -> DataFrame:
    """Tokenize, cut and pack whole documents; ``ids=False`` leaves the token ids out.

    Places are found for narrow rows, and the token ids join them afterwards.
    """
    pieces = token_pieces(docs, tokenizer_file, capacity, remember=not ids)
    if not ids:
        return packed(stored(pieces.drop("ids"), "token-pieces"), capacity)
    pieces = stored(pieces.withColumn("piece", F.monotonically_increasing_id()), "token-pieces")
    return packed(pieces.drop("ids"), capacity).join(pieces.select("piece", "ids"), "piece").drop("piece")


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens; one row for each piece."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer_file, ids=False).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
