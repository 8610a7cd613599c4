"""Shards of nearly equal size by histogram sort.

Rows are ordered by a hash of their text and then of their id, so equal texts lie side
by side.  The splitters between shards are positions in that order.  Each pass counts the
exact bytes between candidate positions over all rows and keeps refining the candidates
around a splitter until one is close enough to its target.  Only then are rows moved, once.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.ranks import gapless_rank

PROBE_BITS = 12  # candidates tried around each splitter in one pass: 4096


def _digit(level: int):
    """The ``level``-th group of PROBE_BITS bits of the ordering key, from the top."""
    per_hash = 60 // PROBE_BITS
    key = "text_key" if level < per_hash else "row_key"
    shift = 60 - PROBE_BITS * (level % per_hash + 1)
    return F.shiftrightunsigned(F.col(key), shift).bitwiseAND(2**PROBE_BITS - 1)


def _prefix(level: int):
    """The first ``level`` digits as one string of fixed width, so text order is key order."""
    return F.concat(F.lit(""), *[F.lpad(F.hex(_digit(i)), PROBE_BITS // 4, "0") for i in range(level)])


def splitters(sizes: DataFrame, shards: int, tolerance: float = 0.01) -> list[str]:
    """Key prefixes that begin the second and later shards.

    ``sizes`` has ``text_key``, ``row_key`` and ``size``.  A splitter is accepted when the
    bytes below it are within ``tolerance`` of a shard's size from the target.  When the
    key has no more bits, the nearest candidate is taken.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    targets = {i: total * i / shards for i in range(1, shards)}
    slack = tolerance * total / shards
    below = {"": 0}  # bytes below each prefix whose digits are being refined
    open_: dict[str, list[int]] = {"": list(targets)}
    found: dict[int, str] = {}
    levels = 2 * (60 // PROBE_BITS)
    for level in range(levels):
        if not open_ or not total:
            break
        # At most one prefix for each splitter is open, with 4096 counts below it.
        counted = (
            sizes.where(_prefix(level).isin(list(open_))) if level else sizes
        ).groupBy(_prefix(level).alias("prefix"), _digit(level).alias("digit")).agg(F.sum("size").alias("size"))
        counts: dict[str, list[tuple[int, int]]] = {}
        for row in counted.collect():
            counts.setdefault(row["prefix"], []).append((row["digit"], row["size"]))
        following: dict[str, list[int]] = {}
        starts: dict[str, int] = {}
        for prefix, wanted in open_.items():
            # Bytes below each candidate position inside this prefix.
            digits, edges = [], [below[prefix]]
            for digit, size in sorted(counts[prefix]):
                digits.append(digit)
                edges.append(edges[-1] + size)
            name = lambda digit: prefix + format(digit, f"0{PROBE_BITS // 4}X")
            for i in wanted:
                k = bisect_left(edges, targets[i])
                near = min((j for j in (k - 1, k) if 0 <= j < len(edges)), key=lambda j: abs(edges[j] - targets[i]))
                if abs(edges[near] - targets[i]) <= slack or level == levels - 1:
                    found[i] = name(digits[near]) if near < len(digits) else name(digits[-1]) + "~"
                else:
                    inner = name(digits[k - 1])
                    following.setdefault(inner, []).append(i)
                    starts[inner] = edges[k - 1]
        open_, below = following, starts
    return [found[i] for i in sorted(found)]


def balanced_shards(docs: DataFrame, shards: int, tolerance: float = 0.01, overhead: int = 16) -> DataFrame:
    """Give every row a ``shard`` from 0 and a gapless ``slot`` within it.

    A row weighs the UTF-8 bytes of its text (a null text has none) plus ``overhead``;
    shards differ in weight by little more than ``tolerance`` or one row.  Equal texts share
    a shard unless a boundary must run through them.  Empty tables give an empty result;
    rows that agree in id and text can't be split between shards.  All columns stay; the new
    ones are ``size``, ``shard`` and ``slot``, and replace columns of these names.
    """
    mask = 2**60 - 1
    keys = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64("text").bitwiseAND(mask).alias("text_key"),
        F.xxhash64("doc_id", "text").bitwiseAND(mask).alias("row_key"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + overhead).cast("long").alias("size"),
    )
    # The narrow table of keys and sizes is all that the counting passes read.
    sizes = keys.select("text_key", "row_key", "size").checkpoint()
    bounds = splitters(sizes, shards, tolerance)
    whole = _prefix(2 * (60 // PROBE_BITS))
    shard = sum((F.when(whole >= F.lit(b), 1).otherwise(0) for b in bounds), F.lit(0))
    placed = gapless_rank(
        keys.withColumn("shard", shard.cast("int")), ["shard"], F.col("row_key"), ["text_key", "row_key"],
        "slot", rows=-(-sizes.count() // shards),
    )
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("size", "shard", "slot")]
    return placed.select(*kept, "size", "shard", "slot")


def document_shards(spark, sf_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, with a checksum of each text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return balanced_shards(docs, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
