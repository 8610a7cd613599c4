"""Near-duplicate documents by BagMinHash signatures.

A document is a bag of five-word shingles with their counts.  Its signature estimates the
weighted Jaccard similarity of two bags: the overlap of the counts over their union.  The
weights are cut into levels, 0 to 1, 1 to 2, 2 to 4 and so on, each with a Poisson process of
random points.  A point has a time, a register and a height; it belongs to the bag if the
weight reaches its height.  Each register keeps its earliest point, so equal registers mean
shared weight.  Only the earliest few hundred points of a document matter, however long it is.

Bands of registers bring documents together.  Every candidate is verified on the exact bags.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.arrays import BASE, SpanHash, Words, mix, runs, signed
from cardsentry.llm.components import components
from cardsentry.llm.documents import key_columns, keyed, original_id, stored

SHINGLE = 5
BANDS = 25
ROWS = 5
REGISTERS = BANDS * ROWS
SIMILARITY = 0.8
RARITY_CELLS = 1 << 16
BEFORE = 4
RUN_BYTES = 1 << 20
SIGNATURES = "doc long, tag int, bag long, total long, bands array<long>"


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hash of every shingle; a text of fewer words is one shingle."""
    size = np.diff(words.first)
    n = np.where(size > 0, np.maximum(size - SHINGLE + 1, 1), 0)
    doc = np.repeat(np.arange(len(size)), n)
    at = words.first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
    return doc, SpanHash(words.hashes)(at, np.minimum(at + SHINGLE, words.first[doc + 1]))


def counted(doc: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each document with their counts."""
    order = np.lexsort((keys, doc))
    doc, keys = doc[order], keys[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (keys[1:] != keys[:-1])
    begin = np.flatnonzero(new)
    return doc[begin], keys[begin], np.diff(np.append(begin, len(doc)))


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53


def registers(doc: np.ndarray, keys: np.ndarray, weight: np.ndarray, docs: int) -> np.ndarray:
    """The earliest point of each register, as its time, for bags of at least one shingle."""
    total = np.bincount(doc, weight, docs)
    result = np.full(docs * REGISTERS, np.inf)
    # By this time all registers are filled, but for one document in a thousand.
    limit = REGISTERS * (np.log(REGISTERS) + 7) / np.maximum(total, 1)
    open_ = total > 0
    while open_.any():
        result.reshape(docs, REGISTERS)[open_] = np.inf
        chosen = open_[doc]
        d, key, w = doc[chosen], keys[chosen], weight[chosen]
        level = 0
        while len(d):
            low, high = (0, 1) if level == 0 else (2 ** (level - 1), 2**level)
            reach = w > low
            d, key, w = d[reach], key[reach], w[reach]
            who, state, top = d, mix(key + np.uint64(level + 1)), w
            time = np.zeros(len(d))
            while len(who):
                state = mix(state + np.uint64(0x9E3779B97F4A7C15))
                time = time - np.log(_uniform(state)) / (high - low)
                early = time <= limit[who]
                who, state, top, time = who[early], state[early], top[early], time[early]
                point = mix(state ^ np.uint64(0xD6E8FEB86659FD93))
                height = low + _uniform(mix(point)) * (high - low)
                held = np.ceil(height) <= top
                np.minimum.at(result, who[held] * REGISTERS + (point[held] % np.uint64(REGISTERS)).astype(np.int64), time[held])
            level += 1
        open_ &= np.isinf(result.reshape(docs, REGISTERS)).any(axis=1)
        limit = limit * 2
    return result.reshape(docs, REGISTERS)


def signatures(docs: DataFrame) -> DataFrame:
    """One row for each text with words: a hash and the size of its bag, and its band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in runs(batch["text"], RUN_BYTES):
                doc, keys = shingles(Words(data, offsets))
                doc, keys, weight = counted(doc, keys)
                some = np.unique(doc)  # texts with words
                if not len(some):
                    continue
                doc = np.searchsorted(some, doc)
                begin = np.flatnonzero(np.diff(doc, prepend=-1))
                bag = np.add.reduceat(mix(keys + mix(weight.astype(np.uint64))), begin)
                times = registers(doc, keys, weight, len(some)).view(np.uint64).reshape(len(some), BANDS, ROWS)
                bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(some), BANDS)).copy()
                for row in range(ROWS):
                    bands = mix(bands + times[:, :, row])
                rows = pa.array(first + some)
                yield pa.record_batch(
                    [
                        batch["doc"].take(rows), batch["tag"].take(rows), pa.array(signed(bag)),
                        pa.array(np.add.reduceat(weight, begin).astype(np.int64)),
                        pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * BANDS, pa.array(signed(bands.ravel()))),
                    ],
                    names=["doc", "tag", "bag", "total", "bands"],
                )

    return docs.mapInArrow(sign, SIGNATURES)


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact weighted Jaccard similarity of the texts in each row."""
    for batch in batches:
        for cut in range(0, batch.num_rows, 1000):
            part = batch.slice(cut, 1000)
            sides = []
            for name in ("text_a", "text_b"):
                found = [(first, *counted(*shingles(Words(data, offsets)))) for first, _, data, offsets in runs(part[name], RUN_BYTES)]
                sides += [(first + doc, keys, n) for first, doc, keys, n in found]
            doc, keys, n = (np.concatenate(x) for x in zip(*sides))
            size = np.bincount(doc, n, part.num_rows)
            order = np.lexsort((keys, doc))
            doc, keys, n = doc[order], keys[order], n[order]
            both = np.flatnonzero((doc[1:] == doc[:-1]) & (keys[1:] == keys[:-1]))
            common = np.bincount(doc[both], np.minimum(n[both], n[both + 1]), part.num_rows)
            yield pa.record_batch(
                [part["a"], part["b"], pa.array(common / np.maximum(size - common, 1))], names=["a", "b", "similarity"]
            )


def _elements(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each document, with repeated ones numbered, so that bags become sets."""
    doc, keys, n = counted(*shingles(words))
    copy = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(doc, n), mix(np.repeat(keys, n) + copy.astype(np.uint64) * np.uint64(BASE))


def rare_elements(texts: DataFrame) -> DataFrame:
    """``id, total, element, place, before``: the rarest elements of each text, rarest first, and
    the few that come just before each.

    Two sets that overlap in at least c elements share one of their rarest size - c + 1, whatever
    the order of rarity, if only it is the same for all texts.  Here it comes from counts of
    ``RARITY_CELLS`` groups of elements, a table of fixed size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_CELLS, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in runs(batch["text"], RUN_BYTES):
                _, elements = _elements(Words(data, offsets))
                total += np.bincount((elements % np.uint64(RARITY_CELLS)).astype(np.int64), minlength=RARITY_CELLS)
        yield pa.record_batch([pa.array(np.arange(RARITY_CELLS)), pa.array(total)], names=["cell", "n"])

    rows = texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(RARITY_CELLS, dtype=np.int64)
    frequency[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(frequency)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in runs(batch["text"], RUN_BYTES):
                doc, elements = _elements(Words(data, offsets))
                order = np.lexsort((elements, shared.value[(elements % np.uint64(RARITY_CELLS)).astype(np.int64)], doc))
                size = np.bincount(doc, minlength=end - first)
                place = np.arange(len(doc)) - np.repeat(np.cumsum(size) - size, size)
                # The least overlap that makes a near duplicate is with a text as small as can be.
                chosen = np.flatnonzero(place <= size[doc] - np.ceil(SIMILARITY * size[doc] - 1e-6))
                rows, elements = pa.array(first + doc[chosen]), signed(elements[order])
                n = np.minimum(place[chosen], BEFORE)
                end = np.cumsum(n)
                before = np.repeat(chosen - end, n) + np.arange(n.sum())
                yield pa.record_batch(
                    [
                        batch["id"].take(rows), pa.array(size[doc[chosen]]), pa.array(elements[chosen]), pa.array(place[chosen]),
                        pa.ListArray.from_arrays(np.append(0, end).astype(np.int32), pa.array(elements[before])),
                    ],
                    names=["id", "total", "element", "place", "before"],
                )

    return texts.select("id", "text").mapInArrow(pick, "id long, total long, element long, place long, before array<long>")


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Near duplicates among the pairs ``a, b``, by their texts."""
    checked = (
        pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInArrow(_overlaps, "a long, b long, similarity double")
    )
    return checked.where(F.col("similarity") >= SIMILARITY).select("a", "b").checkpoint()


def _links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Verified links ``a, b`` that join all alike texts which share a band.

    Comparing all texts of a band with each other would square the size of a large family.
    Instead one text leads each band: the one whose bands are the fullest, since the original of
    a family shares more with its copies than they do with each other.  All others are compared
    with it, which joins most of them.  A band whose texts are still apart may hold a family that
    are all a little too different.  Its texts are compared only if they share a rare element,
    early enough in both for the overlap that a near duplicate needs; no link is lost by that.
    """
    # The overlap of two bags is at most the smaller one, and their union at least the larger one.
    near = F.least("total", "size") >= SIMILARITY * F.greatest("total", "size")
    first = members.where("place = 1").select("band", F.col("id").alias("leader"), F.col("total").alias("size"))
    pairs = (
        members.where("place > 1").join(first, "band").where(near)
        .select(F.least("leader", "id").alias("a"), F.greatest("leader", "id").alias("b")).distinct()
    )
    links = _compared(pairs, texts)
    labels = components(links).withColumnRenamed("node", "id")
    joined = members.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = joined.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    left = joined.join(apart.select("band"), "band").select("id", "component").distinct().checkpoint()
    rare = rare_elements(texts.join(left.select("id"), "id")).join(left, "id").checkpoint()
    other = rare.select("element", *[F.col(c).alias(f"other_{c}") for c in ("id", "total", "place", "before", "component")])
    overlap = F.ceil((F.col("total") + F.col("other_total")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6)
    # Two texts that share many elements meet at the first of them; later ones have it just before them.
    early = (F.col("place") <= F.col("total") - overlap) & (F.col("other_place") <= F.col("other_total") - overlap)
    pairs = (
        rare.join(other, "element").where(early & F.expr("id < other_id and component <> other_component and not arrays_overlap(before, other_before)"))
        .select(F.col("id").alias("a"), F.col("other_id").alias("b")).distinct()
    )
    return links.union(_compared(pairs, texts))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Give every row the ``group_id`` of its near duplicates.

    Two texts are near duplicates if the weighted Jaccard similarity of their five-word shingles
    is at least 0.8.  A group holds all texts that are linked directly or through others; its id
    is the smallest document id in it.  Texts of fewer than five words only match equal ones.
    Null and blank texts are groups of their own.  All columns stay; one called ``group_id`` is
    replaced.
    """
    texts = keyed(docs)
    signed_bags = stored(signatures(texts), "signatures").distinct()
    # Texts with equal bags need no comparison: the first stands for all of them.
    bags = stored(
        signed_bags.withColumn("id", F.xxhash64("bag", "total")).groupBy("id")
        .agg(F.min(F.struct("doc", "tag")).alias("first"), F.first("total").alias("total"), F.first("bands").alias("bands")),
        "bags",
    )
    banded = bags.select("id", "total", F.explode("bands").alias("band"))
    shared = banded.join(banded.groupBy("band").agg(F.count("*").alias("texts")).where("texts > 1"), "band")
    fullness = shared.groupBy("id").agg(F.sum("texts").alias("fullness"))
    place = F.row_number().over(Window.partitionBy("band").orderBy(F.desc("fullness"), "id"))
    members = (
        shared.select("band", "id", "total").join(fullness, "id")
        .select("band", "id", "total", place.alias("place")).checkpoint()
    )
    wanted = bags.join(members.select("id").distinct(), "id").select("id", "first.*")
    candidates = stored(texts.dropDuplicates(["doc", "tag"]).join(wanted, ["doc", "tag"]).select("id", "text"), "candidates")
    labels = components(_links(members, candidates)).withColumnRenamed("node", "id")
    grouped = bags.join(labels, "id", "left").select("id", "first.doc", F.coalesce("component", "id").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("doc").alias("group_id"))
    groups = (
        signed_bags.select("doc", "tag", F.xxhash64("bag", "total").alias("id"))
        .join(grouped.join(smallest, "component").select("id", "group_id"), "id").select("doc", "tag", "group_id")
    )
    row = F.struct(*[c for c in docs.columns if c != "group_id"]).alias("row")
    return (
        docs.select(*key_columns(), row).join(groups, ["doc", "tag"], "left")
        .withColumn("doc", F.coalesce("group_id", "doc")).select("row.*", original_id().alias("group_id"))
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """Keep the row with the smallest id and text of each group of near duplicates.

    Null and blank texts all stay, as they repeat nothing.
    """
    groups = duplicate_groups(docs.select("doc_id", "text"))
    blank = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = groups.where(~blank).groupBy("group_id").agg(F.min(F.struct(*key_columns())).alias("first")).select("first.*")
    row = F.struct(*docs.columns).alias("row")
    rows = docs.select(*key_columns(), row, blank.alias("blank"))
    once = rows.where("not blank").join(kept, ["doc", "tag"], "left_semi").dropDuplicates(["doc", "tag"])
    return once.unionByName(rows.where("blank")).select("row.*")


def document_duplicate_groups(spark, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return duplicate_groups(docs).select("doc_id", "group_id")
