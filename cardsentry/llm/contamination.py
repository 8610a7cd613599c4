"""Benchmark passages in a corpus, found by latent semantic retrieval.

Passages of the corpus are TF-IDF vectors over hashed words.  A randomised singular value
decomposition, summed over the whole corpus in one pass, gives the directions that matter most;
in them, a passage and a benchmark item are short vectors, and their cosine tells which pairs
are worth reading.  The candidates are then compared word by word: the longest common
subsequence must hold most of the item, or a good part of it together with the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.arrays import LOWER, PUNCTUATION, Words, runs

FEATURES = 1 << 13
RANK = 128
BLOCK = 12  # words; a passage has as many blocks as a piece of an item may touch
PIECE = 32  # longest piece of an item that is looked up at once
BLUR = 0.1  # by so much RANK directions may change a cosine
COPIED = 0.8  # share of an item's words, in order, that makes a copy
PARAPHRASED = 0.5  # enough if the answer is there as well
ITEMS_AT_ONCE = 2000
WINDOWS_AT_ONCE = 4096
RUN_BYTES = 1 << 19
SUM_BYTES = 1 << 21


def _words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words without case and punctuation."""
    return Words(LOWER[data], offsets, PUNCTUATION)


def _blocks(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of each block of ``length`` words, and the block's document.

    Words are given by number; the number after the last word fills blocks that end early.
    """
    size = np.diff(words.first)
    n = -(-size // length)
    doc = np.repeat(np.arange(len(size)), n)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
    at = (words.first[doc] + number * length)[:, None] + np.arange(length)
    return np.where(at < words.first[doc + 1][:, None], at, len(words.hashes)), doc


@dataclass
class LatentSpace:
    """Weight of each word feature times its direction; the last row, for no word, is zero."""

    vectors: np.ndarray

    def embed(self, words: np.ndarray, groups: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Sum of the vectors of word hashes, for each row of word numbers in ``groups``."""
        features = np.append((words % np.uint64(FEATURES)).astype(np.int64), FEATURES)
        return self.vectors.take(features[groups], axis=0).sum(axis=-2)


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse frequency of each word feature over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in runs(batch["text"], RUN_BYTES):
                total += np.bincount((_words(data, offsets).hashes % np.uint64(FEATURES)).astype(np.int64), minlength=FEATURES)
        yield pa.record_batch([pa.array(np.arange(FEATURES)), pa.array(total)], names=["feature", "n"])

    rows = docs.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(FEATURES)
    counts[rows["feature"].to_numpy()] = rows["n"].to_numpy()
    return np.log((counts.sum() + 1) / (counts + 1)).astype(np.float32)


def _summed(features: np.ndarray, rows: np.ndarray, values: np.ndarray, total: np.ndarray) -> None:
    """Add to each feature's row of ``total`` the rows of ``values`` that its occurrences name."""
    order = np.argsort(features, kind="stable")
    count = np.bincount(features, minlength=len(total))
    sorted_values = values.take(rows[order], axis=0)
    end = np.cumsum(count)
    for feature in np.flatnonzero(count):
        total[feature] += sorted_values[end[feature] - count[feature] : end[feature]].sum(axis=0)


def latent_space(docs: DataFrame, seed: int = 7) -> LatentSpace:
    """Randomised SVD of A, the vectors of all texts in blocks of PIECE words.

    Every task sums its share of A'(A R) for one random matrix R; the sums are the only thing
    that leaves the tasks, and their size depends on FEATURES and RANK alone.  The leading
    right singular vectors of A follow from R and that product (Nystroem's method).
    """
    weights = word_weights(docs)
    random = np.random.default_rng(seed).standard_normal((FEATURES, RANK)).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(_with_no_word(random * weights[:, None]))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, RANK))
        for batch in batches:
            for _, _, data, offsets in runs(batch["text"], SUM_BYTES):
                words = _words(data, offsets)
                groups, _ = _blocks(words, PIECE)
                block, place = np.nonzero(groups < len(words.hashes))
                features = (words.hashes[groups[block, place]] % np.uint64(FEATURES)).astype(np.uint16)
                _summed(features, block, shared.value.embed(words.hashes, groups), total)
        yield pa.record_batch(
            [pa.array(np.arange(FEATURES)), *(pa.array(total[:, k]) for k in range(RANK))],
            names=["feature", *(f"d{k}" for k in range(RANK))],
        )

    schema = ", ".join(["feature long", *(f"d{k} double" for k in range(RANK))])
    parts = docs.select("text").mapInArrow(project, schema)
    rows = parts.groupBy("feature").agg(*(F.sum(f"d{k}").alias(f"d{k}") for k in range(RANK))).toArrow()
    product = np.zeros((FEATURES, RANK))
    product[rows["feature"].to_numpy()] = np.stack([rows[f"d{k}"].to_numpy() for k in range(RANK)], axis=1)
    product *= weights[:, None]
    core = random.T.astype(np.float64) @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    kept = values > max(values.max(), 1e-9) * 1e-6
    left, singular, _ = np.linalg.svd(product @ (vectors[:, kept] / np.sqrt(values[kept])), full_matrices=False)
    # Directions are scaled alike, so that what all texts of a language share does not prevail.
    scaled = left / np.maximum(singular, 1e-9) * singular.max(initial=0)
    return _with_no_word((scaled * weights[:, None]).astype(np.float32))


def _with_no_word(vectors: np.ndarray) -> LatentSpace:
    return LatentSpace(np.concatenate([vectors, np.zeros((1, vectors.shape[1]), np.float32)]))


@dataclass
class Piece:
    """A piece of an item, with its latent vector and the cosine that a passage must reach."""

    item: int
    before: int  # words to read before the passage, and after it
    after: int
    vector: np.ndarray
    least: float


@dataclass
class Items:
    """Benchmark items as word hashes, with the pieces to look up."""

    ids: list
    words: list[list[int]]
    answers: list[list[int]]
    pieces: dict[int, tuple[list[Piece], np.ndarray, np.ndarray]]  # blocks of a passage -> pieces, vectors, least cosines
    places: np.ndarray  # item, word feature -> bits of the places where the item has it

    def holding(self, piece: Piece, features: np.ndarray, begin: np.ndarray, width: int) -> np.ndarray:
        """Which windows of ``width`` words include enough of the item's words, in any order."""
        size = len(self.words[piece.item])
        there = np.zeros(len(begin), dtype=np.uint64)
        for cut in range(0, len(begin), WINDOWS_AT_ONCE):
            part = slice(cut, cut + WINDOWS_AT_ONCE)
            window = features.take(begin[part] + np.arange(width)[:, None], mode="clip")
            there[part] = np.bitwise_or.reduce(self.places[piece.item].take(window, mode="clip"), axis=0)
        return np.bitwise_count(there) * -(-size // 64) >= PARAPHRASED * size


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def prepared(items: list[tuple], space: LatentSpace) -> Items:
    """Items from rows ``id, text, answer``; without an answer, it is the last sentence."""
    texts = [text or "" for _, text, _ in items]
    answers = [answer or next((s for s in reversed(text.replace("\n", " ").split(".")) if s.strip()), "")
               for text, (_, _, answer) in zip(texts, items)]
    hashed = []
    for column in (texts, answers):
        rows = []
        for _, _, data, offsets in runs(pa.array(column, pa.string()), 1 << 22):
            words = _words(data, offsets)
            rows += [words.hashes[a:b] for a, b in zip(words.first, words.first[1:])]
        hashed.append(rows)
    found: dict[int, list[Piece]] = {}
    for number, words in enumerate(hashed[0]):
        before = 0
        for piece in np.array_split(words, -(-len(words) // PIECE)) if len(words) else []:
            blocks = -(-(len(piece) + BLOCK - 1) // BLOCK)
            # The cosine of a passage that holds the least share of the piece among other words.
            least = PARAPHRASED * (len(piece) / (blocks * BLOCK)) ** 0.5 - BLUR
            # A paraphrase may take half as many words again as the rest of the item; the answer follows.
            after = (len(words) - before - len(piece)) * 3 // 2 + len(hashed[1][number]) + BLOCK
            found.setdefault(blocks, []).append(Piece(number, before * 3 // 2, after, space.embed(piece), least))
            before += len(piece)
    pieces = {
        blocks: (rows, _unit(np.array([p.vector for p in rows])), np.array([[p.least] for p in rows], dtype=np.float32))
        for blocks, rows in found.items()
    }
    places = np.zeros((len(items), FEATURES), dtype=np.uint64)
    for number, words in enumerate(hashed[0]):
        bits = np.uint64(1) << (np.arange(len(words)) % 64).astype(np.uint64)
        np.bitwise_or.at(places[number], (words % np.uint64(FEATURES)).astype(np.int64), bits)
    return Items([i for i, _, _ in items], [w.tolist() for w in hashed[0]], [a.tolist() for a in hashed[1]], pieces, places)


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each element of ``a``."""
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    every = (1 << len(a)) - 1
    state = every
    for x in b:
        if matches := where.get(x, 0) & state:
            state = (state + matches | state - matches) & every
    return len(a) - state.bit_count()


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents hold which benchmark items.

    ``benchmark`` has ``item_id``, ``text`` and perhaps ``answer``.  Returns ``doc_id``,
    ``item_id`` and ``share``: the largest part of the item's words that a passage holds in
    order, regardless of case and punctuation.  A passage counts from a share of 0.8, or of 0.5
    if it also holds the answer.  Null and blank texts and items match nothing; repeated rows of
    a document give one row.  Items are searched in blocks, so their number is not bounded.
    """
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text"), answer.alias("answer"))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    item_type = dict(items.dtypes)["item_id"]
    schema = f"doc_id long, item_id {item_type}, share double"
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    if not blocks:
        return docs.sparkSession.createDataFrame([], schema)
    space = latent_space(docs)
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast((space, prepared([tuple(r) for r in part], space)))
        hits = docs.mapInArrow(lambda batches, shared=shared: _search(batches, *shared.value), schema)
        found = hits if found is None else found.union(hits)
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def _search(batches: Iterator[pa.RecordBatch], space: LatentSpace, items: Items) -> Iterator[pa.RecordBatch]:
    ids = pa.array(items.ids)
    for batch in batches:
        rows: dict[tuple[int, int], float] = {}
        for first, _, data, offsets in runs(batch["text"], RUN_BYTES):
            words = _words(data, offsets)
            groups, doc = _blocks(words, BLOCK)
            if not len(doc):
                continue
            features = (words.hashes % np.uint64(FEATURES)).astype(np.int64)
            hits: list[tuple[int, int, int, int]] = []
            one = space.embed(words.hashes, groups)
            passages = one.copy()
            for blocks in range(1, max(items.pieces, default=0) + 1):
                if blocks > 1:
                    more = np.flatnonzero(doc[blocks - 1 :] == doc[: len(doc) - blocks + 1])
                    passages[more] += one[more + blocks - 1]
                if blocks not in items.pieces:
                    continue
                pieces, vectors, least = items.pieces[blocks]
                which, near = np.nonzero(vectors @ _unit(passages).T >= least)
                ends = np.searchsorted(which, np.arange(len(pieces) + 1))
                for number in np.flatnonzero(np.diff(ends)):
                    piece = pieces[number]
                    at = near[ends[number] : ends[number + 1]]
                    begin = np.maximum(words.first[doc[at]], groups[at, 0] - piece.before)
                    width = piece.before + blocks * BLOCK + piece.after
                    held = items.holding(piece, features, begin, width)
                    end = np.minimum(words.first[doc[at] + 1], begin + width)
                    hits += zip(doc[at[held]].tolist(), [piece.item] * held.sum(), begin[held].tolist(), end[held].tolist())
            for d, item, a, b in hits:
                wanted = items.words[item]
                passage = words.hashes[a:b].tolist()
                share = common_subsequence(wanted, passage) / len(wanted)
                if share < PARAPHRASED or rows.get((first + d, item), 0) >= share:
                    continue
                answer = items.answers[item]
                if share >= COPIED or (answer and common_subsequence(answer, passage) >= COPIED * len(answer)):
                    rows[first + d, item] = share
        if rows:
            doc, item = zip(*rows)
            yield pa.record_batch(
                [batch["doc_id"].take(pa.array(doc)), ids.take(pa.array(item)), pa.array(list(rows.values()))],
                names=["doc_id", "item_id", "share"],
            )


def contaminated_documents(spark, sf_dir: str) -> DataFrame:
    """The documents that hold a benchmark passage."""
    return contaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
