"""Language identification by prediction by partial matching (PPM) on bytes.

For each language a context tree counts which byte follows the last three, two, one or
no bytes.  The probability of a byte comes from the longest context in which it was seen;
each shorter step pays the context's escape probability (method C: distinct followers over
all followers plus distinct ones).  The counts are frozen after training, so every context
has fixed code lengths.  They are laid out as one table, and a text's exact code length in
every language is a sum of table rows.  The shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.llm.arrays import runs

SAMPLE_TEXTS = 1000
MIN_CONTEXT = 8
RUN_BYTES = 1 << 18
UNKNOWN = "und"
HAS_LETTER = r"\p{L}"


def _contexts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The third, second and first byte before each byte; before a text lie line ends."""
    before = []
    begins = offsets[:-1][np.diff(offsets) > 0]
    for back in (3, 2, 1):
        shifted = np.full(len(data), 10, dtype=np.uint8)
        shifted[back:] = data[:-back]
        for k in range(back):  # in a text shorter than k this marks bytes that are marked anyway
            shifted[np.minimum(begins + k, len(data) - 1)] = 10
        before.append(shifted)
    return before


def count_sequences(texts: DataFrame) -> DataFrame:
    """How often each four-byte sequence (``code``) occurs in the texts of each ``lang``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            names, which = langs.dictionary, langs.indices.to_numpy()
            for first, end, data, offsets in runs(batch["text"], 1 << 20):
                c3, c2, c1 = (c.astype(np.int64) for c in _contexts(data, offsets))
                lang = np.repeat(which[first:end], np.diff(offsets)).astype(np.int64)
                code, n = np.unique((((lang << 8 | c3) << 8 | c2) << 8 | c1) << 8 | data, return_counts=True)
                yield pa.record_batch(
                    [names.take(pa.array(code >> 32)), pa.array(code & 0xFFFFFFFF), pa.array(n.astype(np.int64))],
                    names=["lang", "code", "n"],
                )

    return texts.select("lang", "text").mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))


@dataclass
class CodeLengths:
    """Code lengths in bits: ``bits[row[context], symbol]`` has one value for each language."""

    languages: list[str]
    size: int  # number of symbols
    symbols: np.ndarray  # byte -> symbol; bytes never seen in training share one
    row: np.ndarray  # three symbols of context -> row of ``bits``
    bits: np.ndarray


def _step(shorter: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probabilities in a context from its counts and those in the next shorter context."""
    distinct = (counts > 0).sum(axis=-2, keepdims=True)
    total = counts.sum(axis=-2, keepdims=True) + distinct
    escape = np.where(total > 0, distinct / np.maximum(total, 1), 1.0)
    return np.where(counts > 0, counts / np.maximum(total, 1), escape * shorter).astype(np.float32)


def code_lengths(languages: list[str], lang: np.ndarray, code: np.ndarray, n: np.ndarray) -> CodeLengths:
    """Freeze sequence counts into a table of code lengths."""
    parts = [(code >> shift) & 0xFF for shift in (24, 16, 8, 0)]
    seen = np.unique(np.concatenate([*parts, [10]]))
    symbols = np.full(256, len(seen), dtype=np.int64)
    symbols[seen] = np.arange(len(seen))
    size, k = len(seen) + 1, len(languages)
    c3, c2, c1, b = (symbols[p] for p in parts)

    def counted(context: np.ndarray, contexts: int, pick=slice(None)) -> np.ndarray:
        flat = (context[pick] * size + b[pick]) * k + lang[pick]
        return np.bincount(flat, n[pick], contexts * size * k).reshape(contexts, size, k).astype(np.float32)

    none = _step(np.full((1, size, k), 1 / 256, np.float32), counted(np.zeros_like(b), 1))
    one = _step(none, counted(c1, size))
    two = _step(one[np.tile(np.arange(size), size)], counted(c2 * size + c1, size * size))
    # Contexts of three bytes get a row of their own where they are frequent enough.
    context = (c3 * size + c2) * size + c1
    often = np.flatnonzero(np.bincount(context, n, size**3) >= MIN_CONTEXT)
    row = np.tile(np.arange(size * size), size)
    own = np.full(size**3, -1)
    own[often] = np.arange(len(often))
    pick = np.flatnonzero(own[context] >= 0)
    three = _step(two[row[often]], counted(own[context], len(often), pick))
    row[often] = size * size + np.arange(len(often))
    bits = -np.log2(np.concatenate([two, three]))
    return CodeLengths(languages, size, symbols.astype(np.int32), row.astype(np.int32), bits.reshape(-1, k).astype(np.float32))


def train(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> CodeLengths | None:
    """Fit on about ``sample_texts`` whole texts of each language in ``lang``.

    The sample is drawn by a hash of the text, so it does not depend on how rows are split.
    Rows without a language or without a letter are not used.  Returns None when none is left.
    """
    labelled = labelled.select("lang", "text").where(F.col("lang").isNotNull() & F.col("text").rlike(HAS_LETTER))
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    share = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    wanted = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, sample_texts / n)])
    counts = count_sequences(labelled.where(share < wanted[F.col("lang")])).toArrow()
    if not counts.num_rows:
        return None
    lang = counts["lang"].combine_chunks().dictionary_encode()
    names = lang.dictionary.to_pylist()
    languages = sorted(names)
    lang = np.array([languages.index(name) for name in names])[lang.indices.to_numpy()]
    return code_lengths(languages, lang, counts["code"].to_numpy(), counts["n"].to_numpy())


def predict(docs: DataFrame, model: CodeLengths | None, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's probability given equal priors.

    A text that is null or has no letter is ``und`` with score 0, and so is every text when
    there is no model.  The result depends on the text alone.  ``keep`` names the columns to
    return (all unless given); columns called like the new ones are replaced.
    """
    keep = [c for c in (keep or docs.columns) if c not in ("lang_pred", "score")]
    if model is None:
        return docs.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    row = F.struct(*keep).alias("row")
    letters = F.coalesce(F.col("text").rlike(HAS_LETTER), F.lit(False)).alias("letters")
    # Texts that are kept travel once, within their row.
    within = "text" in keep
    source = docs.select(row, letters) if within else docs.select(row, letters, F.col("text").cast("string").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        size = m.size
        for batch in batches:
            total = np.zeros((batch.num_rows, len(m.languages)))
            texts = batch["row"].field("text") if within else batch["text"]
            for first, end, data, offsets in runs(texts, RUN_BYTES):
                if not len(data):
                    continue
                c3, c2, c1 = (m.symbols[c] for c in _contexts(data, offsets))
                bits = m.bits.take(m.row[(c3 * size + c2) * size + c1] * size + m.symbols[data], axis=0)
                filled = np.flatnonzero(np.diff(offsets) > 0)
                total[first + filled] = np.add.reduceat(bits, offsets[filled], axis=0, dtype=np.float64)
            best = total.argmin(axis=1)
            shorter = total.min(axis=1, keepdims=True)
            probability = 1 / np.exp2(np.maximum(shorter - total, -1000)).sum(axis=1)
            letters = batch["letters"].to_numpy(zero_copy_only=False)
            names = np.where(letters, np.array(m.languages, dtype=object)[best], UNKNOWN)
            yield pa.record_batch(
                [batch["row"], pa.array(names, pa.string()), pa.array(np.where(letters, probability, 0.0))],
                names=["row", "lang_pred", "score"],
            )

    schema = T.StructType([source.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return source.mapInArrow(score, schema).select("row.*", "lang_pred", "score")


def document_languages(spark, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    model = train(docs.where(~F.col("held_out")))
    return predict(docs, model, keep=["doc_id", "held_out"]).select("doc_id", "held_out", "lang_pred", "score")
