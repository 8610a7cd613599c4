"""Removal of lines that repeat in runs of three, such as boilerplate blocks.

Every three consecutive lines of a document form a window, and windows overlap.  A window
that also occurs earlier is a later copy; the lines that later copies cover are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.documents import key_columns, keyed

WINDOW = 3
WHITE = " \t\r\x0b\x0c"


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc``, ``tag`` and the line numbers ``gone`` that later copies of windows cover.

    ``docs`` has ``doc``, ``tag`` and ``lines``.  Lines are compared without white space at
    their ends, and blank lines are skipped: a window is three lines with text.
    """
    filled = F.filter(
        F.transform("lines", lambda line, i: F.struct(i.alias("at"), F.btrim(line, F.lit(WHITE)).alias("line"))),
        lambda x: x["line"] != "",
    )
    n = F.size("filled")
    windows = (
        docs.select("doc", "tag", filled.alias("filled")).where(n >= WINDOW)
        .select("doc", "tag", F.explode(F.transform(
            F.sequence(F.lit(1), n - (WINDOW - 1)),
            lambda i: F.struct(
                F.xxhash64(*[F.element_at("filled", i + k)["line"] for k in range(WINDOW)]).alias("key"),
                F.array(*[F.element_at("filled", i + k)["at"] for k in range(WINDOW)]).alias("at"),
            ),
        )).alias("w"))
        .select("doc", "tag", "w.key", "w.at")
    )
    # The earliest place of each window; grouping combines before the shuffle, so a window
    # that half the corpus shares costs one row for each task.
    place = F.struct("doc", "tag", "at")
    first = windows.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    first = first.where(F.col("first") != F.col("last")).select("key", "first")
    later = windows.join(first, "key").where(place != F.col("first"))
    return later.groupBy("doc", "tag").agg(F.array_distinct(F.flatten(F.collect_set("at"))).alias("gone"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove lines in three-line windows that also occur earlier.

    Earlier means a smaller document id, or the same document and an earlier line.  All rows
    and columns stay; ``text`` becomes the remaining lines and ``lines_removed`` is added (and
    replaces a column of that name).  Null, empty and short texts stay as they are.  Rows that
    agree in id and text are one document, and a missing id sorts first.
    """
    row = F.struct(*docs.columns).alias("row")
    split = keyed(docs).select("doc", "tag", F.split("text", "\\n").alias("lines"))
    done = docs.select(*key_columns(), row).join(repeated_lines(split), ["doc", "tag"], "left")
    old = F.col("row")["text"]
    left = F.filter(F.split(old, "\\n"), lambda line, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), old).otherwise(F.concat_ws("\n", left))
    kept = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "lines_removed"]
    return done.select(*kept, F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("lines_removed"))


def documents_without_repeated_lines(spark, sf_dir: str) -> DataFrame:
    """All documents without the lines that repeat from earlier ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return without_repeated_lines(docs).select("doc_id", "lines_removed", "text")
