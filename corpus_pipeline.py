"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is written and
read again before the next.  All but the last return the columns of the document table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm import contamination, languages, lines, near_duplicates, packing
from cardsentry.llm.documents import stored

TOKENIZER = "word_bpe_49k.json"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a recognised language, which replaces the one they came with."""
    model = languages.train(docs)
    found = languages.predict(docs, model).where(F.col("lang_pred") != languages.UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat from earlier documents, and documents with nothing else."""
    left = lines.without_repeated_lines(docs)
    emptied = (F.col("lines_removed") > 0) & ~F.col("text").rlike(r"\S")
    return left.where(~F.coalesce(emptied, F.lit(False))).withColumn(
        "n_chars", F.when(F.col("lines_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    ).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, with or without an id."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    key = F.xxhash64("doc_id", "text")
    found = contamination.contaminated(docs.select(key.alias("doc_id"), "text"), benchmark)
    return docs.join(found.select(F.col("doc_id").alias("found")).distinct(), key == F.col("found"), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that each filtering stage gets and removes, per source and language, to find poor sources.

    The language is the one a document was delivered with, which later stages may correct.
    Groups that are gone before a stage have a null share there.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("delivered_lang", F.col("lang"))
    filters = STAGES[:-1]
    group = ["source", F.col("delivered_lang").alias("lang")]
    left = docs.groupBy(*group).agg(F.count("*").alias("n")).withColumn("step", F.lit(0))
    for step, (name, stage) in enumerate(filters, 1):
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        left = left.unionByName(docs.groupBy(*group).agg(F.count("*").alias("n")).withColumn("step", F.lit(step)))
    sizes = left.groupBy("source", "lang").agg(
        *[F.coalesce(F.sum(F.when(F.col("step") == i, F.col("n"))), F.lit(0)).alias(f"n{i}") for i in range(len(STAGES))])
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(name).alias("stage"), F.col(f"n{i - 1}").alias("documents"),
                 (F.col(f"n{i - 1}") - F.col(f"n{i}")).alias("removed")) for i, (name, _) in enumerate(filters, 1)]))
    return sizes.select("source", "lang", rows.alias("r")).select("source", "lang", "r.*").withColumn(
        "removed_pct", F.try_divide(100.0 * F.col("removed"), F.col("documents")))
