"""Keys that tell documents apart, and intermediate tables in the shared folder.

A document is known by its id and a checksum of its text.  Rows that agree in both are
one document delivered twice: they count once and each of them gets its result.  A
missing id sorts before all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.session import fresh_work_dir

NO_ID = -(2**63)


def key_columns() -> list[Column]:
    """``doc`` (the id, never null) and ``tag`` (a checksum of the text)."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
        F.hash(F.col("text")).alias("tag"),
    ]


def keyed(docs: DataFrame) -> DataFrame:
    """The key columns and ``text``."""
    return docs.select(*key_columns(), F.col("text").cast("string").alias("text"))


def original_id(column: str = "doc"):
    """The id as it was given, from the key column of ``keyed``."""
    return F.when(F.col(column) != NO_ID, F.col(column)).alias("doc_id")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, which cuts its lineage."""
    spark: SparkSession = df.sparkSession
    path = fresh_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
