"""Readers for the card-payment tables.

Each reader takes a folder (or file) path and applies the table's schema explicitly;
Parquet scans then push column selections and simple filters into the file reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators.cleaning import normalize_columns, rename_columns
from cardsentry.sources import schemas as S


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return _typed(spark.read.parquet(path), path, schema)


def _typed(df: DataFrame, path: str, schema) -> DataFrame:
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_card_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw card feed (``card_txns``) as delivered, copies and all."""
    return _read(spark, table_path(data_dir, "card_txns"), S.CARD_FEED)


def read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model score log (``txn_scores``)."""
    return _read(spark, table_path(data_dir, "txn_scores"), S.SCORE_LOG)


def read_holder_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log of card-holder profiles (``card_holders``)."""
    return _read(spark, table_path(data_dir, "card_holders"), S.HOLDER_CHANGES)


def read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests (``score_requests``) read as a batch."""
    return _read(spark, table_path(data_dir, "score_requests"), S.SCORE_REQUESTS)


def read_modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported modelling sample (``fraud_sample``), whose headers may be those of the raw file.

    Headers are normalised before columns are chosen, so two that collide are refused."""
    path = table_path(data_dir, "fraud_sample")
    named = rename_columns(normalize_columns(spark.read.parquet(path)), S.NORMALISED_TO_OURS)
    return _typed(named, path, S.MODELLING_SAMPLE)
