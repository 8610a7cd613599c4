"""CSV exchange files: the raw card CSV and the modelling-sample export.

Both use the raw file's own headers (``User``, ``Use Chip``, ``Errors?`` ...).  Readers
apply an explicit schema (inference would turn ``06:21`` into a timestamp), then
normalise the headers and rename them to this library's column names.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.operators.cleaning import normalize_columns, normalized_names, rename_columns
from cardsentry.sources import schemas as S

# Column order of the modelling-sample export.
EXPORT_COLUMNS = ["position", "txn_id", "user_id", "card", "year", "month", "day", "time", "amount",
                  "use_chip", "merchant_name", "merchant_city", "merchant_state", "zip", "mcc", "errors",
                  "is_fraud", "hour"]
EXPORT_TYPES = {
    "position": T.LongType(), "txn_id": T.LongType(), "user_id": T.LongType(), "card": T.IntegerType(),
    "year": T.IntegerType(), "month": T.IntegerType(), "day": T.IntegerType(), "time": T.StringType(),
    "amount": T.DoubleType(), "use_chip": T.StringType(), "merchant_name": T.StringType(),
    "merchant_city": T.StringType(), "merchant_state": T.StringType(), "zip": T.IntegerType(),
    "mcc": T.IntegerType(), "errors": T.StringType(), "is_fraud": T.IntegerType(), "hour": T.IntegerType(),
}


# Text comes back as it was: padding, quotes, backslashes and line breaks included.
EXACT_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw 15-column card CSV with its headers, as text where the file has text.
    Columns come back under this library's names; file splits replace chunked reads."""
    df = (spark.read.schema(S.RAW_CSV).option("header", True).option("enforceSchema", False)
          .option("mode", "PERMISSIVE").csv(path))
    return rename_columns(normalize_columns(df), S.NORMALISED_TO_OURS)


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every record of raw card CSV files, damaged ones included, one row each.

    A good line fills the card columns.  A line with too few or too many fields, or with text where
    a number belongs, fills only ``damaged_line`` with its text.  ``source_file`` names the file.
    Header lines and blank lines are no records.  The first header decides the order of the columns;
    a file with another header has that line reported as damaged, and so are its lines that don't fit.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_name").alias("source_file"))
    first = lines.first()
    header = first["value"] if first else ",".join(S.RAW_HEADERS.values())
    names = [S.NORMALISED_TO_OURS.get(n, n) for n in normalized_names(next(csv.reader([header.lstrip("\ufeff")])))]
    types = {ours: S.RAW_CSV[raw].dataType for ours, raw in S.RAW_HEADERS.items()}
    missing = [c for c in types if c not in names]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    schema = ", ".join([*(f"`{n}` {types[n].simpleString() if n in types else 'string'}" for n in names), "_damaged string"])
    options = {"escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_damaged"}
    records = lines.where((F.col("value") != header) & (F.trim("value") != "")).withColumn(
        "r", F.from_csv("value", schema, options))
    good = F.col("r._damaged").isNull()
    return records.select(*[F.when(good, F.col(f"r.{c}")).alias(c) for c in types], "source_file",
                          F.when(~good, F.col("value")).alias("damaged_line"))


def write_sample_csv(df: DataFrame, path: str) -> str:
    """Write the modelling sample as headed CSV under the raw headers (no index column)."""
    cols = [c for c in EXPORT_COLUMNS if c in df.columns]
    out = df.select(*[F.col(c).alias(S.EXPORT_HEADERS[c]) for c in cols])
    out.write.mode("errorifexists").options(**EXACT_TEXT).csv(path)
    return path


def read_sample_csv(spark: SparkSession, path: str, required: Sequence[str] = ()) -> DataFrame:
    """Read an exported modelling sample back into typed rows under our names.

    The file's own first line is checked before any column is chosen: headers that collide
    once normalised are refused, and so is a file without the ``required`` columns.
    """
    reader = spark.read.options(**EXACT_TEXT, multiLine=True, inferSchema=False)
    header = reader.option("header", False).csv(path).first()
    names = [S.NORMALISED_TO_OURS.get(n, n) for n in normalized_names([n or "" for n in header or ()])]
    missing = [c for c in required if c not in names]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    named = reader.option("header", True).csv(path).toDF(*names)
    return named.select(*[F.col(c).try_cast(EXPORT_TYPES[c]).alias(c) for c in EXPORT_COLUMNS if c in names])
