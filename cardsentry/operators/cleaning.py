"""Cleaning the raw card feed: one kept copy per transaction, parsed and flagged.

A transaction can be delivered more than once: a file appended twice, or a row re-sent
later in another file.  The kept copy is the one loaded first, then the one from the
smallest ``source_file``.  Choosing it is a grouped ``min`` over a struct whose leading
fields are ``(loaded_at, source_file)``: the aggregate runs partially on the map side, so
even a transaction delivered millions of times is collapsed before the shuffle and never
lands whole in one task.  Only the columns a caller asks for travel through the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions import parsing as P
from cardsentry.sources.schemas import FEED_VALUES

# Output columns of a clean transaction, in order.
CLEAN_COLUMNS = [
    "txn_id", "user_id", "card", "year", "month", "day", "time", "hour", "amount",
    "use_chip", "merchant_name", "merchant_city", "merchant_state", "zip", "mcc",
    "errors", "is_fraud", "is_online", "has_error", "is_night",
]

# Raw columns each clean column is computed from.
_NEEDS = {
    "hour": ["time"],
    "is_night": ["time"],
    "has_error": ["errors"],
    "is_online": ["use_chip"],
}

STUDY_YEARS = (2015, 2019)


def _raw_inputs(columns: Iterable[str]) -> list[str]:
    needed = []
    for c in columns:
        for raw in _NEEDS.get(c, [c]):
            if raw in FEED_VALUES and raw not in needed:
                needed.append(raw)
    # Keep the file order so the tie-break among equal deliveries is stable.
    return [c for c in FEED_VALUES if c in needed]


def kept_copies(feed: DataFrame, values: Iterable[str] | None = None) -> DataFrame:
    """One row per ``txn_id``: the copy with the earliest ``loaded_at``, then the smallest
    ``source_file``; remaining ties (identical deliveries) fall to the value columns.

    Returns ``txn_id``, ``source_file``, ``loaded_at`` and the requested raw value columns.
    """
    values = list(values) if values is not None else list(FEED_VALUES)
    ordered = F.struct("loaded_at", "source_file", *values)
    kept = feed.groupBy("txn_id").agg(F.min(ordered).alias("_kept"))
    return kept.select("txn_id", *[F.col(f"_kept.{c}").alias(c) for c in ["source_file", "loaded_at", *values]])


def parse_kept(kept: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Parse and flag kept copies into clean columns (a narrow projection, no shuffle)."""
    columns = list(columns) if columns is not None else CLEAN_COLUMNS
    hour = P.parse_hour("time")
    errors = P.clean_errors("errors")
    exprs = {
        "hour": hour,
        "amount": P.parse_amount("amount"),
        "zip": P.zip_code("zip"),
        "errors": errors,
        "is_fraud": P.parse_label("is_fraud"),
        "is_online": P.flag_online("use_chip"),
        "has_error": P.flag_error(errors),
        "is_night": P.flag_night(hour, "late"),
    }
    return kept.select(*[exprs.get(c, F.col(c)).alias(c) for c in columns])


def clean_transactions(feed: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Clean raw transactions: one row per transaction with parsed amount, hour, 0/1 label
    and the online, error and night flags.

    ``columns`` narrows the output to what a report needs, so the scan and the
    de-duplication shuffle carry only those columns.  ``txn_id`` is always included.
    """
    columns = list(columns) if columns is not None else CLEAN_COLUMNS
    if "txn_id" not in columns:
        columns = ["txn_id", *columns]
    unknown = [c for c in columns if c not in CLEAN_COLUMNS]
    if unknown:
        raise ValueError(f"not clean columns: {unknown}")
    kept = kept_copies(feed, _raw_inputs(columns))
    return parse_kept(kept, columns)


def study_rows(clean: DataFrame, lo: int = STUDY_YEARS[0], hi: int = STUDY_YEARS[1]) -> DataFrame:
    """Clean rows of the study period, years ``lo`` to ``hi`` inclusive."""
    return clean.where(F.col("year").between(lo, hi))


def modelling_rows(clean: DataFrame) -> DataFrame:
    """Study rows that can feed a model: amount and hour both parsed."""
    return study_rows(clean).where(F.col("amount").isNotNull() & F.col("hour").isNotNull())


def quarantine_reasons(amount_col: str | Column = "amount", hour_col: str | Column = "hour"):
    """Array of failure reasons, ``bad_amount`` before ``bad_time``; empty when clean."""
    return F.array_compact(F.array(
        F.when(F.isnull(amount_col), F.lit("bad_amount")),
        F.when(F.isnull(hour_col), F.lit("bad_time")),
    ))


def quarantine_bad_transactions(feed: DataFrame) -> DataFrame:
    """Kept copies whose amount or time text cannot be parsed, with the raw text and reasons."""
    kept = kept_copies(feed, ["time", "amount"])
    parsed = kept.select(
        "txn_id", "source_file", "loaded_at",
        F.col("time").alias("raw_time"), F.col("amount").alias("raw_amount"),
        P.parse_amount("amount").alias("_amount"), P.parse_hour("time").alias("_hour"),
    )
    return (parsed.where(F.col("_amount").isNull() | F.col("_hour").isNull())
            .select("txn_id", "source_file", "loaded_at", "raw_time", "raw_amount",
                    quarantine_reasons("_amount", "_hour").alias("reasons")))


def fill_defaults(clean: DataFrame) -> DataFrame:
    """The export defaults: no error as ``None``, no state as ``Online``, no zip as 0."""
    return clean.select(
        "txn_id",
        F.coalesce("errors", F.lit(P.NO_ERROR_TEXT)).alias("errors"),
        F.coalesce("merchant_state", F.lit("Online")).alias("merchant_state"),
        F.coalesce("zip", F.lit(0)).alias("zip"),
    )


def normalized_names(names: Sequence[str]) -> list[str]:
    """Header names trimmed, with ``_`` for spaces and without ``?`` and ``,``.

    Raises when two of them normalise to the same name (``Is Fraud?`` and ``Is Fraud``),
    whatever their case, since Spark does not tell cases apart.
    """
    seen: dict[str, str] = {}
    result = []
    for original in names:
        name = original.strip().replace(" ", "_").replace("?", "").replace(",", "")
        if name.lower() in seen:
            raise ValueError(f"columns {seen[name.lower()]!r} and {original!r} both normalise to {name!r}")
        seen[name.lower()] = original
        result.append(name)
    return result


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalise all column names; see ``normalized_names``."""
    return df.toDF(*normalized_names(df.columns))


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the columns of ``mapping`` that are present; others are left as they are."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df
