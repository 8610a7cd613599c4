"""Column expressions that turn the raw card-feed text into typed values.

Every function here returns a ``Column`` built from Spark's own SQL functions, so the
work stays inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The channel text that marks a card-not-present (online) transaction.
ONLINE_CHANNEL = "Online Transaction"
# Label texts that mean "fraud" once surrounding white space is trimmed (case matters).
FRAUD_LABELS = ("Yes", "1")
# The text the export writes for "no error"; it reads back as no error.
NO_ERROR_TEXT = "None"

MONEY = "decimal(18,2)"
WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Text without surrounding white space, tabs and line ends included."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def parse_amount(c) -> Column:
    """``$1,234.50`` -> 1234.50 and ``$-77.00`` -> -77.00; junk text gives null.

    Dollar signs and thousands separators are removed, surrounding spaces trimmed, and
    the rest is read as a signed decimal with two places.
    """
    text = trimmed(F.regexp_replace(_col(c), r"[$,]", ""))
    return text.try_cast(MONEY)


def parse_hour(c) -> Column:
    """Hour of a ``HH:MM`` time: the text before the first ``:``, trimmed, as an integer.

    There is no range check (``24:00`` gives 24); text that is not an integer gives null.
    """
    return trimmed(F.substring_index(_col(c), ":", 1)).try_cast("int")


def parse_label(c) -> Column:
    """0/1 fraud label: 1 when the trimmed text is ``Yes`` or ``1``, else 0 (null too)."""
    return F.when(trimmed(c).isin(*FRAUD_LABELS), F.lit(1)).otherwise(F.lit(0))


def clean_errors(c) -> Column:
    """Errors text with every spelling of "no error" (null, blank, ``None``) as null.

    A comma list such as ``Bad CVV,Insufficient Balance`` stays one value.
    """
    col = _col(c)
    return F.when((trimmed(col) == "") | (col == NO_ERROR_TEXT), F.lit(None).cast("string")).otherwise(col)


def errors_category(c) -> Column:
    """Errors as an encoder category: every "no error" spelling becomes ``None``."""
    return F.coalesce(clean_errors(c), F.lit(NO_ERROR_TEXT))


def flag_online(c) -> Column:
    """1 when the channel is exactly ``Online Transaction``, else 0 (null too)."""
    return F.when(_col(c) == ONLINE_CHANNEL, F.lit(1)).otherwise(F.lit(0))


def flag_error(cleaned_errors) -> Column:
    """1 when a cleaned errors value is present."""
    return F.when(_col(cleaned_errors).isNotNull(), F.lit(1)).otherwise(F.lit(0))


def flag_night(hour, rule: str = "late") -> Column:
    """Night flag.

    ``late`` (the training and serving rule): hour >= 22 or hour <= 5; a null hour gives 0.
    ``early`` (the exploration rule): hour < 6; a null hour gives null.
    """
    h = _col(hour)
    if rule == "late":
        return F.when((h >= 22) | (h <= 5), F.lit(1)).otherwise(F.lit(0))
    if rule == "early":
        return F.when(h.isNull(), F.lit(None).cast("int")).when(h < 6, F.lit(1)).otherwise(F.lit(0))
    raise ValueError(f"unknown night rule {rule!r}; use 'late' or 'early'")


def zip_code(c) -> Column:
    """Postal code stored as a float (``91750.0``) as an integer."""
    return F.floor(_col(c)).cast("int")


def money_to_double(c) -> Column:
    return _col(c).cast("double")
