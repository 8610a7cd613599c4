"""Expressions over risk scores.

Stored scores carry at most four decimal places, so comparisons and bins work on the
decimal number a score denotes: ``0.7 >= 0.7`` holds even though the binary double for
0.7 is not exact, and ``0.15 > 0.15`` does not.  Casting the double to ``decimal(20,10)``
rounds it to that decimal before comparing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMAL = "decimal(20,10)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_decimal(score) -> Column:
    return _col(score).cast(SCORE_DECIMAL)


def score_at_least(score, cutoff: float) -> Column:
    """score >= cutoff, both read as decimals."""
    return as_decimal(score) >= F.lit(str(cutoff)).cast(SCORE_DECIMAL)


def score_above(score, threshold) -> Column:
    """score > threshold, both read as decimals; threshold may be a Column."""
    t = threshold if isinstance(threshold, Column) else F.lit(str(threshold))
    return as_decimal(score) > t.cast(SCORE_DECIMAL)


def score_bin(score, bins: int) -> Column:
    """Equal-width bin of [0, 1]: floor(score x bins) on the decimal score, capped at bins - 1."""
    raw = F.floor(as_decimal(score) * F.lit(bins)).cast("int")
    return F.least(raw, F.lit(bins - 1))


def round_half_up(c, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero, on the decimal value."""
    return F.round(_col(c).cast(SCORE_DECIMAL), places).cast("double")
