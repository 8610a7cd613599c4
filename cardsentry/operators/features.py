"""Model inputs: the derived flags, the three feature sets and the one-hot encoders.

``FraudFeatures`` is a pipeline stage that turns cleaned transaction columns (or typed
scoring requests) into model inputs with the same column expressions the reports use,
so training, batch scoring and stream scoring derive the flags identically.  It holds no
state, and it is saved inside the fitted pipeline, so a saved model scores raw cleaned
rows on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions import parsing as P
from cardsentry.operators.binning import binning_stages


@dataclass(frozen=True)
class FeatureSet:
    """Numeric inputs passed through, and categorical inputs one-hot encoded."""
    name: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def inputs(self) -> tuple[str, ...]:
        return self.numeric + self.categorical


# Exploration model: ids and dates as numbers, merchant read as a number.
EXPLORE = FeatureSet("explore",
                     ("user_id", "card", "year", "month", "day", "amount", "merchant_num", "mcc", "hour",
                      "is_online", "has_error"),
                     ("use_chip", "errors_cat"))
# Saved pipeline: eight numeric inputs, channel, errors, category and merchant one-hot.
MERCHANT = FeatureSet("merchant",
                      ("amount", "hour", "year", "month", "day", "is_online", "has_error", "is_night"),
                      ("use_chip", "errors_cat", "mcc_cat", "merchant_name"))
# Scoring service: the same eight numeric inputs, channel and errors.
SERVING = FeatureSet("serving",
                     ("amount", "hour", "year", "month", "day", "is_online", "has_error", "is_night"),
                     ("use_chip", "errors_cat"))

# The exploration inputs and what card and merchant did before the transaction.
HISTORY = FeatureSet("history",
                     (*EXPLORE.numeric, "hours_since_last", "card_txns_24h", "card_amount_24h", "card_mean_amount",
                      "new_merchant", "merchant_txns", "merchant_frauds"),
                     EXPLORE.categorical)

FEATURE_SETS = {fs.name: fs for fs in (EXPLORE, MERCHANT, SERVING, HISTORY)}

# Display names of derived columns.
CATEGORY_NAMES = {"errors_cat": "errors", "mcc_cat": "mcc", "merchant_num": "merchant_id"}


def derive_features(df: DataFrame) -> DataFrame:
    """Add the model inputs derivable from the columns present: flags, the errors
    category (every "no error" spelling as ``None``), amount as a double, the merchant
    as a number and the category code as text."""
    cols = set(df.columns)
    out = {}
    if "use_chip" in cols:
        out["is_online"] = P.flag_online("use_chip")
    if "errors" in cols:
        cleaned = P.clean_errors("errors")
        out["has_error"] = P.flag_error(cleaned)
        out["errors_cat"] = F.coalesce(cleaned, F.lit(P.NO_ERROR_TEXT))
    if "hour" in cols:
        out["is_night"] = P.flag_night("hour", "late")
    if "amount" in cols:
        out["amount"] = F.col("amount").cast("double")
    if "merchant_name" in cols:
        out["merchant_id"] = F.col("merchant_name").try_cast("bigint")
        # As a model input, a name that is not integer text is hashed to a number.
        out["merchant_num"] = F.coalesce(F.col("merchant_name").try_cast("bigint"),
                                         F.xxhash64("merchant_name")).cast("double")
    if "mcc" in cols:
        out["mcc_cat"] = F.col("mcc").cast("string")
    return df.withColumns(out)


class FraudFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage deriving model inputs from cleaned columns (no fitted state)."""

    @keyword_only
    def __init__(self):
        super().__init__()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return derive_features(dataset)


def encoder_stages(fs: FeatureSet, cuts: dict[str, list[float]], features_col: str = "features") -> list:
    """Binned numbers, indexers, one-hot encoders and the assembler for a feature set.

    ``cuts`` has the bin borders of each numeric input (see ``binning.cut_points``).

    Vocabularies are the sorted distinct values of the fitting rows.  An unseen value
    gets the indexer's extra slot, which the encoder drops, so it encodes as all zeros.
    """
    cats = list(fs.categorical)
    stages = binning_stages(cuts)
    if cats:
        stages.append(StringIndexer(inputCols=cats, outputCols=[f"{c}__idx" for c in cats],
                                    handleInvalid="keep", stringOrderType="alphabetAsc"))
        stages.append(OneHotEncoder(inputCols=[f"{c}__idx" for c in cats], outputCols=[f"{c}__vec" for c in cats],
                                    dropLast=True, handleInvalid="error"))
    stages.append(VectorAssembler(inputCols=assembled(fs),
                                  outputCol=features_col, handleInvalid="error"))
    return stages


def assembled(fs: FeatureSet) -> list[str]:
    """The columns that make up the feature vector, in order."""
    return [f"{c}__bin" for c in fs.numeric] + [f"{c}__vec" for c in fs.categorical]


def feature_names(fs: FeatureSet, labels: dict[str, list[str]]) -> list[str]:
    """Names of the assembled vector's slots: numeric inputs, then ``column=value``."""
    names = [CATEGORY_NAMES.get(c, c) for c in fs.numeric]
    for c in fs.categorical:
        shown = CATEGORY_NAMES.get(c, c)
        names += [f"{shown}={v}" for v in labels[c]]
    return names


def null_inputs(fs: FeatureSet):
    """Condition: some model input is null or not a number (such rows cannot be scored)."""
    cond = F.lit(False)
    for c in fs.inputs:
        cond = cond | F.col(c).isNull()
        if c == "amount":
            cond = cond | F.isnan(c)
    return cond
