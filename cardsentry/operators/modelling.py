"""Training, scoring and inspecting class-weighted boosted-tree fraud models.

Models are Spark ML pipelines: ``FraudFeatures`` (derived inputs), bins for numbers, string
indexers and one-hot encoders fitted on training rows only, a vector assembler and
boosted trees grown with distributed split statistics.  Class balance enters through a weight column.  Rows that repeat (a sample drawn with
replacement) are collapsed to one row with a multiplicity, which then multiplies the
weight; the trees see the same weighted statistics as with the copies, without moving
them.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import evaluation as E
from cardsentry.operators.binning import cut_points
from cardsentry.operators.boosting import BoostedTrees, Training, boost_together
from cardsentry.operators.features import (FEATURE_SETS, FeatureSet, FraudFeatures, assembled, derive_features,
                                           encoder_stages, feature_names, null_inputs)
from cardsentry.operators.ranking import running_totals, seeded_hash


# Bumped whenever derived inputs, encoders or the training procedure change, so saved
# models from older code are never picked up as current.
MODEL_CODE_VERSION = 4


@dataclass(frozen=True)
class BoostConfig:
    """Boosted-tree settings.  ``weights`` is ``balanced`` (n / (2 x class rows)) or
    ``positive`` (frauds weighted normals / frauds).  ``max_bins`` counts the bins of a numeric
    input, that for missing values included.  ``keep_missing`` fits and scores rows with a
    missing input as well."""
    feature_set: str = "merchant"
    weights: str = "balanced"
    max_iter: int = 300
    step_size: float = 0.05
    max_depth: int = 5
    max_bins: int = 64
    keep_missing: bool = False
    seed: int = 42

    def key(self) -> str:
        """Identifies a fitted model in a model folder: the settings, plus the version of
        the feature and training code that produced it."""
        body = json.dumps({**self.__dict__, "code": MODEL_CODE_VERSION}, sort_keys=True)
        return hashlib.sha1(body.encode()).hexdigest()[:12]


CHAMPION = BoostConfig(feature_set="explore", weights="balanced", max_depth=5)
CHALLENGER = BoostConfig(feature_set="explore", weights="positive", max_depth=6)
FRAUD_PIPELINE = BoostConfig(feature_set="merchant", weights="balanced", max_depth=5)
SERVING_MODEL = BoostConfig(feature_set="serving", weights="balanced", max_depth=5)


def collapse_copies(rows: DataFrame, label: str = "is_fraud") -> DataFrame:
    """One row per distinct row content with ``_mult``, its number of copies."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_mult"))


def split_copies(collapsed: DataFrame, key_cols: Sequence[str], test_size: float = 0.2, seed: int = 42,
                 label: str = "is_fraud") -> DataFrame:
    """Stratified split counted in rows: contents are put in a seeded order within each
    class, and the first round(test_size x class rows) rows of that order are test.
    Adds ``_test`` and ``_train`` (copies of the row on each side)."""
    keyed = collapsed.withColumn("_h", seeded_hash(seed, *key_cols))
    cum = running_totals(keyed, ["_h", *key_cols], ["_mult"], [label], bucket=F.shiftright(F.col("_h"), 48))
    n_test = F.round(F.lit(str(test_size)).cast("decimal(12,8)") * F.col("total__mult"), 0).cast("bigint")
    start = F.col("cum__mult") - F.col("_mult")
    test = F.greatest(F.lit(0), F.least(F.col("_mult"), n_test - start))
    return (cum.withColumn("_test", test.cast("bigint"))
            .withColumn("_train", (F.col("_mult") - F.col("_test")).cast("bigint"))
            .drop("_h", "cum__mult", "total__mult"))


def class_counts(rows: DataFrame, mult: str | None = None, label: str = "is_fraud") -> dict[int, int]:
    """Rows per class (copies included), brought to the driver: one number per class."""
    n_expr = F.sum(mult) if mult else F.count(F.lit(1))
    return {int(r[label]): int(r["n"]) for r in rows.groupBy(label).agg(n_expr.alias("n")).collect()}


def class_weights(rows: DataFrame, how: str, mult: str | None = None, label: str = "is_fraud",
                  counts: dict[int, int] | None = None) -> dict[int, float]:
    """Per-class training weight from class sizes (counted in rows, copies included)."""
    counts = counts if counts is not None else class_counts(rows, mult, label)
    if len(counts) < 2 or min(counts.values()) == 0:
        raise ValueError("training needs rows of both classes")
    if how == "balanced":
        total = sum(counts.values())
        return {c: total / (2.0 * n) for c, n in counts.items()}
    if how == "positive":
        normals = sum(n for c, n in counts.items() if c != 1)
        return {c: (normals / counts[1] if c == 1 else 1.0) for c in counts}
    raise ValueError(f"unknown weighting {how!r}")


def weight_column(weights: dict[int, float], label: str = "is_fraud", mult: str | None = None):
    w = F.lit(None).cast("double")
    for c, v in weights.items():
        w = F.when(F.col(label) == c, F.lit(float(v))).otherwise(w)
    return w * F.col(mult).cast("double") if mult else w


def usable_rows(rows: DataFrame, fs: FeatureSet) -> DataFrame:
    """Rows whose model inputs are all present."""
    return derive_features(rows).where(~null_inputs(fs))


# Rows of a training set that one task handles in each round of boosting: as many as it takes to
# be worth a task, and more where the session has no cores left, up to a limit for its memory.
ROWS_PER_PARTITION = 50_000
MOST_ROWS_PER_PARTITION = 1_000_000


def _prepared(kept: ExitStack, rows: DataFrame, cfg: BoostConfig, label: str = "is_fraud",
              mult: str | None = None) -> tuple[PipelineModel, Training]:
    """The fitted encoders and what the trees are to learn from; the rows stay persisted as long as ``kept`` is open."""
    fs = FEATURE_SETS[cfg.feature_set]
    base = rows.where(F.col(label).isNotNull())
    counts = class_counts(base, mult, label)
    weights = class_weights(base, cfg.weights, mult, label, counts)
    train = base.select(*[c for c in base.columns if not c.startswith("_") or c == mult],
                        F.col(label).cast("double").alias("_label"),
                        weight_column(weights, label, mult).alias("_weight"))
    usable = derive_features(train) if cfg.keep_missing else usable_rows(train, fs)
    n, cores = sum(counts.values()), rows.sparkSession.sparkContext.defaultParallelism
    parts = max(min(-(-n // ROWS_PER_PARTITION), cores), -(-n // MOST_ROWS_PER_PARTITION))
    usable = usable.repartition(parts).persist()
    kept.callback(usable.unpersist)
    cuts = cut_points(usable, fs.numeric, cfg.max_bins - 1, mult)
    encoders = Pipeline(stages=[FraudFeatures(), *encoder_stages(fs, cuts)]).fit(usable)
    sizes = {f"{c}__idx": len(labels) for c, labels in category_labels(encoders, fs).items()}
    return encoders, Training(encoders.transform(usable), [f"{c}__bin" for c in fs.numeric], sizes,
                              cfg.max_iter, cfg.step_size, cfg.max_depth)


def fit(rows: DataFrame, cfg: BoostConfig, label: str = "is_fraud", mult: str | None = None) -> PipelineModel:
    """Fit the pipeline on labelled rows (``mult`` counts copies of a row).

    Bin borders come from all rows and the trees from exact sums, so the same rows give the same
    model however they arrive.  A larger training set is spread over more tasks.
    """
    return fit_many([(rows, cfg, label, mult)])[0]


def category_labels(model: PipelineModel, fs: FeatureSet) -> dict[str, list[str]]:
    """The values of each categorical input that the encoders know, in order."""
    indexer = [s for s in model.stages if s.__class__.__name__ == "StringIndexerModel"]
    return {c: list(labels) for c, labels in zip(fs.categorical, indexer[0].labelsArray)} if indexer else {}


def fit_many(jobs: Sequence[tuple], max_workers: int = 4) -> list[PipelineModel]:
    """Fit several pipelines at once: encoders side by side from driver threads, and the trees of
    all pipelines in the same Spark jobs.  Each job has the arguments of ``fit``."""
    if not jobs:
        return []
    with ExitStack() as kept:
        with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(jobs)))) as pool:
            encoders, trainings = zip(*pool.map(lambda job: _prepared(kept, *job), jobs))
        return [PipelineModel([*e.stages, trees]) for e, trees in zip(encoders, boost_together(trainings))]


def fraud_probability(df: DataFrame) -> DataFrame:
    return df.withColumn("risk_score", F.col("probability"))


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ("txn_id",)) -> DataFrame:
    """Fraud probability and 0/1 prediction (probability above 0.5) per row."""
    scored = fraud_probability(model.transform(rows))
    return scored.select(*keep, "risk_score",
                         F.when(F.col("risk_score") > 0.5, 1).otherwise(0).alias("prediction"))


def model_inputs(model: PipelineModel) -> FeatureSet:
    """The feature set a fitted pipeline was built for, read from its assembler."""
    assembler = [s for s in model.stages if s.__class__.__name__ == "VectorAssembler"][0]
    cols = assembler.getInputCols()
    for fs in FEATURE_SETS.values():
        if cols == assembled(fs):
            return fs
    raise ValueError(f"unknown model inputs {cols}")


def scorable(model: PipelineModel, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those the model can score and those with a null input."""
    fs = model_inputs(model)
    derived = derive_features(rows)
    bad = null_inputs(fs)
    return derived.where(~bad), derived.where(bad)


def evaluate(scored: DataFrame, mult: str | None = None, label: str = "is_fraud") -> dict:
    """Exact AUC and fraud precision/recall at 0.5, counting copies by ``mult``."""
    auc = E.roc_auc(scored, score="risk_score", label=label, count_col=mult).first()
    counts = E.confusion_counts(scored, 0.5, score="risk_score", label=label, count_col=mult).first()
    tp, fp, fn = counts["tp"], counts["fp"], counts["fn"]
    return {
        "auc": auc["auc"],
        "fraud_precision": tp / (tp + fp) if tp + fp else 0.0,
        "fraud_recall": tp / (tp + fn) if tp + fn else 0.0,
        "tn": counts["tn"], "fp": fp, "fn": fn, "tp": tp,
    }


def saved_trees(model: PipelineModel, model_path: str) -> BoostedTrees:
    """The trees of a saved pipeline, its last stage."""
    n = len(model.stages)
    return BoostedTrees.load(f"{model_path.rstrip('/')}/stages/{str(n - 1).zfill(len(str(n)))}_{model.stages[-1].uid}")


def feature_importance(spark: SparkSession, model: PipelineModel, model_path: str, k: int = 15) -> DataFrame:
    """The k most used inputs by number of tree splits, with their share of the
    model's total gain.  ``model_path`` is where ``model`` is saved."""
    fs = model_inputs(model)
    labels = category_labels(model, fs)
    names = feature_names(fs, labels)
    # Where each input begins in the feature vector; a category has a slot for every value.
    starts = list(accumulate([1] * len(fs.numeric) + [len(labels[c]) for c in fs.categorical], initial=0))
    splits = [(names[starts[i] + (value if i >= len(fs.numeric) else 0)], gain) for i, value, gain in saved_trees(model, model_path).splits()]
    used = spark.createDataFrame(splits, "feature string, gain double").groupBy("feature").agg(
        F.count(F.lit(1)).alias("splits"), (F.sum("gain") / sum(gain for _, gain in splits)).alias("gain"))
    return used.orderBy(F.desc("splits"), F.asc("feature")).limit(k)
