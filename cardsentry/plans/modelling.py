"""Modelling jobs: the modelling sample, model inputs, training, scoring and model checks.

Fitted models are kept in a model folder under the session's shared checkpoint folder,
named after the input folder and the training settings, so jobs that need the same
model (scoring, importance, alert lists) load it instead of training it again.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions import parsing as P
from cardsentry.functions.scores import round_half_up
from cardsentry.operators import cleaning as C
from cardsentry.operators import modelling as M
from cardsentry.operators import sampling as SA
from cardsentry.operators import scoring as S
from cardsentry.operators.features import derive_features
from cardsentry.operators.ranking import materialize
from cardsentry.plans.history import HISTORY_COLUMNS, with_history
from cardsentry.session import fresh_work_dir, work_dir
from cardsentry.sources import files
from cardsentry.sources.models import load_model, load_or_train, model_exists, save_model
from cardsentry.sources.tables import read_card_feed, read_modelling_table
from cardsentry.plans.sql_common import with_clean

SAMPLE_COLUMNS = ["user_id", "card", "year", "month", "day", "time", "amount", "use_chip", "merchant_name",
                  "merchant_city", "merchant_state", "zip", "mcc", "errors", "is_fraud", "hour"]
MODEL_COLUMNS = ["txn_id", "user_id", "card", "year", "month", "day", "hour", "amount", "use_chip",
                 "merchant_name", "mcc", "errors", "is_fraud"]


# ---- inputs ------------------------------------------------------------------------------

def modelling_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported modelling sample with its label as 0/1."""
    return _labelled(read_modelling_table(spark, data_dir))


def _labelled(sample: DataFrame) -> DataFrame:
    return sample.withColumn("is_fraud", F.when(F.col("is_fraud") == 1, 1).otherwise(0))


def read_modelling_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported modelling sample as typed rows with the three flags."""
    df = modelling_sample(spark, data_dir)
    errors = P.clean_errors("errors")
    return df.select(
        "user_id", "card", "year", "month", "day", "time", "amount", "use_chip", "merchant_name",
        "merchant_city", "merchant_state", "zip", "mcc", errors.alias("errors"), "is_fraud", "hour",
        P.flag_online("use_chip").alias("is_online"), P.flag_error(errors).alias("has_error"),
        P.flag_night("hour", "late").alias("is_night"))


READ_MODELLING_SAMPLE_SQL = """
SELECT user_id, card, year, month, day, time, amount, use_chip, merchant_name, merchant_city, merchant_state,
       zip, mcc, CASE WHEN trim(errors) = '' OR errors = 'None' THEN NULL ELSE errors END AS errors,
       CASE WHEN is_fraud = 1 THEN 1 ELSE 0 END AS is_fraud, hour,
       CASE WHEN use_chip = 'Online Transaction' THEN 1 ELSE 0 END AS is_online,
       CASE WHEN errors IS NULL OR trim(errors) = '' OR errors = 'None' THEN 0 ELSE 1 END AS has_error,
       CASE WHEN hour >= 22 OR hour <= 5 THEN 1 ELSE 0 END AS is_night
FROM fraud_sample
"""


def study_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean study-period rows with amount and hour, carrying the model's raw inputs."""
    clean = C.clean_transactions(read_card_feed(spark, data_dir), MODEL_COLUMNS)
    return C.modelling_rows(clean)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs and label of every study-period transaction with amount and hour."""
    rows = derive_features(study_model_rows(spark, data_dir))
    return rows.select(
        "txn_id", "user_id", "card", "year", "month", "day", "hour", "amount", "mcc", "is_online",
        "has_error", "is_night", "merchant_id", "use_chip", F.col("errors_cat").alias("errors"),
        "merchant_name", F.col("is_fraud").alias("label"))


FEATURE_TABLE_SQL = with_clean("""
SELECT txn_id, user_id, card, year, month, day, hour, amount::DOUBLE AS amount, mcc, is_online, has_error,
       is_night, TRY_CAST(merchant_name AS BIGINT) AS merchant_id, use_chip, coalesce(errors, 'None') AS errors,
       merchant_name, is_fraud AS label
FROM study WHERE amount IS NOT NULL AND hour IS NOT NULL
""")


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel and errors replaced by one 0/1 column per distinct value (every level)."""
    clean = C.clean_transactions(read_card_feed(spark, data_dir))
    return one_hot(clean, ["use_chip", "errors"])


def one_hot(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each column by ``<column>_<value>`` indicators, one per distinct value.

    The vocabulary (distinct values) is the only thing
    brought to the driver; the indicators are then one projection.  A null value gets
    its own ``<column>_null`` indicator, as every level is kept.
    """
    indicators = []
    for c in cols:
        levels = [r[0] for r in df.select(c).distinct().collect()]
        for v in sorted(levels, key=lambda x: (x is None, x)):
            name = f"{c}_{'null' if v is None else v}"
            cond = F.col(c).isNull() if v is None else (F.col(c) == v)
            indicators.append(F.when(cond, 1).otherwise(0).alias(name))
    keep = [x for x in df.columns if x not in cols]
    return df.select(*keep, *indicators)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel and errors slots of study transactions under encoders fitted on the
    modelling sample; unseen values have no slot."""
    from pyspark.ml.feature import StringIndexer
    sample = derive_features(modelling_sample(spark, data_dir))
    indexer = StringIndexer(inputCols=["use_chip", "errors_cat"], outputCols=["_u", "_e"],
                            handleInvalid="keep", stringOrderType="alphabetAsc").fit(sample)
    sizes = [len(labels) for labels in indexer.labelsArray]
    rows = derive_features(C.study_rows(C.clean_transactions(read_card_feed(spark, data_dir),
                                                              ["year", "use_chip", "errors"])))
    out = indexer.transform(rows)

    def slot(c, size):
        return F.when(F.col(c) < size, F.col(c).cast("int"))
    return out.select("txn_id", slot("_u", sizes[0]).alias("use_chip_slot"), slot("_e", sizes[1]).alias("errors_slot"),
                      F.lit(sizes[0]).alias("use_chip_size"), F.lit(sizes[1]).alias("errors_size"))


ENCODE_CATEGORIES_SQL = with_clean("""
, vu AS (SELECT use_chip AS v, row_number() OVER (ORDER BY use_chip) - 1 AS slot
         FROM (SELECT DISTINCT use_chip FROM fraud_sample WHERE use_chip IS NOT NULL)),
ve AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS slot FROM (
         SELECT DISTINCT CASE WHEN errors IS NULL OR trim(errors) = '' OR errors = 'None' THEN 'None' ELSE errors END AS v
         FROM fraud_sample))
SELECT s.txn_id, vu.slot::INTEGER AS use_chip_slot, ve.slot::INTEGER AS errors_slot,
       (SELECT count(*) FROM vu)::INTEGER AS use_chip_size, (SELECT count(*) FROM ve)::INTEGER AS errors_size
FROM study s LEFT JOIN vu ON vu.v = s.use_chip LEFT JOIN ve ON ve.v = coalesce(s.errors, 'None')
""")


def build_modelling_sample(spark: SparkSession, data_dir: str, n_normal: int = 200_000, seed: int = 42,
                           out_dir: str | None = None) -> DataFrame:
    """Every 2015-2019 fraud plus ``n_normal`` normal rows drawn with replacement,
    shuffled, filled with the export defaults and written as headed CSV; returns the
    rows read back from that file."""
    rows = modelling_source_rows(spark, data_dir)
    sample = SA.rebalance(rows, n_normal, seed)
    out_dir = out_dir or fresh_work_dir(spark, "modelling-sample")
    files.write_sample_csv(sample, out_dir)
    return files.read_sample_csv(spark, out_dir)


def modelling_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean study rows with amount and hour, after the export defaults."""
    clean = C.clean_transactions(read_card_feed(spark, data_dir))
    rows = C.modelling_rows(clean)
    return rows.select(
        "txn_id", "user_id", "card", "year", "month", "day", "time", F.col("amount").cast("double").alias("amount"),
        "use_chip", "merchant_name", "merchant_city",
        F.coalesce("merchant_state", F.lit("Online")).alias("merchant_state"),
        F.coalesce("zip", F.lit(0)).alias("zip"), "mcc",
        F.coalesce("errors", F.lit(P.NO_ERROR_TEXT)).alias("errors"), "is_fraud", "hour")


# ---- model store ---------------------------------------------------------------------------

def fingerprint(df: DataFrame) -> str:
    """A checksum of a table's rows in any order, so that changed data gets models of its own."""
    rows = F.xxhash64(*df.columns).cast("decimal(38,0)")
    return "{}-{}".format(*df.agg(F.count("*"), F.sum(rows)).first())


def model_path(spark: SparkSession, name: str, content: str, cfg: M.BoostConfig) -> str:
    """Where the model for the settings at hand is kept, given its input's ``fingerprint``."""
    tag = hashlib.sha1(f"{content}|{cfg.key()}".encode()).hexdigest()[:16]
    return work_dir(spark, "models", f"{name}-{tag}")


def _train_on_sample(sample: DataFrame, cfg: M.BoostConfig) -> tuple[PipelineModel, dict]:
    """Fit on a modelling sample: copies collapsed, split 80/20 by row within class."""
    collapsed = M.collapse_copies(sample.select(*SAMPLE_COLUMNS))
    split = M.split_copies(collapsed, SAMPLE_COLUMNS, 0.2, cfg.seed).persist()
    try:
        train = split.where(F.col("_train") > 0)
        model = M.fit(train, cfg, mult="_train")
        test = split.where(F.col("_test") > 0)
        usable, _ = M.scorable(model, test)
        scored = M.fraud_probability(model.transform(usable))
        metrics = M.evaluate(scored, mult="_test")
        sizes = split.agg(F.sum("_train").alias("n_train"), F.sum("_test").alias("n_test")).first()
        metrics.update(n_train=int(sizes["n_train"]), n_test=int(sizes["n_test"]))
    finally:
        split.unpersist()
    return model, metrics


def kept_fit(spark: SparkSession, sample: DataFrame, cfg: M.BoostConfig, path: str) -> tuple[PipelineModel, str, dict]:
    """Load the model at ``path``, or fit it on a modelling sample and save it there.

    Test metrics are saved beside the model, so a job that loads it can still report them.
    """
    def train():
        model, info = _train_on_sample(sample, cfg)
        spark.createDataFrame([tuple(info.get(k) for k in METRIC_KEYS)],
                              "n_train bigint, n_test bigint, auc double, fraud_precision double, "
                              "fraud_recall double").write.mode("overwrite").parquet(path + "_metrics")
        return model, info

    model, action, info = load_or_train(spark, path, train)
    if action == "loaded" and model_exists(spark, path + "_metrics/_SUCCESS"):
        row = spark.read.parquet(path + "_metrics").first()
        info = {k: row[k] for k in METRIC_KEYS}
    return model, action, info


def _metrics_row(spark: SparkSession, info: dict) -> DataFrame:
    return spark.createDataFrame(
        [(info.get("n_train"), info.get("n_test"), info.get("auc"), info.get("fraud_precision"),
          info.get("fraud_recall"))],
        "n_train bigint, n_test bigint, auc_test double, fraud_precision double, fraud_recall double")


METRIC_KEYS = ("n_train", "n_test", "auc", "fraud_precision", "fraud_recall")


SAMPLE_MODELS = {"fraud": M.FRAUD_PIPELINE, "serving": M.SERVING_MODEL}
FEED_MODELS = {"champion": M.CHAMPION, "challenger": M.CHALLENGER}


def _sample_model(spark: SparkSession, data_dir: str, name: str, path: str | None = None):
    """Load or train one model on the modelling sample; the other is left to the jobs that need it."""
    cfg = SAMPLE_MODELS[name]
    path = path or model_path(spark, name, fingerprint(read_modelling_table(spark, data_dir)), cfg)
    return *kept_fit(spark, modelling_sample(spark, data_dir), cfg, path), path


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fraud pipeline (merchant feature set) on the modelling sample, report
    test metrics and save it with its preprocessing (once per input and settings)."""
    _, _, info, _ = _sample_model(spark, data_dir, "fraud")
    return _metrics_row(spark, info)


def retrain_from_file(spark: SparkSession, path: str, cfg: M.BoostConfig = M.FRAUD_PIPELINE) -> DataFrame:
    """Train the fraud pipeline from an exported CSV alone, save it and report on it.

    Headers that are equal once normalised are refused, and so is a file that lacks a column.
    The model belongs to the file's content: a changed file at the same path gives a new model,
    and an unchanged one is not trained again.
    """
    sample = _labelled(files.read_sample_csv(spark, path, SAMPLE_COLUMNS))
    _, _, info = kept_fit(spark, sample, cfg, model_path(spark, "export", fingerprint(sample), cfg))
    fraud = F.col("is_fraud") == 1
    sizes = sample.agg(F.count_if(fraud).alias("n_fraud"), F.count_if(~fraud).alias("n_normal"))
    return sizes.join(_metrics_row(spark, info))


def retrain_from_export(spark: SparkSession, data_dir: str, n_normal: int = 200_000, out_dir: str | None = None) -> DataFrame:
    """Draw a new modelling sample from the card feed, export it as CSV and retrain from that file."""
    out_dir = out_dir or fresh_work_dir(spark, "modelling-sample")
    build_modelling_sample(spark, data_dir, n_normal, out_dir=out_dir)
    return retrain_from_file(spark, out_dir)


def train_serving_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the scoring service's model (serving feature set) and save it."""
    _, _, info, _ = _sample_model(spark, data_dir, "serving")
    return _metrics_row(spark, info)


def fraud_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved fraud pipeline, trained once if missing."""
    return _sample_model(spark, data_dir, "fraud")[0]


def serving_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, str]:
    """The saved serving model and its folder, trained once if missing."""
    model, _, _, path = _sample_model(spark, data_dir, "serving")
    return model, path


def load_or_train_model(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Start the scoring service: load the model at ``path`` (by default the shared
    serving model) or train and save it once."""
    _, action, info, _ = _sample_model(spark, data_dir, "serving", path)
    return spark.createDataFrame([(action, info.get("auc") if action == "trained" else None)],
                                 "action string, auc_test double")


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the serving model to a new folder, reload it, and score study rows with both."""
    model, _ = serving_model(spark, data_dir)
    path = fresh_work_dir(spark, "reloaded-model")
    save_model(model, path)
    reloaded = load_model(path)
    rows, _ = M.scorable(model, study_model_rows(spark, data_dir))
    before = M.score(model, rows).select("txn_id", F.col("risk_score").alias("score_before"))
    after = M.score(reloaded, rows).select("txn_id", F.col("risk_score").alias("score_after"))
    return before.join(after, "txn_id")


def scorable_or_quarantined(spark: SparkSession, model: PipelineModel, rows: DataFrame, quarantine_dir: str) -> DataFrame:
    """The rows a model can score; the others are written to a quarantine table with the
    names of the inputs they lack."""
    good, bad = M.scorable(model, rows)
    lacking = F.array_compact(F.array(*[
        F.when(F.col(c).isNull() | (F.isnan(c) if c == "amount" else F.lit(False)), F.lit(c)) for c in M.model_inputs(model).inputs]))
    bad.select("txn_id", lacking.alias("missing_inputs")).write.mode("append").parquet(quarantine_dir)
    return good


def score_transactions_batch(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Score study transactions with the saved fraud pipeline; those with a missing input go
    to a quarantine table instead."""
    model = fraud_model(spark, data_dir)
    study = C.study_rows(C.clean_transactions(read_card_feed(spark, data_dir), MODEL_COLUMNS))
    quarantine_dir = quarantine_dir or fresh_work_dir(spark, "unscored-transactions")
    return M.score(model, scorable_or_quarantined(spark, model, study, quarantine_dir))


def model_alerts(spark: SparkSession, data_dir: str, cutoff: float = S.ALERT_CUTOFF) -> tuple[PipelineModel, DataFrame]:
    """The saved fraud pipeline and the study transactions it scores at the cutoff or above."""
    model = fraud_model(spark, data_dir)
    clean = C.modelling_rows(C.clean_transactions(read_card_feed(spark, data_dir),
                                                  MODEL_COLUMNS + ["merchant_state"]))
    rows, _ = M.scorable(model, clean)
    return model, M.fraud_probability(model.transform(rows)).where(F.col("risk_score") >= F.lit(cutoff))


def score_and_alert_batch(spark: SparkSession, data_dir: str, cutoff: float = S.ALERT_CUTOFF) -> DataFrame:
    """Score study transactions and write the alert list of scores at the cutoff or above."""
    alerts = model_alerts(spark, data_dir, cutoff)[1].select(
        "txn_id", round_half_up("risk_score", 4).alias("risk_score"), F.lit("FRAUDE").alias("decision"),
        S.status().alias("status"), F.col("amount").cast("decimal(18,2)").alias("amount"), "use_chip",
        "merchant_name", "merchant_state", "hour", "year", "errors")
    out = fresh_work_dir(spark, "alert-list")
    alerts.write.parquet(out)
    return spark.read.parquet(out)


# ---- champion and challenger on the card feed ---------------------------------------------

def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study rows with amount and hour, split 80/20 within class (seed 42)."""
    return SA.stratified_split(study_model_rows(spark, data_dir), 0.2, 42)


def _train_on_split(spark: SparkSession, data_dir: str, cfg: M.BoostConfig):
    train = split_rows(spark, data_dir).where(F.col("split") == "train")
    return M.fit(train, cfg), {}


def feed_model(spark: SparkSession, data_dir: str, name: str) -> tuple[PipelineModel, str]:
    """The champion or challenger fitted on the train split, trained once if missing."""
    cfg = FEED_MODELS[name]
    path = model_path(spark, name, fingerprint(read_card_feed(spark, data_dir)), cfg)
    return load_or_train(spark, path, lambda: _train_on_split(spark, data_dir, cfg))[0], path


def _score_split(spark: SparkSession, data_dir: str, model: PipelineModel, which: str) -> DataFrame:
    rows = split_rows(spark, data_dir).where(F.col("split") == which)
    usable, _ = M.scorable(model, rows)
    return M.fraud_probability(model.transform(usable)).select("txn_id", "is_fraud", "risk_score")


def train_balanced_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion: balanced-weight boosted trees on the explore features; test-split scores."""
    model, _ = feed_model(spark, data_dir, "champion")
    return _score_split(spark, data_dir, model, "test")


def train_challenger_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Challenger: positive-class-weighted deeper trees; test-split scores."""
    model, _ = feed_model(spark, data_dir, "challenger")
    return _score_split(spark, data_dir, model, "test")


def feature_importance(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The champion's most used inputs by number of splits, with their gain share."""
    model, path = feed_model(spark, data_dir, "champion")
    return M.feature_importance(spark, model, path, k)


def overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion AUC on its training rows minus AUC on the test rows."""
    from cardsentry.operators.evaluation import roc_auc
    model, _ = feed_model(spark, data_dir, "champion")
    auc_train = roc_auc(_score_split(spark, data_dir, model, "train")).first()["auc"]
    auc_test = roc_auc(_score_split(spark, data_dir, model, "test")).first()["auc"]
    gap = None if auc_train is None or auc_test is None else auc_train - auc_test
    return spark.createDataFrame([(auc_train, auc_test, gap)], "auc_train double, auc_test double, gap double")


def cross_validate_model(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five-fold cross-validated AUC of the champion configuration (folds refitted in
    parallel), with mean and population standard deviation.  The result is saved beside
    the models and reused by later calls with the same input and settings."""
    path = model_path(spark, f"cv{k}-{seed}", fingerprint(read_card_feed(spark, data_dir)), M.CHAMPION)
    if not model_exists(spark, f"{path}/_SUCCESS"):  # an interrupted save is written again
        rows = _cross_validate(spark, data_dir, k, seed)
        spark.createDataFrame(rows, "fold int, auc double, mean_auc double, std_auc double") \
            .coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy("fold")


def _cross_validate(spark: SparkSession, data_dir: str, k: int, seed: int) -> list[tuple]:
    from cardsentry.operators.evaluation import roc_auc
    train = split_rows(spark, data_dir).where(F.col("split") == "train").drop("split")
    folded = SA.stratified_folds(train, k, seed).persist()
    try:
        jobs = [(folded.where(F.col("fold") != f), M.CHAMPION) for f in range(k)]
        models = M.fit_many(jobs, max_workers=k)
        aucs = []
        for f, model in enumerate(models):
            usable, _ = M.scorable(model, folded.where(F.col("fold") == f))
            aucs.append(roc_auc(M.fraud_probability(model.transform(usable))).first()["auc"])
    finally:
        folded.unpersist()
    defined = [a for a in aucs if a is not None]
    mean = sum(defined) / len(defined) if defined else None
    std = (sum((a - mean) ** 2 for a in defined) / len(defined)) ** 0.5 if defined else None
    return [(f, a, mean, std) for f, a in enumerate(aucs)]


def holdout_model_evaluation(spark: SparkSession, data_dir: str, n_normal: int = 200_000,
                             seed: int = 42) -> DataFrame:
    """The hold-out modelling run: rebalance the study period, split over distinct
    transactions, train the balanced and positive-weighted configurations and report
    both on the same test rows."""
    rows = SA.rebalance(modelling_source_rows(spark, data_dir), n_normal, seed).drop("position")
    collapsed = M.collapse_copies(rows)
    split = SA.stratified_split(collapsed, 0.2, seed).persist()
    try:
        train = split.where(F.col("split") == "train").drop("split")
        test = split.where(F.col("split") == "test").drop("split")
        configs = [("balanced", M.CHAMPION), ("pos_weighted", M.CHALLENGER)]
        models = M.fit_many([(train, cfg, "is_fraud", "_mult") for _, cfg in configs], max_workers=2)
        out = []
        for (name, _), model in zip(configs, models):
            usable, _ = M.scorable(model, test)
            m = M.evaluate(M.fraud_probability(model.transform(usable)), mult="_mult")
            n_test = m["tn"] + m["fp"] + m["fn"] + m["tp"]
            out.append((name, n_test, m["auc"], m["fraud_recall"], m["fraud_precision"],
                        m["tn"], m["fp"], m["fn"], m["tp"]))
    finally:
        split.unpersist()
    return spark.createDataFrame(out, "model string, n_test bigint, auc double, fraud_recall double, "
                                      "fraud_precision double, tn bigint, fp bigint, fn bigint, tp bigint")


# Both see all rows: history is missing where a card is new, and that says something too.
ROW_MODEL = replace(M.CHAMPION, keep_missing=True)
HISTORY_MODEL = replace(ROW_MODEL, feature_set="history")


def _test_figures(model: PipelineModel | None, test: DataFrame) -> tuple:
    """AUC, fraud recall and fraud precision on test rows; three nulls without a model."""
    if model is None:
        return None, None, None
    found = M.evaluate(M.fraud_probability(model.transform(test)))
    return found["auc"], found["fraud_recall"], found["fraud_precision"]


def history_model_evaluation(spark: SparkSession, data_dir: str, test_year: int = 2019,
                             row: M.BoostConfig = ROW_MODEL, history: M.BoostConfig = HISTORY_MODEL) -> DataFrame:
    """Whether card and merchant history improves the champion, tested on the latest year.

    Both models train on the same study rows before ``test_year`` and are tested on that year.
    The first sees the transaction alone, the second also what ``card_history_features`` adds.
    """
    columns = list(dict.fromkeys([*MODEL_COLUMNS, *HISTORY_COLUMNS]))
    clean = materialize(C.clean_transactions(read_card_feed(spark, data_dir), columns))
    rows = materialize(C.modelling_rows(clean).join(with_history(clean).drop("is_fraud"), "txn_id"))
    train, test = rows.where(F.col("year") < test_year), rows.where(F.col("year") == test_year)
    models = M.fit_many([(train, row), (train, history)])
    sizes = train.count(), test.count()
    found = [(name, *sizes, *_test_figures(model, test)) for name, model in zip(("row", "row_and_history"), models)]
    return spark.createDataFrame(found, "model string, n_train bigint, n_test bigint, auc double, fraud_recall double, fraud_precision double")


def retraining_backtest(spark: SparkSession, data_dir: str, cfg: M.BoostConfig = ROW_MODEL) -> DataFrame:
    """How fast the champion ages: each year scored by a model trained once, on the first study
    year, and by one retrained on all study years before it.

    A year without rows has no result, and without both classes to train on there are no figures.
    """
    rows = materialize(study_model_rows(spark, data_dir))
    sizes = {r["year"]: r for r in rows.groupBy("year").agg(F.count("*").alias("n"), F.sum("is_fraud").alias("frauds")).collect()}
    first, last = C.STUDY_YEARS
    known = {end: [sizes[y] for y in range(first, end + 1) if y in sizes] for end in range(first, last)}
    ready = [end for end, years in known.items() if 0 < sum(r["frauds"] for r in years) < sum(r["n"] for r in years)]
    models = dict(zip(ready, M.fit_many([(rows.where(F.col("year") <= end), cfg) for end in ready])))
    found = []
    for year in range(first + 1, last + 1):
        if year in sizes:
            for policy, end in (("once", first), ("yearly", year - 1)):
                figures = _test_figures(models.get(end), rows.where(F.col("year") == year))
                found.append((year, policy, sum(r["n"] for r in known[end]), sizes[year]["n"], *figures))
    return spark.createDataFrame(found, "test_year int, policy string, n_train bigint, n_test bigint, auc double, "
                                        "fraud_recall double, fraud_precision double")


def backfill_missing_scores(spark: SparkSession, data_dir: str, log_dir: str | None = None,
                            store: str | None = None) -> DataFrame:
    """Score ingested 2015+ transactions that have no current champion score, appending
    to a score log; a rerun appends nothing twice.  Returns the rows this log holds."""
    from cardsentry.plans.ingest import ingest_card_feed
    from cardsentry.sources.incremental import append_scores
    from cardsentry.sources.tables import read_score_log
    model = fraud_model(spark, data_dir)
    clean = ingest_card_feed(spark, data_dir, store).where(F.col("year") >= 2015)
    scored_now = S.latest_scores(read_score_log(spark, data_dir), S.CHAMPION).select("txn_id")
    eligible = clean.join(scored_now, "txn_id", "left_anti")
    log_dir = log_dir or fresh_work_dir(spark, "score-log")
    usable = scorable_or_quarantined(spark, model, eligible, f"{log_dir.rstrip('/')}-unscored")
    append_scores(spark, M.score(model, usable), log_dir, S.CHAMPION)
    return spark.read.parquet(log_dir).select("txn_id", "model_name", "risk_score", "prediction")

