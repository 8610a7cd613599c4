"""Model stages on small generated rows: encoders, weights, training, saving and scoring.

Fits here use few boosting rounds to keep the suite quick; the jobs use the full settings.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from cardsentry.operators import modelling as M
from cardsentry.operators.binning import binning_stages, cut_points, value_step
from cardsentry.operators.features import FEATURE_SETS, derive_features, encoder_stages
from cardsentry.operators.evaluation import roc_auc
from cardsentry.plans import modelling
from cardsentry.sources import files
from cardsentry.sources.schemas import CARD_FEED
from cardsentry.sources.models import load_model, load_or_train, save_model

QUICK = dataclasses.replace(M.SERVING_MODEL, max_iter=5, max_bins=32)


def _sample(spark, n=400, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        online = rnd.random() < 0.3
        err = rnd.choice([None, "", "None", "Bad CVV", "Bad PIN"])
        fraud = int(online and err == "Bad CVV" or rnd.random() < 0.03)
        rows.append((i, round(rnd.uniform(-50, 500), 2), rnd.randint(0, 23), rnd.randint(2015, 2019),
                     rnd.randint(1, 12), rnd.randint(1, 28),
                     "Online Transaction" if online else rnd.choice(["Chip Transaction", "Swipe Transaction"]),
                     err, fraud))
    return spark.createDataFrame(rows, "txn_id long, amount double, hour int, year int, month int, day int, "
                                       "use_chip string, errors string, is_fraud int")


def test_unseen_category_encodes_as_zeros(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.functions import vector_to_array
    fs = dataclasses.replace(FEATURE_SETS["serving"], numeric=("amount",), categorical=("use_chip",))
    train = spark.createDataFrame([(1.0, "a"), (2.0, "b")], "amount double, use_chip string")
    model = Pipeline(stages=encoder_stages(fs, {"amount": [1.5, 2.5]})).fit(train)
    rows = model.transform(spark.createDataFrame([(3.0, "z"), (4.0, "a")], "amount double, use_chip string"))
    got = [list(r[0]) for r in rows.select(vector_to_array("features")).collect()]
    assert got == [[2.0, 0.0, 0.0], [2.0, 1.0, 0.0]]


def test_flags_match_between_training_and_serving(spark):
    df = spark.createDataFrame([("", 23), (None, 5), ("None", 6), ("Bad PIN", 12)], "errors string, hour int")
    got = [(r.errors_cat, r.has_error, r.is_night) for r in derive_features(df).collect()]
    assert got == [("None", 0, 1), ("None", 0, 1), ("None", 0, 0), ("Bad PIN", 1, 0)]


def test_single_class_is_refused(spark):
    rows = _sample(spark).where("is_fraud = 0")
    with pytest.raises(ValueError):
        M.fit(rows, QUICK)


def test_fit_score_save_reload(spark):
    rows = _sample(spark)
    model = M.fit(rows, QUICK)
    scored = M.score(model, derive_features(rows))
    assert scored.where((F.col("risk_score") < 0) | (F.col("risk_score") > 1)).count() == 0
    assert roc_auc(scored.join(rows.select("txn_id", "is_fraud"), "txn_id")).first().auc > 0.7
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    save_model(model, path)
    again = M.score(load_model(path), rows)
    a = {r.txn_id: r.risk_score for r in scored.collect()}
    b = {r.txn_id: r.risk_score for r in again.collect()}
    assert a == b


def test_load_or_train_trains_once_and_refuses_damage(spark):
    root = tempfile.mkdtemp(prefix="store-")
    rows = _sample(spark)
    calls = []

    def train():
        calls.append(1)
        return M.fit(rows, QUICK), {"auc": 0.9}
    _, first, _ = load_or_train(spark, f"{root}/m", train)
    _, second, _ = load_or_train(spark, f"{root}/m", train)
    assert (first, second, len(calls)) == ("trained", "loaded", 1)
    os.makedirs(f"{root}/broken")
    with open(f"{root}/broken/junk", "w") as fh:
        fh.write("not a model")  # made up for the test: a damaged save
    with pytest.raises(RuntimeError):
        load_or_train(spark, f"{root}/broken", train)


def test_copies_weigh_like_rows(spark):
    rows = _sample(spark, 200).drop("txn_id")
    doubled = rows.unionByName(rows)
    collapsed = M.collapse_copies(doubled)
    assert collapsed.agg(F.sum("_mult")).first()[0] == 400
    split = M.split_copies(collapsed, rows.columns, 0.2, 42)
    sizes = split.groupBy("is_fraud").agg(F.sum("_test").alias("t"), F.sum("_mult").alias("n")).collect()
    for r in sizes:
        assert r.t == round(0.2 * r.n + 1e-9)


def test_feature_importance_names_real_inputs(spark):
    rows = _sample(spark)
    model = M.fit(rows, QUICK)
    path = os.path.join(tempfile.mkdtemp(prefix="imp-"), "m")
    save_model(model, path)
    imp = M.feature_importance(spark, model, path).collect()
    assert imp and all(r.splits >= 1 and 0 <= r.gain <= 1 for r in imp)
    known = set(FEATURE_SETS["serving"].numeric)
    assert all(r.feature in known or "=" in r.feature for r in imp)


def test_scores_do_not_depend_on_how_rows_are_dealt_out(spark, monkeypatch):
    rows = _sample(spark, 12_000)
    a = M.score(M.fit(rows.repartition(9, "amount"), QUICK), rows)
    monkeypatch.setattr(M, "ROWS_PER_PARTITION", 2000)  # several tasks instead of one
    b = M.score(M.fit(rows.repartition(2), QUICK), rows)
    both = a.join(b.withColumnRenamed("risk_score", "other"), "txn_id")
    assert both.where(F.abs(F.col("risk_score") - F.col("other")) > 1e-9).count() == 0


def test_bins_hold_even_shares_and_missing_values_stand_apart(spark):
    rnd = random.Random(2)
    values = [rnd.choice([rnd.gauss(0, 1), 1000 * rnd.random(), 5.0, None, float("nan")]) for _ in range(5000)]
    rows = spark.createDataFrame([(v, 1) for v in values], "x double, y int")
    cuts = cut_points(rows, ["x", "y"], 10)
    assert cuts == cut_points(rows.repartition(7), ["x", "y"], 10) and cuts["y"] == []
    steps = [r[0] for r in rows.where("abs(x) < 9999").orderBy("x").select(value_step(F.col("x"))).collect()]
    assert steps == sorted(steps)
    binned = rows
    for stage in binning_stages(cuts):
        binned = stage.transform(binned)
    sizes = {r["x__bin"]: (r["n"], r["missing"]) for r in binned.groupBy("x__bin").agg(
        F.count("*").alias("n"), F.count_if(F.col("x").isNull() | F.isnan("x")).alias("missing")).collect()}
    missing = sizes.pop(max(sizes))
    assert missing == (sum(v is None or v != v for v in values),) * 2 and all(m == 0 for _, m in sizes.values())
    others = sum(n for n, _ in sizes.values())
    hot = values.count(5.0)  # one value cannot be cut
    assert len(sizes) >= 6 and max(n for n, _ in sizes.values()) <= hot + others / 10


def test_rows_with_missing_inputs_can_be_learned_from(spark):
    # In these made-up rows, fraud shows in a missing hour alone.
    rows = _sample(spark, 600).withColumn("hour", F.when(F.col("is_fraud") == 0, F.col("hour")))
    model = M.fit(rows, dataclasses.replace(QUICK, keep_missing=True))
    scored = M.score(model, rows, keep=("is_fraud",))
    assert scored.count() == 600 and scored.where("prediction <> is_fraud").count() == 0


def _sample_folder(spark, n):
    """A folder with a made-up modelling sample of n rows."""
    folder = tempfile.mkdtemp(prefix="tables-")
    rows = _sample(spark, n).drop("txn_id").withColumns({
        "user_id": F.lit(1), "card": F.lit(0), "time": F.lit("10:00"), "merchant_name": F.lit("7"), "merchant_city": F.lit("X"),
        "merchant_state": F.lit("CA"), "zip": F.lit(1), "mcc": F.lit(5), "errors": F.coalesce("errors", F.lit("None")),
    })
    rows.write.parquet(f"{folder}/fraud_sample.parquet")
    return folder


def _feed_folder(spark, n=3000):
    """A folder with a made-up card feed of five years, in which new merchants are risky."""
    folder, rnd, rows = tempfile.mkdtemp(prefix="feed-"), random.Random(4), []
    for i in range(n):
        merchant, card = rnd.choice([1, 2, 3, 1000 + i]), rnd.randrange(40)
        fraud = merchant > 3 and rnd.random() < 0.5
        rows.append((i, card, 0, 2015 + i % 5, rnd.randint(1, 12), rnd.randint(1, 28), f"{rnd.randint(0, 23)}:05", f"${rnd.randint(1, 900)}.00",
                     "Chip Transaction", str(merchant), ' "Odd",\n\\ Zürich ', None, None, 5411, None, "Yes" if fraud else "No", "f", dt.datetime(2020, 1, 1)))
    schemas_ = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CARD_FEED.fields)
    spark.createDataFrame(rows, schemas_).write.parquet(f"{folder}/card_txns.parquet")
    return folder


def test_retraining_reads_nothing_but_the_exported_file(spark, monkeypatch):
    folder, out = _feed_folder(spark), os.path.join(tempfile.mkdtemp(prefix="export-"), "sample")
    fits = []
    monkeypatch.setattr(modelling, "_train_on_sample", lambda sample, cfg, fit=modelling._train_on_sample: fits.append(1) or fit(sample, cfg))
    # A seed of its own, since models of earlier test runs may still be there.
    new = dataclasses.replace(QUICK, seed=random.SystemRandom().randrange(2**31))
    monkeypatch.setattr(modelling.retrain_from_file, "__defaults__", (new,))
    first = modelling.retrain_from_export(spark, folder, n_normal=500, out_dir=out).first()
    frauds = spark.read.parquet(f"{folder}/card_txns.parquet").where("is_fraud = 'Yes'").count()
    assert (first.n_fraud, first.n_normal) == (frauds, 500) and first.n_test == int(0.2 * frauds + 0.5) + 100
    assert first.n_train + first.n_test == frauds + 500 and 0 <= first.auc_test <= 1
    assert {r[0] for r in files.read_sample_csv(spark, out).select("merchant_city").distinct().collect()} == {' "Odd",\n\\ Zürich '}
    assert modelling.retrain_from_file(spark, out).first() == first and len(fits) == 1  # nothing has changed
    files.read_sample_csv(spark, out).where("position % 2 = 0").write.parquet(f"{out}-half")
    changed = f"{out}-changed"
    files.write_sample_csv(spark.read.parquet(f"{out}-half"), changed)
    assert modelling.retrain_from_file(spark, changed).first().n_train < first.n_train and len(fits) == 2


def test_colliding_and_missing_headers_are_refused(spark):
    folder = tempfile.mkdtemp(prefix="headers-")
    for name, header in (("twice", "Year,Is Fraud?,Is Fraud"), ("same", "Year,Year"), ("short", "Year,Month")):
        os.makedirs(f"{folder}/{name}")
        with open(f"{folder}/{name}/part.csv", "w") as fh:
            fh.write(f"{header}\n1,2,3\n")  # made up for the test
    for name, reason in (("twice", "normalise"), ("same", "normalise"), ("short", "lacks columns")):
        with pytest.raises(ValueError, match=reason):
            modelling.retrain_from_file(spark, f"{folder}/{name}")
    rows = spark.read.parquet(f"{_sample_folder(spark, 50)}/fraud_sample.parquet")
    rows.withColumn("is_fraud?", F.lit(0)).write.parquet(f"{folder}/fraud_sample.parquet")
    with pytest.raises(ValueError, match="normalise"):
        modelling.train_fraud_model(spark, folder)


def test_history_is_tested_on_the_latest_year_and_helps_where_it_matters(spark):
    folder = _feed_folder(spark)
    quick = [dataclasses.replace(cfg, max_iter=8) for cfg in (modelling.ROW_MODEL, modelling.HISTORY_MODEL)]
    row, history = modelling.history_model_evaluation(spark, folder, 2019, *quick).collect()
    assert (row.model, history.model) == ("row", "row_and_history")
    assert (row.n_train, row.n_test) == (history.n_train, history.n_test) == (2400, 600)
    assert history.auc > 0.7 and all(0 <= x <= 1 for r in (row, history) for x in r[3:])
    short = dataclasses.replace(quick[0], max_iter=2)
    aged = {(r.test_year, r.policy): r for r in modelling.retraining_backtest(spark, folder, short).collect()}
    assert len(aged) == 8 and aged[2016, "once"][2:] == aged[2016, "yearly"][2:]
    assert aged[2019, "once"].n_train == 600 and aged[2019, "yearly"].n_train == 2400 and aged[2019, "yearly"].n_test == 600


def test_changed_data_gets_a_model_of_its_own(spark, monkeypatch):
    monkeypatch.setattr(modelling.M, "SERVING_MODEL", QUICK)
    monkeypatch.setattr(modelling, "SAMPLE_MODELS", {"serving": QUICK})
    small, large = _sample_folder(spark, 300), _sample_folder(spark, 500)
    first = modelling.train_serving_model(spark, small).first()
    assert first.n_train + first.n_test == 300
    spark.read.parquet(f"{large}/fraud_sample.parquet").write.mode("overwrite").parquet(f"{small}/fraud_sample.parquet")
    second = modelling.train_serving_model(spark, small).first()
    assert second.n_train + second.n_test == 500
    # A model saved without metrics is loaded as it is.
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    save_model(modelling.serving_model(spark, small)[0], path)
    assert modelling.load_or_train_model(spark, small, path).first().action == "loaded"


def test_rows_with_missing_inputs_are_quarantined(spark):
    rows = _sample(spark, 300)
    model = M.fit(rows, QUICK)
    odd = rows.limit(20).withColumn("amount", F.when(F.col("txn_id") == 3, None).when(F.col("txn_id") == 4, float("nan")).otherwise(F.col("amount")))
    out = os.path.join(tempfile.mkdtemp(prefix="quarantine-"), "q")
    good = modelling.scorable_or_quarantined(spark, model, odd, out)
    assert M.score(model, good).count() == 18
    assert sorted((r.txn_id, r.missing_inputs) for r in spark.read.parquet(out).collect()) == [(3, ["amount"]), (4, ["amount"])]


def test_a_job_trains_the_model_it_needs_and_no_other(spark, monkeypatch):
    fitted, fit, models = [], M.fit, tempfile.mkdtemp(prefix="models-")
    monkeypatch.setattr(modelling, "work_dir", lambda spark, *parts: os.path.join(models, *parts))  # none is saved there yet
    monkeypatch.setattr(modelling, "SAMPLE_MODELS", {"fraud": dataclasses.replace(QUICK, seed=1), "serving": QUICK})
    monkeypatch.setattr(modelling, "FEED_MODELS", {"champion": QUICK, "challenger": dataclasses.replace(QUICK, seed=1)})
    monkeypatch.setattr(modelling.M, "fit", lambda rows, cfg, **kw: fitted.append(cfg) or fit(rows, cfg, **kw))
    modelling.train_serving_model(spark, _sample_folder(spark, 330))
    modelling.feed_model(spark, _feed_folder(spark), "champion")
    assert fitted == [QUICK, QUICK]
