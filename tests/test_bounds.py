"""Bounded and law-based checks for jobs whose output is random or fitted."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk import FEATURE_NAMES
from txrisk.operators import models
from txrisk.plans import screening, simulation, training


def ks(sample, cdf):
    x = np.sort(np.asarray(sample))
    n = len(x)
    f = cdf(x)
    return max(np.max(np.arange(1, n + 1) / n - f), np.max(f - np.arange(0, n) / n))


def test_customer_profile_draws(spark, sf001):
    df = simulation.customer_profiles_draw(spark, sf001).toPandas()
    n = len(df)
    assert df["CUSTOMER_ID"].is_unique
    assert (df["std_amount"] == df["mean_amount"] / 2).all()
    for col, lo, hi in [("x_customer_id", 0, 100), ("y_customer_id", 0, 100),
                        ("mean_amount", 5, 100), ("mean_nb_tx_per_day", 0, 4)]:
        v = df[col]
        assert v.min() >= lo and v.max() < hi
        sigma = (hi - lo) / math.sqrt(12)
        assert abs(v.mean() - (lo + hi) / 2) < 4 * sigma / math.sqrt(n)
        assert ks(v, lambda x: (x - lo) / (hi - lo)) < 1.8 / math.sqrt(n)
    again = simulation.customer_profiles_draw(spark, sf001).repartition(3).toPandas()
    assert again.sort_values("CUSTOMER_ID").reset_index(drop=True).equals(
        df.sort_values("CUSTOMER_ID").reset_index(drop=True))


def test_transaction_expansion_laws(spark, sf001):
    profiles = simulation.enriched_profiles(spark, sf001).toPandas()
    tx = simulation.transactions_expand(spark, sf001).toPandas()
    second = tx["TX_TIME_SECONDS"] - 86400 * tx["TX_TIME_DAYS"]
    assert ((second > 0) & (second < 86400)).all()
    assert tx["TX_TIME_DAYS"].between(0, 6).all()
    assert np.allclose(tx["TX_AMOUNT"] * 100, np.rint(tx["TX_AMOUNT"] * 100))
    lists = {r.CUSTOMER_ID: set(r.available_terminals) for r in profiles.itertuples()}
    assert all(t in lists[c] for c, t in zip(tx["CUSTOMER_ID"], tx["TERMINAL_ID"]))
    rates = profiles.loc[profiles["nb_terminals"] > 0, "mean_nb_tx_per_day"].sum()
    expected = 0.969225 * 7 * rates
    assert abs(len(tx) - expected) < 4 * math.sqrt(expected)
    means = profiles.set_index("CUSTOMER_ID")["mean_amount"]
    share = (tx["TX_AMOUNT"] > 2 * tx["CUSTOMER_ID"].map(means)).mean()
    se = math.sqrt(0.02275 * (1 - 0.02275) / len(tx))
    assert abs(share - 0.02275) < 4 * se


def test_time_columns_law(spark, sf0001):
    df = simulation.time_columns(spark, sf0001).toPandas()
    origin = np.datetime64("2025-05-13T00:00:00")
    days = ((df["TX_DATETIME"].values - origin) // np.timedelta64(1, "D")).astype(int)
    assert (days == df["TX_TIME_DAYS"].values).all()


def test_stratified_sample_bounds(spark, sf001):
    from txrisk.sources.tables import read_table
    full = read_table(spark, sf001, "transactions").distinct()
    n = {r[0]: r[1] for r in full.groupBy("TX_FRAUD").count().collect()}
    kept = training.stratified_sample(spark, sf001)
    got = {r[0]: r[1] for r in kept.groupBy("TX_FRAUD").count().collect()}
    for c, size in n.items():
        assert abs(got[c] - 0.7 * size) <= 4 * math.sqrt(0.21 * size)
    assert kept.exceptAll(full).count() == 0


def test_holdout_law(spark, sf001):
    from txrisk.operators import splits
    from txrisk.sources.tables import read_table
    tx = read_table(spark, sf001, "transactions")
    test = training.holdout_except(spark, sf001)
    train = tx.where(splits.in_train())
    assert train.join(test, "TRANSACTION_ID").count() == 0
    assert train.union(test).distinct().count() == tx.distinct().count()


def test_approx_distinct_bounds(spark, sf001):
    exact = screening.distinct_terminals_exact(spark, sf001).select(
        "CUSTOMER_ID", F.col("distinct_terminals").alias("e")).distinct()
    approx = screening.distinct_terminals_approx(spark, sf001).select(
        "CUSTOMER_ID", F.col("distinct_terminals").alias("a")).distinct()
    both = exact.join(approx, "CUSTOMER_ID").toPandas()
    rel = (both["a"] - both["e"]).abs() / both["e"]
    assert (rel <= 0.15).all() and rel.mean() <= 0.05 and (both["a"] >= 1).all()


def test_bootstrap_bounds(spark, sf001):
    reps = training.bootstrap_f1(spark, sf001).toPandas()
    assert sorted(reps["replicate"]) == list(range(3000))
    model = models.production(training.registry(spark, sf001))
    scored = models.score_batch(training.validation_rows(spark, sf001), model).select(
        "TX_FRAUD", "prediction").toPandas()
    y, p = scored["TX_FRAUD"].to_numpy(), scored["prediction"].to_numpy()

    def f1(yy, pp):
        tp = np.sum((yy == 1) & (pp == 1))
        den = 2 * tp + np.sum((yy == 0) & (pp == 1)) + np.sum((yy == 1) & (pp == 0))
        return 2 * tp / den if den else 0.0

    assert abs(reps["f1"].mean() - f1(y, p)) < 0.005
    rng = np.random.default_rng(7)
    exact = [f1(y[idx], p[idx]) for idx in (rng.integers(0, len(y), len(y)) for _ in range(3000))]
    assert abs(reps["f1"].std(ddof=1) / np.std(exact, ddof=1) - 1) < 0.2


def test_compare_models_follows_from_figures(spark, sf001):
    row = training.compare_models(spark, sf001).first()
    assert row["df"] == 5998
    # The p-value of t with 5998 degrees of freedom, by integrating the density.
    grid = np.linspace(-60, row["t"], 400001) if row["t"] > -60 else None
    if grid is not None:
        dof = row["df"]
        logc = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - 0.5 * math.log(dof * math.pi)
        dens = np.exp(logc - (dof + 1) / 2 * np.log1p(grid ** 2 / dof))
        assert row["p_value"] == pytest.approx(np.trapezoid(dens, grid), abs=1e-6)
    else:
        assert row["p_value"] < 1e-6


def test_difference_interval_is_ordered(spark, sf001):
    row = training.bootstrap_difference_interval(spark, sf001).first()
    assert row["lower"] <= row["mean_gain"] <= row["upper"]
    assert 0.0 <= row["share_positive"] <= 1.0


def test_champion_challenger_rows(spark, sf001):
    rows = {r["role"]: r for r in training.champion_challenger_validation(spark, sf001).collect()}
    c, n = rows["champion"], rows["challenger"]
    t = (c["f1_mean"] - n["f1_mean"]) / math.sqrt((c["f1_sd"] ** 2 + n["f1_sd"] ** 2) / 3000)
    assert c["t"] == pytest.approx(t, abs=1e-6)
    assert c["promoted"] == n["promoted"] == (c["p_value"] < 0.05)


def _gradient(spark, rows, weights, intercept, penalty=0.0):
    margin = F.lit(intercept)
    for i, w in enumerate(weights):
        margin = margin + F.lit(w) * F.col("scaledFeatures")[i]
    sig = 1 / (1 + F.exp(-margin))
    y = F.col("TX_FRAUD").cast("double")
    aggs = [F.sum((sig - y) * F.col("scaledFeatures")[i]) for i in range(7)] + [F.sum(sig - y)]
    g = np.array(rows.agg(*aggs).first(), dtype=float)
    return g + penalty * np.array(list(weights) + [intercept])


def test_unpenalised_fit_is_a_maximum(spark, sf001):
    from txrisk.operators import splits
    coef = {r[0]: r[1] for r in training.train_logistic(spark, sf001).collect()}
    rows, _ = training.training_rows(spark, sf001)
    train = rows.where(splits.in_train())
    g = _gradient(spark, train, [coef[n] for n in FEATURE_NAMES], coef["intercept"])
    assert np.max(np.abs(g)) / train.count() < 1e-4


def test_l2_fit_is_the_minimiser(spark, sf001):
    from txrisk.operators import splits
    coef = {r[0]: r[1] for r in training.train_logistic_l2(spark, sf001).collect()}
    rows, _ = training.feature_table_rows(spark, sf001)
    split = splits.stratified_split_exact(rows, "TX_FRAUD", 0.3)
    train = training.complete(split.where(F.col("split") == "train"))
    w = [coef[n] for n in FEATURE_NAMES]
    g = _gradient(spark, train, w, coef["intercept"])
    assert np.max(np.abs(g + np.array(w + [coef["intercept"]]))) < 1e-5


def test_model_roundtrip_has_no_mismatch(spark, sf001):
    rows = training.model_roundtrip(spark, sf001).collect()
    assert len(rows) == 7 and all(r["mismatches"] == 0 for r in rows)
    assert len({r["rows_scored"] for r in rows}) == 1


def test_weekly_training_registers_and_reports(spark, sf001):
    store = f"{spark.conf.get('spark.checkpoint.dir')}/weekly-test"
    report = training.weekly_training(spark, sf001, store=store).toPandas()
    assert set(report["split"]) == {"train", "test"} and len(report) == 12
    reg = spark.read.parquet(f"{store}/registry")
    new = reg.where("version = 7").first()
    assert new["stage"] == "None" and new["model_name"] == "card_fraud_model"
    assert spark.read.parquet(f"{store}/metrics").where("version = 7").count() == 12
    from pyspark.ml.classification import LogisticRegressionModel
    fitted = LogisticRegressionModel.load(f"{store}/mllib/card_fraud_model/version=7")
    assert list(fitted.coefficients.toArray()) == pytest.approx(list(new["coefficients"]))


def test_incremental_features_are_standardised(spark, sf001):
    df = training.incremental_features(spark, sf001).toPandas()
    arr = np.array([v for v in df["scaledFeatures"] if all(x is not None for x in v)])
    assert np.allclose(arr.mean(axis=0), 0, atol=0.02)
    stds = arr.std(axis=0, ddof=1)
    assert np.all((np.abs(stds - 1) < 0.02) | (stds == 0))


def test_metrics_equal_mllib(spark, sf001):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    scored = training.scored_features(spark, sf001).where(F.col("probability").isNotNull())
    from txrisk.operators import metrics
    ours = {r["metric"]: r["value"] for r in metrics.weighted_metrics(scored).collect()}
    data = scored.select(F.col("TX_FRAUD").cast("double").alias("label"), "prediction")
    for metric in ["accuracy", "weightedPrecision", "weightedRecall", "f1"]:
        mllib = MulticlassClassificationEvaluator(metricName=metric).evaluate(data)
        assert ours[metric] == pytest.approx(mllib, rel=1e-12)


def test_registry_scoring_equals_mllib_transform(spark, sf001):
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from txrisk.operators import splits
    from txrisk.operators import training as fit
    rows, scaler = training.training_rows(spark, sf001)
    lr = fit.train_logistic(rows.where(splits.in_train()))
    model = models.from_mllib(lr, scaler, "card_fraud_model", 99)
    ours = models.score_batch(rows, model).select(
        "TRANSACTION_ID", F.col("probability")[1].alias("p"), "prediction")
    theirs = lr.transform(rows.withColumn("v", array_to_vector("scaledFeatures"))).select(
        "TRANSACTION_ID", vector_to_array("probability")[1].alias("q"),
        F.col("prediction").alias("mllib_prediction"))
    both = ours.join(theirs, "TRANSACTION_ID").toPandas()
    assert len(both) == rows.count()
    assert np.allclose(both["p"], both["q"], rtol=1e-9, atol=1e-12)
    differ = both["prediction"] != both["mllib_prediction"]
    assert ((both.loc[differ, "q"] - 0.5).abs() < 1e-9).all()
