"""Jobs of the weekly model cycle: splits, fits, scoring, metrics, validation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk import FEATURE_NAMES, schemas
from txrisk.operators import feature_table as ft
from txrisk.operators import metrics as M
from txrisk.operators import models
from txrisk.operators import splits
from txrisk.operators import training as fit
from txrisk.operators import validation as V
from txrisk.operators.features import distinct_rows
from txrisk.plans.screening import feature_rows
from txrisk.session import fresh_path
from txrisk.sources.tables import read_table, table_path


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write rows to a new table in the work folder and read them back.

    This ends the lineage, so later passes (and a lost executor) read the
    stored rows instead of recomputing the plan that made them.
    """
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model registry table of a data folder."""
    return models.read_registry(spark, table_path(data_dir, "model_registry"))


def feature_table_rows(spark: SparkSession, data_dir: str, target: str | None = None):
    """A first incremental run over all stored transactions, written and read back."""
    target = target or fresh_path(spark, "features")
    rows, _, scaler = ft.update(spark, read_table(spark, data_dir, "transactions"), target)
    return rows, scaler


def incremental_features(spark: SparkSession, data_dir: str,
                         feature_table: str | None = None) -> DataFrame:
    """Features of the transactions dated after the feature table's mark."""
    rows, _ = feature_table_rows(spark, data_dir, feature_table)
    return rows


def feature_scale_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date and feature of the feature rows: count, mean and sample deviation."""
    return ft.feature_drift(feature_rows(spark, data_dir))


def complete(rows: DataFrame) -> DataFrame:
    """Feature rows with no null feature."""
    cond = F.lit(True)
    for n in FEATURE_NAMES:
        cond = cond & F.col(n).isNotNull()
    return rows.where(cond)


# Splits and samples -------------------------------------------------------

def stratified_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Each distinct transaction kept with probability 0.7 within its fraud class, reproducibly."""
    tx = distinct_rows(read_table(spark, data_dir, "transactions"))
    return splits.stratified_sample(tx, "TX_FRAUD", {0: 0.7, 1: 0.7}, seed)


def holdout_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test set: every distinct stored row outside the training part (EXCEPT DISTINCT)."""
    tx = read_table(spark, data_dir, "transactions")
    return splits.holdout_except(tx, tx.where(splits.in_train()))


def stratified_split_exact(spark: SparkSession, data_dir: str, test: float = 0.3) -> DataFrame:
    """Train/test labels with exactly ceil(30%) of each fraud class in test."""
    tx = read_table(spark, data_dir, "transactions", ["TRANSACTION_ID", "TX_FRAUD"]).distinct()
    return splits.stratified_split_exact(tx, "TX_FRAUD", test).select(
        "TRANSACTION_ID", "TX_FRAUD", "split")


def validation_holdout(spark: SparkSession, data_dir: str, days: int = 3,
                       target: str | None = None) -> DataFrame:
    """The last ``days`` stored dates, written as the validation set."""
    tx = distinct_rows(read_table(spark, data_dir, "transactions"))
    target = target or fresh_path(spark, "validation")
    splits.last_dates(tx, days).write.parquet(target)
    return spark.read.schema(schemas.TRANSACTIONS).parquet(target)


# Fitting ------------------------------------------------------------------

def training_rows(spark: SparkSession, data_dir: str):
    """Complete feature rows of a first feature-table run, and its scaler."""
    rows, scaler = feature_table_rows(spark, data_dir)
    return complete(rows), scaler


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the unpenalised logistic fit on the training part of the feature table."""
    rows, _ = training_rows(spark, data_dir)
    lr = fit.train_logistic(rows.where(splits.in_train()))
    return fit.coefficient_rows(spark, list(lr.coefficients.toArray()), lr.intercept)


def train_logistic_l2(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    """Coefficients of the L2-penalised logistic fit, intercept penalised too,
    on the exact stratified training split.

    The split is taken over every distinct transaction; rows with a null
    feature are left out of the training part afterwards.
    """
    rows, _ = feature_table_rows(spark, data_dir)
    split = splits.stratified_split_exact(rows, "TX_FRAUD", 0.3)
    train = materialize(spark, complete(split.where(F.col("split") == "train")).select(
        "scaledFeatures", "TX_FRAUD"), "l2_train")
    weights, intercept = fit.train_logistic_l2(train, C)
    return fit.coefficient_rows(spark, weights, intercept)


def weekly_training(spark: SparkSession, data_dir: str, model_name: str = "card_fraud_model",
                    store: str | None = None) -> DataFrame:
    """Fit on the training part, register the model as a new version with stage
    None, reload it by version and report train and test metrics.

    ``store`` keeps the registry, the models and their metrics from run to run;
    its registry starts from the data folder's.
    """
    rows, scaler = training_rows(spark, data_dir)
    lr = fit.train_logistic(rows.where(splits.in_train()))
    store = store or fresh_path(spark, "model_store")
    reg = models.lasting_registry(spark, f"{store}/registry", registry(spark, data_dir))
    version = (reg.where(F.col("model_name") == model_name)
               .agg(F.max("version")).first()[0] or 0) + 1
    model = models.from_mllib(lr, scaler, model_name, version, stage="None")
    models.save_model(spark, model, f"{store}/models")
    models.record_changes(spark, f"{store}/registry", models.models_frame(spark, [model]))
    # Only now is the version taken, so that a run stopped before never blocks the next one.
    lr.write().save(f"{store}/mllib/{model_name}/version={version}")
    loaded = models.load_model(spark, f"{store}/models", model_name, version=version)
    scored = models.score_batch(rows, loaded).withColumns({
        "p": F.col("probability")[1],
        "split": F.when(splits.in_train(), "train").otherwise("test"),
    })
    scored = materialize(spark, scored.select("TRANSACTION_ID", "TX_FRAUD", "p", "prediction",
                                              "split"), "weekly_scored")
    report = M.evaluation_report(scored)
    report.write.parquet(f"{store}/metrics/version={version}")
    return spark.read.parquet(f"{store}/metrics/version={version}")


# Scoring and metrics of the production model -----------------------------

def scored_features(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Feature rows scored by the production model, or by ``version``."""
    reg = registry(spark, data_dir)
    model = (models.pick(reg, "card_fraud_model", version=version) if version
             else models.production(reg))
    return models.score_batch(feature_rows(spark, data_dir), model)


def score_batch(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Raw prediction, probability and predicted class of every feature row under one model
    version.
    """
    return scored_features(spark, data_dir, version).select(
        "TRANSACTION_ID", "TX_FRAUD", "rawPrediction", "probability", "prediction")


def fraud_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The true frauds next to the production model's probability and prediction for them."""
    scored = scored_features(spark, data_dir)
    return scored.where(F.col("TX_FRAUD") == 1).select(
        "TRANSACTION_ID", "TX_FRAUD_SCENARIO", F.col("probability")[1].alias("probability"),
        "prediction")


def _scored_for_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scored_features(spark, data_dir).where(F.col("probability").isNotNull())
    return materialize(spark, scored.select(
        "TX_FRAUD", F.col("probability")[1].alias("p"), "prediction"), "scored")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the production model; null with one class only."""
    value = M.roc_auc(_scored_for_metrics(spark, data_dir))
    return spark.createDataFrame([(value,)], "areaUnderROC double")


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact trapezoid area under the precision-recall curve of the production model."""
    value = M.pr_auc(_scored_for_metrics(spark, data_dir))
    return spark.createDataFrame([(value,)], "areaUnderPR double")


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 of the production model."""
    scored = scored_features(spark, data_dir).where(F.col("probability").isNotNull())
    return M.weighted_metrics(scored)


def class_metrics(spark: SparkSession, data_dir: str, beta: float = 1.0) -> DataFrame:
    """Confusion counts, precision, recall and F-beta of the production model per class."""
    scored = scored_features(spark, data_dir).where(F.col("probability").isNotNull())
    return M.class_metrics(scored, beta)


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the production model per split. The registry model scores the
    unscaled features, so the rows need no standardisation pass."""
    rows = feature_rows(spark, data_dir)
    model = models.production(registry(spark, data_dir))
    scored = models.score_batch(complete(rows), model).select(
        "TX_FRAUD", F.col("probability")[1].alias("p"), "prediction",
        F.when(splits.in_train(), "train").otherwise("test").alias("split"))
    return M.evaluation_report(materialize(spark, scored, "report_scored"))


def model_roundtrip(spark: SparkSession, data_dir: str, model_name: str = "card_fraud_model",
                    store: str | None = None) -> DataFrame:
    """Save every version, load each by version and the production one by stage,
    and count rows whose scores differ from scoring with the registry row."""
    reg = registry(spark, data_dir).where(F.col("model_name") == model_name)
    originals = [models.LogisticModel.from_row(r) for r in reg.orderBy("version").collect()]
    store = store or fresh_path(spark, "model_store")
    for m in originals:
        models.save_model(spark, m, store)
    loads = [(m, models.load_model(spark, store, model_name, version=m.version), "version")
             for m in originals]
    loads.append((models.production(reg, model_name),
                  models.load_model(spark, store, model_name, stage=models.PRODUCTION), "stage"))
    rows = feature_rows(spark, data_dir)
    checks = []
    for original, loaded, how in loads:
        m0, m1 = original.feature_margin(), loaded.feature_margin()
        p0, p1 = models.probability(m0), models.probability(m1)
        pred0 = p0 > F.lit(original.threshold)
        pred1 = p1 > F.lit(loaded.threshold)
        differs = (~pred0.eqNullSafe(pred1)) | (F.abs(p0 - p1) > F.lit(1e-12))
        checks += [F.count(F.lit(1)).alias(f"n{len(checks)}"),
                   F.count_if(F.coalesce(differs, F.lit(False))).alias(f"n{len(checks) + 1}")]
    totals = rows.agg(*checks).first()
    out = [(loaded.version, how, int(totals[2 * i]), int(totals[2 * i + 1]))
           for i, (_, loaded, how) in enumerate(loads)]
    return spark.createDataFrame(out, "version int, loaded_by string, rows_scored bigint, "
                                      "mismatches bigint")


# Champion and challenger -------------------------------------------------

def validation_rows(spark: SparkSession, data_dir: str, days: int = 3) -> DataFrame:
    """Feature rows (groups over all stored rows) of the last ``days`` dates.

    The latest date comes from a one-column scan; the date filter then reaches
    the scan of the rows themselves, while the group statistics still see
    every stored row.
    """
    top = read_table(spark, data_dir, "transactions", ["date"]).agg(F.max("date")).first()[0]
    rows = complete(feature_rows(spark, data_dir))
    if top is None:
        return rows.limit(0)
    return rows.where(F.col("date") > F.lit(top - dt.timedelta(days=days)))


def kept_registry(spark: SparkSession, data_dir: str, target: str | None) -> DataFrame:
    """The registry kept at ``target``, or the data folder's without one."""
    first = registry(spark, data_dir)
    return models.lasting_registry(spark, target, first) if target else first


def promote_in(spark: SparkSession, reg: DataFrame, p_value: float, target: str) -> DataFrame:
    """Apply the promotion decision to the registry kept at ``target`` and read it back."""
    old = reg.select("model_name", "version", F.col("stage").alias("_old"))
    changed = V.promote(reg, p_value).join(old, ["model_name", "version"]).where("stage <> _old")
    models.record_changes(spark, target, changed)
    return models.lasting_registry(spark, target, reg)


def _rivals(spark: SparkSession, data_dir: str, target: str | None = None):
    reg = kept_registry(spark, data_dir, target)
    return reg, models.production(reg), models.newest(reg)


def _paired_replicates(spark, data_dir, replicates, seed, target=None):
    reg, champion, challenger = _rivals(spark, data_dir, target)
    reps = paired_f1(spark, validation_rows(spark, data_dir), champion, challenger, replicates, seed)
    return reg, champion, challenger, reps


def paired_f1(spark: SparkSession, rows: DataFrame, champion: models.LogisticModel,
              challenger: models.LogisticModel, replicates: int, seed: int) -> DataFrame:
    """Fraud-class F1 of both models on the same resamples of ``rows``."""
    a = models.score_batch(rows, champion).withColumnRenamed("prediction", "pa").drop(
        "rawPrediction", "probability")
    both = models.score_batch(a, challenger).withColumnRenamed("prediction", "pb")
    cells = V.prediction_cells(both, "TX_FRAUD", ["pa", "pb"])
    return V.bootstrap_f1(spark, cells, ["champion", "challenger"], replicates, seed)


def f1_figures(spark: SparkSession, reps: DataFrame) -> dict[str, float | None]:
    """Mean and deviation of both models' F1 and the t-test that the champion's is lower."""
    stats = materialize(spark, reps, "replicates").agg(
        F.avg("f1_champion").alias("f1_champion"), F.avg("f1_challenger").alias("f1_challenger"),
        F.stddev_samp("f1_champion").alias("sd_champion"), F.stddev_samp("f1_challenger").alias("sd_challenger"),
        F.count(F.lit(1)).alias("b"))
    test = V.t_test_columns(F.col("f1_champion"), F.col("f1_challenger"), F.col("sd_champion") * F.col("sd_champion"),
                            F.col("sd_challenger") * F.col("sd_challenger"), F.col("b"))
    return stats.select("*", test["t"].alias("t"), test["p_value"].alias("p_value")).drop("b").first().asDict()


def bootstrap_f1(spark: SparkSession, data_dir: str, version: int | None = None,
                 replicates: int = V.REPLICATES, seed: int = 42) -> DataFrame:
    """Fraud-class F1 of one model on each of ``replicates`` resamples of the validation rows."""
    reg = registry(spark, data_dir)
    model = (models.pick(reg, "card_fraud_model", version=version) if version
             else models.production(reg))
    scored = models.score_batch(validation_rows(spark, data_dir), model)
    cells = V.prediction_cells(scored, "TX_FRAUD", ["prediction"])
    return V.bootstrap_f1(spark, cells, ["model"], replicates, seed).withColumnRenamed(
        "f1_model", "f1")


def compare_models(spark: SparkSession, data_dir: str, replicates: int = V.REPLICATES,
                   seed: int = 42) -> DataFrame:
    """The one-sided t-test that the production model's bootstrap F1 is below the newest model's."""
    reps = _paired_replicates(spark, data_dir, replicates, seed)[3]
    return V.compare_models(reps)


def bootstrap_difference_interval(spark: SparkSession, data_dir: str,
                                  replicates: int = V.REPLICATES, seed: int = 42) -> DataFrame:
    """Mean, 95% percentile interval and share above 0 of the newest model's paired F1 gain."""
    reps = _paired_replicates(spark, data_dir, replicates, seed)[3]
    return V.difference_interval(reps)


def promote_model(spark: SparkSession, data_dir: str, p_value: float = 1.0,
                  target: str | None = None) -> DataFrame:
    """Apply the decision and write it back to the registry kept at ``target``."""
    target = target or fresh_path(spark, "registry")
    reg = kept_registry(spark, data_dir, target)
    return promote_in(spark, reg, p_value, target).select("model_name", "version", "stage")


def champion_challenger_validation(spark: SparkSession, data_dir: str,
                                   replicates: int = V.REPLICATES, seed: int = 42,
                                   target: str | None = None) -> DataFrame:
    """Bootstrap both models on the last three dates, t-test, promote if better.

    With ``target``, the registry kept there names the rivals and takes the
    promotion; pass the one that training adds its models to.
    """
    target = target or fresh_path(spark, "registry")
    reg, champion, challenger, reps = _paired_replicates(spark, data_dir, replicates, seed, target)
    found = f1_figures(spark, reps)
    distinct_rivals = challenger.version != champion.version
    promoted = found["p_value"] is not None and found["p_value"] < V.ALPHA and distinct_rivals
    promote_in(spark, reg, found["p_value"] if promoted else 1.0, target)
    out = [(role, model.version, found[f"f1_{role}"], found[f"sd_{role}"], found["t"], found["p_value"], promoted)
           for role, model in (("champion", champion), ("challenger", challenger))]
    return spark.createDataFrame(out, "role string, version int, f1_mean double, f1_sd double, "
                                      "t double, p_value double, promoted boolean")
