"""The weekly model cycle as one job that can be stopped anywhere and called again.

Each finished step is appended to a log beside the registry, with what later
steps need from it. A call first reads the log: it takes up a cycle that was not
finished, or starts the next one. A step that was stopped halfway is repeated in
a new folder, and its result only counts once it is in the log.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk import FEATURE_NAMES
from txrisk.operators import feature_table as ft
from txrisk.operators import models, splits
from txrisk.operators import training as fit
from txrisk.operators import validation as V
from txrisk.operators.scaling import Scaler
from txrisk.plans.training import complete, f1_figures, paired_f1, promote_in, registry
from txrisk.session import fresh_path
from txrisk.sources.tables import read_table

MODEL = "card_fraud_model"
VALIDATION_DAYS = 3
LAST_STEP = "promotion"
LOG = "cycle int, step string, value string"


class CycleLog:
    """The steps of the current cycle that are finished, by name."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        try:
            rows = spark.read.schema(LOG).parquet(path).collect()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        ended = {row["cycle"] for row in rows if row["step"] == LAST_STEP}
        self.cycle = max(ended, default=0) + 1
        self.done = {row["step"]: json.loads(row["value"]) for row in rows if row["cycle"] == self.cycle}

    def step(self, name: str, work: Callable[[], dict]) -> dict:
        """What ``work`` returned, in this call or in an earlier one of the cycle."""
        if name not in self.done:
            value = json.loads(json.dumps(work()))
            self.spark.createDataFrame([(self.cycle, name, json.dumps(value))], LOG).coalesce(1).write.mode(
                "append").parquet(self.path)
            self.done[name] = value
        return self.done[name]


def weekly_model_cycle(spark: SparkSession, data_dir: str, store: str | None = None,
                       replicates: int = V.REPLICATES, seed: int = 42) -> DataFrame:
    """Train a new model version, compare it with production on held-out dates and promote it if it is better.

    ``store`` keeps the registry, the validation sets and the log from call to
    call. Its registry starts from the data folder's.
    """
    store = store or fresh_path(spark, "model_cycle")
    log, kept = CycleLog(spark, f"{store}/log"), f"{store}/registry"
    first = registry(spark, data_dir)

    def new_folder(name: str) -> str:
        return f"{store}/{name}/{log.cycle}-{uuid.uuid4().hex[:12]}"

    def features() -> dict:
        path = new_folder("features")
        _, _, scaler = ft.update(spark, read_table(spark, data_dir, "transactions"), path)
        if scaler is None:
            raise ValueError("there are no stored transactions to learn from")
        return {"path": path, "means": scaler.means, "stds": scaler.stds}

    table = log.step("features", features)
    rows = complete(ft.read_features(spark, table["path"]))

    def validation() -> dict:
        path, last = new_folder("validation"), rows.agg(F.max("date")).first()[0]
        after = last - dt.timedelta(days=VALIDATION_DAYS)
        rows.where(F.col("date") > F.lit(after)).select("TRANSACTION_ID", "TX_FRAUD", *FEATURE_NAMES).write.parquet(path)
        return {"path": path, "after": after.isoformat()}

    held_out = log.step("validation", validation)

    def training() -> dict:
        after = dt.date.fromisoformat(held_out["after"])
        lr = fit.train_logistic(rows.where(splits.in_train() & (F.col("date") <= F.lit(after))))
        version = models.newest(models.lasting_registry(spark, kept, first), MODEL).version + 1
        return {"version": version, "coefficients": lr.coefficients.toArray().tolist(), "intercept": lr.intercept}

    learned = log.step("training", training)
    new = models.logistic_model(learned["coefficients"], learned["intercept"], Scaler(table["means"], table["stds"]),
                                MODEL, learned["version"])

    def registration() -> dict:
        # The version may be there already if an earlier call stopped before its log entry.
        known = models.lasting_registry(spark, kept, first)
        if known.where((F.col("model_name") == MODEL) & (F.col("version") == new.version)).isEmpty():
            models.record_changes(spark, kept, models.models_frame(spark, [new]))
        return {}

    log.step("registration", registration)

    def comparison() -> dict:
        champion = models.production(models.lasting_registry(spark, kept, first), MODEL)
        reps = paired_f1(spark, spark.read.parquet(held_out["path"]), champion, new, replicates, seed)
        return {"champion": champion.version, **f1_figures(spark, reps)}

    found = log.step("comparison", comparison)

    def promotion() -> dict:
        promote_in(spark, models.lasting_registry(spark, kept, first), found["p_value"], kept)
        return {}

    log.step(LAST_STEP, promotion)
    figures = spark.createDataFrame(
        [(found["champion"], found["f1_champion"], found["sd_champion"]),
         (new.version, found["f1_challenger"], found["sd_challenger"])], "version int, f1_mean double, f1_sd double")
    versions = models.lasting_registry(spark, kept, first).where(F.col("model_name") == MODEL)
    return versions.join(F.broadcast(figures), "version", "left").select("version", "stage", "f1_mean", "f1_sd")
