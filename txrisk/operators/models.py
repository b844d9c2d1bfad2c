"""Logistic fraud models: registry rows, scoring expressions, save and load.

A model is kept as one row of feature names, means, deviations,
coefficients, intercept and threshold. Scoring is a column expression built
from that row, so it stays inside whole-stage code generation and needs no
Python worker. Models fitted with MLlib are turned into the same row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk import FEATURE_NAMES, schemas
from txrisk.operators.scaling import Scaler, standardise

PRODUCTION = "Production"
ARCHIVED = "Archived"


@dataclass(frozen=True)
class LogisticModel:
    """One registry version of a logistic model."""

    model_name: str
    version: int
    stage: str
    feature_names: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]
    coefficients: tuple[float, ...]
    intercept: float
    threshold: float = 0.5
    created_at: dt.datetime | None = None

    @classmethod
    def from_row(cls, row) -> "LogisticModel":
        return cls(
            row["model_name"], int(row["version"]), row["stage"],
            tuple(row["feature_names"]), tuple(row["means"]), tuple(row["stds"]),
            tuple(row["coefficients"]), float(row["intercept"]), float(row["threshold"]),
            row["created_at"],
        )

    def as_row(self) -> tuple:
        return (self.model_name, self.version, self.stage, self.created_at,
                list(self.feature_names), list(self.means), list(self.stds),
                list(self.coefficients), self.intercept, self.threshold)

    def margin(self, values: list[Column], standardize: bool = True) -> Column:
        """intercept + sum of coefficient_i * z_i; z_i standardised unless told not to."""
        if standardize:
            zs = [standardise(v, m, s) for v, m, s in zip(values, self.means, self.stds)]
        else:
            zs = [v.cast("double") for v in values]
        total = F.lit(self.intercept)
        for c, z in zip(self.coefficients, zs):
            total = total + F.lit(c) * z
        return total

    def feature_margin(self, df_cols: list[str] | None = None) -> Column:
        """Margin over the named unscaled feature columns (model order by default)."""
        names = df_cols or list(self.feature_names)
        return self.margin([F.col(n) for n in names])

    def vector_margin(self, array_col: str) -> Column:
        """Margin over an already standardised array column: no scaler applied."""
        return self.margin([F.col(array_col)[i] for i in range(len(self.coefficients))],
                           standardize=False)


def probability(margin: Column) -> Column:
    """Logistic function of the margin."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def with_scores(df: DataFrame, margin: Column, threshold: float, prefix: str = "") -> DataFrame:
    """Add rawPrediction [-m, m], probability [1-p, p] and prediction (p > threshold)."""
    m, p = f"{prefix}_m", f"{prefix}_p"
    scored = df.withColumn(m, margin).withColumn(p, probability(F.col(m)))
    return scored.withColumns({
        "rawPrediction": F.when(F.col(m).isNull(), F.lit(None)).otherwise(
            F.array(-F.col(m), F.col(m))),
        "probability": F.when(F.col(p).isNull(), F.lit(None)).otherwise(
            F.array(F.lit(1.0) - F.col(p), F.col(p))),
        "prediction": F.when(F.col(p) > F.lit(threshold), 1.0).when(
            F.col(p).isNotNull(), 0.0),
    }).drop(m, p)


def score_batch(df: DataFrame, model: LogisticModel) -> DataFrame:
    """Score rows holding the unscaled feature columns with a registry model."""
    return with_scores(df, model.feature_margin(), model.threshold)


def score_vectors(df: DataFrame, model: LogisticModel, col: str = "scaledFeatures") -> DataFrame:
    """Score rows holding standardised feature arrays, applying only the classifier."""
    return with_scores(df, model.vector_margin(col), model.threshold)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """The model registry table with its declared schema."""
    from txrisk.sources.tables import parquet_scan
    return parquet_scan(spark, path, schemas.MODEL_REGISTRY)


def lasting_registry(spark: SparkSession, path: str, first: DataFrame) -> DataFrame:
    """The registry kept at ``path``, started from the rows of ``first`` where there is none.

    The table only grows. Every change appends the rows it alters under a
    higher change number, and the latest row of a version counts.
    """
    log = schemas.MODEL_REGISTRY.fieldNames()
    try:
        rows = spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        first.select(*log, F.lit(0).alias("change")).write.parquet(path)
        rows = spark.read.parquet(path)
    latest = F.max_by(F.struct(*log), "change").alias("row")
    return rows.groupBy("model_name", "version").agg(latest).select("row.*")


def record_changes(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Append new versions or changed rows to the registry kept at ``path``."""
    last = spark.read.parquet(path).agg(F.max("change")).first()[0]
    rows.select(*schemas.MODEL_REGISTRY.fieldNames(),
                F.lit((last or 0) + 1).alias("change")).write.mode("append").parquet(path)


def pick(registry: DataFrame, model_name: str, version: int | None = None,
         stage: str | None = None) -> LogisticModel:
    """Load one model row: by version, by stage, or else the highest version."""
    rows = registry.where(F.col("model_name") == model_name)
    if version is not None:
        rows = rows.where(F.col("version") == version)
    elif stage is not None:
        rows = rows.where(F.col("stage") == stage)
    row = rows.orderBy(F.col("version").desc()).first()
    if row is None:
        raise LookupError(f"no {model_name} model with version={version} stage={stage}")
    return LogisticModel.from_row(row)


def production(registry: DataFrame, model_name: str = "card_fraud_model") -> LogisticModel:
    return pick(registry, model_name, stage=PRODUCTION)


def newest(registry: DataFrame, model_name: str = "card_fraud_model") -> LogisticModel:
    return pick(registry, model_name)


def models_frame(spark: SparkSession, models: list[LogisticModel]) -> DataFrame:
    return spark.createDataFrame([m.as_row() for m in models], schemas.MODEL_REGISTRY)


def save_model(spark: SparkSession, model: LogisticModel, root: str) -> str:
    """Store a model as a one-row table under ``root/<name>/version=<v>``."""
    path = f"{root}/{model.model_name}/version={model.version}"
    models_frame(spark, [model]).drop("version").write.mode("overwrite").parquet(path)
    return path


def load_model(spark: SparkSession, root: str, model_name: str, version: int | None = None,
               stage: str | None = None, registry: DataFrame | None = None) -> LogisticModel:
    """Load a stored model by version number or by stage name.

    With a registry, the stage is looked up there, where promotion changes it.
    """
    if stage is not None and registry is not None:
        version, stage = pick(registry, model_name, stage=stage).version, None
    if version is not None:
        rows = spark.read.parquet(f"{root}/{model_name}/version={version}").withColumn(
            "version", F.lit(version))
    else:
        rows = spark.read.parquet(f"{root}/{model_name}")
    rows = rows.withColumn("version", F.col("version").cast("int"))
    return pick(rows, model_name, version=version, stage=stage)


def from_mllib(lr_model, scaler: Scaler, model_name: str, version: int,
               stage: str = "None", threshold: float = 0.5,
               names: list[str] | None = None) -> LogisticModel:
    """A registry model from an MLlib logistic fit on standardised features."""
    return logistic_model(lr_model.coefficients.toArray(), lr_model.intercept, scaler, model_name, version, stage,
                          threshold, names)


def logistic_model(coefficients, intercept: float, scaler: Scaler, model_name: str, version: int,
                   stage: str = "None", threshold: float = 0.5, names: list[str] | None = None) -> LogisticModel:
    """A registry model from the weights of a fit on standardised features."""
    return LogisticModel(
        model_name, version, stage, tuple(names or FEATURE_NAMES),
        tuple(float(x) for x in scaler.means), tuple(float(x) for x in scaler.stds),
        tuple(float(x) for x in coefficients), float(intercept), threshold,
        dt.datetime.now().replace(microsecond=0),
    )
