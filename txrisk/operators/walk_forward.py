"""How a model would have done in real use: trained on the past, judged on the week after."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.curves import areas, score_cuts
from txrisk.operators.metrics import class_precision_recall, confusion
from txrisk.operators.models import probability
from txrisk.operators.training import fit_growing

WEEK = 7


def weeks_from(first: dt.date, column: str = "date"):
    """Whole weeks from ``first`` to a date."""
    return F.floor(F.date_diff(column, F.lit(first)) / WEEK).cast("int")


def scored_weeks(rows: DataFrame, names: list[str], weeks: list[int]) -> DataFrame:
    """``fold``, TX_FRAUD, ``p`` and ``prediction`` of the rows of ``weeks``, each under the fit on earlier rows."""
    fits = fit_growing(rows, names, weeks)
    models = rows.sparkSession.createDataFrame(
        [(week, weights, intercept) for week, (weights, intercept) in fits.items()],
        "fold int, weights array<double>, intercept double")
    margin = F.col("intercept")
    for i, name in enumerate(names):
        margin = margin + F.col("weights")[i] * F.col(name)
    return rows.join(F.broadcast(models), "fold").select(
        "fold", "TX_FRAUD", probability(margin).alias("p")).withColumn("prediction", (F.col("p") > 0.5).cast("int"))


def weekly_report(rows: DataFrame, names: list[str], first: dt.date) -> DataFrame:
    """One row per week from the second on: sizes of both parts and the metrics of the week.

    ``rows`` hold ``fold`` (weeks from ``first``), TX_FRAUD and the features,
    without nulls. Weeks without rows are left out.
    """
    spark = rows.sparkSession
    sizes = dict(map(tuple, rows.groupBy("fold").count().collect()))
    weeks = sorted(week for week in sizes if week > 0)
    schema = "fold int, test_from date, train_rows bigint, test_rows bigint"
    parts = spark.createDataFrame(
        [(week, first + dt.timedelta(days=WEEK * week), sum(n for w, n in sizes.items() if w < week), sizes[week])
         for week in weeks], schema)
    if not weeks:
        return parts.select("test_from", "train_rows", "test_rows", *(
            F.lit(None).cast("double").alias(n) for n in ("areaUnderROC", "areaUnderPR", "precision", "recall")))
    scored = scored_weeks(rows, names, weeks)
    curves = areas(score_cuts(scored, ["fold"]), ["fold"])
    figures = class_precision_recall(confusion(scored, groups=["fold"]))
    return parts.join(curves, "fold").join(figures, "fold").select(
        "test_from", "train_rows", "test_rows", "areaUnderROC", "areaUnderPR", "precision", "recall")
