"""Classifier metrics: exact ROC and PR areas, confusion-based metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.operators.curves import areas, score_cuts


def roc_auc(scored: DataFrame, score: str = "p", label: str = "TX_FRAUD") -> float | None:
    """Area under the exact ROC curve (ties count half); None with one class only."""
    return areas(score_cuts(scored, score=score, label=label)).first()["areaUnderROC"]


def pr_auc(scored: DataFrame, score: str = "p", label: str = "TX_FRAUD") -> float | None:
    """Trapezoid area under the exact precision-recall curve, from recall 0."""
    return areas(score_cuts(scored, score=score, label=label)).first()["areaUnderPR"]


def _safe(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion(scored: DataFrame, label: str = "TX_FRAUD", prediction: str = "prediction",
              groups: list[str] | None = None) -> DataFrame:
    """Counts of (label, prediction) cells, one row per group."""
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")
    aggs = [
        F.count_if((y == 1) & (p == 1)).alias("n11"),
        F.count_if((y == 0) & (p == 1)).alias("n01"),
        F.count_if((y == 1) & (p == 0)).alias("n10"),
        F.count_if((y == 0) & (p == 0)).alias("n00"),
    ]
    return scored.groupBy(*(groups or [])).agg(*aggs)


def _class_figures(c: str) -> dict[str, Column]:
    """Precision, recall and F1 of predicting class ``c`` from the cell counts."""
    if c == "1":
        tp, fp, fn = F.col("n11"), F.col("n01"), F.col("n10")
    else:
        tp, fp, fn = F.col("n00"), F.col("n10"), F.col("n01")
    precision = _safe(tp, tp + fp)
    recall = _safe(tp, tp + fn)
    return {"tp": tp, "fp": fp, "fn": fn, "precision": precision, "recall": recall}


def class_precision_recall(cells: DataFrame, c: str = "1") -> DataFrame:
    """Add ``precision`` and ``recall`` of class ``c`` to confusion counts; a zero denominator gives 0."""
    figures = _class_figures(c)
    return cells.withColumns({name: figures[name] for name in ("precision", "recall")})


def fbeta(precision: Column, recall: Column, beta: float = 1.0) -> Column:
    b2 = beta * beta
    return _safe(F.lit(1 + b2) * precision * recall, F.lit(b2) * precision + recall)


def weighted_columns(cells: DataFrame) -> DataFrame:
    """accuracy, weightedPrecision, weightedRecall and f1 from the cell counts."""
    n = F.col("n11") + F.col("n01") + F.col("n10") + F.col("n00")
    w1 = _safe(F.col("n11") + F.col("n10"), n)
    w0 = _safe(F.col("n00") + F.col("n01"), n)
    one, zero = _class_figures("1"), _class_figures("0")
    return cells.withColumns({
        "accuracy": _safe(F.col("n11") + F.col("n00"), n),
        "weightedPrecision": w1 * one["precision"] + w0 * zero["precision"],
        "weightedRecall": w1 * one["recall"] + w0 * zero["recall"],
        "f1": w1 * fbeta(one["precision"], one["recall"])
        + w0 * fbeta(zero["precision"], zero["recall"]),
    })


WEIGHTED = ["accuracy", "weightedPrecision", "weightedRecall", "f1"]


def weighted_metrics(scored: DataFrame, label: str = "TX_FRAUD",
                     prediction: str = "prediction") -> DataFrame:
    """Rows (metric, value) of the support-weighted metrics."""
    wide = weighted_columns(confusion(scored, label, prediction))
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in WEIGHTED
    ])).alias("r")).select("r.*")


def class_metrics(scored: DataFrame, beta: float = 1.0, label: str = "TX_FRAUD",
                  prediction: str = "prediction") -> DataFrame:
    """One row per class with tp, fp, fn, precision, recall and F-beta."""
    cells = confusion(scored, label, prediction)
    rows = []
    for c in ("0", "1"):
        f = _class_figures(c)
        rows.append(F.struct(
            F.lit(int(c)).alias("label"), f["tp"].alias("tp"), f["fp"].alias("fp"),
            f["fn"].alias("fn"), f["precision"].alias("precision"), f["recall"].alias("recall"),
            fbeta(f["precision"], f["recall"], beta).alias("fbeta")))
    return cells.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def evaluation_report(scored: DataFrame, split: str = "split", score: str = "p",
                      label: str = "TX_FRAUD", prediction: str = "prediction") -> DataFrame:
    """Rows (split, metric, value): both areas and the weighted metrics per split.

    The scored rows should be stored by the caller: one pass sorts their scores
    for the areas of all splits, another counts the confusion cells.
    """
    curves = areas(score_cuts(scored, [split], score, label), [split]).select(
        F.col(split).alias("split"), F.explode(F.array(*(
            F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("areaUnderROC", "areaUnderPR")
        ))).alias("r")).select("split", "r.*")
    wide = weighted_columns(confusion(scored, label, prediction, [split]))
    weighted = wide.select(F.col(split).alias("split"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in WEIGHTED
    ])).alias("r")).select("split", "r.*")
    return curves.unionByName(weighted)
