"""Fitting logistic fraud models: with MLlib, and by Newton steps where MLlib lacks the form."""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk import FEATURE_NAMES


def _vectors(df: DataFrame, col: str, label: str) -> DataFrame:
    return df.select(array_to_vector(F.col(col)).alias("v"),
                     F.col(label).cast("double").alias("y"))


def train_logistic(train: DataFrame, col: str = "scaledFeatures", label: str = "TX_FRAUD",
                   max_iter: int = 100, tol: float = 1e-6) -> LogisticRegressionModel:
    """Unpenalised binary logistic regression with an intercept and no class weights."""
    lr = LogisticRegression(featuresCol="v", labelCol="y", regParam=0.0, maxIter=max_iter,
                            tol=tol, family="binomial")
    model = lr.fit(_vectors(train, col, label))
    if model.summary.totalIterations >= max_iter:
        warnings.warn(f"the logistic fit had not converged after {max_iter} iterations", RuntimeWarning)
    return model


def train_logistic_l2(train: DataFrame, C: float = 1.0, col: str = "scaledFeatures",
                      label: str = "TX_FRAUD", size: int = 7, max_iter: int = 50,
                      tol: float = 1e-9) -> tuple[list[float], float]:
    """Minimise 0.5 * (w.w + b^2) + C * sum of log(1 + exp(-y (w.x + b))), y = +-1.

    The intercept is penalised like a weight (MLlib never penalises its own
    intercept and drops constant features, so it cannot express this).
    Newton's method on theta = (w, b): each step is one aggregation that sums
    the gradient and the Hessian over all rows on the executors, and only
    those 8 + 36 sums reach the driver. The objective is strictly convex, so
    the step converges to the unique minimiser. Returns (weights, intercept).
    """
    base = train.select(*[F.col(col)[i].cast("double").alias(f"x{i}") for i in range(size)],
                        F.col(label).cast("double").alias("y"))
    names = [f"x{i}" for i in range(size)]
    dim = size + 1
    theta = np.zeros(dim)
    pairs = [(i, j) for i in range(dim) for j in range(i, dim)]
    for _ in range(max_iter):
        margin = F.lit(float(theta[-1]))
        for t, n in zip(theta, names):
            margin = margin + F.lit(float(t)) * F.col(n)
        sigmoid = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
        step_rows = base.select(*names, "y", sigmoid.alias("s"))
        xs = [F.col(n) for n in names] + [F.lit(1.0)]
        sig, y = F.col("s"), F.col("y")
        weight = sig * (F.lit(1.0) - sig)
        aggs = [F.sum((sig - y) * x).alias(f"g{i}") for i, x in enumerate(xs)]
        aggs += [F.sum(weight * xs[i] * xs[j]).alias(f"h{i}_{j}") for i, j in pairs]
        row = step_rows.agg(*aggs).first()
        grad = theta + C * np.array([row[f"g{i}"] or 0.0 for i in range(dim)])
        hess = np.eye(dim)
        for i, j in pairs:
            hess[i, j] += C * (row[f"h{i}_{j}"] or 0.0)
            hess[j, i] = hess[i, j]
        step = np.linalg.solve(hess, grad)
        theta = theta - step
        if np.max(np.abs(step)) < tol * max(1.0, np.max(np.abs(theta))):
            break
    else:
        warnings.warn(f"the penalised fit had not converged after {max_iter} steps", RuntimeWarning)
    return [float(v) for v in theta[:-1]], float(theta[-1])


def fit_growing(rows: DataFrame, names: list[str], folds: list[int], fold: str = "fold", label: str = "TX_FRAUD",
                max_iter: int = 60, tol: float = 1e-7) -> dict[int, tuple[list[float], float]]:
    """For each of ``folds`` the unpenalised logistic fit over all rows of earlier folds.

    All fits take their Newton steps together: one pass over the rows sums loss,
    gradient and Hessian of every fold, and only these sums reach the driver. A
    step that makes a fit worse is halved. Rows must have no nulls and should be
    stored in order of their fold, as each step reads those that the unfinished fits
    learn from. Where the classes can be separated, no
    finite optimum exists and the weights are those at which the loss stops
    falling. Returns (weights, intercept) by fold.
    """
    moments = rows.agg(*(f(n) for n in names for f in (F.avg, F.stddev_samp))).first()
    means, sds = np.array([v or 0.0 for v in moments[::2]]), np.array([v or 1.0 for v in moments[1::2]])
    size = len(names) + 1
    width = 1 + size + size * size

    def totals_at(points: np.ndarray, active: list[int]) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(folds), width))
            for batch in batches:
                own, y, *values = (column.to_numpy() for column in batch.columns)
                order = own.argsort(kind="stable")
                x = np.column_stack([*((v - m) / s for v, m, s in zip(values, means, sds)), np.ones(len(y))])[order]
                y, ends = y[order], np.searchsorted(own[order], folds)
                for i in active:
                    end = ends[i]
                    past, margin = x[:end], x[:end] @ points[i]
                    chance = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
                    sums[i, 0] += (np.logaddexp(0, margin) - y[:end] * margin).sum()
                    sums[i, 1:size + 1] += past.T @ (chance - y[:end])
                    sums[i, size + 1:] += ((past * (chance * (1 - chance))[:, None]).T @ past).ravel()
            yield pa.RecordBatch.from_pydict({"slot": np.arange(sums.size), "total": sums.ravel()})

        # A fit whose classes can be separated takes many more steps than others, mostly over few rows.
        past = rows.where(F.col(fold) < F.lit(max(folds[i] for i in active)))
        found = past.select(F.col(fold).cast("int"), F.col(label).cast("double"), *(F.col(n).cast("double") for n in names)
                            ).mapInArrow(add_up, "slot long, total double").groupBy("slot").agg(F.sum("total")).collect()
        sums = np.zeros(len(folds) * width)
        for slot, total in found:
            sums[slot] = total
        return sums.reshape(len(folds), width)

    points, best = np.zeros((len(folds), size)), np.zeros((len(folds), size))
    steps, losses, open_ = np.zeros((len(folds), size)), np.full(len(folds), np.inf), np.ones(len(folds), bool)
    for _ in range(max_iter):
        if not open_.any():
            break
        active = np.flatnonzero(open_).tolist()
        for i, sums in zip(active, totals_at(points, active)[active]):
            if sums[0] > losses[i] + 1e-9 * (1 + losses[i]):
                steps[i] /= 2
            else:
                settled = losses[i] - sums[0] < tol * (1e-3 + sums[0])
                best[i], losses[i] = points[i], sums[0]
                hessian = sums[size + 1:].reshape(size, size)
                steps[i] = np.linalg.lstsq(hessian, sums[1:size + 1], rcond=1e-12)[0]
                open_[i] = not settled
            points[i] = best[i] - steps[i]
    else:
        warnings.warn(f"some of the logistic fits had not converged after {max_iter} steps", RuntimeWarning)
    weights = best[:, :-1] / sds
    return {k: (w.tolist(), float(b - w @ means)) for k, w, b in zip(folds, weights, best[:, -1])}


def coefficient_rows(spark, weights: list[float], intercept: float,
                     names: list[str] | None = None) -> DataFrame:
    """Rows (term, coefficient): the intercept and one per feature."""
    names = names or FEATURE_NAMES
    rows = [("intercept", float(intercept))] + [(n, float(w)) for n, w in zip(names, weights)]
    return spark.createDataFrame(rows, "term string, coefficient double")
