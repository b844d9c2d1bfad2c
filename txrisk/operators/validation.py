"""Champion/challenger validation: bootstrap F1, t-test and promotion.

F1 depends on a resample only through its counts of true positives, false
positives and false negatives. The scored rows are therefore aggregated once
into the cells of (label, prediction of each model), at most eight of them,
and every replicate draws a multinomial of the n rows over those cells: an
exact full-size resample with replacement whose cost does not grow with the
data. Replicates are spread over tasks and seeded by their own number, so
the same seed gives the same values under any partitioning.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.draws import DEFAULT_SEED
from txrisk.operators.models import ARCHIVED, PRODUCTION

REPLICATES = 3000
ALPHA = 0.05


def prediction_cells(scored: DataFrame, label: str, predictions: list[str]) -> list[tuple]:
    """Counts per (label, prediction_1, ...): the only statistics F1 needs."""
    cols = [F.col(label).cast("int").alias("y")] + [
        F.col(p).cast("int").alias(f"p{i}") for i, p in enumerate(predictions)]
    rows = scored.select(*cols).groupBy(*[c for c in ["y"] + [
        f"p{i}" for i in range(len(predictions))]]).count().collect()
    # In a fixed order, so that a seed gives the same resamples however the rows were partitioned.
    return sorted((tuple(r[:-1]) + (int(r["count"]),) for r in rows), key=str)


def bootstrap_f1(spark: SparkSession, cells: list[tuple], names: list[str],
                 replicates: int = REPLICATES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Rows (replicate, f1_<name>...) of fraud-class F1 on full-size resamples."""
    keys = np.array([c[:-1] for c in cells], dtype=np.int64).reshape(len(cells), len(names) + 1)
    counts = np.array([c[-1] for c in cells], dtype=np.int64)
    total = int(counts.sum())
    probs = counts / total if total else counts.astype(float)
    cols = [f"f1_{n}" for n in names]

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            out = np.zeros((len(ids), len(names)))
            for row, rep in enumerate(ids):
                if total == 0:
                    continue
                sample = np.random.default_rng([seed, int(rep)]).multinomial(total, probs)
                y = keys[:, 0]
                for j in range(len(names)):
                    p = keys[:, j + 1]
                    tp = sample[(y == 1) & (p == 1)].sum()
                    fp = sample[(y == 0) & (p == 1)].sum()
                    fn = sample[(y == 1) & (p == 0)].sum()
                    den = 2 * tp + fp + fn
                    out[row, j] = 2.0 * tp / den if den else 0.0
            frame = pd.DataFrame(out, columns=cols)
            frame.insert(0, "replicate", ids.astype("int32"))
            yield frame

    schema = "replicate int, " + ", ".join(f"{c} double" for c in cols)
    parts = max(1, min(replicates // 100, spark.sparkContext.defaultParallelism))
    return spark.range(0, replicates, numPartitions=parts).mapInPandas(draw, schema)


def t_test_columns(m_a, m_b, v_a, v_b, b) -> dict:
    """One-sided pooled t-test that a's mean is lower than b's (Student t, 2B - 2 df)."""
    spread = F.sqrt((v_a + v_b) / b)
    t = F.try_divide(m_a - m_b, spread)
    dof = (F.lit(2) * b - F.lit(2)).cast("int")
    x = dof / (dof + t * t)
    beta = F.call_function(
        "reflect", F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
        x.cast("double"), (dof / F.lit(2.0)).cast("double"), F.lit(0.5)).cast("double")
    p = F.when((v_a + v_b) == 0, F.when(m_b > m_a, 0.0).otherwise(1.0)).when(
        t < 0, beta / 2).otherwise(F.lit(1.0) - beta / 2)
    return {"t": t, "df": dof, "p_value": p}


def compare_models(reps: DataFrame, a: str = "f1_champion", b: str = "f1_challenger") -> DataFrame:
    """One row: m_champion, m_challenger, t, df and p_value = P(T <= t)."""
    stats = reps.agg(
        F.avg(a).alias("m_champion"), F.avg(b).alias("m_challenger"),
        F.coalesce(F.var_samp(a), F.lit(0.0)).alias("_va"),
        F.coalesce(F.var_samp(b), F.lit(0.0)).alias("_vb"),
        F.count(F.lit(1)).alias("_n"),
    )
    test = t_test_columns(F.col("m_champion"), F.col("m_challenger"), F.col("_va"),
                          F.col("_vb"), F.col("_n"))
    return stats.select("m_champion", "m_challenger", test["t"].alias("t"),
                        test["df"].alias("df"), test["p_value"].alias("p_value"))


def difference_interval(reps: DataFrame, a: str = "f1_champion",
                        b: str = "f1_challenger") -> DataFrame:
    """Mean, 2.5% and 97.5% percentiles and share above 0 of the paired gain b - a."""
    gain = F.col(b) - F.col(a)
    q = reps.agg(
        F.avg(gain).alias("mean_gain"),
        F.percentile(gain, F.array(F.lit(0.025), F.lit(0.975))).alias("_q"),
        F.avg(F.when(gain > 0, 1.0).otherwise(0.0)).alias("share_positive"),
    )
    return q.select("mean_gain", F.col("_q")[0].alias("lower"), F.col("_q")[1].alias("upper"),
                    "share_positive")


def promote(registry: DataFrame, p_value: float, model_name: str = "card_fraud_model",
            alpha: float = ALPHA) -> DataFrame:
    """Registry after the decision: when p < alpha the highest version becomes
    Production and the former Production version is archived."""
    if p_value is None or not p_value < alpha:
        return registry
    top = F.lit(registry.where(F.col("model_name") == model_name)
                .agg(F.max("version")).first()[0])
    mine = F.col("model_name") == model_name
    stage = (F.when(mine & (F.col("version") == top), F.lit(PRODUCTION))
             .when(mine & (F.col("stage") == PRODUCTION), F.lit(ARCHIVED))
             .otherwise(F.col("stage")))
    return registry.withColumn("stage", stage)
